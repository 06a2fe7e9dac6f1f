"""Keeping a basic panel table current as lines keep loading.

Lines become visible in load order; a *run* takes the lines loaded since
the previous run's cutoff and before its own.  After every run the panel
table equals the basic panel over all lines loaded so far.

State, all under one folder on shared storage:

* ``increments/{counts,targets,days}/run=N`` — what run N added: per
  household its lines with a basket id, its distinct target days, and the
  distinct days with any line.  Rewriting a run's increment is idempotent.
* ``snapshots/{counts,targets,days}/run=N`` — the state folded up to run N,
  written every ``compact_every`` runs so that a run reads one snapshot and
  the few increments after it instead of every increment ever written.
* ``panel`` — the panel table, partitioned into household buckets.
* ``log`` — one row per committed run: cutoff, the calendar (weeks and
  anchors) the panel was built with, and the snapshot in force.  A run
  whose increments exist without a log row was stopped part way.

A run rebuilds the whole panel from the (compact) state when the calendar
moved — the largest day changed, the first day changed, or a day that had
no sales got some, which moves anchors — since then every row changes and
weeks leaving the range disappear.  Otherwise it recomputes only the
households that have new lines and rewrites only the buckets they live
in.  Spark splits a large bucket among several tasks.  The log entry is written last; a run that stopped halfway is simply
run again, with a full rebuild if its panel write had begun.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.config import DEFAULT_SPEC, PanelSpec
from basketweave.functions.columns import is_target
from basketweave.operators.calendar import day_window_map, lag_window_calendar, week_count
from basketweave.plans.panel import expand_weeks, mask_aggregates, basic_panel_ddl
from basketweave.sources.tables import read_if_written

PANEL_BUCKETS = 64


class PanelRefresh:
    """Incremental maintenance of a basic panel table under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, spec: PanelSpec = DEFAULT_SPEC,
                 buckets: int = PANEL_BUCKETS, compact_every: int = 16):
        self.spark, self.dir, self.spec, self.buckets = spark, state_dir, spec, buckets
        self.compact_every = compact_every
        self.snapshot = 0

    # paths and small tables -----------------------------------------------------
    def _path(self, *parts: str) -> str:
        return os.path.join(self.dir, *parts)

    def _read(self, *parts: str) -> DataFrame | None:
        return read_if_written(self.spark, self._path(*parts))

    def _entries(self) -> list[dict]:
        df = self._read("log")
        return [] if df is None else [r.asDict() for r in df.collect()]

    def log(self, entries: list[dict] | None = None) -> list[dict]:
        """Committed runs in order: run, cutoff, calendar, snapshot."""
        entries = self._entries() if entries is None else entries
        return sorted(entries, key=lambda e: e["run"])

    def last_cutoff(self):
        entries = self.log()
        return entries[-1]["cutoff"] if entries else None

    def _append_log(self, run: int, cutoff, signature, snapshot) -> None:
        self.spark.createDataFrame([(run, cutoff, signature, snapshot)],
                                   "run int, cutoff bigint, calendar string, snapshot int") \
            .write.mode("append").parquet(self._path("log"))

    # state ----------------------------------------------------------------------
    def _state(self, kind: str, upto: int) -> DataFrame | None:
        """State of one kind up to run ``upto``: the snapshot in force plus later increments."""
        df = self._read("increments", kind)
        parts = [] if df is None else [df.where((F.col("run") > self.snapshot) & (F.col("run") <= upto)).drop("run")]
        if self.snapshot:
            parts.append(self.spark.read.parquet(self._path("snapshots", kind, f"run={self.snapshot}")))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _compact(self, run: int) -> int:
        """Fold the state up to ``run`` into a snapshot; return the snapshot run now in force."""
        if run - self.snapshot < self.compact_every:
            return self.snapshot
        s = self.spec
        folded = {
            "counts": self._state("counts", run).groupBy(s.entity).agg(F.sum("n").alias("n")),
            "targets": self._state("targets", run).distinct(),
            "days": self._state("days", run).distinct(),
        }
        for kind, df in folded.items():
            df.write.mode("overwrite").parquet(self._path("snapshots", kind, f"run={run}"))
        return run

    def _write_increments(self, new: DataFrame, run: int) -> None:
        """Write the run's three increments from one pass over its new lines."""
        s = self.spec
        from pyspark import StorageLevel
        fresh = new.select(s.entity, s.basket, s.day, s.item).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts = fresh.groupBy(s.entity).agg(F.count(s.basket).alias("n"))
            targets = fresh.where(is_target(F.col(s.item), s.target)).select(s.entity, s.day).distinct()
            days = fresh.select(s.day).distinct()
            for kind, df in (("counts", counts), ("targets", targets), ("days", days)):
                df.write.mode("overwrite").parquet(self._path("increments", kind, f"run={run}"))
        finally:
            fresh.unpersist()

    def _calendar(self, run: int):
        """Bounds, week count and anchors from the distinct selling days so far.

        The days are at most one per day of the time span, so they are fetched
        in one job and the calendar (one row per week) is built from them.
        """
        s = self.spec
        days = sorted(r[0] for r in self._state("days", run).distinct().collect())
        lo, hi = (days[0], days[-1]) if days else (None, None)
        n_weeks = week_count(lo, hi, s)
        listed = []
        if n_weeks > 0:
            i = len(days) - 1
            for w in range(n_weeks):
                week_of = hi - s.period * w
                while days[i] > week_of:
                    i -= 1
                listed.append((week_of, days[i]))
        anchors = (self.spark.createDataFrame(listed, "weekOf int, anchor int") if n_weeks > 0 else None)
        return lo, hi, n_weeks, anchors, json.dumps({"lo": lo, "hi": hi, "anchors": sorted(listed)})

    def _rows(self, run: int, hi: int, n_weeks: int, anchors: DataFrame,
              only: DataFrame | None = None) -> DataFrame:
        """Panel rows from the state up to ``run``, for all households or those in ``only``."""
        s = self.spec
        counts = self._state("counts", run).groupBy(s.entity).agg(F.sum("n").alias(s.count_name))
        targets = self._state("targets", run)
        if targets is None:
            targets = self.spark.createDataFrame([], f"{s.entity} bigint, {s.day} int")
        targets = targets.distinct()
        if only is not None:
            counts = counts.join(only, s.entity, "left_semi")
            targets = targets.join(only, s.entity, "left_semi")
        calendar = day_window_map(lag_window_calendar(anchors, s), hi, s).withColumnRenamed("day", "_window_day")
        masks = (targets.join(F.broadcast(calendar), targets[s.day] == calendar["_window_day"])
                 .groupBy(s.entity).agg(*mask_aggregates(s, n_weeks)))
        households = counts.join(masks, s.entity, "left")
        panel = expand_weeks(households, s, hi, n_weeks, [s.entity, s.count_name])
        return panel.select(F.col(s.entity).cast("long"), F.col(s.count_name).cast("long"), "weekOf", *s.flags)

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col(self.spec.entity)), F.lit(self.buckets)).cast("int")

    # the run ----------------------------------------------------------------------
    def run(self, lines: DataFrame, cutoff) -> dict:
        """Bring the panel up to the lines loaded before ``cutoff``; return what was done.

        ``cutoff`` is a load time: an aware datetime, or microseconds since the epoch (UTC).
        """
        cutoff = to_micros(cutoff)
        entries = self.log()
        previous = entries[-1] if entries else None
        self.snapshot = (previous or {}).get("snapshot") or 0
        if previous is not None and cutoff <= previous["cutoff"]:
            return {"run": previous["run"], "action": "none"}
        run = 1 if previous is None else previous["run"] + 1
        new = loaded_between(lines, None if previous is None else previous["cutoff"], cutoff)
        # Increments of this run already on disk mean an earlier attempt stopped
        # after starting it, possibly while writing the panel: rebuild in full.
        started_before = self._read("increments", "counts", f"run={run}") is not None
        self._write_increments(new, run)
        lo, hi, n_weeks, anchors, signature = self._calendar(run)
        full = (previous is None or previous["calendar"] != signature or started_before
                or self._read("panel") is None)
        panel_path = self._path("panel")
        if n_weeks <= 0:
            empty = self.spark.createDataFrame([], basic_panel_ddl(self.spec)).withColumn("bucket", F.lit(0))
            empty.write.mode("overwrite").partitionBy("bucket").parquet(panel_path)
        elif full:
            (self._rows(run, hi, n_weeks, anchors).withColumn("bucket", self._bucket()).hint("rebalance", F.col("bucket"))
             .write.mode("overwrite").partitionBy("bucket").parquet(panel_path))
        else:
            touched_households = (self._read("increments", "counts", f"run={run}").select(self.spec.entity)
                                  .distinct())
            updated = self._rows(run, hi, n_weeks, anchors, only=touched_households).withColumn("bucket", self._bucket())
            buckets = updated.select("bucket").distinct()
            kept = (self.spark.read.parquet(panel_path).join(F.broadcast(buckets), "bucket")
                    .join(touched_households, self.spec.entity, "left_anti"))
            merged = updated.unionByName(kept.select(*updated.columns)).checkpoint()
            (merged.hint("rebalance", F.col("bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket").parquet(panel_path))
        snapshot = self._compact(run)
        self._append_log(run, cutoff, signature, snapshot)
        self.snapshot = snapshot
        return {"run": run, "action": "rebuild" if full else "merge"}

    def panel(self) -> DataFrame:
        """The panel table as of the last committed run."""
        df = self._read("panel")
        if df is None:
            return self.spark.createDataFrame([], basic_panel_ddl(self.spec))
        s = self.spec
        return df.select(F.col(s.entity).cast("long"), F.col(s.count_name).cast("long"),
                         F.col("weekOf").cast("int"), *[F.col(f).cast("int") for f in s.flags])


def to_micros(t) -> int:
    """Microseconds since the epoch of an int or an aware datetime."""
    if isinstance(t, int):
        return t
    import datetime as dt
    if t.tzinfo is None:
        raise ValueError("cutoff datetimes must carry a time zone")
    return int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def loaded_between(lines: DataFrame, start: int | None, end: int) -> DataFrame:
    """Lines loaded from ``start`` until before ``end``; the column is compared as it is, so the scan gets the filter."""
    found = lines.where(F.col("loaded_at") < F.timestamp_micros(F.lit(end)))
    return found if start is None else found.where(F.col("loaded_at") >= F.timestamp_micros(F.lit(start)))


def load_cutoffs(lines: DataFrame, runs: int) -> list[int]:
    """``runs`` cutoffs splitting the lines into runs of about equal size by load
    time; the last lies just after the latest load, so all lines are covered."""
    micros = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    probs = [i / runs for i in range(1, runs)]
    inner = lines.select(micros.alias("m")).approxQuantile("m", probs, 0.001) if probs else []
    last = lines.agg(F.max(micros)).first()[0]
    return sorted(set(int(v) for v in inner)) + [int(last) + 1]
