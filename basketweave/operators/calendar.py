"""The weekly calendar of a panel: bounds, week count, anchors and lag windows.

Weeks count back from the largest day ``hi``: week ``w`` ends on
``weekOf = hi - period * w``.  Its anchor is the last day at or before
``weekOf`` on which anything sold; all lag windows of the week hang off the
anchor, so a week whose last day had no sales slides back to the previous
selling day while keeping its ``weekOf``.

Everything here is one row per week (or per week, lag and day) of the time
span, so these tables stay small however many lines there are; they are
broadcast into the line-level joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketweave.config import DEFAULT_SPEC, PanelSpec


def usable_weeks(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row: lo, hi and weeks = floor((hi - lo + 1) / period) - n_lags + 1 (may be <= 0)."""
    day = F.col(spec.day)
    b = lines.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    weeks = (F.floor((F.col("hi") - F.col("lo") + 1) / F.lit(spec.period)) - spec.n_lags + 1)
    return b.select(F.col("lo").cast("int"), F.col("hi").cast("int"), weeks.cast("int").alias("weeks"))


def day_bounds(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> tuple[int | None, int | None]:
    """(lo, hi): smallest and largest day, fetched to the driver as two scalars."""
    row = lines.agg(F.min(spec.day), F.max(spec.day)).first()
    return (row[0], row[1])


def week_count(lo: int | None, hi: int | None, spec: PanelSpec = DEFAULT_SPEC) -> int:
    if lo is None or hi is None:
        return 0
    return (hi - lo + 1) // spec.period - spec.n_lags + 1


def week_anchor_days(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                     bounds: tuple[int | None, int | None] | None = None) -> DataFrame:
    """One row per panel week: weekOf and anchor, the largest day <= weekOf with any line.

    Days are folded into blocks of ``period`` days counted back from ``hi``
    (block g holds the days of week g); each block keeps its last selling
    day.  A block can anchor its own week and any later-numbered (older)
    week, because its days lie at or before those weeks' ends; the anchor
    of week w is the largest block maximum among blocks g >= w.  That is an
    aggregate over at most (blocks x weeks) small rows, with no join.
    """
    lo, hi = bounds if bounds is not None else day_bounds(lines, spec)
    n_weeks = week_count(lo, hi, spec)
    spark = lines.sparkSession
    if n_weeks <= 0:
        return spark.createDataFrame([], "weekOf int, anchor int")
    block = F.expr(f"CAST(({hi} - {spec.day}) DIV {spec.period} AS INT)")
    blocks = (lines.select(block.alias("g"), F.col(spec.day).alias("d"))
              .groupBy("g").agg(F.max("d").alias("block_max")))
    anchors = (blocks
               .select(F.explode(F.sequence(F.lit(0), F.least(F.col("g"), F.lit(n_weeks - 1)))).alias("w"),
                       "block_max")
               .groupBy("w").agg(F.max("block_max").alias("anchor")))
    return anchors.select((F.lit(hi) - F.lit(spec.period) * F.col("w")).cast("int").alias("weekOf"),
                          F.col("anchor").cast("int"))


def lag_window_calendar(anchors: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (weekOf, lag): the inclusive day range whose purchases set that flag.

    window_end = anchor - period * lag, window_start = window_end - period + 1.
    """
    lag = F.explode(F.sequence(F.lit(0), F.lit(spec.n_lags - 1))).alias("lag")
    end = F.col("anchor") - F.lit(spec.period) * F.col("lag")
    return (anchors.select("weekOf", "anchor", lag)
            .select("weekOf", F.col("lag").cast("int"),
                    (end - spec.period + 1).cast("int").alias("window_start"),
                    end.cast("int").alias("window_end")))


def day_window_map(calendar: DataFrame, hi: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each (weekOf, lag) window exploded into its days: day, w, lag, primary.

    ``w`` is the week number (0 = latest).  ``primary`` is true on exactly
    one row per day, so that a line joined to all its windows can still be
    counted once.  The table has period x lags rows per week.
    """
    exploded = calendar.select(
        F.explode(F.sequence(F.col("window_start"), F.col("window_end"))).alias("day"),
        F.expr(f"CAST(({hi} - weekOf) DIV {spec.period} AS INT)").alias("w"),
        F.col("lag"))
    first = Window.partitionBy("day").orderBy("w", "lag")
    return exploded.withColumn("primary", F.row_number().over(first) == 1)


USABLE_WEEKS_SQL = """
SELECT min(day) AS lo, max(day) AS hi, CAST(floor((max(day) - min(day) + 1) / 7) - 3 AS INT) AS weeks
FROM purchase_lines
"""

WEEK_ANCHOR_DAYS_SQL = """
WITH b AS (SELECT min(day) AS lo, max(day) AS hi FROM purchase_lines),
w AS (SELECT CAST(hi - 7 * i AS INT) AS weekOf
      FROM b, range(0, CAST(floor((hi - lo + 1) / 7) - 3 AS BIGINT)) AS t(i)),
days AS (SELECT DISTINCT day FROM purchase_lines)
SELECT weekOf, max(day) AS anchor FROM w JOIN days ON day <= weekOf GROUP BY weekOf
"""

LAG_WINDOW_CALENDAR_SQL = """
WITH a AS (""" + WEEK_ANCHOR_DAYS_SQL + """)
SELECT weekOf, CAST(lag AS INT) AS lag, CAST(anchor - 7 * lag - 6 AS INT) AS window_start,
       CAST(anchor - 7 * lag AS INT) AS window_end
FROM a, range(0, 4) AS t(lag)
"""
