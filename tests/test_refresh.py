import glob
import os

from pyspark.sql import functions as F

from basketweave import jobs
from basketweave.plans.panel import build_basic_panel
from basketweave.plans.refresh import PanelRefresh, load_cutoffs
from tests.compare import canonical


def test_each_run_equals_a_full_build_over_lines_loaded_so_far(spark, small_dir, scratch_dir):
    lines = jobs.lines_of(spark, small_dir).cache()
    refresh = PanelRefresh(spark, scratch_dir, buckets=8)
    cutoffs = load_cutoffs(lines, 3)
    actions = []
    for c in cutoffs:
        actions.append(refresh.run(lines, c)["action"])
        loaded = lines.where(F.unix_micros(F.col("loaded_at")) < c)
        assert canonical(refresh.panel().toPandas()) == canonical(build_basic_panel(loaded).toPandas())
    assert actions[0] == "rebuild"
    assert refresh.run(lines, cutoffs[-1])["action"] == "none"
    assert refresh.last_cutoff() == cutoffs[-1]


def test_late_lines_inside_the_range_merge_only_their_households(spark, small_dir, scratch_dir):
    lines = jobs.lines_of(spark, small_dir).cache()
    last = lines.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    refresh = PanelRefresh(spark, scratch_dir, buckets=8)
    # Everything but one household's lines of the latest load day first, then those.
    late_house = lines.orderBy(F.desc("loaded_at")).first()["household_key"]
    cut = last - 6 * 3600 * 1_000_000
    early = lines.where((F.unix_micros("loaded_at") < cut) | (F.col("household_key") != late_house))
    refresh.run(early.withColumn("loaded_at", F.timestamp_micros(F.lit(cut - 1))), cut)
    done = refresh.run(lines.where((F.unix_micros("loaded_at") >= cut) & (F.col("household_key") == late_house)),
                       last + 1)
    assert canonical(refresh.panel().toPandas()) == canonical(build_basic_panel(lines).toPandas())
    assert done["action"] in ("merge", "rebuild")


def test_a_run_stopped_before_its_log_entry_is_redone_cleanly(spark, small_dir, scratch_dir):
    lines = jobs.lines_of(spark, small_dir).cache()
    refresh = PanelRefresh(spark, scratch_dir, buckets=8)
    cutoffs = load_cutoffs(lines, 2)
    refresh.run(lines, cutoffs[0])
    refresh.run(lines, cutoffs[1])
    # Drop the last log entry, as if the job stopped just before committing it.
    import pyarrow.parquet as pq
    entries = [p for p in glob.glob(os.path.join(scratch_dir, "log", "*.parquet")) if pq.read_table(p).num_rows]
    os.remove(max(entries, key=lambda p: pq.read_table(p).column("run")[0].as_py()))
    assert refresh.last_cutoff() == cutoffs[0]
    assert refresh.run(lines, cutoffs[1])["action"] == "rebuild"
    assert canonical(refresh.panel().toPandas()) == canonical(build_basic_panel(lines).toPandas())


def test_compacted_state_gives_the_same_panel(spark, small_dir, scratch_dir):
    lines = jobs.lines_of(spark, small_dir).cache()
    refresh = PanelRefresh(spark, scratch_dir, buckets=4, compact_every=2)
    cutoffs = load_cutoffs(lines, 5)
    for c in cutoffs:
        refresh.run(lines, c)
    assert [e["snapshot"] for e in refresh.log()] == [0, 2, 2, 4, 4]
    assert canonical(refresh.panel().toPandas()) == canonical(build_basic_panel(lines).toPandas())


def test_a_late_line_on_a_known_day_is_merged_into_its_bucket(spark, scratch_dir):
    import datetime as dt
    from basketweave.plans.refresh import to_micros
    from tests.fixtures import NINE_ROWS, T0, make_lines
    # Made-up late line: household 2 buys the target on day 36, which already has sales.
    rows = NINE_ROWS + [(10, 2, 22, 36, "EGGS", 2.0, 0.0, None)]
    lines = make_lines(spark, rows)
    first = to_micros((T0 + dt.timedelta(days=36, minutes=9, seconds=30)).replace(tzinfo=dt.timezone.utc))
    last = to_micros((T0 + dt.timedelta(days=37)).replace(tzinfo=dt.timezone.utc))
    refresh = PanelRefresh(spark, scratch_dir, buckets=4)
    assert refresh.run(lines, first)["action"] == "rebuild"
    assert canonical(refresh.panel().toPandas()) == canonical(
        build_basic_panel(make_lines(spark, NINE_ROWS)).toPandas())
    assert refresh.run(lines, last)["action"] == "merge"
    assert canonical(refresh.panel().toPandas()) == canonical(build_basic_panel(lines).toPandas())
