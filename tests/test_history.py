"""Features as known at the time, the forecast store and commodity rates on made-up lines."""

import random

import pandas as pd
import pytest

from basketweave import jobs
from basketweave.operators.timing import repurchase_timing
from basketweave.plans.commodities import leading_commodities, repeat_rate_by_commodity
from basketweave.plans.forecast_store import FORECASTS, ForecastStore
from basketweave.plans.point_in_time import POINT_IN_TIME_PANEL_SQL, point_in_time_panel
from tests.compare import canonical, duck
from tests.fixtures import NINE_ROWS, make_lines

KEYS = ["household_key", "weekOf"]


def made_up_lines(seed):
    """Lines of a few households, with baskets that go on for days, returns, closed days and lines without a basket."""
    rng = random.Random(seed)
    days = [d for d in range(1, 80) if d % 9] + [80]
    return [(i, rng.randint(1, 5), rng.choice([None, *range(1, 30)]), rng.choice(days), rng.choice(["EGGS", "Eggs", "MILK", None]),
             rng.choice([2.5, -1.25, 3.0]), rng.choice([0.0, 0.5]), None) for i in range(1, 150)] + [(150, 1, 1, 80, "MILK", 1.0, 0.0, None), (151, 9, None, 1, "MILK", 1.0, 0.0, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_point_in_time_panel_matches_its_sql_definition(spark, small_dir, folder):
    data_dir = small_dir.replace("sf0.001", folder)
    got = jobs.point_in_time_panel(spark, data_dir).toPandas()
    want = duck(data_dir).execute(POINT_IN_TIME_PANEL_SQL).df()
    assert list(got.columns) == list(want.columns)
    got, want = (d.sort_values(KEYS).reset_index(drop=True) for d in (got, want))
    pd.testing.assert_frame_equal(got, want, check_dtype=False, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("seed", range(2))
def test_later_lines_change_only_the_label(spark, seed):
    rows = made_up_lines(seed)
    before = point_in_time_panel(make_lines(spark, rows)).toPandas().set_index(KEYS)
    # Made-up purchases in the last label week, on days that had sales before.
    days = sorted({r[3] for r in rows if r[3] > 73})
    later = [(200 + i, h, b, days[i % len(days)], item, 9.0, 1.0, None) for i, (h, b, item) in enumerate([(1, 1, "MILK"), (2, 77, "EGGS"), (3, None, "EGGS")])]
    after = point_in_time_panel(make_lines(spark, rows + later)).toPandas().set_index(KEYS).loc[before.index]
    latest = before.index.get_level_values("weekOf") == 80
    pd.testing.assert_frame_equal(before[latest].drop(columns="eggPurchase_week0"), after[latest].drop(columns="eggPurchase_week0"))
    pd.testing.assert_frame_equal(before[~latest], after[~latest])


def test_jobs_on_no_lines_and_on_too_few_days(spark):
    empty = make_lines(spark, [])
    short = make_lines(spark, NINE_ROWS[:3])
    assert point_in_time_panel(empty).count() == point_in_time_panel(short).count() == 0
    assert repurchase_timing(empty).count() == repeat_rate_by_commodity(empty).count() == leading_commodities(empty).count() == 0
    rates = {r["commodity_desc"]: tuple(r)[1:] for r in repeat_rate_by_commodity(short).collect()}
    assert rates == {"EGGS": (0, None, 0, 0, None), "APPLES": (0, None, 0, 0, None)}
    assert [tuple(r) for r in leading_commodities(short).collect()] == [("APPLES", 0, 0, 0.0, None)]


def test_repeated_lines_change_no_timing(spark):
    rows = made_up_lines(5)
    once, twice = (canonical(repurchase_timing(make_lines(spark, r)).toPandas()) for r in (rows, rows + rows[::2]))
    assert once == twice
    eggs = {(r[1], r[3]) for r in rows if r[4] == "EGGS"}
    assert sum(r[1] for r in once) == len(eggs) - len({h for h, _ in eggs})


def test_the_target_repeats_as_in_the_transition_rates(spark, small_dir):
    rates = {r["commodity_desc"]: r["repeat_rate"] for r in jobs.repeat_rate_by_commodity(spark, small_dir).collect()}
    known = jobs.lag_transition_rates(spark, small_dir).where("lag = 1 AND lag_value = 1 AND label = 1").first()
    assert rates["EGGS"] == pytest.approx(known["rate"])


def test_a_second_update_changes_no_forecast(spark, small_dir, scratch_dir):
    first = jobs.update_forecast_store(spark, small_dir, scratch_dir).toPandas()
    again = jobs.update_forecast_store(spark, small_dir, scratch_dir).toPandas()
    assert canonical(first) == canonical(again)


def test_the_store_replaces_by_model_and_week_and_survives_a_stop(spark, scratch_dir):
    store = ForecastStore(spark, f"{scratch_dir}/store")
    assert store.is_empty() and store.read().count() == 0
    store.replace(spark.createDataFrame([("a", 7, 1, 0.5), ("a", 7, 2, 0.5), ("a", 14, 1, 0.25), ("007", 7, 1, None)], FORECASTS))
    store.replace(spark.createDataFrame([("a", 7, 3, 0.75)], FORECASTS))
    want = {("a", 7, 3, 0.75), ("a", 14, 1, 0.25), ("007", 7, 1, None)}
    assert {tuple(r) for r in store.read().collect()} == want
    # What a stopped write leaves behind: rows that the log never named.
    spark.createDataFrame([("a", 14, 1, 0.99)], FORECASTS).write.parquet(f"{scratch_dir}/store/forecasts/write=stopped")
    assert {tuple(r) for r in store.read().collect()} == want
