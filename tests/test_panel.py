import pytest
from pyspark.sql import functions as F

from basketweave.operators import household
from basketweave.operators.calendar import usable_weeks, week_anchor_days
from basketweave.plans.panel import build_basic_panel, build_enriched_panel, single_lag_flag
from tests.fixtures import NINE_ROW_FEATURES, NINE_ROW_PANEL, NINE_ROWS, make_lines


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


PANEL_COLS = ["household_key", "numBaskets", "weekOf", "eggPurchase_week0", "eggPurchase_week1",
              "eggPurchase_week2", "eggPurchase_week3"]


def test_nine_row_panel_uses_last_selling_day_as_anchor(spark):
    lines = make_lines(spark, NINE_ROWS)
    assert rows_of(week_anchor_days(lines), ["weekOf", "anchor"]) == [(29, 27), (36, 36)]
    assert rows_of(build_basic_panel(lines), PANEL_COLS) == sorted(NINE_ROW_PANEL)


def test_nine_row_household_features(spark):
    lines = make_lines(spark, NINE_ROWS)
    enriched = build_enriched_panel(lines).where(F.col("weekOf") == 36)
    got = {r["household_key"]: (r["marital_status_code"], r["avgBasketLoyaltyDiscount"], r["avgSpendAmtPerBasket"])
           for r in enriched.collect()}
    assert got == NINE_ROW_FEATURES
    assert {r["week"] for r in build_enriched_panel(lines).collect()} == {"Week of 36", "Week of 29"}
    first = {r["household_key"]: r["marital_status_code"] for r in household.first_demographics(lines).collect()}
    assert first == {1: "B", 2: None, 3: "U"}
    disc = {r["household_key"]: r["avgBasketLoyaltyDiscount"] for r in household.avg_basket_discount(lines).collect()}
    assert disc == {1: 0.5, 2: 0.0, 3: 0.5}
    spend = {r["household_key"]: r["avgSpendAmtPerBasket"]
             for r in household.avg_nontarget_basket_spend(lines).collect()}
    assert spend == {1: 4.5, 2: None, 3: 5.5}


def test_short_data_gives_an_empty_panel_with_all_columns(spark):
    lines = make_lines(spark, [r for r in NINE_ROWS if r[3] <= 20])
    assert usable_weeks(lines).first()["weeks"] <= 0
    panel = build_basic_panel(lines)
    assert panel.columns == PANEL_COLS and panel.count() == 0
    assert build_enriched_panel(lines).count() == 0


def test_variant_spellings_are_not_target_lines(spark):
    # Made-up lines whose commodity only resembles the target.
    rows = [(i + 1, 7, 70 + i, d, item, 1.0, 0.0, None)
            for i, (d, item) in enumerate([(1, "Eggs"), (2, "EGGS "), (3, " eggs"), (4, "EGG"), (5, "EGGS\t"),
                                           (30, "EGGS"), (35, None)])]
    lines = make_lines(spark, rows)
    panel = build_basic_panel(lines)
    flags = {r["weekOf"]: [r[f"eggPurchase_week{k}"] for k in range(4)] for r in panel.collect()}
    assert flags[35] == [1, 0, 0, 0]
    assert single_lag_flag(lines, 1).first()["eggPurchase_week1"] == 0


def test_panel_rows_equal_households_times_weeks(spark, small_dir):
    from basketweave import jobs
    lines = jobs.lines_of(spark, small_dir)
    weeks = usable_weeks(lines).first()["weeks"]
    panel = build_basic_panel(lines)
    households = lines.select("household_key").distinct().count()
    assert panel.count() == households * weeks
    assert panel.select("household_key", "weekOf").distinct().count() == households * weeks


@pytest.mark.parametrize("k", [1, 2, 3])
def test_lag_k_equals_label_k_weeks_earlier_where_anchors_align(spark, small_dir, k):
    from basketweave import jobs
    lines = jobs.lines_of(spark, small_dir)
    panel = build_basic_panel(lines).join(week_anchor_days(lines), "weekOf")
    earlier = panel.select("household_key", (F.col("weekOf") + 7 * k).alias("weekOf"),
                           (F.col("anchor") + 7 * k).alias("anchor"), F.col("eggPurchase_week0").alias("then"))
    joined = panel.join(earlier, ["household_key", "weekOf", "anchor"])
    assert joined.count() > 0
    assert joined.where(F.col(f"eggPurchase_week{k}") != F.col("then")).count() == 0
