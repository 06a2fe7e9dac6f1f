"""Retraining against single fits, with formulas that can't be fitted."""

import pytest
from pyspark.sql import functions as F

from basketweave import jobs
from basketweave.plans.retrain import retrain_models
from basketweave.plans.training import fit_formula
from basketweave.sources.tables import current_table

GOOD, RARE = "eggPurchase_week0 ~ eggPurchase_week1 + numBaskets", "eggPurchase_week0 ~ eggPurchase_week1 + avgSpendAmtPerBasket"


@pytest.fixture(scope="module")
def panel(spark, small_dir):
    return jobs.point_in_time_panel(spark, small_dir)


def test_labels_of_the_latest_week_change_no_fit(spark, panel, scratch_dir):
    latest = panel.agg(F.max("weekOf")).first()[0]
    other = panel.withColumn("eggPurchase_week0", F.when(F.col("weekOf") == latest, 1 - F.col("eggPurchase_week0")).otherwise(F.col("eggPurchase_week0")))
    found = []
    for i, rows in enumerate((panel, other)):
        retrain_models(rows, {"m": GOOD}, f"{scratch_dir}/{i}").collect()
        found.append({r["term"]: r["estimate"] for r in current_table(spark, f"{scratch_dir}/{i}/m/coefficients").collect()})
    assert found[0] == pytest.approx(found[1], rel=1e-9)


def test_without_past_weeks_nothing_is_fitted(panel, scratch_dir):
    one_week = panel.where("weekOf = (SELECT 0)")
    assert [tuple(r) for r in retrain_models(one_week, {"m": GOOD}, scratch_dir).collect()] == [("m", 0, None, False)]
