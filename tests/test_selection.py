"""Joint fits, segmented models, the selection report, and the panel checks on damaged panels."""

import pytest
from pyspark.sql import functions as F

from basketweave import jobs
from basketweave.functions.formula import Term
from basketweave.operators.calendar import week_anchor_days
from basketweave.plans.joint_fits import JointFits
from basketweave.plans.panel import build_basic_panel
from basketweave.plans.selection import stepwise_aic
from basketweave.plans.training import complete_rows, factor_levels_of, feature_cells, fit_logistic

LABEL, LAG = "eggPurchase_week0", "eggPurchase_week1"


@pytest.fixture(scope="module")
def split(spark, small_dir):
    panel = jobs._split_table(jobs._enriched(spark, small_dir), jobs.lines_of(spark, small_dir), jobs.job_dir(spark, "tested"))[0]
    return panel.where("split = 'train'"), panel.where("split = 'test'")


def test_joint_fits_equal_single_ones(split):
    terms = (Term(LAG, False), Term("numBaskets", False), Term("copied", False), Term("age_desc", True))
    rows = split[0].withColumn("copied", 2 * F.col("numBaskets"))  # tells nothing that numBaskets doesn't
    columns = [t.column for t in terms]
    cells = feature_cells(complete_rows(rows, [LABEL, *columns]), LABEL, columns).cache()
    levels = {"age_desc": factor_levels_of(cells, "age_desc")}
    models = [terms[:1], terms[:2], terms[:3], (terms[0], terms[3]), ()]
    want = [fit_logistic(cells, LABEL, m, levels, keep_model=False).aic for m in models]
    assert JointFits(cells, terms, levels).aics(models) == pytest.approx(want, rel=1e-8)


def test_segments_add_up_and_choose_as_single_searches(spark, small_dir, split):
    rows = {(r["model"], r["segment"]): r for r in jobs.segmented_model(spark, small_dir).collect()}
    parts = [rows["segmented", s] for s in ("with_demographics", "without_demographics")]
    whole, pooled = rows["segmented", "all"], rows["pooled", "all"]
    assert sum(p["test_rows"] for p in parts) == whole["test_rows"] == pooled["test_rows"] == split[1].count()
    assert whole["accuracy"] == pytest.approx(sum((p["accuracy"] or 0) * p["test_rows"] for p in parts) / whole["test_rows"])
    without = F.col("marital_status_code").isNull()
    for found, train in ((parts[1], split[0].where(without)), (pooled, split[0])):
        alone = stepwise_aic(train, LABEL, [LAG], jobs.NON_DEMOGRAPHIC_TERMS)
        assert found["terms"] == " + ".join(t.column for t in alone.terms)
        assert found["aic"] == pytest.approx(alone.trace[-1][3])


def test_selection_report_agrees_with_its_parts(spark, small_dir, split):
    report = {(r["section"], r["metric"]): r["value"] for r in jobs.model_selection_report(spark, small_dir).collect()}
    holdout = jobs.holdout_evaluation(spark, small_dir).first()
    assert report["logistic", "lags_baskets_holdout_accuracy"] == pytest.approx(holdout["accuracy"])
    assert report["logistic", "lags_baskets_holdout_brier"] == pytest.approx(holdout["brier"])
    assert report["split", "train_households"] == holdout["train_households"]
    assert report["selection", "pooled_all_test_rows"] == split[1].count()
    assert report["forecast", "households"] == holdout["train_households"] + holdout["test_households"]
    assert {s for s, _ in report} == {"profile", "split", "logistic", "selection", "trees", "forecast"}
