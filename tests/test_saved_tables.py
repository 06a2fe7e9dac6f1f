"""Jobs that write: one current table per folder, models found by id, forecasts as fitted by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketweave import jobs
from basketweave.plans.refresh import loaded_between
from basketweave.plans.panel import build_basic_panel
from basketweave.sources.tables import current_table
from tests.compare import canonical
from tests.fixtures import NINE_ROWS, make_lines
from tests.test_models import FEATURES, newton
from tests.test_plans import plan_text


def test_a_second_build_replaces_the_panel_and_a_stopped_one_does_not(spark, scratch_dir):
    out = f"{scratch_dir}/panel"
    assert current_table(spark, out) is None
    # Made-up delivery: household 7 appears only in the second one.
    later = make_lines(spark, NINE_ROWS + [(10, 7, 70, 36, "EGGS", 2.0, 0.0, None)])
    for name, lines in (("first", make_lines(spark, NINE_ROWS)), ("second", later)):
        lines.write.parquet(f"{scratch_dir}/{name}/purchase_lines.parquet")
        jobs.build_basic_panel(spark, f"{scratch_dir}/{name}", out)
        assert canonical(current_table(spark, out).toPandas()) == canonical(build_basic_panel(lines).toPandas())
    # What a stopped build leaves behind: a table that was never named as current.
    build_basic_panel(later).limit(1).write.parquet(f"{out}/table-3-stopped")
    assert current_table(spark, out).count() == build_basic_panel(later).count()


def test_a_trained_model_is_found_by_its_id(spark, small_dir, scratch_dir):
    terms = {r["term"]: r["estimate"] for r in jobs.train_model_from_spec(spark, small_dir, model_dir=scratch_dir).collect()}
    scored = jobs.score_and_save(spark, small_dir, model_dir=scratch_dir)
    panel = jobs._basic(spark, small_dir).toPandas()
    x = terms["(Intercept)"] + sum(terms[c] * panel[c].astype(float) for c in terms if c != "(Intercept)")
    assert np.allclose(sorted(r["predictions"] for r in scored.collect()), sorted(1 / (1 + np.exp(-x))), atol=1e-12)
    classes = jobs.forecast_and_save(spark, small_dir, model_dir=scratch_dir, decision_rule=0.2)
    assert {r["predictions"] for r in classes.select("predictions").distinct().collect()} <= {0.0, 1.0}
    with pytest.raises(ValueError, match="nobody"):
        jobs.score_and_save(spark, small_dir, "nobody", model_dir=scratch_dir)


def test_holdout_and_submission_match_a_newton_fit(spark, small_dir):
    split = jobs.split_panel_and_save(spark, small_dir).toPandas()
    train, test = split[split.split == "train"], split[split.split == "test"]

    def matrix(rows, columns):
        return np.column_stack([np.ones(len(rows))] + [rows[c].astype(float) for c in columns])

    b, _ = newton(matrix(train, FEATURES), train.eggPurchase_week0.astype(float).values)
    p, y = 1 / (1 + np.exp(-matrix(test, FEATURES) @ b)), test.eggPurchase_week0.values
    got = jobs.holdout_evaluation(spark, small_dir).first()
    assert (got["train_households"], got["test_households"], got["test_rows"]) == (
        train.household_key.nunique(), test.household_key.nunique(), len(test))
    assert got["accuracy"] == pytest.approx(np.mean((p >= 0.5) == (y == 1)))
    assert got["brier"] == pytest.approx(np.mean((p - y) ** 2), rel=1e-8)

    latest = split[split.weekOf == split.weekOf.max()]
    shifted = ["eggPurchase_week0", "eggPurchase_week1", "eggPurchase_week2", "numBaskets"]
    want = dict(zip(latest.household_key, 1 / (1 + np.exp(-matrix(latest, shifted) @ b))))
    submission = {r["household_key"]: r["probability"] for r in jobs.final_forecast_submission(spark, small_dir).collect()}
    assert submission == pytest.approx(want, rel=1e-7)


def test_the_latest_week_alone_is_built(spark, small_dir):
    latest = jobs.latest_week_rows(spark, small_dir)
    text = plan_text(latest)
    assert "scalar-subquery" not in text and "Subquery scalar" not in text
    assert latest.select("weekOf").distinct().count() == 1


def test_the_load_time_filter_reaches_the_scan(spark, small_dir):
    lines = jobs.lines_of(spark, small_dir).unpersist()  # other tests keep the same lines in memory, which hides the scan
    low, high = lines.agg(F.min(F.unix_micros("loaded_at")), F.max(F.unix_micros("loaded_at"))).first()
    found = loaded_between(lines, low + 1, high)
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    pushed = scan.metadata().apply("PushedFilters")  # whole, where a printed plan is cut short
    assert "LessThan(loaded_at" in pushed and "GreaterThanOrEqual(loaded_at" in pushed
    micros = F.unix_micros("loaded_at")
    assert found.count() == lines.where((micros > low) & (micros < high)).count()
