import math

import pytest
from pyspark.sql import functions as F

from basketweave.operators import evaluate
from basketweave.operators.sketches import approx_dataset_cardinalities, top_items
from basketweave.operators.profile import dataset_cardinalities
from basketweave import jobs

SCORED_DDL = "run_id string, row_num bigint, household_key bigint, predictions double, target double"


def test_metric_edge_cases(spark):
    # Scores (0.5, 0.2, 0.9, null) with labels (1, 1, 0, 0) at rule 0.5.
    df = spark.createDataFrame([("r", 1, 1, 0.5, 1.0), ("r", 2, 2, 0.2, 1.0), ("r", 3, 3, 0.9, 0.0),
                                ("r", 4, 4, None, 0.0)], SCORED_DDL)
    classes = [r["class"] for r in evaluate.threshold_classes(df).orderBy("row_num").collect()]
    assert classes == [1, 0, 1, None]
    acc = evaluate.accuracy(df).first()
    assert (acc["rows"], acc["correct"], acc["accuracy"]) == (4, 1, 0.25)
    assert evaluate.brier_score(df).first()["brier"] is None
    complete = evaluate.brier_score(df.where("row_num < 4")).first()["brier"]
    assert complete == pytest.approx(1.7 / 3)
    cm = {(r["predicted"], r["actual"]): r["n"] for r in evaluate.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 0, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    fn = evaluate.false_negatives(df).collect()
    assert [r["row_num"] for r in fn] == [2]


def test_confusion_cells_sum_to_scored_rows(spark, sf_dir):
    saved = jobs.saved_of(spark, sf_dir)
    cm = evaluate.confusion_matrix(saved).groupBy("run_id").agg(F.sum("n").alias("cells"))
    scored = (saved.where(F.col("predictions").isNotNull() & F.col("target").isNotNull())
              .groupBy("run_id").count())
    for r in cm.join(scored, "run_id", "left").collect():
        assert r["cells"] == (r["count"] or 0)
    assert evaluate.confusion_matrix(saved).groupBy("run_id").count().where("count != 4").count() == 0


def test_segment_accuracy_overall_is_weighted_mean(spark, sf_dir):
    df = jobs.segment_accuracy(spark, sf_dir).collect()
    runs = {r["run_id"] for r in df}
    for run in runs:
        seg = [r for r in df if r["run_id"] == run and r["has_demographics"] is not None]
        overall = [r for r in df if r["run_id"] == run and r["has_demographics"] is None][0]
        assert sum(r["rows"] for r in seg) == overall["rows"]
        assert sum(r["rows"] * r["accuracy"] for r in seg) / overall["rows"] == pytest.approx(overall["accuracy"])


def test_histogram_puts_maximum_in_last_bin_and_constant_in_first(spark):
    df = spark.createDataFrame([("a", i, 1, float(i), 0.0) for i in range(31)]
                               + [("b", 1, 1, 0.3, 0.0), ("b", 2, 2, 0.3, 0.0)], SCORED_DDL)
    h = {(r["run_id"], r["bin"]): r["n"] for r in evaluate.score_histogram(df).collect()}
    assert h[("a", 30)] == 2 and sum(v for (run, _), v in h.items() if run == "a") == 31
    assert h == {**{k: v for k, v in h.items() if k[0] == "a"}, ("b", 1): 2}


def test_approximate_cardinalities_within_five_percent(spark, odd_dir):
    lines = jobs.lines_of(spark, odd_dir)
    exact = dataset_cardinalities(lines).first()
    approx = approx_dataset_cardinalities(lines).first()
    assert approx["lines"] == exact["lines"]
    for c in ("households", "baskets", "products"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_top_products_are_the_exact_ones(spark, odd_dir):
    lines = jobs.lines_of(spark, odd_dir).repartition(7)
    exact = lines.where("product_id IS NOT NULL").groupBy("product_id").count().collect()
    want = sorted(((-r["count"], r["product_id"]) for r in exact))[:20]
    assert [(-r["frequency"], r["product_id"]) for r in top_items(lines, "product_id").collect()] == want


def test_top_items_of_equally_frequent_values(spark):
    got = top_items(spark.range(5000).withColumnRenamed("id", "item"), "item").collect()
    assert [(r["item"], r["frequency"]) for r in got] == [(i, 1) for i in range(20)]


def test_any_number_of_runs_is_compared_whatever_their_names(spark):
    # Made-up scores: run k is right on rows below k; two names differ in case only.
    names = ["A", "a"] + [f"r{i:02}" for i in range(58)]
    rows = [(n, i, i, 0.9 if i < k else 0.1, 1.0) for k, n in enumerate(names) for i in range(60)]
    got = evaluate.compare_models(spark.createDataFrame(rows, "run_id string, row_num long, household_key long, predictions double, target double"))
    found = {(r["run_a"], r["run_b"]): r for r in got.collect()}
    assert len(found) == 60 * 59 // 2
    assert found["A", "a"]["rows"] == 60 and found["A", "a"]["difference"] == pytest.approx(1 / 60)


def test_decision_rule_by_hand(spark):
    # Made-up scores. Best F1 at 0.4: two of two buyers, one other; three of the four pairs are in order.
    rows = [("x", 0.9, 1.0), ("x", 0.6, 0.0), ("x", 0.4, 1.0), ("x", 0.1, 0.0), ("x", None, 1.0), ("y", 0.5, 1.0)]
    got = evaluate.choose_decision_rule(spark.createDataFrame(rows, "run_id string, predictions double, target double")).collect()
    assert [tuple(r) for r in got] == [("x", 0.75, 0.4, pytest.approx(0.8), pytest.approx(2 / 3), 1.0)]


def test_ordinal_rank_matches_sorting_with_a_hot_tie_group(spark):
    from basketweave.operators.profile import ordinal_rank
    # Made-up frequencies: most items share frequency 1, a few are frequent.
    rows = [(i, 1 if i % 10 else 50 + i % 7) for i in range(5000)]
    df = spark.createDataFrame(rows, "product_id long, frequency long").repartition(6)
    got = {r["product_id"]: r["rank"] for r in ordinal_rank(df, [F.desc("frequency"), F.asc("product_id")]).collect()}
    want = {p: k + 1 for k, (p, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want
