"""Evaluation of scored rows: classes, accuracy, Brier score, confusion
counts, segment and pairwise comparisons, and equal-width histograms.

Inputs have a probability column and an outcome column (0.0 / 1.0), and are
grouped by a run column; all metrics of a run come from one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.functions.columns import threshold_class
from basketweave.operators.running import running_sums

RULE = 0.5


def _correct(p: Column, y: Column, rule: float) -> Column:
    """True when the class at ``rule`` equals the outcome; never true when either is null."""
    return F.coalesce(threshold_class(p, rule).cast("double") == y, F.lit(False))


def threshold_classes(scored: DataFrame, rule: float = RULE, p: str = "predictions") -> DataFrame:
    """run_id, row_num, household_key and class = 1 if p >= rule, 0 below, null if p is null."""
    return scored.select("run_id", "row_num", "household_key",
                         threshold_class(F.col(p), rule).alias("class"))


THRESHOLD_CLASSES_SQL = """
SELECT run_id, row_num, household_key,
       CASE WHEN predictions IS NULL THEN NULL WHEN predictions >= 0.5 THEN 1 ELSE 0 END AS class
FROM saved_predictions
"""


def false_negatives(scored: DataFrame, rule: float = RULE) -> DataFrame:
    """Rows predicted 0 at ``rule`` whose outcome is 1."""
    miss = (threshold_class(F.col("predictions"), rule) == 0) & (F.col("target") == 1.0)
    return scored.where(miss).select("run_id", "row_num", "household_key", "predictions")


FALSE_NEGATIVES_SQL = """
SELECT run_id, row_num, household_key, predictions FROM saved_predictions
WHERE predictions < 0.5 AND target = 1.0
"""


def accuracy(scored: DataFrame, rule: float = RULE, by: str = "run_id") -> DataFrame:
    """Per run: rows, correct rows (a null class or outcome is wrong) and their share."""
    correct = _correct(F.col("predictions"), F.col("target"), rule)
    return (scored.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(correct, 1)).alias("correct"))
            .select(by, "rows", "correct",
                    F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")).alias("accuracy")))


ACCURACY_SQL = """
SELECT run_id, count(*) AS rows,
       count(*) FILTER (WHERE (CASE WHEN predictions >= 0.5 THEN 1.0 ELSE 0.0 END) = target
                        AND predictions IS NOT NULL) AS correct,
       (count(*) FILTER (WHERE (CASE WHEN predictions >= 0.5 THEN 1.0 ELSE 0.0 END) = target
                         AND predictions IS NOT NULL))::DOUBLE / count(*) AS accuracy
FROM saved_predictions GROUP BY run_id
"""


def brier_score(scored: DataFrame, by: str = "run_id") -> DataFrame:
    """Per run: rows and mean (p - y)^2, null when any row lacks p or y."""
    err = F.pow(F.col("predictions") - F.col("target"), 2)
    return (scored.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.count(err).alias("_complete"),
                                   F.avg(err).alias("_brier"))
            .select(by, "rows", F.when(F.col("_complete") == F.col("rows"), F.col("_brier")).alias("brier")))


BRIER_SCORE_SQL = """
SELECT run_id, count(*) AS rows,
       CASE WHEN count((predictions - target) ^ 2) = count(*) THEN avg((predictions - target) ^ 2) END AS brier
FROM saved_predictions GROUP BY run_id
"""


def confusion_matrix(scored: DataFrame, rule: float = RULE, by: str = "run_id") -> DataFrame:
    """Per run always four rows (predicted, actual) in {0, 1}^2 with their counts."""
    cls = threshold_class(F.col("predictions"), rule)
    y = F.col("target")
    cells = [(pr, ac) for pr in (0, 1) for ac in (0, 1)]
    counts = scored.groupBy(by).agg(*[
        F.count(F.when((cls == pr) & (y == float(ac)), 1)).alias(f"n{pr}{ac}") for pr, ac in cells])
    return counts.select(by, F.inline(F.array(*[
        F.struct(F.lit(pr).alias("predicted"), F.lit(ac).alias("actual"), F.col(f"n{pr}{ac}").alias("n"))
        for pr, ac in cells])))


CONFUSION_MATRIX_SQL = """
WITH c AS (SELECT run_id, CASE WHEN predictions >= 0.5 THEN 1 ELSE 0 END AS predicted, CAST(target AS INT) AS actual
           FROM saved_predictions WHERE predictions IS NOT NULL AND target IS NOT NULL),
g AS (SELECT run_id, p.predicted, a.actual FROM (SELECT DISTINCT run_id FROM saved_predictions)
      CROSS JOIN (VALUES (0), (1)) AS p(predicted) CROSS JOIN (VALUES (0), (1)) AS a(actual))
SELECT g.run_id, g.predicted, g.actual, count(c.run_id) AS n
FROM g LEFT JOIN c USING (run_id, predicted, actual) GROUP BY 1, 2, 3
"""


def segment_accuracy(scored: DataFrame, segments: DataFrame, rule: float = RULE) -> DataFrame:
    """Accuracy per (run, has_demographics) plus the run's overall row (segment null).

    A household missing from ``segments`` counts as without demographics.
    The overall row is the rollup of the same counts, so it equals the
    rows-weighted mean of the segment accuracies.
    """
    joined = (scored.join(segments, "household_key", "left")
              .withColumn("has_demographics", F.coalesce(F.col("has_demographics"), F.lit(False))))
    correct = _correct(F.col("predictions"), F.col("target"), rule)
    rolled = (joined.rollup("run_id", "has_demographics")
              .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(correct, 1)).alias("correct"),
                   F.grouping("run_id").alias("_all_runs")))
    return (rolled.where(F.col("_all_runs") == 0)
            .select("run_id", "has_demographics", "rows",
                    F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")).alias("accuracy")))


SEGMENT_ACCURACY_SQL = """
WITH s AS (SELECT household_key, bool_or(marital_status_code IS NOT NULL) AS seg FROM purchase_lines GROUP BY 1),
j AS (SELECT p.run_id, coalesce(s.seg, false) AS has_demographics,
             (predictions IS NOT NULL AND (CASE WHEN predictions >= 0.5 THEN 1.0 ELSE 0.0 END) = target) AS ok
      FROM saved_predictions p LEFT JOIN s USING (household_key))
SELECT run_id, has_demographics, count(*) AS rows, count(*) FILTER (WHERE ok)::DOUBLE / count(*) AS accuracy
FROM j GROUP BY run_id, has_demographics
UNION ALL
SELECT run_id, NULL, count(*), count(*) FILTER (WHERE ok)::DOUBLE / count(*) FROM j GROUP BY run_id
"""


def compare_models(scored: DataFrame, rule: float = RULE) -> DataFrame:
    """For each pair of runs a < b: rows they share (same row_num and household)
    and each run's accuracy on exactly those rows.

    Runs stay rows, so their number and names don't matter: rows are joined on
    (row_num, household), and each pair is then one aggregate.
    """
    correct = _correct(F.col("predictions"), F.col("target"), rule)
    rows = scored.select("run_id", "row_num", "household_key", F.coalesce(correct, F.lit(False)).cast("int").alias("ok"))
    a, b = (rows.withColumnsRenamed({"run_id": f"run_{x}", "ok": f"ok_{x}"}) for x in "ab")
    counts = (a.join(b, ["row_num", "household_key"]).where("run_a < run_b").groupBy("run_a", "run_b")
              .agg(F.count(F.lit(1)).alias("rows"), F.avg("ok_a").alias("accuracy_a"), F.avg("ok_b").alias("accuracy_b")))
    return counts.withColumn("difference", F.col("accuracy_b") - F.col("accuracy_a"))


COMPARE_MODELS_SQL = """
WITH s AS (SELECT run_id, row_num, household_key,
                  coalesce(predictions IS NOT NULL AND (CASE WHEN predictions >= 0.5 THEN 1.0 ELSE 0.0 END) = target,
                           false)::INT AS ok
           FROM saved_predictions)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS rows,
       sum(a.ok)::DOUBLE / count(*) AS accuracy_a, sum(b.ok)::DOUBLE / count(*) AS accuracy_b,
       sum(b.ok)::DOUBLE / count(*) - sum(a.ok)::DOUBLE / count(*) AS difference
FROM s a JOIN s b ON a.row_num = b.row_num AND a.household_key = b.household_key AND a.run_id < b.run_id
GROUP BY 1, 2
"""


def _best_rules(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per group: auc, and decision_rule, f1, precision and recall at the rule with the best F1.

    Rows without probability or outcome are left out, as are groups without both outcomes.  Candidate rules are
    the group's distinct probabilities; of equally good ones the highest is taken.  Rows are first counted per
    distinct probability, and running sums over these, which may span tasks, give every candidate's counts.
    """
    cells = _usable(scored).groupBy(*by, "predictions").agg(F.sum("target").alias("yes"), F.sum(1 - F.col("target")).alias("no"))
    counts = running_sums(cells, by, [F.desc("predictions")], {"tp": "yes", "fp": "no"})
    totals = counts.groupBy(*by).agg(F.sum("yes").alias("buyers"), F.sum("no").alias("others")).where("buyers > 0 AND others > 0")
    counts = counts.join(F.broadcast(totals), by)  # a row per group
    f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("buyers"))
    best = F.max(F.struct(f1.alias("f1"), F.col("predictions").alias("rule"), (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                          (F.col("tp") / F.col("buyers")).alias("recall")))
    ahead = F.sum(F.col("no") * (F.col("tp") - F.col("yes") / 2) / F.col("buyers") / F.col("others"))
    return counts.groupBy(*by).agg(ahead.alias("auc"), best.alias("best")).select(
        *by, "auc", F.col("best.rule").alias("decision_rule"), "best.f1", "best.precision", "best.recall")


def _usable(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("predictions").isNotNull() & F.coalesce(~F.isnan("predictions") & F.col("target").isin(0.0, 1.0), F.lit(False)))


def choose_decision_rule(scored: DataFrame) -> DataFrame:
    """Per run: how well it ranks buyers above others (auc), and the rule with the best F1 (see :func:`_best_rules`)."""
    return _best_rules(scored, ["run_id"])


CHOOSE_DECISION_RULE_SQL = """
WITH s AS (SELECT run_id, predictions AS p, target AS y FROM saved_predictions
           WHERE predictions IS NOT NULL AND NOT isnan(predictions) AND target IN (0, 1)),
r AS (SELECT c.run_id, c.p, sum((s.p >= c.p AND y = 1)::INT) AS tp, sum((s.p >= c.p AND y = 0)::INT) AS fp, sum(y) AS n
      FROM (SELECT DISTINCT run_id, p FROM s) c JOIN s USING (run_id) GROUP BY c.run_id, c.p),
b AS (SELECT *, 2.0 * tp / (tp + fp + n) AS f1, row_number() OVER (PARTITION BY run_id ORDER BY 2.0 * tp / (tp + fp + n) DESC, p DESC) AS k FROM r),
a AS (SELECT x.run_id, avg(CASE WHEN x.p > z.p THEN 1.0 WHEN x.p = z.p THEN 0.5 ELSE 0.0 END) AS auc
      FROM s x JOIN s z ON x.run_id = z.run_id AND x.y = 1 AND z.y = 0 GROUP BY x.run_id)
SELECT run_id, auc, p AS decision_rule, f1, tp::DOUBLE / (tp + fp) AS precision, tp::DOUBLE / n AS recall
FROM b JOIN a USING (run_id) WHERE k = 1
"""


def rule_by_segment(scored: DataFrame, segments: DataFrame) -> DataFrame:
    """Per run and segment: its own best rule, and the share of its buyers that the run's one best rule finds.

    A household missing from ``segments`` counts as without demographics.
    """
    by = ["run_id", "has_demographics"]
    rows = scored.join(segments, "household_key", "left").withColumn("has_demographics", F.coalesce("has_demographics", F.lit(False)))
    common = choose_decision_rule(scored).select("run_id", F.col("decision_rule").alias("common"))
    buyers = _usable(rows).where("target = 1").join(F.broadcast(common), "run_id")  # a row per run
    found = buyers.groupBy(*by).agg(F.avg((F.col("predictions") >= F.col("common")).cast("int")).alias("common_recall"))
    return _best_rules(rows, by).join(found, by).select(*by, "decision_rule", "f1", "precision", "recall", "common_recall")


RULE_BY_SEGMENT_SQL = """
WITH k AS (""" + CHOOSE_DECISION_RULE_SQL + """),
g AS (SELECT household_key, bool_or(marital_status_code IS NOT NULL) AS d FROM purchase_lines GROUP BY 1),
s AS (SELECT run_id, coalesce(d, false) AS d, predictions AS p, target AS y FROM saved_predictions LEFT JOIN g USING (household_key)
      WHERE predictions IS NOT NULL AND NOT isnan(predictions) AND target IN (0, 1)),
r AS (SELECT c.run_id, c.d, c.p, sum((s.p >= c.p AND y = 1)::INT) AS tp, sum((s.p >= c.p AND y = 0)::INT) AS fp, sum(y) AS n, count(*) - sum(y) AS o
      FROM (SELECT DISTINCT run_id, d, p FROM s) c JOIN s USING (run_id, d) GROUP BY 1, 2, 3),
b AS (SELECT *, 2.0 * tp / (tp + fp + n) AS f1, row_number() OVER (PARTITION BY run_id, d ORDER BY 2.0 * tp / (tp + fp + n) DESC, p DESC) AS i FROM r WHERE n > 0 AND o > 0),
c AS (SELECT run_id, d, avg((p >= decision_rule)::INT) AS common_recall FROM s JOIN k USING (run_id) WHERE y = 1 GROUP BY 1, 2)
SELECT run_id, d AS has_demographics, p AS decision_rule, f1, tp::DOUBLE / (tp + fp) AS precision, tp::DOUBLE / n AS recall, common_recall
FROM b JOIN c USING (run_id, d) WHERE i = 1
"""


def equal_width_histogram(df: DataFrame, group: str, value: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins between each group's min and max of ``value``.

    bin = floor((x - lo) / width) + 1, capped at ``bins`` so the maximum
    falls in the last bin; a group with lo = hi puts everything in bin 1.
    Only bins with rows are returned.  NaN and null values are left out.
    """
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
    bounds = vals.groupBy(group).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    joined = vals.join(F.broadcast(bounds), group)  # one row per run
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    raw = F.floor((F.col(value) - F.col("_lo")) / width) + 1
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
    counted = (joined.withColumn("_w", width).groupBy(group, b.alias("bin"), "_lo", "_w")
               .agg(F.count(F.lit(1)).alias("n")))
    bin_lo = F.col("_lo") + (F.col("bin") - 1) * F.col("_w")
    return counted.select(group, "bin", bin_lo.alias("bin_lo"), (bin_lo + F.col("_w")).alias("bin_hi"), "n")


def score_histogram(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Per run, 30 equal-width bins of the non-null probabilities."""
    return equal_width_histogram(scored, "run_id", "predictions", bins)


SCORE_HISTOGRAM_SQL = """
WITH v AS (SELECT run_id, predictions AS x FROM saved_predictions WHERE predictions IS NOT NULL),
b AS (SELECT run_id, min(x) AS lo, max(x) AS hi FROM v GROUP BY run_id),
j AS (SELECT v.run_id, lo, (hi - lo) / 30.0 AS w,
             CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 30.0)) AS INT) + 1, 30) END AS bin
      FROM v JOIN b USING (run_id))
SELECT run_id, bin, lo + (bin - 1) * w AS bin_lo, lo + (bin - 1) * w + w AS bin_hi, count(*) AS n
FROM j GROUP BY run_id, bin, lo, w
"""


def false_negative_profile(scored: DataFrame, household_features: DataFrame, run_id: str,
                           variables, rule: float = RULE, bins: int = 30) -> DataFrame:
    """Histograms, over one run's missed buyers, of the score and household features."""
    missed = false_negatives(scored.where(F.col("run_id") == run_id), rule)
    joined = missed.join(household_features, "household_key", "left")
    long = joined.select(F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("x")) for v in variables])))
    return equal_width_histogram(long, "variable", "x", bins)


FALSE_NEGATIVE_PROFILE_SQL = """
WITH l AS (SELECT household_key, basket_id, commodity_desc,
                  CASE WHEN isnan(net_spend_amt) THEN NULL ELSE net_spend_amt END AS spend,
                  CASE WHEN isnan(loy_card_disc) THEN NULL ELSE loy_card_disc END AS disc FROM purchase_lines),
n AS (SELECT household_key, count(basket_id) AS numBaskets FROM l GROUP BY 1),
d AS (SELECT household_key, avg(t) AS avgBasketLoyaltyDiscount FROM (SELECT household_key, basket_id,
        coalesce(sum(disc), 0) AS t FROM l WHERE basket_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
s AS (SELECT household_key, avg(t) AS avgSpendAmtPerBasket FROM (SELECT household_key, basket_id,
        coalesce(sum(spend), 0) AS t FROM l WHERE basket_id IS NOT NULL
        AND commodity_desc IS DISTINCT FROM 'EGGS' GROUP BY 1, 2) GROUP BY 1),
m AS (SELECT f.predictions, n.numBaskets, d.avgBasketLoyaltyDiscount, s.avgSpendAmtPerBasket
      FROM saved_predictions f LEFT JOIN n USING (household_key) LEFT JOIN d USING (household_key)
      LEFT JOIN s USING (household_key)
      WHERE f.run_id = 'holdout_lags_baskets' AND f.predictions < 0.5 AND f.target = 1.0),
v AS (SELECT 'predictions' AS variable, predictions AS x FROM m
      UNION ALL SELECT 'numBaskets', CAST(numBaskets AS DOUBLE) FROM m
      UNION ALL SELECT 'avgBasketLoyaltyDiscount', avgBasketLoyaltyDiscount FROM m
      UNION ALL SELECT 'avgSpendAmtPerBasket', avgSpendAmtPerBasket FROM m),
vv AS (SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x)),
b AS (SELECT variable, min(x) AS lo, max(x) AS hi FROM vv GROUP BY 1),
j AS (SELECT vv.variable, lo, (hi - lo) / 30.0 AS w,
             CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 30.0)) AS INT) + 1, 30) END AS bin
      FROM vv JOIN b USING (variable))
SELECT variable, bin, lo + (bin - 1) * w AS bin_lo, lo + (bin - 1) * w + w AS bin_hi, count(*) AS n
FROM j GROUP BY variable, bin, lo, w
"""


def calibration_table(scored: DataFrame, bins: int = 10, by: str = "run_id") -> DataFrame:
    """Per run and probability bin of width 1 / ``bins`` over [0, 1]: rows, mean
    prediction and observed outcome rate, over rows with both present.

    A well calibrated run has mean prediction close to the observed rate in
    every bin; a probability of exactly 1 falls in the last bin.
    """
    rows = scored.where(F.col("predictions").isNotNull() & F.col("target").isNotNull())
    b = F.least(F.floor(F.col("predictions") * bins) + 1, F.lit(bins)).cast("int")
    return (rows.groupBy(by, b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("predictions").alias("mean_prediction"),
                 F.avg("target").alias("observed_rate"))
            .select(by, "bin", ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_lo"),
                    (F.col("bin") / F.lit(float(bins))).alias("bin_hi"), "rows", "mean_prediction", "observed_rate"))


CALIBRATION_TABLE_SQL = """
SELECT run_id, bin, (bin - 1) / 10.0 AS bin_lo, bin / 10.0 AS bin_hi, count(*) AS rows,
       avg(predictions) AS mean_prediction, avg(target) AS observed_rate
FROM (SELECT run_id, predictions, target, least(CAST(floor(predictions * 10) AS INT) + 1, 10) AS bin
      FROM saved_predictions WHERE predictions IS NOT NULL AND target IS NOT NULL)
GROUP BY run_id, bin
"""
