import numpy as np
import pytest
from pyspark.sql import functions as F

from basketweave import jobs
from basketweave.functions.formula import Term, parse_formula, validate_formula
from basketweave.plans import training
from basketweave.plans.kernel import kernel_regression
from basketweave.plans.selection import stepwise_aic

FEATURES = ["eggPurchase_week1", "eggPurchase_week2", "eggPurchase_week3", "numBaskets"]


def newton(X, y, iters=50):
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        b = b + np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
    p = 1 / (1 + np.exp(-X @ b))
    return b, -2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))


@pytest.fixture(scope="module")
def panel(spark, small_dir):
    return jobs._enriched(spark, small_dir).cache()


def test_logistic_fit_matches_newton(panel):
    fit = training.fit_logistic(panel, "eggPurchase_week0", FEATURES)
    pdf = panel.select("eggPurchase_week0", *FEATURES).toPandas()
    X = np.column_stack([np.ones(len(pdf))] + [pdf[c].astype(float).values for c in FEATURES])
    b, dev = newton(X, pdf["eggPurchase_week0"].astype(float).values)
    assert np.allclose([e for _, e in fit.terms], b, atol=1e-9)
    assert fit.deviance == pytest.approx(dev, rel=1e-10)
    assert fit.aic == pytest.approx(dev + 2 * len(b), rel=1e-10)


def test_an_aliased_column_leaves_aic_as_it_is(panel):
    plain = training.fit_logistic(panel, "eggPurchase_week0", FEATURES)
    doubled = panel.withColumn("again", 2 * F.col("numBaskets")).withColumn("same", F.lit(3))
    assert training.fit_logistic(doubled, "eggPurchase_week0", FEATURES + ["again", "same"]).aic == pytest.approx(plain.aic, rel=1e-6)


def test_factor_terms_use_first_level_as_baseline(panel):
    fit = training.fit_formula(panel, "eggPurchase_week0 ~ eggPurchase_week1 + factor(income_desc)")
    names = [t for t, _ in fit.terms]
    levels = sorted(r[0] for r in panel.where("income_desc IS NOT NULL").select("income_desc").distinct().collect())
    assert names == ["(Intercept)", "eggPurchase_week1"] + [f"income_desc={lv}" for lv in levels[1:]]
    rows = panel.where("income_desc IS NOT NULL")
    pdf = rows.select("eggPurchase_week0", "eggPurchase_week1", "income_desc").toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf["eggPurchase_week1"].astype(float)]
                        + [(pdf["income_desc"] == lv).astype(float) for lv in levels[1:]])
    b, _ = newton(X, pdf["eggPurchase_week0"].astype(float).values)
    assert np.allclose([e for _, e in fit.terms], b, atol=1e-7)


def test_formula_rules():
    f = parse_formula("eggPurchase_week0~eggPurchase_week1+ factor(age_desc) +\teggPurchase_week1")
    assert f.label == "eggPurchase_week0" and f.terms == (Term("eggPurchase_week1", False), Term("age_desc", True))
    cols = {"eggPurchase_week0": "int", "eggPurchase_week1": "int", "age_desc": "string"}
    assert validate_formula(f, cols) == []
    assert validate_formula(parse_formula("~ eggPurchase_week1"), cols) == ["no label"]
    assert validate_formula(parse_formula("eggPurchase_week0 ~ factor(eggPurchase_week1)"), cols)


def test_stepwise_keeps_forced_term_and_lowers_aic(panel):
    rows = panel.where(F.col("marital_status_code").isNull())
    result = stepwise_aic(rows, "eggPurchase_week0", ["eggPurchase_week1"],
                          ["eggPurchase_week2", "eggPurchase_week3", "numBaskets",
                           "avgBasketLoyaltyDiscount", "avgSpendAmtPerBasket"])
    aics = [a for _, _, _, a in result.trace]
    assert all(b < a for a, b in zip(aics, aics[1:]))
    assert Term("eggPurchase_week1", False) in result.terms
    assert result.trace[0][1] == "start"
    assert result.fit.aic == pytest.approx(aics[-1], rel=1e-9)
    # A local minimum: no single add or drop from the result lowers AIC further.
    optional = ["eggPurchase_week2", "eggPurchase_week3", "numBaskets", "avgBasketLoyaltyDiscount",
                "avgSpendAmtPerBasket"]
    chosen = [t.column for t in result.terms]
    scope = ["eggPurchase_week0", "eggPurchase_week1"] + optional
    complete = training.complete_rows(rows.select(*scope), scope)
    for c in optional:
        moved = [x for x in chosen if x != c] if c in chosen else chosen + [c]
        assert training.fit_logistic(complete, "eggPurchase_week0", moved).aic >= result.fit.aic - 1e-7


def test_kernel_regression_matches_brute_force(spark):
    # Made-up rows: three flags, a count and a 0/1 label.
    rng = np.random.default_rng(3)
    rows = [(int(a), int(b), int(c), int(n), int(y)) for a, b, c, n, y in
            zip(rng.integers(0, 2, 300), rng.integers(0, 2, 300), rng.integers(0, 2, 300),
                rng.integers(0, 4000, 300), rng.integers(0, 2, 300))]
    df = spark.createDataFrame(rows, "f1 int, f2 int, f3 int, nb long, y int")
    got = {(r["f1"], r["f2"], r["f3"], r["nb"]): r["fitted"]
           for r in kernel_regression(df, "y", ["f1", "f2", "f3"], "nb", (0.5, 0.5, 0.5, 50.0)).collect()}
    arr = np.array(rows, dtype=float)
    h = np.array([0.5, 0.5, 0.5, 50.0])
    for x in set(r[:4] for r in rows):
        w = np.prod(np.exp(-((np.array(x) - arr[:, :4]) / h) ** 2 / 2), axis=1)
        assert got[x] == pytest.approx(np.sum(w * arr[:, 4]) / np.sum(w), rel=1e-12)


def test_boosted_trees_beat_the_mean(spark, sf_dir):
    df = jobs.boosted_trees(spark, sf_dir)
    panel = jobs._enriched(spark, sf_dir)
    from basketweave.operators.sampling import split_by_entity
    labelled, _ = split_by_entity(panel, "household_key", 0.7, "42")
    test = labelled.where("split = 'test'")
    train_mean = labelled.where("split = 'train'").agg(F.avg("eggPurchase_week0")).first()[0]
    j = df.join(test, ["household_key", "weekOf"])
    assert df.count() == test.count() == j.count()
    s = j.agg(F.avg(((F.col("probability") >= 0.5).cast("int") == F.col("eggPurchase_week0")).cast("double")).alias("acc"),
              F.avg(F.pow(F.col("probability") - F.col("eggPurchase_week0"), 2)).alias("brier"),
              F.avg(F.pow(F.lit(train_mean) - F.col("eggPurchase_week0"), 2)).alias("base"),
              F.avg((F.col("eggPurchase_week0") == 0).cast("double")).alias("zeros")).first()
    assert s["acc"] >= s["zeros"] - 0.01
    assert s["brier"] < s["base"]


@pytest.mark.parametrize("model_id,fits", [("lags_baskets", True), ("demo_small", True),
                                           ("spaced_lags", True), ("unknown_column", False), ("no_label", False)])
def test_train_model_from_spec(spark, small_dir, model_id, fits):
    table = jobs.train_model_from_spec(spark, small_dir, model_id).collect()
    if not fits:
        assert table == []
        return
    terms = [r["term"] for r in table]
    assert "(Intercept)" in terms and len(set(terms)) == len(terms) and {r["model_id"] for r in table} == {model_id}
    if model_id == "demo_small":
        assert any(t.startswith("marital_status_code=") for t in terms)
        assert any(t.startswith("income_desc=") for t in terms)
    if model_id == "spaced_lags":
        assert set(terms) == {"(Intercept)", "eggPurchase_week1", "eggPurchase_week2", "eggPurchase_week3"}


def test_validate_model_specs_flags_the_broken_specs(spark, small_dir):
    got = {r["model_id"]: (r["label"], r["n_terms"], r["valid"]) for r in jobs.validate_model_specs(spark, small_dir).collect()}
    assert got["no_label"][0] is None and not got["no_label"][2]
    assert not got["unknown_column"][2]
    assert got["spaced_lags"] == ("eggPurchase_week0", 3, True)
    assert got["demo_full"][2] and got["demo_full"][1] == 13
