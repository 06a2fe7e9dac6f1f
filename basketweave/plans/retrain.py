"""Refitting all stored formulas on past weeks and promoting the one that predicts the latest week best."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.config import DEFAULT_SPEC, PanelSpec
from basketweave.functions.formula import parse_formula, validate_formula
from basketweave.operators.scoring import probability
from basketweave.plans.training import fit_logistic, is_complete, save_fit
from basketweave.sources.tables import publish_table

RESULT = "model_id string, training_rows bigint, brier double, promoted boolean"
#: Fits that run side by side; each is a series of small Spark jobs.
TOGETHER = 4


def retrain_models(panel: DataFrame, formulas: dict[str, str], model_dir: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per formula: rows it was fitted on, its Brier score in the latest week, and whether it is promoted.

    ``panel`` has features as known before each label week, so neither they nor the fits know anything of the latest week.
    A formula that names unknown columns is rejected and has no training rows; one whose rows lack a label value is not
    fitted.  A row that a model can't score gets the training weeks' mean label.  Fitted models are saved under
    ``model_dir`` by id, where the scoring jobs find them, and its table ``promoted`` names the best.
    """
    spark, latest = panel.sparkSession, panel.agg(F.max("weekOf")).first()[0]
    train, test = panel.where(F.col("weekOf") < F.lit(latest)), panel.where(F.col("weekOf") == F.lit(latest))
    parsed = {m: parse_formula(f) for m, f in sorted(formulas.items())}
    valid = {m: f for m, f in parsed.items() if not validate_formula(f, dict(panel.dtypes))}
    used = {m: is_complete(train, [f.label, *(t.column for t in f.terms)]) for m, f in valid.items()}
    stats = train.agg(F.avg(spec.label).alias("mean"), *[c for i, m in enumerate(valid) for c in (
        F.count(F.when(used[m], 1)).alias(f"n{i}"), F.count_distinct(F.when(used[m], F.col(valid[m].label))).alias(f"y{i}"))]).first()
    rows = {m: stats[f"n{i}"] for i, m in enumerate(valid)}
    fitted = [m for i, m in enumerate(valid) if stats[f"y{i}"] == 2]
    with ThreadPoolExecutor(TOGETHER) as pool:
        fits = dict(zip(fitted, pool.map(lambda m: fit_logistic(train, valid[m].label, valid[m].terms), fitted)))
    briers = {}
    if fits:
        errors = [F.avg(F.pow(F.coalesce(probability(fit.terms, panel.columns), F.lit(stats["mean"])) - F.col(fit.label), 2)) for fit in fits.values()]
        briers = dict(zip(fits, test.agg(*[e.alias(f"e{i}") for i, e in enumerate(errors)]).first()))
        for model_id, fit in fits.items():
            save_fit(fit, model_id, f"{model_dir}/{model_id}", spark)
    best = min(briers, key=lambda m: (briers[m], m.encode()), default=None)
    if best is not None:
        publish_table(spark.createDataFrame([(best,)], "model_id string"), f"{model_dir}/promoted")
    return spark.createDataFrame([(m, rows.get(m), briers.get(m), m == best) for m in parsed], RESULT)
