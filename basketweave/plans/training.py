"""Fitting unpenalised logistic regressions on panels.

The fit is Spark ML's ``GeneralizedLinearRegression`` (binomial family,
logit link, no penalty), solved by iteratively reweighted least squares:
every iteration is one distributed aggregate that sends only a
(terms x terms) matrix to the driver.  Rows with a missing value in any
formula column are dropped before fitting; scoring keeps them and gives
them a null score.

Categorical terms are dummy-coded against their first level in code-point
order, one 0/1 column per other level named 'column=level'.  The levels of
a factor are model parameters and are fetched to the driver.
"""

from __future__ import annotations

import math
import uuid
import warnings
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.functions.formula import Formula, Term, parse_formula, validate_formula
from basketweave.operators.scoring import INTERCEPT
from basketweave.sources.tables import current_table, publish_table

# Feature cells per partition when a cell table is persisted for fitting.
CELLS_PER_PARTITION = 200_000


@dataclass
class FittedLogit:
    """Coefficients and fit statistics of one logistic regression."""
    label: str
    terms: list[tuple[str, float]]
    deviance: float
    aic: float
    rows: int
    model: GeneralizedLinearRegressionModel | None = field(default=None, repr=False)

    def coefficient_rows(self) -> list[tuple[str, float]]:
        return list(self.terms)


class InvalidSpecError(ValueError):
    """A model formula that cannot be fitted on the panel."""


def is_complete(df: DataFrame, columns) -> Column:
    """True for rows with no null (or NaN) in ``columns``."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in columns:
        ok = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return cond


def complete_rows(df: DataFrame, columns) -> DataFrame:
    """Rows with no null (or NaN) in ``columns``."""
    return df.where(is_complete(df, columns))


def factor_levels_of(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null levels of a categorical column."""
    levels = sorted(r[0] for r in df.where(F.col(column).isNotNull())
                    .select(F.col(column).cast("string")).distinct().collect())
    return levels


def design(df: DataFrame, terms: tuple[Term, ...] | list[Term],
           levels: dict[str, list[str]] | None = None) -> tuple[DataFrame, list[str], dict[str, list[str]]]:
    """Add one double column per coefficient (besides the intercept); return
    the frame, the term names in order and the factor levels used."""
    levels = dict(levels or {})
    names, cols = [], []
    for t in terms:
        if t.factor:
            lv = levels.get(t.column)
            if lv is None:
                lv = factor_levels_of(df, t.column)
                levels[t.column] = lv
            for level in lv[1:]:
                name = f"{t.column}={level}"
                names.append(name)
                cols.append((F.col(t.column).cast("string") == F.lit(level)).cast("double").alias(name))
        else:
            names.append(t.column)
            cols.append(F.col(t.column).cast("double").alias(t.column))
    return df.select("*", *[c.alias(f"_x{i}") for i, c in enumerate(cols)]), names, levels


def feature_cells(df: DataFrame, label: str, columns) -> DataFrame:
    """Rows reduced to distinct values of ``columns``: ``_n`` rows and ``_sy`` label sum per cell.

    A frame that is already a cell table (it has ``_n`` and ``_sy``) is
    merged further on ``columns``.
    """
    columns = list(dict.fromkeys(columns))
    if "_n" in df.columns and "_sy" in df.columns:
        return df.groupBy(*columns).agg(F.sum("_n").alias("_n"), F.sum("_sy").alias("_sy"))
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("double")).alias("_sy"))


def persist_sized(df: DataFrame, rows_per_partition: int = CELLS_PER_PARTITION) -> DataFrame:
    """Persist ``df`` with as many partitions as its row count calls for.

    Iterative fits run one job per iteration over this frame; a small cell
    table spread over every shuffle partition would pay for empty tasks on
    each of them.
    """
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = stored.count()
    wanted = max(1, math.ceil(n / rows_per_partition))
    if wanted >= stored.rdd.getNumPartitions():
        return stored
    packed = stored.coalesce(wanted).persist(StorageLevel.MEMORY_AND_DISK)
    packed.count()
    stored.unpersist()
    return packed


def design_rank(features: DataFrame, variance) -> int:
    """Coefficients, the intercept included, that the rows of ``_features`` can tell apart.

    A constant column repeats the intercept; other aliased columns lower the rank of the correlations.
    """
    varying = np.flatnonzero(np.asarray(variance) > 0)
    if len(varying) < 2:
        return 1 + len(varying)
    found = Correlation.corr(features, "_features").first()[0].toArray()[np.ix_(varying, varying)]
    return 1 + int(np.linalg.matrix_rank(np.nan_to_num(found), tol=1e-9, hermitian=True))


def fit_logistic(df: DataFrame, label: str, terms, levels=None, max_iter: int = 100,
                 tol: float = 1e-10, keep_model: bool = True, regroup: bool = True) -> FittedLogit:
    """Maximum-likelihood logistic regression of ``label`` on ``terms`` with an intercept.

    ``terms`` are :class:`Term` objects or plain numeric column names.  The
    complete rows are first reduced to distinct feature cells; the fit is a
    binomial regression of each cell's label share weighted by its size,
    which has exactly the per-row likelihood.  The grouped deviance differs
    from the per-row one by the saturated log-likelihood of the cells, which
    is added back, so deviance and AIC are those of the per-row model.  AIC
    counts only columns that are not aliased with others.
    ``df`` may also be a cell table from :func:`feature_cells`; with
    ``regroup=False`` such a table, already persisted by the caller, is
    fitted as it is (finer cells give the same likelihood).
    """
    terms = tuple(t if isinstance(t, Term) else Term(t, False) for t in terms)
    columns = list(dict.fromkeys(t.column for t in terms))
    is_cells = "_n" in df.columns and "_sy" in df.columns
    source = df if is_cells else complete_rows(df.select(*dict.fromkeys([label] + columns)), [label] + columns)
    reuse = is_cells and not regroup
    cells = df if reuse else persist_sized(feature_cells(source, label, columns))
    try:
        framed, names, levels = design(cells, terms, levels)
        inputs = [f"_x{i}" for i in range(len(names))]
        if inputs:
            assembled = VectorAssembler(inputCols=inputs, outputCol="_features").transform(framed)
        else:
            from pyspark.ml.functions import array_to_vector
            assembled = framed.withColumn("_features", array_to_vector(F.array().cast("array<double>")))
        data = assembled.select((F.col("_sy") / F.col("_n")).alias("_y"), F.col("_n").cast("double").alias("_w"),
                                "_features")
        glr = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0, maxIter=max_iter,
                                          tol=tol, fitIntercept=True, featuresCol="_features", labelCol="_y",
                                          weightCol="_w")
        model = glr.fit(data)
        if inputs and model.summary.numIterations >= max_iter:
            warnings.warn(f"the fit of {label} has not converged after {max_iter} iterations", stacklevel=2)
        mu = F.col("_mu")
        loglik = F.when(F.col("_sy") > 0, F.col("_sy") * F.log(mu)).otherwise(F.lit(0.0)) + F.when(
            F.col("_w") - F.col("_sy") > 0, (F.col("_w") - F.col("_sy")) * F.log1p(-mu)).otherwise(F.lit(0.0))
        stats = (model.copy().setPredictionCol("_mu").transform(data.withColumn("_sy", F.col("_y") * F.col("_w")))
                 .agg(F.sum(loglik).alias("ll"), F.sum("_w").alias("rows"),
                      *[Summarizer.variance(F.col("_features")).alias("variance")] * bool(inputs)).first())
        rank = design_rank(data, stats["variance"].toArray()) if inputs else 1
    finally:
        if not reuse:
            cells.unpersist()
    coef = model.coefficients.toArray().tolist()
    terms_out = [(INTERCEPT, float(model.intercept))] + list(zip(names, [float(c) for c in coef]))
    deviance = -2.0 * float(stats["ll"])
    aic = deviance + 2.0 * rank
    return FittedLogit(label, terms_out, deviance, aic, int(stats["rows"] or 0), model if keep_model else None)


def fit_table(fit: FittedLogit, spark) -> DataFrame:
    """Coefficients, then the deviance and AIC, as (term, estimate) rows."""
    rows = fit.coefficient_rows() + [("deviance", fit.deviance), ("aic", fit.aic)]
    return spark.createDataFrame(rows, "term string, estimate double")


def fit_formula(panel: DataFrame, formula: Formula | str, levels=None) -> FittedLogit:
    """Validate ``formula`` against the panel's columns and fit it."""
    f = parse_formula(formula) if isinstance(formula, str) else formula
    problems = validate_formula(f, dict(panel.dtypes))
    if problems:
        raise InvalidSpecError("; ".join(problems))
    return fit_logistic(panel, f.label, f.terms, levels)


def save_fit(fit: FittedLogit, model_id: str, out_dir: str, spark) -> DataFrame:
    """Save the Spark model and the coefficient table under ``out_dir``, as its current ones; return the table."""
    if fit.model is not None:
        name = f"fit-{uuid.uuid4().hex[:12]}"
        fit.model.save(f"{out_dir}/{name}")
        publish_table(spark.createDataFrame([(name,)], "name string"), f"{out_dir}/model")
    table = spark.createDataFrame([(model_id, t, e) for t, e in fit.terms],
                                  "model_id string, term string, estimate double")
    return publish_table(table, f"{out_dir}/coefficients")


def load_model(spark, out_dir: str) -> GeneralizedLinearRegressionModel:
    """The model that :func:`save_fit` last saved under ``out_dir``."""
    return GeneralizedLinearRegressionModel.load(f"{out_dir}/{current_table(spark, f'{out_dir}/model').first()['name']}")


def spec_formula(specs: DataFrame, model_id: str) -> str | None:
    row = specs.where(F.col("model_id") == model_id).select("formula").first()
    return None if row is None else row["formula"]
