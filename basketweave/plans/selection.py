"""Model selection: stepwise AIC, per-segment models and the pooled comparison.

All candidates of a search step are fitted together (see :mod:`basketweave.plans.joint_fits`) on one persisted
frame, from which the incomplete rows of the whole scope were removed once, so every AIC refers to the same rows.
Factor levels are fixed once over that frame.  The chosen model is then fitted by itself.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import count
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.functions.formula import Term
from basketweave.plans.joint_fits import JointFits
from basketweave.plans.training import FittedLogit, complete_rows, factor_levels_of, feature_cells, fit_logistic, persist_sized


@dataclass
class StepwiseResult:
    trace: list[tuple[int, str, str | None, float]]
    terms: tuple[Term, ...]
    fit: FittedLogit
    levels: dict[str, list[str]]


def stepwise_aic(df: DataFrame, label: str, forced, optional) -> StepwiseResult:
    """Add or drop one optional term at a time while AIC falls; ``forced`` terms always stay.

    Each step fits every single-term move from the current model and takes
    the one with the lowest AIC if it is below the current AIC.
    """
    forced = tuple(t if isinstance(t, Term) else Term(t, False) for t in forced)
    optional = tuple(t if isinstance(t, Term) else Term(t, False) for t in optional)
    scope = [label] + [t.column for t in forced + optional]
    complete = complete_rows(df.select(*dict.fromkeys(scope)), scope)
    rows = persist_sized(feature_cells(complete, label, scope[1:]))
    try:
        levels = {t.column: factor_levels_of(rows, t.column) for t in forced + optional if t.factor}
        fits = JointFits(rows, forced + optional, levels)
        current, known = forced, {}

        def aics(models: list[tuple[Term, ...]]) -> list[float]:
            new = {frozenset(m): m for m in models if frozenset(m) not in known}
            known.update(zip(new, fits.aics(list(new.values()))) if new else ())
            return [known[frozenset(m)] for m in models]

        best = aics([current])[0]
        trace = [(0, "start", None, best)]
        for step in count(1):  # AIC falls at every step, so the search ends
            moves = [("add", t, current + (t,)) for t in optional if t not in current]
            moves += [("drop", t, tuple(x for x in current if x != t)) for t in current if t in optional]
            if not moves:
                break
            found = aics([m for _, _, m in moves])
            i = min(range(len(moves)), key=found.__getitem__)
            if not found[i] < best:
                break
            (action, term, current), best = moves[i], found[i]
            trace.append((step, action, term.column, best))
        final = fit_logistic(rows, label, tuple(t for t in forced + optional if t in current), levels,
                             regroup=False)
        return StepwiseResult(trace, current, final, levels)
    finally:
        rows.unpersist()


def trace_frame(result: StepwiseResult, spark) -> DataFrame:
    return spark.createDataFrame(result.trace, "step int, action string, term string, aic double")


def _holdout_metrics(test: DataFrame, terms, label: str, rule: float = 0.5):
    """(rows, accuracy, Brier score) of coefficients ``terms`` on ``test``."""
    from basketweave.functions.columns import threshold_class
    from basketweave.operators.scoring import probability
    p = probability(terms, test.columns)
    y = F.col(label).cast("double")
    correct = F.coalesce(threshold_class(p, rule).cast("double") == y, F.lit(False))
    r = test.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(correct, 1)).alias("correct"),
                 F.avg(F.pow(p - y, 2)).alias("brier")).first()
    acc = None if not r["rows"] else r["correct"] / r["rows"]
    return r["rows"], r["correct"], acc, r["brier"]


def segmented_models(train: DataFrame, test: DataFrame, label: str, forced, numeric_optional,
                     factor_optional, presence: str = "marital_status_code", rule: float = 0.5) -> list[tuple]:
    """Stepwise models per demographic segment against one pooled model, on holdout rows.

    Households with demographics get a search that may also add the
    demographic factors; households without get the numeric terms only; the
    pooled model searches the numeric terms over all training rows.  Each
    segment model scores its own test segment; the pooled model scores all
    test rows.  Returns rows (model, segment, test_rows, accuracy, brier,
    aic, terms), with the segmented models' rows-weighted overall accuracy.
    """
    seg = F.col(presence).isNotNull()
    numeric = [Term(c, False) for c in numeric_optional]
    factors = [Term(c, True) for c in factor_optional]
    searches = [("with_demographics", train.where(seg), numeric + factors),
                ("without_demographics", train.where(~seg), numeric),
                ("pooled", train, numeric)]
    # The three searches are independent; they run side by side as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(searches)) as pool:
        results = list(pool.map(lambda s: stepwise_aic(s[1], label, forced, s[2]), searches))
    found = dict(zip([name for name, _, _ in searches], results))

    def described(result):
        return " + ".join(t.column if not t.factor else f"factor({t.column})" for t in result.terms)

    out = []
    weighted_correct, weighted_rows, brier_sum = 0, 0, 0.0
    for name, cond in (("with_demographics", seg), ("without_demographics", ~seg)):
        result = found[name]
        rows, correct, acc, brier = _holdout_metrics(test.where(cond), result.fit.terms, label, rule)
        out.append(("segmented", name, rows, acc, brier, result.fit.aic, described(result)))
        weighted_correct += correct or 0
        weighted_rows += rows or 0
        brier_sum += (brier or 0.0) * (rows or 0)
    out.append(("segmented", "all", weighted_rows,
                None if not weighted_rows else weighted_correct / weighted_rows,
                None if not weighted_rows else brier_sum / weighted_rows, None, None))
    pooled = found["pooled"]
    rows, correct, acc, brier = _holdout_metrics(test, pooled.fit.terms, label, rule)
    out.append(("pooled", "all", rows, acc, brier, pooled.fit.aic, described(pooled)))
    return out


SEGMENTED_DDL = ("model string, segment string, test_rows bigint, accuracy double, brier double, "
                 "aic double, terms string")
