"""Choosing the kernel regression's bandwidths by how well each household is predicted from all others.

A household's rows differ only in their lag flags, so a household is its count feature and, for each pattern of flags, its rows
and buyers.  What the other households with different counts contribute depends on the count alone and is summed once for each.
Those with the same count contribute whole rows, from which the household's own are taken off exactly; so nothing is lost to
cancellation, however small the weights.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.plans.kernel import ZERO_WEIGHT_BANDWIDTHS

#: Count values in a block, and partners compared with a block at once.
BLOCK, SLICE = 512, 4096
#: Below this sum of weights, the plain mean of the other households is used.
NO_WEIGHT = 1e-300
RESULT = "lag_bandwidth double, count_bandwidth double, cv_error double, chosen boolean"


def _patterns(flags: int) -> np.ndarray:
    return np.array(list(product((0, 1), repeat=flags)))


def flag_weights(flags: int, bandwidth: float) -> np.ndarray:
    """Kernel weight between every two patterns of lag flags."""
    patterns = _patterns(flags)
    differing = (patterns[:, None] != patterns[None]).sum(axis=2)
    return np.exp(-(1 / bandwidth) ** 2 / 2) ** differing


def squared_errors(own: np.ndarray, same: np.ndarray, others: np.ndarray, rows: float, buyers: float, weights: np.ndarray) -> np.ndarray:
    """Summed squared errors of households predicted from all others, for one pair of bandwidths.

    The first three have (household, rows or buyers, pattern): of the household, of all with its count, and of those with other
    counts, weighted by the distance in counts.  ``rows`` and ``buyers`` are those of all households.
    """
    seen = (same - own + others) @ weights
    mean = ((buyers - own[:, 1].sum(axis=1)) / np.maximum(rows - own[:, 0].sum(axis=1), 1))[:, None]
    known = seen[:, 0] >= NO_WEIGHT
    fitted = np.where(known, seen[:, 1] / np.where(known, seen[:, 0], 1), mean)
    return (own[:, 1] * (1 - fitted) ** 2 + (own[:, 0] - own[:, 1]) * fitted ** 2).sum(axis=1)


def choose_bandwidths(rows: DataFrame, entity: str, label: str, flags: list[str], count: str, flag_bandwidths, count_bandwidths) -> DataFrame:
    """One row per pair of bandwidths with its cross-validated error, the best one marked as chosen.

    The error is the mean over ``rows`` of (label - fitted)^2, where a row's fitted value comes from the other households
    only; it is null with fewer than two.  Errors that differ by a billionth or less are equal; the widest bandwidths win then.
    """
    spark, patterns = rows.sparkSession, len(_patterns(len(flags)))
    code = sum((F.col(f).cast("int") * 2 ** (len(flags) - 1 - i) for i, f in enumerate(flags)), F.lit(0))
    cells = [F.count(F.when(code == k, 1)).cast("double") for k in range(patterns)] + [
        F.coalesce(F.sum(F.when(code == k, F.col(label).cast("double"))), F.lit(0.0)) for k in range(patterns)]
    households = rows.groupBy(entity, F.col(count).cast("long").alias("m")).agg(F.array(*cells).alias("own"))
    counts = households.groupBy("m").agg(F.array(*[F.sum(F.col("own")[k]) for k in range(2 * patterns)]).alias("same"))
    total = households.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("own")[k]).alias(f"t{k}") for k in range(2 * patterns)]).first()
    pairs = [(float(a), float(b)) for a in flag_bandwidths for b in count_bandwidths]
    if total["n"] < 2:
        return spark.createDataFrame([(a, b, None, False) for a, b in pairs], RESULT)
    all_rows, all_buyers = sum(total[1:1 + patterns]), sum(total[1 + patterns:])

    # Counts are whole numbers, so a block has at most BLOCK of them, and a task sees only the blocks within reach of one.
    reach = int(ZERO_WEIGHT_BANDWIDTHS * max(count_bandwidths)) // BLOCK + 1
    block = F.floor(F.col("m") / BLOCK).cast("long")
    targets = counts.select(block.alias("target")).distinct()
    near = counts.select("m", "same", F.explode(F.sequence(block - reach, block + reach)).alias("target")).join(targets, "target")

    def distant(part: pd.DataFrame) -> pd.DataFrame:
        """Rows and buyers of the other counts, weighted for each count of the block and each count bandwidth."""
        m, cells = part["m"].to_numpy(), np.stack(part["same"])
        own = np.sort(m[m // BLOCK == part["target"].iloc[0]])
        sums = np.zeros((len(count_bandwidths), len(own), cells.shape[1]))
        for at in range(0, len(m), SLICE):
            apart = (own[:, None] - m[None, at:at + SLICE]).astype(float)
            for i, h in enumerate(count_bandwidths):
                sums[i] += np.where(apart == 0, 0, np.exp(-((apart / h) ** 2) / 2)) @ cells[at:at + SLICE]
        return pd.DataFrame({"m": own, "others": list(sums.transpose(1, 0, 2).reshape(len(own), -1))})

    weighted = near.groupBy("target").applyInPandas(distant, "m long, others array<double>")
    weights = [flag_weights(len(flags), h) for h in flag_bandwidths]

    def errors(batches):
        found = np.zeros((len(flag_bandwidths), len(count_bandwidths)))
        for batch in batches:
            own, same, others = (np.array(batch.column(c).to_pylist(), float).reshape(batch.num_rows, -1, 2, patterns) for c in ("own", "same", "others"))
            for (i, w), j in product(enumerate(weights), range(len(count_bandwidths))):
                found[i, j] += squared_errors(own[:, 0], same[:, 0], others[:, j], all_rows, all_buyers, w).sum()
        yield pa.record_batch({"pair": pa.array(range(found.size), pa.int32()), "error": pa.array(found.reshape(-1), pa.float64())})

    joined = households.join(counts, "m").join(weighted, "m").select("own", "same", "others")
    sums = dict(joined.mapInArrow(errors, "pair int, error double").groupBy("pair").agg(F.sum("error")).collect())  # a row per pair of bandwidths
    found = [(a, b, sums[i] / all_rows) for i, (a, b) in enumerate(pairs)]
    least = min(e for _, _, e in found)
    best = max((a, b) for a, b, e in found if e - least <= 1e-9 * least)
    return spark.createDataFrame([(a, b, e, (a, b) == best) for a, b, e in found], RESULT)
