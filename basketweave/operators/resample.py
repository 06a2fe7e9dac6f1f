"""Uncertainty of model comparisons: intervals that allow for a household's rows being alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.functions.columns import threshold_class
from basketweave.operators.evaluate import RULE

RESAMPLES, SHARE, SEED = 4000, 0.95, 42


def resampled_interval(rows: np.ndarray, gains: np.ndarray, households: np.ndarray, resamples: int = RESAMPLES, share: float = SHARE) -> tuple[float, float]:
    """Ends of the middle ``share`` of resampled differences.

    There are ``households[i]`` households with ``rows[i]`` rows, of which the second model got ``gains[i]`` more right.  Those
    with equal numbers are interchangeable, so a resample draws how often each kind comes, not each household.
    """
    total = int(households.sum())
    drawn = np.random.default_rng(SEED).multinomial(total, households / total, size=resamples)
    differences = np.sort((drawn @ gains) / (drawn @ rows))
    cut = int(np.ceil(resamples * (1 - share) / 2)) - 1
    return float(differences[cut]), float(differences[-1 - cut])


def model_difference_intervals(scored: DataFrame, rule: float = RULE) -> DataFrame:
    """Per pair of runs: households with shared rows, the difference in accuracy on those rows, and its 95% interval.

    Whole households are resampled, as the rows of one are alike.  Rows are first counted by household, then
    households by their two counts: what reaches a task for a pair is bounded by the rows that a household can have.
    """
    right = F.coalesce(threshold_class(F.col("predictions"), rule).cast("double") == F.col("target"), F.lit(False)).cast("int")
    rows = scored.select("run_id", "row_num", "household_key", right.alias("ok"))
    a, b = (rows.withColumnsRenamed({"run_id": f"run_{x}", "ok": f"ok_{x}"}) for x in "ab")
    shared = a.join(b, ["row_num", "household_key"]).where("run_a < run_b")
    households = shared.groupBy("run_a", "run_b", "household_key").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("ok_b") - F.col("ok_a")).alias("gain"))
    kinds = households.groupBy("run_a", "run_b", "rows", "gain").agg(F.count(F.lit(1)).alias("households"))

    def interval(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values(["rows", "gain"])
        low, high = resampled_interval(pair["rows"].to_numpy(), pair["gain"].to_numpy(), pair["households"].to_numpy())
        gained, of = (pair["gain"] * pair["households"]).sum(), (pair["rows"] * pair["households"]).sum()
        return pd.DataFrame({"run_a": pair["run_a"].iloc[:1], "run_b": pair["run_b"].iloc[:1], "households": pair["households"].sum(),
                             "difference": gained / of, "low": low, "high": high})

    return kinds.groupBy("run_a", "run_b").applyInPandas(interval, "run_a string, run_b string, households long, difference double, low double, high double")
