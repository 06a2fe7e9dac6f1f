"""Exact, repeatable samples of keys and the household split built on them.

The sample is the ``k = round_half_even(n * fraction)`` keys with the
smallest ``md5(seed ':' key)``, ties broken by the key.  Rather than sort
all keys (which funnels them through one task), keys are counted per
4-hex-digit hash prefix; whole prefixes below the cut are in, and only the
keys of the one prefix that straddles the cut (about n / 65536 of them) are
ranked.  The outcome is a single cut point (hash, key), fetched to the
driver; membership is then a plain comparison, so splitting a panel needs no
join and does not depend on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketweave.functions.columns import round_half_even, sample_hash

PREFIX_DIGITS = 4


@dataclass(frozen=True)
class SampleCut:
    """Keys whose (hash, key) is at or below (hash, key) of the cut are sampled."""
    n: int
    k: int
    hash: str | None
    key: int | None
    seed: str

    def contains(self, key: Column) -> Column:
        """Boolean column: is this key in the sample?"""
        if self.k <= 0 or self.hash is None:
            return F.lit(False)
        h = sample_hash(self.seed, key)
        return (h < F.lit(self.hash)) | ((h == F.lit(self.hash)) & (key <= F.lit(self.key)))


def sample_cut(keys: DataFrame, key: str, fraction: float, seed: str = "42") -> SampleCut:
    """Find the cut point of the exact sample over the distinct values of ``keys[key]``."""
    distinct = keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    hashed = distinct.select(F.col(key), sample_hash(seed, F.col(key)).alias("_h"))
    hashed = hashed.withColumn("_prefix", F.substring("_h", 1, PREFIX_DIGITS))
    buckets = sorted((r["_prefix"], r["count"]) for r in hashed.groupBy("_prefix").count().collect())
    n = sum(c for _, c in buckets)
    k = round_half_even(n, fraction)
    if k <= 0:
        return SampleCut(n, 0, None, None, seed)
    k = min(k, n)
    below = 0
    for prefix, count in buckets:
        if below + count >= k:
            break
        below += count
    rank = Window.partitionBy("_prefix").orderBy("_h", key)
    row = (hashed.where(F.col("_prefix") == prefix)
           .withColumn("_rank", F.row_number().over(rank))
           .where(F.col("_rank") == k - below).select("_h", key).first())
    return SampleCut(n, k, row["_h"], row[key], seed)


def sample_households(keys: DataFrame, key: str = "household_key", fraction: float = 0.7,
                      seed: str = "42") -> DataFrame:
    """The sampled keys, one row each."""
    cut = sample_cut(keys, key, fraction, seed)
    return (keys.select(F.col(key).cast("long")).where(F.col(key).isNotNull()).distinct()
            .where(cut.contains(F.col(key))))


SAMPLE_HOUSEHOLDS_SQL = """
WITH h AS (SELECT DISTINCT household_key FROM purchase_lines),
n AS (SELECT count(*) AS n, n * 0.7 AS x FROM h),
k AS (SELECT CASE WHEN x - floor(x) = 0.5 THEN CASE WHEN floor(x) % 2 = 0 THEN floor(x) ELSE floor(x) + 1 END
                  ELSE round(x) END AS k FROM n),
r AS (SELECT household_key, row_number() OVER (ORDER BY md5('42:' || CAST(household_key AS VARCHAR)),
                                              household_key) AS rn FROM h)
SELECT household_key FROM r, k WHERE rn <= k.k
"""


def split_by_entity(panel: DataFrame, key: str = "household_key", fraction: float = 0.7,
                    seed: str = "42", keys: DataFrame | None = None) -> tuple[DataFrame, SampleCut]:
    """Label every panel row 'train' or 'test'; all rows of a key share a side.

    ``keys`` may name a frame with the same keys that is cheaper to read than ``panel``.
    """
    cut = sample_cut(panel if keys is None else keys, key, fraction, seed)
    side = F.when(cut.contains(F.col(key)), F.lit("train")).otherwise(F.lit("test"))
    return panel.withColumn("split", side), cut


def _split_sql() -> str:
    from basketweave.plans.panel import BASIC_PANEL_SQL
    return ("WITH p AS (" + BASIC_PANEL_SQL + "),\n"
            "h AS (SELECT DISTINCT household_key FROM p),\n"
            "n AS (SELECT count(*) AS n, n * 0.7 AS x FROM h),\n"
            "k AS (SELECT CASE WHEN x - floor(x) = 0.5 THEN CASE WHEN floor(x) % 2 = 0 THEN floor(x) "
            "ELSE floor(x) + 1 END ELSE round(x) END AS k FROM n),\n"
            "r AS (SELECT household_key, row_number() OVER (ORDER BY md5('42:' || CAST(household_key AS VARCHAR)), "
            "household_key) AS rn FROM h)\n"
            "SELECT p.*, CASE WHEN r.rn <= k.k THEN 'train' ELSE 'test' END AS split "
            "FROM p JOIN r USING (household_key), k")


SPLIT_PANEL_AND_SAVE_SQL = _split_sql()


def keep_entities(df: DataFrame, keys: DataFrame, key: str = "household_key") -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (a left semi join; ``keys`` may repeat)."""
    return df.join(keys.select(key), key, "left_semi")


def drop_entities(df: DataFrame, keys: DataFrame, key: str = "household_key") -> DataFrame:
    """Rows of ``df`` whose key is not in ``keys`` (a left anti join)."""
    return df.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def split_label_balance(labelled: DataFrame, label: str = "eggPurchase_week0",
                        key: str = "household_key") -> DataFrame:
    """Per split side: households, rows, rows with label 1 and their share.

    A household split of a rare label can leave one side with few positives;
    this shows how even the sides are.
    """
    return (labelled.groupBy("split").agg(
        F.count_distinct(key).alias("households"), F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(label) == 1, 1)).alias("positives"))
        .select("split", "households", "rows", "positives",
                F.try_divide(F.col("positives").cast("double"), F.col("rows").cast("double")).alias("rate")))


SPLIT_LABEL_BALANCE_SQL = ("WITH s AS (" + SPLIT_PANEL_AND_SAVE_SQL + ")\n"
                           "SELECT split, count(DISTINCT household_key) AS households, count(*) AS rows, "
                           "count(*) FILTER (WHERE eggPurchase_week0 = 1) AS positives, "
                           "(count(*) FILTER (WHERE eggPurchase_week0 = 1))::DOUBLE / count(*) AS rate "
                           "FROM s GROUP BY split")
