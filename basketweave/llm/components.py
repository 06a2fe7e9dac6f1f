"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.session import job_dir


def _smallest(links: DataFrame, floor_self: bool) -> DataFrame:
    """Per node ``u``, the smallest node linked with it (itself included if ``floor_self``)."""
    least = F.min("v")
    return links.groupBy("u").agg((F.least(F.first("u"), least) if floor_self else least).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node, the smallest node that links lead to: columns ``node`` and ``component``.

    ``links`` has two integer columns ``u`` and ``v``.  Alternates two steps until nothing changes: link all
    larger neighbours of a node with its smallest one, then all smaller neighbours likewise.  The number of
    steps grows with the logarithm of the longest chain.  Neighbours are never gathered: each step is a
    minimum per node, joined back.  Every step's links are written to the shared folder, which cuts the
    lineage.
    """
    spark, folder = links.sparkSession, job_dir(links.sparkSession, "components")

    def store(frame: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        frame.distinct().write.parquet(f"{folder}/{step}")
        kept = spark.read.parquet(f"{folder}/{step}")
        return kept, tuple(kept.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    # Each link points from its larger to its smaller end.
    links = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    links, state = store(links, 0)
    step = 0
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both, True), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = large.distinct()
        least = _smallest(large, False)
        small = large.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        step += 1
        links, new = store(small.unionByName(least.select("u", F.col("least").alias("v"))), step)
        if new == state:
            break
        state = new
    ends = links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    roots = links.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return ends.unionByName(roots)
