"""Running sums over groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketweave.session import shared_dir


def running_sums(df: DataFrame, by: list[str], order: list[Column], sums: dict[str, str]) -> DataFrame:
    """Add a running sum for each ``{new column: summed column}``, the row itself included, per group ``by`` in ``order``.

    ``order`` must put the rows of a group in one definite order.  Rows are dealt to tasks by ranges of group and order,
    so a group may span many tasks.  Each range is summed by itself, and what its group has in earlier ranges is added:
    one row per range and group.  The ranges are fixed by a checkpoint.
    """
    shared_dir(df.sparkSession)
    ranges = df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range", *by).agg(*[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    before = totals.select("_range", *by, *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in sums])
    within = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranges.select("*", *[F.sum(c).over(within).alias(n) for n, c in sums.items()])
    return summed.join(before, ["_range", *by]).select(*df.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in sums])
