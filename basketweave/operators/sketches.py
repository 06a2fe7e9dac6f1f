"""One-pass summaries for very large line tables.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) at a
  1% relative standard deviation, well inside a 5% error budget.
* Frequent products are counted exactly: counts combine within each task, so
  one pass ships one row per task and product.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.config import DEFAULT_SPEC, PanelSpec


def approx_dataset_cardinalities(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC, rsd: float = 0.01) -> DataFrame:
    """Exact line count and HyperLogLog++ estimates of distinct households, baskets, products."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(spec.entity, rsd).alias("households"),
        F.approx_count_distinct(spec.basket, rsd).alias("baskets"),
        F.approx_count_distinct("product_id", rsd).alias("products"))


def top_items(df: DataFrame, column: str, top: int = 20) -> DataFrame:
    """The ``top`` most frequent non-null values of ``column`` with their counts; ties go to the smaller value.

    Counts are combined within each task before they move, so one pass gives exact frequencies.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("frequency"))
    return counts.orderBy(F.desc("frequency"), F.asc(column)).limit(top)


def approx_top_products(lines: DataFrame, top: int = 20) -> DataFrame:
    """The 20 most frequent products; the counts have no error."""
    return top_items(lines, "product_id", top)
