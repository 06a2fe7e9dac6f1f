"""Profiles of the raw purchase lines: sizes, cardinalities and frequency tables.

Scalars that a table needs as a denominator (a total line count) are
computed as one aggregate and fetched to the driver; everything row-shaped
stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.config import DEFAULT_SPEC, PanelSpec


def dataset_cardinalities(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row: all lines (repeats included) and exact distinct households, baskets, products."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(spec.entity).alias("households"),
        F.count_distinct(spec.basket).alias("baskets"),
        F.count_distinct("product_id").alias("products"))


DATASET_CARDINALITIES_SQL = """
SELECT count(*) AS lines, count(DISTINCT household_key) AS households,
       count(DISTINCT basket_id) AS baskets, count(DISTINCT product_id) AS products
FROM purchase_lines
"""


def lines_per_basket(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row: lines, distinct baskets and lines / baskets to one decimal, half to even."""
    counts = lines.agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(spec.basket).alias("baskets"))
    ratio = F.bround(F.try_divide(F.col("lines").cast("double"), F.col("baskets").cast("double")), 1)
    return counts.select("lines", "baskets", ratio.alias("lines_per_basket"))


LINES_PER_BASKET_SQL = """
SELECT lines, baskets,
       CASE WHEN baskets = 0 THEN NULL ELSE round_even(lines::DOUBLE / baskets, 1) END AS lines_per_basket
FROM (SELECT count(*) AS lines, count(DISTINCT basket_id) AS baskets FROM purchase_lines)
"""


def baskets_per_day(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per day with lines: distinct non-null baskets that day (no gap filling)."""
    return (lines.groupBy(spec.day).agg(F.count_distinct(spec.basket).alias("baskets"))
            .select(F.col(spec.day).cast("int"), "baskets"))


BASKETS_PER_DAY_SQL = """
SELECT day, count(DISTINCT basket_id) AS baskets FROM purchase_lines GROUP BY day
"""


def _total(lines: DataFrame, column: str) -> int:
    return lines.where(F.col(column).isNotNull()).count()


def product_density(lines: DataFrame) -> DataFrame:
    """One row per product: lines of it (repeats included) and its share of all product lines."""
    total = _total(lines, "product_id")
    freq = lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("frequency"))
    return freq.select("product_id", "frequency",
                       F.try_divide(F.col("frequency").cast("double"), F.lit(float(total))).alias("density"))


PRODUCT_DENSITY_SQL = """
SELECT product_id, count(*) AS frequency, count(*) / sum(count(*)) OVER () AS density
FROM purchase_lines WHERE product_id IS NOT NULL GROUP BY product_id
"""


def department_share(lines: DataFrame) -> DataFrame:
    """One row per department string (compared exactly): lines and share of lines with a department."""
    total = _total(lines, "department")
    counts = lines.where(F.col("department").isNotNull()).groupBy("department").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.select("department", "count",
                         F.try_divide(F.col("count").cast("double"), F.lit(float(total))).alias("density"))


DEPARTMENT_SHARE_SQL = """
SELECT department, count(*) AS count, count(*) / sum(count(*)) OVER () AS density
FROM purchase_lines WHERE department IS NOT NULL GROUP BY department
"""


def ordinal_rank(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..n in the total order ``order`` without a single-task window.

    Rows are range-partitioned and sorted on ``order`` (Spark samples the
    keys to pick the ranges), so partition i holds the i-th slice of the
    order.  Each row's position inside its partition comes from
    ``monotonically_increasing_id`` (partition index in the high bits, row
    number in the low bits); the frame is checkpointed so the positions are
    fixed, and each partition's offset is the number of rows in the
    partitions before it (one count per partition).  ``order`` must be a
    total order (break ties explicitly) for ranks to be reproducible.
    """
    from basketweave.session import shared_dir
    shared_dir(df.sparkSession)
    order = list(order)
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_id", 33))
              .withColumn("_pos", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
              .checkpoint())
    counts = sorted((r["_part"], r["count"]) for r in tagged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((part, running))
        running += count
    table = df.sparkSession.createDataFrame(offsets, "_part long, _offset long")
    return (tagged.join(F.broadcast(table), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
            .drop("_id", "_part", "_pos", "_offset"))


def product_log_rank(lines: DataFrame) -> DataFrame:
    """Products ranked 1..n by falling frequency, ties by product id, with ln(rank).

    The rank is an ordinal rank over the whole product table computed by
    :func:`ordinal_rank`, so a long tail of products sharing one frequency
    is spread over many tasks.  The broadcast offset table has one row per
    partition.
    """
    ranked = ordinal_rank(product_density(lines), [F.desc("frequency"), F.asc("product_id")])
    return ranked.select("product_id", "frequency", "density", "rank",
                         F.log(F.col("rank").cast("double")).alias("logRank"))


PRODUCT_LOG_RANK_SQL = """
SELECT product_id, frequency, density, rank, ln(rank) AS logRank FROM (
  SELECT product_id, frequency, density,
         row_number() OVER (ORDER BY frequency DESC, product_id) AS rank
  FROM (SELECT product_id, count(*) AS frequency, count(*) / sum(count(*)) OVER () AS density
        FROM purchase_lines WHERE product_id IS NOT NULL GROUP BY product_id))
"""


def transaction_profile_summary(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per metric: lines, households, baskets, products, lines_per_basket,
    top_product_share and days_with_sales, each as a double."""
    counts = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(spec.entity).alias("households"),
        F.count_distinct(spec.basket).alias("baskets"),
        F.count_distinct("product_id").alias("products"),
        F.count_distinct(spec.day).alias("days_with_sales"),
        F.count("product_id").alias("product_lines"))
    top = (lines.where(F.col("product_id").isNotNull()).groupBy("product_id").count()
           .agg(F.max("count").alias("top_count")))
    row = counts.first().asDict()
    top_count = top.first()["top_count"]
    lines_n, baskets_n = row["lines"], row["baskets"]
    spark = lines.sparkSession
    values = [
        ("lines", float(lines_n)),
        ("households", float(row["households"])),
        ("baskets", float(baskets_n)),
        ("products", float(row["products"])),
        ("lines_per_basket", None),
        ("top_product_share", None if not row["product_lines"] else float(top_count) / row["product_lines"]),
        ("days_with_sales", float(row["days_with_sales"])),
    ]
    df = spark.createDataFrame(values, "metric string, value double")
    ratio = F.bround(F.try_divide(F.lit(float(lines_n)), F.lit(float(baskets_n))), 1)
    return df.select("metric", F.when(F.col("metric") == "lines_per_basket", ratio)
                     .otherwise(F.col("value")).alias("value"))


TRANSACTION_PROFILE_SUMMARY_SQL = """
WITH c AS (SELECT count(*) AS lines, count(DISTINCT household_key) AS households,
                  count(DISTINCT basket_id) AS baskets, count(DISTINCT product_id) AS products,
                  count(DISTINCT day) AS days, count(product_id) AS product_lines FROM purchase_lines),
t AS (SELECT max(n) AS top FROM (SELECT count(*) AS n FROM purchase_lines
                                 WHERE product_id IS NOT NULL GROUP BY product_id))
SELECT 'lines' AS metric, lines::DOUBLE AS value FROM c
UNION ALL SELECT 'households', households::DOUBLE FROM c
UNION ALL SELECT 'baskets', baskets::DOUBLE FROM c
UNION ALL SELECT 'products', products::DOUBLE FROM c
UNION ALL SELECT 'lines_per_basket', CASE WHEN baskets = 0 THEN NULL
                                          ELSE round_even(lines::DOUBLE / baskets, 1) END FROM c
UNION ALL SELECT 'top_product_share', top::DOUBLE / product_lines FROM c, t
UNION ALL SELECT 'days_with_sales', days::DOUBLE FROM c
"""


def duplicate_line_audit(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Line identifiers delivered more than once: row_seq, copies, household and day."""
    return (lines.groupBy(spec.order)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(spec.entity).alias(spec.entity),
                 F.min(spec.day).alias(spec.day))
            .where(F.col("copies") > 1)
            .select(F.col(spec.order).cast("long"), "copies", F.col(spec.entity).cast("long"),
                    F.col(spec.day).cast("int")))


DUPLICATE_LINE_AUDIT_SQL = """
SELECT row_seq, count(*) AS copies, min(household_key) AS household_key, min(day) AS day
FROM purchase_lines GROUP BY row_seq HAVING count(*) > 1
"""


def filter_day_range(lines: DataFrame, lo: int, hi: int, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Lines with lo <= day <= hi, all columns unchanged; the filter reaches the scan."""
    return lines.where(F.col(spec.day).between(lo, hi))


FILTER_DAY_RANGE_SQL = """
SELECT household_key, basket_id, day, product_id, department, commodity_desc,
       CASE WHEN isnan(net_spend_amt) THEN NULL ELSE net_spend_amt END AS net_spend_amt,
       CASE WHEN isnan(loy_card_disc) THEN NULL ELSE loy_card_disc END AS loy_card_disc,
       marital_status_code, age_desc, income_desc, homeowner_desc, hh_comp_desc,
       household_size_desc, kid_category_desc, row_seq, loaded_at
FROM purchase_lines WHERE day BETWEEN 600 AND 704
"""

READ_TRANSACTIONS_SQL = """
SELECT household_key, basket_id, day, product_id, department, commodity_desc,
       CASE WHEN isnan(net_spend_amt) THEN NULL ELSE net_spend_amt END AS net_spend_amt,
       CASE WHEN isnan(loy_card_disc) THEN NULL ELSE loy_card_disc END AS loy_card_disc,
       marital_status_code, age_desc, income_desc, homeowner_desc, hh_comp_desc,
       household_size_desc, kid_category_desc, row_seq, loaded_at
FROM purchase_lines
"""

FLAG_TARGET_LINES_SQL = """
SELECT row_seq, household_key, day,
       CASE WHEN commodity_desc IS NOT DISTINCT FROM 'EGGS' THEN 1 ELSE 0 END AS isEggPurchase
FROM purchase_lines
"""
