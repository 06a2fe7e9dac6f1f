"""Purchase lines: the declared schema, required columns and cleaning.

Lines are read under a declared schema, never inferred, so a type drift in
the input is caught at the scan instead of deep inside a job.  A NaN amount
is not a number anyone paid and becomes null; nothing else is altered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketweave.functions.columns import nan_to_null

LINE_SCHEMA = T.StructType([
    T.StructField("household_key", T.LongType()),
    T.StructField("basket_id", T.LongType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("department", T.StringType()),
    T.StructField("commodity_desc", T.StringType()),
    T.StructField("net_spend_amt", T.DoubleType()),
    T.StructField("loy_card_disc", T.DoubleType()),
    T.StructField("marital_status_code", T.StringType()),
    T.StructField("age_desc", T.StringType()),
    T.StructField("income_desc", T.StringType()),
    T.StructField("homeowner_desc", T.StringType()),
    T.StructField("hh_comp_desc", T.StringType()),
    T.StructField("household_size_desc", T.StringType()),
    T.StructField("kid_category_desc", T.StringType()),
    T.StructField("row_seq", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

REQUIRED_LINE_COLUMNS = (
    "household_key", "basket_id", "day", "product_id",
    "commodity_desc", "net_spend_amt", "loy_card_disc",
)

AMOUNT_COLUMNS = ("net_spend_amt", "loy_card_disc")


class MissingColumnsError(ValueError):
    """The input lacks columns a job cannot run without."""


def require_columns(df: DataFrame, required, what: str = "input") -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def conform_lines(df: DataFrame) -> DataFrame:
    """Cast a frame of lines to the declared schema and clean the amounts.

    Required columns must be present; optional ones that are absent come
    back as typed nulls, so every job sees the same columns.
    """
    require_columns(df, REQUIRED_LINE_COLUMNS, "purchase lines")
    cols = []
    for f in LINE_SCHEMA.fields:
        if f.name in df.columns:
            c = F.col(f.name).cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if f.name in AMOUNT_COLUMNS:
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan purchase lines at ``path`` (Parquet, or CSV with a header).

    Parquet is read with the declared types of the columns it has, so filters
    on them reach the scan.  CSV is read with
    the declared schema directly, empty fields and ``NA`` meaning null.
    """
    if fmt == "parquet":
        found = spark.read.parquet(path)
        require_columns(found, REQUIRED_LINE_COLUMNS, "purchase lines")
        raw = spark.read.schema(T.StructType([f for f in LINE_SCHEMA.fields if f.name in found.columns])).parquet(path)
    elif fmt == "csv":
        raw = (spark.read.option("header", True).option("nullValue", "NA")
               .option("emptyValue", None).schema(_csv_schema(spark, path))
               .csv(path))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform_lines(raw)


def _csv_schema(spark: SparkSession, path: str) -> T.StructType:
    """The declared schema restricted to the columns a CSV header names."""
    header = spark.read.option("header", True).csv(path).columns
    by_name = {f.name: f for f in LINE_SCHEMA.fields}
    return T.StructType([by_name.get(c, T.StructField(c, T.StringType())) for c in header])


def flag_target(df: DataFrame, item: str = "commodity_desc", target: str = "EGGS",
                name: str = "isEggPurchase") -> DataFrame:
    """Add a 0/1 column: 1 where ``item`` equals ``target`` exactly."""
    from basketweave.functions.columns import target_flag
    return df.withColumn(name, target_flag(F.col(item), target))
