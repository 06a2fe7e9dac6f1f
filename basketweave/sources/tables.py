"""Other stored tables and the table writer shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from basketweave.sources.lines import require_columns

SAVED_PREDICTION_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("row_num", T.LongType()),
    T.StructField("household_key", T.LongType()),
    T.StructField("predictions", T.DoubleType()),
    T.StructField("target", T.DoubleType()),
])

MODEL_SPEC_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("formula", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("decision_rule", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
])

MODEL_TERM_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
])


def _read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    from pyspark.sql import functions as F
    from basketweave.functions.columns import nan_to_null
    raw = spark.read.parquet(path)
    require_columns(raw, [f.name for f in schema.fields], what)
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def read_saved_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Prediction files of earlier runs: run_id, row_num, household_key, predictions, target."""
    return _read_declared(spark, path, SAVED_PREDICTION_SCHEMA, "saved predictions")


def read_model_specs(spark: SparkSession, path: str) -> DataFrame:
    """Model formulas: model_id, formula, family, decision_rule, created_at."""
    return _read_declared(spark, path, MODEL_SPEC_SCHEMA, "model specs")


def read_model_terms(spark: SparkSession, path: str) -> DataFrame:
    """Coefficients of stored models: model_id, term, estimate."""
    return _read_declared(spark, path, MODEL_TERM_SCHEMA, "model terms")


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` at ``path``, replacing what was there.

    CSV gets a header and no index, and writes nulls as empty fields.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table`.

    CSV needs ``schema``; both an empty field and ``NA`` read as null.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return df
    if fmt == "csv":
        if schema is None:
            raise ValueError("reading CSV needs a declared schema")
        return spark.read.option("header", True).option("nullValue", "NA").schema(schema).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def publish_table(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Make ``df`` the current table of ``folder``, and return it as written.

    It is written beside the table before it, then one small append names it as current.  A job that stops
    halfway leaves the earlier table in force.  Earlier tables stay for those still reading them.
    """
    spark = df.sparkSession
    log = read_if_written(spark, f"{folder}/current")
    number = 1 + ((log.agg(F.max("number")).first()[0] or 0) if log is not None else 0)
    name = f"table-{number}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).parquet(f"{folder}/{name}")
    spark.range(1).select(F.lit(number).alias("number"), F.lit(name).alias("name")).write.mode("append").parquet(f"{folder}/current")
    return spark.read.parquet(f"{folder}/{name}")


def current_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table that :func:`publish_table` last put in ``folder``, or None where it has put none."""
    log = read_if_written(spark, f"{folder}/current")
    if log is None:
        return None
    name = log.orderBy(F.desc("number"), "name").first()["name"]
    return spark.read.parquet(f"{folder}/{name}")
