"""Weekly forecasts kept in one store, replaced by model and base week."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketweave.config import DEFAULT_SPEC, PanelSpec
from basketweave.operators.scoring import NEXT_WEEK_FORECASTS_SQL, score_panel_rows
from basketweave.plans.forecast import next_week_rows
from basketweave.sources.tables import read_if_written

FORECASTS = "model_id string, base_week int, household_key bigint, probability double"
KEYS = ["model_id", "base_week"]


class ForecastStore:
    """Forecasts in ``folder``: a folder of rows for each write, and a log of which write holds each model and base week.

    A write adds its rows first and then, in one small append, the log's rows that put them in force.  One that stops before
    the append changes nothing, and no other week's forecasts are copied.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _log(self) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.folder}/log")

    def is_empty(self) -> bool:
        return self._log() is None

    def replace(self, forecasts: DataFrame) -> None:
        """Put ``forecasts`` in force for all models and base weeks that they hold."""
        log, write = self._log(), uuid.uuid4().hex[:12]
        number = 1 + (0 if log is None else log.agg(F.max("number")).first()[0] or 0)
        path = f"{self.folder}/forecasts/write={write}"
        forecasts.select("model_id", F.col("base_week").cast("int"), F.col("household_key").cast("long"), "probability").write.parquet(path)
        held = self.spark.read.schema(FORECASTS).parquet(path).select(*KEYS).distinct()
        held.select(*KEYS, F.lit(number).alias("number"), F.lit(write).alias("write")).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def read(self) -> DataFrame:
        """One row per model, base week and household."""
        log = self._log()
        if log is None:
            return self.spark.createDataFrame([], FORECASTS)
        latest = Window.partitionBy(*KEYS).orderBy(F.desc("number"), "write")
        current = log.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").select(*KEYS, "write")
        rows = self.spark.read.schema(f"{FORECASTS}, write string").parquet(f"{self.folder}/forecasts")
        return rows.join(F.broadcast(current), [*KEYS, "write"], "left_semi").drop("write")  # a row per model and week


def next_week_forecasts(latest: DataFrame, models: dict, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every model's forecast for every household from the latest week's panel rows."""
    scored = score_panel_rows(next_week_rows(latest, spec), models, spec.entity)
    return scored.select("model_id", F.col("weekOf").alias("base_week"), F.col(spec.entity).alias("household_key"), "probability")


def with_classes(forecasts: DataFrame, specs: DataFrame) -> DataFrame:
    """``forecasts`` with class = 1 where the probability reaches the model's decision rule, 0 below it, null without either."""
    rules = specs.groupBy("model_id").agg(F.max("decision_rule").alias("_rule"))
    reached = F.when(~F.isnan("probability") & ~F.isnan("_rule"), (F.col("probability") >= F.col("_rule")).cast("int"))
    return forecasts.join(F.broadcast(rules), "model_id", "left").select(*forecasts.columns, reached.alias("class"))  # a row per model


# The store after a run that adds every model's forecast of the week after the last day.
UPDATE_FORECAST_STORE_SQL = """
WITH n AS (""" + NEXT_WEEK_FORECASTS_SQL + """),
s AS (SELECT model_id, base_week, household_key, probability FROM n
      UNION ALL SELECT model_id, base_week, household_key, probability FROM weekly_forecasts w
      WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.model_id = w.model_id AND n.base_week = w.base_week))
SELECT s.*, CASE WHEN NOT isnan(probability) AND NOT isnan(decision_rule) THEN (probability >= decision_rule)::INT END AS class
FROM s LEFT JOIN model_specs USING (model_id)
"""
