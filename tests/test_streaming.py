import glob
import os

from pyspark.sql import functions as F

from basketweave import jobs
from basketweave.sources.lines import conform_lines
from tests.compare import canonical


def land_in_load_order(spark, lines, folder, parts):
    """Write the lines as ``parts`` files in load order, as a loader would deliver them."""
    ranked = lines.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("loaded_at", "row_seq")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"batch-{i:03d}")
        (ranked.where(F.col("_part") == i).drop("_part")
         .withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
         .coalesce(1).write.mode("overwrite").parquet(path))
        paths.append(glob.glob(os.path.join(path, "*.parquet"))[0])
    return paths


def stage(paths, landing):
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(os.path.dirname(p)) + ".parquet"))


def test_load_times_are_utc_in_every_session_zone(spark, small_dir):
    def loads():
        found = jobs.ingest_lines_stream(spark, small_dir)
        return {tuple(r) for r in found.select("row_seq", F.unix_micros("loaded_at")).collect()}

    want = loads()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert loads() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def folder_of_lines(spark, scratch_dir):
    """Lines made up for the test, in a table that is a folder of two files; the last copies the first."""
    i = F.col("id") % 39
    lines = conform_lines(spark.range(40).select(
        (i % 5).alias("household_key"), F.when(i % 4 > 0, i).alias("basket_id"), (i % 7).alias("day"), i.alias("product_id"),
        F.when(i % 3 == 0, "EGGS").otherwise("BREAD").alias("commodity_desc"), (i / 2).alias("net_spend_amt"), F.lit(0.0).alias("loy_card_disc"),
        i.alias("row_seq"), F.timestamp_seconds(i * 86400).alias("loaded_at")))
    lines.repartition(2).write.parquet(os.path.join(scratch_dir, "purchase_lines.parquet"))
    return lines


def test_daily_counts_read_a_table_of_several_files(spark, scratch_dir):
    lines = folder_of_lines(spark, scratch_dir)
    want = lines.groupBy("day").agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("basket_id").alias("baskets"),
                                    F.count_distinct(F.when(F.col("commodity_desc") == "EGGS", F.col("household_key"))).alias("target_households"))
    assert canonical(jobs.daily_target_buyers_stream(spark, scratch_dir).toPandas()) == canonical(want.toPandas())


def test_household_activity_reads_a_table_of_several_files(spark, scratch_dir):
    lines = folder_of_lines(spark, scratch_dir)
    want = lines.groupBy("household_key").agg(
        F.count("basket_id").alias("numBaskets"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.max(F.when(F.col("commodity_desc") == "EGGS", F.col("day"))).alias("last_target_day"))
    assert canonical(jobs.household_activity_stream(spark, scratch_dir).toPandas()) == canonical(want.toPandas())


def test_ingest_reads_a_table_of_several_files(spark, scratch_dir):
    lines = folder_of_lines(spark, scratch_dir)
    got = jobs.ingest_lines_stream(spark, scratch_dir)
    assert canonical(got.toPandas()) == canonical(lines.dropDuplicates(["row_seq"]).toPandas())
