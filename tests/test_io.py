import os

import pytest
from pyspark.sql import functions as F

from basketweave.sources.lines import MissingColumnsError, conform_lines, read_lines
from basketweave.sources.tables import read_table, write_table
from basketweave.plans.panel import build_basic_panel
from tests.fixtures import NINE_ROWS, make_lines


def test_missing_required_column_fails(spark):
    df = spark.createDataFrame([(1, 2, 3)], "household_key long, basket_id long, day int")
    with pytest.raises(MissingColumnsError):
        conform_lines(df)


def test_nan_amounts_become_null_and_strings_stay(spark, scratch_dir):
    rows = [(1, 1, 10, 1, " eggs", float("nan"), None, None), (2, 1, 10, 2, "EGGS", -1.5, float("nan"), "A")]
    lines = make_lines(spark, rows)
    got = {r["row_seq"]: r for r in lines.collect()}
    assert got[1]["net_spend_amt"] is None and got[1]["commodity_desc"] == " eggs"
    assert got[2]["net_spend_amt"] == -1.5 and got[2]["loy_card_disc"] is None
    path = os.path.join(scratch_dir, "lines.parquet")
    lines.write.parquet(path)
    again = read_lines(spark, path)
    assert again.count() == 2 and again.where(F.isnan("net_spend_amt")).count() == 0


def test_csv_round_trip_keeps_nulls(spark, scratch_dir):
    lines = make_lines(spark, NINE_ROWS)
    path = os.path.join(scratch_dir, "lines.csv")
    write_table(lines, path, fmt="csv")
    back = read_lines(spark, path, fmt="csv")
    key = ["row_seq"]
    a = sorted(lines.drop("loaded_at").collect(), key=lambda r: r["row_seq"])
    b = sorted(back.drop("loaded_at").collect(), key=lambda r: r["row_seq"])
    assert a == b
    panel = build_basic_panel(lines)
    write_table(panel, os.path.join(scratch_dir, "panel.csv"), fmt="csv")
    reread = read_table(spark, os.path.join(scratch_dir, "panel.csv"), panel.schema, fmt="csv")
    assert sorted(reread.collect()) == sorted(panel.collect())
    assert key
