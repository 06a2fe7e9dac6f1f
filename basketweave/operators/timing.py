"""The buying cycle behind the weekly lags: how long households wait until they buy the target again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketweave.config import DEFAULT_SPEC, PanelSpec
from basketweave.functions.columns import is_target


def repurchase_timing(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """A life table of the days between target purchases: gap_days, purchases, at_risk, hazard.

    Each household's last purchase leaves an open gap up to the table's last day.  It counts as at risk for as long as it
    has lasted, so households that simply have not come back yet don't make the cycle look shorter.  Several target lines
    on a day are one purchase.
    """
    last = lines.agg(F.max(spec.day)).first()[0]
    days = lines.where(is_target(F.col(spec.item), spec.target)).select(spec.entity, spec.day).distinct()
    following = F.lead(spec.day).over(Window.partitionBy(spec.entity).orderBy(spec.day))  # at most a row per day of the span
    gaps = days.select(F.col(spec.day).alias("from"), following.alias("to"))
    lengths = (gaps.groupBy((F.coalesce("to", F.lit(last)) - F.col("from")).cast("int").alias("gap_days"))
               .agg(F.count("to").alias("purchases"), F.count(F.lit(1)).alias("ended")))
    longer = Window.orderBy(F.desc("gap_days"))  # a row per length, so again no more than the days of the span
    table = lengths.select("gap_days", "purchases", F.sum("ended").over(longer).alias("at_risk")).where("purchases > 0")
    return table.withColumn("hazard", F.col("purchases") / F.col("at_risk"))


REPURCHASE_TIMING_SQL = """
WITH d AS (SELECT DISTINCT household_key, day FROM purchase_lines WHERE commodity_desc = 'EGGS'),
g AS (SELECT a.household_key, a.day, min(b.day) - a.day AS gap FROM d a LEFT JOIN d b ON a.household_key = b.household_key AND b.day > a.day GROUP BY 1, 2),
o AS (SELECT coalesce(gap, (SELECT max(day) FROM purchase_lines) - day) AS length, gap IS NOT NULL AS closed FROM g)
SELECT CAST(x.length AS INT) AS gap_days, count(*) FILTER (WHERE y.closed AND y.length = x.length) AS purchases, count(*) AS at_risk,
       count(*) FILTER (WHERE y.closed AND y.length = x.length)::DOUBLE / count(*) AS hazard
FROM (SELECT DISTINCT length FROM o WHERE closed) x JOIN o y ON y.length >= x.length GROUP BY x.length
"""
