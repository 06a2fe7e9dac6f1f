"""The training panel with household features as they were known before each label week.

The features of the other panels span a household's whole history, so a model learns from the week that it predicts and
from later ones.  Here a week's features end where its first lag window ends, ``period`` days before its anchor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketweave.config import DEFAULT_SPEC, PanelSpec
from basketweave.functions.columns import is_target
from basketweave.operators.calendar import day_bounds, week_anchor_days, week_count
from basketweave.plans.panel import BASIC_PANEL_SQL, expand_weeks, household_masks

FEATURES = ("avgBasketLoyaltyDiscount", "avgSpendAmtPerBasket")


def _first_weeks(anchors: DataFrame, lo: int, hi: int, spec: PanelSpec) -> DataFrame:
    """Each day with the earliest week (the largest ``w``) whose features include it; a row per day of the time span."""
    by_week = Window.orderBy(F.desc("w"))  # a row per week
    cut = F.col("anchor") - spec.period
    weeks = anchors.select(F.expr(f"CAST(({hi} - weekOf) DIV {spec.period} AS INT)").alias("w"), cut.alias("cut"))
    spans = weeks.select("w", "cut", F.coalesce(F.lag("cut").over(by_week), F.lit(lo - 1)).alias("after")).where("cut > after")
    return spans.select("w", F.explode(F.sequence(F.col("after") + 1, F.col("cut"))).alias("_day"))


def _history(lines: DataFrame, first_weeks: DataFrame, n_weeks: int, spec: PanelSpec) -> DataFrame:
    """Per household, spans of weeks ``w`` (from ``oldest`` to ``latest``) with the same features.

    An average over baskets is the sum of their lines so far over the baskets begun so far, so a basket that still grows needs
    no second look.  Lines are reduced to baskets and weeks, then to households and weeks, before any row is ordered.
    """
    other = ~is_target(F.col(spec.item), spec.target)
    dated = lines.where(F.col(spec.basket).isNotNull()).join(F.broadcast(first_weeks), F.col(spec.day) == F.col("_day"))
    baskets = dated.groupBy(spec.entity, spec.basket, "w").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(other, 1)).alias("others"), F.coalesce(F.sum("loy_card_disc"), F.lit(0.0)).alias("discount"),
        F.coalesce(F.sum(F.when(other, F.col("net_spend_amt"))), F.lit(0.0)).alias("spend"))
    basket = Window.partitionBy(spec.entity, spec.basket)
    begun = baskets.select("*", (F.col("w") == F.max("w").over(basket)).alias("new"),
                           (F.col("w") == F.max(F.when(F.col("others") > 0, F.col("w"))).over(basket)).alias("new_other"))
    sums = {"lines": F.sum("lines"), "discount": F.sum("discount"), "spend": F.sum("spend"),
            "baskets": F.count(F.when(F.col("new"), 1)), "other_baskets": F.count(F.when(F.col("new_other"), 1))}
    weekly = begun.groupBy(spec.entity, "w").agg(*[c.alias(n) for n, c in sums.items()])
    # Every household begins with nothing in the oldest week.
    start = lines.select(spec.entity).distinct().select(spec.entity, F.lit(n_weeks - 1).alias("w"), *[F.lit(0).cast(t).alias(n) for n, t in weekly.dtypes[2:]])
    steps = start.unionByName(weekly).groupBy(spec.entity, "w").agg(*[F.sum(n).alias(n) for n in sums])
    past = Window.partitionBy(spec.entity).orderBy(F.desc("w"))  # at most a row per week
    so_far = steps.select(spec.entity, F.col("w").alias("oldest"), (F.coalesce(F.lead("w").over(past), F.lit(-1)) + 1).alias("latest"), *[F.sum(n).over(past).alias(n) for n in sums])
    return so_far.select(spec.entity, "oldest", "latest", F.col("lines").alias(spec.count_name),
                         F.try_divide("discount", "baskets").alias(FEATURES[0]), F.try_divide("spend", "other_baskets").alias(FEATURES[1]))


def point_in_time_panel(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The basic panel's rows and flags, with a household's line count and basket averages as known before each label week.

    A line counts from the first week whose first lag window ends on its day or later; a basket with lines on several days
    counts with those up to that day.  Weeks before a household's first line have a count of 0 and no averages.
    """
    lo, hi = day_bounds(lines, spec)
    n_weeks = week_count(lo, hi, spec)
    columns = [spec.entity, "weekOf", *spec.flags, spec.count_name, *FEATURES]
    if n_weeks <= 0:
        flags = ", ".join(f"{f} int" for f in spec.flags)
        return lines.sparkSession.createDataFrame([], f"{spec.entity} bigint, weekOf int, {flags}, {spec.count_name} bigint, {FEATURES[0]} double, {FEATURES[1]} double")
    first_weeks = _first_weeks(week_anchor_days(lines, spec, bounds=(lo, hi)), lo, hi, spec)
    households = household_masks(lines, spec, lo, hi, n_weeks).join(_history(lines, first_weeks, n_weeks, spec), spec.entity)
    panel = expand_weeks(households, spec, hi, n_weeks, [spec.entity, spec.count_name, *FEATURES], F.sequence("latest", "oldest"))
    return panel.select(F.col(spec.entity).cast("long").alias(spec.entity), *columns[1:-3], F.col(spec.count_name).cast("long").alias(spec.count_name), *FEATURES)


# The same panel straight from its definition: every line joined to every week that may know it.
POINT_IN_TIME_PANEL_SQL = """
WITH p AS (""" + BASIC_PANEL_SQL + """),
w AS (SELECT DISTINCT weekOf FROM p),
a AS (SELECT weekOf, max(day) - 7 AS cut FROM w JOIN (SELECT DISTINCT day FROM purchase_lines) ON day <= weekOf GROUP BY weekOf),
l AS (SELECT household_key, weekOf, basket_id, commodity_desc IS DISTINCT FROM 'EGGS' AS other,
             CASE WHEN isnan(net_spend_amt) THEN NULL ELSE net_spend_amt END AS spend,
             CASE WHEN isnan(loy_card_disc) THEN NULL ELSE loy_card_disc END AS disc
      FROM purchase_lines JOIN a ON day <= cut WHERE basket_id IS NOT NULL),
b AS (SELECT household_key, weekOf, basket_id, count(*) AS n, coalesce(sum(disc), 0) AS disc,
             CASE WHEN bool_or(other) THEN coalesce(sum(spend) FILTER (WHERE other), 0) END AS spend FROM l GROUP BY 1, 2, 3),
h AS (SELECT household_key, weekOf, sum(n) AS n, avg(disc) AS disc, avg(spend) AS spend FROM b GROUP BY 1, 2)
SELECT household_key, weekOf, eggPurchase_week0, eggPurchase_week1, eggPurchase_week2, eggPurchase_week3,
       CAST(coalesce(n, 0) AS BIGINT) AS numBaskets, disc AS avgBasketLoyaltyDiscount, spend AS avgSpendAmtPerBasket
FROM p LEFT JOIN h USING (household_key, weekOf)
"""
