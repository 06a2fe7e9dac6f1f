"""Every commodity measured over the panel's weeks at once.

A commodity's flags in a household are one bit per week, so counting panel rows is counting bits: the panel is never built
for a commodity, nor are its weeks expanded.  The table between holds a row for each household and commodity it bought.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.config import DEFAULT_SPEC, PanelSpec
from basketweave.operators.calendar import day_bounds, day_window_map, lag_window_calendar, week_anchor_days, week_count
from basketweave.plans.panel import BASIC_PANEL_SQL, mask_aggregates, mask_chunks


def _item_masks(lines: DataFrame, spec: PanelSpec, lo: int, hi: int, n_weeks: int) -> DataFrame:
    """Per household and item, the weeks in which each lag's flag would be 1 with that item as the target."""
    calendar = lag_window_calendar(week_anchor_days(lines, spec, bounds=(lo, hi)), spec)
    days = day_window_map(calendar, hi, spec).groupBy(F.col("day").alias("_day")).agg(*mask_aggregates(spec, n_weeks))
    bought = lines.where(F.col(spec.item).isNotNull()).select(spec.entity, spec.item, spec.day)
    dated = bought.join(F.broadcast(days), F.col(spec.day) == F.col("_day"), "left")  # a row per day of the span
    return dated.groupBy(spec.entity, spec.item).agg(*mask_aggregates(spec, n_weeks, source="days"))


def _bits(n_weeks: int, mask) -> Column:
    """Set bits of ``mask(j)`` summed over the chunks j of the weeks."""
    return sum((F.bit_count(mask(j)).cast("long") for j in range(mask_chunks(n_weeks))), F.lit(0).cast("long"))


def _mask(prefix: str, lag: int):
    return lambda j: F.coalesce(F.col(f"{prefix}mask{lag}_{j}"), F.lit(0).cast("long"))


def repeat_rate_by_commodity(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per commodity: buyers and their share of all panel rows, last week's buyers, and how many of them bought again.

    Commodities are compared exactly.  One that was bought outside all windows has zero counts.
    """
    lo, hi = day_bounds(lines, spec)
    n_weeks = max(0, week_count(lo, hi, spec))
    masks = _item_masks(lines, spec, lo, hi, n_weeks) if n_weeks else lines.where(F.col(spec.item).isNotNull())
    now, before = _mask("_", 0), _mask("_", 1)
    counts = masks.groupBy(spec.item).agg(
        F.sum(_bits(n_weeks, now)).alias("buyers"), F.sum(_bits(n_weeks, before)).alias("last_week_buyers"),
        F.sum(_bits(n_weeks, lambda j: now(j).bitwiseAND(before(j)))).alias("repeats"))
    rows = n_weeks * lines.agg(F.count_distinct(spec.entity)).first()[0]
    return counts.select(spec.item, "buyers", F.try_divide(F.col("buyers"), F.lit(rows)).alias("base_rate"), "last_week_buyers", "repeats",
                         F.try_divide("repeats", "last_week_buyers").alias("repeat_rate"))


def leading_commodities(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per other commodity: panel rows whose household bought it last week, target buyers among them, and buyers expected.

    A row is expected to buy as often as all rows with the same lag flags do, so a lift above 1 is news that the flags don't
    have.
    """
    lo, hi = day_bounds(lines, spec)
    n_weeks = max(0, week_count(lo, hi, spec))
    others = F.col(spec.item) != spec.target
    if not n_weeks:
        none = lines.where(others).select(spec.item).distinct()
        return none.select(spec.item, *[F.lit(0).cast(t).alias(c) for c, t in (("exposed", "long"), ("buyers", "long"), ("expected", "double"))], F.lit(None).cast("double").alias("lift"))
    masks = _item_masks(lines, spec, lo, hi, n_weeks)
    own = masks.where(F.col(spec.item) == spec.target).drop(spec.item)
    own = own.select(spec.entity, *[F.col(c).alias(f"own{c}") for c in own.columns[1:]])

    def pattern(flags: tuple[int, ...]):
        """Weeks in which the household's lag flags are ``flags``; bits beyond the last week may be set too."""
        def of(j: int) -> Column:
            found = F.lit(-1).cast("long")
            for lag, flag in enumerate(flags, 1):
                own_mask = _mask("own_", lag)(j)
                found = found.bitwiseAND(own_mask if flag else F.bitwise_not(own_mask))
            return found
        return of

    def both(*parts):
        return _bits(n_weeks, lambda j: parts[0](j) if len(parts) == 1 else parts[0](j).bitwiseAND(parts[1](j)))

    patterns = list(product((0, 1), repeat=spec.n_lags - 1))
    label, exposed = _mask("own_", 0), _mask("_", 1)
    totals = own.agg(*[F.sum(both(label, pattern(p))).alias(f"y{i}") for i, p in enumerate(patterns)],
                     *[F.sum(both(lambda j, p=p: pattern(p)(j).bitwiseAND(_weeks(n_weeks, j)))).alias(f"n{i}") for i, p in enumerate(patterns)],
                     F.count(F.lit(1)).alias("households")).first()
    rows = [totals[f"n{i}"] or 0 for i in range(len(patterns))]
    rows[0] += n_weeks * (lines.agg(F.count_distinct(spec.entity)).first()[0] - totals["households"])  # those that never bought the target
    rates = [(totals[f"y{i}"] or 0) / n if n else 0.0 for i, n in enumerate(rows)]
    counts = masks.where(others).join(own, spec.entity, "left").groupBy(spec.item).agg(
        F.sum(both(exposed)).alias("exposed"), F.sum(both(exposed, label)).alias("buyers"),
        *[F.sum(both(exposed, pattern(p))).alias(f"n{i}") for i, p in enumerate(patterns)])
    expected = sum((F.col(f"n{i}") * F.lit(rate) for i, rate in enumerate(rates)), F.lit(0.0))
    return counts.select(spec.item, "exposed", "buyers", expected.alias("expected")).withColumn("lift", F.try_divide("buyers", "expected"))


def _weeks(n_weeks: int, chunk: int) -> Column:
    """Bits of the weeks that a chunk holds."""
    bits = min(63, n_weeks - 63 * chunk)
    return F.lit((1 << bits) - 1).cast("long")


# Every commodity's flags from their definition, one row per household, commodity and week with any.
_COMMODITY_FLAGS_SQL = """
WITH p AS (""" + BASIC_PANEL_SQL + """),
a AS (SELECT weekOf, max(day) AS anchor FROM (SELECT DISTINCT weekOf FROM p) JOIN (SELECT DISTINCT day FROM purchase_lines) ON day <= weekOf GROUP BY weekOf),
t AS (SELECT DISTINCT household_key, commodity_desc, day FROM purchase_lines WHERE commodity_desc IS NOT NULL),
f AS (SELECT household_key, commodity_desc, weekOf, max((day > anchor - 7)::INT) AS f0, max((day <= anchor - 7)::INT) AS f1
      FROM t JOIN a ON day BETWEEN anchor - 13 AND anchor GROUP BY 1, 2, 3),
c AS (SELECT DISTINCT commodity_desc FROM t)
"""

REPEAT_RATE_BY_COMMODITY_SQL = _COMMODITY_FLAGS_SQL + """
SELECT commodity_desc, CAST(coalesce(sum(f0), 0) AS BIGINT) AS buyers, coalesce(sum(f0), 0) / nullif((SELECT count(*) FROM p), 0) AS base_rate,
       CAST(coalesce(sum(f1), 0) AS BIGINT) AS last_week_buyers, CAST(coalesce(sum(f0 * f1), 0) AS BIGINT) AS repeats,
       sum(f0 * f1) / nullif(sum(f1), 0) AS repeat_rate
FROM c LEFT JOIN f USING (commodity_desc) GROUP BY commodity_desc
"""

LEADING_COMMODITIES_SQL = _COMMODITY_FLAGS_SQL + """,
m AS (SELECT *, avg(eggPurchase_week0) OVER (PARTITION BY eggPurchase_week1, eggPurchase_week2, eggPurchase_week3) AS usual FROM p),
e AS (SELECT commodity_desc, eggPurchase_week0 AS y, usual FROM f JOIN m USING (household_key, weekOf) WHERE f1 = 1)
SELECT commodity_desc, count(y) AS exposed, CAST(coalesce(sum(y), 0) AS BIGINT) AS buyers, coalesce(sum(usual), 0) AS expected, sum(y) / nullif(sum(usual), 0) AS lift
FROM c LEFT JOIN e USING (commodity_desc) WHERE commodity_desc <> 'EGGS' GROUP BY commodity_desc
"""
