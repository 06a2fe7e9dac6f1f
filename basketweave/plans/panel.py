"""Household-by-week panels of lagged target-purchase flags.

For lines with days ``lo..hi`` and ``L`` weekly flags the panel has
``W = floor((hi - lo + 1) / period) - L + 1`` weeks, ``weekOf = hi - period*w``
for ``w = 0..W-1``, and one row per (household present anywhere, week) — also
for weeks before a household's first line.  Flag ``k`` of a week is 1 when the
household bought the target in ``[anchor - period*k - period + 1, anchor - period*k]``,
where the anchor is the week's last selling day (see
:mod:`basketweave.operators.calendar`).  Flag 0 is the label.

``numBaskets`` counts the household's lines that carry a basket id over its
whole history (lines, not distinct baskets).  Like the basket averages of the
enriched panel it spans every week, the label week and later ones included,
so it leaks future activity into past rows; models using it should be read
with that in mind.

Plan: flags and counts come from one pass over four columns of the lines
(two further passes read only ``day``, for the bounds and the anchors).
Target lines are joined to a broadcast
map from day to the (week, lag) windows that contain it; everything is then
aggregated by household in one shuffle, with map-side partial aggregation,
so a household holding a large share of the lines is reduced before the
shuffle.  Each household's flags travel as bitmasks (one bit per week), and
the dense panel is generated from the household rows by ``explode`` without
a second join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.config import DEFAULT_SPEC, PanelSpec
from basketweave.functions.columns import is_target, week_label
from basketweave.operators.household import first_values
from basketweave.operators.calendar import (
    day_bounds, day_window_map, lag_window_calendar, week_anchor_days, week_count,
)

MASK_BITS = 63


def basic_panel_ddl(spec: PanelSpec = DEFAULT_SPEC) -> str:
    flags = ", ".join(f"{f} int" for f in spec.flags)
    return f"{spec.entity} bigint, {spec.count_name} bigint, weekOf int, {flags}"


def enriched_panel_ddl(spec: PanelSpec = DEFAULT_SPEC) -> str:
    demo = ", ".join(f"{c} string" for c in spec.demographics)
    return (basic_panel_ddl(spec) + f", week string, {demo}, "
            "avgBasketLoyaltyDiscount double, avgSpendAmtPerBasket double")


def enriched_panel_types(spec: PanelSpec = DEFAULT_SPEC) -> dict[str, str]:
    """Column name -> Spark type of the enriched panel, without needing a session."""
    types = {spec.entity: "bigint", spec.count_name: "bigint", "weekOf": "int"}
    types.update({f: "int" for f in spec.flags})
    types["week"] = "string"
    types.update({c: "string" for c in spec.demographics})
    types.update({"avgBasketLoyaltyDiscount": "double", "avgSpendAmtPerBasket": "double"})
    return types


def _line_windows(lines: DataFrame, spec: PanelSpec, lo: int, hi: int) -> DataFrame:
    anchors = week_anchor_days(lines, spec, bounds=(lo, hi))
    calendar = day_window_map(lag_window_calendar(anchors, spec), hi, spec)
    calendar = calendar.withColumnRenamed("day", "_window_day")
    calendar = F.broadcast(calendar)  # a row per day, week and lag: 28 a week
    keyed = lines.withColumn("_target_day", F.when(is_target(F.col(spec.item), spec.target), F.col(spec.day)))
    joined = keyed.join(calendar, keyed["_target_day"] == calendar["_window_day"], "left")
    return joined.withColumn("primary", F.coalesce(F.col("primary"), F.lit(True)))


def mask_chunks(n_weeks: int) -> int:
    return (n_weeks + MASK_BITS - 1) // MASK_BITS


def mask_aggregates(spec: PanelSpec, n_weeks: int, source: str | None = None) -> list[Column]:
    """bit_or aggregates: bit (w mod 63) of mask (lag k, chunk w div 63) is set when the flag is 1.

    With ``source`` the masks are re-aggregated from already aggregated columns.
    """
    out = []
    for k in range(spec.n_lags):
        for j in range(mask_chunks(n_weeks)):
            name = f"_mask{k}_{j}"
            if source is not None:
                out.append(F.bit_or(F.col(name)).alias(name))
                continue
            in_chunk = ((F.col("lag") == k) & (F.col("w") >= j * MASK_BITS)
                        & (F.col("w") < (j + 1) * MASK_BITS))
            bit = F.expr(f"shiftleft(CAST(1 AS BIGINT), w - {j * MASK_BITS})")
            out.append(F.bit_or(F.when(in_chunk, bit)).alias(name))
    return out


def expand_weeks(households: DataFrame, spec: PanelSpec, hi: int, n_weeks: int,
                 keep: list[str], weeks: Column | None = None) -> DataFrame:
    """One row per household and week, flags read from the household's masks.

    ``weeks`` lists each row's week numbers (0 = latest) where they aren't all ``n_weeks``.
    """
    chunks = mask_chunks(n_weeks)
    mask_cols = [f"_mask{k}_{j}" for k in range(spec.n_lags) for j in range(chunks)]
    rows = households.select(*keep, *mask_cols,
                             F.explode(F.sequence(F.lit(0), F.lit(n_weeks - 1)) if weeks is None else weeks).alias("w"))
    flags = []
    for k in range(spec.n_lags):
        words = ", ".join(f"coalesce(_mask{k}_{j}, CAST(0 AS BIGINT))" for j in range(chunks))
        word = f"element_at(array({words}), CAST(w DIV {MASK_BITS} AS INT) + 1)"
        flags.append(F.expr(f"CAST(shiftright({word}, CAST(w % {MASK_BITS} AS INT)) & 1 AS INT)")
                     .alias(spec.flag(k)))
    week_of = (F.lit(hi) - F.lit(spec.period) * F.col("w")).cast("int").alias("weekOf")
    return rows.select(*keep, week_of, *flags)


def household_masks(lines: DataFrame, spec: PanelSpec, lo: int, hi: int, n_weeks: int) -> DataFrame:
    """One row per household with its flags as bitmasks over the weeks."""
    return _line_windows(lines, spec, lo, hi).groupBy(spec.entity).agg(*mask_aggregates(spec, n_weeks))


def build_basic_panel(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC, weeks: int | None = None) -> DataFrame:
    """Transactions to the dense basic panel, or only its latest ``weeks`` weeks.

    Columns: entity, numBaskets, weekOf, flag 0 .. flag L-1.  Empty, with the
    same columns, when the data spans fewer than ``period * n_lags`` days.
    """
    lo, hi = day_bounds(lines, spec)
    n_weeks = week_count(lo, hi, spec)
    if n_weeks <= 0:
        return lines.sparkSession.createDataFrame([], basic_panel_ddl(spec))
    n_weeks = min(n_weeks, weeks or n_weeks)
    joined = _line_windows(lines, spec, lo, hi)
    households = joined.groupBy(spec.entity).agg(
        F.count(F.when(F.col("primary"), F.col(spec.basket))).alias(spec.count_name),
        *mask_aggregates(spec, n_weeks))
    panel = expand_weeks(households, spec, hi, n_weeks, [spec.entity, spec.count_name])
    return panel.select(F.col(spec.entity).cast("long"), F.col(spec.count_name).cast("long"),
                        "weekOf", *spec.flags)


def build_enriched_panel(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC, weeks: int | None = None) -> DataFrame:
    """The basic panel plus a week label, demographics and two basket averages.

    Household columns, computed in the same single pass over the lines:

    * each demographic column: its value on the household's first line (in
      ``order``) among lines where it is non-null; ties broken on the value
      (see :func:`basketweave.operators.household.first_values`);
    * avgBasketLoyaltyDiscount: mean over the household's baskets of the
      basket's summed loyalty discount (0 for a basket whose discounts are all
      missing); null without baskets;
    * avgSpendAmtPerBasket: the same over spend on non-target lines, baskets
      with only target lines dropping out.

    Lines are reduced to one row per (household, basket), then to one row per
    household, all by hash aggregation; the first demographic values come
    from a second, column-pruned scan and are joined at household grain;
    then the rows are expanded to weeks.
    """
    lo, hi = day_bounds(lines, spec)
    n_weeks = week_count(lo, hi, spec)
    if n_weeks <= 0:
        return lines.sparkSession.createDataFrame([], enriched_panel_ddl(spec))
    n_weeks = min(n_weeks, weeks or n_weeks)
    joined = _line_windows(lines, spec, lo, hi)
    primary = F.col("primary")
    non_target = ~is_target(F.col(spec.item), spec.target)
    basket = F.col(spec.basket)
    baskets = joined.groupBy(spec.entity, spec.basket).agg(
        F.count(F.when(primary, basket)).alias("_lines"),
        F.coalesce(F.sum(F.when(primary, F.col("loy_card_disc"))), F.lit(0.0)).alias("_disc"),
        F.coalesce(F.sum(F.when(primary & non_target, F.col("net_spend_amt"))), F.lit(0.0)).alias("_spend"),
        F.count(F.when(primary & non_target, F.lit(1))).alias("_non_target_lines"),
        *mask_aggregates(spec, n_weeks))
    has_basket = basket.isNotNull()
    households = baskets.groupBy(spec.entity).agg(
        F.sum("_lines").alias(spec.count_name),
        F.avg(F.when(has_basket, F.col("_disc"))).alias("avgBasketLoyaltyDiscount"),
        F.avg(F.when(has_basket & (F.col("_non_target_lines") > 0), F.col("_spend"))).alias("avgSpendAmtPerBasket"),
        *mask_aggregates(spec, n_weeks, source="baskets"))
    firsts = first_values(lines, spec.entity, spec.order, spec.demographics)
    households = households.join(firsts, spec.entity, "left")
    keep = [spec.entity, spec.count_name, *spec.demographics, "avgBasketLoyaltyDiscount", "avgSpendAmtPerBasket"]
    panel = expand_weeks(households, spec, hi, n_weeks, keep)
    return panel.select(
        F.col(spec.entity).cast("long"), F.col(spec.count_name).cast("long"), "weekOf", *spec.flags,
        week_label(F.col("weekOf")).alias("week"), *spec.demographics,
        F.col("avgBasketLoyaltyDiscount").cast("double"), F.col("avgSpendAmtPerBasket").cast("double"))


def single_lag_flag(lines: DataFrame, num_lag: int = 1, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per household: 1 if it bought the target in the ``period`` days ending
    ``num_lag`` periods before the table's last day, else 0.

    The window is fixed from the last day (no anchor), as a single lag
    column computed on its own.
    """
    hi = day_bounds(lines, spec)[1]
    name = spec.flag(num_lag)
    if hi is None:
        return lines.sparkSession.createDataFrame([], f"{spec.entity} bigint, {name} int")
    end = hi - spec.period * num_lag
    hit = is_target(F.col(spec.item), spec.target) & F.col(spec.day).between(end - spec.period + 1, end)
    return (lines.groupBy(spec.entity)
            .agg(F.max(F.when(hit, 1).otherwise(0)).cast("int").alias(name))
            .select(F.col(spec.entity).cast("long"), name))


# The basic panel in SQL, straight from its definition: every household in
# every week, the anchor as the last selling day at or before the week's end,
# and a flag per lag window.  Used to check the distributed plan above.
BASIC_PANEL_SQL = """
WITH b AS (SELECT min(day) AS lo, max(day) AS hi FROM purchase_lines),
w AS (SELECT CAST(hi - 7 * i AS INT) AS weekOf
      FROM b, range(0, CAST(floor((hi - lo + 1) / 7) - 3 AS BIGINT)) AS t(i)),
days AS (SELECT DISTINCT day FROM purchase_lines),
a AS (SELECT weekOf, max(day) AS anchor FROM w JOIN days ON day <= weekOf GROUP BY weekOf),
h AS (SELECT household_key, count(basket_id) AS numBaskets FROM purchase_lines GROUP BY household_key),
t AS (SELECT DISTINCT household_key, day FROM purchase_lines WHERE commodity_desc = 'EGGS'),
f AS (SELECT t.household_key, a.weekOf,
        max(CASE WHEN t.day BETWEEN a.anchor - 6 AND a.anchor THEN 1 ELSE 0 END) AS f0,
        max(CASE WHEN t.day BETWEEN a.anchor - 13 AND a.anchor - 7 THEN 1 ELSE 0 END) AS f1,
        max(CASE WHEN t.day BETWEEN a.anchor - 20 AND a.anchor - 14 THEN 1 ELSE 0 END) AS f2,
        max(CASE WHEN t.day BETWEEN a.anchor - 27 AND a.anchor - 21 THEN 1 ELSE 0 END) AS f3
      FROM t JOIN a ON t.day BETWEEN a.anchor - 27 AND a.anchor GROUP BY 1, 2)
SELECT h.household_key, h.numBaskets, a.weekOf,
       CAST(coalesce(f0, 0) AS INT) AS eggPurchase_week0, CAST(coalesce(f1, 0) AS INT) AS eggPurchase_week1,
       CAST(coalesce(f2, 0) AS INT) AS eggPurchase_week2, CAST(coalesce(f3, 0) AS INT) AS eggPurchase_week3
FROM h CROSS JOIN a LEFT JOIN f ON f.household_key = h.household_key AND f.weekOf = a.weekOf
"""

# The enriched panel in SQL: the basic panel joined to per-household
# demographics (first non-null value in row_seq order) and basket averages.
ENRICHED_PANEL_SQL = """
WITH p AS (""" + BASIC_PANEL_SQL + """),
l AS (SELECT *, CASE WHEN isnan(net_spend_amt) THEN NULL ELSE net_spend_amt END AS spend,
             CASE WHEN isnan(loy_card_disc) THEN NULL ELSE loy_card_disc END AS disc FROM purchase_lines),
d AS (SELECT household_key,
  arg_min(marital_status_code, row_seq) FILTER (WHERE marital_status_code IS NOT NULL) AS marital_status_code,
  arg_min(age_desc, row_seq) FILTER (WHERE age_desc IS NOT NULL) AS age_desc,
  arg_min(income_desc, row_seq) FILTER (WHERE income_desc IS NOT NULL) AS income_desc,
  arg_min(homeowner_desc, row_seq) FILTER (WHERE homeowner_desc IS NOT NULL) AS homeowner_desc,
  arg_min(hh_comp_desc, row_seq) FILTER (WHERE hh_comp_desc IS NOT NULL) AS hh_comp_desc,
  arg_min(household_size_desc, row_seq) FILTER (WHERE household_size_desc IS NOT NULL) AS household_size_desc,
  arg_min(kid_category_desc, row_seq) FILTER (WHERE kid_category_desc IS NOT NULL) AS kid_category_desc
  FROM l GROUP BY household_key),
bd AS (SELECT household_key, avg(total) AS avgBasketLoyaltyDiscount FROM (
         SELECT household_key, basket_id, coalesce(sum(disc), 0) AS total FROM l
         WHERE basket_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
bs AS (SELECT household_key, avg(total) AS avgSpendAmtPerBasket FROM (
         SELECT household_key, basket_id, coalesce(sum(spend), 0) AS total FROM l
         WHERE basket_id IS NOT NULL AND commodity_desc IS DISTINCT FROM 'EGGS' GROUP BY 1, 2) GROUP BY 1)
SELECT p.household_key, p.numBaskets, p.weekOf, p.eggPurchase_week0, p.eggPurchase_week1,
       p.eggPurchase_week2, p.eggPurchase_week3, 'Week of ' || CAST(p.weekOf AS VARCHAR) AS week,
       d.marital_status_code, d.age_desc, d.income_desc, d.homeowner_desc, d.hh_comp_desc,
       d.household_size_desc, d.kid_category_desc, bd.avgBasketLoyaltyDiscount, bs.avgSpendAmtPerBasket
FROM p LEFT JOIN d USING (household_key) LEFT JOIN bd USING (household_key) LEFT JOIN bs USING (household_key)
"""


def _with_view(name: str, body: str, sql: str) -> str:
    head = f"WITH {name} AS ({body})"
    rest = sql.lstrip()
    if rest[:5].upper() == "WITH ":
        return head + ",\n" + rest[5:]
    if rest.startswith(","):
        return head + rest
    return head + "\n" + rest


def over_basic_panel(sql: str) -> str:
    """``sql`` reading a view ``basic_panel``, made self-contained over purchase_lines."""
    return _with_view("basic_panel", BASIC_PANEL_SQL, sql)


def over_enriched_panel(sql: str) -> str:
    """``sql`` reading a view ``enriched_panel``, made self-contained over purchase_lines."""
    return _with_view("enriched_panel", ENRICHED_PANEL_SQL, sql)


SINGLE_LAG_FLAG_SQL = """
SELECT household_key,
       max(CASE WHEN commodity_desc = 'EGGS' AND day BETWEEN hi - 13 AND hi - 7 THEN 1 ELSE 0 END) AS eggPurchase_week1
FROM purchase_lines, (SELECT max(day) AS hi FROM purchase_lines) AS b GROUP BY household_key
"""
