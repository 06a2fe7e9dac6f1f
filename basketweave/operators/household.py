"""Per-household features from the purchase lines.

Each function returns one row per household present in the lines.  Basket
averages first reduce lines to (household, basket) rows, then average per
household; partial aggregation on the map side keeps a household that owns
a large share of the lines from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.config import DEFAULT_SPEC, PanelSpec
from basketweave.functions.columns import is_target


def household_line_counts(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """numBaskets: the household's lines with a basket id, repeats counted (lines, not baskets)."""
    return (lines.groupBy(spec.entity).agg(F.count(spec.basket).alias(spec.count_name))
            .select(F.col(spec.entity).cast("long"), F.col(spec.count_name).cast("long")))


HOUSEHOLD_LINE_COUNTS_SQL = """
SELECT household_key, count(basket_id) AS numBaskets FROM purchase_lines GROUP BY household_key
"""


def first_values(lines: DataFrame, entity: str, order: str, columns) -> DataFrame:
    """Per entity, each column's value on its first line (smallest ``order``) where it is non-null.

    A string-valued minimum would force a sort of every line, so lines are first reduced by hash
    aggregation to the first ``order`` of each distinct set of values.  The few sets left per entity are
    collected and the earliest value taken per column (ties broken on the value).
    """
    columns = list(columns)
    texts = lines.select(entity, F.col(order).alias("_first"), *[F.col(c).cast("string") for c in columns])
    listed = (texts.groupBy(entity, *columns).agg(F.min("_first").alias("_first"))
              .groupBy(entity).agg(F.collect_list(F.struct("_first", *columns)).alias("_sets")))

    def earliest(column):
        known = F.filter("_sets", lambda s: s[column].isNotNull())
        return F.array_min(F.transform(known, lambda s: F.struct(s["_first"].alias("o"), s[column].alias("v"))))["v"]

    return listed.select(entity, *[earliest(c).alias(c) for c in columns])


def first_demographics(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Each demographic column separately: its value on the household's first line
    (smallest ``order``) among lines where it is non-null; null when there is none."""
    firsts = first_values(lines, spec.entity, spec.order, spec.demographics)
    return firsts.select(F.col(spec.entity).cast("long"), *spec.demographics)


FIRST_DEMOGRAPHICS_SQL = """
SELECT household_key,
  arg_min(marital_status_code, row_seq) FILTER (WHERE marital_status_code IS NOT NULL) AS marital_status_code,
  arg_min(age_desc, row_seq) FILTER (WHERE age_desc IS NOT NULL) AS age_desc,
  arg_min(income_desc, row_seq) FILTER (WHERE income_desc IS NOT NULL) AS income_desc,
  arg_min(homeowner_desc, row_seq) FILTER (WHERE homeowner_desc IS NOT NULL) AS homeowner_desc,
  arg_min(hh_comp_desc, row_seq) FILTER (WHERE hh_comp_desc IS NOT NULL) AS hh_comp_desc,
  arg_min(household_size_desc, row_seq) FILTER (WHERE household_size_desc IS NOT NULL) AS household_size_desc,
  arg_min(kid_category_desc, row_seq) FILTER (WHERE kid_category_desc IS NOT NULL) AS kid_category_desc
FROM purchase_lines GROUP BY household_key
"""


def _basket_average(lines: DataFrame, amount: str, name: str, spec: PanelSpec,
                    keep=None) -> DataFrame:
    """Mean per household of per-basket sums of ``amount`` over the lines ``keep`` selects.

    A basket's sum skips nulls and is 0 when nothing remains; baskets with
    no selected line drop out; households without baskets get null.
    """
    keep = F.lit(True) if keep is None else keep
    baskets = lines.groupBy(spec.entity, spec.basket).agg(
        F.coalesce(F.sum(F.when(keep, F.col(amount))), F.lit(0.0)).alias("_total"),
        F.count(F.when(keep, F.lit(1))).alias("_kept"))
    real = F.col(spec.basket).isNotNull() & (F.col("_kept") > 0)
    return (baskets.groupBy(spec.entity).agg(F.avg(F.when(real, F.col("_total"))).alias(name))
            .select(F.col(spec.entity).cast("long"), F.col(name).cast("double")))


def avg_basket_discount(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """avgBasketLoyaltyDiscount: mean over the household's baskets of summed loyalty discount."""
    return _basket_average(lines, "loy_card_disc", "avgBasketLoyaltyDiscount", spec)


AVG_BASKET_DISCOUNT_SQL = """
WITH l AS (SELECT household_key, basket_id,
                  CASE WHEN isnan(loy_card_disc) THEN NULL ELSE loy_card_disc END AS v FROM purchase_lines),
b AS (SELECT household_key, basket_id, coalesce(sum(v), 0) AS total FROM l
      WHERE basket_id IS NOT NULL GROUP BY household_key, basket_id)
SELECT h.household_key, avg(b.total) AS avgBasketLoyaltyDiscount
FROM (SELECT DISTINCT household_key FROM purchase_lines) h LEFT JOIN b USING (household_key)
GROUP BY h.household_key
"""


def avg_nontarget_basket_spend(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """avgSpendAmtPerBasket: the same average over spend on lines that are not target lines.

    Lines with a null item stay in; baskets holding only target lines drop out.
    """
    keep = ~is_target(F.col(spec.item), spec.target)
    return _basket_average(lines, "net_spend_amt", "avgSpendAmtPerBasket", spec, keep=keep)


AVG_NONTARGET_BASKET_SPEND_SQL = """
WITH l AS (SELECT household_key, basket_id,
                  CASE WHEN isnan(net_spend_amt) THEN NULL ELSE net_spend_amt END AS v
           FROM purchase_lines WHERE commodity_desc IS DISTINCT FROM 'EGGS'),
b AS (SELECT household_key, basket_id, coalesce(sum(v), 0) AS total FROM l
      WHERE basket_id IS NOT NULL GROUP BY household_key, basket_id)
SELECT h.household_key, avg(b.total) AS avgSpendAmtPerBasket
FROM (SELECT DISTINCT household_key FROM purchase_lines) h LEFT JOIN b USING (household_key)
GROUP BY h.household_key
"""


def basket_features(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Line count and both basket averages of each household, from one pass over the lines."""
    other = ~is_target(F.col(spec.item), spec.target)
    baskets = lines.groupBy(spec.entity, spec.basket).agg(
        F.count(spec.basket).alias("_lines"), F.count(F.when(other, 1)).alias("_others"),
        F.coalesce(F.sum("loy_card_disc"), F.lit(0.0)).alias("_discount"),
        F.coalesce(F.sum(F.when(other, F.col("net_spend_amt"))), F.lit(0.0)).alias("_spend"))
    real = F.col(spec.basket).isNotNull()
    return baskets.groupBy(F.col(spec.entity).cast("long").alias(spec.entity)).agg(
        F.sum("_lines").alias(spec.count_name),
        F.avg(F.when(real, F.col("_discount"))).alias("avgBasketLoyaltyDiscount"),
        F.avg(F.when(real & (F.col("_others") > 0), F.col("_spend"))).alias("avgSpendAmtPerBasket"))


def demographic_segments(lines: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                         presence_column: str = "marital_status_code") -> DataFrame:
    """has_demographics: whether any of the household's lines carries ``presence_column``."""
    return (lines.groupBy(spec.entity)
            .agg(F.bool_or(F.col(presence_column).isNotNull()).alias("has_demographics"))
            .select(F.col(spec.entity).cast("long"), "has_demographics"))


DEMOGRAPHIC_SEGMENTS_SQL = """
SELECT household_key, bool_or(marital_status_code IS NOT NULL) AS has_demographics
FROM purchase_lines GROUP BY household_key
"""
