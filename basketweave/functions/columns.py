"""Small column expressions, all built-in and code-generated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; every other value, null included, passes unchanged."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def target_flag(item: Column, target: str) -> Column:
    """1 where ``item`` equals ``target`` exactly (case and spaces matter), else 0; null gives 0."""
    return F.when(item.eqNullSafe(F.lit(target)), F.lit(1)).otherwise(F.lit(0))


def is_target(item: Column, target: str) -> Column:
    """Boolean form of :func:`target_flag`, never null."""
    return item.eqNullSafe(F.lit(target))


def threshold_class(p: Column, rule: float) -> Column:
    """1 if ``p >= rule``, 0 if below, null if ``p`` is null.  A tie is class 1."""
    return F.when(p.isNull(), F.lit(None).cast("int")).otherwise((p >= F.lit(rule)).cast("int"))


def inverse_logit(z: Column) -> Column:
    """1 / (1 + exp(-z)), null when ``z`` is null."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def sample_hash(seed: str, key: Column) -> Column:
    """Lowercase hex md5 of ``seed``, ':' and the key in decimal: a repeatable sort key."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def week_label(week_of: Column) -> Column:
    """'Week of N' for week-end day N."""
    return F.concat(F.lit("Week of "), week_of.cast("string"))


def round_half_even(n: int, fraction: float) -> int:
    """``n * fraction`` rounded to an integer, halves to even, in exact decimal arithmetic."""
    from decimal import Decimal, ROUND_HALF_EVEN
    return int((Decimal(n) * Decimal(str(fraction))).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
