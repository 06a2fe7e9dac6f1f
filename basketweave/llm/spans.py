"""Places of regular-expression matches, computed with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE = "array<struct<start:int,end:int,value:string>>"


def match_spans(text: Column, pattern: str | Column, group: int = 0) -> Column:
    """All leftmost, non-overlapping matches as (start, end, value): code points, end exclusive; ``value`` is a group.

    The text between matches and the matches themselves add up to the positions.
    """
    regex = F.lit(pattern) if isinstance(pattern, str) else pattern
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    parts = F.arrays_zip(F.split(text, regex, -1).alias("gap"), whole.alias("hit"), F.regexp_extract_all(text, regex, F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(NONE).alias("found"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span))).alias("found"))

    return F.when(F.rlike(text, regex), F.aggregate(parts, start, add, lambda state: state["found"])).otherwise(F.array().cast(NONE))
