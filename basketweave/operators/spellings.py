"""Spellings of one commodity brought together, as an exact match on the target misses the others."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def folded(text: str) -> str:
    """Equal for texts that differ only in case, in composed or decomposed accents, or in white space."""
    plain = unicodedata.normalize("NFD", WHITE_SPACE.sub(" ", text).strip(" "))
    return unicodedata.normalize("NFD", plain.casefold())


def commodity_spellings(lines: DataFrame, item: str = "commodity_desc", line: str = "row_seq") -> DataFrame:
    """Every spelling with its lines, repeated deliveries counting once, and the commonest spelling of the same commodity.

    On a tie the first in code-point order is the standard.  Only distinct spellings pass through Python.
    """
    counts = lines.where(F.col(item).isNotNull()).groupBy(item).agg(F.count_distinct(line).alias("lines"))

    def fold(batches):
        for batch in batches:
            yield pd.DataFrame({item: batch[item], "lines": batch["lines"], "key": batch[item].map(folded)})

    keyed = counts.mapInPandas(fold, f"{item} string, lines long, key string")
    standard = keyed.groupBy("key").agg(F.min(F.struct((-F.col("lines")).alias("n"), F.col(item).alias("standard"))).alias("best"))
    return keyed.join(standard, "key").select(item, "lines", "best.standard")
