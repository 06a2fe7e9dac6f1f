"""Model formulas of the form 'label ~ term + term ...'.

A term is a column name or ``factor(column)`` for a categorical column;
white space anywhere is ignored.  Splitting such a string is all the
parsing needed: it runs on the driver over a handful of specs, and the same
rules are expressed as column expressions for validating a whole spec table.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FACTOR = re.compile(r"^factor\((.*)\)$")


@dataclass(frozen=True)
class Term:
    column: str
    factor: bool


@dataclass(frozen=True)
class Formula:
    label: str | None
    terms: tuple[Term, ...]

    @property
    def columns(self) -> list[str]:
        cols = [t.column for t in self.terms]
        return ([self.label] if self.label else []) + cols


def parse_formula(text: str) -> Formula:
    compact = re.sub(r"\s", "", text or "")
    label, _, rhs = compact.partition("~")
    terms = []
    seen = set()
    for raw in rhs.split("+") if rhs else []:
        if not raw or raw in seen:
            continue
        seen.add(raw)
        m = _FACTOR.match(raw)
        terms.append(Term(m.group(1), True) if m else Term(raw, False))
    return Formula(label or None, tuple(terms))


def validate_formula(formula: Formula, columns: dict[str, str]) -> list[str]:
    """Problems with ``formula`` against panel ``columns`` (name -> Spark type); empty when valid."""
    problems = []
    if formula.label is None:
        problems.append("no label")
    elif formula.label not in columns:
        problems.append(f"unknown label {formula.label}")
    if not formula.terms:
        problems.append("no terms")
    for t in formula.terms:
        if t.column not in columns:
            problems.append(f"unknown column {t.column}")
        elif t.factor and columns[t.column] != "string":
            problems.append(f"factor() on non-string column {t.column}")
    return problems


def validate_model_specs(specs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per spec: model_id, label, n_terms and valid, as column expressions.

    ``columns`` maps the panel's column names to their Spark types.
    """
    known = F.array(*[F.lit(c) for c in sorted(columns)])
    strings = F.array(*[F.lit(c) for c, t in sorted(columns.items()) if t == "string"])
    compact = F.regexp_replace(F.col("formula"), r"\s", "")
    parts = F.split(compact, "~", 2)
    label = F.when(F.element_at(parts, 1) == "", F.lit(None)).otherwise(F.element_at(parts, 1))
    rhs = F.when(F.size(parts) > 1, F.element_at(parts, 2)).otherwise(F.lit(""))
    terms = F.array_distinct(F.filter(F.split(rhs, r"\+"), lambda t: t != ""))

    def column_of(t: Column) -> Column:
        return F.when(t.rlike(r"^factor\(.*\)$"), F.regexp_extract(t, r"^factor\((.*)\)$", 1)).otherwise(t)

    all_known = F.forall(terms, lambda t: F.array_contains(known, column_of(t)))
    factors_ok = F.forall(terms, lambda t: ~t.rlike(r"^factor\(.*\)$") | F.array_contains(strings, column_of(t)))
    valid = (label.isNotNull() & F.array_contains(known, label) & (F.size(terms) > 0) & all_known & factors_ok)
    return specs.select("model_id", label.alias("label"), F.size(terms).cast("int").alias("n_terms"),
                        F.coalesce(valid, F.lit(False)).alias("valid"))


def validate_model_specs_sql(columns: dict[str, str]) -> str:
    """The same validation in DuckDB SQL, over a ``model_specs`` view."""
    known = ", ".join(f"'{c}'" for c in sorted(columns))
    strings = ", ".join(f"'{c}'" for c, t in sorted(columns.items()) if t == "string")
    return f"""
WITH s AS (SELECT model_id, string_split(regexp_replace(formula, '\\s', '', 'g'), '~') AS parts FROM model_specs),
t AS (SELECT model_id, CASE WHEN parts[1] = '' THEN NULL ELSE parts[1] END AS label,
             CASE WHEN len(parts) > 1 THEN list_distinct(list_filter(string_split(parts[2], '+'), lambda x: x <> ''))
                  ELSE [] END AS terms FROM s),
c AS (SELECT model_id, label, terms,
             list_transform(terms, lambda x: CASE WHEN regexp_matches(x, '^factor\\(.*\\)$')
                                             THEN regexp_extract(x, '^factor\\((.*)\\)$', 1) ELSE x END) AS cols,
             list_transform(terms, lambda x: regexp_matches(x, '^factor\\(.*\\)$')) AS isf FROM t)
SELECT model_id, label, CAST(len(terms) AS INT) AS n_terms,
       coalesce(label IS NOT NULL AND list_contains([{known}], label) AND len(terms) > 0
                AND list_bool_and(list_transform(cols, lambda x: list_contains([{known}], x)))
                AND list_bool_and(list_transform(list_zip(cols, isf),
                                  lambda z: NOT z[2] OR list_contains([{strings}], z[1]))), false) AS valid
FROM c
"""
