"""Spellings of commodities on made-up lines."""

from basketweave.operators.spellings import commodity_spellings, folded
from tests.fixtures import make_lines


def test_case_accents_and_white_space_make_no_other_commodity():
    assert folded(" eggs\t") == folded("EGGS") == folded("Eggs\u3000")
    assert folded("CR\u00c8ME  br\u00fbl\u00e9e") == folded("cre\u0300me bru\u0302le\u0301e")
    assert folded("stra\u00dfe") == folded("STRASSE")
    assert len({folded(t) for t in ("EGG", "EGGS", "E GGS", "\u00c9GGS", "EGGS\u200b")}) == 5


def test_the_commonest_spelling_is_the_standard(spark):
    long = "x" * 100_000
    items = ["EGGS", "Eggs", "Eggs", " eggs", "MILK", "milk", None, "", " ", long.upper(), long]
    rows = [(i, 1, 1, 1, item, 1.0, 0.0, None) for i, item in enumerate(items)]
    got = {r["commodity_desc"]: (r["lines"], r["standard"]) for r in commodity_spellings(make_lines(spark, rows + rows[:1] * 5)).collect()}
    assert got == {"EGGS": (1, "Eggs"), "Eggs": (2, "Eggs"), " eggs": (1, "Eggs"), "MILK": (1, "MILK"), "milk": (1, "MILK"), "": (1, ""), " ": (1, ""),
                   long.upper(): (1, long.upper()), long: (1, long.upper())}
    assert commodity_spellings(make_lines(spark, [])).count() == 0
