"""Bandwidth choice, second-order trees and resampled intervals against direct versions on made-up rows."""

import itertools
import random

import numpy as np
import pytest

from basketweave import jobs
from basketweave.operators.resample import model_difference_intervals, resampled_interval
from basketweave.operators.running import running_sums
from basketweave.plans.bandwidth import choose_bandwidths
from basketweave.plans.tree_nodes import boosted_tree_nodes
from pyspark.sql import functions as F
from tests.brute import add_leaves, bandwidth_error, grow

PANEL = "h long, a int, b int, m long, y int"


def test_running_sums_span_ranges(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xxxxy"), i, rng.randint(-5, 5)) for i in range(500)]
    got = running_sums(spark.createDataFrame(rows, "k string, i long, v long").repartition(7), ["k"], [F.desc("i")], {"s": "v"}).collect()
    assert len(got) == len(rows)
    assert all(r["s"] == sum(v for k, i, v in rows if k == r["k"] and i >= r["i"]) for r in got)


@pytest.mark.parametrize("seed", range(3))
def test_bandwidths_are_judged_on_other_households(spark, seed):
    rng = random.Random(seed)
    rows = []
    for household in range(12):
        count = rng.choice([3, 3, 5, 40, 900, 70000])  # some far from all others, some shared
        rows += [(household, (rng.randint(0, 1), rng.randint(0, 1)), count, rng.randint(0, 1)) for _ in range(rng.randint(1, 6))]
    df = spark.createDataFrame([(h, *f, m, y) for h, f, m, y in rows], PANEL)
    got = choose_bandwidths(df, "h", "y", ["a", "b"], "m", (0.25, 2.0), (1.0, 30.0, 1250.0)).collect()
    want = {(a, b): bandwidth_error(rows, a, b) for a in (0.25, 2.0) for b in (1.0, 30.0, 1250.0)}
    assert {(r["lag_bandwidth"], r["count_bandwidth"]): r["cv_error"] for r in got} == pytest.approx(want, rel=1e-10)
    least = min(want.values())
    assert [(r["lag_bandwidth"], r["count_bandwidth"]) for r in got if r["chosen"]] == [max(k for k, e in want.items() if e - least <= 1e-9 * least)]


def test_one_household_has_no_bandwidth(spark):
    got = choose_bandwidths(spark.createDataFrame([(1, 0, 1, 5, 1)] * 3, PANEL), "h", "y", ["a", "b"], "m", (0.5,), (10.0,)).collect()
    assert [tuple(r) for r in got] == [(0.5, 10.0, None, False)]


@pytest.mark.parametrize("seed", range(3))
def test_tree_nodes_equal_an_exhaustive_search(spark, seed):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, 2, 300), rng.integers(0, 9, 300), rng.normal(size=300).round(2)]).astype(float)
    y = (rng.random(300) < 1 / (1 + np.exp(-2 * x[:, 0] + x[:, 1] / 3))).astype(float)
    x[rng.random(300) < 0.2, 2] = np.nan
    rows = [(*[None if np.isnan(v) else float(v) for v in r], int(t)) for r, t in zip(x, y)]
    got = boosted_tree_nodes(spark.createDataFrame(rows, "a double, b double, c double, y int"), "y", ["a", "b", "c"]).collect()
    margin = np.zeros(len(y))
    for turn in (1, 2):
        p = 1 / (1 + np.exp(-margin))
        want = grow(x, p - y, p * (1 - p))
        found = {r["node"]: tuple(r)[2:] for r in got if r["round"] == turn}
        assert found.keys() == want.keys()
        for at, (count, feature, threshold, missing_left, gain, value) in want.items():
            assert found[at][:4] == (count, None if feature is None else "abc"[feature], threshold, missing_left)
            assert found[at][4:] == (pytest.approx(gain) if gain else None, None if value is None else pytest.approx(value))
        margin = margin + add_leaves(want, x)


def test_an_empty_table_grows_no_tree(spark):
    assert boosted_tree_nodes(spark.createDataFrame([], "a double, y int"), "y", ["a"]).count() == 0


def test_intervals_lie_where_all_resamples_put_them():
    rows, gains = np.array([1, 2, 3, 2, 1]), np.array([1, -1, 2, 0, 0])
    every = np.array([gains[list(d)].sum() / rows[list(d)].sum() for d in itertools.product(range(5), repeat=5)])
    low, high = resampled_interval(rows, gains, np.ones(5, np.int64))
    assert np.mean(every < low - 1e-9) <= 0.04 and np.mean(every <= low + 1e-9) >= 0.01
    assert np.mean(every > high + 1e-9) <= 0.04 and np.mean(every >= high - 1e-9) >= 0.01
    assert resampled_interval(rows[:1], gains[:1], np.ones(1, np.int64)) == (1.0, 1.0)


def test_intervals_do_not_depend_on_row_order(spark, small_dir):
    saved = jobs.saved_of(spark, small_dir)
    got = {tuple(r) for r in model_difference_intervals(saved).collect()}
    assert got == {tuple(r) for r in model_difference_intervals(saved.orderBy(F.desc("row_num")).repartition(5)).collect()}
    compared = {(r["run_a"], r["run_b"]): r["difference"] for r in jobs.compare_models(spark, small_dir).collect()}
    assert {g[:2]: g[3] for g in got} == pytest.approx(compared)
    assert all(low <= high for *_, low, high in got)
