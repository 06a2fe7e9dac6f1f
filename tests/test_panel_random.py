"""The panel against a direct reading of its definition on random line sets."""

import random

import pytest

from basketweave.plans.panel import build_basic_panel
from tests.fixtures import make_lines


def brute_force_panel(rows, period=7, lags=4):
    days = [r[3] for r in rows]
    lo, hi = min(days), max(days)
    weeks = (hi - lo + 1) // period - lags + 1
    households = sorted({r[1] for r in rows})
    counts = {h: sum(1 for r in rows if r[1] == h and r[2] is not None) for h in households}
    target = {(r[1], r[3]) for r in rows if r[4] == "EGGS"}
    out = []
    for w in range(max(weeks, 0)):
        week_of = hi - period * w
        anchor = max(d for d in days if d <= week_of)
        for h in households:
            flags = []
            for k in range(lags):
                end = anchor - period * k
                flags.append(int(any((h, d) in target for d in range(end - period + 1, end + 1))))
            out.append((h, counts[h], week_of, *flags))
    return sorted(out)


@pytest.mark.parametrize("seed", range(6))
def test_random_lines_with_gaps_nulls_and_repeats(spark, seed):
    rng = random.Random(seed)
    span = rng.randint(20, 120)
    closed = set(rng.sample(range(1, span + 1), k=span // 4))
    # Made-up lines: a few households, closed days, null baskets, spelling variants, repeated rows.
    items = ["EGGS", "EGGS", "Eggs", "EGGS ", None, "MILK", "BREAD"]
    rows = []
    for seq in range(1, rng.randint(30, 200)):
        day = rng.choice([d for d in range(1, span + 1) if d not in closed] or [1])
        basket = None if rng.random() < 0.1 else rng.randint(1, 40)
        rows.append((seq, rng.randint(1, 6), basket, day, rng.choice(items), 1.0, 0.0, None))
    rows += [r for r in rows if rng.random() < 0.1]
    got = sorted(tuple(r) for r in build_basic_panel(make_lines(spark, rows)).collect())
    assert got == brute_force_panel(rows)
