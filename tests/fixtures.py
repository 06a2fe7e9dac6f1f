"""Small hand-made line tables for tests (invented rows, not real purchases)."""

import datetime as dt

from basketweave.sources.lines import LINE_SCHEMA, conform_lines

T0 = dt.datetime(2025, 1, 1, 8, 0, 0)

# Nine lines over days 1..36: two panel weeks (36 and 29); nobody shops on
# day 29, so that week's anchor is day 27.  Columns: row_seq, household,
# basket, day, commodity, spend, discount, marital status.
NINE_ROWS = [
    (1, 1, 10, 1, "EGGS", 2.00, 0.50, None),
    (2, 1, 10, 1, "APPLES", 3.00, 0.00, "B"),
    (3, 2, 20, 8, "EGGS", 2.00, 0.00, None),
    (4, 1, 11, 22, "EGGS", 2.00, 0.25, "A"),
    (5, 3, 30, 23, None, 7.00, 1.00, "U"),
    (6, 3, 31, 27, "APPLES", 4.00, 0.00, "U"),
    (7, 2, 21, 30, "EGGS", 2.00, 0.00, None),
    (8, 1, 12, 36, "APPLES", 6.00, 0.75, "A"),
    (9, 3, None, 36, "EGGS", 2.00, 0.00, "U"),
]

# Expected basic panel: (household, numBaskets, weekOf, flag0..flag3).
NINE_ROW_PANEL = [
    (1, 4, 36, 0, 0, 1, 0),
    (2, 2, 36, 1, 0, 0, 0),
    (3, 2, 36, 1, 0, 0, 0),
    (1, 4, 29, 1, 0, 0, 1),
    (2, 2, 29, 0, 0, 1, 0),
    (3, 2, 29, 0, 0, 0, 0),
]

# Expected household features: first marital code, average discount, average non-target spend.
NINE_ROW_FEATURES = {1: ("B", 0.5, 4.5), 2: (None, 0.0, None), 3: ("U", 0.5, 5.5)}


def make_lines(spark, rows, with_load_times=True):
    """Build a typed line table from (row_seq, household, basket, day, commodity, spend, discount, marital)."""
    full = []
    for seq, hh, basket, day, item, spend, disc, marital in rows:
        loaded = T0 + dt.timedelta(days=day, minutes=seq) if with_load_times else None
        full.append((hh, basket, day, 100 + seq, "DAIRY", item, spend, disc, marital,
                     None, None, None, None, None, None, seq, loaded))
    return conform_lines(spark.createDataFrame(full, LINE_SCHEMA))
