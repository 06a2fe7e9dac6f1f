import hashlib

from pyspark.sql import functions as F

from basketweave.functions.columns import round_half_even
from basketweave.operators.sampling import sample_cut, sample_households, split_by_entity


def brute_force(keys, fraction, seed):
    k = round_half_even(len(keys), fraction)
    ordered = sorted(keys, key=lambda x: (hashlib.md5(f"{seed}:{x}".encode()).hexdigest(), x))
    return set(ordered[:k])


def test_sample_matches_brute_force_and_ignores_partitioning(spark):
    keys = list(range(1, 2001)) + [10 ** 12 + 7, -5]
    df = spark.createDataFrame([(k,) for k in keys] * 2, "household_key long")
    want = brute_force(keys, 0.7, "42")
    for parts in (1, 3, 16):
        got = {r[0] for r in sample_households(df.repartition(parts), "household_key", 0.7, "42").collect()}
        assert got == want


def test_half_rounds_to_even():
    assert round_half_even(5, 0.5) == 2 and round_half_even(7, 0.5) == 4 and round_half_even(967, 0.7) == 677


def test_split_is_exact_disjoint_and_exhaustive(spark, small_dir):
    from basketweave import jobs
    panel = jobs._basic(spark, small_dir)
    labelled, cut = split_by_entity(panel, "household_key", 0.7, "42")
    sides = labelled.groupBy("household_key").agg(F.count_distinct("split").alias("sides"),
                                                  F.first("split").alias("split"))
    assert sides.where("sides > 1").count() == 0
    assert sides.where("split = 'train'").count() == cut.k
    assert labelled.count() == panel.count()
    assert cut.k == round_half_even(cut.n, 0.7)


def test_tiny_and_empty_samples(spark):
    df = spark.createDataFrame([(1,)], "household_key long")
    assert sample_cut(df, "household_key", 0.4, "42").k == 0
    assert sample_households(df, "household_key", 1.0, "42").count() == 1


def test_keep_and_drop_entities_partition_the_rows(spark):
    from basketweave.operators.sampling import drop_entities, keep_entities
    df = spark.createDataFrame([(k % 7, k) for k in range(50)], "household_key long, v long")
    keys = spark.createDataFrame([(1,), (1,), (3,), (None,)], "household_key long")
    kept, dropped = keep_entities(df, keys), drop_entities(df, keys)
    assert kept.count() + dropped.count() == 50
    assert {r[0] for r in kept.select("household_key").distinct().collect()} == {1, 3}
