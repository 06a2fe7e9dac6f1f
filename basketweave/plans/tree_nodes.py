"""Second-order boosted trees, split exactly and shown node by node.

Each round fits a tree to the gradient and curvature of the logistic loss.  A node's candidates are all its values of all features,
and rows without a value go to whichever side gains more.  Rows are reduced to distinct features once.  A tree is a column
expression over them, so growing it rewrites no rows, and a level's candidates come from running sums that may span tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.operators.running import running_sums

RESULT = "round int, node int, rows bigint, feature string, threshold double, missing_left boolean, gain double, value double"
#: Gains within this share of the largest are equal; a split has to gain more than LEAST_GAIN.
EQUAL, LEAST_GAIN = 1e-9, 1e-6


@dataclass
class Node:
    """A node with its rows and sums of gradients and curvatures; ``feature`` is None in a leaf."""
    rows: int
    g: float
    h: float
    feature: int | None = None
    threshold: float = math.nan
    missing_left: bool = True
    gain: float = math.nan


def _walk(tree: dict[int, Node], leaf, at: int = 1) -> Column:
    """``leaf(node number)`` of the leaf that a row falls into."""
    node = tree[at]
    if node.feature is None:
        return leaf(at)
    value = F.col(f"x{node.feature}")
    left = F.coalesce(value < F.lit(node.threshold), F.lit(node.missing_left))
    return F.when(left, _walk(tree, leaf, 2 * at)).otherwise(_walk(tree, leaf, 2 * at + 1))


def _best_splits(cells: DataFrame, number: Column, features: int, strength: float, least_weight: float) -> list:
    """The best split of every node: node, feature, threshold, whether missing values go left, gain, and the left side's sums."""
    values = F.inline(F.array(*[F.struct(F.lit(i).alias("feature"), F.col(f"x{i}").alias("value")) for i in range(features)]))
    sums = {c: F.sum(c).alias(c) for c in ("n", "g", "h")}
    listed = cells.select(number.alias("node"), "n", "g", "h", values).groupBy("node", "feature", "value").agg(*sums.values())
    ranked = running_sums(listed, ["node", "feature"], [F.col("value").asc_nulls_first()], {f"{c}_to": c for c in sums})
    totals = ranked.groupBy("node", "feature").agg(*[F.sum(c).alias(f"{c}_all") for c in sums], *[
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(c))), F.lit(0)).alias(f"{c}_none") for c in sums])
    known = ranked.where(F.col("value").isNotNull()).join(F.broadcast(totals), ["node", "feature"])  # a row per node and feature
    sides = F.inline(F.array(*[F.struct(F.lit(order).alias("right"), *[(F.col(f"{c}_to") - F.col(c) - (F.col(f"{c}_none") if order else 0)).alias(f"{c}_left") for c in sums])
                               for order in (0, 1)]))

    def score(g: str, h: str) -> Column:
        return F.expr(f"({g}) * ({g}) / (({h}) + {strength})")

    split = known.select("node", "feature", "value", "g_all", "h_all", sides)
    gain = score("g_left", "h_left") + score("g_all - g_left", "h_all - h_left") - score("g_all", "h_all")
    usable = split.withColumn("gain", gain).where((F.col("gain") > LEAST_GAIN) & (F.col("h_left") >= least_weight) & (F.col("h_all") - F.col("h_left") >= least_weight))
    top = usable.groupBy("node").agg(F.max("gain").alias("top"))
    close = usable.join(F.broadcast(top), "node").where(F.col("gain") >= F.col("top") * (1 - EQUAL))  # a row per node
    first = F.min(F.struct("feature", "value", "right", "gain", "n_left", "g_left", "h_left"))
    return close.groupBy("node").agg(first.alias("s")).select("node", "s.*").collect()  # a row per node of a level


def boosted_tree_nodes(rows: DataFrame, label: str, features: list[str], rounds: int = 2, depth: int = 5, step: float = 0.5,
                       strength: float = 1.0, least_weight: float = 1.0) -> DataFrame:
    """One row per node of every round's tree: its rows, and its split with the gain, or the value that a leaf adds.

    The root is node 1, and node n has the children 2n and 2n + 1.  Values below the threshold go left.  ``strength`` is added
    to the curvature of every side, and both sides of a split need a curvature of ``least_weight``.  Of equal gains, the
    first feature counts, then the lowest threshold, then missing values on the left.
    """
    spark, names = rows.sparkSession, [f"x{i}" for i in range(len(features))]
    number = {n: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for n, c in zip(names, features)}
    cells = rows.select(*[c.alias(n) for n, c in number.items()], F.col(label).cast("long").alias("y")).groupBy(*names).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")).checkpoint()
    margin, out = F.lit(0.0), []
    for turn in range(1, rounds + 1):
        p = 1 / (1 + F.exp(-F.col("m")))
        graded = cells.withColumn("m", margin).select(*names, "n", (F.col("n") * p - F.col("y")).alias("g"), (F.col("n") * p * (1 - p)).alias("h"))
        root = graded.agg(F.sum("n"), F.sum("g"), F.sum("h")).first()
        if not root[0]:
            break
        tree, level = {1: Node(*root)}, [1]
        for _ in range(depth):
            place = _walk(tree, lambda at: F.lit(at))
            open_cells = graded.where(place.isin(level))
            level = []
            for s in _best_splits(open_cells, place, len(names), strength, least_weight):
                node = tree[s["node"]]
                node.feature, node.threshold, node.missing_left, node.gain = s["feature"], s["value"], s["right"] == 0, s["gain"]
                left = Node(s["n_left"], s["g_left"], s["h_left"])
                tree[2 * s["node"]], tree[2 * s["node"] + 1] = left, Node(node.rows - left.rows, node.g - left.g, node.h - left.h)
                level += [2 * s["node"], 2 * s["node"] + 1]
            if not level:
                break
        values = {at: -step * node.g / (node.h + strength) for at, node in tree.items() if node.feature is None}
        out += [(turn, at, node.rows, *((None,) * 4 if node.feature is None else (features[node.feature], node.threshold, node.missing_left, node.gain)), values.get(at))
                for at, node in sorted(tree.items())]
        margin = margin + _walk(tree, lambda at: F.lit(values[at]))
    return spark.createDataFrame(out, RESULT)
