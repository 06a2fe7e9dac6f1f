"""Boosted classification trees on the lag flags, line count and basket averages.

Spark ML's gradient-boosted trees stand in for a second-order boosting
library: the same depth, number of rounds, step size and row subsampling,
but a first-order learner without its regularisation, so numbers differ
while the capability is the same.  Missing basket averages are taken as 0.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREE_FEATURES = ("eggPurchase_week1", "eggPurchase_week2", "eggPurchase_week3", "numBaskets",
                 "avgBasketLoyaltyDiscount", "avgSpendAmtPerBasket")


def _features(df: DataFrame, features) -> DataFrame:
    filled = df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f{i}")
                              for i, c in enumerate(features)])
    filled = filled.select("*", *[F.when(F.isnan(f"_f{i}"), 0.0).otherwise(F.col(f"_f{i}")).alias(f"_g{i}")
                                  for i in range(len(features))])
    return VectorAssembler(inputCols=[f"_g{i}" for i in range(len(features))], outputCol="_features").transform(filled)


def boosted_trees(train: DataFrame, test: DataFrame, label: str = "eggPurchase_week0", features=TREE_FEATURES,
                  max_depth: int = 5, rounds: int = 2, step: float = 0.5, subsample: float = 0.5,
                  seed: int = 42, entity: str = "household_key") -> DataFrame:
    """Fit on ``train`` and return (entity, weekOf, probability) for every ``test`` row."""
    data = _features(train, features).select(F.col(label).cast("double").alias("_label"), "_features")
    gbt = GBTClassifier(featuresCol="_features", labelCol="_label", maxDepth=max_depth, maxIter=rounds,
                        stepSize=step, subsamplingRate=subsample, featureSubsetStrategy="all", seed=seed,
                        minInstancesPerNode=1)
    model = gbt.fit(data)
    scored = model.transform(_features(test, features))
    return scored.select(F.col(entity).cast("long"), F.col("weekOf").cast("int"),
                         vector_to_array("probability").getItem(1).alias("probability"))
