"""Repeat-purchase propensity on Spark.

The library turns retail purchase lines into household-by-week panels of
lagged purchase flags, profiles the raw data, splits panels by household,
fits and scores logistic and tree models, forecasts next week's buyers and
evaluates saved predictions.  Every step is a DataFrame transformation or a
Spark ML fit, so the work is partitioned and shuffled by Spark.
"""

from basketweave.config import PanelSpec, DEFAULT_SPEC

__all__ = ["PanelSpec", "DEFAULT_SPEC"]
