"""Ready-to-run jobs over a folder of tables.

Each function takes a session and the folder holding ``purchase_lines``,
``saved_predictions``, ``model_specs`` and ``model_terms`` (Parquet), runs
one job of the propensity workflow and returns its result as a DataFrame.
Jobs that produce tables write them under the session's shared folder (see
:func:`basketweave.session.shared_dir`) and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.config import DEFAULT_SPEC
from basketweave.functions.formula import parse_formula, validate_formula, validate_model_specs as validate_specs_frame
from basketweave.operators import evaluate, household, panel_stats, profile, sketches
from basketweave.operators.calendar import (
    day_bounds, lag_window_calendar as calendar_of, usable_weeks as weeks_of, week_anchor_days as anchors_of,
    week_count,
)
from basketweave.operators.sampling import sample_households as sample_of, split_by_entity
from basketweave.operators.scoring import collect_terms, score_panel_rows as score_all
from basketweave.plans import forecast, training
from basketweave.plans.panel import build_basic_panel as basic_of, build_enriched_panel as enriched_of
from basketweave.plans.panel import single_lag_flag as single_lag_of
from basketweave.session import job_dir
from basketweave.sources.lines import read_lines
from basketweave.sources.tables import (
    current_table, publish_table, read_model_specs, read_model_terms, read_saved_predictions, write_table,
)

SPEC = DEFAULT_SPEC
FINAL_MODEL = "lags_baskets"
HOLDOUT_RUN = "holdout_lags_baskets"


def lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines of the folder under the declared schema."""
    return read_lines(spark, os.path.join(data_dir, "purchase_lines.parquet"))


def saved_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved prediction files of earlier runs."""
    return read_saved_predictions(spark, os.path.join(data_dir, "saved_predictions.parquet"))


def specs_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model formulas."""
    return read_model_specs(spark, os.path.join(data_dir, "model_specs.parquet"))


def terms_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model coefficients."""
    return read_model_terms(spark, os.path.join(data_dir, "model_terms.parquet"))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


# Reading and cleaning -------------------------------------------------------

def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines under the declared schema, NaN amounts as null."""
    return lines_of(spark, data_dir)


def flag_target_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with isEggPurchase = 1 when its commodity is exactly the target."""
    from basketweave.sources.lines import flag_target
    flagged = flag_target(lines_of(spark, data_dir), SPEC.item, SPEC.target, "isEggPurchase")
    return flagged.select("row_seq", "household_key", "day", "isEggPurchase")


def filter_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of days 600 to 704 inclusive."""
    return profile.filter_day_range(lines_of(spark, data_dir), 600, 704)


def duplicate_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line identifiers delivered more than once and their copy counts."""
    return profile.duplicate_line_audit(lines_of(spark, data_dir))


# Calendar --------------------------------------------------------------------

def usable_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day bounds and the number of panel weeks they support."""
    return weeks_of(lines_of(spark, data_dir))


def week_anchor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel week's end and its anchor, the last selling day at or before it."""
    return anchors_of(lines_of(spark, data_dir))


def lag_window_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel week and lag with the inclusive day range of its window."""
    return calendar_of(anchors_of(lines_of(spark, data_dir)))


def single_lag_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household: bought the target in the week ending 7 days before the last day."""
    return single_lag_of(lines_of(spark, data_dir), 1)


# Panels ------------------------------------------------------------------------

def build_basic_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The basic household-by-week panel, made the current table of ``out_dir`` and read back."""
    return publish_table(basic_of(lines_of(spark, data_dir)), out_dir or job_dir(spark, "basic_panel"))


def build_enriched_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The enriched panel, made the current table of ``out_dir`` and read back."""
    return publish_table(enriched_of(lines_of(spark, data_dir)), out_dir or job_dir(spark, "enriched_panel"))


def household_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household, its lines that carry a basket id (numBaskets: lines, not distinct baskets)."""
    return household.household_line_counts(lines_of(spark, data_dir))


def first_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household, the first non-null value of each demographic column in file order."""
    return household.first_demographics(lines_of(spark, data_dir))


def avg_basket_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household, the mean over its baskets of the basket's summed loyalty discount."""
    return household.avg_basket_discount(lines_of(spark, data_dir))


def avg_nontarget_basket_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household, the mean over its baskets of spend on everything but the target."""
    return household.avg_nontarget_basket_spend(lines_of(spark, data_dir))


def demographic_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household, whether any of its lines carries a marital status code."""
    return household.demographic_segments(lines_of(spark, data_dir))


# Profiles -----------------------------------------------------------------------

def transaction_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-line profile as (metric, value) rows: sizes, cardinalities, top product share."""
    return profile.transaction_profile_summary(lines_of(spark, data_dir))


def dataset_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and exact distinct households, baskets and products."""
    return profile.dataset_cardinalities(lines_of(spark, data_dir))


def lines_per_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per distinct basket, to one decimal (half to even)."""
    return profile.lines_per_basket(lines_of(spark, data_dir))


def baskets_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct baskets on each day with sales, the series behind the baskets-over-time plot."""
    return profile.baskets_per_day(lines_of(spark, data_dir))


def product_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's line count and its share of all product lines."""
    return profile.product_density(lines_of(spark, data_dir))


def department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's line count and its share of lines with a department."""
    return profile.department_share(lines_of(spark, data_dir))


def product_log_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by falling frequency with the natural log of the rank."""
    return profile.product_log_rank(lines_of(spark, data_dir))


def approx_dataset_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line count with HyperLogLog++ estimates of the distinct counts, for very large tables."""
    return sketches.approx_dataset_cardinalities(lines_of(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent products counted exactly in one pass."""
    return sketches.approx_top_products(lines_of(spark, data_dir))


# Panel tables --------------------------------------------------------------------

def _basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return basic_of(lines_of(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_of(lines_of(spark, data_dir))


def _basic_table(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The basic panel written once to the shared folder, for jobs that read it several times."""
    return _write_and_read(_basic(spark, data_dir), os.path.join(job_dir(spark, job), "panel"))


def _enriched_table(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return _write_and_read(_enriched(spark, data_dir), os.path.join(job_dir(spark, job), "panel"))


def _split_table(panel: DataFrame, lines: DataFrame, folder: str):
    """The panel with its 70/30 household split, written once with a folder for each side, and the cut."""
    labelled, cut = split_by_entity(panel, "household_key", 0.7, "42", keys=lines)
    return publish_table(labelled, folder, ("split",)), cut


def missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in each column of the enriched panel."""
    return panel_stats.missing_rates(_enriched(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows per label value: how rare weekly target buyers are."""
    return panel_stats.class_balance(_basic(spark, data_dir))


def lag_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last week's flag against this week's label, zero cells included."""
    return panel_stats.lag_label_crosstab(_basic(spark, data_dir))


def lag_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of buying this week given the flag one, two or three weeks earlier."""
    return panel_stats.lag_transition_rates(_basic(spark, data_dir))


def weekly_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel week, households, buyers and their share."""
    return panel_stats.weekly_target_rate(_basic(spark, data_dir))


def latest_week_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel rows of the most recent week, the base of every forecast."""
    return basic_of(lines_of(spark, data_dir), weeks=1)


def shift_lags_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest week's rows with flags moved back one week, as next week's features."""
    return panel_stats.shift_lags(basic_of(lines_of(spark, data_dir), weeks=1))


def factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of each demographic factor, its baseline and the coefficient name of every other level."""
    return panel_stats.factor_levels(_enriched(spark, data_dir), SPEC.demographics)


def panel_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks on a freshly built panel: size, unique keys, 0/1 flags, lag shift, constant counts."""
    lines = lines_of(spark, data_dir)
    lo, hi = day_bounds(lines)
    panel = _write_and_read(basic_of(lines), os.path.join(job_dir(spark, "checked_panel"), "panel"))
    anchors = anchors_of(lines, bounds=(lo, hi))
    return panel_stats.panel_consistency_check(panel, lines, anchors, week_count(lo, hi))


# Split ----------------------------------------------------------------------------

def sample_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact, repeatable 70% household sample behind the split."""
    return sample_of(lines_of(spark, data_dir), "household_key", 0.7, "42")


def split_panel_and_save(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Basic panel split 70/30 by household; the train and test tables are written and read back."""
    return _split_table(_basic(spark, data_dir), lines_of(spark, data_dir), out_dir or job_dir(spark, "split"))[0]


# Saved predictions ------------------------------------------------------------------

def threshold_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved probabilities turned into classes at 0.5, a tie counting as 1."""
    return evaluate.threshold_classes(saved_of(spark, data_dir))


def false_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rows predicted not to buy that did buy."""
    return evaluate.false_negatives(saved_of(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved run's accuracy at 0.5, a missing prediction counting as wrong."""
    return evaluate.accuracy(saved_of(spark, data_dir))


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved run's Brier score, null when any row lacks a probability or outcome."""
    return evaluate.brier_score(saved_of(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved run's four confusion counts at 0.5."""
    return evaluate.confusion_matrix(saved_of(spark, data_dir))


def segment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved run's accuracy for households with and without demographics, and overall."""
    segments = household.demographic_segments(lines_of(spark, data_dir))
    return evaluate.segment_accuracy(saved_of(spark, data_dir), segments)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of every pair of saved runs on the rows they share."""
    return evaluate.compare_models(saved_of(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved run's probabilities in 30 equal-width bins."""
    return evaluate.score_histogram(saved_of(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probability against observed buying rate per saved run and probability decile."""
    return evaluate.calibration_table(saved_of(spark, data_dir))


def false_negative_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of score, line count and basket averages over one run's missed buyers."""
    features = household.basket_features(lines_of(spark, data_dir))
    variables = ["predictions", "numBaskets", "avgBasketLoyaltyDiscount", "avgSpendAmtPerBasket"]
    return evaluate.false_negative_profile(saved_of(spark, data_dir), features, HOLDOUT_RUN, variables)


# Models --------------------------------------------------------------------------------

def _panel_types() -> dict[str, str]:
    from basketweave.plans.panel import enriched_panel_types
    return enriched_panel_types(SPEC)


def validate_model_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored formula checked against the enriched panel's columns before training."""
    return validate_specs_frame(specs_of(spark, data_dir), _panel_types())


def score_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched panel row scored with every stored model in one pass."""
    return score_all(_enriched(spark, data_dir), collect_terms(terms_of(spark, data_dir)))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of the label on the three lags and numBaskets over the whole panel."""
    fit = training.fit_logistic(_basic(spark, data_dir), SPEC.label, SPEC.lag_features + [SPEC.count_name])
    return training.fit_table(fit, spark)


def train_model_from_spec(spark: SparkSession, data_dir: str, model_id: str = FINAL_MODEL, model_dir: str | None = None) -> DataFrame:
    """Fit the stored formula on the training side of the enriched panel; save model and coefficients.

    Scoring jobs given the same ``model_dir`` find the model by its id.
    """
    formula = training.spec_formula(specs_of(spark, data_dir), model_id)
    empty = spark.createDataFrame([], "model_id string, term string, estimate double")
    if formula is None:
        return empty
    if validate_formula(parse_formula(formula), _panel_types()):
        return empty
    panel = _enriched_table(spark, data_dir, f"train-{model_id}")
    labelled, _ = split_by_entity(panel, "household_key", 0.7, "42")
    try:
        fit = training.fit_formula(labelled.where(F.col("split") == "train"), formula)
    except training.InvalidSpecError:
        return empty
    return training.save_fit(fit, model_id, os.path.join(model_dir or job_dir(spark, "models"), model_id), spark)


def _model_terms(spark: SparkSession, data_dir: str, model_id: str, model_dir: str | None = None):
    """Coefficients of a model trained into ``model_dir``, or of a stored one."""
    table = current_table(spark, os.path.join(model_dir, model_id, "coefficients")) if model_dir else terms_of(spark, data_dir)
    terms = None if table is None else collect_terms(table, model_id).get(model_id)
    if not terms:
        raise ValueError(f"no stored terms for model {model_id!r}")
    return terms


def score_and_save(spark: SparkSession, data_dir: str, model_id: str = FINAL_MODEL, out_dir: str | None = None,
                   model_dir: str | None = None, decision_rule: float | None = None) -> DataFrame:
    """Every enriched panel row scored with a stored model; household, score and label written.

    With ``decision_rule`` the scores become classes.
    """
    terms = _model_terms(spark, data_dir, model_id, model_dir)
    return forecast.score_and_save(_enriched(spark, data_dir), terms, out_dir or job_dir(spark, "scores"), decision_rule)


def forecast_and_save(spark: SparkSession, data_dir: str, model_id: str = FINAL_MODEL, out_dir: str | None = None,
                      model_dir: str | None = None, decision_rule: float | None = None) -> DataFrame:
    """Next week's forecast per household from the latest week with a stored model, written.

    With ``decision_rule`` the forecasts become classes.
    """
    terms = _model_terms(spark, data_dir, model_id, model_dir)
    latest = enriched_of(lines_of(spark, data_dir), weeks=1)
    return forecast.forecast_and_save(latest, terms, out_dir or job_dir(spark, "forecast"), decision_rule)


def final_forecast_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The final formula fitted on training households; next week's probability for all, written."""
    formula = training.spec_formula(specs_of(spark, data_dir), FINAL_MODEL)
    return forecast.final_forecast(_basic_table(spark, data_dir, "submission-panel"), formula,
                                   out_dir or job_dir(spark, "submission"))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final formula fitted on training households; accuracy and Brier score on the test rows."""
    formula = training.spec_formula(specs_of(spark, data_dir), FINAL_MODEL)
    return forecast.holdout_evaluation(_basic_table(spark, data_dir, "holdout"), formula)


# Model selection ---------------------------------------------------------------------

NON_DEMOGRAPHIC_TERMS = ("eggPurchase_week2", "eggPurchase_week3", "numBaskets",
                         "avgBasketLoyaltyDiscount", "avgSpendAmtPerBasket")


def stepwise_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stepwise AIC over households without demographics, last week's flag forced in."""
    from basketweave.plans.selection import stepwise_aic as search, trace_frame
    panel = _enriched(spark, data_dir).where(F.col("marital_status_code").isNull())
    result = search(panel, SPEC.label, [SPEC.flag(1)], NON_DEMOGRAPHIC_TERMS)
    return trace_frame(result, spark)


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees fitted on the training households, scoring every test row."""
    from basketweave.plans.trees import boosted_trees as fit_trees
    labelled, _ = _split_table(_enriched(spark, data_dir), lines_of(spark, data_dir), job_dir(spark, "boosted_trees"))
    return fit_trees(labelled.where(F.col("split") == "train"), labelled.where(F.col("split") == "test"))


def kernel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel-weighted label average at every distinct (lags, numBaskets) of the panel."""
    from basketweave.plans.kernel import kernel_regression as fit_kernel
    return fit_kernel(_basic(spark, data_dir), SPEC.label, SPEC.lag_features, SPEC.count_name,
                      (0.5, 0.5, 0.5, 50.0))


def segmented_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment stepwise models against a pooled one, evaluated on the holdout households."""
    from basketweave.plans.selection import SEGMENTED_DDL, segmented_models
    labelled, _ = _split_table(_enriched(spark, data_dir), lines_of(spark, data_dir), job_dir(spark, "segmented"))
    rows = segmented_models(labelled.where(F.col("split") == "train"), labelled.where(F.col("split") == "test"),
                            SPEC.label, [SPEC.flag(1)], NON_DEMOGRAPHIC_TERMS, SPEC.demographics)
    return spark.createDataFrame(rows, SEGMENTED_DDL)


def model_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-selection study end to end, as (section, metric, value, detail) rows.

    Profiles the enriched panel, fits the one-lag and final models, compares
    segmented and pooled stepwise models and boosted trees on the holdout
    households, and summarises the final forecast.
    """
    from basketweave.plans.selection import _holdout_metrics, segmented_models
    from basketweave.plans.trees import boosted_trees as fit_trees
    out_dir = job_dir(spark, "model_selection")
    labelled, cut = _split_table(_enriched(spark, data_dir), lines_of(spark, data_dir), os.path.join(out_dir, "split"))
    panel = labelled.drop("split")
    rows: list[tuple] = []
    for r in panel_stats.class_balance(panel).collect():
        rows.append(("profile", f"label_{r['label']}_rows", float(r["n"]), None))
    for r in panel_stats.missing_rates(panel).where(F.col("column") == "marital_status_code").collect():
        rows.append(("profile", "missing_demographics", float(r["missing_rate"]), r["column"]))
    train, test = labelled.where(F.col("split") == "train"), labelled.where(F.col("split") == "test")
    rows.append(("split", "train_households", float(cut.k), None))
    rows.append(("split", "test_households", float(cut.n - cut.k), None))
    specs = specs_of(spark, data_dir)
    final_formula = training.spec_formula(specs, FINAL_MODEL)

    def logistic_section():
        out = []
        for model_id in ("lag1_only", FINAL_MODEL):
            formula = training.spec_formula(specs, model_id)
            if formula is None:
                continue
            fit = training.fit_formula(train, formula)
            n, _, acc, brier = _holdout_metrics(test, fit.terms, SPEC.label)
            out += [("logistic", f"{model_id}_aic", fit.aic, formula),
                    ("logistic", f"{model_id}_holdout_accuracy", acc, None),
                    ("logistic", f"{model_id}_holdout_brier", brier, None)]
        return out

    def selection_section():
        out = []
        for model, segment, n, acc, brier, aic, terms in segmented_models(
                train, test, SPEC.label, [SPEC.flag(1)], NON_DEMOGRAPHIC_TERMS, SPEC.demographics):
            out.append(("selection", f"{model}_{segment}_accuracy", acc, terms))
            out.append(("selection", f"{model}_{segment}_test_rows", float(n), None))
        return out

    def trees_section():
        trees = fit_trees(train, test).join(test.select("household_key", "weekOf", SPEC.label),
                                            ["household_key", "weekOf"])
        hit = ((F.col("probability") >= 0.5).cast("int") == F.col(SPEC.label)).cast("double")
        t = trees.agg(F.avg(hit).alias("a"), F.avg(F.pow(F.col("probability") - F.col(SPEC.label), 2)).alias("b")).first()
        return [("trees", "holdout_accuracy", t["a"], None), ("trees", "holdout_brier", t["b"], None)]

    def forecast_section():
        submission = forecast.final_forecast(panel, final_formula, os.path.join(out_dir, "submission"))
        s = submission.agg(F.count(F.lit(1)).alias("n"), F.min("probability").alias("lo"),
                           F.avg("probability").alias("mean"), F.max("probability").alias("hi")).first()
        return [("forecast", "households", float(s["n"]), None), ("forecast", "min_probability", s["lo"], None),
                ("forecast", "mean_probability", s["mean"], None), ("forecast", "max_probability", s["hi"], None)]

    # The sections only read the written panel and split tables; they run as concurrent Spark jobs.
    from concurrent.futures import ThreadPoolExecutor
    sections = (logistic_section, selection_section, trees_section, forecast_section)
    with ThreadPoolExecutor(max_workers=len(sections)) as pool:
        for part in pool.map(lambda f: f(), sections):
            rows += part
    return spark.createDataFrame([(a, b, None if c is None else float(c), d) for a, b, c, d in rows],
                                 "section string, metric string, value double, detail string")


# Streams ----------------------------------------------------------------------------------

#: Tables of lines in a folder; each is a file or a folder of files.
LINE_FILES = "purchase_lines*.parquet"


def ingest_lines_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The line files of ``data_dir`` read as a stream into a clean, deduplicated line table."""
    from basketweave.streaming import jobs as streams
    out = state_dir or job_dir(spark, "ingest")  # a folder used before resumes where it stopped
    query = streams.start_ingest(streams.line_stream(spark, os.path.join(data_dir, LINE_FILES)),
                                 os.path.join(out, "lines"), os.path.join(out, "checkpoint"))
    streams.run_until_idle(query)
    return streams.read_clean_lines(spark, os.path.join(out, "lines"))


def daily_target_buyers_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-day lines, baskets and target households kept current as line files stream in."""
    from basketweave.streaming import jobs as streams
    out = state_dir or job_dir(spark, "daily")  # a folder used before resumes where it stopped
    for q in streams.start_daily_counts(streams.line_stream(spark, os.path.join(data_dir, LINE_FILES)),
                                        os.path.join(out, "tables"), os.path.join(out, "checkpoint")):
        streams.run_until_idle(q)
    return streams.read_daily_counts(spark, os.path.join(out, "tables"))


def household_activity_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-household activity kept current as line files stream in."""
    from basketweave.streaming import jobs as streams
    out = state_dir or job_dir(spark, "activity")  # a folder used before resumes where it stopped
    query = streams.start_household_activity(streams.line_stream(spark, os.path.join(data_dir, LINE_FILES)),
                                             os.path.join(out, "table"), os.path.join(out, "checkpoint"))
    streams.run_until_idle(query)
    return streams.read_household_activity(spark, os.path.join(out, "table"))


def incremental_panel_refresh(spark: SparkSession, data_dir: str, runs: int = 4, state_dir: str | None = None) -> DataFrame:
    """Keep the basic panel current over runs of lines in load order; return it after the last run.

    The last cutoff is run twice to show that repeating a run changes nothing.
    """
    from basketweave.plans.refresh import PanelRefresh, load_cutoffs
    lines = lines_of(spark, data_dir)
    refresh = PanelRefresh(spark, state_dir or job_dir(spark, "refresh"))
    cutoffs = load_cutoffs(lines, runs)
    for cutoff in cutoffs + cutoffs[-1:]:
        refresh.run(lines, cutoff)
    return refresh.panel()


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households, rows and label rate on each side of the 70/30 household split."""
    from basketweave.operators.sampling import split_label_balance as balance
    labelled, _ = split_by_entity(_basic_table(spark, data_dir, "balance"), "household_key", 0.7, "42")
    return balance(labelled)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final formula's one-week-ahead forecast checked against the latest observed week."""
    formula = training.spec_formula(specs_of(spark, data_dir), FINAL_MODEL)
    return forecast.forecast_backtest(_basic_table(spark, data_dir, "backtest"), lines_of(spark, data_dir), formula)


def choose_decision_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved run's ranking quality (AUC) and the decision rule with the best F1."""
    return evaluate.choose_decision_rule(saved_of(spark, data_dir))


def false_negative_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored model's missed buyers by their flag two weeks earlier: are misses lapsed regulars?"""
    return forecast.false_negative_lag_profile(_enriched(spark, data_dir), collect_terms(terms_of(spark, data_dir)), specs_of(spark, data_dir))


def forecast_vs_outcome(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each week's kept forecasts against what households did in the week they forecast."""
    kept = spark.read.parquet(os.path.join(data_dir, "weekly_forecasts.parquet"))
    return forecast.forecast_vs_outcome(kept, _basic(spark, data_dir), os.path.join(out_dir or job_dir(spark, "outcomes"), "joined"))


def point_in_time_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The panel with household features as known before each label week, made the current table of ``out_dir``."""
    from basketweave.plans.point_in_time import point_in_time_panel as panel_of
    return publish_table(panel_of(lines_of(spark, data_dir)), out_dir or job_dir(spark, "point_in_time_panel"))


def repurchase_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a household is to buy the target again on each day after its last purchase."""
    from basketweave.operators.timing import repurchase_timing as timing_of
    return timing_of(lines_of(spark, data_dir))


def repeat_rate_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every commodity, how often last week's buyers buy again and how often anyone buys."""
    from basketweave.plans.commodities import repeat_rate_by_commodity as rates_of
    return rates_of(lines_of(spark, data_dir))


def leading_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodities whose purchase last week foretells a target purchase beyond what the lag flags tell."""
    from basketweave.plans.commodities import leading_commodities as leads_of
    return leads_of(lines_of(spark, data_dir))


def update_forecast_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Next week's forecast of every stored model added to the kept weekly forecasts, with each model's classes.

    A new store begins with the folder's ``weekly_forecasts``; a run with an earlier ``store_dir`` goes on from there.
    """
    from basketweave.plans.forecast_store import ForecastStore, next_week_forecasts, with_classes
    store = ForecastStore(spark, store_dir or job_dir(spark, "forecast_store"))
    if store.is_empty():
        store.replace(spark.read.parquet(os.path.join(data_dir, "weekly_forecasts.parquet")))
    latest = enriched_of(lines_of(spark, data_dir), weeks=1)
    store.replace(next_week_forecasts(latest, collect_terms(terms_of(spark, data_dir))))
    return with_classes(store.read(), specs_of(spark, data_dir))


def model_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair of saved runs with the difference in accuracy and its 95% interval over resampled households."""
    from basketweave.operators.resample import model_difference_intervals as intervals_of
    return intervals_of(saved_of(spark, data_dir))


def kernel_bandwidth_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kernel regression's bandwidths by how well each training household is predicted from all others."""
    from basketweave.plans.bandwidth import choose_bandwidths
    labelled, _ = _split_table(_basic(spark, data_dir), lines_of(spark, data_dir), job_dir(spark, "bandwidth"))
    return choose_bandwidths(labelled.where(F.col("split") == "train"), SPEC.entity, SPEC.label, SPEC.lag_features, SPEC.count_name,
                             (0.25, 0.5, 1.0, 2.0), (10.0, 50.0, 250.0, 1250.0))


def boosted_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nodes of second-order boosted trees fitted on the training households."""
    from basketweave.plans.tree_nodes import boosted_tree_nodes as nodes_of
    from basketweave.plans.trees import TREE_FEATURES
    labelled, _ = _split_table(_enriched(spark, data_dir), lines_of(spark, data_dir), job_dir(spark, "tree_nodes"))
    return nodes_of(labelled.where(F.col("split") == "train"), SPEC.label, list(TREE_FEATURES))


def rule_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each saved run's best decision rule for households with and without demographics."""
    return evaluate.rule_by_segment(saved_of(spark, data_dir), household.demographic_segments(lines_of(spark, data_dir)))


def commodity_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a commodity with the commonest one, the text that a target should be matched with."""
    from basketweave.operators.spellings import commodity_spellings as spellings_of
    return spellings_of(lines_of(spark, data_dir))


def retrain_models(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every stored formula refitted on past weeks and tested on the latest one; the best is promoted."""
    from basketweave.plans.retrain import retrain_models as retrain
    lines, folder = lines_of(spark, data_dir), job_dir(spark, "retrain")
    panel = point_in_time_panel(spark, data_dir, os.path.join(folder, "history")).join(household.first_demographics(lines), SPEC.entity, "left")
    formulas = {r["model_id"]: r["formula"] for r in specs_of(spark, data_dir).select("model_id", "formula").collect()}
    return retrain(_write_and_read(panel, os.path.join(folder, "panel")), formulas, model_dir or os.path.join(folder, "models"))
