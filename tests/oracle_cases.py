"""Pairs of (job, SQL definition of its result) compared in DuckDB over the same tables."""

from basketweave import jobs
from basketweave.functions.formula import validate_model_specs_sql
from basketweave.operators import calendar, evaluate, household, profile, sampling, timing
from basketweave.plans import commodities, forecast_store, kernel, panel

CASES = {
    "choose_decision_rule": (jobs.choose_decision_rule, evaluate.CHOOSE_DECISION_RULE_SQL),
    "rule_by_segment": (jobs.rule_by_segment, evaluate.RULE_BY_SEGMENT_SQL),
    "read_transactions": (jobs.read_transactions, profile.READ_TRANSACTIONS_SQL),
    "flag_target_lines": (jobs.flag_target_lines, profile.FLAG_TARGET_LINES_SQL),
    "filter_day_range": (jobs.filter_day_range, profile.FILTER_DAY_RANGE_SQL),
    "duplicate_line_audit": (jobs.duplicate_line_audit, profile.DUPLICATE_LINE_AUDIT_SQL),
    "usable_weeks": (jobs.usable_weeks, calendar.USABLE_WEEKS_SQL),
    "week_anchor_days": (jobs.week_anchor_days, calendar.WEEK_ANCHOR_DAYS_SQL),
    "lag_window_calendar": (jobs.lag_window_calendar, calendar.LAG_WINDOW_CALENDAR_SQL),
    "single_lag_flag": (jobs.single_lag_flag, panel.SINGLE_LAG_FLAG_SQL),
    "build_basic_panel": (jobs.build_basic_panel, panel.BASIC_PANEL_SQL),
    "build_enriched_panel": (jobs.build_enriched_panel, panel.ENRICHED_PANEL_SQL),
    "household_line_counts": (jobs.household_line_counts, household.HOUSEHOLD_LINE_COUNTS_SQL),
    "first_demographics": (jobs.first_demographics, household.FIRST_DEMOGRAPHICS_SQL),
    "avg_basket_discount": (jobs.avg_basket_discount, household.AVG_BASKET_DISCOUNT_SQL),
    "avg_nontarget_basket_spend": (jobs.avg_nontarget_basket_spend, household.AVG_NONTARGET_BASKET_SPEND_SQL),
    "demographic_segments": (jobs.demographic_segments, household.DEMOGRAPHIC_SEGMENTS_SQL),
    "transaction_profile_summary": (jobs.transaction_profile_summary, profile.TRANSACTION_PROFILE_SUMMARY_SQL),
    "dataset_cardinalities": (jobs.dataset_cardinalities, profile.DATASET_CARDINALITIES_SQL),
    "lines_per_basket": (jobs.lines_per_basket, profile.LINES_PER_BASKET_SQL),
    "baskets_per_day": (jobs.baskets_per_day, profile.BASKETS_PER_DAY_SQL),
    "product_density": (jobs.product_density, profile.PRODUCT_DENSITY_SQL),
    "department_share": (jobs.department_share, profile.DEPARTMENT_SHARE_SQL),
    "product_log_rank": (jobs.product_log_rank, profile.PRODUCT_LOG_RANK_SQL),
    "sample_households": (jobs.sample_households, sampling.SAMPLE_HOUSEHOLDS_SQL),
    "split_panel_and_save": (jobs.split_panel_and_save, sampling.SPLIT_PANEL_AND_SAVE_SQL),
    "split_label_balance": (jobs.split_label_balance, sampling.SPLIT_LABEL_BALANCE_SQL),
    "threshold_classes": (jobs.threshold_classes, evaluate.THRESHOLD_CLASSES_SQL),
    "false_negatives": (jobs.false_negatives, evaluate.FALSE_NEGATIVES_SQL),
    "accuracy": (jobs.accuracy, evaluate.ACCURACY_SQL),
    "brier_score": (jobs.brier_score, evaluate.BRIER_SCORE_SQL),
    "confusion_matrix": (jobs.confusion_matrix, evaluate.CONFUSION_MATRIX_SQL),
    "segment_accuracy": (jobs.segment_accuracy, evaluate.SEGMENT_ACCURACY_SQL),
    "compare_models": (jobs.compare_models, evaluate.COMPARE_MODELS_SQL),
    "score_histogram": (jobs.score_histogram, evaluate.SCORE_HISTOGRAM_SQL),
    "calibration_table": (jobs.calibration_table, evaluate.CALIBRATION_TABLE_SQL),
    "false_negative_profile": (jobs.false_negative_profile, evaluate.FALSE_NEGATIVE_PROFILE_SQL),
    "validate_model_specs": (jobs.validate_model_specs, validate_model_specs_sql(panel.enriched_panel_types())),
    "kernel_regression": (jobs.kernel_regression, kernel.KERNEL_REGRESSION_SQL),
    "repurchase_timing": (jobs.repurchase_timing, timing.REPURCHASE_TIMING_SQL),
    "repeat_rate_by_commodity": (jobs.repeat_rate_by_commodity, commodities.REPEAT_RATE_BY_COMMODITY_SQL),
    "leading_commodities": (jobs.leading_commodities, commodities.LEADING_COMMODITIES_SQL),
    "update_forecast_store": (jobs.update_forecast_store, forecast_store.UPDATE_FORECAST_STORE_SQL),
    "incremental_panel_refresh": (jobs.incremental_panel_refresh, panel.BASIC_PANEL_SQL),
}
