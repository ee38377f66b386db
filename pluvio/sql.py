"""DuckDB SQL stating what some jobs return, used to check the Spark jobs.

Tables are visible as views under their names (observations, clean_lines,
scored_holdouts, experiment_specs, ...). Each statement lives beside its job;
this module only gathers them by job name.
"""

from pluvio.jobs import (
    csv_jobs,
    holdout_jobs,
    observation_jobs,
    plausibility_jobs,
    probability_jobs,
    publishing_jobs,
)

QUERIES = {
    "confusion_matrix": holdout_jobs.CONFUSION_CELLS_SQL,
    "f_measure": holdout_jobs.F1_BY_LABEL_SQL,
    "holdout_scores": holdout_jobs.HOLDOUT_SCORES_SQL,
    "always_dry_baseline": holdout_jobs.ALWAYS_DRY_BASELINE_SQL,
    "pooled_confusion": holdout_jobs.POOLED_CONFUSION_SQL,
    "score_summary_across_runs": holdout_jobs.SCORE_SPREAD_SQL,
    "holdout_consistency": holdout_jobs.HOLDOUT_CONSISTENCY_SQL,
    "rain_threshold_choice": holdout_jobs.RAIN_THRESHOLDS_SQL,
    "null_audit_raw": observation_jobs.MISSING_BY_COLUMN_SQL,
    "label_text_audit": observation_jobs.LABEL_TEXT_COUNTS_SQL,
    "drop_header_rows": csv_jobs.LINES_WITHOUT_HEADERS_SQL,
    "label_balance": observation_jobs.LABEL_BALANCE_SQL,
    "feature_summary": observation_jobs.FEATURE_SUMMARY_SQL,
    "clean_yield_by_station": observation_jobs.CLEAN_YIELD_BY_STATION_SQL,
    "null_audit_by_station": observation_jobs.MISSING_BY_STATION_SQL,
    "feature_comparison": holdout_jobs.FEATURE_COMPARISON_SQL,
    "shortlist_feature_sets": holdout_jobs.SHORTLIST_SQL,
    "model_comparison": holdout_jobs.MODEL_COMPARISON_SQL,
    "late_arrivals": observation_jobs.LATE_ARRIVALS_SQL,
    "station_day_coverage": observation_jobs.STATION_DAY_COVERAGE_SQL,
    "clean_line_rejects": csv_jobs.WRONG_WIDTH_LINES_SQL,
    "read_clean_csv": csv_jobs.TYPED_CLEAN_ROWS_SQL,
    "null_audit": csv_jobs.CLEAN_NULL_COUNTS_SQL,
    "null_audit_by_file": csv_jobs.CLEAN_NULL_COUNTS_BY_FILE_SQL,
    "raw_line_rejects": csv_jobs.RAW_LINE_REASONS_SQL,
    "dedupe_observations": observation_jobs.DISTINCT_OBSERVATIONS_SQL,
    "read_raw_observations": observation_jobs.TYPED_OBSERVATIONS_SQL,
    "latest_station_day": observation_jobs.LATEST_STATION_DAY_SQL,
    "rejected_clean_files": csv_jobs.REJECTED_CLEAN_FILES_SQL,
    "rejected_raw_files": csv_jobs.REJECTED_RAW_FILES_SQL,
    "republish_clean_table": publishing_jobs.YEARLY_CHANGES_SQL,
    "ranking_quality": probability_jobs.RANKING_QUALITY_SQL,
    "paired_model_test": probability_jobs.PAIRED_MODEL_TEST_SQL,
    "probability_calibration": probability_jobs.PROBABILITY_CALIBRATION_SQL,
    "yearly_feature_drift": plausibility_jobs.FEATURE_DRIFT_SQL,
}
