"""Spark jobs against DuckDB statements of the same results, on tables with odd rows."""

import datetime
import math
import os

import duckdb
import pytest

from pluvio.jobs import (
    csv_jobs,
    holdout_jobs,
    observation_jobs,
    plausibility_jobs,
    probability_jobs,
    publishing_jobs,
)
from pluvio.jobs.observation_jobs import read_table
from pluvio.sources import clean_csv
from pluvio.sql import QUERIES

TABLES = ("observations", "clean_lines", "raw_lines", "scored_holdouts", "experiment_specs", "feature_sets")

JOBS = {
    "confusion_matrix": holdout_jobs.confusion_matrix,
    "f_measure": holdout_jobs.f_measure,
    "holdout_scores": holdout_jobs.holdout_scores,
    "always_dry_baseline": holdout_jobs.always_dry_baseline,
    "pooled_confusion": holdout_jobs.pooled_confusion,
    "score_summary_across_runs": holdout_jobs.score_summary_across_runs,
    "holdout_consistency": holdout_jobs.holdout_consistency,
    "rain_threshold_choice": holdout_jobs.rain_threshold_choice,
    "null_audit_raw": observation_jobs.null_audit_raw,
    "label_text_audit": observation_jobs.label_text_audit,
    "drop_header_rows": csv_jobs.drop_header_rows,
    "label_balance": observation_jobs.label_balance,
    "feature_summary": observation_jobs.feature_summary,
    "clean_yield_by_station": observation_jobs.clean_yield_by_station,
    "null_audit_by_station": observation_jobs.null_audit_by_station,
    "feature_comparison": holdout_jobs.feature_comparison,
    "shortlist_feature_sets": holdout_jobs.shortlist_feature_sets,
    "model_comparison": holdout_jobs.model_comparison,
    "late_arrivals": observation_jobs.late_arrivals,
    "station_day_coverage": observation_jobs.station_day_coverage,
    "clean_line_rejects": csv_jobs.clean_line_rejects,
    "read_clean_csv": lambda spark, folder: clean_csv.parse_clean_lines(read_table(spark, folder, "clean_lines")),
    "null_audit": csv_jobs.null_audit,
    "null_audit_by_file": csv_jobs.null_audit_by_file,
    "raw_line_rejects": csv_jobs.raw_line_rejects,
    "dedupe_observations": observation_jobs.dedupe_observations,
    "read_raw_observations": observation_jobs.read_raw_observations,
    "latest_station_day": observation_jobs.latest_station_day_job,
    "rejected_clean_files": csv_jobs.rejected_clean_files,
    "rejected_raw_files": csv_jobs.rejected_raw_files,
    "republish_clean_table": publishing_jobs.republish_clean_table,
    "ranking_quality": probability_jobs.ranking_quality,
    "paired_model_test": probability_jobs.paired_model_test,
    "probability_calibration": probability_jobs.probability_calibration,
    "yearly_feature_drift": plausibility_jobs.yearly_feature_drift,
}


def _norm(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.9g}")
    if hasattr(value, "is_finite"):
        return float(f"{float(value):.9g}")
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, tables, name):
    folder, con = tables
    df = JOBS[name](spark, folder)
    expected = con.sql(QUERIES[name]).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert _rows(got) == _rows(expected)
