"""Streaming jobs over the tables folder: each reads its table as a stream of arriving files.

State and output live under the shared checkpoint folder, in a location
derived from the source folder, so running a job again resumes where it
stopped instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pluvio.jobs.observation_jobs import read_table
from pluvio.plans.shared import shared_path
from pluvio.streaming import jobs as streams


def _locations(spark: SparkSession, tables_dir: str, name: str):
    tag = hashlib.md5(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return shared_path(spark, "streams", name, tag, "output"), shared_path(spark, "streams", name, tag, "checkpoint")


def stream_clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned observations appended as observation files arrive."""
    output, checkpoint = _locations(spark, tables_dir, "clean_observations")
    return streams.stream_clean_observations(spark, tables_dir, output, checkpoint, "observations*.parquet")


def stream_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running missing-value counts per raw column."""
    output, checkpoint = _locations(spark, tables_dir, "null_audit")
    return streams.stream_null_audit(spark, tables_dir, output, checkpoint, "observations*.parquet")


def stream_holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-run score table maintained as scored rows arrive."""
    output, checkpoint = _locations(spark, tables_dir, "holdout_scores")
    specs = read_table(spark, tables_dir, "experiment_specs")
    return streams.stream_holdout_scores(spark, tables_dir, specs, output, checkpoint, "scored_holdouts*.parquet")


def stream_upsert_station_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station-day table merged from arriving observations, latest version winning."""
    # State of "station_day", as earlier versions kept it, can't be continued.
    output, checkpoint = _locations(spark, tables_dir, "station_day_versions")
    return streams.stream_upsert_station_day(spark, tables_dir, output, checkpoint, "observations*.parquet")


def windowed_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts per station, without rows that arrive too late."""
    # State of "windowed_counts", as earlier versions kept it, can't be continued.
    output, checkpoint = _locations(spark, tables_dir, "station_day_counts")
    return streams.stream_windowed_station_counts(
        spark, tables_dir, output, checkpoint, "observations*.parquet"
    )
