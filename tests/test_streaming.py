"""Streams fed in several arrivals, re-run over the same checkpoint, against the batch jobs."""

import datetime as dt
import math
import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pluvio.operators.audits import late_arrivals, missing_by_column
from pluvio.operators.cleaning import clean_weather, latest_station_day
from pluvio.plans.holdout_reports import holdout_scores
from pluvio.sources.observations import RAW_COLUMNS, type_observations
from pluvio.streaming import jobs as streams


def _split_into_files(table, folder, prefix, parts):
    os.makedirs(folder, exist_ok=True)
    size = math.ceil(table.num_rows / parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"{prefix}_{i:03d}.parquet"))


def _norm(rows):
    return sorted((tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def observations(data_dir):
    return pq.read_table(os.path.join(data_dir, "odd", "observations.parquet"))


def test_clean_stream_survives_reruns(spark, scratch, observations):
    source, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    half = observations.num_rows // 2
    _split_into_files(observations.slice(0, half), source, "observations_a", 2)
    streams.stream_clean_observations(spark, source, out, ckpt, "observations*.parquet")
    _split_into_files(observations.slice(half), source, "observations_b", 3)
    first = streams.stream_clean_observations(spark, source, out, ckpt, "observations*.parquet").count()
    again = streams.stream_clean_observations(spark, source, out, ckpt, "observations*.parquet")
    assert again.count() == first
    batch = spark.read.parquet(source)
    typed = type_observations(batch.withColumn("_loc", batch["Location"]), keep=("_loc", "received_at"))
    expected = clean_weather(typed.withColumnRenamed("_loc", "_location"), keys=("_location", "received_at"))
    cols = ["received_at", "wind_gust", "cloud", "pressure", "humidity", "temp", "rain_today", "rain_tomorrow"]
    assert _norm(again.select(*cols).collect()) == _norm(expected.select(*cols).collect())


def test_upsert_and_null_audit_streams(spark, scratch, observations):
    source = os.path.join(scratch, "in")
    _split_into_files(observations, source, "observations", 4)
    merged = streams.stream_upsert_station_day(
        spark, source, os.path.join(scratch, "up"), os.path.join(scratch, "up_ckpt"), "observations*.parquet"
    )
    expected = latest_station_day(spark.read.parquet(source))
    assert _norm(merged.collect()) == _norm(expected.select(*merged.columns).collect())
    audit = streams.stream_null_audit(
        spark, source, os.path.join(scratch, "na"), os.path.join(scratch, "na_ckpt"), "observations*.parquet"
    )
    expected_audit = missing_by_column(type_observations(spark.read.parquet(source)))
    assert _norm(audit.collect()) == _norm(expected_audit.collect())


def test_score_stream_counts_copies_once(spark, scratch, data_dir):
    scored = pq.read_table(os.path.join(data_dir, "odd", "scored_holdouts.parquet"))
    source = os.path.join(scratch, "scores")
    _split_into_files(scored, source, "scored_holdouts", 3)
    # A re-delivery of the first rows in a later file.
    pq.write_table(scored.slice(0, 200), os.path.join(source, "scored_holdouts_999.parquet"))
    specs = spark.read.parquet(os.path.join(data_dir, "odd", "experiment_specs.parquet"))
    got = streams.stream_holdout_scores(
        spark, source, specs, os.path.join(scratch, "hs"), os.path.join(scratch, "hs_ckpt"), "scored_holdouts*.parquet"
    )
    expected = holdout_scores(spark.read.parquet(source), specs)
    assert _norm(got.collect()) == _norm(expected.select(*got.columns).collect())


def _write_observations(source, name, rows):
    """A file of (Location, Date, received_at) rows, written after the files before it."""
    time.sleep(0.05)
    schema = pa.schema([(c, pa.string()) for c in RAW_COLUMNS] + [("received_at", pa.timestamp("us", tz="UTC"))])
    rows = [dict(zip(("Location", "Date", "received_at"), row)) for row in rows]
    os.makedirs(source, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(source, name))


def _windowed_counts(spark, scratch, source):
    out = streams.stream_windowed_station_counts(
        spark, source, os.path.join(scratch, "wo"), os.path.join(scratch, "wc"), "observations*.parquet",
        max_files_per_trigger=1,
    )
    return {tuple(row) for row in out.collect()}


def test_windowed_counts_keep_older_days_of_later_files(spark, scratch):
    source = os.path.join(scratch, "w")
    # Made-up rows, each received the day after its Date.
    march, january = (("A", f"2020-{m:02d}-01", dt.datetime(2020, m, 2, tzinfo=dt.timezone.utc)) for m in (3, 1))
    _write_observations(source, "observations_1.parquet", [march])
    _write_observations(source, "observations_2.parquet", [march])
    _write_observations(source, "observations_3.parquet", [january])
    assert _windowed_counts(spark, scratch, source) == {("a", "2020-03-01", 2), ("a", "2020-01-01", 1)}
    _write_observations(source, "observations_4.parquet", [january])
    assert _windowed_counts(spark, scratch, source) == {("a", "2020-03-01", 2), ("a", "2020-01-01", 2)}


def test_windowed_counts_drop_late_rows(spark, scratch):
    source = os.path.join(scratch, "w")
    at = dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc)
    # Made-up rows: three days at one station, one dated far ahead, one that arrives a
    # month late in the same batch as others, and two on either side of the limit.
    _write_observations(source, "observations_1.parquet", [("A", "2020-01-30", at), ("a ", "2020-01-31", at)])
    _write_observations(source, "observations_2.parquet", [("A", "2099-02-01", at), ("A", "2020-01-01", at)])
    _write_observations(source, "observations_3.parquet", [
        ("A", "2020-02-01", at), ("A", "2020-01-24", at), ("B", "2020-01-24", at + dt.timedelta(microseconds=1)),
    ])
    days = ("2020-01-24", "2020-01-30", "2020-01-31", "2020-02-01", "2099-02-01")
    assert _windowed_counts(spark, scratch, source) == {("a", day, 1) for day in days}


def test_windowed_counts_add_up_to_rows_in_time(spark, scratch, observations):
    source = os.path.join(scratch, "w")
    _split_into_files(observations, source, "observations", 2)
    counted = Counter()
    for station, _, rows in _windowed_counts(spark, scratch, source):
        counted[station] += rows
    delays = late_arrivals(spark.read.parquet(source)).collect()
    assert counted == Counter({row.station: row.dated - row.late for row in delays})
