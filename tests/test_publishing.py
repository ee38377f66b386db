"""Replacing published tables. Rows are made up or come from small stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from pluvio.jobs import publishing_jobs
from pluvio.jobs.observation_jobs import observations
from pluvio.operators.cleaning import latest_station_day, write_clean_csv
from pluvio.sources.observations import type_observations


def test_plain_readers_find_only_the_second_table(spark, scratch):
    first = spark.range(50).selectExpr("id as row_id", "id * 1.5 as temp")
    place = f"file://{scratch}/clean"
    write_clean_csv(first, place)
    write_clean_csv(first.where("row_id < 3"), place)
    read = lambda: sorted(tuple(r) for r in spark.read.option("header", True).csv(place).collect())
    assert read() == [("0", "0.0"), ("1", "1.5"), ("2", "3.0")]
    broken = first.withColumn("temp", F.when(F.col("row_id") == 7, F.raise_error(F.lit("stop"))).otherwise(F.col("temp")))
    with pytest.raises(Exception, match="stop"):
        write_clean_csv(broken, place)
    assert len(read()) == 3
    # A run that was killed between its two renames leaves only the hidden folder.
    os.rename(f"{scratch}/clean", f"{scratch}/.clean-before-99999999")
    with pytest.raises(Exception, match="stop"):
        write_clean_csv(broken, place)
    assert len(read()) == 3


def test_changes_lead_to_the_last_table(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    place = f"file://{scratch}/published"
    log = publishing_jobs.republish_clean_table(spark, folder, place)
    copy = {}
    for row in log.orderBy("year").collect():
        key = (row.station, row.Date)
        assert (key in copy) == (row.change != "added")
        copy[key] = tuple(row)[4:]
        if row.change == "removed":
            del copy[key]
    table = {(r.station, r.Date): tuple(r)[2:] for r in spark.read.parquet(place).collect()}
    assert copy == table
    complete = type_observations(latest_station_day(observations(spark, folder)), keep=()).drop(
        "Location", "Sunshine", "Evaporation", "WindGustDir", "WindDir9am", "WindDir3pm", "WindSpeed9am", "WindSpeed3pm"
    )
    assert len(table) == complete.dropna().count() > 0
    assert log.where("change != 'added'").count() > 0
