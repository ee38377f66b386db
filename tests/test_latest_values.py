"""The newest values of station-days, against whole rows compared by their texts. All observations are made up."""

import datetime

import pytest

from pluvio.jobs.label_jobs import usable_labels
from pluvio.operators.cleaning import clean_values, latest_station_day, latest_values
from pluvio.sources.observations import RAW_COLUMNS, RAW_SCHEMA_DDL

READINGS = {c: "10" for c in RAW_COLUMNS} | {"RainToday": "No", "RainTomorrow": "No"}


def observation(location, date, hour, **texts):
    at = None if hour is None else datetime.datetime(2020, 1, 9, hour, tzinfo=datetime.timezone.utc)
    return (*(READINGS | {"Location": location, "Date": date} | texts).values(), at)


VERSIONS = [
    observation("Fell", "2020-01-01", 5, Temp9am="11"),
    observation(" fell", "2020-01-01", 6, Temp9am="9"),
    # Arrived together: the texts decide, and those that compare greatest needn't have the greatest values.
    observation("Fell", "2020-01-02", 6, Temp9am="9", RainTomorrow="Yes"),
    observation("Fell", "2020-01-02", 6, Temp9am="10"),
    observation("Fell", "2020-01-02", 5, Temp9am="99"),
    # Arrived together with equal values.
    observation("Fell", "2020-01-03", 6, Sunshine="1"),
    observation("Fell", "2020-01-03", 6, Sunshine="2"),
    # The newest version lacks a reading, which no earlier one fills.
    observation("Moor", "2020-01-01", 7, Temp3pm="NA", RainToday=None),
    observation("Moor", "2020-01-01", 6),
    observation("Moor", "2020-01-02", None, Temp9am="7"),
    observation("Moor", "2020-01-02", None, Temp9am="8", RainToday="Yes"),
    observation("NA", "2020-01-02", 6),
]


@pytest.mark.parametrize("derive", [usable_labels, clean_values])
@pytest.mark.parametrize("by", [[], ["Sunshine"]])
def test_values_are_those_of_the_newest_rows(spark, derive, by):
    observations = spark.createDataFrame(VERSIONS, RAW_SCHEMA_DDL)
    by = [f"by_{c}" for c in by]
    for c in by:
        observations = observations.withColumn(c, observations[c[3:]])
    want = derive(latest_station_day(observations, by), ("station", "Date", *by))
    got = latest_values(observations, derive, by)
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
