"""From raw observations to the modelling table.

The cleaning job drops eight readings the study never uses, then every row
with a missing value in any remaining column, then derives the five daily
features (wind gust; mean cloud, pressure and humidity of the 9am and 3pm
readings; mean of the two temperature readings and two extremes) and encodes
the two rain labels. Row identity (``row_id``) is assigned before filtering,
so ids keep their gaps. Cleaning itself is one filter and one projection;
only the counts per file behind the row ids are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import (
    NA_TOKENS,
    computed_once,
    label_code,
    packed_items,
    packed_texts,
    station_name,
    strip_space,
    unpacked_texts,
)
from pluvio.plans.shared import join_small, stored, write_in_place
from pluvio.sources.clean_csv import CLEAN_COLUMNS
from pluvio.sources.observations import ARRIVAL_COLUMN, RAW_COLUMNS, require_columns, type_observations

# Readings dropped before the missing-value filter, so they never matter.
UNUSED_COLUMNS = (
    "Location",
    "Sunshine",
    "Evaporation",
    "WindGustDir",
    "WindDir9am",
    "WindDir3pm",
    "WindSpeed9am",
    "WindSpeed3pm",
)

# The 15 columns that must all be present for a row to be kept.
REQUIRED_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in UNUSED_COLUMNS)


def drop_incomplete_rows(typed: DataFrame, extra_missing=None) -> DataFrame:
    """Keep rows with none of the 15 used columns null after typing.

    ``typed`` holds ``row_id`` and the typed raw columns. ``extra_missing`` is
    an optional boolean column that also drops a row (used for extra CSV
    columns such as station notes). Output: ``row_id`` and the 15 columns.
    """
    return drop_incomplete_rows_keyed(typed, ("row_id",), extra_missing)


def daily_features(complete: DataFrame, keys=("row_id",)) -> DataFrame:
    """The five daily features and two encoded labels of complete rows.

    ``temp`` sums its four readings left to right before dividing, unrounded.
    Labels: exact ``Yes`` 1.0, exact ``No`` 0.0, other numeric text its value,
    anything else null.
    """
    return complete.select(
        *keys,
        F.col("WindGustSpeed").alias("wind_gust"),
        ((F.col("Cloud9am") + F.col("Cloud3pm")) / 2).alias("cloud"),
        ((F.col("Pressure9am") + F.col("Pressure3pm")) / 2).alias("pressure"),
        ((F.col("Humidity9am") + F.col("Humidity3pm")) / 2).alias("humidity"),
        ((F.col("Temp9am") + F.col("Temp3pm") + F.col("MinTemp") + F.col("MaxTemp")) / 4).alias("temp"),
        label_code("RainToday").alias("rain_today"),
        label_code("RainTomorrow").alias("rain_tomorrow"),
    )


def clean_weather(typed: DataFrame, extra_missing=None, keys=("row_id",)) -> DataFrame:
    """The whole cleaning step: typed observations to the modelling table."""
    kept = drop_incomplete_rows_keyed(typed, keys, extra_missing)
    return daily_features(kept, keys)


def drop_incomplete_rows_keyed(typed: DataFrame, keys, extra_missing=None) -> DataFrame:
    """:func:`drop_incomplete_rows` keeping arbitrary key columns instead of ``row_id``."""
    require_columns(typed, (*keys, *REQUIRED_COLUMNS), "typed observations")
    complete = F.lit(True)
    for c in REQUIRED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    if extra_missing is not None:
        complete = complete & ~extra_missing
    return typed.filter(complete).select(*keys, *REQUIRED_COLUMNS)


def write_clean_csv(clean: DataFrame, folder: str, partition_by=()) -> None:
    """Write the modelling table as a CSV hand-off with a header, row id first, replacing earlier output.

    Parts are written in parallel; the folder is the hand-off. Readers of the folder
    find the earlier table until the new one is complete
    (:func:`pluvio.plans.shared.write_in_place`).
    """
    first = [c for c in ("row_id",) if c in clean.columns]
    ordered = clean.select(*first, *[c for c in clean.columns if c not in first])
    write_in_place(ordered, folder, lambda w, path: w.option("header", True).partitionBy(*partition_by).csv(path))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Exact repeats removed: one row per distinct combination of all columns.

    Text columns are compared as one text, so the tables of rows seen stay small.
    """
    texts = [name for name, kind in df.dtypes if kind == "string"]
    others = [F.col(c) for c in df.columns if c not in texts]
    distinct = df.select(*others, packed_texts(texts).alias("_texts")).dropDuplicates()
    items = distinct.select(*others, computed_once(packed_items("_texts")).alias("_items"))
    return items.select(*others, *unpacked_texts("_items", texts)).select(*df.columns)


def station_lookup(df: DataFrame, location: str = "Location") -> DataFrame:
    """Distinct raw location texts with their station key (see ``station_name``)."""
    return (
        df.select(location)
        .filter(F.col(location).isNotNull())
        .distinct()
        .select(location, station_name(F.col(location)).alias("station"))
    )


def with_station(df: DataFrame, location: str = "Location") -> DataFrame:
    """Add ``station``: the normalized station key of each row's location.

    The Unicode normalization runs once per distinct location text, not per
    row; the lookup is joined back (broadcast only when measured small).
    """
    lookup = station_lookup(df, location)
    return join_small(df, lookup, location, "left")


def is_missing_text(c) -> F.Column:
    """Null, blank after trimming, or an NA token."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (strip_space(c) == "") | c.isin(*NA_TOKENS)


def latest_station_day(observations: DataFrame, by=()) -> DataFrame:
    """One row per (station, Date): the version that arrived last.

    Rows with a missing Location or Date are left out. Among versions tied on
    ``received_at``, the one whose 23 texts compare greatest in column order
    (null lowest) wins; exact repeats count once. The reduction is a
    ``max`` over a struct, which Spark pre-aggregates in every task before
    the shuffle, so a hot station-day costs one row per task. The texts are
    sorted and shuffled as one (:func:`pluvio.functions.packed_texts`). With ``by``, there is
    one row per station, Date and value of these columns.
    """
    require_columns(observations, (*RAW_COLUMNS, ARRIVAL_COLUMN), "observations")
    usable = observations.filter(~is_missing_text("Location") & ~is_missing_text("Date"))
    keyed = with_station(usable).filter("station is not null")
    latest = keyed.select("station", "Date", *by, packed_version()).groupBy("station", "Date", *by).agg(F.max("_v").alias("_v"))
    return unpacked_version(latest, by)


def latest_values(observations: DataFrame, derive: Callable[[DataFrame, tuple], DataFrame], by=()) -> DataFrame:
    """What ``derive`` makes of the rows of :func:`latest_station_day`, without moving their texts.

    ``derive(rows, keys)`` returns the keys and some columns of fixed width, such as
    numbers, worked out from each row alone. A task then holds a few numbers for each
    station-day and sorts no rows. Where versions with different values arrived at the
    same time, the texts decide, and only the rows of these station-days are compared whole.
    """
    usable = with_station(observations.filter(~is_missing_text("Location") & ~is_missing_text("Date")))
    rows = derive(usable.filter("station is not null"), ("station", "Date", *by, ARRIVAL_COLUMN))
    names = [c for c in rows.columns if c not in ("station", "Date", *by, ARRIVAL_COLUMN)]
    at = F.coalesce(F.unix_micros(ARRIVAL_COLUMN), F.lit(-(10**18)))  # null is before all times
    rows = rows.select("station", "Date", *by, *names, at.alias("_at"), F.xxhash64(*names).alias("_hash"))
    # Hashes are less than half a step, so the greatest sum and the greatest difference are both of the last
    # arrival. They add up to two steps of it only if all versions that arrived then have the same hash.
    step = F.lit(Decimal(2 * 10**19))
    moment = F.col("_at").cast("decimal(19,0)") * step
    tied = F.max(moment + F.col("_hash")) + F.max(moment - F.col("_hash")) != F.max("_at").cast("decimal(19,0)") * step * 2
    newest = rows.groupBy("station", "Date", *by).agg(*[F.max_by(c, "_at").alias(c) for c in names], tied.alias("_tied"))
    newest = stored(newest, "latest-values")
    days = newest.filter("_tied").select("station", "Date").distinct()
    newest = newest.drop("_tied")
    if days.isEmpty():
        return newest
    compared = join_small(usable, days, ["station", "Date"], "left_semi").drop("station")
    compared = derive(latest_station_day(compared, by), ("station", "Date", *by))
    return join_small(newest, days, ["station", "Date"], "left_anti").unionByName(compared)


def clean_values(observations: DataFrame, keys) -> DataFrame:
    """The keys, ``complete`` and the features and labels of raw observations, null where a used column is missing."""
    typed = type_observations(observations, keep=[k for k in keys if k not in RAW_COLUMNS])
    complete = F.lit(True)
    for c in REQUIRED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    rows = daily_features(typed.withColumn("complete", complete), (*keys, "complete"))
    return rows.select(*keys, "complete", *[F.when(F.col("complete"), F.col(c)).alias(c) for c in CLEAN_COLUMNS[1:]])


def packed_version() -> F.Column:
    """``_v``: an observation's arrival and texts; the version of a station-day that counts has the greatest."""
    texts = packed_texts([c for c in RAW_COLUMNS if c != "Date"])  # all versions of a station-day have the same Date
    return F.struct(F.col(ARRIVAL_COLUMN).alias("_at"), texts.alias("_texts")).alias("_v")


def unpacked_version(versions: DataFrame, by=()) -> DataFrame:
    """station, the 23 texts, the arrival and ``by`` of rows with station, Date and :func:`packed_version`."""
    texts = unpacked_texts("_items", [c for c in RAW_COLUMNS if c != "Date"])
    items = versions.select("station", "Date", "_v._at", *by, computed_once(packed_items("_v._texts")).alias("_items"))
    named = items.select("station", "Date", *texts, F.col("_at").alias(ARRIVAL_COLUMN), *by)
    return named.select("station", *RAW_COLUMNS, ARRIVAL_COLUMN, *by)


def first_rows(clean: DataFrame, n: int = 5, order: str = "row_id") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` value (a top-k, not a full sort)."""
    return clean.orderBy(order).limit(n).select(*CLEAN_COLUMNS)


__all__ = [
    "REQUIRED_COLUMNS",
    "UNUSED_COLUMNS",
    "clean_values",
    "clean_weather",
    "daily_features",
    "dedupe_rows",
    "drop_incomplete_rows",
    "first_rows",
    "is_missing_text",
    "latest_station_day",
    "latest_values",
    "packed_version",
    "station_lookup",
    "unpacked_version",
    "with_station",
    "write_clean_csv",
]
