"""Raw daily observations: schema, typing and source row identity.

Observations arrive as text fields exactly as a header-bound CSV read returns
them. :func:`type_observations` turns them into typed columns;
:func:`read_observations` reads stored Parquet files and gives every row its
0-based position in the source (files in name order, rows in stored order),
independent of how the scan is split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions import present_text, reading
from pluvio.plans.shared import join_small

# The 23 observation columns, in the feed's standard order.
RAW_COLUMNS = (
    "Date",
    "Location",
    "MinTemp",
    "MaxTemp",
    "Rainfall",
    "Evaporation",
    "Sunshine",
    "WindGustDir",
    "WindGustSpeed",
    "WindDir9am",
    "WindDir3pm",
    "WindSpeed9am",
    "WindSpeed3pm",
    "Humidity9am",
    "Humidity3pm",
    "Pressure9am",
    "Pressure3pm",
    "Cloud9am",
    "Cloud3pm",
    "Temp9am",
    "Temp3pm",
    "RainToday",
    "RainTomorrow",
)

# Readings that become doubles; the remaining raw columns stay text.
NUMERIC_COLUMNS = (
    "MinTemp",
    "MaxTemp",
    "Rainfall",
    "Evaporation",
    "Sunshine",
    "WindGustSpeed",
    "WindSpeed9am",
    "WindSpeed3pm",
    "Humidity9am",
    "Humidity3pm",
    "Pressure9am",
    "Pressure3pm",
    "Cloud9am",
    "Cloud3pm",
    "Temp9am",
    "Temp3pm",
)

TEXT_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in NUMERIC_COLUMNS)

ARRIVAL_COLUMN = "received_at"

RAW_SCHEMA_DDL = ", ".join(f"`{c}` string" for c in RAW_COLUMNS) + f", `{ARRIVAL_COLUMN}` timestamp"


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail early, naming every absent column, before any job starts."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def typed_column(name: str):
    """The typed expression of one raw column, aliased to its own name."""
    if name in NUMERIC_COLUMNS:
        return reading(name).alias(name)
    return present_text(name).alias(name)


def type_observations(df: DataFrame, keep=(ARRIVAL_COLUMN,)) -> DataFrame:
    """Type the 23 raw fields: NA tokens and unreadable numbers become null.

    Numeric readings become doubles; Date, Location, wind directions and rain
    labels keep their exact text. Columns named in ``keep`` pass through
    before (``row_id``) or after (``received_at``) the readings.
    """
    require_columns(df, RAW_COLUMNS, "observations")
    lead = [c for c in keep if c == "row_id" and c in df.columns]
    tail = [c for c in keep if c != "row_id" and c in df.columns]
    return df.select(*lead, *[typed_column(c) for c in RAW_COLUMNS], *tail)


def with_source_row_id(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read Parquet observation files and add ``row_id``, the 0-based source position.

    Position is ``offset of the file + row index within the file``: Parquet
    gives each row's index in its file (``_metadata.row_index``) whatever the
    split, and per-file offsets come from a running total over the per-file
    row counts, in file-name order. That count table has one row per file and is
    joined back, broadcast if measured small.
    """
    raw = spark.read.parquet(path)
    require_columns(raw, RAW_COLUMNS, "observations")
    cols = list(raw.columns) if columns is None else list(columns)
    located = raw.select(
        *cols,
        F.col("_metadata.file_name").alias("_file_name"),
        F.col("_metadata.file_path").alias("_file_path"),
        F.col("_metadata.row_index").alias("_row_index"),
    )
    per_file = located.groupBy("_file_name", "_file_path").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per input file: an unpartitioned running total is cheap here.
    order = Window.orderBy("_file_name", "_file_path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "_file_path", F.coalesce(F.sum("_rows").over(order), F.lit(0)).alias("_offset")
    )
    return join_small(located, offsets, "_file_path").select(
        (F.col("_offset") + F.col("_row_index")).alias("row_id"), *cols
    )


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Raw observations as stored, all 24 columns, schema checked."""
    df = spark.read.parquet(path)
    require_columns(df, (*RAW_COLUMNS, ARRIVAL_COLUMN), "observations")
    return df.select(*RAW_COLUMNS, ARRIVAL_COLUMN)
