"""Jobs over the raw observations table: typing, identity, cleaning and audits.

Every job takes the Spark session and the folder that holds the tables
(``<folder>/observations.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions import label_code
from pluvio.operators import audits
from pluvio.operators.cleaning import (
    REQUIRED_COLUMNS,
    clean_weather,
    dedupe_rows,
    drop_incomplete_rows,
    first_rows,
    is_missing_text,
    latest_station_day,
    with_station,
    write_clean_csv,
)
from pluvio.operators.splits import grouped_split, keyed_split, random_split, split_balance
from pluvio.plans.shared import shared_path
from pluvio.plans.study import feature_set_order, feature_set_columns
from pluvio.sources.clean_csv import CLEAN_COLUMNS, FEATURE_COLUMNS, LABEL_COLUMNS
from pluvio.sources.observations import (
    ARRIVAL_COLUMN,
    RAW_COLUMNS,
    read_observations,
    type_observations,
    with_source_row_id,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_observations(spark, table_path(tables_dir, "observations"))


def typed_with_ids(spark: SparkSession, tables_dir: str, columns=RAW_COLUMNS) -> DataFrame:
    """Typed observations with their source ``row_id``."""
    raw = with_source_row_id(spark, table_path(tables_dir, "observations"), columns=list(RAW_COLUMNS))
    return type_observations(raw, keep=("row_id",)).select("row_id", *columns)


def modelling_table(spark: SparkSession, tables_dir: str, with_location: bool = False) -> DataFrame:
    """The cleaned modelling table (optionally with the raw Location text)."""
    if with_location:
        typed = typed_with_ids(spark, tables_dir)
        return clean_weather(typed, keys=("row_id", "Location"))
    return clean_weather(typed_with_ids(spark, tables_dir))


def read_raw_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations typed: NA tokens and unreadable numbers null, readings double."""
    return type_observations(observations(spark, tables_dir))


def source_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation's 0-based source position with Date, Location and arrival time."""
    return with_source_row_id(
        spark, table_path(tables_dir, "observations"), columns=["Date", "Location", ARRIVAL_COLUMN]
    )


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with all 15 used columns present, with their source ids."""
    return drop_incomplete_rows(typed_with_ids(spark, tables_dir))


def clean_weather_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The whole cleaning job: writes the modelling table as a CSV folder and returns it.

    ``output`` defaults to a folder under the shared checkpoint folder named
    after the source folder. Each run replaces the output of earlier ones there; the
    returned table reads the files of this run.
    """
    clean = modelling_table(spark, tables_dir)
    tag = hashlib.md5(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    folder = output or shared_path(spark, "clean_weather_csv", tag)
    write_clean_csv(clean, folder)
    return read_clean_csv_folder(spark, folder)


def read_clean_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """The CSV folder written by the cleaning job, read back with its declared schema.

    Doubles are written in their shortest round-trip form, so the values read
    back are exactly the values computed.
    """
    schema = "row_id bigint, " + ", ".join(f"{c} double" for c in CLEAN_COLUMNS[1:])
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def preview_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five modelling rows in source order."""
    return first_rows(modelling_table(spark, tables_dir), 5)


def feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of every feature and label."""
    return audits.feature_summary(modelling_table(spark, tables_dir), [*FEATURE_COLUMNS, *LABEL_COLUMNS])


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry, rainy and unusable label values per target in the modelling table."""
    return audits.label_balance(modelling_table(spark, tables_dir), LABEL_COLUMNS)


def label_text_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw rain-label text with its count and the code it encodes to."""
    return audits.label_text_audit(observations(spark, tables_dir))


def dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with exact repeats removed."""
    return dedupe_rows(observations(spark, tables_dir))


def latest_station_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-arrived version of every station-day."""
    return latest_station_day(observations(spark, tables_dir))


def null_audit_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing readings per raw column after typing."""
    return audits.missing_by_column(read_raw_observations(spark, tables_dir))


def null_audit_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing readings per station and raw column."""
    return audits.missing_by_station(read_raw_observations(spark, tables_dir))


def clean_yield_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: raw rows, rows kept by cleaning and rain shares of kept rows."""
    typed = read_raw_observations(spark, tables_dir)
    kept = F.lit(True)
    for c in REQUIRED_COLUMNS:
        kept = kept & F.col(c).isNotNull()
    return audits.clean_yield_by_station(
        typed, kept, label_code("RainToday"), label_code("RainTomorrow")
    )


def late_arrivals(spark: SparkSession, tables_dir: str, limit_days: float = 8.0) -> DataFrame:
    """Per station: rows, dated rows, rows later than ``limit_days`` and the longest delay."""
    return audits.late_arrivals(observations(spark, tables_dir), limit_days)


def station_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: distinct dated days against the span from first to last day."""
    return audits.station_day_coverage(observations(spark, tables_dir))


def approx_station_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct station-days (within a few percent) and the rows counted."""
    obs = observations(spark, tables_dir)
    usable = obs.filter(~is_missing_text("Location") & ~is_missing_text("Date"))
    return audits.approx_station_days(usable)


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each feature, within 1% of rank."""
    return audits.approx_quantiles(modelling_table(spark, tables_dir), FEATURE_COLUMNS, (0.25, 0.5, 0.75))


def keyed_split_job(spark: SparkSession, tables_dir: str, seed: int = 200, fraction: float = 0.8) -> DataFrame:
    """Train/test side of every modelling row from a hash of its id."""
    return keyed_split(modelling_table(spark, tables_dir), "row_id", seed, fraction).select("row_id", "split")


def random_split_job(spark: SparkSession, tables_dir: str, weight: float = 0.8, seed: int = 200) -> DataFrame:
    """Random train/test split of the modelling rows, the same in every run."""
    return random_split(modelling_table(spark, tables_dir), weight, seed).select("row_id", "split")


def station_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelling rows with their station key; rows without a usable location left out."""
    clean = modelling_table(spark, tables_dir, with_location=True)
    return with_station(clean).filter(F.col("station").isNotNull()).drop("Location")


def station_grouped_split_job(spark: SparkSession, tables_dir: str, seed: int = 200,
                              fraction: float = 0.8) -> DataFrame:
    """Train/test side per station, so no station is on both sides."""
    rows = station_rows(spark, tables_dir)
    return grouped_split(rows, "station", seed, fraction).select("row_id", "station", "split")


def split_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, usable labels and rain share per split side and target."""
    return split_balance(keyed_split(modelling_table(spark, tables_dir)), LABEL_COLUMNS)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature list per modelling row and feature set, labels carried along."""
    sets = read_table(spark, tables_dir, "feature_sets")
    columns = feature_set_columns(sets)
    order = feature_set_order(sets)
    clean = modelling_table(spark, tables_dir)
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("feature_set"), F.array(*[F.col(c) for c in columns[name]]).alias("features"))
            for _, name in order
        ]
    )
    return clean.select("row_id", F.inline(entries), *LABEL_COLUMNS)



# DuckDB statements of what some jobs above return, over the same tables.
_NA_TOKENS_SQL = (
    "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', "
    "'#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"
)
_DECIMAL_SQL = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _reading_sql(column: str) -> str:
    text = f"regexp_replace(\"{column}\", '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN \"{column}\" IS NULL OR \"{column}\" IN {_NA_TOKENS_SQL} THEN NULL "
        f"WHEN regexp_full_match({text}, {_DECIMAL_SQL}) THEN TRY_CAST({text} AS DOUBLE) END"
    )


def _typed_sql(column: str) -> str:
    from pluvio.sources.observations import NUMERIC_COLUMNS

    if column in NUMERIC_COLUMNS:
        return _reading_sql(column)
    return f"CASE WHEN \"{column}\" IS NULL OR \"{column}\" IN {_NA_TOKENS_SQL} THEN NULL ELSE \"{column}\" END"


MISSING_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE ({_typed_sql(c)}) IS NULL) AS BIGINT) AS missing, "
    f"CAST(count(*) AS BIGINT) AS rows, "
    f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE ({_typed_sql(c)}) IS NULL) / count(*) END AS missing_share "
    f"FROM observations"
    for c in RAW_COLUMNS
)

LABEL_TEXT_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS label_column, raw_text, n, code, coalesce(code IN (0.0, 1.0), false) AS valid FROM (
      SELECT "{c}" AS raw_text, CAST(count(*) AS BIGINT) AS n,
             CASE WHEN "{c}" = 'Yes' THEN 1.0 WHEN "{c}" = 'No' THEN 0.0 ELSE {_reading_sql(c)} END AS code
      FROM observations GROUP BY "{c}")"""
    for c in ("RainToday", "RainTomorrow")
)


def clean_rows_sql(table: str = "observations", keys: str = "") -> str:
    """DuckDB rows of the modelling table (without row ids, with ``keys``), from raw observations."""
    complete = " AND ".join(f"({_typed_sql(c)}) IS NOT NULL" for c in REQUIRED_COLUMNS)

    def code(c):
        return f"CASE WHEN \"{c}\" = 'Yes' THEN 1.0 WHEN \"{c}\" = 'No' THEN 0.0 ELSE {_reading_sql(c)} END"

    n = {c: _reading_sql(c) for c in RAW_COLUMNS if c not in ("Date", "Location", "RainToday", "RainTomorrow")}
    return (
        f"SELECT {keys}CAST({n['WindGustSpeed']} AS DOUBLE) AS wind_gust, "
        f"CAST(({n['Cloud9am']} + {n['Cloud3pm']}) / 2 AS DOUBLE) AS cloud, "
        f"CAST(({n['Pressure9am']} + {n['Pressure3pm']}) / 2 AS DOUBLE) AS pressure, "
        f"CAST(({n['Humidity9am']} + {n['Humidity3pm']}) / 2 AS DOUBLE) AS humidity, "
        f"CAST(({n['Temp9am']} + {n['Temp3pm']} + {n['MinTemp']} + {n['MaxTemp']}) / 4 AS DOUBLE) AS temp, "
        f"CAST({code('RainToday')} AS DOUBLE) AS rain_today, CAST({code('RainTomorrow')} AS DOUBLE) AS rain_tomorrow "
        f"FROM {table} WHERE {complete}"
    )


_STATION_SQL = (
    "CASE WHEN \"Location\" IS NULL OR trim(\"Location\") = '' OR \"Location\" IN " + _NA_TOKENS_SQL +
    " THEN NULL ELSE lower(nfc_normalize(trim(\"Location\"))) END"
)

LABEL_BALANCE_SQL = "WITH clean AS (" + clean_rows_sql() + ") " + " UNION ALL ".join(
    f"""SELECT '{t}' AS target, CAST(count(*) AS BIGINT) AS rows,
           CAST(count(*) FILTER (WHERE {t} = 0) AS BIGINT) AS dry,
           CAST(count(*) FILTER (WHERE {t} = 1) AS BIGINT) AS rain,
           CAST(count(*) - count(*) FILTER (WHERE {t} IN (0, 1)) AS BIGINT) AS other,
           CASE WHEN count(*) FILTER (WHERE {t} IN (0, 1)) > 0
                THEN count(*) FILTER (WHERE {t} = 1) / count(*) FILTER (WHERE {t} IN (0, 1)) END AS rain_share
       FROM clean"""
    for t in LABEL_COLUMNS
)

FEATURE_SUMMARY_SQL = "WITH clean AS (" + clean_rows_sql() + ") " + " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, CAST(count({c}) AS BIGINT) AS n, min({c}) AS min, max({c}) AS max,
           avg({c}) AS mean, CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev FROM clean"""
    for c in (*FEATURE_COLUMNS, *LABEL_COLUMNS)
)

CLEAN_YIELD_BY_STATION_SQL = f"""
WITH rows AS (
  SELECT {_STATION_SQL} AS station,
         ({" AND ".join(f"({_typed_sql(c)}) IS NOT NULL" for c in REQUIRED_COLUMNS)}) AS kept,
         CASE WHEN "RainToday" = 'Yes' THEN 1.0 WHEN "RainToday" = 'No' THEN 0.0 ELSE {_reading_sql("RainToday")} END AS today,
         CASE WHEN "RainTomorrow" = 'Yes' THEN 1.0 WHEN "RainTomorrow" = 'No' THEN 0.0 ELSE {_reading_sql("RainTomorrow")} END AS tomorrow
  FROM observations
)
SELECT station, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS clean_rows,
       count(*) FILTER (WHERE kept) / count(*) AS kept_share,
       CASE WHEN count(*) FILTER (WHERE kept AND today IN (0, 1)) > 0 THEN
         count(*) FILTER (WHERE kept AND today = 1) / count(*) FILTER (WHERE kept AND today IN (0, 1)) END
         AS rain_today_share,
       CASE WHEN count(*) FILTER (WHERE kept AND tomorrow IN (0, 1)) > 0 THEN
         count(*) FILTER (WHERE kept AND tomorrow = 1) / count(*) FILTER (WHERE kept AND tomorrow IN (0, 1)) END
         AS rain_tomorrow_share
FROM rows GROUP BY station
"""

MISSING_BY_STATION_SQL = "WITH rows AS (SELECT " + _STATION_SQL + " AS station, * FROM observations) " + " UNION ALL ".join(
    f"SELECT station, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE ({_typed_sql(c)}) IS NULL) AS BIGINT) AS missing FROM rows GROUP BY station"
    for c in RAW_COLUMNS
    if c != "Location"
)

LATE_ARRIVALS_SQL = f"""
WITH rows AS (
  SELECT {_STATION_SQL} AS station, received_at,
         CASE WHEN regexp_full_match("Date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS day
  FROM observations
), delays AS (
  SELECT station, day, (epoch_us(received_at) / 1e6 - epoch(CAST(day AS TIMESTAMP))) / 86400.0 AS delay
  FROM rows WHERE station IS NOT NULL
)
SELECT station, CAST(count(*) AS BIGINT) AS rows, CAST(count(day) AS BIGINT) AS dated,
       CAST(count(*) FILTER (WHERE delay > 8) AS BIGINT) AS late, max(delay) AS max_delay_days
FROM delays GROUP BY station
"""

STATION_DAY_COVERAGE_SQL = f"""
WITH days AS (
  SELECT DISTINCT {_STATION_SQL} AS station,
         CASE WHEN regexp_full_match("Date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS day
  FROM observations
)
SELECT station, CAST(count(*) AS BIGINT) AS dated_days, CAST(min(day) AS VARCHAR) AS first_day,
       CAST(max(day) AS VARCHAR) AS last_day, CAST(max(day) - min(day) + 1 AS BIGINT) AS span_days,
       count(*) / (max(day) - min(day) + 1) AS coverage
FROM days WHERE station IS NOT NULL AND day IS NOT NULL GROUP BY station
"""

DISTINCT_OBSERVATIONS_SQL = (
    "SELECT DISTINCT " + ", ".join(f'"{c}"' for c in RAW_COLUMNS)
    + ", timezone('UTC', received_at) AS received_at FROM observations"
)

TYPED_OBSERVATIONS_SQL = (
    "SELECT " + ", ".join(f"{_typed_sql(c)} AS \"{c}\"" for c in RAW_COLUMNS)
    + ", timezone('UTC', received_at) AS received_at FROM observations"
)

_MISSING_TEXT_SQL = "({c} IS NULL OR trim({c}) = '' OR {c} IN " + _NA_TOKENS_SQL + ")"

def latest_versions_sql(by: str = "") -> str:
    """DuckDB tables ``usable`` and ``ranked``; the newest version of a station-day has version_rank 1.

    ``by`` names further columns, each with a comma, for which there is a newest version of its own.
    """
    return f"""
usable AS (
  SELECT DISTINCT *, year(timezone('UTC', received_at)) AS year FROM observations
  WHERE NOT {_MISSING_TEXT_SQL.format(c='"Location"')} AND NOT {_MISSING_TEXT_SQL.format(c='"Date"')}
), ranked AS (
  SELECT lower(nfc_normalize(trim("Location"))) AS station, *,
         row_number() OVER (
           PARTITION BY {by}lower(nfc_normalize(trim("Location"))), "Date"
           ORDER BY received_at DESC, {", ".join(f'"{c}" DESC NULLS LAST' for c in RAW_COLUMNS)}
         ) AS version_rank
  FROM usable
)"""


LATEST_STATION_DAY_SQL = f"""
WITH {latest_versions_sql()}
SELECT station, {", ".join(f'"{c}"' for c in RAW_COLUMNS)}, timezone('UTC', received_at) AS received_at
FROM ranked WHERE version_rank = 1
"""
