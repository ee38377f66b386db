"""Observations that can't be true, and years whose weather differs from all before.

A filter for missing values lets both through: readings that contradict each other, and
features that have moved away from what a saved model was fitted to.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.functions import label_code
from pluvio.jobs.observation_jobs import clean_rows_sql, table_path, typed_with_ids
from pluvio.operators.audits import valid_day
from pluvio.operators.cleaning import clean_weather
from pluvio.plans.shared import shared_path, write_in_place
from pluvio.sources.clean_csv import FEATURE_COLUMNS
from pluvio.sources.observations import NUMERIC_COLUMNS, RAW_COLUMNS, typed_column, with_source_row_id

#: Rule -> when typed readings break it. A comparison with a missing reading breaks none.
RULES = {
    "temperature": "MinTemp > MaxTemp OR least(Temp9am, Temp3pm) < MinTemp OR greatest(Temp9am, Temp3pm) > MaxTemp",
    "humidity": "least(Humidity9am, Humidity3pm) < 0 OR greatest(Humidity9am, Humidity3pm) > 100",
    "cloud": "least(Cloud9am, Cloud3pm) < 0 OR greatest(Cloud9am, Cloud3pm) > 8",
    "negative": "least(Rainfall, Evaporation, Sunshine, WindGustSpeed, WindSpeed9am, WindSpeed3pm) < 0",
    "rain_label": "(rain_today = 1.0 AND Rainfall < 1) OR (rain_today = 0.0 AND Rainfall >= 1)",
}


def with_broken_rules(raw: DataFrame) -> DataFrame:
    """Raw observations with ``broken``, the names of the rules that their readings break."""
    readings = F.struct(*[typed_column(c) for c in NUMERIC_COLUMNS], label_code("RainToday").alias("rain_today"))
    rows = raw.select(*raw.columns, readings.alias("_r")).select(*raw.columns, F.struct("_r.*").alias("_r"))
    names = [*NUMERIC_COLUMNS, "rain_today"]
    broken = []
    for rule, condition in RULES.items():
        for name in sorted(names, key=len, reverse=True):
            condition = condition.replace(name, f"_r.{name}")
        broken.append(F.when(F.expr(condition), F.lit(rule)))
    return rows.withColumn("broken", F.array_compact(F.array(*broken))).drop("_r")


def implausible_readings(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One row per observation and rule that it breaks.

    Writes two tables in ``output``, replacing earlier ones: ``plausible`` with the
    observations that break no rule, and ``quarantine`` with the others and their rules.
    It defaults to a folder under the shared checkpoint folder named after the source folder.
    """
    tag = hashlib.md5(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    output = output or shared_path(spark, "plausibility", tag)
    raw = with_source_row_id(spark, table_path(tables_dir, "observations"), columns=list(RAW_COLUMNS))
    rows = with_broken_rules(raw)
    for name, part in (("plausible", rows.where("size(broken) = 0").drop("broken")), ("quarantine", rows.where("size(broken) > 0"))):
        write_in_place(part, f"{output.rstrip('/')}/{name}", lambda writer, path: writer.parquet(path))
    quarantine = spark.read.parquet(f"{output.rstrip('/')}/quarantine")
    return quarantine.select("row_id", F.explode("broken").alias("rule"), "Location", "Date")


def yearly_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature and year, how far its distribution lies from that of all earlier years.

    distance is the Kolmogorov-Smirnov statistic. Readings are first counted by value
    and year; a feature has few distinct values, so all later steps are small.
    """
    clean = clean_weather(typed_with_ids(spark, tables_dir), keys=("row_id", "Date"))
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURE_COLUMNS])
    readings = clean.select(F.year(valid_day("Date")).alias("year"), F.inline(values)).where("year is not null")
    counts = readings.groupBy("feature", "value", "year").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    years = F.array(*[F.lit(r["year"]) for r in counts.select("year").distinct().orderBy("year").collect()])
    counts = counts.withColumn("later", F.explode(F.filter(years.cast("array<int>"), lambda y: y >= F.col("year"))))
    in_year = F.col("later") == F.col("year")
    counts = counts.groupBy("feature", F.col("later").alias("year"), "value").agg(
        F.sum(F.when(in_year, F.col("n")).otherwise(0)).alias("n"),
        F.sum(F.when(~in_year, F.col("n")).otherwise(0)).alias("before"),
    )
    group = Window.partitionBy("feature", "year")
    up_to = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = {c: F.sum(c).over(up_to) / F.nullif(F.sum(c).over(group), F.lit(0)) for c in ("n", "before")}
    counts = counts.withColumn("apart", F.abs(share["n"] - share["before"]))
    return counts.groupBy("year", "feature").agg(
        F.sum("before").alias("n_before"),
        F.sum("n").alias("n_year"),
        F.max("apart").alias("distance"),
        F.sum(F.col("value") * F.col("before")).alias("sum_before"),
        F.sum(F.col("value") * F.col("n")).alias("sum_year"),
    ).where("n_before > 0").select(
        "year", "feature", "n_before", F.col("n_year").alias("n"), "distance",
        (F.col("sum_before") / F.col("n_before")).alias("mean_before"), (F.col("sum_year") / F.col("n_year")).alias("mean"),
    )


# DuckDB statement of the drift: both shares are counted anew for every value that occurs.
FEATURE_DRIFT_SQL = f"""
WITH clean AS ({clean_rows_sql(keys='"Date", ')}), dated AS (
  SELECT year(try_strptime("Date", '%Y-%m-%d')) AS year, * FROM clean
  WHERE regexp_full_match("Date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime("Date", '%Y-%m-%d') IS NOT NULL
), readings AS (
  {" UNION ALL ".join(f"SELECT year, '{c}' AS feature, {c} AS value FROM dated" for c in FEATURE_COLUMNS)}
), levels AS (
  SELECT DISTINCT feature, value FROM readings
), years AS (
  SELECT DISTINCT year FROM readings
), shares AS (
  SELECT y.year, l.feature, l.value,
         count(*) FILTER (WHERE r.year < y.year) AS n_before, count(*) FILTER (WHERE r.year = y.year) AS n,
         count(*) FILTER (WHERE r.year < y.year AND r.value <= l.value) AS up_to_before,
         count(*) FILTER (WHERE r.year = y.year AND r.value <= l.value) AS up_to,
         avg(r.value) FILTER (WHERE r.year < y.year) AS mean_before, avg(r.value) FILTER (WHERE r.year = y.year) AS mean
  FROM years y CROSS JOIN levels l JOIN readings r ON r.feature = l.feature GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, feature, any_value(n_before) AS n_before, any_value(n) AS n,
       max(abs(up_to / n - up_to_before / n_before)) AS distance, any_value(mean_before) AS mean_before, any_value(mean) AS mean
FROM shares WHERE n_before > 0 GROUP BY year, feature
"""
