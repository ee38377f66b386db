"""The clean table as it is published, year after year, with a log of what changed.

Stations deliver and correct observations for months after the day they describe. At the
end of each calendar year (UTC) the clean table is published again from everything
received until then, in place of the one before. The log tells users of the table which
station-days to add, remove or change in their own copies.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.jobs.observation_jobs import clean_rows_sql, latest_versions_sql, observations
from pluvio.operators.cleaning import clean_values, latest_values
from pluvio.plans.shared import shared_path, stored, write_in_place
from pluvio.sources.clean_csv import CLEAN_COLUMNS
from pluvio.sources.observations import ARRIVAL_COLUMN

#: The seven published values of a station-day.
VALUES = CLEAN_COLUMNS[1:]


def yearly_changes(raw: DataFrame) -> DataFrame:
    """Every station-day for each year in which a delivery replaced it.

    Columns: year, station, Date, the seven published values (null if the row isn't
    complete), published, change (null if the published table stays the same) and
    until, the next year with a delivery for this station-day. A delivery is newer than
    all of earlier years, so the last one of each year is the one that counts from then on.
    """
    year = F.year(F.to_utc_timestamp(ARRIVAL_COLUMN, F.current_timezone()))
    rows = latest_values(raw.withColumn("year", year), clean_values, by=["year"]).withColumnRenamed("complete", "published")
    rows = rows.withColumn("new", F.when(F.col("published"), F.struct(*VALUES)))
    of_day = Window.partitionBy("station", "Date").orderBy("year")
    rows = rows.withColumns({"old": F.lag("new").over(of_day), "until": F.lead("year").over(of_day)})
    change = (
        F.when(F.col("old").isNull() & F.col("new").isNotNull(), "added")
        .when(F.col("old").isNotNull() & F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    values = [F.col(f"new.{c}").alias(c) for c in VALUES]
    return rows.select("year", "station", "Date", change.alias("change"), *values, "published", "until")


def publish_yearly(spark: SparkSession, raw: DataFrame, place: str) -> DataFrame:
    """Publishes the clean table at ``place`` for each year in turn; returns the log of changes.

    The versions of all station-days are worked out once. Each year's table is then a
    filter of them, written as Parquet in place of the table before it.
    """
    changes = stored(yearly_changes(raw), "yearly-changes")
    years = [row["year"] for row in changes.select("year").distinct().orderBy("year").collect()]
    for year in years:
        table = changes.where("published").where((F.col("year") <= year) & (F.coalesce("until", F.lit(year + 1)) > year))
        write_in_place(table.select("station", "Date", *VALUES), place, lambda writer, path: writer.parquet(path))
    return changes.where("change is not null").drop("published", "until")


def republish_clean_table(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """One row per year and station-day that differs from the table published before.

    ``place`` defaults to a folder under the shared checkpoint folder named after the
    source folder.
    """
    tag = hashlib.md5(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return publish_yearly(spark, observations(spark, tables_dir), place or shared_path(spark, "published_clean_table", tag))


# DuckDB statement of the log of changes.
YEARLY_CHANGES_SQL = f"""
WITH {latest_versions_sql("year, ")}, latest AS (
  SELECT * FROM ranked WHERE version_rank = 1
), clean AS (
  {clean_rows_sql("latest", 'year, station, "Date", ')}
), days AS (
  SELECT l.year, l.station, l."Date", c.year IS NOT NULL AS published,
         struct_pack({", ".join(f"{c} := c.{c}" for c in VALUES)}) AS new
  FROM latest l LEFT JOIN clean c ON l.year = c.year AND l.station = c.station AND l."Date" = c."Date"
), compared AS (
  SELECT *, coalesce(lag(published) OVER w, false) AS was_published, lag(new) OVER w AS old
  FROM days WINDOW w AS (PARTITION BY station, "Date" ORDER BY year)
)
SELECT CAST(year AS INTEGER) AS year, station, "Date",
       CASE WHEN NOT was_published THEN 'added' WHEN NOT published THEN 'removed' ELSE 'changed' END AS change,
       {", ".join(f"CASE WHEN published THEN new.{c} END AS {c}" for c in VALUES)}
FROM compared
WHERE published <> was_published
   OR published AND ({" OR ".join(f"new.{c} IS DISTINCT FROM old.{c}" for c in VALUES)})
"""
