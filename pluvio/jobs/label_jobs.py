"""Jobs that question the data behind the scores: gaps, labels and leaks between the sides.

Each takes the Spark session and the folder with ``observations.parquet``.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions import label_code
from pluvio.jobs.observation_jobs import observations, table_path, typed_with_ids
from pluvio.operators.audits import valid_day
from pluvio.operators.cleaning import REQUIRED_COLUMNS, daily_features, latest_values, with_station
from pluvio.operators.splits import TRAIN, keyed_side
from pluvio.plans.shared import fresh_shared_path, join_small, stored
from pluvio.sources.clean_csv import CLEAN_COLUMNS
from pluvio.sources.observations import ARRIVAL_COLUMN, NUMERIC_COLUMNS, RAW_COLUMNS, typed_column, with_source_row_id

#: The readings that the daily features are made of.
FEATURE_READINGS = tuple(c for c in REQUIRED_COLUMNS if c in NUMERIC_COLUMNS and c != "Rainfall")


def fill_missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The modelling table with gaps filled, so that a failed sensor costs no rows.

    A missing reading becomes the mean of its station and calendar month over all
    years, or the mean of the whole table where that has no values or the row has
    no usable station or date. ``filled`` counts a row's replaced readings. Only rows
    without both labels are dropped.
    """
    typed = typed_with_ids(spark, tables_dir).withColumn("month", F.month(valid_day("Date")))
    totals = [F.sum(c).alias(f"sum_{c}") for c in FEATURE_READINGS]
    counts = [F.count(c).alias(f"n_{c}") for c in FEATURE_READINGS]
    # One row for each location text and month; the station is looked up for these only.
    by_text = typed.groupBy("Location", "month").agg(*totals, *counts).checkpoint()

    def means(groups: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        return groups.groupBy(*keys).agg(
            *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(f"{prefix}{c}") for c in FEATURE_READINGS]
        )

    overall = means(by_text, [], "").first()
    dated = with_station(by_text.where("month is not null")).where("station is not null")
    of_month = means(dated, ["station", "month"], "mean_")
    lookup = dated.select("Location", "station", "month").join(of_month, ["station", "month"]).drop("station")
    rows = typed.where("RainToday is not null and RainTomorrow is not null")
    rows = join_small(rows, lookup, ["Location", "month"], "left")
    filled = {c: F.coalesce(c, f"mean_{c}", F.lit(overall[c]).cast("double")) for c in FEATURE_READINGS}
    replaced = [(F.col(c).isNull() & value.isNotNull()).cast("int") for c, value in filled.items()]
    rows = rows.select("row_id", reduce(add, replaced).alias("filled"), *[v.alias(c) for c, v in filled.items()],
                       "RainToday", "RainTomorrow")
    return daily_features(rows, ("row_id", "filled")).select(*CLEAN_COLUMNS, "filled")


def usable_labels(observations: DataFrame, keys) -> DataFrame:
    """The keys, and today and tomorrow: the codes of the two rain labels, null unless 0.0 or 1.0."""
    codes = {"today": label_code("RainToday"), "tomorrow": label_code("RainTomorrow")}
    return observations.select(*keys, *[F.when(code.isin(0.0, 1.0), code).alias(name) for name, code in codes.items()])


def next_day_pairs(latest: DataFrame) -> DataFrame:
    """station, day, tomorrow and next_today of every dated station-day, from its :func:`usable_labels`.

    ``tomorrow`` is what the day says of the next one, and ``next_today`` what the next
    calendar day says of itself; both are null unless 0.0 or 1.0. Each row is sent to
    its own day and to the one before, so no station is sorted as a whole.
    """
    dated = latest.withColumn("day", valid_day("Date")).where("day is not null")
    own = dated.select("station", "day", F.lit(True).alias("own"), "tomorrow", F.lit(None).cast("double").alias("next_today"))
    before = dated.select("station", F.date_sub("day", 1).alias("day"), F.lit(False).alias("own"),
                          F.lit(None).cast("double").alias("tomorrow"), F.col("today").alias("next_today"))
    pairs = own.union(before).groupBy("station", "day").agg(*[F.max(c).alias(c) for c in own.columns[2:]])
    return pairs.where("own").drop("own")


def next_day_label_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, how often RainTomorrow agrees with RainToday of the very next day.

    The contradicting station-days are written as Parquet to a new
    ``label-contradictions`` folder in the shared folder.
    """
    pairs = stored(next_day_pairs(latest_values(observations(spark, tables_dir), usable_labels)), "next-day-pairs")
    pairs.where("tomorrow != next_today").write.parquet(fresh_shared_path(spark, "label-contradictions"))
    counts = pairs.groupBy("station").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.expr("tomorrow is not null and next_today is not null")).alias("compared"),
        F.count_if(F.expr("tomorrow = 0 and next_today = 1")).alias("missed_rain"),
        F.count_if(F.expr("tomorrow = 1 and next_today = 0")).alias("false_rain"),
    )
    return counts.withColumn("agree_share", F.expr("try_divide(compared - missed_rain - false_rain, compared)"))


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows whose station-day, or an exact copy of theirs, is also on the training side.

    Such rows make every score look better than it is. Rows without a usable
    location are left out of both sides.
    """
    columns = [*RAW_COLUMNS, ARRIVAL_COLUMN]
    rows = with_source_row_id(spark, table_path(tables_dir, "observations"), columns=columns)
    complete = reduce(lambda a, b: a & b, [typed_column(c).isNotNull() for c in REQUIRED_COLUMNS])
    rows = rows.where(complete).withColumn("train", keyed_side("row_id") == TRAIN)
    copies = rows.groupBy(*columns).agg(F.count_if("train").alias("train"), F.count_if(~F.col("train")).alias("test"))
    copies = with_station(copies.select("Location", "Date", "train", "test")).where("station is not null")
    days = copies.groupBy("station", "Date").agg(
        F.sum("train").alias("train"),
        F.sum("test").alias("test"),
        F.sum(F.when(F.col("train") > 0, F.col("test")).otherwise(0)).alias("same_row"),
    )
    totals = days.agg(
        F.coalesce(F.sum("test"), F.lit(0)).alias("test_rows"),
        F.coalesce(F.sum(F.when(F.col("train") > 0, F.col("test"))), F.lit(0)).alias("same_day"),
        F.coalesce(F.sum("same_row"), F.lit(0)).alias("same_row"),
    )
    return totals.withColumn("same_day_share", F.expr("try_divide(same_day, test_rows)"))
