"""Data-quality reports over observations and the modelling table.

Every report is a single aggregation pass. Reports per station first reduce
rows by the raw location text (partial aggregation in every task), then
normalize the few distinct texts to station keys and reduce again, so the
Unicode normalization never runs per row and a hot station never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import is_missing_value, label_code, station_name
from pluvio.plans.shared import fresh_shared_path
from pluvio.sources.observations import ARRIVAL_COLUMN, RAW_COLUMNS


def _unpivot(one_row: DataFrame, columns, name_col: str, value_cols: dict) -> DataFrame:
    """Wide aggregate row(s) to one row per column.

    ``value_cols`` maps an output name to a template such as ``"{c}__missing"``.
    """
    keys = [c for c in one_row.columns if "__" not in c]
    rows = [
        F.struct(F.lit(c).alias(name_col), *[F.col(t.format(c=c)).alias(k) for k, t in value_cols.items()])
        for c in columns
    ]
    return one_row.select(*keys, F.inline(F.array(*rows)))


def null_counts(df: DataFrame, columns, floating=()) -> DataFrame:
    """One row: per column the number of rows whose value is null (or NaN when floating)."""
    return df.agg(
        *[
            F.count_if(is_missing_value(c, floating=c in floating)).cast("bigint").alias(c)
            for c in columns
        ]
    )


def stored_with_null_counts(df: DataFrame, columns, name: str, floating=()) -> tuple[DataFrame, DataFrame]:
    """The table written to the shared folder and read back, and its :func:`null_counts`.

    The source is read and parsed once; the counts come from the written columns.
    (Spark could count during the write by ``observe``, but a session that has
    done so can no longer score rows with its tree models.)
    """
    path = fresh_shared_path(df.sparkSession, name)
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored, null_counts(stored, columns, floating).checkpoint()


def null_counts_by(df: DataFrame, keys, columns, floating=()) -> DataFrame:
    """Per group: ``rows`` and the null (or NaN) count of every column."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            F.count_if(is_missing_value(c, floating=c in floating)).cast("bigint").alias(c)
            for c in columns
        ],
    )


def missing_by_column(typed: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """One row per column: missing (null after typing), rows and missing share."""
    wide = typed.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__missing") for c in columns],
    )
    long = _unpivot(wide, columns, "column_name", {"missing": "{c}__missing"})
    return long.select(
        "column_name",
        "missing",
        "rows",
        F.when(F.col("rows") > 0, F.col("missing") / F.col("rows")).alias("missing_share"),
    )


def _station_from_aggregates(reduced: DataFrame, location: str = "Location") -> DataFrame:
    """Attach the station key to rows already reduced by raw location text."""
    return reduced.withColumn("station", station_name(F.col(location))).drop(location)


def missing_by_station(typed: DataFrame) -> DataFrame:
    """Per station and raw column (Location excluded): rows and missing readings."""
    columns = [c for c in RAW_COLUMNS if c != "Location"]
    by_text = typed.groupBy("Location").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__missing") for c in columns],
    )
    by_station = _station_from_aggregates(by_text).groupBy("station").agg(
        F.sum("rows").alias("rows"),
        *[F.sum(f"{c}__missing").alias(f"{c}__missing") for c in columns],
    )
    long = _unpivot(by_station, columns, "column_name", {"missing": "{c}__missing"})
    return long.select("station", "column_name", "rows", "missing")


def clean_yield_by_station(typed: DataFrame, kept, rain_today, rain_tomorrow) -> DataFrame:
    """Per station: raw rows, rows kept by cleaning, and rain shares among kept rows.

    ``kept`` is the boolean cleaning outcome of a typed row; ``rain_today`` and
    ``rain_tomorrow`` are its encoded labels.
    """
    usable_today = kept & rain_today.isin(0.0, 1.0)
    usable_tomorrow = kept & rain_tomorrow.isin(0.0, 1.0)
    by_text = typed.groupBy("Location").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(kept).alias("clean_rows"),
        F.count_if(usable_today).alias("today_n"),
        F.count_if(usable_today & (rain_today == 1.0)).alias("today_rain"),
        F.count_if(usable_tomorrow).alias("tomorrow_n"),
        F.count_if(usable_tomorrow & (rain_tomorrow == 1.0)).alias("tomorrow_rain"),
    )
    sums = ["raw_rows", "clean_rows", "today_n", "today_rain", "tomorrow_n", "tomorrow_rain"]
    by_station = _station_from_aggregates(by_text).groupBy("station").agg(
        *[F.sum(c).alias(c) for c in sums]
    )
    return by_station.select(
        "station",
        "raw_rows",
        "clean_rows",
        (F.col("clean_rows") / F.col("raw_rows")).alias("kept_share"),
        F.when(F.col("today_n") > 0, F.col("today_rain") / F.col("today_n")).alias("rain_today_share"),
        F.when(F.col("tomorrow_n") > 0, F.col("tomorrow_rain") / F.col("tomorrow_n")).alias(
            "rain_tomorrow_share"
        ),
    )


def label_text_audit(observations: DataFrame, labels=("RainToday", "RainTomorrow")) -> DataFrame:
    """Per label column and exact raw text: row count, the code it encodes to, validity."""
    stacked = observations.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("label_column"), F.col(c).alias("raw_text")) for c in labels])
        )
    )
    counted = stacked.groupBy("label_column", "raw_text").agg(F.count(F.lit(1)).alias("n"))
    code = label_code("raw_text")
    return counted.select(
        "label_column",
        "raw_text",
        "n",
        code.alias("code"),
        F.coalesce(code.isin(0.0, 1.0), F.lit(False)).alias("valid"),
    )


def feature_summary(clean: DataFrame, columns) -> DataFrame:
    """Per column: count of non-null values, min, max, mean and sample standard deviation."""
    wide = clean.agg(
        *[
            agg
            for c in columns
            for agg in (
                F.count(c).alias(f"{c}__n"),
                F.min(c).alias(f"{c}__min"),
                F.max(c).alias(f"{c}__max"),
                F.avg(c).alias(f"{c}__mean"),
                F.stddev_samp(c).alias(f"{c}__sd"),
            )
        ]
    )
    long = _unpivot(
        wide,
        columns,
        "feature",
        {"n": "{c}__n", "min": "{c}__min", "max": "{c}__max", "mean": "{c}__mean", "stddev": "{c}__sd"},
    )
    return long.select(
        "feature",
        "n",
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
        "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"),
    )


def label_balance(clean: DataFrame, targets) -> DataFrame:
    """Per target: all rows, dry (0.0), rain (1.0), other, and the rain share."""
    wide = clean.agg(
        F.count(F.lit(1)).alias("rows"),
        *[
            agg
            for t in targets
            for agg in (
                F.count_if(F.col(t) == 0.0).alias(f"{t}__dry"),
                F.count_if(F.col(t) == 1.0).alias(f"{t}__rain"),
            )
        ],
    )
    long = _unpivot(wide, targets, "target", {"dry": "{c}__dry", "rain": "{c}__rain"})
    return long.select(
        "target",
        "rows",
        "dry",
        "rain",
        (F.col("rows") - F.col("dry") - F.col("rain")).alias("other"),
        F.when(F.col("dry") + F.col("rain") > 0, F.col("rain") / (F.col("dry") + F.col("rain"))).alias(
            "rain_share"
        ),
    )


def approx_quantiles(df: DataFrame, columns, probabilities, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of several columns in one pass: one row per column and p."""
    wide = df.agg(
        *[F.percentile_approx(c, list(probabilities), accuracy).alias(f"{c}__q") for c in columns]
    )
    rows = [
        F.struct(F.lit(c).alias("feature"), F.lit(float(p)).alias("p"), F.col(f"{c}__q")[i].alias("value"))
        for c in columns
        for i, p in enumerate(probabilities)
    ]
    return wide.select(F.inline(F.array(*rows)))


def valid_day(date_text="Date"):
    """The day of a ``YYYY-MM-DD`` text that is a real calendar date, else null."""
    text = F.col(date_text) if isinstance(date_text, str) else date_text
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def station_day_coverage(observations: DataFrame) -> DataFrame:
    """Per station: distinct dated days, first and last day, span and covered share.

    Pairs of raw location text and day are made distinct first (combined in
    every task), so the station key is looked up once per distinct text and
    a busy station never gathers its rows in one task.
    """
    from pluvio.operators.cleaning import with_station

    pairs = (
        observations.select("Location", valid_day("Date").alias("day"))
        .filter(F.col("day").isNotNull() & F.col("Location").isNotNull())
        .distinct()
    )
    keyed = with_station(pairs).filter(F.col("station").isNotNull())
    days = keyed.select("station", "day").distinct()
    per_station = days.groupBy("station").agg(
        F.count(F.lit(1)).alias("dated_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    span = F.datediff("last_day", "first_day") + 1
    return per_station.select(
        "station",
        "dated_days",
        F.col("first_day").cast("string").alias("first_day"),
        F.col("last_day").cast("string").alias("last_day"),
        span.cast("bigint").alias("span_days"),
        (F.col("dated_days") / span).alias("coverage"),
    )


def late_arrivals(observations: DataFrame, limit_days: float = 8.0) -> DataFrame:
    """Per station: rows, rows with a valid ``YYYY-MM-DD`` date, late rows and the longest delay.

    A row is late when it arrived more than ``limit_days`` after 00:00 UTC of
    the day it describes.
    """
    day = valid_day("Date")
    delay = (F.unix_micros(F.col(ARRIVAL_COLUMN)) / 1e6 - F.unix_date(day).cast("double") * 86400.0) / 86400.0
    by_text = observations.groupBy("Location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(day).alias("dated"),
        F.count_if(delay > limit_days).alias("late"),
        F.max(delay).alias("max_delay_days"),
    )
    by_station = _station_from_aggregates(by_text).filter(F.col("station").isNotNull())
    return by_station.groupBy("station").agg(
        F.sum("rows").alias("rows"),
        F.sum("dated").alias("dated"),
        F.sum("late").alias("late"),
        F.max("max_delay_days").alias("max_delay_days"),
    )


def approx_station_days(observations: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate count of distinct (station, Date) pairs, and the rows that took part.

    Each raw location text keeps an HLL sketch of its dates; sketches of the
    texts of one station are merged, estimated and summed over stations.
    Sketches are a few kilobytes whatever the row count.
    """
    by_text = observations.groupBy("Location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("Date", lg_k).alias("_dates"),
    )
    per_station = (
        _station_from_aggregates(by_text)
        .filter(F.col("station").isNotNull())
        .groupBy("station")
        .agg(F.sum("rows").alias("rows"), F.hll_union_agg("_dates").alias("_dates"))
    )
    return per_station.agg(
        F.coalesce(F.sum(F.hll_sketch_estimate("_dates")), F.lit(0)).cast("bigint").alias("station_days"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


__all__ = [
    "approx_quantiles",
    "approx_station_days",
    "clean_yield_by_station",
    "feature_summary",
    "label_balance",
    "label_text_audit",
    "late_arrivals",
    "station_day_coverage",
    "valid_day",
    "missing_by_column",
    "missing_by_station",
    "null_counts",
    "null_counts_by",
]
