"""Structured Streaming jobs over arriving observation and score files.

Every stream reads Parquet files as they land in a folder, keeps its
progress (and any running state) in a checkpoint under the shared folder,
and writes durable output:

* appends go to a file sink, which records committed batches so a restart
  neither loses nor repeats rows;
* running results (counts, merged tables) are written per micro-batch into
  ``epoch=<batch id>/attempt=<id>`` folders; a batch replayed after a failure
  writes another attempt, and readers take one committed attempt per batch
  and the newest batch of each key. Nothing is deleted.

``run_available`` processes everything present and stops, which is how a
scheduled job (or a test) drives these streams; the same queries also run
continuously with a processing-time trigger.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions import label_code, station_name
from pluvio.operators.audits import valid_day
from pluvio.operators.cleaning import REQUIRED_COLUMNS, is_missing_text, packed_version, unpacked_version
from pluvio.operators.metrics import confusion_counts, dry_f1
from pluvio.plans.shared import committed_folders
from pluvio.sources.observations import ARRIVAL_COLUMN, RAW_COLUMNS, RAW_SCHEMA_DDL, typed_column

SCORED_SCHEMA_DDL = (
    "run_id bigint, spec_id bigint, row_id bigint, label double, prediction double, p_rain double"
)


#: Files that one micro-batch takes, so that a first run over a large table is many batches.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, folder: str, schema: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (or in what matches ``glob`` there).

    A table may be a single file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}" if glob else folder)


def run_available(writer, checkpoint: str) -> None:
    """Start a stream writer, process all available input, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _epoch_writer(output: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # A replayed batch writes a new attempt folder; nothing is deleted.
        attempt = uuid.uuid4().hex[:12]
        batch.write.mode("errorifexists").parquet(f"{output}/epoch={epoch_id}/attempt={attempt}")

    return write


def committed_epochs(spark: SparkSession, output: str) -> dict:
    """``epoch -> folder`` of one committed attempt per micro-batch.

    Every committed attempt of a batch holds the same rows (a replay reads the
    same offsets from the same state), so the first one in name order is taken.
    """
    chosen = {}
    for folder in committed_folders(spark, f"{output.rstrip('/')}/epoch=*/attempt=*"):
        epoch = int(re.search(r"epoch=(\d+)", folder).group(1))
        chosen.setdefault(epoch, folder)
    return chosen


def latest_by_key(spark: SparkSession, output: str, keys, schema: str) -> DataFrame:
    """The newest batch's row for every key of an epoch-versioned output folder.

    The newest version of a key is found with a ``max`` over
    ``(epoch, row)`` per key, which Spark combines in every task.
    """
    epochs = committed_epochs(spark, output)
    if not epochs:
        return spark.createDataFrame([], schema)
    versions = spark.read.schema(schema).parquet(*epochs.values()).withColumn(
        "epoch", F.regexp_extract(F.col("_metadata.file_path"), r"epoch=(\d+)", 1).cast("bigint")
    )
    columns = [c for c in versions.columns if c != "epoch"]
    if not keys:
        newest = versions.agg(F.max("epoch").alias("epoch"))
        return versions.join(F.broadcast(newest), "epoch").select(*columns)
    values = [c for c in columns if c not in keys]
    packed = F.struct(F.col("epoch"), *[F.col(c) for c in values]).alias("_v")
    latest = versions.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)


# -- cleaning -----------------------------------------------------------------


def clean_stream(stream: DataFrame) -> DataFrame:
    """Observations cleaned by the modelling rules, keyed by raw Location, Date and arrival time."""
    typed = stream.select(
        F.col("Location").alias("_location"),
        F.col("Date").alias("_date"),
        *[typed_column(c) for c in RAW_COLUMNS],
        ARRIVAL_COLUMN,
    )
    complete = F.lit(True)
    for c in REQUIRED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return typed.filter(complete).select(
        F.col("_location").alias("Location"),
        F.col("_date").alias("Date"),
        ARRIVAL_COLUMN,
        F.col("WindGustSpeed").alias("wind_gust"),
        ((F.col("Cloud9am") + F.col("Cloud3pm")) / 2).alias("cloud"),
        ((F.col("Pressure9am") + F.col("Pressure3pm")) / 2).alias("pressure"),
        ((F.col("Humidity9am") + F.col("Humidity3pm")) / 2).alias("humidity"),
        ((F.col("Temp9am") + F.col("Temp3pm") + F.col("MinTemp") + F.col("MaxTemp")) / 4).alias("temp"),
        label_code("RainToday").alias("rain_today"),
        label_code("RainTomorrow").alias("rain_tomorrow"),
    )


def stream_clean_observations(spark: SparkSession, source: str, output: str, checkpoint: str,
                              glob: str | None = None) -> DataFrame:
    """Append cleaned observations to a Parquet table as files arrive; returns the table."""
    cleaned = clean_stream(read_stream(spark, source, RAW_SCHEMA_DDL, glob))
    run_available(cleaned.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.parquet(output)


# -- missing-value counts -------------------------------------------------------


def running_null_counts(stream: DataFrame) -> DataFrame:
    """One running row: total rows and missing readings per raw column."""
    typed = stream.select(*[typed_column(c) for c in RAW_COLUMNS])
    return typed.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS],
    )


def stream_null_audit(spark: SparkSession, source: str, output: str, checkpoint: str,
                      glob: str | None = None) -> DataFrame:
    """Running missing counts per raw column; returns the counts after the last batch."""
    counts = running_null_counts(read_stream(spark, source, RAW_SCHEMA_DDL, glob))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(_epoch_writer(output)), checkpoint)
    schema = "rows bigint, " + ", ".join(f"`{c}` bigint" for c in RAW_COLUMNS)
    latest = latest_by_key(spark, output, (), schema)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in RAW_COLUMNS])
    return latest.select("rows", F.inline(cells)).select(
        "column_name",
        "missing",
        "rows",
        F.when(F.col("rows") > 0, F.col("missing") / F.col("rows")).alias("missing_share"),
    )


# -- score table ------------------------------------------------------------------


def stream_holdout_scores(spark: SparkSession, source: str, specs: DataFrame, output: str,
                          checkpoint: str, glob: str | None = None) -> DataFrame:
    """Per-(run, spec) confusion counts kept in streaming state; returns the score table.

    Re-delivered copies of a scored row are dropped by streaming
    de-duplication on its name, even when they arrive in different batches.
    """
    scored = read_stream(spark, source, SCORED_SCHEMA_DDL, glob)
    unique = scored.dropDuplicates(["run_id", "spec_id", "row_id"])
    counts = confusion_counts(unique, ["run_id", "spec_id"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(_epoch_writer(output)), checkpoint)
    latest = latest_by_key(
        spark, output, ("run_id", "spec_id"), "run_id bigint, spec_id bigint, tn bigint, fp bigint, fn bigint, tp bigint"
    )
    meta = F.broadcast(specs.select("spec_id", "model", "target", "feature_set"))
    return latest.join(meta, "spec_id", "left").select(
        "run_id", "spec_id", "model", "target", "feature_set", "tn", "fp", "fn", "tp", dry_f1().alias("f1")
    )


# -- station-day upserts -----------------------------------------------------------


def station_day_versions(stream: DataFrame) -> DataFrame:
    """Usable rows keyed by (station, Date) with their comparable version (``packed_version``)."""
    usable = stream.filter(~is_missing_text("Location") & ~is_missing_text("Date"))
    return usable.select(
        station_name(F.col("Location")).alias("station"),
        "Date",
        packed_version(),
    ).filter("station is not null")


def stream_upsert_station_day(spark: SparkSession, source: str, output: str, checkpoint: str,
                              glob: str | None = None) -> DataFrame:
    """Merge arriving observations into a (station, Date) table; a later version wins.

    The merged table lives in the stream's durable state (one winning version
    per key, by the greatest ``max`` of the version struct); each batch writes
    the keys it changed. Returns the merged table.
    """
    versions = station_day_versions(read_stream(spark, source, RAW_SCHEMA_DDL, glob))
    merged = versions.groupBy("station", "Date").agg(F.max("_v").alias("_v"))
    run_available(merged.writeStream.outputMode("update").foreachBatch(_epoch_writer(output)), checkpoint)
    schema = "station string, Date string, _v struct<_at: timestamp, _texts: string>"
    return unpacked_version(latest_by_key(spark, output, ("station", "Date"), schema))


# -- windowed counts -----------------------------------------------------------------


def stream_windowed_station_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                                   glob: str | None = None, limit_days: float = 8.0,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running observation counts per station and ``Date``, without rows that arrive too late.

    A row is too late when it arrived more than ``limit_days`` after 00:00 UTC of its
    day. Only its own day and arrival time decide, so neither the order of files nor
    their number in a batch matters. The counts have no watermark: files with older days
    may follow at any time, and the state is one number for each station and day.
    ``max_files_per_trigger`` bounds how many arriving files one batch takes.
    """
    stream = read_stream(spark, source, RAW_SCHEMA_DDL, glob, max_files_per_trigger)
    day = valid_day("Date")
    # From 00:00 UTC of the day, in microseconds. A row dated after its arrival isn't late.
    delay = F.unix_micros(F.col(ARRIVAL_COLUMN)) - F.unix_date(day).cast("bigint") * 86_400_000_000
    late = F.coalesce(delay > int(limit_days * 86_400_000_000), F.lit(False))
    in_time = stream.filter(~is_missing_text("Location") & day.isNotNull() & ~late)
    dated = in_time.select(station_name(F.col("Location")).alias("station"), "Date").filter("station is not null")
    counts = dated.groupBy("station", "Date").agg(F.count(F.lit(1)).alias("rows"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(_epoch_writer(output)), checkpoint)
    return latest_by_key(spark, output, ("station", "Date"), "station string, Date string, rows bigint")
