"""Raw observation CSV files, bound by header name.

Each file's line 0 is its header; columns bind by name, in any order, and
extra columns (such as a free-text station note) are carried separately. A
file lacking one of the 23 observation columns, or holding a line with more
fields than its header, is rejected whole. Blank lines and repeats of the
header are skipped; a data line with fewer fields gets nulls for the rest.
``row_id`` is a data row's 0-based position among its file's data rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions import computed_once, csv_field_count, csv_fields, is_na_text, strip_cr
from pluvio.plans.shared import fresh_shared_path, join_small
from pluvio.sources.observations import RAW_COLUMNS, typed_column

__all__ = [
    "RAW_COLUMNS",
    "bound_raw_rows",
    "classify_raw_lines",
    "counted_lines",
    "dense_positions",
    "extra_fields_missing",
    "field",
    "in_folder_order",
    "raw_line_rejects",
    "raw_text_columns",
    "read_raw_csv_lines",
    "rejected_raw_files",
    "typed_column",
]

# Functions that run on executors are shipped with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lines per numbering bucket, a multiple of 64: positions are counted within buckets
# of this many lines and offset by the skipped lines of earlier buckets.
POSITION_BUCKET = 1 << 20

# Reasons a raw line is not a data row, in the order they are checked.
REASONS = ("blank", "repeated_header", "too_few_fields", "too_many_fields")


def _headers(stripped: DataFrame) -> DataFrame:
    return stripped.filter(F.col("line_no") == 0).select(
        "file_name",
        F.col("line").alias("_header"),
        csv_fields("line").alias("_names"),
    ).withColumn("expected", F.size("_names"))


def classify_raw_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header with its field count and reason (null for data rows).

    The count is taken from ``lines`` if they have it (:func:`counted_lines`).
    """
    counted = F.col("fields") if "fields" in lines.columns else csv_field_count(strip_cr("line"))
    stripped = lines.select("file_name", "line_no", strip_cr("line").alias("line"), counted.alias("_count"))
    body = stripped.filter(F.col("line_no") != 0)
    joined = join_small(body, _headers(stripped), "file_name")
    count = F.col("_count")
    reason = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(F.col("line") == F.col("_header"), F.lit("repeated_header"))
        .when(count < F.col("expected"), F.lit("too_few_fields"))
        .when(count > F.col("expected"), F.lit("too_many_fields"))
    )
    return joined.select(
        "file_name",
        "line_no",
        "line",
        "_names",
        "expected",
        F.when(F.col("line") == "", F.lit(0)).otherwise(count).cast("int").alias("fields"),
        reason.alias("reason"),
    )


def counted_lines(lines: DataFrame) -> DataFrame:
    """The lines with their number of ``fields``, written to the shared folder and read back.

    Binding rows to headers goes through the lines several times; this way they are put
    together and counted once.
    """
    path = fresh_shared_path(lines.sparkSession, "counted_lines")
    lines.withColumn("fields", csv_field_count(strip_cr("line"))).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def raw_line_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine report: every non-header line that is not a well-formed data row."""
    return classify_raw_lines(lines).filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "fields", F.col("expected").cast("int").alias("expected")
    )


def rejected_raw_files(lines: DataFrame) -> DataFrame:
    """Files rejected whole, with the reason: missing columns or over-long lines."""
    stripped = lines.select("file_name", "line_no", strip_cr("line").alias("line"))
    headers = _headers(stripped).select(
        "file_name",
        F.filter(
            F.array(*[F.lit(c) for c in RAW_COLUMNS]),
            lambda c: ~F.array_contains(F.col("_names"), c),
        ).alias("missing_columns"),
    )
    over_long = (
        classify_raw_lines(lines)
        .groupBy("file_name")
        .agg(F.count_if(F.col("reason") == "too_many_fields").alias("too_many_lines"))
    )
    outcome = headers.join(over_long, "file_name", "left").select(
        "file_name",
        F.when(F.size("missing_columns") > 0, F.lit("missing_columns"))
        .when(F.coalesce(F.col("too_many_lines"), F.lit(0)) > 0, F.lit("too_many_fields"))
        .alias("reason"),
        "missing_columns",
        F.coalesce(F.col("too_many_lines"), F.lit(0)).alias("too_many_lines"),
    )
    return outcome.filter(F.col("reason").isNotNull())


def _skip_bits(size: int):
    """A function that turns the skipped lines of buckets into bits, with a running count for each 64 lines."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, before = [], []
            for places in batch.column("_places").to_pylist():
                skipped = np.zeros(size, np.uint8)
                skipped[places] = 1
                bits.append(np.packbits(skipped, bitorder="little").view(np.int64))
                before.append(np.concatenate([[0], np.cumsum(skipped.reshape(-1, 64).sum(axis=1, dtype=np.int64))[:-1]]))
            lists = [pa.array(v, pa.list_(pa.int64())) for v in (bits, before)]
            columns = [batch.column(c) for c in ("file_name", "_bucket", "_skipped_before")]
            yield pa.RecordBatch.from_arrays([*columns, *lists], ["file_name", "_bucket", "_skipped_before", "_bits", "_before"])

    return pack


def dense_positions(df: DataFrame, keep: str, lines_before: int = 1) -> DataFrame:
    """Add ``row_id``: the row's 0-based position among its file's kept lines.

    ``df`` holds a file's lines from ``line_no = lines_before`` on (the header
    before them is not part of it). ``row_id = line_no - lines_before -
    (skipped lines before it)``. Skipped lines are counted
    per bucket of :data:`POSITION_BUCKET` lines and summed over earlier
    buckets. Inside its bucket a row finds them with one lookup: the running
    count for its 64 lines, and the bits set before its own. No file is ever
    gathered into one task.
    """
    marked = df.withColumn("_bucket", F.floor(F.col("line_no") / POSITION_BUCKET))
    place = (F.col("line_no") % POSITION_BUCKET).cast("int")
    buckets = marked.groupBy("file_name", "_bucket").agg(
        F.count_if(~F.col(keep)).alias("_skipped"), F.collect_list(F.when(~F.col(keep), place)).alias("_places")
    )
    earlier = Window.partitionBy("file_name").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = F.coalesce(F.sum("_skipped").over(earlier), F.lit(0)).alias("_skipped_before")
    buckets = buckets.select("file_name", "_bucket", before, "_places").mapInArrow(
        _skip_bits(POSITION_BUCKET),
        "file_name string, _bucket bigint, _skipped_before bigint, _bits array<bigint>, _before array<bigint>",
    )
    positioned = join_small(marked.filter(F.col(keep)), buckets, ["file_name", "_bucket"])
    word = F.floor(place / 64).cast("int")
    lower_bits = F.expr("~shiftleft(-1L, cast(line_no % 64 as int))")
    inside = F.col("_before")[word] + F.bit_count(F.col("_bits")[word].bitwiseAND(lower_bits))
    return positioned.withColumn(
        "row_id", F.col("line_no") - F.lit(lines_before) - F.col("_skipped_before") - inside
    ).drop("_bucket", "_bits", "_before", "_skipped_before")


def in_folder_order(rows: DataFrame) -> DataFrame:
    """``row_id`` counted on through all files of a folder, in the order of their names."""
    sizes = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows"))
    # One row for each file, so a running total over all of them is cheap.
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("file_name", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"))
    placed = join_small(rows, sizes, "file_name")
    return placed.withColumn("row_id", F.col("row_id") + F.col("_rows_before")).drop("_rows_before")


def bound_raw_rows(lines: DataFrame) -> DataFrame:
    """Data rows of accepted files with their field array and header names.

    Columns: ``file_name``, ``row_id``, ``line_no``, ``_fields``, ``_names``.
    """
    skipped = F.coalesce(F.col("reason"), F.lit("")).isin("blank", "repeated_header")
    classified = classify_raw_lines(lines).withColumn("_keep", ~skipped)
    rejected = rejected_raw_files(lines).select("file_name")
    accepted = join_small(classified, rejected, "file_name", "left_anti")
    positioned = dense_positions(accepted, "_keep")
    return positioned.select(
        "file_name", "row_id", "line_no", csv_fields("line").alias("_fields"), "_names"
    )


def field(name):
    """Text of a row's field under a header name; null where the file or the row lacks it."""
    position = F.array_position(F.col("_names"), F.lit(name)).cast("int")  # name may be a column, too
    return F.when(position > 0, F.try_element_at(F.col("_fields"), position))


def raw_text_columns(bound: DataFrame, *extra) -> DataFrame:
    """The 23 observation columns as text, bound by header name (plus ``extra`` columns)."""
    bound = bound.withColumn("_fields", computed_once(F.col("_fields")))
    texts = F.transform(F.array(*map(F.lit, RAW_COLUMNS)), field)
    bound = bound.select("file_name", "row_id", *extra, computed_once(texts).alias("_texts"))
    return bound.select(*bound.columns[:-1], *[F.col("_texts")[i].alias(c) for i, c in enumerate(RAW_COLUMNS)])


def read_raw_csv_lines(lines: DataFrame) -> DataFrame:
    """Typed observation rows of accepted files, keyed by ``file_name``, ``row_id``."""
    text = raw_text_columns(bound_raw_rows(lines))
    return text.select("file_name", "row_id", *[typed_column(c) for c in RAW_COLUMNS])


def extra_fields_missing(bound: DataFrame):
    """True when any column beyond the 23 observation columns is missing in the row."""
    known = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    extra_positions = F.filter(
        F.sequence(F.lit(1), F.size("_names")),
        lambda i: ~F.array_contains(known, F.element_at(F.col("_names"), i)),
    )
    return F.exists(extra_positions, lambda i: is_na_text(F.try_element_at(F.col("_fields"), i)))
