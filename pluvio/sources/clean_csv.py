"""The clean modelling hand-off as CSV lines.

The cleaning job writes, per file, a header line and eight comma-separated
fields per row: source row index, wind gust, cloud, pressure, humidity,
temperature, rain today and rain tomorrow. The modelling side ignores the
header's names, drops every line equal to the header wherever it appears,
binds the fields by position and casts them to numbers. A file with any data
line of the wrong width is rejected whole and listed with the reason.

All functions take a lines table (``file_name``, ``line_no``, ``line``), as
produced by :func:`pluvio.sources.text_lines.read_text_lines` or stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions import (
    csv_field_count,
    csv_fields,
    parse_decimal_or_nan,
    parse_whole_number,
    strip_cr,
)
from pluvio.plans.shared import join_small

# Positional names of the eight clean fields, in file order.
CLEAN_COLUMNS = (
    "row_id",
    "wind_gust",
    "cloud",
    "pressure",
    "humidity",
    "temp",
    "rain_today",
    "rain_tomorrow",
)
FEATURE_COLUMNS = ("wind_gust", "cloud", "pressure", "humidity", "temp")
LABEL_COLUMNS = ("rain_today", "rain_tomorrow")
CLEAN_WIDTH = len(CLEAN_COLUMNS)


def _stripped(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", strip_cr("line").alias("line"))


def _headers(stripped: DataFrame) -> DataFrame:
    return stripped.filter(F.col("line_no") == 0).select(
        "file_name", F.col("line").alias("_header")
    )


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Every line that differs from its file's first line, carriage return removed.

    The header (line 0) and all its repeats are dropped; a blank line stays
    unless the header is blank too.
    """
    stripped = _stripped(lines)
    joined = join_small(stripped, _headers(stripped), "file_name", "left")
    return joined.filter(~F.col("line").eqNullSafe(F.col("_header"))).select(
        "file_name", "line_no", "line"
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their field count: not line 0 and not equal to the header."""
    kept = drop_header_rows(lines).filter(F.col("line_no") != 0)
    return kept.withColumn("fields", csv_field_count("line"))


def _file_stats(data: DataFrame) -> DataFrame:
    return data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("file_rows"),
        F.count_if(F.col("fields") != CLEAN_WIDTH).alias("bad_lines"),
        F.min(F.when(F.col("fields") != CLEAN_WIDTH, F.col("line_no"))).alias("first_bad_line"),
    )


def clean_line_rejects(lines: DataFrame) -> DataFrame:
    """Data lines whose field count is not eight, with their file's data-line count."""
    data = data_lines(lines)
    bad = data.filter(F.col("fields") != CLEAN_WIDTH)
    stats = _file_stats(data).filter(F.col("bad_lines") > 0).select("file_name", "file_rows")
    return join_small(bad, stats, "file_name").select(
        "file_name", "line_no", F.col("fields").cast("int").alias("fields"), "file_rows"
    )


def rejected_clean_files(lines: DataFrame) -> DataFrame:
    """One row per rejected file: the reason, how many lines are bad, the first one."""
    stats = _file_stats(data_lines(lines))
    return stats.filter(F.col("bad_lines") > 0).select(
        "file_name",
        F.lit("wrong_width").alias("reason"),
        "bad_lines",
        "first_bad_line",
        "file_rows",
    )


def type_clean_fields(fields) -> list:
    """Typed clean columns from an array of eight field texts."""
    out = [parse_whole_number(F.element_at(fields, 1)).alias("row_id")]
    for i, name in enumerate(CLEAN_COLUMNS[1:], start=2):
        out.append(parse_decimal_or_nan(F.element_at(fields, i)).alias(name))
    return out


def parse_clean_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of accepted files, keyed by ``file_name`` and ``line_no``.

    ``NaN`` in any letter case gives NaN, a decimal number its value and any
    other text null; ``row_id`` is null unless the field is a whole number.
    """
    data = data_lines(lines)
    accepted = _file_stats(data).filter(F.col("bad_lines") == 0).select("file_name")
    rows = join_small(data, accepted, "file_name", "left_semi")
    return rows.select("file_name", "line_no", csv_fields("line").alias("_f")).select(
        "file_name", "line_no", *type_clean_fields(F.col("_f"))
    )
