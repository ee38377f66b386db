"""Jobs over CSV hand-off files and their lines.

``*_lines`` tables hold the lines of CSV files (``file_name``, ``line_no``,
``line``). The report jobs work on those lines directly; the reader jobs
read real CSV files from a folder, as written by the cleaning step or
delivered by stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.jobs.observation_jobs import read_table
from pluvio.operators.audits import null_counts, null_counts_by
from pluvio.operators.cleaning import clean_weather, write_clean_csv
from pluvio.sources import clean_csv, raw_csv
from pluvio.sources.clean_csv import CLEAN_COLUMNS
from pluvio.sources.csv_records import read_csv_records
from pluvio.sources.text_lines import read_text_lines


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-file lines that differ from their file's header."""
    return clean_csv.drop_header_rows(read_table(spark, tables_dir, "clean_lines"))


def clean_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-file data lines of the wrong width, with their file's data-line count."""
    return clean_csv.clean_line_rejects(read_table(spark, tables_dir, "clean_lines"))


def rejected_clean_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean hand-off files rejected whole: reason, bad lines, the first one, data lines."""
    return clean_csv.rejected_clean_files(read_table(spark, tables_dir, "clean_lines"))


def rejected_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw observation files rejected whole: missing columns or lines longer than the header."""
    return raw_csv.rejected_raw_files(read_table(spark, tables_dir, "raw_lines"))


def raw_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-file lines that are not well-formed data rows, with the reason."""
    return raw_csv.raw_line_rejects(read_table(spark, tables_dir, "raw_lines"))


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing (null or NaN) values per column of the typed hand-off table."""
    rows = clean_csv.parse_clean_lines(read_table(spark, tables_dir, "clean_lines"))
    return null_counts(rows, CLEAN_COLUMNS, floating=CLEAN_COLUMNS[1:])


def null_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted hand-off file: data rows and missing values per column."""
    rows = clean_csv.parse_clean_lines(read_table(spark, tables_dir, "clean_lines"))
    return null_counts_by(rows, ["file_name"], CLEAN_COLUMNS, floating=CLEAN_COLUMNS[1:])


def read_clean_csv_files(spark: SparkSession, path: str):
    """Read clean hand-off CSV files: ``(typed rows, rejected files)``."""
    lines = read_text_lines(spark, path)
    return clean_csv.parse_clean_lines(lines), clean_csv.rejected_clean_files(lines)


def read_raw_csv_files(spark: SparkSession, path: str, multiline: bool = False):
    """Read raw observation CSV files bound by header: ``(typed rows, rejected files)``.

    With ``multiline``, quoted fields may hold line breaks. Files that end inside
    quotes are then rejected too.
    """
    if not multiline:
        lines = read_text_lines(spark, path)
        return raw_csv.read_raw_csv_lines(lines), raw_csv.rejected_raw_files(lines)
    records, unclosed = read_csv_records(spark, path)
    unclosed = unclosed.selectExpr(
        "file_name", "'unclosed_quote' AS reason", "array() AS missing_columns", "0L AS too_many_lines"
    )
    return raw_csv.read_raw_csv_lines(records), raw_csv.rejected_raw_files(records).union(unclosed)


def clean_files_with_notes(spark: SparkSession, path: str, note: str = "StationNote") -> DataFrame:
    """Raw observation CSV files cleaned, with the note of each row that stays.

    Notes are quoted fields that may run over several lines. They don't take part in
    the missing-value filter. ``row_id`` counts the rows of all files in the order of
    their names.
    """
    records, _ = read_csv_records(spark, path)
    bound = raw_csv.in_folder_order(raw_csv.bound_raw_rows(raw_csv.counted_lines(records)))
    text = raw_csv.raw_text_columns(bound, raw_csv.field(note).alias("station_note"))
    typed = text.select("row_id", "station_note", *[raw_csv.typed_column(c) for c in raw_csv.RAW_COLUMNS])
    return clean_weather(typed, keys=("row_id", "station_note"))


def raw_csv_to_clean_csv(spark: SparkSession, path: str, output: str):
    """The first script on CSV files: raw files by header to the clean CSV hand-off.

    Extra columns a file carries take part in the missing-value filter. The
    clean table is written to ``output`` (one folder per source file, row id
    first), replacing earlier output, and returned with the rejected files.
    """
    lines = read_text_lines(spark, path)
    bound = raw_csv.bound_raw_rows(lines)
    text = raw_csv.raw_text_columns(bound, raw_csv.extra_fields_missing(bound).alias("_extra_missing"))
    typed = text.select(
        "file_name", "row_id", "_extra_missing", *[raw_csv.typed_column(c) for c in raw_csv.RAW_COLUMNS]
    )
    clean = clean_weather(typed, extra_missing=F.col("_extra_missing"), keys=("file_name", "row_id"))
    write_clean_csv(clean, output, partition_by=["file_name"])
    return clean, raw_csv.rejected_raw_files(lines)


# DuckDB statement of drop_header_rows over the clean_lines table.
LINES_WITHOUT_HEADERS_SQL = r"""
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM clean_lines
), headers AS (
  SELECT file_name, line AS header FROM lines WHERE line_no = 0
)
SELECT l.file_name, l.line_no, l.line
FROM lines l LEFT JOIN headers h USING (file_name)
WHERE l.line IS DISTINCT FROM h.header
"""

# The quote-aware field split and the typing rules of the line readers, in DuckDB.
_FIELD_PATTERN_SQL = """',("(?:[^"]|"")*(?:"[^,]*|\\z)|[^,]*)'"""
_WHITE_SPACE_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _raw_fields_sql(line: str) -> str:
    return f"regexp_extract_all(',' || {line}, {_FIELD_PATTERN_SQL}, 1)"


def _fields_sql(line: str) -> str:
    quoted = """regexp_extract(x, '^"((?:[^"]|"")*)', 1)"""
    return (
        f"list_transform({_raw_fields_sql(line)}, lambda x: CASE WHEN starts_with(x, '\"') "
        f"THEN replace({quoted}, '\"\"', '\"') || substr(x, length({quoted}) + 3) ELSE x END)"
    )


def _decimal_sql(text: str) -> str:
    t = f"trim({text}, {_WHITE_SPACE_SQL})"
    return f"CASE WHEN translate({t}, '0123456789.+-eE', '') = '' THEN TRY_CAST({t} AS DOUBLE) END"


def _decimal_or_nan_sql(text: str) -> str:
    t = f"trim({text}, {_WHITE_SPACE_SQL})"
    return f"CASE WHEN lower({t}) = 'nan' THEN CAST('NaN' AS DOUBLE) ELSE {_decimal_sql(text)} END"


_CLEAN_DATA_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM clean_lines
), headers AS (
  SELECT file_name, line AS header FROM lines WHERE line_no = 0
), data AS (
  SELECT l.file_name, l.line_no, l.line, {_fields_sql("l.line")} AS f
  FROM lines l LEFT JOIN headers h USING (file_name)
  WHERE l.line_no <> 0 AND l.line IS DISTINCT FROM h.header
), stats AS (
  SELECT file_name, CAST(count(*) AS BIGINT) AS file_rows,
         count(*) FILTER (WHERE len(f) <> 8) AS bad,
         min(line_no) FILTER (WHERE len(f) <> 8) AS first_bad FROM data GROUP BY file_name
), typed AS (
  SELECT d.file_name, d.line_no,
         CASE WHEN {_decimal_sql("f[1]")} = floor({_decimal_sql("f[1]")}) AND abs({_decimal_sql("f[1]")}) < 9e18
              THEN CAST({_decimal_sql("f[1]")} AS BIGINT) END AS row_id,
         {_decimal_or_nan_sql("f[2]")} AS wind_gust, {_decimal_or_nan_sql("f[3]")} AS cloud,
         {_decimal_or_nan_sql("f[4]")} AS pressure, {_decimal_or_nan_sql("f[5]")} AS humidity,
         {_decimal_or_nan_sql("f[6]")} AS temp, {_decimal_or_nan_sql("f[7]")} AS rain_today,
         {_decimal_or_nan_sql("f[8]")} AS rain_tomorrow
  FROM data d JOIN stats s USING (file_name) WHERE s.bad = 0
)
"""

WRONG_WIDTH_LINES_SQL = _CLEAN_DATA_SQL + """
SELECT d.file_name, d.line_no, CAST(len(d.f) AS INTEGER) AS fields, s.file_rows
FROM data d JOIN stats s USING (file_name) WHERE len(d.f) <> 8
"""

TYPED_CLEAN_ROWS_SQL = _CLEAN_DATA_SQL + "SELECT * FROM typed"

_MISSING = {
    "row_id": "row_id IS NULL",
    **{c: f"({c} IS NULL OR isnan({c}))" for c in CLEAN_COLUMNS[1:]},
}

CLEAN_NULL_COUNTS_SQL = _CLEAN_DATA_SQL + "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS {c}" for c, cond in _MISSING.items()
) + " FROM typed"

CLEAN_NULL_COUNTS_BY_FILE_SQL = _CLEAN_DATA_SQL + "SELECT file_name, CAST(count(*) AS BIGINT) AS rows, " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS {c}" for c, cond in _MISSING.items()
) + " FROM typed GROUP BY file_name"

RAW_LINE_REASONS_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM raw_lines
), headers AS (
  SELECT file_name, line AS header, len({_raw_fields_sql("line")}) AS expected
  FROM lines WHERE line_no = 0
), body AS (
  SELECT l.file_name, l.line_no, l.line, h.header, h.expected,
         len({_raw_fields_sql("l.line")}) AS n
  FROM lines l JOIN headers h USING (file_name) WHERE l.line_no <> 0
)
SELECT file_name, line_no,
       CASE WHEN line = '' THEN 'blank' WHEN line = header THEN 'repeated_header'
            WHEN n < expected THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason,
       CAST(CASE WHEN line = '' THEN 0 ELSE n END AS INTEGER) AS fields, CAST(expected AS INTEGER) AS expected
FROM body WHERE line = '' OR line = header OR n <> expected
"""

REJECTED_CLEAN_FILES_SQL = _CLEAN_DATA_SQL + """
SELECT file_name, 'wrong_width' AS reason, CAST(bad AS BIGINT) AS bad_lines,
       CAST(first_bad AS BIGINT) AS first_bad_line, file_rows
FROM stats WHERE bad > 0
"""

REJECTED_RAW_FILES_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM raw_lines
), headers AS (
  SELECT file_name, line AS header, {_fields_sql("line")} AS names,
         len({_raw_fields_sql("line")}) AS expected
  FROM lines WHERE line_no = 0
), body AS (
  SELECT l.file_name, l.line, h.header, h.expected, len({_raw_fields_sql("l.line")}) AS n
  FROM lines l JOIN headers h USING (file_name) WHERE l.line_no <> 0
), over_long AS (
  SELECT file_name, count(*) FILTER (WHERE line <> '' AND line <> header AND n > expected) AS too_many
  FROM body GROUP BY file_name
), outcome AS (
  SELECT h.file_name,
         list_filter([{", ".join(repr(c) for c in raw_csv.RAW_COLUMNS)}], lambda c: NOT list_contains(h.names, c))
           AS missing_columns,
         CAST(coalesce(o.too_many, 0) AS BIGINT) AS too_many_lines
  FROM headers h LEFT JOIN over_long o USING (file_name)
)
SELECT file_name,
       CASE WHEN len(missing_columns) > 0 THEN 'missing_columns' ELSE 'too_many_fields' END AS reason,
       missing_columns, too_many_lines
FROM outcome WHERE len(missing_columns) > 0 OR too_many_lines > 0
"""
