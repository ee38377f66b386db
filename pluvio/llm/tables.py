"""Reading corpus tables, storing intermediate ones, and naming documents.

A document is named by its id and a digest of its text. Ids alone may repeat
or be null, and row numbers given by a scan change when the cluster's size does;
rows that agree in both id and text are decided alike by every operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.plans.shared import BROADCAST_BYTE_LIMIT, measure, stored

#: Rows and, with BROADCAST_BYTE_LIMIT, bytes up to which a measured table is broadcast.
MOST_ROWS = 1_000_000

#: Stands for a null id in comparisons: such documents come after all others.
NO_ID = (1 << 63) - 1


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def text_digest(column: str = "text") -> Column:
    """SHA-256 of a text in UTF-8, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(text_or_empty(column), 256))


def text_key(column: str = "text") -> Column:
    """A 64-bit hash that tells apart the texts of rows with the same id."""
    return F.xxhash64(text_or_empty(column))


def join_measured(docs: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Documents joined with a stored table of at most one narrow row for each of them.

    The table is broadcast if it is measured to be small; beyond that the documents
    are shuffled with their texts. ``small`` is a stored table, which is cheap to measure.
    """
    rows, size = measure(small)
    if rows <= MOST_ROWS and size <= BROADCAST_BYTE_LIMIT:
        small = F.broadcast(small)
    return docs.join(small, on, how)


def id_or_last(column: str = "doc_id") -> Column:
    return F.coalesce(F.col(column), F.lit(NO_ID))


def id_or_null(column: str) -> Column:
    return F.when(F.col(column) != NO_ID, F.col(column))


def rows_that_stay(docs: DataFrame, decided: DataFrame, key: Column, name: str) -> DataFrame:
    """The documents that stay by ``decided(doc, key, kept)``, which has a row for each of them.

    ``key`` tells apart the texts of rows with the same id. Rows that share id and
    text are one if any of them is dropped, and all stay otherwise.
    """
    decided = decided.groupBy("doc", "key").agg(
        F.max("kept").alias("stays"), F.bool_and("kept").alias("all_stay")
    )
    decided = stored(decided.where("not all_stay").select("doc", "key", "stays"), name)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = join_measured(docs.select(row, id_or_last().alias("doc"), key.alias("key")), decided, ["doc", "key"], "left")
    merged = rows.where("stays").groupBy("doc", "key").agg(F.first("row").alias("row"))
    return rows.where("stays is null").select("row").union(merged.select("row")).select("row.*")


__all__ = [
    "id_or_last",
    "id_or_null",
    "join_measured",
    "read_table",
    "rows_that_stay",
    "stored",
    "text_digest",
    "text_key",
    "text_or_empty",
]
