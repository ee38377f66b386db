"""Exact de-duplication by naming blocks of text.

Every text is cut into blocks of fixed size. Sorting the blocks of all texts brings
equal ones together, and each distinct block gets an integer name. Then neighbouring
names are joined to pairs, and each distinct pair gets a new name, until every text
has a single one. Two texts of as many blocks have the same final name exactly when
they are equal; no digest is involved that could collide.

Text is shuffled once, for the first names. Equal blocks of one batch of rows are
sent as one row with the list of their places, so a block that a third of all texts
share costs its sorting task one row for each batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.llm.tables import id_or_last, read_table, rows_that_stay, stored, text_digest, text_or_empty

#: Bytes of a block. Most texts of web corpora are one or a few blocks.
BLOCK_BYTES = 4096

#: What is carried with each block: a row number, the document's id and digest, and its number of blocks.
_DOCUMENT = "struct<row: bigint, doc_id: bigint, digest: binary, blocks: int>"


def _name(rows: DataFrame, units: Callable[[pa.Array], Iterator[list[bytes]]]) -> DataFrame:
    """doc and names: for each row of ``rows(doc, value)``, the names of its units in order.

    ``units`` cuts each value into byte strings. Equal units get the same name.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = list(units(batch.column("value")))
            sizes = [len(c) for c in cut]
            docs = np.repeat(np.arange(len(cut)), sizes)
            at = np.concatenate([np.arange(n) for n in sizes]).astype(np.int32)
            found = pa.array([u for c in cut for u in c], pa.binary()).dictionary_encode()
            which = found.indices.to_numpy()
            order = np.argsort(which, kind="stable")
            ends = np.concatenate([[0], np.cumsum(np.bincount(which))]).astype(np.int32)
            places = pa.StructArray.from_arrays([batch.column("doc").take(pa.array(docs[order])), pa.array(at[order])], ["doc", "at"])
            yield pa.RecordBatch.from_pydict(
                {"unit": found.dictionary, "places": pa.ListArray.from_arrays(pa.array(ends), places)}
            )

    gathered = rows.mapInArrow(gather, f"unit binary, places array<struct<doc: {_DOCUMENT}, at: int>>")
    first = F.min("id").over(Window.partitionBy("unit"))
    named = gathered.withColumn("id", F.monotonically_increasing_id()).select(first.alias("name"), "places")
    named = named.select("name", F.explode("places").alias("place"))
    in_order = F.array_sort(F.collect_list(F.struct("place.at", "name")))
    return named.groupBy("place.doc").agg(in_order["name"].alias("names"))


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    for text in texts.to_pylist():
        yield [text[i : i + BLOCK_BYTES] for i in range(0, len(text) or 1, BLOCK_BYTES)]


def _name_pairs(names: pa.Array) -> Iterator[list[bytes]]:
    """Neighbouring names as 16 bytes; the last of an odd number stays alone."""
    flat = pc.list_flatten(names).to_numpy()
    ends = np.cumsum(pc.list_value_length(names).to_numpy())
    for start, end in zip(np.append(0, ends), ends):
        data = flat[start:end].tobytes()
        yield [data[i : i + 16] for i in range(0, len(data), 16)]


def identities(docs: DataFrame) -> DataFrame:
    """row, doc_id, digest, blocks and name of every document; equal (blocks, name) mean equal texts.

    A null text counts as empty, and an empty text is one empty block.
    """
    text = F.encode(text_or_empty(), "UTF-8")
    blocks = F.greatest(F.ceil(F.octet_length(text) / BLOCK_BYTES), F.lit(1)).cast("int")
    doc = F.struct(F.monotonically_increasing_id().alias("row"), "doc_id", text_digest().alias("digest"), blocks.alias("blocks"))
    named = stored(_name(docs.select(doc.alias("doc"), text.alias("value")), _blocks), "names")
    while named.agg(F.max(F.size("names"))).first()[0] not in (None, 1):
        longer = named.where(F.size("names") > 1).select("doc", F.col("names").alias("value"))
        named = stored(named.where(F.size("names") == 1).union(_name(longer, _name_pairs)), "names")
    return named.select("doc.*", F.col("names")[0].alias("name"))


def copies(docs: DataFrame) -> DataFrame:
    """doc_id, digest, keep_id, group_size and kept of every document.

    Of equal texts the row with the largest id stays; null ids come last, and of
    rows that also share their id one stays.
    """
    named = stored(identities(docs), "identities")
    last = F.max(F.struct("doc_id", "row"))
    groups = named.groupBy("blocks", "name").agg(last.alias("last"), F.count(F.lit(1)).alias("group_size"))
    joined = named.join(stored(groups, "text-groups"), ["blocks", "name"])
    kept = F.col("row") == F.col("last.row")
    return joined.select("doc_id", "digest", F.col("last.doc_id").alias("keep_id"), "group_size", kept.alias("kept"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of the documents table."""
    found = copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return found.select("doc_id", "keep_id", "group_size", "kept", digest)


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with the columns they came with."""
    found = copies(docs.select("doc_id", "text")).select(id_or_last().alias("doc"), F.col("digest").alias("key"), "kept")
    return rows_that_stay(docs, found, text_digest(), "copies")
