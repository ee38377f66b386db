"""SentencePiece encoding and decoding by a table of distinct marked words.

SentencePiece writes each space as a marker and then joins characters to pieces.
If no piece of the model has a marker after another character, no piece crosses
from one word into the next marker, and each marked word (its spaces and what
follows up to the next space) can be encoded on its own. Texts repeat their words,
so distinct marked words are encoded and decoded once, and the results are put back
by position. Each task has a table of its own, which it goes on using from slice to
slice of its texts; one of the whole corpus would need a shuffle of every word of every text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from pluvio.llm.tables import read_table
from pluvio.llm.words import release_memory, slices, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

#: Bytes that a table of marked words may take before it starts anew. Larger tables repeat less work.
TABLE_BYTES = 32 << 20


def model_path(folder: str | None = None) -> str:
    """The model in a folder, which is that of TOKENIZER_DIR unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


_TABLE = pa.schema([(name, pa.large_binary()) for name in ("word", "ids", "text")])


class Encoder:
    """Encodes texts through a table of their distinct marked words."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        self.marker = self.model.piece_to_id(MARKER)
        self.split = not any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        self.table, self.decoded = _TABLE.empty_table(), False

    def positions(self, words: pa.Array, decode: bool) -> np.ndarray:
        """Where the table has each of the distinct marked words, after adding those it doesn't have.

        It holds the ids of a word as 32-bit integers in a row, and the text they decode to if asked for.
        """
        if self.table.nbytes > TABLE_BYTES or self.decoded != decode:
            self.table, self.decoded = _TABLE.empty_table(), decode
        at = pc.fill_null(pc.index_in(words, value_set=self.table.column("word")), -1).to_numpy().astype(np.int64)
        new = words.filter(pa.array(at < 0))
        added = [self.table]
        for start in range(0, len(new), 10_000):
            part = new.slice(start, 10_000)
            # The model puts a marker before each text, which stands for the word's first space.
            encoded = self.model.encode([word[1:].decode() for word in part.to_pylist()], num_threads=1)
            encoded = [found or [self.marker] for found in encoded]
            ids = [array("i", found).tobytes() for found in encoded]
            # A marked word decodes without its first space.
            texts = [" " + text for text in self.model.decode(encoded, num_threads=1)] if decode else [None] * len(ids)
            added.append(pa.Table.from_pydict({"word": part, "ids": ids, "text": texts}, _TABLE))
        at[at < 0] = len(self.table) + np.arange(len(new))
        self.table = pa.concat_tables(added).combine_chunks()
        return at

    def encode(self, texts: pa.Array, decode: bool = True) -> tuple[pa.Array, pa.Array | None]:
        """The ids of each text, and the text that they decode to (None without ``decode``)."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), MARKER, " ")
        marked = pc.binary_join_element_wise(" ", texts, "")
        data, bounds = text_bytes(pc.if_else(pc.equal(texts, ""), "", marked))
        starts = bounds[:-1][bounds[:-1] < bounds[1:]]
        if self.split:
            space = data == 32
            begins = space.copy()
            begins[1:] &= ~space[:-1]
            begins[starts] = True
            starts = np.flatnonzero(begins)
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(data)])
        words = words.dictionary_encode()
        which = self.positions(words.dictionary, decode)[words.indices.to_numpy(zero_copy_only=False)]
        first = np.searchsorted(starts, bounds)  # words before each text
        data, bounds = _by_position(self.table.column("ids"), which)
        ids = pa.ListArray.from_arrays(pa.array(bounds[first] // 4, pa.int32()), pa.array(data.view(np.int32)))
        if not decode:
            return ids, None
        data, bounds = _by_position(self.table.column("text"), which)
        offsets = pa.py_buffer(bounds[first])
        decoded = pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(data)])
        return ids, pc.utf8_slice_codeunits(decoded, 1).cast(pa.string())


def _by_position(values: pa.ChunkedArray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values chosen by ``which`` in a row, as bytes, and where each begins (and the last ends)."""
    values = values.combine_chunks().take(pa.array(which))
    bounds = np.frombuffer(values.buffers()[1], np.int64)[: len(which) + 1]
    data = values.buffers()[2]
    return np.frombuffer(data, np.uint8)[: bounds[-1]] if data else np.zeros(0, np.uint8), bounds


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """The documents with ids (their pieces) and decoded (the text of these ids).

    A null text counts as empty: no ids, empty decoded text. No begin or end ids are
    added. Columns of the documents with these two names are replaced.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in slices(batches):
            ids, decoded = encoder.encode(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "ids": ids, "decoded": decoded})
            del ids, decoded
            release_memory()

    carried = [c for c in docs.columns if c not in ("ids", "decoded")]
    rows = docs.select(F.struct(*[docs[c] for c in carried]).alias("row"), "text")
    fields = [rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return rows.mapInArrow(encode, T.StructType(fields)).select("row.*", "ids", "decoded")


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens and digests of the ids and of their text, for every row of the documents table."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded(docs, model_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def with_pieces(docs: DataFrame) -> DataFrame:
    """The documents with the ids of their pieces and their number."""
    return encoded(docs, model_path()).withColumn("n_tokens", F.size("ids").cast("long")).drop("decoded")
