"""Removal of passages that repeat across documents, by super-k-mers.

A passage repeats where a window of 50 words also starts in a document with a smaller
id. To compare windows without sending each one's text, every window is put under its
minimiser: the run of five words in it that comes first in a fixed pseudo-random
order. Successive windows mostly have the same minimiser, and travel as one string of
their words, a super-k-mer, to the bucket of that minimiser. There super-k-mers are
sorted by minimiser and document, and windows are compared word for word.

Runs that many documents share come last in the order. So a window that only touches
a common passage goes to the bucket of something rarer, and those within the passage
make equal super-k-mers, which each task sends once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.common_runs import common_runs
from pluvio.llm.tables import id_or_last, join_measured, read_table, stored, text_key
from pluvio.llm.words import Words, covered, release_memory, run_hashes, slices, sums

#: Words of a window, and of the runs that minimisers are chosen from.
WINDOW, RUN = 50, 5

#: Bytes of text whose super-k-mers are packed together, and of text that they are cut from at a time.
PACK_BYTES, SLICE_BYTES = 8 << 20, 2 << 20

_SUPER = pa.schema(
    [
        ("minimiser", pa.int64()),
        ("low", pa.int64()),
        ("words", pa.large_binary()),
        ("places", pa.list_(pa.struct([("doc", pa.int64()), ("key", pa.int64()), ("at", pa.int32())]))),
    ]
)
_SUPER_SQL = "minimiser bigint, low bigint, words binary, places array<struct<doc: bigint, key: bigint, at: int>>"


def minimisers(runs: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The minimiser of each window, given the hash of each run; common (sorted) runs come last."""
    order = runs ^ (runs >> np.uint64(29))
    order = (order * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(1)
    if len(common):
        order |= np.isin(runs, common).astype(np.uint64) << np.uint64(63)
    size, width = 1, WINDOW - RUN + 1
    while 2 * size <= width:
        order = np.minimum(order[:-size], order[size:])
        size *= 2
    return np.minimum(order[: len(order) - (width - size)], order[width - size :])


def super_kmers(batch: pa.RecordBatch, common: np.ndarray) -> pa.Table:
    """The super-k-mers of a batch of ``(doc, key, text)``, equal ones once with all their places."""
    words = Words(batch.column("text"))
    if len(words) < WINDOW:
        return _SUPER.empty_table()
    least = minimisers(run_hashes(words.hashes(), RUN), common)
    text_of = words.text_of()
    windows = np.flatnonzero(text_of[: len(least)] == text_of[WINDOW - 1 :])
    if not len(windows):
        return _SUPER.empty_table()
    least = least[windows]
    new = np.append(True, (least[1:] != least[:-1]) | (text_of[windows[1:]] != text_of[windows[:-1]]))
    first = windows[new]
    last = windows[np.append(new[1:], True)]
    joined, starts = words.joined()
    begin, end = starts[first], starts[last + WINDOW] - 1
    data = joined.tobytes()
    packed = pa.array([data[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.large_binary()).dictionary_encode()
    doc = batch.column("doc").to_numpy()[text_of[first]]
    key = batch.column("key").to_numpy()[text_of[first]]
    at = first - words.first[text_of[first]]
    which = packed.indices.to_numpy()
    order = np.lexsort((doc, which))
    counts = np.bincount(which)
    ends = np.cumsum(counts)
    heads = order[ends - counts]
    places = pa.StructArray.from_arrays(
        [pa.array(doc[order]), pa.array(key[order]), pa.array(at[order].astype(np.int32))], ["doc", "key", "at"]
    )
    return pa.Table.from_arrays(
        [
            pa.array(least[new][heads].view(np.int64)),
            pa.array(doc[heads]),
            packed.dictionary,
            pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), places),
        ],
        schema=_SUPER,
    )


def _pack(table: pa.Table) -> tuple[int, bytes]:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, _SUPER) as writer:
        writer.write_table(table)
    data = sink.getvalue()
    return data.size, pa.compress(data, "zstd", asbytes=True)


def _unpack(size: int, packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(pa.decompress(packed, size, "zstd")).read_all()


def in_buckets(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """All super-k-mers of ``docs(doc, key, text)``, those of a minimiser together and sorted by document.

    What a task sends to one bucket is compressed as a whole, which halves the shuffle.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, PACK_BYTES):
            table = pa.concat_tables([super_kmers(part, common) for part in slices(iter([batch]), SLICE_BYTES)])
            bucket = table.column("minimiser").to_numpy() % buckets
            order = np.argsort(bucket, kind="stable")
            table, (numbers, cuts) = table.take(pa.array(order)), np.unique(bucket[order], return_index=True)
            packed = [_pack(table.slice(a, b - a)) for a, b in zip(cuts, np.append(cuts[1:], len(order)))]
            columns = {"bucket": pa.array(numbers, pa.int32()), "size": pa.array([n for n, _ in packed], pa.int64())}
            columns["packed"] = pa.array([p for _, p in packed], pa.binary())
            del table, packed
            release_memory()
            yield pa.RecordBatch.from_pydict(columns)

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, packed in zip(batch.column("size").to_pylist(), batch.column("packed").to_pylist()):
                table = _unpack(size, packed)
                yield from table.set_column(2, "words", table.column("words").cast(pa.binary())).to_batches()

    sent = docs.mapInArrow(send, "bucket int, size bigint, packed binary")
    received = sent.repartitionById(buckets, "bucket").mapInArrow(receive, _SUPER_SQL)
    return received.sortWithinPartitions("minimiser", "low")


def repeated_spans(sorted_kmers: DataFrame) -> DataFrame:
    """doc, key, start, stop: words of a document in windows that a smaller document has too.

    Rows of one minimiser follow each other, those with smaller documents first. The
    first row with a window therefore names the smallest document that has it. Only
    the distinct windows of one minimiser are held in memory.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, {}
        for batch in batches:
            minimiser = batch.column("minimiser").to_numpy()
            shared = np.ones(len(minimiser), bool)
            if len(minimiser) > 2:
                shared[1:-1] = (minimiser[1:-1] == minimiser[:-2]) | (minimiser[1:-1] == minimiser[2:])
            shared |= pc.list_value_length(batch.column("places")).to_numpy() > 1
            found: list[tuple[int, int, int, int]] = []
            for row in batch.filter(pa.array(shared)).to_pylist():
                if row["minimiser"] != current:
                    current, seen = row["minimiser"], {}
                first = _first_documents(row["words"], row["low"], seen)
                earlier = _spans(first < row["low"])
                whole = [(0, len(first) + WINDOW - 1)]
                for place in row["places"]:
                    doc, key, at = place["doc"], place["key"], place["at"]
                    found += [(doc, key, at + a, at + b) for a, b in (whole if doc > row["low"] else earlier)]
            columns = zip(*found) if found else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                ["doc", "key", "start", "stop"],
            )

    return sorted_kmers.mapInArrow(compare, "doc bigint, key bigint, start int, stop int")


def _first_documents(words: bytes, doc: int, seen: dict[bytes, int]) -> np.ndarray:
    """The smallest document seen with each window of a super-k-mer."""
    edges = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = [0, *(edges + 1).tolist()]
    stops = [*edges.tolist(), len(words)]
    return np.array([seen.setdefault(words[a:b], doc) for a, b in zip(starts, stops[WINDOW - 1 :])])


def _spans(windows: np.ndarray) -> list[tuple[int, int]]:
    """The words covered by each run of marked windows."""
    change = np.diff(np.concatenate([[0], windows.astype(np.int8), [0]]))
    return [(int(a), int(b) + WINDOW - 1) for a, b in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1))]


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words that stay, joined by one space) of every document.

    A null text counts as empty. A document with a null id loses what any other one
    has, and rows that share an id take nothing from each other.
    """
    docs = docs.select("doc_id", id_or_last().alias("doc"), text_key().alias("key"), "text")
    found = repeated_spans(in_buckets(docs.drop("doc_id"), np.sort(common_runs(docs, RUN))))
    spans = found.groupBy("doc", "key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    spans = stored(spans, "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            spans = batch.column("spans")
            sizes = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
            before = np.repeat(words.first[:-1], sizes)
            flat = pc.list_flatten(spans)
            removed = covered(
                before + flat.field("start").to_numpy(), before + flat.field("stop").to_numpy(), len(words)
            )
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(words.counts, pa.int64()),
                "n_removed": pa.array(sums(removed, words.first)),
                "kept": words.joined_texts(~removed),
            }
            yield pa.RecordBatch.from_pydict(columns)

    joined = join_measured(docs, spans, ["doc", "key"], "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_words, n_removed and a digest of the kept words for every row of the documents table."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
