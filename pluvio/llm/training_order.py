"""Sequences of token ids in training order, as shards of fixed stride.

Texts are encoded to the ids of a SentencePiece model, two bytes each, low byte first.
Documents are joined to one stream of ids, each followed by an end mark, and cut into
sequences of equal length. A keyed permutation gives every sequence a slot in the
training order: a Feistel network permutes the numbers below a power of two, and is
applied again wherever its result isn't a slot (cycle-walking). So a slot is computed
from a sequence's number alone, without sorting by random keys, and the same key gives
the same order again.

Slots are dealt to shards by range. Every shard but the last holds the same number of
sequences, so slot s starts at byte (s mod sequences) * length of its shard, and
training can resume at any slot with a single seek.

Shards hold plain ids. On the way there sequences are compressed, those of one shard
together while they are shuffled, so that stored and shuffled ids take less disk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.pieces import Encoder, model_path
from pluvio.llm.tables import read_table, stored
from pluvio.llm.words import release_memory, slices
from pluvio.plans.shared import fresh_shared_path

#: Bytes of a sequence, and sequences of a shard (32 MB).
LENGTH, PER_SHARD = 2048, 1 << 14
#: Follows each document if the model has no end piece of its own. No id is as high.
END = b"\xff\xff"
#: Names the training order.
KEY = 20_240_229
ROUNDS = 6
#: Compression of sequences before they are in shards, and the writer's options for stored ones.
PACKING, LEVEL = "zstd", 6
STORING = {"compression": PACKING, "parquet.compression.codec.zstd.level": str(LEVEL)}


def piece_ids(model_file: str) -> tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], bytes]:
    """What turns batches of (doc_id, text) into (doc_id, ids), the pieces in two bytes each, and their end mark.

    The end mark is the model's end piece, which no text is encoded to.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    pieces = Encoder(model).model
    if pieces.get_piece_size() > 0xFFFF:
        raise ValueError(f"{model_file} has {pieces.get_piece_size()} pieces, too many for ids of two bytes")
    end = pieces.eos_id().to_bytes(2, "little") if pieces.eos_id() >= 0 else END

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in slices(batches):
            ids, _ = encoder.encode(batch.column("text"), decode=False)
            offsets = pa.py_buffer(ids.offsets.to_numpy() * np.int32(2))
            data = pa.py_buffer(ids.values.to_numpy().astype("<u2"))
            packed = pa.Array.from_buffers(pa.binary(), len(ids), [None, offsets, data])
            del ids, data
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": packed})
            del packed, offsets
            release_memory()

    return encode, end


def sequences(docs: DataFrame, length: int = LENGTH, end: bytes = END, encode: Callable = iter) -> DataFrame:
    """part, at, doc_ids, n_bytes and ids of the sequences of ``docs(doc_id, ids)``.

    For other columns, ``encode`` turns their batches into such ones, in the same process.

    ids are bytes, and length is a multiple of the end mark's, which is one id. Each task joins its documents in order; its last sequence is filled up
    with end marks after n_bytes. A null document is an end mark only.
    """
    if length % len(end):
        raise ValueError(f"sequences of {length} bytes don't hold whole ids of {len(end)}")
    filling = end * (length // len(end))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        data, ids, ends = b"", [], np.zeros(0, np.int64)

        def rows(n: int) -> pa.RecordBatch:
            starts = np.arange(n) * length
            stops = np.minimum(starts + length, len(data))
            owners = zip(np.searchsorted(ends, starts, "right"), np.searchsorted(ends, stops))
            columns = {
                "part": pa.array(np.full(n, part, np.int32)),
                "at": pa.array(np.arange(at, at + n)),
                "doc_ids": pa.array([ids[a : b + 1] for a, b in owners], pa.list_(pa.int64())),
                "n_bytes": pa.array((stops - starts).astype(np.int32)),
                "ids": pa.array([data[a:b] + filling[b - a :] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in encode(batches):
            texts = [(value or b"") + end for value in batch.column("ids").to_pylist()]
            ends = np.append(ends, len(data) + np.cumsum([len(text) for text in texts]))
            ids = ids + batch.column("doc_id").to_pylist()
            data += b"".join(texts)
            n = len(data) // length
            yield rows(n)
            at += n
            open_docs = ends > n * length
            data, ends = data[n * length :], ends[open_docs] - n * length
            ids = ids[len(ids) - len(ends) :]
        if data:
            yield rows(1)

    schema = "part int, at bigint, doc_ids array<bigint>, n_bytes int, ids binary"
    return docs.mapInArrow(cut, schema)


def slots(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot of each of the given numbers below n: a permutation of all n that the key selects."""
    half = np.uint64(max(1, (n - 1).bit_length() + 1 >> 1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, np.uint64)
    out = numbers.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & mask
        for round_key in keys:
            mixed = (right ^ round_key) * np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[outside] = (left << half) | right
        outside = out >= n
    return out.astype(np.int64)


def with_slots(cut: DataFrame, key: int = KEY, per_shard: int = PER_SHARD) -> tuple[DataFrame, int]:
    """Stored sequences with slot, shard and row (their place in the shard), as they lie, and the number of shards."""
    place, n = _placing(cut, key)
    placed = cut.mapInArrow(place, "doc_ids array<bigint>, n_bytes int, ids binary, slot bigint")
    placed = placed.withColumn("shard", F.expr(f"cast(slot div {per_shard} as int)")).withColumn("row", F.col("slot") % per_shard)
    return placed, max(1, -(-n // per_shard))


def packed_by_shard(cut: DataFrame, key: int = KEY, per_shard: int = PER_SHARD) -> DataFrame:
    """shard, slots and ids of the same sequences, a partition for each shard in order.

    A row has the sequences of one shard that lie near each other, their ids compressed together.
    """
    place, n = _placing(cut, key)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec(PACKING, LEVEL)
        for batch in place(batches):
            slot = batch.column("slot").to_numpy()
            order = np.argsort(slot)
            ids, shard = batch.column("ids").take(pa.array(order)).to_pylist(), slot[order] // per_shard
            cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), len(shard)]
            parts = [slice(start, stop) for start, stop in zip(cuts, cuts[1:]) if stop > start]
            columns = {
                "shard": pa.array([shard[part.start] for part in parts], pa.int32()),
                "slots": pa.array([slot[order[part]] for part in parts], pa.list_(pa.int64())),
                "ids": pa.array([codec.compress(b"".join(ids[part]), asbytes=True) for part in parts], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    packed = cut.select("part", "at", "ids").mapInArrow(pack, "shard int, slots array<bigint>, ids binary")
    return packed.repartitionById(max(1, -(-n // per_shard)), "shard")


def _placing(cut: DataFrame, key: int) -> tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], int]:
    """What gives batches of stored sequences their slot in place of part and at, and the number of all sequences."""
    counts = cut.groupBy("part").agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    n = sum(row["n"] for row in counts)
    before = dict(zip([row["part"] for row in counts], np.cumsum([0, *(row["n"] for row in counts)]).tolist()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.array([before[part] for part in batch.column("part").to_pylist()], np.int64)
            slot = slots(first + batch.column("at").to_numpy(), n, key)
            yield batch.drop_columns(["part", "at"]).append_column("slot", pa.array(slot))

    return place, n


def in_training_order(placed: DataFrame, shards: int) -> DataFrame:
    """The sequences of ``with_slots``, a partition for each shard in order."""
    return placed.repartitionById(shards, "shard").sortWithinPartitions("slot")


def unpacked(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """shard and ids of one shard's sequences in order, from the rows of ``packed_by_shard``: as many as a shard holds."""
    slots, ids, shard = [], [], 0
    for batch in batches:
        for row in batch.select(["shard", "slots", "ids"]).to_pylist():
            shard = row["shard"]
            slots += row["slots"]
            data = pa.decompress(row["ids"], len(row["slots"]) * length, PACKING, asbytes=True)
            ids += [data[start : start + length] for start in range(0, len(data), length)]
    order = np.argsort(slots)
    for start in range(0, len(order), 1000):
        part = [ids[k] for k in order[start : start + 1000]]
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard] * len(part), pa.int32()), "ids": pa.array(part, pa.binary())})


def write_shards(ordered: DataFrame, folder: str, packed: int = 0) -> DataFrame:
    """Writes each shard's ids to ``folder/shard-<number>.bin``; returns shard, path and sequences.

    packed: the length of the sequences, if they come from ``packed_by_shard``.

    The folder is a path or URI that every executor reaches. A file appears under its
    name when it is complete, and a repeated task writes the same bytes again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, out, done = None, None, 0
        for batch in unpacked(batches, packed) if packed else batches:
            if batch.num_rows and out is None:
                shard = batch.column("shard")[0].as_py()
                name = f"{root}/shard-{shard:08d}.bin"
                part = f"{name}.{TaskContext.get().taskAttemptId()}"
                out = store.open_output_stream(part)
            for ids in batch.column("ids"):
                out.write(ids.as_buffer())
            done += batch.num_rows
        if out is not None:
            out.close()
            store.move(part, name)
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [name], "sequences": [done]}, _MANIFEST)

    rows = ordered if packed else ordered.select("shard", "ids")
    return stored(rows.mapInArrow(write, "shard int, path string, sequences bigint"), "shards")


_MANIFEST = pa.schema([("shard", pa.int32()), ("path", pa.string()), ("sequences", pa.int64())])


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the shards of the documents table; returns where each sequence is, with its documents and ids.

    The columns are slot, shard, row, path, doc_ids, n_bytes and ids. The shards go to a
    new folder in the shared one. Only they are in training order: the result's rows lie
    as the documents do, so that the ids are shuffled once.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encode, end = piece_ids(model_path())
    cut = stored(sequences(docs, end=end, encode=encode), "sequences", **STORING)
    shards = write_shards(packed_by_shard(cut), fresh_shared_path(spark, "training-order"), packed=LENGTH)
    placed, _ = with_slots(cut)
    placed = placed.join(F.broadcast(shards.select("shard", "path")), "shard")
    return placed.select("slot", "shard", "row", "path", "doc_ids", "n_bytes", "ids")
