"""Documents drawn so that the sample looks like a target: importance resampling.

Features are runs of one to three words, hashed to 10000 buckets. A bucket's gain tells
how much more frequent it is in the target texts than in the corpus; a document's weight
is the sum of gains over its features. Adding noise with a Gumbel distribution to the
weights and taking the highest sums draws documents without replacement, with chances
in proportion to the exponential of their weights.

Weights are added up by bits. The counts of a document's buckets are written as planes
of 10000 bits, one for each binary digit, and so are the gains. The number of bits that a
plane of counts and a plane of gains have in common, times the power of two that their
digits stand for, is their part of the weight. This is exact, whole numbers throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import id_or_last, read_table, stored
from pluvio.llm.words import Words, digests, slices

#: Buckets of features, and the words of the longest feature.
BUCKETS, LONGEST = 10_000, 3
#: Gains and noise are whole numbers, this many to one unit of the natural logarithm.
SCALE = 1000
#: Documents of fewer words aren't drawn.
LEAST_WORDS = 20
#: Percent of the other documents that are drawn, and the seed of the noise.
PERCENT, SEED = 5, 42

#: Documents whose planes are made together, about 5 MB.
_TOGETHER = 64
#: Words consist of digits, letters and all characters beyond ASCII.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text; and for every feature, text by text, its text and its bucket."""
    words = Words(texts, lower=True, separators=_SEPARATORS)
    joined, at = words.joined()
    starts = [words.runs(n) for n in range(1, LONGEST + 1)]
    found = [digests(joined, at[s], at[s + n] - 1, crc32) % BUCKETS for n, s in enumerate(starts, 1)]
    text_of = words.text_of()[np.concatenate(starts)]
    order = np.argsort(text_of, kind="stable")
    return words.counts, text_of[order], np.concatenate(found)[order].astype(np.int64)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            total += np.bincount(feature_buckets(batch.column("text"))[2], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": total})

    rows = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in rows.collect():  # one row for each bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket, from the counts of the corpus and of the target; one is added to each count."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def _planes(values: np.ndarray) -> np.ndarray:
    """The last binary digit of each value, packed into 64-bit words along the last axis."""
    bits = np.packbits((values & 1).astype(np.uint8), axis=-1)
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 8)]
    return np.pad(bits, padding).view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gains digit by digit, and what each digit stands for: in two's complement, the highest is negative."""
    digits = int(np.abs(gains).max()).bit_length() + 1
    powers = 1 << np.arange(digits)
    powers[-1] *= -1
    return np.stack([_planes(gains >> k) for k in range(digits)]), powers


def weights(counts: np.ndarray, planes: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """The sum of gains for each row of bucket counts."""
    out, digit = np.zeros(len(counts), np.int64), 0
    while counts.any():
        common = np.bitwise_count(_planes(counts)[:, None] & planes).sum(axis=2, dtype=np.int64)
        out += (common @ powers) << digit
        counts, digit = counts >> 1, digit + 1
    return out


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document; a null text has no words."""
    planes, powers = gain_planes(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, text_of, buckets = feature_buckets(batch.column("text"))
            firsts = np.searchsorted(text_of, np.arange(batch.num_rows + 1))
            sums = []
            for k in range(0, batch.num_rows, _TOGETHER):
                n = min(_TOGETHER, batch.num_rows - k)
                part = slice(firsts[k], firsts[k + n])
                counts = np.bincount((text_of[part] - k) * BUCKETS + buckets[part], minlength=n * BUCKETS)
                sums.append(weights(counts.reshape(n, BUCKETS), planes, powers))
            columns = {"doc_id": batch.column("doc_id"), "n_words": n_words, "n_features": np.diff(firsts)}
            yield pa.RecordBatch.from_pydict(columns | {"weight": np.concatenate(sums)})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def drawn(rows: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """``rows(doc_id, n_words, n_features, weight)`` with score, and with rank where the document is drawn.

    The noise depends only on seed and doc_id; a null id counts as empty text. Of equal
    scores the smaller id comes first, null last. All rows are put in order by range, so
    that no task gets more than a part of them, and ranks follow from the sizes of the parts.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn_from = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-float(SCALE) * F.log(-F.log(drawn_from)))
    rows = stored(rows.withColumn("score", F.col("weight") + noise), "scored-documents")
    drawable = rows.where(F.col("n_words") >= LEAST_WORDS).count() * percent // 100
    order = [F.col("n_words") < LEAST_WORDS, F.desc("score"), id_or_last()]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The numbers that Spark gives to rows count from zero in each partition and hold its number in the upper bits.
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "ordered-documents")
    part = F.shiftright("place", 33).cast("int")
    sizes = {row["part"]: row["n"] for row in rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    before = np.cumsum([0, *(sizes.get(k, 0) for k in range(max(sizes, default=0)))]).tolist()
    rank = F.array(*[F.lit(n).cast("long") for n in before])[part] + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return rows.withColumn("rank", F.when(rank <= drawable, rank)).drop("place")


def resampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of documents, drawn to look like benchmark."""
    docs = read_table(spark, tables_dir, "documents")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(read_table(spark, tables_dir, "benchmark")))
    return drawn(weighted(docs, gains)).select("doc_id", "n_features", "weight", "score", "rank")
