"""Importance resampling against sums over single features. All documents are made up for these tests."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np

from pluvio.llm import resampling

TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain_buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(TO_LOWER))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10000 for run in runs]


def test_resampling_equals_plain_sums(spark, scratch):
    texts = [None, "", "-- !", "one", "One-two, THREE", "ünder_score a b"]
    texts += [f"Word{i % 7} and other words {'the ' * (i % 50)} {i}" * (1 + i % 4) for i in range(300)] + ["the a " * 40_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[-2]), (5, texts[-2]), (5, texts[-2])]
    target = [(1, "the words of the target"), (2, None), (3, "other words, the others")]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id bigint, text string, weight int, bucket int")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(target, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(plain_buckets(text)[1])
    for _, text in target:
        wanted.update(plain_buckets(text)[1])
    s_all, t_all = corpus.total() + 10000, wanted.total() + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in range(10000)]
    expected = []
    for doc_id, text in rows:
        n_words, buckets = plain_buckets(text)
        weight = sum(gain[b] for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append([doc_id, len(buckets), weight, score, None, n_words])
    order = sorted((r for r in expected if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(order[: 5 * len(order) // 100], 1):
        row[4] = rank
    found = resampling.resampled(spark, scratch)
    assert Counter(map(tuple, found.collect())) == Counter(tuple(r[:5]) for r in expected)
    assert sum(r[4] is not None for r in expected) > 5


def test_weights_with_extreme_gains():
    rng = np.random.default_rng(1)
    gains = rng.integers(-9000, 9000, resampling.BUCKETS)
    gains[:3] = [-16384, 16383, 0]
    counts = rng.integers(0, 3, (5, resampling.BUCKETS)) * rng.integers(0, 5000, (5, resampling.BUCKETS))
    counts[4] = 0
    assert (resampling.weights(counts, *resampling.gain_planes(gains)) == counts @ gains).all()
    none = np.zeros(resampling.BUCKETS, np.int64)
    assert (resampling.weights(counts, *resampling.gain_planes(none)) == 0).all()


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    gains = resampling.bucket_gains(resampling.bucket_counts(docs), resampling.bucket_counts(docs))
    assert not gains.any()
    assert resampling.drawn(resampling.weighted(docs, gains)).count() == 0
