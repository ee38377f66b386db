"""Periodic runs against trying every period. All documents are made up for these tests."""

import hashlib
import random
from fractions import Fraction

import pyarrow as pa

from pluvio.llm import periodic_runs
from pluvio.llm.words import Words


def plain_runs(words):
    """(start, length, period) of every run, from all periods and places."""
    best = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(6, 4 * period):
                best.setdefault((start, stop), period)  # periods rise, so the smallest comes first
            start = max(start + 1, stop - period + 1)
    return sorted((start, stop - start, period) for (start, stop), period in best.items())


def made_texts():
    rng = random.Random(11)
    texts = [None, "", "  \n", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "a b a b a b a", "x a\ta\x0ba a a a y"]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(150)]
    texts += [" ".join(rng.choices("abcde", k=4) * rng.randrange(9) + rng.choices("abc", k=9) * 6) for _ in range(50)]
    texts += [" ".join(f"{k} the same five words again" for k in range(300)), "to be or " * 3000 + "not", "la " * 5000]
    block = ["a", "b"] * 5 + ["c"]
    return texts + [" ".join(block * 6), " ".join((block * 5 + ["d"]) * 5)]


def test_runs_equal_those_of_all_periods():
    texts = made_texts()
    found = [[] for _ in texts]
    for text, *run in periodic_runs.text_runs(Words(pa.array(texts))):
        found[text].append(tuple(run))
    for text, runs in zip(texts, found):
        if text is None or len(text) < 9000:
            assert runs == plain_runs((text or "").split()), text
    assert found[-4] == [(0, 9000, 3)] and found[-3] == [(0, 5000, 1)]


def test_report(spark):
    texts = [t for t in made_texts() if t is None or len(t) < 9000]
    rows = [(i, t, "en", 1) for i, t in enumerate(texts)] + [(None, "a " * 9, "en", 2), (0, "b " * 9, None, 3), (0, "b " * 9, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, start int").repartition(3)
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        most = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None, None, None)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (lines, left)]
        expected.append((doc_id, len(runs), *most, 1000 * most[1] // most[2] if runs else None, *digests))
    found = periodic_runs.run_report(docs).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert periodic_runs.run_report(docs.where("false")).count() == 0
