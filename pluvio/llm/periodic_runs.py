"""Passages that repeat the same words over and over, found as maximal repetitions.

A run is a stretch of words that repeats with a period, at least four times and over six
words, and that no neighbouring word extends. Generated or badly extracted text often
ends in such a loop; all but the first period of a run is dropped.

A run with period p that starts at word s shows as a maximal pair: the text from s and the
text from s + p begin alike for the rest of the run, and the words before the two differ.
The operator sorts the suffixes of a text and goes through the tree of their common
prefixes from the longest up. Where two branches meet, their starts are merged in text
order, each with the word on its left as its class. Neighbours of different classes are
maximal pairs, and those close enough for the length of their common prefix are the runs,
without any extension of matches. Only neighbours count, since a start between the two
would make the period shorter; so a phrase that occurs thousands of times costs no
thousands of pairs for each.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.words import Words, covered, repeated_runs, slices

#: A run has at least so many words and so many periods.
SHORTEST, PERIODS = 6, 4

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order. The last code must occur only once.

    Suffixes that agree in their first k codes are told apart by the order of what
    follows these, which doubles k each time.
    """
    order = np.argsort(codes, kind="stable")
    rank = np.empty(len(codes), np.int64)
    slots, keys, k = np.arange(len(codes)), codes[order], 0
    while True:
        new = np.append(True, keys[1:] != keys[:-1])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        slots = slots[~(new & np.append(new[1:], True))]
        if not len(slots):
            return order
        k = 2 * k or 1
        starts = order[slots]
        keys = rank[starts] * len(codes) + rank[starts + k]
        by_key = np.argsort(keys, kind="stable")
        order[slots], keys = starts[by_key], keys[by_key]


def common_prefixes(codes: np.ndarray, order: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the order whose suffix shares ``least`` codes or more with the one before, and how many."""
    slots = np.arange(1, len(order))
    for k in range(least):
        a, b = order[slots - 1] + k, order[slots] + k
        inside = np.maximum(a, b) < len(codes)
        slots = slots[inside][codes[a[inside]] == codes[b[inside]]]
    slots = slots[np.argsort(order[slots])]
    values, lengths, length, last = codes.tolist(), [], 0, 0
    for i, j in zip(order[slots].tolist(), order[slots - 1].tolist()):
        length = max(length - (i - last), least)  # one word less than the suffix before it shares, at least
        while values[i + length] == values[j + length]:
            length += 1
        lengths.append(length)
        last = i
    return slots, np.array(lengths, np.int64)


def maximal_repetitions(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in the codes, in this order.

    The first and the last code, and any that separates texts, must occur only once.
    """
    order = suffix_order(codes)
    slots, lengths = common_prefixes(codes, order, SHORTEST - 1)
    by_length = np.argsort(-lengths, kind="stable")
    values, starts = codes.tolist(), order.tolist()
    branches: dict[int, tuple[int, int, list[int]]] = {}  # by the first and the last slot of each
    found: dict[tuple[int, int], int] = {}
    for slot, length in zip(slots[by_length].tolist(), lengths[by_length].tolist()):
        low, _, one = branches.pop(slot - 1, None) or (slot - 1, slot - 1, [starts[slot - 1]])
        _, high, other = branches.pop(slot, None) or (slot, slot, [starts[slot]])
        few, many = (one, other) if len(one) < len(other) else (other, one)
        for start in few:
            at = bisect(many, start)
            for near in many[max(at - 1, 0) : at + 1]:
                first, period = min(start, near), abs(near - start)
                words = length + period
                if words >= max(SHORTEST, PERIODS * period) and values[start - 1] != values[near - 1]:
                    # Multiples of a run's period come later, with shorter common prefixes.
                    found.setdefault((first, words), period)
        for start in few:
            insort(many, start)
        branches[low] = branches[high] = (low, high, many)
    return sorted((start, words, period) for (start, words), period in found.items())


def text_runs(words: Words) -> list[tuple[int, int, int, int]]:
    """(text, start, length, period) of every run; start counts from the text's first word."""
    names, text_of = words.names()[0], words.text_of()
    # Both texts that a maximal pair compares begin with the same words, so others have no runs.
    texts = np.unique(text_of[repeated_runs(names, text_of, SHORTEST - 1)])
    out = []
    for text in texts.tolist():
        start, stop = words.first[text], words.first[text + 1]
        codes = np.concatenate([[-1], names[start:stop], [-2]])
        out += [(text, at - 1, length, period) for at, length, period in maximal_repetitions(codes)]
    return out


def with_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (by start) and collapsed (the words that stay, joined by one space) of every document.

    A null or empty text has no runs and an empty collapsed text. Each text is handled as
    a whole in one task.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            found = text_runs(words)
            runs: list[list[dict[str, int]]] = [[] for _ in range(batch.num_rows)]
            for text, start, length, period in found:
                runs[text].append({"start": start, "length": length, "period": period})
            text, start, length, period = np.array(found, np.int64).reshape(-1, 4).T
            first = words.first[text] + start
            dropped = covered(first + period, first + length, len(words))
            columns = {"doc_id": batch.column("doc_id"), "runs": runs, "collapsed": words.joined_texts(~dropped)}
            yield pa.RecordBatch.from_pydict(columns, schema)

    struct = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(struct)), ("collapsed", pa.string())])
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(find, f"doc_id bigint, runs {_RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs, the one with most periods, and digests of all runs and of the text left.

    Of runs with equally many periods the first counts, then the one with the shortest period.
    """
    most = """array_max(transform(runs, r -> named_struct(
        'periods', r.length / r.period, 'before', -r.start, 'less', -r.period, 'length', r.length)))"""
    lines = "transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n'))"
    rows = with_runs(docs).withColumn("most", F.expr(most))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.before")).alias("start"),
        F.col("most.length").alias("length"),
        (-F.col("most.less")).alias("period"),
        F.expr("1000 * most.length div -most.less").alias("exponent_milli"),
        F.sha2(F.array_join(F.expr(lines), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
