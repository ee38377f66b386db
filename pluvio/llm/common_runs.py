"""Runs of words that very many documents share, found in one pass over all texts.

Operators that bring documents together by a run of words use this to prefer rare
runs. Their results don't depend on it, only how evenly their work is spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.words import Words, release_memory, run_hashes, slices

#: Bytes of text in which runs are counted together, and how often a run must occur in them to be reported.
COUNT_BYTES, LEAST = 16 << 20, 4
#: Bytes of text that are cut into words at once.
WORD_BYTES = 2 << 20
#: The most frequent runs that are kept, a few megabytes.
MOST_RUNS = 200_000


def run_counts(batches: Iterator[pa.RecordBatch], length: int, lower: bool) -> Iterator[pa.RecordBatch]:
    """run and n: the runs that occur at least LEAST times in texts that are counted together, and how often."""
    for batch in slices(batches, COUNT_BYTES):
        # Of the texts that are counted together, few are cut into words at once: that takes many times their size.
        parts = [run_hashes(Words(part.column("text"), lower).hashes(), length) for part in slices([batch], WORD_BYTES)]
        runs = np.concatenate(parts)
        del parts
        runs.sort()
        found = np.unique(runs[LEAST - 1 :][runs[LEAST - 1 :] == runs[: 1 - LEAST]])
        n = np.searchsorted(runs, found, "right") - np.searchsorted(runs, found)
        del runs
        release_memory()
        yield pa.RecordBatch.from_pydict({"run": found.view(np.int64), "n": n.astype(np.int64)})


def common_runs(docs: DataFrame, length: int, lower: bool = False) -> np.ndarray:
    """Hashes of the common runs of ``length`` words, the rarest first.

    Each task reports only runs that occur several times in a few thousand texts, as
    common ones do somewhere in the corpus; most runs occur once and are never sent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run_counts(batches, length, lower)

    counts = docs.select("text").mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
    common = counts.orderBy(F.desc("n"), "run").limit(MOST_RUNS)
    return np.array([row["run"] for row in common.collect()][::-1], np.int64).view(np.uint64)
