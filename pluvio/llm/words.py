"""Words of many texts at once, as arrays.

A word is a run of characters other than space and the control characters 9 to
13. Words are cut from the UTF-8 bytes of an Arrow column with numpy, and equal
words of a slice get equal integers, so that runs of words can be compared
without making a Python object for each word.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

#: What separates words, as a SQL and Python pattern of a word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Texts are handled in slices of about this many bytes (a longer text is one slice).
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches again, in batches of about ``size`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def release_memory() -> None:
    """Gives freed memory back to the system.

    Python workers live on from task to task, and their allocators keep what one task
    needed. With several workers to an executor that can exceed its memory.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in a row, and where each text starts (and the last ends)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


class Words:
    """The words of a column of texts.

    first: the number of words before each text, and the number of all words.
    chars: the words' bytes without separators; starts: where each word begins in them.
    separators: for each of 256 byte values, whether it stands between words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, separators: np.ndarray = _SPACE):
        data, bounds = text_bytes(texts)
        inside = ~separators[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = bounds[:-1][bounds[:-1] < bounds[1:]]
        begins[edges] = inside[edges]
        self.first = np.searchsorted(np.flatnonzero(begins), bounds)
        self.chars = _LOWER[data[inside]] if lower else data[inside]
        self.starts = np.append(np.flatnonzero(begins[inside]), len(self.chars))

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The position of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def names(self) -> tuple[np.ndarray, pa.Array]:
        """An integer for each word, equal for equal words, and the distinct words by integer."""
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, pa.py_buffer(self.starts.astype(np.int64)), pa.py_buffer(self.chars)]
        ).dictionary_encode()
        return words.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.dictionary

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every slice."""
        names, words = self.names()
        return np.array([xxh64_intdigest(w) for w in words.to_pylist()], np.uint64)[names]

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """All words with one space after each, as bytes, and where each word begins in them."""
        starts = self.starts + np.arange(len(self.starts))
        out = np.full(len(self.chars) + len(self), 32, np.uint8)
        out[np.arange(len(self.chars)) + np.repeat(np.arange(len(self)), np.diff(self.starts))] = self.chars
        return out, starts

    def runs(self, length: int) -> np.ndarray:
        """Starts of all runs of ``length`` words that lie within one text."""
        text_of = self.text_of()
        return np.flatnonzero(text_of[: max(0, len(self) - length + 1)] == text_of[length - 1 :])

    def joined_texts(self, kept: np.ndarray) -> pa.Array:
        """Each text's kept words, joined by one space."""
        joined, starts = self.joined()
        data = joined[np.repeat(kept, np.diff(starts))]
        ends = np.concatenate([[0], np.cumsum(np.diff(starts) * kept)])[self.first]
        texts = pa.Array.from_buffers(
            pa.large_string(), len(self.first) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]
        )
        return pc.utf8_rtrim(texts, " ").cast(pa.string())


def digests(joined: np.ndarray, starts: np.ndarray, stops: np.ndarray, digest: Callable[[bytes], int]) -> np.ndarray:
    """``digest`` of each span of the bytes, as unsigned 64-bit numbers."""
    data, out = joined.tobytes(), np.empty(len(starts), np.uint64)
    for k in range(0, len(starts), 1 << 16):  # few Python numbers at once
        part = slice(k, k + (1 << 16))
        out[part] = [digest(data[a:b]) for a, b in zip(starts[part].tolist(), stops[part].tolist())]
    return out


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` successive codes.

    Equal runs get equal hashes, in any slice when the codes are hashes themselves.
    """
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, have, power = None, 0, codes.astype(np.uint64), 1
    while True:
        if length & power:
            part = have[done : done + n]
            out = part if out is None else out * _power(power) + part
            done += power
        if 2 * power > length:
            return out
        have = have[:-power] * _power(power) + have[power:]
        power *= 2


def _power(n: int) -> np.uint64:
    return np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64))


def repeated_runs(names: np.ndarray, text_of: np.ndarray, length: int) -> np.ndarray:
    """Starts of the runs of ``length`` names that occur twice or more within one text.

    Runs are found by a hash and then compared name by name.
    """
    if len(names) < length:
        return np.zeros(0, np.int64)
    hashes = run_hashes(names + 1, length) ^ (text_of[: len(names) - length + 1].astype(np.uint64) * _power(3))
    hashes[text_of[: len(hashes)] != text_of[length - 1 :]] = np.arange(
        np.count_nonzero(text_of[: len(hashes)] != text_of[length - 1 :]), dtype=np.uint64
    )
    ordered = np.sort(hashes)
    starts = np.flatnonzero(np.isin(hashes, np.unique(ordered[1:][ordered[1:] == ordered[:-1]])))
    starts = starts[text_of[starts] == text_of[starts + length - 1]]
    if not len(starts):
        return starts
    order = np.argsort(hashes[starts])
    runs = np.column_stack([text_of[starts], *(names[starts + i] for i in range(length))])[order]
    hashes = hashes[starts][order]
    as_before = np.append(False, hashes[1:] == hashes[:-1])
    same = np.append(False, (runs[1:] == runs[:-1]).all(axis=1))
    if (as_before & ~same).any():  # two different runs share a hash
        _, which, counts = np.unique(runs, axis=0, return_inverse=True, return_counts=True)
        return np.sort(starts[order][counts[which.ravel()] > 1])
    return np.sort(starts[order][same | np.append(same[1:], False)])


def covered(starts: np.ndarray, stops: np.ndarray, n: int) -> np.ndarray:
    """True for each of n positions that lies in any of the spans."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of successive parts of the values, cut at ``first``."""
    if not len(values):
        return np.zeros(len(first) - 1, np.int64)
    full = first[1:] > first[:-1]
    out = np.zeros(len(first) - 1, np.int64)
    out[full] = np.add.reduceat(values, first[:-1][full], dtype=np.int64)
    return out
