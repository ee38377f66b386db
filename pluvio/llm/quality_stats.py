"""Counts that describe the quality of a text: symbols, repeated lines, repeated words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pluvio.llm.words import Words, covered, repeated_runs, sums, text_bytes

#: Symbols that ordinary prose rarely holds.
SYMBOLS = "#*$%&|<>"

#: Words in the window whose repetition within a text is counted.
WINDOW = 5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_SEPARATORS = " \t\n\v\f\r"


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of each text; null counts as empty.

    word_chars: characters in words. n_dup_lines: lines with a word that equal an
    earlier line. n_repeat_words: words inside windows of five that occur twice or
    more in the text, the first one included. n_capitals: letters A to Z.
    """
    data, bounds = text_bytes(texts)
    words = Words(texts)
    inside = np.searchsorted(words.starts, words.starts[words.first])
    char_bounds = words.starts[inside]
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": sums((words.chars & 0xC0) != 0x80, char_bounds),
        "n_symbols": sums(_IS_SYMBOL[data], bounds),
        "n_dup_lines": np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": _repeated_words(words),
        "n_capitals": sums((data >= 65) & (data <= 90), bounds),
    }


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(_SEPARATORS)]
    return len(lines) - len(set(lines))


def _repeated_words(words: Words) -> np.ndarray:
    names, _ = words.names()
    starts = repeated_runs(names, words.text_of(), WINDOW)
    return sums(covered(starts, starts + WINDOW, len(words)), words.first)
