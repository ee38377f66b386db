"""Secrets in texts: fixed patterns, and literals that reach names which suggest a secret.

Source and configuration text is read as assignments: a name, maybe its type, an assignment
sign and a quoted literal, a bare value, or other names. Values are passed on from name to
name within the text, so that in ``x = "..."`` and then ``password = x`` the literal
of x counts as a password. A literal is scored by the most sensitive name it reaches
and by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import read_table

#: Fixed patterns, their least length and the group that it holds for.
PATTERNS = {
    "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", re.A, 0, 20),
    "hex": (r"[0-9a-f]{24,}", re.A, 0, 24),
}
#: Kind of the spans found by assignment.
LITERAL = "literal"
KINDS = [*PATTERNS, LITERAL]

#: How much a part of a name suggests that its value is secret.
SENSITIVE = {
    **dict.fromkeys(["password", "passwd", "passphrase", "pwd", "secret", "credential", "credentials"], 3),
    **dict.fromkeys(["apikey", "privatekey"], 3),
    **dict.fromkeys(["token", "auth", "bearer"], 2),
    **dict.fromkeys(["signature", "key", "salt"], 1),
}
#: Score from which a literal is reported: the name's weight plus up to 2 for randomness.
LEAST_SCORE = 3.5
LEAST_LITERAL = 8

_COMPILED = {kind: (re.compile(pattern, flags), group, least) for kind, (pattern, flags, group, least) in PATTERNS.items()}
# Each name is tried from its first character only and no repeat gives back what it took, so that the time stays linear.
_TYPE_PART = r"""(?:[^\s=:,;|"'(){}\[\]<>]++|\[(?:[^\[\]\n]++|\[[^\[\]\n]*+\])*+\]|<(?:[^<>\n]++|<[^<>\n]*+>)*+>)++"""
_TYPE = rf"(?:&'\w++[ \t]++)?{_TYPE_PART}(?:[ \t]*+\|[ \t]*+{_TYPE_PART})*+"
#: A declared type and its sign. Without a quote after it, the sign stands between blanks: ``a: b=c`` is one value.
_TYPED = rf"""[?!]?:[ \t]*+(?P<type>{_TYPE})(?:[ \t]*+=(?=[ \t]*+["'])|[ \t]++=(?=[ \t]++[A-Za-z_]))"""
_ASSIGNMENT = re.compile(
    rf"""(?<![A-Za-z0-9_.-])[0-9.-]*+(?P<name>[A-Za-z_][A-Za-z0-9_.-]*+)["']?\]?[ \t]*+(?:{_TYPED}|(?::=|=>|[:=])(?!=))[ \t]*+"""
    r"""(?:"(?P<double>[^"\n]++)"|'(?P<single>[^'\n]++)'|(?P<bare>[^\s"',;(){}\[\]]++))"""
)
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_.]*")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the fixed patterns find, leftmost first and without overlap in a kind."""
    found = []
    for kind, (pattern, group, least) in _COMPILED.items():
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), match.end(), kind))
    return found


def name_weight(name: str) -> int:
    """The most sensitive part of a name, or of two neighbouring parts together."""
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    return max((SENSITIVE.get(part, 0) for part in [*parts, *map("".join, zip(parts, parts[1:]))]), default=0)


def randomness(literal: str) -> float:
    """0 for plain words to 2 for strings as varied as random keys."""
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    mixed = any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal)
    return min(1.0, entropy / 4) + mixed


def literal_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of literals that reach a sensitive name, directly or through other names."""
    if not ("=" in text or ":" in text):
        return []
    literals: dict[str, tuple[int, int]] = {}  # the literal that each name holds at this point of the text
    weights: dict[tuple[int, int], int] = {}
    for match in _ASSIGNMENT.finditer(text):
        name, kind = match["name"], match.lastgroup
        span, value = match.span(kind), match[kind]
        if kind == "bare" and _NAME.fullmatch(value) and value in literals:
            span = literals[value]
        elif kind == "bare" and match["type"]:  # no name that holds a literal: what follows the colon may be the value
            span = match.span("type")
        literals[name] = span
        weight = name_weight(name)
        if weight and span[1] - span[0] >= LEAST_LITERAL:
            weights[span] = max(weights.get(span, 0), weight)
    return [(*span, LITERAL) for span, weight in weights.items() if weight + randomness(text[slice(*span)]) >= LEAST_SCORE]


def _listed(spans: list[tuple[int, int, str]]) -> str:
    spans = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, counts by pattern, and the spans of the patterns and of everything found, as text.

    A span is kind:start:end in characters, its end exclusive. A null text counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, fixed, every = {kind: [] for kind in PATTERNS}, [], []
            for text in pc.fill_null(batch.column("text"), ""):
                text = text.as_py()
                spans = pattern_spans(text)
                kinds = Counter(kind for _, _, kind in spans)
                for kind, column in counts.items():
                    column.append(kinds[kind])
                fixed.append(_listed(spans))
                every.append(_listed(spans + literal_spans(text)))
            columns = {f"n_{kind}": pa.array(column, pa.int64()) for kind, column in counts.items()}
            texts = {"base_spans": pa.array(fixed, pa.string()), "spans": pa.array(every, pa.string())}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | columns | texts)

    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_spans string, spans string"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, spans and a digest of the pattern spans for every row of the documents table."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).drop("base_spans")
