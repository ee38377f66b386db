"""Quality rules: robust multivariate outliers per language and source.

Each document is a vector of transformed text statistics. For every pair of
language and source, a minimum covariance determinant (MCD) estimate gives the
centre and spread of its ordinary documents, and a document whose Mahalanobis
distance from them is too large is rejected. Half of a group may be junk without
moving the estimate.

The estimate is found by concentration steps: keep the half of each group that is
nearest to the present estimate, and estimate again from that half. A step can only
lower the determinant, but where it ends depends on the start. So every group has
several starts; after two steps the one with the smallest determinant goes on, until
no group's determinant falls any more. One step is
two aggregations over a narrow table, for all groups together; both combine
within tasks first, so that one very large source is no heavier than many small
ones. Statistics are whole numbers, so sums don't depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.llm.quality_stats import COUNTS, text_counts
from pluvio.llm.tables import read_table, stored
from pluvio.llm.words import release_memory, slices
from pluvio.plans.shared import join_small

#: Bytes of text whose words are counted at once: their arrays take many times as much memory.
COUNT_BYTES = 1 << 20

#: Transformed statistics, as SQL over the counts. All are near 0 to 8.
FEATURES = {
    "word_length": "4 * ln(word_chars / n_words)",
    "symbols": "ln(1 + 100 * n_symbols / word_chars)",
    "repetition": "n_repeat_words / n_words",
    "repeated_lines": "ln(1 + 10 * n_dup_lines / n_words)",
    "capitals": "ln(1 + 10 * n_capitals / word_chars)",
}
#: Spread that every group has at least, in each feature: differences below it mean nothing.
LEAST_SPREAD = [0.15, 0.2, 0.08, 0.08, 0.1]
#: Features are rounded to this fraction.
UNIT = 1 / 256
#: Starts of each group: its medians, and documents chosen by hash.
STARTS = 4
#: Concentration steps before the best start is chosen.
FIRST_STEPS = 2
#: Steps end when no group's determinant falls by more than this factor (as a logarithm), or after MOST_STEPS.
SMALLEST_FALL = 0.01
MOST_STEPS = 12
#: Squared distance from which a long document is rejected: 5 features in a normal
#: distribution exceed it about once in ten billion documents.
CUTOFF = 55.0
#: Words at which half of the distance counts; statistics of short texts vary by chance.
HALF_WEIGHT_WORDS = 50
#: Weight, in documents, of the language's spread within that of one of its sources.
PRIOR_DOCUMENTS = 30
#: The covariance of the nearest half of a 5-dimensional normal distribution, times this, is that of the whole.
HALF_TO_WHOLE = 1.91

_P = len(FEATURES)
_PAIRS = [(i, j) for i in range(_P) for j in range(i, _P)]


def document_counts(docs: DataFrame, carried: list[str]) -> DataFrame:
    """The text counts of each document, with its language, its source and, in ``row``, the carried columns."""

    def with_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if "text" not in batch.schema.names:
                batch = batch.append_column("text", pc.struct_field(batch.column("row"), "text"))
            yield batch
            release_memory()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(with_text(batches), COUNT_BYTES):
            kept = {name: batch.column(name) for name in ("row", "lang", "source")}
            yield pa.RecordBatch.from_pydict(kept | text_counts(batch.column("text")))

    # A text that is carried along is sent to the Python worker once, as part of the row.
    rows = docs.select(
        F.struct(*[docs[c] for c in carried] or [F.lit(0)]).alias("row"), "lang", "source", *{"text"}.difference(carried)
    )
    schema = T.StructType(rows.schema.fields[:3] + [T.StructField(c, T.LongType()) for c in COUNTS])
    return rows.mapInArrow(count, schema)


def base_failed() -> Column:
    """Too short, or more than a fifth of its words repeat within windows of five."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _vectors(counts: DataFrame) -> DataFrame:
    """The documents that pass the base rules, as group keys, weight and whole-numbered features."""
    units = [F.round(F.expr(sql) / UNIT).cast("long") for sql in FEATURES.values()]
    return counts.where(~base_failed()).select(
        F.to_json(F.struct("lang", "source")).alias("grp"),
        F.to_json(F.struct("lang")).alias("language"),
        (F.col("n_words") / (F.col("n_words") + HALF_WEIGHT_WORDS)).alias("weight"),
        *[u.alias(f"x{i}") for i, u in enumerate(units)],
    )


def _squared_distance() -> Column:
    """Weighted squared Mahalanobis distance of x from (centre, inverse)."""
    off = [F.col(f"x{i}") - F.col("centre")[i] for i in range(_P)]
    total = F.lit(0.0)
    for k, (i, j) in enumerate(_PAIRS):
        total = total + off[i] * off[j] * F.col("inverse")[k] * (1 if i == j else 2)
    return total * F.col("weight")


def _estimates(sums: DataFrame, scale: float) -> DataFrame:
    """Centre, inverse covariance and determinant of each group and start, from its sums and those of its language."""

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        floor = np.diag(np.square(np.array(LEAST_SPREAD) / UNIT))
        for rows in batches:
            centres, inverses, sizes = [], [], []
            for row in rows.itertuples():
                mean, spread = _moments(row.n, row.sums, row.squares)
                _, prior = _moments(row.language_n, row.language_sums, row.language_squares)
                spread = (row.n * spread + PRIOR_DOCUMENTS * prior) / (row.n + PRIOR_DOCUMENTS)
                spread = scale * spread + floor
                inverse = np.linalg.inv(spread)
                sizes.append(np.linalg.slogdet(spread)[1])
                centres.append(mean)
                inverses.append([inverse[i, j] for i, j in _PAIRS])
            yield pd.DataFrame(
                {"grp": rows.grp, "start": rows.start, "centre": centres, "inverse": inverses, "log_determinant": sizes}
            )

    wide = sums.groupBy("language", "start").agg(
        F.sum("n").alias("language_n"),
        F.array(*[F.sum(F.col("sums")[i]) for i in range(_P)]).alias("language_sums"),
        F.array(*[F.sum(F.col("squares")[k]) for k in range(len(_PAIRS))]).alias("language_squares"),
    )
    both = sums.join(wide, ["language", "start"])
    return both.mapInPandas(
        invert, "grp string, start int, centre array<double>, inverse array<double>, log_determinant double"
    )


def _moments(n: int, sums, squares) -> tuple[np.ndarray, np.ndarray]:
    mean = np.array(sums, float) / n
    spread = np.zeros((_P, _P))
    for value, (i, j) in zip(squares, _PAIRS):
        spread[i, j] = spread[j, i] = value / n - mean[i] * mean[j]
    return mean, spread


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("grp", "language", "start").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(f"x{i}") for i in range(_P)]).alias("sums"),
        F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in _PAIRS]).alias("squares"),
    )


def _nearest_half(rows: DataFrame) -> DataFrame:
    """The rows of each group and start whose distance is at most the median, in steps of 1 %.

    Distances are put into logarithmic steps, so a group's median is found from
    counts of at most a few thousand steps.
    """
    step = F.floor(F.ln(F.greatest(F.col("distance"), F.lit(1e-6))) * 100).cast("int")
    rows = rows.withColumn("step", step)
    middle = rows.groupBy("grp", "start").agg(F.percentile("step", F.lit(0.5)).alias("middle"))
    return join_small(rows, middle, ["grp", "start"]).where("step <= middle")


def _starts(vectors: DataFrame) -> DataFrame:
    """grp, start, centre, inverse: the medians of each group, and single documents of it, all with the least spread."""
    values = [F.col(f"x{i}").cast("double") for i in range(_P)]
    medians = F.array(*[F.percentile(f"x{i}", F.lit(0.5)) for i in range(_P)])
    documents = [F.min_by(F.array(*values), F.xxhash64(F.lit(k), *values)) for k in range(1, STARTS)]
    unit = [UNIT**2 / LEAST_SPREAD[i] ** 2 if i == j else 0.0 for i, j in _PAIRS]
    centres = vectors.groupBy("grp").agg(F.array(medians, *documents).alias("centres"))
    return centres.select("grp", F.posexplode("centres").alias("start", "centre"), F.array(*map(F.lit, unit)).alias("inverse"))


def _concentrated(vectors: DataFrame, estimate: DataFrame) -> DataFrame:
    """The estimates from the half of each group that is nearest to the present ones."""
    rows = join_small(vectors, estimate.select("grp", "start", "centre", "inverse"), "grp")
    return _estimates(_sums(_nearest_half(rows.withColumn("distance", _squared_distance()))), HALF_TO_WHOLE)


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """grp, centre, inverse: the MCD estimate of every group."""
    estimate = _starts(vectors)
    for _ in range(FIRST_STEPS):
        estimate = _concentrated(vectors, estimate)
    kept = F.min_by(F.struct("centre", "inverse", "log_determinant"), F.struct("log_determinant", "start"))
    estimate = estimate.groupBy("grp").agg(kept.alias("kept")).select("grp", F.lit(0).alias("start"), "kept.*").checkpoint()
    for _ in range(MOST_STEPS):
        before, estimate = estimate, _concentrated(vectors, estimate).checkpoint()
        falls = before.select("grp", F.col("log_determinant").alias("before")).join(estimate, "grp")
        if (falls.agg(F.max(F.col("before") - F.col("log_determinant"))).first()[0] or 0) <= SMALLEST_FALL:
            break
    return estimate.select("grp", "centre", "inverse")


def judge(counts: DataFrame, estimate: DataFrame) -> DataFrame:
    """The counts with base_failed, distance (null where base_failed) and kept.

    A group without an estimate has no document that passes the base rules.
    """
    rows = counts.withColumns(
        {
            "base_failed": base_failed(),
            "grp": F.to_json(F.struct("lang", "source")),
            "weight": F.col("n_words") / (F.col("n_words") + HALF_WEIGHT_WORDS),
        }
    )
    for i, sql in enumerate(FEATURES.values()):
        rows = rows.withColumn(f"x{i}", F.when(~F.col("base_failed"), F.round(F.expr(sql) / UNIT)))
    rows = join_small(rows, estimate, "grp", "left").withColumn("distance", _squared_distance())
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True))
    return rows.withColumn("kept", kept).select(*counts.columns, "base_failed", "distance", "kept")


def quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, text counts, base_failed, distance and kept for every row of the documents table.

    Null texts count as empty and fail the base rules. Null languages and sources
    form groups of their own. Equal rows get equal verdicts.
    """
    counts = stored(document_counts(read_table(spark, tables_dir, "documents"), ["doc_id"]), "quality-counts")
    judged = judge(counts, robust_estimates(stored(_vectors(counts), "quality-vectors")))
    return judged.select("row.doc_id", *COUNTS, "base_failed", "distance", "kept")


def without_outliers(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    estimate = robust_estimates(stored(_vectors(document_counts(docs, [])), "quality-vectors"))
    return judge(document_counts(docs, docs.columns), estimate).where("kept").select("row.*")
