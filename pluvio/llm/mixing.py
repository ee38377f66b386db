"""Mixing sources to target weights, by thresholds on a hash of each document.

Each source has a target number of words. Below its own size, the mix takes the
documents whose hash lies under a threshold; above it, all documents once and
those under a threshold a second time. As thresholds grow with targets, a smaller
budget always takes a subset of a larger one.

A threshold is found without sorting documents: sum the words of each source by
the leading bits of the hash, find the bucket in which the running sum passes the
target, and divide only this bucket by the next bits, until it can't be divided.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.llm.tables import read_table, stored, text_digest, text_or_empty
from pluvio.llm.words import WORD_PATTERN
from pluvio.plans.shared import join_small

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix, as a share of all words.
BUDGET = 1.5
#: No document is taken more often.
MOST_COPIES = 2
#: Bits of the hash that one histogram divides by, and bits of the whole hash.
BITS, HASH_BITS = 16, 48


def sized(docs: DataFrame) -> DataFrame:
    """The documents with their number of words and a hash of id and text."""
    digest = F.xxhash64(F.col("doc_id"), text_digest())
    return docs.withColumns(
        {
            "size": F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long"),
            "hash": F.shiftrightunsigned(digest, 64 - HASH_BITS),
        }
    )


def targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """source, source_size and target of every source.

    The budget is shared by weight, and what a source can't give in MOST_COPIES
    copies is shared again by weight among the others. This ends with one level L
    such that every target is the smaller of weight * L and the source's limit:
    with the sources in order of limit / weight, L follows from the first that
    stays under its limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * MOST_COPIES)
    order = Window.orderBy(F.expr("limit / weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    given = F.coalesce(F.sum("limit").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) * budget - given) / F.sum("weight").over(onward)
    sources = sources.withColumn("level", level).withColumn("free", F.expr("limit / weight >= level"))
    level = F.max(F.when(F.col("free"), F.col("level"))).over(everything)
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.coalesce(level, F.lit(float("inf"))))
    return sources.select("source", "source_size", target.alias("target"))


def thresholds(sizes: DataFrame, goals: DataFrame) -> DataFrame:
    """source and threshold: documents with a smaller hash hold about ``goal`` words.

    The hash value at the boundary goes to the side that is nearer to the goal.
    """
    open_sources = goals.select("source", "goal", F.lit(0).cast("long").alias("prefix"))
    for used in range(0, HASH_BITS, BITS):
        rest = HASH_BITS - used - BITS
        part = F.shiftrightunsigned("hash", rest)
        rows = sizes.withColumn("bucket", part).withColumn("above", F.shiftrightunsigned("hash", rest + BITS))
        if used:
            rows = _join_sources(rows, open_sources.select("source", "prefix")).where("above = prefix")
        counts = rows.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        passed = counts.withColumn("upto", running)
        passed = _join_sources(passed, open_sources.select("source", "goal")).where("upto > goal")
        found = F.min_by(F.struct("bucket", (F.col("upto") - F.col("size")).alias("before"), "size"), "bucket")
        edge = passed.groupBy("source", "goal").agg(found.alias("edge"))
        open_sources = stored(
            edge.select(
                "source",
                (F.col("goal") - F.col("edge.before")).alias("goal"),
                F.col("edge.bucket").alias("prefix"),
                F.col("edge.size").alias("size"),
            ),
            "mix-thresholds",
        )
    threshold = F.col("prefix") + F.when(F.col("goal") * 2 > F.col("size"), 1).otherwise(0)
    return open_sources.select("source", threshold.alias("threshold"))


def _join_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """An inner join on source in which null matches null."""
    key = {"_source": F.to_json(F.struct("source"))}
    return join_small(rows.withColumns(key), sources.withColumns(key).drop("source"), "_source").drop("_source")


def mixing_plan(sizes: DataFrame) -> DataFrame:
    """For every source: source_size, target, whole (copies of all its documents) and threshold."""
    goals = targets(sizes).withColumn("whole", F.expr("if(source_size > 0, floor(target / source_size), 0)"))
    goals = stored(goals.withColumn("goal", F.expr("target - whole * source_size")), "mix-targets")
    edges = thresholds(sizes, goals.where("source_size > 0")).withColumnRenamed("source", "_name")
    return goals.join(edges, goals["source"].eqNullSafe(edges["_name"]), "left").drop("_name", "goal")


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The sized documents with source_size, target and copies (0 to MOST_COPIES).

    Rows that agree in id and text are taken alike, so a source is within one such
    group of its target. Documents without words are never taken.
    """
    under = F.coalesce(F.col("hash") < F.col("threshold"), F.lit(False)).cast("int")
    copies = F.when(F.col("size") > 0, F.least(F.col("whole") + under, F.lit(MOST_COPIES))).otherwise(0)
    return _join_sources(docs, plan).withColumn("copies", copies.cast("int")).drop("whole", "threshold")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, size, source_size, target and taken words for every row of the documents table."""
    docs = sized(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "size", "hash")
    docs = stored(docs, "mix-sizes")
    taken = F.col("size") * F.col("copies")
    return mix(docs, mixing_plan(docs)).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, a row for each copy, with the columns they came with."""
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = sized(docs.select(row, "doc_id", "text", "source")).select("row", "source", "size", "hash")
    plan = mixing_plan(stored(rows.drop("row"), "mix-sizes"))
    return mix(rows, plan).select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")
