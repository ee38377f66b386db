"""Near copies by SimHash fingerprints of 64 bits, found by pigeonring filtering.

A fingerprint has a bit set where more than half of the hashes of a document's
three-word shingles have it. Fingerprints that differ in at most two bits are linked,
and groups are what links connect.

The 64 bits are cut into a ring of segments. If two fingerprints differ in at most d
bits, then from one of the m segments on, every chain of k successive segments differs
in at most k * d / m bits. For the first segments of a chain this budget is below one,
so candidates are fingerprints that agree in them, which is an equality join. The
budgets of the longer chains drop most candidates before all bits are compared.

Documents with the same fingerprint are one node. Where very many fingerprints agree
in the same segments, their pairs aren't formed: each of them is listed under itself
and its 64 neighbours at one bit's distance, and those that meet there are linked. Two
fingerprints meet exactly when they differ in at most two bits, and at most 65 can meet
in one place, so this stays linear however large a group of near copies is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pluvio.llm.components import components
from pluvio.llm.tables import id_or_last, id_or_null, join_measured, read_table, stored
from pluvio.llm.words import Words, digests, slices

#: Words of a shingle, and the seed of its hash.
SHINGLE, SEED = 3, 42
#: Bits in which linked fingerprints may differ. The way for crowded segments relies on its being two.
DIFFERENT = 2
#: Segments of the ring.
SEGMENTS = 5
#: Fingerprints that agree in the first segments of a chain, up to which they are compared pair by pair.
TOGETHER = 64


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text. Letters A to Z count as lower case.

    A text of fewer than three words is one shingle; without words the fingerprint is zero.
    """
    words = Words(texts, lower=True)
    joined, at = words.joined()
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    starts = np.concatenate([words.runs(SHINGLE), words.first[short]])
    stops = np.concatenate([words.runs(SHINGLE) + SHINGLE, words.first[short + 1]])
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], stops[order]
    hashes = digests(joined, at[starts], at[stops] - 1, lambda shingle: xxh64_intdigest(shingle, SEED))
    text_of = words.text_of()[starts]
    having = np.zeros((len(texts), 64), np.int64)
    for k in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[k : k + (1 << 15), None].view(np.uint8), axis=1, bitorder="little")
        of = text_of[k : k + (1 << 15)]
        firsts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        having[of[firsts]] += np.add.reduceat(bits, firsts, axis=0, dtype=np.int64)
    most = 2 * having > np.bincount(text_of, minlength=len(texts))[:, None]
    return np.packbits(most, axis=1, bitorder="little").view(np.uint64).ravel()


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """doc and fingerprint (its 64 bits as a signed number) of every document; a null text has no words."""

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = fingerprints(batch.column("text")).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(found)], ["doc", "fingerprint"])

    return docs.select(id_or_last().alias("doc"), "text").mapInArrow(prepare, "doc bigint, fingerprint bigint")


def chain_masks() -> list[list[int]]:
    """For each segment, the bits of the chains of 1 to SEGMENTS segments that begin with it, as signed numbers."""
    cuts = [64 * i // SEGMENTS for i in range(SEGMENTS + 1)]
    segments = [(1 << stop) - (1 << start) for start, stop in zip(cuts, cuts[1:])]
    chains = []
    for first in range(SEGMENTS):
        ring = segments[first:] + segments[:first]
        masks = [sum(ring[: k + 1]) for k in range(SEGMENTS)]
        chains.append([m - (1 << 64) if m >> 63 else m for m in masks])
    return chains


def budget(segments: int) -> int:
    """Bits in which a chain of so many segments may differ."""
    return segments * DIFFERENT // SEGMENTS


def _within_budgets() -> Column:
    """Whether fingerprints a and b keep to the budget of every chain from segment ``chain`` on.

    The last of them covers all bits, which is the full comparison.
    """
    kept = F.lit(True)
    for k in range(SEGMENTS):
        if budget(k + 1):
            masks = F.array(*[F.lit(masks[k]).cast("long") for masks in chain_masks()])
            differ = F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(masks[F.col("chain")])
            kept &= F.bit_count(differ) <= budget(k + 1)
    return kept


def _node(fingerprint: str) -> Column:
    """A number for each fingerprint; near fingerprints get numbers far apart. No two share one."""
    return F.xxhash64(fingerprint)


def links(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all of the ``distinct(fingerprint)`` that differ in at most two bits."""
    agreeing = sum(budget(k + 1) == 0 for k in range(SEGMENTS))  # segments without a budget
    keys = [F.struct(F.lit(i).alias("chain"), F.col("fingerprint").bitwiseAND(masks[agreeing - 1]).alias("key"))
            for i, masks in enumerate(chain_masks())]
    listed = distinct.select(F.explode(F.array(*keys)).alias("place"), "fingerprint").select("place.*", "fingerprint")
    places = listed.groupBy("chain", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    listed = stored(join_measured(listed, stored(places, "agreeing-segments"), ["chain", "key"]), "agreeing-fingerprints")

    few = listed.where(F.col("n") <= TOGETHER)
    pairs = few.withColumnRenamed("fingerprint", "a").join(
        few.select("chain", "key", F.col("fingerprint").alias("b")), ["chain", "key"]
    )
    pairs = pairs.where("a < b").where(_within_budgets()).select("a", "b")

    crowded = listed.where(F.col("n") > TOGETHER).select("fingerprint").distinct()
    flips = F.expr("transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i))")
    met = crowded.select(F.explode(F.concat(F.array("fingerprint"), flips)).alias("meeting"), "fingerprint")
    met = met.groupBy("meeting").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1")
    stars = met.select(F.col("members")[0].alias("a"), F.explode("members").alias("b")).where("a != b")
    return pairs.union(stars).distinct()


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """doc, fingerprint and smallest (the smallest id of its group) of every document; null ids are the largest."""
    rows = stored(with_fingerprints(docs), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc").alias("first")), "distinct-fingerprints")
    linked = links(distinct).select(_node("a").alias("a"), _node("b").alias("b"))
    distinct = distinct.withColumn("node", _node("fingerprint"))
    named = join_measured(distinct, components(linked), ["node"], "left")
    named = stored(named.select("fingerprint", "first", F.coalesce("component", "node").alias("component")), "named")
    smallest = stored(named.groupBy("component").agg(F.min("first").alias("smallest")), "smallest-of-groups")
    named = stored(join_measured(named, smallest, ["component"]).select("fingerprint", "smallest"), "group-names")
    return join_measured(rows, named, ["fingerprint"])


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of the documents table.

    component_id is the smallest doc_id in the document's group, and null where no
    document of the group has an id. Repeated rows are each returned.
    """
    groups = fingerprint_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(
        id_or_null("doc").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        id_or_null("smallest").alias("component_id"),
    )
