"""Groups of near copies: a Jaccard join on word shingles with rare-first prefixes.

A document's set holds its distinct shingles of five words. Two documents are linked
if their sets share at least four fifths of their union, and groups are what links
connect. All sets are put in one order with rare shingles first. Two successive
shingles of a set are a step. Linked sets share at least four shingles for each one
that only one of them has, so somewhere two shared shingles have no other between them
in either set: linked sets share a step, and do so within their prefixes, the first two
fifths of each. Documents that only quote the same passage share many shingles but
hardly a step, since their own shingles come in between; so they seldom meet.

Copies with equal sets are one node. For near copies not all pairs are formed: in
each group that meets in a step, all are first compared with the one that looks
most like the origin, whose prefix shares most steps with others. After that only
pairs are compared that these links leave in different components. This finds the
same components as comparing all pairs.

For these pairs the shingles of the nodes that are left are counted, and put in order
again with the rarest first. Linked sets share a shingle within the first fifth of each.
Candidates are dropped by the sizes of their sets (length), by how many shingles can
still be shared after the position where they met (position), and by a lower bound of
their difference (suffix). Each pair that is left is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from xxhash import xxh64_intdigest

from pluvio.llm.common_runs import common_runs
from pluvio.llm.components import components
from pluvio.llm.tables import id_or_last, id_or_null, join_measured, read_table, rows_that_stay, stored, text_key
from pluvio.llm.words import Words, release_memory, run_hashes, slices

#: Words of a shingle, and the least similarity of linked sets in percent.
SHINGLE, SIMILARITY = 5, 80
#: 64-bit words of the sketch that travels with every shared shingle, for the suffix filter; longer ones, of one to two
#: bits for each shingle of the set, are looked up for the pairs it leaves.
SHORT_SKETCH = 4
#: Comparisons with one set that are made in the same task.
TOGETHER = 256


def shingle_sets(texts: pa.Array, common: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as numbers, in the order of the prefixes.

    A text of fewer words is one shingle; one without words has none. ``common`` holds
    the hashes of common shingles, the rarest first; these come last.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    order = run_hashes(hashes, SHINGLE) >> np.uint64(1)
    if len(common) and len(order):
        at = np.argsort(common)
        found = np.searchsorted(common[at], run_hashes(hashes, SHINGLE))
        found[found == len(common)] = 0
        match = common[at][found] == run_hashes(hashes, SHINGLE)
        order[match] = np.uint64(1 << 63) + at[found[match]].astype(np.uint64)
    for start, stop in zip(words.first[:-1], words.first[1:]):
        if stop - start >= SHINGLE:
            yield np.unique(order[start : stop - SHINGLE + 1])
        elif stop > start:
            yield run_hashes(hashes[start:stop], stop - start) >> np.uint64(1)
        else:
            yield order[:0]


def prefix_length(n: int) -> int:
    """Steps of a set of n shingles among which is the first one that it shares with any linked set.

    A shingle that only this set has breaks two of its steps, one that only the other has breaks one.
    """
    return 2 * n * (100 - SIMILARITY) // 100 + 1


def prefix_steps(shingles: np.ndarray) -> np.ndarray:
    """Hashes of the steps in the prefix of a set."""
    return run_hashes(shingles[: prefix_length(len(shingles)) + 1], 2)


def sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """Bits that tell for each part of all shingles whether the set has an odd number of them.

    Two sketches differ in at most as many bits as the sets differ in shingles.
    """
    odd = np.bincount((shingles % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch_words(n: int) -> int:
    """64-bit words of the long sketch of n shingles: a power of two, so that a sketch can be folded to half its length."""
    return max(SHORT_SKETCH, 1 << (max(n - 1, 0) // 64).bit_length())


def prefixes(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """doc, key, n, node, and the prefix and sketches of every document's set.

    Documents with equal sets have the same node. Within a slice of texts only the
    first of them carries the prefix.
    """

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, nodes, heads, short, sketches, seen = [], [], [], [], [], set()
            for shingles in shingle_sets(batch.column("text"), common):
                node = xxh64_intdigest(shingles.tobytes()) - (1 << 63)
                new = len(shingles) and node not in seen
                seen.add(node)
                sizes.append(len(shingles))
                nodes.append(node)
                heads.append(prefix_steps(shingles).view(np.int64) if new else None)
                short.append(sketch(shingles, SHORT_SKETCH) if new else None)
                sketches.append(sketch(shingles, sketch_words(len(shingles))) if new else None)
            columns = {"doc": batch.column("doc"), "key": batch.column("key")}
            columns |= {"n": pa.array(sizes, pa.int32()), "node": pa.array(nodes, pa.int64())}
            for name, values in (("prefix", heads), ("short_sketch", short), ("sketch", sketches)):
                columns[name] = pa.array(values, pa.list_(pa.int64()))
            del heads, short, sketches
            yield pa.RecordBatch.from_pydict(columns)
            del columns, values
            release_memory()

    arrays = "prefix array<bigint>, short_sketch array<bigint>, sketch array<bigint>"
    schema = f"doc bigint, key bigint, n int, node bigint, {arrays}"
    return docs.select("doc", "key", "text").mapInArrow(prepare, schema)


def shared_postings(sets: DataFrame) -> DataFrame:
    """step, node, n, at of the prefix steps that several nodes have.

    rest: how many steps of its prefix the node has alone.
    """
    rows = sets.where("prefix is not null").select("node", "n", F.posexplode("prefix").alias("at", "step"))
    group = Window.partitionBy("step")
    rows = rows.withColumns({"lowest": F.min("node").over(group), "highest": F.max("node").over(group)})
    shared = rows.where("lowest != highest").select("step", "node", "n", "at").distinct()
    shared = stored(shared, "shared-steps")
    counts = shared.groupBy("node", "n").agg(F.count(F.lit(1)).alias("shared"))
    prefix = F.floor(F.col("n") * (2 * (100 - SIMILARITY)) / 100) + 1
    return join_measured(shared, stored(counts.select("node", (prefix - F.col("shared")).alias("rest")), "rests"), ["node"])


def _may_link() -> Column:
    """Length and position filter for two postings (a, n_a, at_a) and (b, n_b, at_b) of one shingle."""
    n_a, n_b, at_a, at_b = map(F.col, ("n_a", "n_b", "at_a", "at_b"))
    most = F.least(at_a, at_b) + 1 + F.least(n_a - at_a, n_b - at_b) - 1
    length = F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * SIMILARITY
    return length & (most * (100 + SIMILARITY) >= (n_a + n_b) * SIMILARITY)


def _in_pair_prefixes() -> Column:
    """Whether the shared shingle can be the first one that two linked sets of these sizes share.

    Linked sets share at least ``both`` shingles, all of which follow the first in both
    sets. For sets of like size this leaves little more than half of their prefixes.
    """
    n_a, n_b, at_a, at_b = map(F.col, ("n_a", "n_b", "at_a", "at_b"))
    both = F.ceil((n_a + n_b) * SIMILARITY / (100 + SIMILARITY))
    return (at_a + both <= n_a) & (at_b + both <= n_b)


def star_candidates(postings: DataFrame) -> DataFrame:
    """Pairs of each node with the node nearest to the origin of those that share a step."""
    centre = F.min(F.struct("rest", "node", "n", "at")).over(Window.partitionBy("step"))
    pairs = postings.withColumn("centre", centre).where("node != centre.node")
    pairs = pairs.selectExpr(
        "centre.node as a", "centre.n as n_a", "centre.at as at_a", "node as b", "n as n_b", "at as at_b"
    )
    return pairs.where(_may_link()).select("a", "b", "n_a", "n_b").distinct()


def open_nodes(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """node and component of the nodes that share a step with a node of another component."""
    rows = join_measured(postings, labels, ["node"], "left").withColumn("component", F.coalesce("component", "node"))
    of_step = Window.partitionBy("step")
    ends = {"lowest": F.min("component").over(of_step), "highest": F.max("component").over(of_step)}
    return rows.withColumns(ends).where("lowest != highest").select("node", "component").distinct()


def rare_postings(nodes: DataFrame) -> DataFrame:
    """shingle, node, n, at of the prefix shingles that nodes of several components have.

    ``nodes`` has node, component and all shingles. Here the order is by exact counts:
    first what only one component has, then by the number of nodes that have it. Variants
    of one text that differ too much have enough shingles of their own to fill their
    prefixes, and never meet.
    """
    rows = nodes.select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    rows = rows.repartition("shingle").distinct()
    group = Window.partitionBy("shingle")
    ends = {"lowest": F.min("component").over(group), "highest": F.max("component").over(group)}
    rows = rows.withColumns(ends | {"holders": F.count(F.lit(1)).over(group)}).where("lowest != highest")
    rows = rows.select("shingle", "node", "n", "holders")
    of_node = Window.partitionBy("node")
    follows = F.row_number().over(of_node.orderBy("holders", "shingle")) - 1
    rows = rows.withColumn("follows", follows).withColumn("several", F.count(F.lit(1)).over(of_node))
    rows = rows.withColumn("at", (F.col("n") - F.col("several") + F.col("follows")).cast("int"))
    return rows.where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * SIMILARITY / 100)).select("shingle", "node", "n", "at")


def cross_candidates(postings: DataFrame, labels: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a < b) of nodes that share a shingle, are in different components and pass the filters.

    One of the two is outside the largest component of the nodes with this shingle.
    All filters are part of the join, so that pairs they drop are never written.
    """
    rows = join_measured(postings, labels, ["node"], "left").withColumn("component", F.coalesce("component", "node"))
    of_shingle = Window.partitionBy("shingle")
    ends = {"lowest": F.min("component").over(of_shingle), "highest": F.max("component").over(of_shingle)}
    # The windows by shingle come first: rows that lie by shingle needn't move to be counted by component too.
    rows = rows.withColumns(ends).where("lowest != highest")
    of_component = F.count(F.lit(1)).over(Window.partitionBy("shingle", "component"))
    largest = F.max(F.struct("members", "component")).over(of_shingle)
    rows = rows.withColumn("members", of_component).withColumn("main", largest["component"] == F.col("component"))
    rows = stored(rows.select("shingle", "node", "n", "at", "component", "main"), "open-shingles")
    rows = join_measured(rows, sketches.select("node", F.col("short_sketch").alias("sketch")), ["node"])
    columns = ["node", "n", "at", "component", "main", "sketch"]
    left, right = (rows.select("shingle", *[F.col(c).alias(f"{c}_{end}") for c in columns]) for end in "ab")
    apart = "component_a != component_b and (main_b or node_a < node_b)"
    pairs = left.where("not main_a").join(right, "shingle").where(apart).where(_may_link() & _in_pair_prefixes())
    differ = F.expr(" + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(SHORT_SKETCH)))
    pairs = pairs.where(_small_difference(differ))
    ends = [F.struct(F.col(f"node_{end}").alias("node"), F.col(f"n_{end}").alias("n")) for end in "ab"]
    pairs = pairs.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
    return pairs.selectExpr("a.node as a", "b.node as b", "a.n as n_a", "b.n as n_b").distinct()


def _small_difference(differ: Column) -> Column:
    """Whether sets of n_a and n_b shingles can be linked if they differ in at least so many.

    Sets with similarity s differ in at most (1 - s) / (1 + s) of n_a + n_b shingles.
    """
    return differ * (100 + SIMILARITY) <= (F.col("n_a") + F.col("n_b")) * (100 - SIMILARITY)


def _different_bits(a: str, b: str) -> Column:
    """Bits in which two sketches differ, one of which may be twice as long as the other.

    The halves of a sketch joined by exclusive or are the sketch with half as many, larger parts.
    """
    words = F.least(F.size(a), F.size(b))

    def folded(name: str) -> Column:
        halves = F.slice(name, F.lit(1), words), F.slice(name, words + 1, words)
        return F.when(F.size(name) > words, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(name))

    bits = F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, n: total + n)


def _near_enough(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs whose sketches don't prove them too different. Their sizes differ by a fifth at most."""
    for end in ("a", "b"):
        pairs = join_measured(pairs, sketches.select(F.col("node").alias(end), F.col("sketch").alias(f"sketch_{end}")), [end])
    return pairs.where(_small_difference(_different_bits("sketch_a", "sketch_b"))).select("a", "b")


def with_shingles(nodes: DataFrame, docs: DataFrame, sets: DataFrame, common: np.ndarray) -> DataFrame:
    """The nodes and their shingles, cut again from the text of one document of each."""
    names = nodes.columns
    holder = sets.groupBy("node").agg(F.min(F.struct("doc", "key")).alias("holder"))
    held = stored(nodes.join(holder, "node").select("holder.*", *names), "set-holders")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [s.view(np.int64) for s in shingle_sets(batch.column("text"), common)]
            columns = {name: batch.column(name) for name in names}
            yield pa.RecordBatch.from_pydict(columns | {"shingles": pa.array(found, pa.list_(pa.int64()))})
            del found, columns
            release_memory()

    texts = join_measured(docs, held, ["doc", "key"]).select(*names, "text")
    return texts.mapInArrow(cut, StructType([*nodes.schema.fields, StructField("shingles", ArrayType(LongType()))]))


def compared(pairs: DataFrame, docs: DataFrame, sets: DataFrame, common: np.ndarray) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    The set of b is sent to that of a. Where very many are compared with one, they
    are spread over tasks, each of which gets the set of a too.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / TOGETHER).alias("parts"))
    visits = join_measured(pairs, stored(parts, "comparison-parts"), ["a"])
    visits = visits.select("a", F.col("b").alias("node"), F.pmod("b", "parts").alias("part"))
    visits = visits.union(visits.select("a", F.col("a").alias("node"), "part").distinct())
    visits = visits.groupBy("node").agg(F.collect_list(F.struct("a", "part")).alias("visits"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, mine = None, np.zeros(0, np.int64)
        for batch in batches:
            linked: list[tuple[int, int]] = []
            for a, node, shingles in zip(batch.column("a").to_pylist(), batch.column("node").to_pylist(), batch.column("shingles")):
                other = shingles.values.to_numpy()
                if node == a:
                    at, mine = a, other
                    continue
                assert at == a
                both = len(np.intersect1d(mine, other, assume_unique=True))
                if 100 * both >= SIMILARITY * (len(mine) + len(other) - both):
                    linked.append((a, node))
            ends = zip(*linked) if linked else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(e, pa.int64()) for e in ends], ["a", "b"])

    sent = with_shingles(visits, docs, sets, common)
    sent = sent.select(F.explode("visits").alias("visit"), "node", "shingles").select("visit.*", "node", "shingles")
    sent = sent.repartition("a", "part").sortWithinPartitions("a", "part", F.col("node") != F.col("a"))
    return sent.mapInArrow(compare, "a bigint, b bigint")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """doc, key, n and smallest (the smallest id of its group) of every document.

    Texts that are null or without words are alone. Null ids are the largest.
    """
    docs = docs.select(id_or_last().alias("doc"), text_key().alias("key"), "text")
    common = common_runs(docs, SHINGLE, lower=True)
    sets = stored(prefixes(docs, common), "shingle-sets")
    postings = stored(shared_postings(sets), "postings")
    sketches = sets.where("sketch is not null").groupBy("node").agg(
        F.first("short_sketch").alias("short_sketch"), F.first("sketch").alias("sketch")
    )
    sketches = stored(sketches.join(postings.select("node").distinct(), "node", "left_semi"), "sketches")

    def links(candidates: DataFrame) -> DataFrame:
        return stored(compared(candidates, docs, sets, common), "near-copies")

    with_centres = stored(_near_enough(star_candidates(postings), sketches), "candidate-pairs")
    to_centres = links(with_centres)
    labels = components(to_centres)
    rare = rare_postings(with_shingles(open_nodes(postings, labels), docs, sets, common))
    others = _near_enough(cross_candidates(stored(rare, "rare-shingles"), labels, sketches), sketches)
    done = with_centres.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    across = links(stored(others.join(done, ["a", "b"], "left_anti"), "candidate-pairs"))
    rows = join_measured(sets.select("doc", "key", "n", "node"), components(to_centres.union(across)), ["node"], "left")
    rows = rows.withColumn("component", F.coalesce("component", "node"))
    smallest = rows.where("n > 0").groupBy("component").agg(F.min("doc").alias("smallest"))
    rows = join_measured(rows, stored(smallest, "component-names"), ["component"], "left")
    return rows.select("doc", "key", "n", "component", F.coalesce("smallest", "doc").alias("smallest"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of the documents table.

    component_id is the smallest doc_id in the document's group, its own where it is
    linked with nothing, and null where no document of the group has an id.
    """
    groups = near_copy_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(
        id_or_null("doc").alias("doc_id"),
        F.col("n").cast("long").alias("n_shingles"),
        id_or_null("smallest").alias("component_id"),
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group, with the columns it came with.

    Documents without words are in no group and all stay.
    """
    groups = stored(near_copy_groups(docs), "near-copy-groups")
    first = groups.where("n > 0").groupBy("component").agg(F.min(F.struct("doc", "key")).alias("first"))
    groups = join_measured(groups, stored(first, "first-of-groups"), ["component"], "left")
    kept = (F.col("n") == 0) | (F.struct("doc", "key") == F.col("first"))
    # Rows that share id and text are the same document several times: one of them goes.
    repeats = groups.where("n > 0").groupBy("doc", "key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    decided = groups.select("doc", "key", kept.alias("kept")).union(repeats.select("doc", "key", F.lit(False)))
    return rows_that_stay(docs, decided, text_key(), "near-copy-decisions")
