"""URL filtering by allow and block rules, held in Bloom filter cascades.

A rule names a host, with all its subdomains, and the start of a path. The keys a
url could match are its host suffixes combined with its path prefixes. A cascade
says which keys are listed, without a join and without error:

* level 1 is a Bloom filter of the listed keys;
* level 2 holds the keys of the corpus that level 1 takes for listed by mistake;
* level 3 holds the listed keys that level 2 takes for mistakes; and so on, until
  a level makes no mistake over the corpus's complete set of keys.

Level 1 is sized so that its mistakes are about as many as the rules. The cascade
therefore needs a few bytes for each rule, however large the corpus is, and every
task gets it as part of the plan.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import read_table, stored


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def key(self) -> str:
        return self.host + self.path


ALLOW, BLOCK = "allow", "block"

#: English pages of example.com are blocked except for its main site; so are Spanish and French ones of all .net hosts.
RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]

#: A cascade halves its mistakes with each level, so this many levels are never reached.
MOST_LEVELS = 64


class Level(NamedTuple):
    """A Bloom filter: its number of bits, its number of hash functions and its 64-bit words."""

    bits: int
    hashes: int
    words: list[int]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a url; both empty for null and where ``://`` is missing."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def candidate_keys(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The keys of a url that have the shape of some rule, longest first.

    A shape is a number of host labels and a path length.
    """
    shapes = sorted({(rule.host.count(".") + 1, len(rule.path)) for rule in rules})
    keys = [
        F.when(
            (F.length(path) >= length) & (F.length(host) > 0),
            F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)),
        )
        for labels, length in shapes
    ]
    distinct = F.array_distinct(F.array_compact(F.array(*keys)))
    return F.array_sort(distinct, lambda a, b: F.length(b) - F.length(a))


def _positions(key: Column, seed: int, bits: int, hashes: int) -> list[Column]:
    digest = F.xxhash64(key, F.lit(seed))
    step = F.shiftrightunsigned(digest, 33)
    start = digest.bitwiseAND(F.lit(0x7FFFFFFF))
    return [(start + step * i) % bits for i in range(hashes)]


def _in_level(key: Column, seed: int, level: Level) -> Column:
    words = F.from_json(F.lit(json.dumps(level.words)), "array<bigint>")
    found = F.lit(True)
    for position in _positions(key, seed, level.bits, level.hashes):
        word = F.get(words, (position / 64).cast("int"))
        found = found & (F.call_function("getbit", word, (position % 64).cast("int")) == 1)
    return found


def _fill_level(keys: DataFrame, seed: int, n: int, error: float) -> Level:
    """A Bloom filter of the n keys with the given rate of mistakes."""
    hashes = max(1, round(-math.log2(error)))
    bits = 64 * math.ceil(max(1, n) * hashes / math.log(2) / 64)
    position = F.explode(F.array(*_positions(F.col("key"), seed, bits, hashes)))
    words = (
        keys.select(position.alias("bit"))
        .groupBy((F.col("bit") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("value"))
        .collect()
    )
    filled = dict(words)
    return Level(bits, hashes, [filled.get(i, 0) for i in range(bits // 64)])


def build_cascade(keys: DataFrame) -> list[Level]:
    """The cascade for ``keys(key, listed)``, which holds every key once."""
    keys = keys.select("key", "listed")
    counts = {row["listed"]: row["count"] for row in keys.groupBy("listed").count().collect()}
    inside, others = counts.get(True, 0), counts.get(False, 0)
    levels: list[Level] = []
    while inside and len(levels) < MOST_LEVELS:
        error = 0.5 if levels else min(0.5, 0.7 * inside / max(1, others))
        mine = len(levels) % 2 == 0
        level = _fill_level(keys.where(F.col("listed") == mine), len(levels), inside, error)
        keys = keys.where((F.col("listed") == mine) | _in_level(F.col("key"), len(levels), level))
        levels.append(level)
        others, inside = inside, keys.where(F.col("listed") != mine).count()
    return levels


def is_listed(key: Column, cascade: list[Level]) -> Column:
    """Whether a key of the corpus is listed."""
    listed = F.lit(False)
    for seed in reversed(range(len(cascade))):
        listed = _in_level(key, seed, cascade[seed]) & ~listed
    return listed


def filter_urls(pages: DataFrame, rules: Sequence[Rule], unlisted: str = ALLOW) -> DataFrame:
    """The pages with host, path, rule and verdict of their url.

    The longest rule that fits decides; a url that fits none gets ``unlisted`` and
    a null rule. Columns of the pages with these four names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    candidates = candidate_keys(F.col("host"), F.col("path"), rules)
    seen = pages.select(F.explode(candidates).alias("key")).distinct()
    listed = pages.sparkSession.createDataFrame([(rule.key, rule.verdict) for rule in rules], "key string, verdict string")
    universe = seen.select("key", F.lit(None).cast("string").alias("verdict")).union(listed)
    universe = stored(universe.groupBy("key").agg(F.max("verdict").alias("verdict")), "url-keys")
    cascades = {
        verdict: build_cascade(universe.withColumn("listed", F.coalesce(F.col("verdict") == verdict, F.lit(False))))
        for verdict in sorted({rule.verdict for rule in rules})
    }
    fits = F.filter(
        F.flatten(
            F.transform(
                candidates,
                lambda key: F.array(
                    *[
                        F.when(is_listed(key, cascade), F.struct(key.alias("rule"), F.lit(verdict).alias("verdict")))
                        for verdict, cascade in cascades.items()
                    ]
                ),
            )
        ),
        lambda fit: fit.isNotNull(),
    )
    pages = pages.withColumn("rule", F.get(fits, F.lit(0)))
    return pages.withColumns(
        {"rule": F.col("rule.rule"), "verdict": F.coalesce(F.col("rule.verdict"), F.lit(unlisted))}
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of the pages table."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
