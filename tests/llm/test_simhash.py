"""SimHash groups against all pairs compared. All documents are made up for these tests."""

import random
import re

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from pluvio.llm import simhash
from pluvio.llm.words import WORD_PATTERN

TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain_fingerprint(text):
    words = re.findall(WORD_PATTERN, (text or "").translate(TO_LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints):
    """The smallest position that each position reaches by links."""
    group = list(range(len(fingerprints)))
    for i, a in enumerate(fingerprints):
        for j, b in enumerate(fingerprints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def made_texts():
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "One", "one two", "É x\x0by Z", "a b c", "A\tb c", "a b c a b c"]
    for _ in range(25):
        text = rng.choices(["fern", "moss", "Über", "rain", "x", "stone", "9"], k=rng.choice([4, 40, 700]))
        texts += [" ".join(text), " ".join(text[:-1] + ["end"]), " ".join(text).upper()]
    return texts


def test_fingerprints():
    texts = made_texts()
    assert simhash.fingerprints(pa.array(texts)).tolist() == [plain_fingerprint(t) for t in texts]
    assert len(simhash.fingerprints(pa.array([], pa.string()))) == 0


def test_groups_of_documents(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint int")
    found = {row.doc: row for row in simhash.fingerprint_groups(docs.repartition(3)).collect()}
    expected = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == expected
    assert [found[i].smallest for i in range(len(texts))] == plain_groups(expected)
    assert simhash.fingerprint_groups(docs.where("false")).count() == 0


def test_rows_without_ids_and_repeated_rows(spark, scratch):
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "quite another text here")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    found = simhash.simhash_groups(spark, scratch).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert all(len(r.fingerprint) == 16 for r in found)


@pytest.mark.parametrize("together", [0, 3, 1000])
def test_links_reach_all_that_differ_in_two_bits(spark, monkeypatch, together):
    monkeypatch.setattr(simhash, "TOGETHER", together)
    rng = random.Random(together)
    numbers = {rng.getrandbits(64) for _ in range(40)}
    for _ in range(400):  # crowded neighbourhoods, and pairs that differ in three bits
        number = rng.choice(sorted(numbers))
        for _ in range(rng.choice([1, 2, 3])):
            number ^= 1 << rng.randrange(64)
        numbers.add(number)
    numbers = sorted(numbers)
    signed = [(n - (1 << 64) if n >> 63 else n,) for n in numbers]
    links = simhash.links(spark.createDataFrame(signed, "fingerprint bigint")).collect()
    at = {s: i for i, (s,) in enumerate(signed)}
    group = list(range(len(numbers)))
    for a, b in links:
        assert (numbers[at[a]] ^ numbers[at[b]]).bit_count() <= 2
        old, new = group[at[a]], group[at[b]]
        group = [min(old, new) if g in (old, new) else g for g in group]
    assert group == plain_groups(numbers)
