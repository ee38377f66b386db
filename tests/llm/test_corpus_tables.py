"""URL rules, source mixing and training order on small made-up tables."""

import os
import re
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor

from pluvio.llm import mixing, pieces, training_order, url_rules
from pluvio.llm.tables import stored


def expected_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [
        (len(r.key), r.key, r.verdict)
        for r in url_rules.RULES
        if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)
    ]
    return (host, path) + (max(fits)[1:] if fits else (None, "allow"))


def test_url_rules(spark):
    hosts = ["example.com", "www.Example.com", "a.b.example.com", "notexample.com", "x.net", "net", "com", "", "Ä.com."]
    paths = ["", "/", "/en/", "/en/1?x=/es/", "/es/a#b", "/fr/", "/e", "?q=/en/", "//en/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme/en/", "a://b://example.com/en/"]
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    found = url_rules.filter_urls(pages, url_rules.RULES).select("url", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, found)) == Counter((u, *expected_verdict(u)) for u in urls)
    assert url_rules.filter_urls(pages.where("false"), url_rules.RULES).count() == 0


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(20000).selectExpr("cast(id as string) as key", "id % 50 = 0 as listed").cache()
    cascade = url_rules.build_cascade(keys)
    assert keys.where(url_rules.is_listed(keys["key"], cascade) != keys["listed"]).count() == 0
    assert sum(level.bits for level in cascade) < 20 * 400


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 5}" if i % 11 else None) for i in range(3000)]
    rows += [(None, "a b", "s1"), (7, None, "s1"), (8, "", "s2")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id bigint, text string, source string, hash int, row string")
    sizes = stored(mixing.sized(docs).select("doc_id", "source", "size", "hash"), "sizes")
    mixed = mixing.mix(sizes, mixing.mixing_plan(sizes)).collect()
    assert len(mixed) == len(rows)
    size, taken, target = Counter(), Counter(), {}
    for row in mixed:
        size[row.source] += row["size"]
        taken[row.source] += row["size"] * row.copies
        target[row.source] = row.target
    goals = dict.fromkeys(size, 0.0)
    names = sorted(n for n in size if n is not None) + [None]
    weight = {name: (3, 1, 2)[k % 3] for k, name in enumerate(names)}
    left, open_names = 1.5 * sum(size.values()), set(names)
    while left > 1e-6 and open_names:  # share by weight, and again what sources can't give
        share = left / sum(weight[n] for n in open_names)
        for n in open_names:
            goals[n] += share * weight[n]
        left = sum(max(0, goals[n] - 2 * size[n]) for n in open_names)
        goals = {n: min(g, 2 * size[n]) for n, g in goals.items()}
        open_names = {n for n in open_names if goals[n] < 2 * size[n]}
    for name in names:
        assert abs(target[name] - goals[name]) < 1e-6
        assert abs(taken[name] - target[name]) <= 7
    documents = mixing.mixed_documents(docs)
    assert documents.columns == docs.columns and documents.count() == sum(row.copies for row in mixed)
    assert mixing.mixed_documents(docs.where("false")).count() == 0


def test_slots_are_a_permutation():
    for n in (1, 2, 3, 17, 1000, 4097):
        assert sorted(training_order.slots(np.arange(n), n, 7)) == list(range(n))
    assert (training_order.slots(np.arange(1000), 1000, 7) != training_order.slots(np.arange(1000), 1000, 8)).any()


def test_shards_hold_every_document_in_training_order(spark, scratch):
    texts = [b"", None, b"x" * 950] + [f"text {i} ".encode() * (i % 9) for i in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, ids binary").repartition(3)
    cut = stored(training_order.sequences(docs, 100, b"\xff"), "sequences")
    in_order = training_order.in_training_order(*training_order.with_slots(cut, 5, 40))
    ordered = stored(in_order, "ordered")
    shards = training_order.write_shards(in_order, f"file://{scratch}/shards")
    data = b"".join(open(row.path, "rb").read() for row in shards.orderBy("shard").collect())
    rows = ordered.orderBy("slot").collect()
    assert [row.slot for row in rows] == list(range(len(rows)))
    assert data == b"".join(bytes(row.ids) for row in rows)
    packed = training_order.packed_by_shard(cut, 5, 40)
    again = training_order.write_shards(packed, f"file://{scratch}/again", packed=100)
    assert data == b"".join(open(row.path, "rb").read() for row in again.orderBy("shard").collect())
    assert [row.sequences for row in again.orderBy("shard").collect()] == [row.sequences for row in shards.orderBy("shard").collect()]
    found = Counter()
    for part in {row.part for row in cut.collect()}:
        stream = b"".join(bytes(r.ids)[: r.n_bytes] for r in cut.where(f"part = {part}").orderBy("at").collect())
        found.update(stream.split(b"\xff")[:-1])
    assert found == Counter(t or b"" for t in texts)
    owners = {i for row in rows for i in row.doc_ids}
    assert owners == set(range(len(texts)))


def test_sequences_take_less_disk_on_the_way_to_shards(spark, scratch):
    # Made-up ids of two bytes, the common ones more often.
    rng = np.random.default_rng(4)
    texts = [(rng.geometric(0.01, 3000) % 30_000).astype("<u2").tobytes() for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, ids binary").repartition(2)
    cut = stored(training_order.sequences(docs), "sequences", **training_order.STORING)
    files = sum(os.path.getsize(path.removeprefix("file://")) for path in cut.inputFiles())
    moved = sum(len(row.ids) for row in training_order.packed_by_shard(cut).select("ids").collect())
    plain = cut.count() * training_order.LENGTH
    assert files < 0.7 * plain and moved < 0.7 * plain


def test_training_order_writes_the_ids_of_pieces(spark, scratch):
    # Made-up documents.
    texts = [None, "", "One more text.", "</s> \u6f22\u5b57"] + [f"Text {i} of many words. " * i for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = training_order.training_order(spark, scratch).orderBy("slot").collect()
    data = b"".join(open(path, "rb").read() for path in sorted({row.path for row in rows}))
    assert data == b"".join(bytes(row.ids) for row in rows)
    assert len(data) == len(rows) * training_order.LENGTH

    model = SentencePieceProcessor(model_file=pieces.model_path())
    expected = Counter(tuple(model.encode(text or "")) for text in texts)
    encode, end = training_order.piece_ids(pieces.model_path())
    encoded = [ids for batch in encode(iter(docs.toArrow().to_batches())) for ids in batch.column("ids").to_pylist()]
    assert Counter(tuple(np.frombuffer(ids, "<u2").tolist()) for ids in encoded) == expected
    assert end == model.eos_id().to_bytes(2, "little")
    ids = Counter(np.frombuffer(b"".join(bytes(row.ids)[: row.n_bytes] for row in rows), "<u2").tolist())
    assert ids == Counter(i for text in texts for i in [*model.encode(text or ""), model.eos_id()])
    last = [np.frombuffer(bytes(row.ids)[row.n_bytes :], "<u2") for row in rows]
    assert any(map(len, last)) and all((filling == model.eos_id()).all() for filling in last)
