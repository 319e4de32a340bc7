"""Exact and near duplicates against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import documents
from trafficlake.llm import exact_dedup, simhash
from trafficlake.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(n=300, seed=5):
    """Random texts with exact copies, copies in other case and slightly changed copies."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdeéÖ", k=r.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(r.choices(vocabulary, k=r.choice([0, 1, 3, 4, 60, 200]))) for _ in range(n // 2)]
    while len(texts) < n:
        words = r.choice(texts).split(" ")
        if r.random() < 0.7:
            words[r.randrange(len(words))] = r.choice(vocabulary)
        texts.append(" ".join(words).upper() if r.random() < 0.2 else "  ".join(words))
    return texts


@pytest.mark.parametrize("capacity", [1, 16, 16384])
def test_exact_duplicates(spark, capacity):
    texts = made_up_texts()
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(lower(t), []).append(i)
    rows = exact_dedup.exact_duplicates(docs, capacity).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = lower(texts[row.doc_id])
        assert (row.keep_id, row.group_size, row.kept) == (max(groups[text]), len(groups[text]), row.doc_id == max(groups[text]))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_directory_splits_full_buckets(spark):
    keys = spark.range(2000).selectExpr("xxhash64(id) AS key")
    directory = exact_dedup.build_directory(keys, 100)
    held = keys.withColumn("cell", exact_dedup.cell()).join(directory, "cell").groupBy("bucket", "depth").count().collect()
    assert sum(r["count"] for r in held) == 2000 and max(r["count"] for r in held) <= 100
    assert len({r.depth for r in held}) > 1 and directory.count() == 2**exact_dedup.MAX_DEPTH


@pytest.mark.parametrize("colliding", [False, True])
def test_later_batch_is_checked_against_the_stored_index(spark, tmp_path, monkeypatch, colliding):
    if colliding:  # texts of one length share a key and are told apart along its chain
        monkeypatch.setattr(exact_dedup, "hash_key", lambda text: F.xxhash64(F.length(text)))
    texts = made_up_texts()
    index = str(tmp_path / "index")
    first = documents(spark, [(i, t, "s") for i, t in enumerate(texts[:200])])
    found = exact_dedup.exact_duplicates(first, 16, index).collect()
    last = {lower(t): i for i, t in enumerate(texts[:200])}
    assert {r.doc_id: r.keep_id for r in found} == {i: last[lower(t)] for i, t in enumerate(texts[:200])}
    later = [*texts[150:], None, texts[0].upper(), "a text that no batch held before"]
    rows = exact_dedup.known_texts(documents(spark, [(1000 + i, t, "s") for i, t in enumerate(later)]), index).collect()
    assert {r.doc_id: r.known_id for r in rows} == {1000 + i: last.get(lower(t)) for i, t in enumerate(later)}
    assert len(rows) == len(later) and all(r.known == (r.known_id is not None) for r in rows)


def test_lookup_reads_only_the_buckets_it_needs(spark, tmp_path):
    index = str(tmp_path / "index")
    docs = documents(spark, [(i, f"text {i}", "s") for i in range(500)])
    exact_dedup.exact_duplicates(docs, 10, index).collect()
    folders = sorted((tmp_path / "index" / "buckets").glob("bucket=*"))
    key = spark.sql("SELECT xxhash64('text 7') AS key")
    needed = exact_dedup.in_buckets(key, index).first().bucket
    for folder in folders:
        if folder.name != f"bucket={needed}":
            folder.rename(tmp_path / folder.name)
    found = exact_dedup.known_texts(documents(spark, [(900, "TEXT 7", "s")]), index).collect()
    assert len(folders) > 50 and [(r.doc_id, r.known_id) for r in found] == [(900, 7)]


def brute_fingerprint(text):
    words = WORDS.findall(lower(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values, ids, max_bits):
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits:
                root[find(i)] = find(j)
    smallest = {}
    for i, doc in enumerate(ids):
        smallest[find(i)] = min(doc, smallest.get(find(i), doc))
    return {doc: smallest[find(i)] for i, doc in enumerate(ids)}


def test_simhash_components(spark):
    texts = made_up_texts()
    ids = list(range(1000, 1000 + len(texts)))
    random.Random(1).shuffle(ids)
    values = [brute_fingerprint(t) for t in texts]
    expected = brute_components(values, ids, 4)
    rows = simhash.simhash_components(documents(spark, [(i, t, "s") for i, t in zip(ids, texts)])).collect()
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in rows}
    assert found == {i: (f"{v:016x}", expected[i]) for i, v in zip(ids, values)}


def test_long_text_is_hashed_whole():
    text = " ".join(str(i * 7919 % 1000) for i in range(900_000))
    words = text.split()
    short = simhash.fingerprint(text.encode(), 4)
    hashes = b"".join(xxhash.xxh64_digest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3))
    bits = simhash.count_bits(hashes)
    assert short == int("".join("1" if 2 * b > len(words) - 3 else "0" for b in bits), 2)


@pytest.mark.parametrize("block", [10, 50_000])
@pytest.mark.parametrize("scale", [1, 10_000])
def test_links_lose_no_connection(spark, monkeypatch, block, scale):
    """Dense clusters and far points; a large corpus's plan (fewer, longer parts) finds the same."""
    r = random.Random(3)
    centres = [r.getrandbits(64) for _ in range(6)]
    values = list({c ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 6))) for c in centres for _ in range(50)})
    plan = simhash.plan_parts
    monkeypatch.setattr(simhash, "plan_parts", lambda n, t, k: plan(n * scale, t * scale, k))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    nodes = spark.createDataFrame([(v,) for v in signed], "fp long")
    roots = {x.node: x.root for x in connected_components(simhash.find_links(nodes, 4, block)).collect()}
    assert {v: roots.get(v, v) for v in signed} == brute_components(values, signed, 4)


def test_thresholds_cover_the_distance():
    together = np.full((64, 64), 25.0) + np.diag(np.full(64, 25.0))
    for n in (100, 10**6, 10**10):
        plan = simhash.plan_parts(n, together * n / 100, 4)
        widths = [max(c.bit_count() for c in changes) for _, changes in plan]
        assert sum(w + 1 for w in widths) == 5


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}
