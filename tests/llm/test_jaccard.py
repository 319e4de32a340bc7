"""The Jaccard join against brute force over all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.rows import documents
from trafficlake.llm import jaccard_join


def made_up_groups(seed=3):
    """Random texts of many lengths, most in groups of slightly changed copies."""
    r = random.Random(seed)
    texts = [None, "", " \t"]
    for length in (2, 3, 8, 11, 12, 20, 40, 90, 200, 700):
        for copies in (1, 5, 25):
            base = [r.choice("abcdefghijklmnopqrst") * r.randint(1, 3) for _ in range(length)]
            for _ in range(copies):
                words = list(base)
                for _ in range(r.randint(0, max(1, length // 40))):
                    at = r.randrange(len(words))
                    words[at : at + r.randint(0, 1)] = [r.choice("UVWXYZuvwxyz")]
                texts.append("  ".join(words))
    r.shuffle(texts)
    return texts


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute_force(texts, k, percent):
    sets, root = [shingles(t, k) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("k,percent,block", [(3, 90, 4_000_000), (3, 90, 3000), (5, 80, 4_000_000)])
def test_components(spark, monkeypatch, k, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    texts = made_up_groups()
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    rows = jaccard_join.similar_texts(docs, k, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts, k, percent)


def test_regions_split_by_pivots():
    """Many groups in one region are told apart by pivots, and every group stays whole."""
    r = np.random.default_rng(1)
    groups = [r.integers(0, 2**63, 200).astype(np.uint64) for _ in range(40)]
    sets = [np.unique(np.append(g[k:], r.integers(0, 2**63, 3).astype(np.uint64))) for g in groups for k in range(6)]
    region = jaccard_join.Region(list(range(len(sets))), sets, 90)
    region.join(np.arange(len(sets)))
    assert [len({int(x) for x in region.root[i : i + 6]}) for i in range(0, len(sets), 6)] == [1] * 40
    assert len(set(region.root.tolist())) == 40 and len(region.links) == 40 * 5
