"""Runs of repeated words against a search over every period."""

import random

from tests.llm.rows import documents
from trafficlake.llm.periodic_runs import periodic_runs, runs_of_texts


def brute_force(words, min_words=1):
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, 4 * period):
                found.setdefault((start, length), period)  # smaller periods come first
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def made_up_words(r):
    """Random words of a small alphabet, often with a passage that repeats."""
    letters = r.choice(["a", "ab", "abcdef"])
    words = r.choices(letters, k=r.randint(0, 40))
    if r.random() < 0.6:
        passage = r.choices("ab", k=r.randint(1, 30))
        words += (passage * 8)[: r.randint(0, 8 * len(passage))] + r.choices(letters, k=r.randint(0, 9))
    return words


def test_runs():
    r = random.Random(1)
    for _ in range(1500):
        texts = [made_up_words(r) for _ in range(r.randint(1, 4))]
        assert runs_of_texts(texts, 1) == [brute_force(w) for w in texts]


def test_collapsed_texts(spark):
    r = random.Random(2)
    texts = [made_up_words(r) for _ in range(200)] + [["x", "y"] * 150_000]
    docs = documents(spark, [(i, "\n ".join(w), "s") for i, w in enumerate(texts)])
    for row in periodic_runs(docs).collect():
        words = texts[row.doc_id]
        expected = brute_force(words, 6) if len(words) < 1000 else [(0, 300_000, 2)]
        assert [tuple(x) for x in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
