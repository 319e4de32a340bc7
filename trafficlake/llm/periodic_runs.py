"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that spans at least ``MIN_PERIODS`` periods and can't be made longer.

Runs are found with string synchronising sets.  For each scale t = 1, 2, 4, ... a
position is selected when the hash of its t words, or of the t words that start t
words later, is the smallest hash from here to there.  The choice depends on the next
2t words only, so equal passages select equal positions, and every stretch of t places
inside a run with a period of t or more holds one.  Two selected positions with equal
next 2t words therefore propose their distance as a period, and comparing words left and
right of them gives the run.  Windows that repeat a period of t/4 or less would select
too many positions, so they are left out; they lie in runs found at a smaller scale, which
is where their periods come from.

The work is about n log(n)^2 for n words, on whole arrays.  Texts of a batch are laid end to
end with a unique mark between them, which no run can cross.

Defined results: a NULL text is an empty text, and a text without words has no runs and the
collapsed text ''.  Rows are judged one by one, so repeated rows and ids give repeated results.
Only doc_id and text are read; other columns don't matter and aren't returned.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PERIODS = 4
#: Bytes of text that are searched together; a longer text is searched alone.
BLOCK_BYTES = 1 << 21
RESULT = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit hash of two 64-bit hashes; their order counts."""
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0xD1B54A32D192ED03))
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each value and the ``width`` (a power of two) values after it."""
    low, reach = values, 1
    while reach < width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[:-1], values[width:])


def repeating_windows(n: int, runs: list, width: int) -> np.ndarray:
    """Marks each start of ``width`` words that lie in a known run of period width/4 or less."""
    edges = np.zeros(n + 1, np.int64)
    for start, end, period in runs:
        if MIN_PERIODS * period <= width <= end - start:
            edges[start] += 1
            edges[end - width + 1] -= 1
    return np.cumsum(edges[:-1]) > 0


def matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of ``a`` and ``b`` are equal."""
    done, step, n = 0, 32, min(len(a), len(b))
    while done < n:
        differ = a[done : min(done + step, n)] != b[done : min(done + step, n)]
        if differ.any():
            return done + int(np.argmax(differ))
        done, step = done + step, step * 2
    return n


def find_runs(words: np.ndarray, longest: int) -> list:
    """Sorted (start, end, period) of all runs in an array of word numbers.

    ``longest`` bounds the length of a run.
    """
    n, found, scale = len(words), set(), 1
    hashes = mixed(words.astype(np.uint64), np.uint64(0))
    nothing = np.uint64(2**64 - 1)
    while MIN_PERIODS * scale <= longest:
        places = n - 2 * scale + 1  # positions with 2 * scale words from them on
        chosen = np.where(repeating_windows(n, found, scale)[: len(hashes)], nothing, hashes)
        low = smallest_ahead(chosen, scale)
        selected = ((chosen[:places] == low) | (chosen[scale:] == low)) & (low != nothing)
        hashes = mixed(hashes[:places], hashes[scale:])
        at = np.flatnonzero(selected)
        at = at[np.argsort(hashes[at], kind="stable")]
        period = np.diff(at)
        agree = (hashes[at[1:]] == hashes[at[:-1]]) & (period >= scale) & (period < 2 * scale)
        first, period = at[:-1][agree], period[agree]
        order = np.lexsort((first, period))
        first, period = first[order], period[order]
        # Proposals of one period that overlap by a period belong to one run.
        new = np.ones(len(first), bool)
        new[1:] = (np.diff(period) != 0) | (np.diff(first) > 2 * scale)
        for i, q in zip(first[new].tolist(), period[new].tolist()):
            start = i - matching(words[:i][::-1], words[: i + q][::-1])
            end = i + q + matching(words[i:], words[i + q :])
            if end - start >= MIN_PERIODS * q:
                found.add((start, end, q))
        scale *= 2
    return sorted(found)


def blocks(texts: list):
    """Lists of positions in ``texts`` that are searched together, texts of like length side by side."""
    block, size = [], 0
    for k in sorted(range(len(texts)), key=lambda k: len(texts[k])):
        if block and size + len(texts[k]) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(k)
        size += len(texts[k])
    if block:
        yield block


def collapsed(words: list, runs: list) -> bytes:
    """The words without those that repeat the first period of a run."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words)


def runs_of_texts(texts: list, min_words: int) -> list:
    """For each list of words its runs as (start, length, period)."""
    numbers, laid, starts = {}, [], []
    for k, text in enumerate(texts):
        starts.append(len(laid))
        laid.extend([numbers.setdefault(w, len(numbers)) for w in text])
        laid.append(-1 - k)
    runs = find_runs(np.array(laid, np.int64), max(len(text) for text in texts))
    home = np.searchsorted(starts, [r[0] for r in runs], side="right") - 1
    out = [[] for _ in texts]
    for k, (start, end, period) in zip(home.tolist(), runs):
        if end - start >= min_words:
            out[k].append((start - starts[k], end - start, period))
    return out


def periodic_runs(docs: DataFrame, min_words: int = 6) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its runs of ``min_words`` words or more, by start
    and period, and the text with every run collapsed to its first period, words joined by one space."""

    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for block in blocks(texts):
                words = [texts[k].split() for k in block]
                runs = runs_of_texts(words, min_words)
                spans = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs]
                short = pa.array([collapsed(w, r) for w, r in zip(words, runs)], pa.binary()).cast(pa.string())
                ids = batch.column("doc_id").take(pa.array(block))
                yield pa.record_batch([ids, pa.array(spans, _RUNS), short], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, RESULT)
