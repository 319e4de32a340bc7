"""Near-duplicate detection: 64-bit SimHash fingerprints within a Hamming distance.

A fingerprint bit is set when it is set in more than half of the XXH64 hashes
of the text's word shingles.  Fingerprints that differ in ``max_bits`` bits or
fewer are linked, and linked documents form components.

The links are found by the general pigeonhole principle.  The 64 bits are cut
into parts, with bits that go together in one part, and each part i gets a
threshold t_i of its own such that the sum of (t_i + 1) is max_bits + 1.  Two
fingerprints within max_bits bits then agree up to t_i bits in at least one part
(t_i = -1 leaves a part out).  A dynamic programme sets the thresholds, and the
number of parts, for the least estimated work: rows sent out to probe plus pairs
compared.  The estimates come from bit counts over all fingerprints, so the plan
moves to longer parts as the corpus grows.

Texts with one fingerprint are one node, so copies never form pairs.  The nodes
that meet under one part value are linked in one task by a search that takes
each found node out of the rest: it gives a spanning forest, not all pairs, and
loses no connection.  Values met by more than ``block`` nodes are dealt to
several tasks, each of which compares two blocks.

Defined results: a NULL text is an empty text; texts without words have the
fingerprint zero and are linked like any other.  component_id is the smallest
non-NULL doc_id of the component, NULL if there is none.  Extra columns are ignored.
"""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.common import lower_ascii, stored, text_blocks, text_key, without
from trafficlake.llm.components import connected_components

SEED = 42
#: Relative cost of sending one probe row and of comparing one pair in memory.
PROBE_COST, PAIR_COST = 1.0, 0.001


def count_bits(hashes: bytes) -> np.ndarray:
    """How many of the 8-byte hashes have each bit set."""
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 << 14):
        ones = np.unpackbits(np.frombuffer(hashes[at : at + (8 << 14)], np.uint8)).view(np.uint64).reshape(-1, 8)
        # Eight bits are added at once, in the bytes of a word; 255 rows can't overflow them.
        sums = np.add.reduceat(ones, np.arange(0, len(ones), 255), axis=0)
        bits += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return bits


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of a text that is already in lower case."""
    bits, n, carry = np.zeros(64, np.int64), 0, []
    digest = xxhash.xxh64_digest
    for block in text_blocks(text):
        words = carry + block.split()
        joined = b" ".join(words)
        ends = [*np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist(), len(joined)]
        if len(words) >= shingle:
            starts = [0, *[e + 1 for e in ends[:-shingle]]]
            hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :])])
            bits += count_bits(hashes)
            n += len(hashes) // 8
        carry = words[-(shingle - 1) :] if shingle > 1 else []
    if not n and carry:
        return xxhash.xxh64_intdigest(b" ".join(carry), SEED)
    return int.from_bytes(np.packbits(2 * bits > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, text_key and the fingerprint ``fp`` as a signed long."""

    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            values = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(values)], names=["doc_id", "text_key", "fp"]
            )

    text = lower_ascii(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", text_key().alias("text_key"), text.alias("text")).mapInArrow(
        run, "doc_id long, text_key long, fp long"
    )


def bit_statistics(nodes: DataFrame):
    """Number of nodes and the 64 x 64 counts of bits that are set together, over all nodes."""

    def count(batches):
        together = np.zeros((64, 64))
        for batch in batches:
            rows = batch.column("fp").to_numpy().view(np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8)
            ones = np.unpackbits(rows, axis=1).astype(np.float32)
            together += ones.T @ ones
        a, b = np.triu_indices(64)
        yield pa.record_batch([pa.array(a * 64 + b), pa.array(together[a, b])], names=["bits", "n"])

    rows = nodes.select("fp").mapInArrow(count, "bits long, n double").groupBy("bits").agg(F.sum("n")).collect()
    together = np.zeros((64, 64))
    for bits, n in rows:
        together[bits // 64, bits % 64] = together[bits % 64, bits // 64] = n
    return nodes.count(), together


def correlated_parts(n: int, together: np.ndarray, parts: int) -> list:
    """Cuts the bits into equal parts; each part grows by the bit most correlated with it."""
    p = np.diag(together) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    alike = np.abs(together / n - np.outer(p, p)) / np.outer(spread, spread)
    free, out = list(range(64)), []
    for k in range(parts):
        part = [free.pop(0)]
        while len(part) < (64 * (k + 1)) // parts - (64 * k) // parts:
            part.append(free.pop(int(np.argmax(alike[np.ix_(free, part)].sum(axis=1)))))
        out.append(part)
    return out


def thresholds(n: int, together: np.ndarray, parts: list, max_bits: int):
    """(cost, thresholds): the cheapest t_i >= -1 with the sum of (t_i + 1) equal to max_bits + 1."""
    p = np.diag(together) / n
    differ = 2 * p * (1 - p)
    best = {0: (0.0, [])}
    for part in parts:
        distance = np.array([1.0])  # chance of each distance within the part
        for bit in part:
            distance = np.convolve(distance, [1 - differ[bit], differ[bit]])
        costs = [0.0]
        for t in range(max_bits + 1):
            probes = sum(math.comb(len(part), k) for k in range(t + 1))
            costs.append(n * probes * PROBE_COST + n * n / 2 * distance[: t + 1].sum() * PAIR_COST)
        step = {}
        for used, (cost, chosen) in best.items():
            for share in range(max_bits + 2 - used):
                option = (cost + costs[share], [*chosen, share - 1])
                step[used + share] = min(step.get(used + share, option), option)
        best = step
    return best[max_bits + 1]


def plan_parts(n: int, together: np.ndarray, max_bits: int) -> list:
    """[(bit mask, masks of the changes to probe)] of the cheapest plan over the numbers of parts."""
    options = []
    for m in range(1, max_bits + 2):
        parts = correlated_parts(n, together, m)
        options.append((*thresholds(n, together, parts, max_bits), parts))
    _, chosen, parts = min(options)
    plan = []
    for part, t in zip(parts, chosen):
        bits = [1 << (63 - b) for b in part]
        changes = [0] if t >= 0 else []
        level = [(0, 0)]
        for _ in range(max(t, 0)):
            level = [(mask | bits[i], i + 1) for mask, first in level for i in range(first, len(bits))]
            changes += [mask for mask, _ in level]
        if changes:
            plan.append((sum(bits), changes))
    return plan


def near_links(values: np.ndarray, max_bits: int):
    """Links (a, b) that connect whatever a chain of pairs within ``max_bits`` bits connects."""
    rest, found = values, []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            value = queue.pop()
            near = np.bitwise_count(rest ^ value) <= max_bits
            if near.any():
                linked = rest[near]
                found.append((np.full(len(linked), value), linked))
                queue.extend(linked)
                rest = rest[~near]
    return found


def link_groups(max_bits: int):
    """For mapInArrow over (part, value, pair, fp) rows sorted by the first three: links of each group."""

    def run(batches):
        held = None
        for batch in batches:
            columns = np.stack([batch.column(i).to_numpy() for i in range(4)])
            held = columns if held is None else np.concatenate([held, columns], axis=1)
            ends = np.flatnonzero((held[:3, 1:] != held[:3, :-1]).any(axis=0)) + 1
            if len(ends):
                yield from links(held[3, : ends[-1]], ends)
                held = held[:, ends[-1] :]
        if held is not None and held.shape[1]:
            yield from links(held[3], np.array([held.shape[1]]))

    def links(values, ends):
        starts = np.concatenate(([0], ends[:-1]))
        found = []
        for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            found += near_links(np.unique(values[a:b]).view(np.uint64), max_bits)
        if found:
            a, b = (np.concatenate([x[k] for x in found]).view(np.int64) for k in (0, 1))
            yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def probes(nodes: DataFrame, plan: list) -> DataFrame:
    """(part, value, fp): each node under its own part values and all the changed ones to probe."""

    def run(batches):
        for batch in batches:
            fps = batch.column("fp").to_numpy()
            for part, (mask, changes) in enumerate(plan):
                own = fps.view(np.uint64) & np.uint64(mask)
                for change in changes:
                    value = (own ^ np.uint64(change)).view(np.int64)
                    columns = [pa.array(c) for c in (np.full(len(fps), part), value, fps)]
                    yield pa.record_batch(columns, names=["part", "value", "fp"])

    return nodes.select("fp").mapInArrow(run, "part long, value long, fp long")


def find_links(nodes: DataFrame, max_bits: int, block: int = 50_000) -> DataFrame:
    """Links (a, b) between fingerprints of ``nodes`` (distinct fp) that span every component."""
    n, together = bit_statistics(nodes)
    if n < 2:
        return nodes.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    sent = probes(nodes, plan_parts(n, together, max_bits))
    crowded = sent.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
    crowded = stored(crowded.withColumn("blocks", F.ceil(F.col("n") / block)), "simhash-crowded")
    if crowded.isEmpty():
        paired = sent.withColumn("pair", F.lit(0).cast("long"))
    else:
        own = F.pmod(F.xxhash64("fp"), "blocks")
        pair = F.expr("transform(sequence(0L, blocks - 1), other -> least(own, other) * blocks + greatest(own, other))")
        joined = sent.join(crowded, ["part", "value"], "left").withColumn("own", own)
        pairs = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pair)
        paired = joined.select("part", "value", F.explode(pairs).alias("pair"), "fp")
    keys = ["part", "value", "pair"]
    grouped = paired.select(*keys, "fp").repartition(*keys).sortWithinPartitions(*keys)
    return grouped.mapInArrow(link_groups(max_bits), "a long, b long").distinct()


def simhash_components(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint, component_id, text_key."""
    marks = stored(fingerprints(docs, shingle), "simhash-documents")
    nodes = stored(marks.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-nodes")
    roots = connected_components(stored(find_links(nodes, max_bits), "simhash-links"))
    members = nodes.join(roots, nodes["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    members = stored(members, "simhash-members")
    # A table of its own, so that the join can split a component with very many members.
    names = stored(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash-names")
    named = stored(members.join(names, "root").select("fp", "component_id"), "simhash-components")
    return marks.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_key"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with the smallest doc_id of each component, with all their columns.

    Rows that repeat this doc_id stay, and so do all rows of a component without any doc_id.
    """
    found = simhash_components(docs, shingle, max_bits)
    return without(docs, found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))))
