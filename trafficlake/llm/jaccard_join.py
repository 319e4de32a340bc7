"""Texts whose sets of word shingles overlap: an exact Jaccard similarity join.

Two texts are linked when their sets of distinct shingles have a Jaccard similarity of
``percent`` / 100 or more.  Jaccard distance is a metric, so sets are joined region by region: pivots are
drawn from a region, every set belongs to its nearest pivot, and the triangle inequality tells which sets
near a border must also be looked at next door.  The parts are joined in the same way until they
are small or pivots no longer separate them; what is left is compared through the shingles that are
rarest in it.  No pair of sets is ever listed but those that may be linked.

Unrelated texts all lie at distance 1 from each other, where no pivot can tell them apart.  The first
regions are therefore made by the pigeonhole principle: sets of like size are cut into more slices, by hash, than
they may differ in shingles, so linked sets have equal slices.  Sets with an equal slice, and those that hang
together through others, make a region.  Slices of one or two shingles could be equal by chance all over the
corpus; there are spare slices, so a set names them only if it has more of them than spares.

Texts with equal sets are one node.  A region beyond ``BLOCK`` shingles is dealt to several tasks, each of
which joins two blocks of it.  Links that would only join what is joined already are left out,
so copies never form all pairs, but every connection is kept.

Defined results: a NULL text is an empty text; texts without words have no shingles and are linked with nothing.
component_id is the smallest non-NULL doc_id that a text can reach; NULL if there is none.  Shingles are told apart by
64-bit hashes.  Only doc_id and text are read; other columns don't matter and aren't returned.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.common import stored, text_blocks, text_key
from trafficlake.llm.components import connected_components

#: Sizes of one class differ by this factor at most.
CLASS_WIDTH = 1.2
#: Slices with fewer shingles are weak; one slice in so many is a spare.
WEAK, SPARE = 3, 8
#: Shingles that one task joins at once, in two blocks.
BLOCK = 4_000_000
PIVOTS, SMALL = 8, 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles; A-Z count as a-z."""
    digest, parts = xxhash.xxh64_intdigest, []
    for block in text_blocks(text):
        parts.append(np.array([digest(w) for w in block.lower().split()], np.uint64))
    words = np.concatenate(parts)
    if not len(words):
        return words
    size = min(shingle, len(words))
    hashes = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        hashes = mix(hashes + words[k : len(words) - size + 1 + k])
    return np.unique(hashes)


def set_id(hashes: np.ndarray) -> int:
    """One number for a set, as a signed long."""
    return int(mix(mix(hashes).sum(keepdims=True) + np.uint64(len(hashes))).view(np.int64)[0])


def size_class(size: int) -> int:
    return int(np.log(size) / np.log(CLASS_WIDTH) + 1e-9)


def slice_ids(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Numbers of a set's slices.  Linked sets have at least one of them in common."""
    size, out = len(hashes), []
    # A smaller partner has percent / 100 of the shingles at least; both slice by its class.
    for kind in range(size_class(-(-size * percent // 100)), size_class(size) + 1):
        largest = int(CLASS_WIDTH ** (kind + 1)) + 1
        differ = largest * (100 - percent) // percent
        spare = (differ + 1) // SPARE
        slices = differ + 1 + spare
        at = ((hashes >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
        starts = np.searchsorted(at, np.arange(slices, dtype=np.uint64))
        counts = np.diff(starts, append=size)
        sums = np.append(np.cumsum(mix(hashes)), np.uint64(0))  # the last one is the sum before the first
        values = sums[starts + counts - 1] - sums[starts - 1]
        named = counts >= WEAK
        if slices - named.sum() > spare:
            named[:] = True
        number = np.flatnonzero(named).astype(np.uint64) + np.uint64(kind << 32)
        out.append(mix(values[named] + mix(number)))
    return np.concatenate(out).view(np.int64)


def shingled(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """doc_id, text_key, n_shingles, the node of the set (NULL if empty) and its slices."""

    def run(batches):
        for batch in batches:
            sizes, nodes, slices = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                hashes = shingle_set(text.as_py(), shingle)
                sizes.append(len(hashes))
                nodes.append(set_id(hashes) if len(hashes) else None)
                slices.append(slice_ids(hashes, percent) if len(hashes) else [])
            columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(slices, pa.list_(pa.int64()))]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_key"), *columns],
                names=["doc_id", "text_key", "n_shingles", "node", "slices"],
            )

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text_key().alias("text_key"), text.alias("text")).mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, node long, slices array<long>"
    )


def same_slice(marks: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that hang together all sets with an equal slice."""
    slices = marks.select("node", F.explode("slices").alias("slice"))
    shared = slices.groupBy("slice").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last")
    shared = stored(shared.drop("last"), "jaccard-slices")
    return slices.join(shared, "slice").where("node != b").select(F.col("node").alias("a"), "b").distinct()


class Region:
    """Sets that are joined in one task."""

    def __init__(self, nodes: list, sets: list, percent: int):
        self.nodes, self.percent = np.array(nodes), percent
        self.sizes = np.array([len(s) for s in sets])
        laid = np.concatenate(sets)
        _, number, count = np.unique(laid, return_inverse=True, return_counts=True)
        # Shingles are numbered from the rarest in the region to the most common.
        rank = np.empty(len(count), np.int64)
        rank[np.argsort(count, kind="stable")] = np.arange(len(count))
        self.sets = [np.sort(s) for s in np.split(rank[number], np.cumsum(self.sizes)[:-1])]
        self.held = np.zeros(len(count), bool)
        self.root = np.arange(len(sets))
        self.links = []

    def shared(self, one: int, others) -> np.ndarray:
        """How many shingles of a set each of the others has."""
        self.held[self.sets[one]] = True
        out = np.array([np.count_nonzero(self.held[self.sets[k]]) for k in others])
        self.held[self.sets[one]] = False
        return out

    def link(self, one: int, others: np.ndarray) -> None:
        """Links a set with those of the others that are near enough and not joined with it yet."""
        others = others[self.root[others] != self.root[one]]
        small, large = np.minimum(self.sizes[others], self.sizes[one]), np.maximum(self.sizes[others], self.sizes[one])
        others = others[100 * small >= self.percent * large]
        if not len(others):
            return
        both = self.shared(one, others)
        near = 100 * both >= self.percent * (self.sizes[others] + self.sizes[one] - both)
        for k in others[near].tolist():
            if self.root[k] != self.root[one]:
                self.links.append((self.nodes[one], self.nodes[k]))
                self.root[self.root == self.root[k]] = self.root[one]

    def join(self, members: np.ndarray) -> None:
        """Finds the links among ``members``, part by part while pivots separate them."""
        if len(members) > SMALL:
            pivots = members[:: -(-len(members) // PIVOTS)]
            both = np.stack([self.shared(p, members) for p in pivots])
            distance = 1 - both / (self.sizes[members] + self.sizes[pivots][:, None] - both)
            # Linked sets x and y: d(x, p) <= d(x, y) + d(y, p), for the pivot p nearest to y.
            reach = distance.min(axis=0) + 2 * (1 - self.percent / 100) + 1e-9
            parts = [members[row <= reach] for row in distance]
            if max(map(len, parts)) <= 0.7 * len(members) and sum(map(len, parts)) <= 1.5 * len(members):
                for part in parts:
                    self.join(part)
                return
        self.compare(members)

    def compare(self, members: np.ndarray) -> None:
        """Links sets that share one of their rarest shingles; a set has so many of these that linked sets must."""
        firsts = self.sizes[members] - -(-self.sizes[members] * self.percent // 100) + 1
        rare = np.concatenate([self.sets[m][:n] for m, n in zip(members.tolist(), firsts.tolist())])
        owner = np.repeat(members, firsts)
        order = np.argsort(rare, kind="stable")
        rare, owner = rare[order], owner[order]
        starts = np.flatnonzero(np.diff(rare, prepend=-1))
        ends = np.append(starts[1:], len(rare))
        for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            group = owner[a:b]
            while len(group) > 1:
                self.link(int(group[0]), group[1:])
                group = group[1:]
                if (self.root[group] == self.root[group[0]]).all():
                    break


def join_regions(percent: int):
    """For mapInArrow over (region, pair, node, hashes) rows sorted by the first two: the links of each group."""

    def run(batches):
        key, nodes, sets = None, [], []

        def links():
            if len(nodes) > 1:
                region = Region(nodes, sets, percent)
                region.join(np.arange(len(nodes)))
                if region.links:
                    a, b = zip(*region.links)
                    yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            for region, pair, node, hashes in zip(*[c.to_pylist() for c in batch.columns]):
                if (region, pair) != key:
                    yield from links()
                    key, nodes, sets = (region, pair), [], []
                nodes.append(node)
                sets.append(np.frombuffer(hashes, np.uint64))
        yield from links()

    return run


def find_links(docs: DataFrame, marks: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that span every component."""
    regions = connected_components(same_slice(marks)).withColumnRenamed("root", "region")
    one_row = F.min(F.struct("doc_id", "text_key", "n_shingles")).alias("row")
    members = marks.where("node IS NOT NULL").groupBy("node").agg(one_row).join(regions, "node")
    members = stored(members.select("node", "region", "row.*"), "jaccard-members")
    weights = members.groupBy("region").agg(F.ceil(2 * F.sum("n_shingles") / BLOCK).alias("blocks"))
    weights = stored(weights.where("blocks > 2"), "jaccard-large-regions")
    own = F.pmod(F.xxhash64("node"), "blocks")
    pair = F.expr("transform(sequence(0L, blocks - 1), other -> least(own, other) * blocks + greatest(own, other))")
    pairs = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pair)
    dealt = members.join(weights, "region", "left").withColumn("own", own)
    dealt = dealt.select(
        "region", F.explode(pairs).alias("pair"), "node", F.col("doc_id").alias("id"), F.col("text_key").alias("key")
    )
    same = docs["doc_id"].eqNullSafe(F.col("id")) & (text_key() == F.col("key"))
    texts = docs.select("doc_id", "text").join(dealt, same).select("region", "pair", "node", "text")

    def shingles(batches):
        for batch in batches:
            hashes = [shingle_set(t.as_py(), shingle).tobytes() for t in batch.column("text").cast(pa.binary())]
            columns = [*batch.select(["region", "pair", "node"]).columns, pa.array(hashes, pa.binary())]
            yield pa.record_batch(columns, names=["region", "pair", "node", "hashes"])

    sets = texts.mapInArrow(shingles, "region long, pair long, node long, hashes binary")
    grouped = sets.repartition("region", "pair").sortWithinPartitions("region", "pair")
    return grouped.mapInArrow(join_regions(percent), "a long, b long").distinct()


def similar_texts(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id."""
    marks = stored(shingled(docs, shingle, percent), "jaccard-documents")
    roots = connected_components(find_links(docs, marks, shingle, percent))
    nodes = marks.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    members = nodes.join(roots, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    members = stored(members, "jaccard-nodes")
    names = stored(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "jaccard-names")
    named = stored(members.join(names, "root").select("node", "component_id"), "jaccard-components")
    return marks.join(named, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
