"""Mixing document sources to target shares of words by pivotal rounding.

Each source gets a share of all words by its weight, but never more than
``max_copies`` times its own words; what it can't take goes to the others by
weight.  A document then has a fractional number of copies, target / words of
its source.  The whole copies are certain; the fractions are made integral by
the pivotal method: two documents play against each other and mass moves at
random from one to the other until one of them has a whole number.  Each step
keeps the sum and every document's expected number.

The duels form a reduction tree.  Documents of a source are dealt by hash to
leaves of about ``LEAF`` documents, each leaf is settled in one task and leaves
at most one fraction over, and those residuals meet in the next level until one
per source is left.  A source with a third of all rows is simply many leaves.
Documents meet in order of size, so what one loses the other gains in words.
A leaf whose documents are few and of very uneven length can still miss its share
of words; a few of them are then rounded the other way (:func:`near_share`).

Defined results: a NULL text has no words; the NULL source is a source of its
own and comes last; documents without words take none.  The draws are seeded
by source, level and leaf, so a rerun takes the same documents.  Extra columns are ignored.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlake.llm.common import stored, text_key

#: Documents that are settled together, on average.
LEAF = 1024
NUMBERED = "doc_id long, text_key long, source string, size long, source_size long, target double, copies long"
FRACTIONS = NUMBERED + ", place double, part double, leaf long"


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, source and the number of white-space separated words."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]++"))
    return docs.select("doc_id", text_key().alias("text_key"), "source", words.cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights=(1, 2, 3), max_copies: float = 3.0) -> DataFrame:
    """source, documents, source_size and target words; one row per source.

    Sources in code-point order, NULL last, take the weights in turn.  The
    level L at which min(max_copies * size, weight * L) adds up to all words is
    found over the sources sorted by how early they are full.
    """
    sources = sizes.groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size")
    )
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = sources.withColumn("weight", F.get(cycle, turn % len(weights))).withColumn(
        "most", F.col("source_size") * F.lit(float(max_copies))
    )
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = full.withColumn("weight_left", weight_left).withColumn("level", left / F.col("weight_left"))
    level = level.withColumn("open", F.col("most") > F.col("weight") * F.col("level"))
    # The first source that isn't full sets the level for itself and all after it.
    first_open = F.min(F.when(F.col("open"), F.struct(-F.col("weight_left"), "level"))).over(everything)
    settled = level.withColumn("final", first_open["level"])
    target = F.when(F.col("final").isNull(), F.col("most")).otherwise(F.least("most", F.col("weight") * F.col("final")))
    return settled.select("source", "documents", "source_size", target.cast("double").alias("target"))


def settle(leaf: int, sizes: np.ndarray, places: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Pivotal rounding of one leaf: 0 or 1 for each document, but for one that may keep a fraction."""
    order = np.lexsort((places, -sizes))
    draws = np.random.default_rng(leaf & (2**63 - 1)).random(len(order)).tolist()
    out, p = parts.tolist(), 0.0
    holder = -1
    for draw, i in zip(draws, order.tolist()):
        if holder < 0:
            holder, p = i, out[i]
            continue
        q = out[i]
        total = p + q
        if total <= 1:  # one loses all
            if draw * total < p:
                out[i], p = 0.0, total
            else:
                out[holder], holder, p = 0.0, i, total
        elif draw * (2 - total) < 1 - q:  # one becomes whole, the other keeps the rest
            out[holder], holder, p = 1.0, i, total - 1
        else:
            out[i], p = 1.0, total - 1
        if p < 1e-9 or p > 1 - 1e-9:
            out[holder], holder = float(round(p)), -1
    if holder >= 0:
        out[holder] = p
    return np.array(out)


def near_share(sizes: np.ndarray, places: np.ndarray, parts: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """``settled`` with documents rounded the other way until their words come near those of ``parts``.

    From the largest document on, each one that doesn't overshoot is turned, then the one that comes nearest.
    """
    order = np.lexsort((places, -sizes))  # sums, too, must not depend on the order of the rows
    out, words = settled[order], sizes[order]
    over = float((words * (out - parts[order])).sum())
    for i, size in enumerate(words.tolist()):
        if out[i] == (over > 0) and size <= abs(over):
            out[i], over = 1 - out[i], over - size * np.sign(over)
    left = np.where(out == (over > 0), np.abs(abs(over) - words), np.inf)
    nearest = int(np.argmin(left))
    if left[nearest] < abs(over):
        out[nearest] = 1 - out[nearest]
    turned = np.empty_like(out)
    turned[order] = out
    return turned


def settle_leaves(batches, level: int, last: bool):
    """Settles each run of rows with one (source, leaf); rows come sorted by both.

    On the last level each source is one leaf, and the fraction that it leaves over is drawn by itself.
    """
    held = []

    def done(table):
        columns = {n: table.column(n) for n in table.column_names}
        sizes, places, shares = (columns[n].to_numpy() for n in ("size", "place", "part"))
        name = columns["source"][0].as_py()
        parts = settle(hash_text(f"{level} {columns['leaf'][0].as_py()} {name}"), sizes, places, shares)
        if last:
            parts = np.where((parts > 0) & (parts < 1), parts > places, parts).astype(float)
        parts = near_share(sizes, places, shares, parts)
        columns["copies"] = pa.array(columns["copies"].to_numpy() + (parts == 1.0))
        columns["part"] = pa.array(np.where(parts == 1.0, 0.0, parts))
        return pa.table(columns).combine_chunks().to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        leaf = table.column("leaf").to_numpy()
        source = table.column("source").chunk(0).dictionary_encode(null_encoding="encode").indices.to_numpy()
        ends = np.flatnonzero((np.diff(leaf) != 0) | (np.diff(source) != 0)) + 1
        start = 0
        for end in ends.tolist():
            yield from done(table.slice(start, end - start))
            start = end
        held = table.slice(start).to_batches()
    if held:
        yield from done(pa.Table.from_batches(held).combine_chunks())


def hash_text(text: str) -> int:
    """A number that depends on the text alone, the same in every process."""
    value = 1469598103934665603
    for byte in text.encode():
        value = (value ^ byte) * 1099511628211 % 2**64
    return value


def mix_sources(docs: DataFrame, weights=(1, 2, 3), max_copies: float = 3.0) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, source_size, target, taken, copies, source, text_key."""
    sizes = stored(document_sizes(docs), "mix-sizes")
    targets = stored(source_targets(sizes, weights, max_copies), "mix-targets")
    most = targets.agg(F.max("documents")).first()[0] or 0
    planned = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "text_key", sizes["source"], "size", "source_size", "target", "documents"
    )
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = (F.xxhash64("doc_id", "text_key", F.lit("place")) / 2.0**64) + 0.5
    dealt = (
        planned.withColumn("copies", F.floor(ratio).cast("long"))
        .withColumn("place", place)
        .withColumn("part", ratio - F.col("copies"))
        .withColumn("leaf", F.floor(F.col("place") * F.ceil(F.col("documents") / LEAF)).cast("long"))
        .drop("documents")
    )
    whole, open_rows, level = [], dealt, 1
    while True:
        last = most <= LEAF**level
        settled = (
            open_rows.where("part > 0")
            .repartition("source", "leaf")
            .sortWithinPartitions("source", "leaf")
            .mapInArrow(partial(settle_leaves, level=level, last=last), FRACTIONS)
        )
        whole.append(open_rows.where("part <= 0"))
        open_rows = stored(settled, f"mix-level-{level}")
        if last:
            break
        level += 1
        open_rows = open_rows.withColumn("leaf", F.floor(F.col("leaf") / LEAF).cast("long"))
    whole.append(open_rows)
    rows = whole[0]
    for more in whole[1:]:
        rows = rows.unionByName(more)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return rows.select("doc_id", "size", "source_size", "target", taken, "copies", "source", "text_key")


def take_mix(docs: DataFrame, weights=(1, 2, 3), max_copies: float = 3.0) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, numbered by ``copy`` from 1.

    ``copy`` takes the place of an input column of that name.
    Rows that repeat one doc_id and text all get the copies of the one that is taken most.
    """
    plan = mix_sources(docs, weights, max_copies).where("copies > 0")
    names = F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")
    plan = stored(plan.groupBy(*names).agg(F.max("copies").alias("__copies")), "mix-plan")
    same = docs["doc_id"].eqNullSafe(plan["__id"]) & (text_key() == plan["__key"])
    numbers = F.explode(F.expr("sequence(1L, __copies)")).alias("copy")
    return docs.join(plan, same).select(*[docs[c] for c in docs.columns if c != "copy"], numbers)
