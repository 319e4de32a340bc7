"""Removal of lines whose template recurs across documents.

Lines are parsed the way log parsers do it, through a tree of fixed depth: first
by their number of words, then by their leading words, which lands them in a
leaf.  Numbers are variable from the start.  Within a leaf a line is
generalised further: its remaining words are cut into ``FIELDS`` stretches, and
each stretch in turn may be the variable field.  A line thus has a handful of
templates: itself and one for each stretch left open.  Lines whose template recurs
are dropped.  An open template recurs from ``min_docs`` distinct texts on, the line
itself already from ``min_exact`` on.  Copies of a text count once.  Below ``min_docs``
so do all texts that consist mostly of such lines: they are near copies of each other,
and would otherwise lose what they say.

Templates are counted by hash with one entry per text, combined before each
shuffle; the number of rows grows with the lines, never with their pairs.  Lines
are named by position, and texts are put together again on their own row.

Defined results: NULL and empty texts have no lines and come back empty; blank
lines stay; lines of fewer than ``LEADING + FIELDS`` words only recur as they
are.  Extra columns are ignored.
"""

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.common import stored, text_key

LEADING, FIELDS = 2, 3
#: Share of a near copy's text, at least, that is in lines which other texts hold too.
SHARED = 2 / 3
ZEROS, ANY_DIGIT = re.compile(rb"0+"), bytes.maketrans(b"123456789", b"000000000")


def templates_of(line: bytes) -> list:
    """Hashes of the templates of a line in lower case, most specific first."""
    line = line.translate(ANY_DIGIT)
    words = (ZEROS.sub(b"0", line) if b"0" in line else line).split()
    n, digest, number = len(words), xxhash.xxh64_digest, xxhash.xxh64_intdigest
    if n < LEADING + FIELDS:
        return [number(b"%d " % n + b" ".join(words)) - (1 << 63)]
    cuts = [0, *[LEADING + (n - LEADING) * k // FIELDS for k in range(FIELDS + 1)]]
    parts = [b"%d " % n, *[digest(b" ".join(words[a:b])) for a, b in zip(cuts, cuts[1:])]]
    opened = [[*parts[:k], b"*", *parts[k + 1 :]] for k in range(2, FIELDS + 2)]
    return [number(b"".join(p)) - (1 << 63) for p in (parts, *opened)]


def parse_lines(batches):
    """For mapInArrow over (doc_id, text_key, text): a row per document, line and template.

    ``share`` is the part of the text that lines equal to this one make up; 0 for open templates.
    """
    for batch in batches:
        rows, places, hashes, shares = [], [], [], []
        for row, text in enumerate(batch.column("text")):
            lines = [(at, line) for at, line in enumerate(text.as_py().lower().encode().split(b"\n")) if line.strip()]
            found = [templates_of(line) for _, line in lines]
            sizes = {}
            for (_, line), templates in zip(lines, found):
                sizes[templates[0]] = sizes.get(templates[0], 0) + len(line)
            total = sum(sizes.values())
            for (at, _), templates in zip(lines, found):
                n = len(templates)
                rows += [row] * n
                places += [at] * n
                hashes += templates
                shares += [sizes[templates[0]] / total, *[0.0] * (n - 1)]
        named = batch.select(["doc_id", "text_key"]).take(pa.array(rows, pa.int64()))
        columns = [*named.columns, pa.array(places, pa.int32()), pa.array(hashes, pa.int64()), pa.array(shares, pa.float32())]
        yield pa.record_batch(columns, names=["doc_id", "text_key", "at", "template", "share"])


def recurring_templates(held: DataFrame, min_docs: int, min_exact: int) -> DataFrame:
    """The templates that recur, of ``held``: one row per template and distinct text, with the share."""
    counts = held.groupBy("template").agg(F.count(F.lit(1)).alias("n"), (F.max("share") > 0).alias("exact"))
    counts = stored(counts.where((F.col("n") >= min_docs) | F.col("exact") & (F.col("n") >= min_exact)), "line-counts")
    near_copies = (
        held.where("share > 0")
        .join(counts, "template", "left_semi")
        .groupBy("text_key")
        .agg(F.sum("share").alias("shared"))
        .where(F.col("shared") >= SHARED)
        .select("text_key", F.lit(1).alias("copy"))
    )
    few = held.join(counts.where(F.col("n") < min_docs), "template", "left_semi").join(near_copies, "text_key", "left")
    unlike = F.count(F.lit(1)) - F.count("copy") + F.coalesce(F.max("copy"), F.lit(0))
    few = few.groupBy("template").agg(unlike.alias("n")).where(F.col("n") >= min_exact)
    return counts.where(F.col("n") >= min_docs).select("template").union(few.select("template"))


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10, min_exact: int = 3) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, text without recurring lines, n_lines, n_dropped."""
    texts = docs.select("doc_id", text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    entries = texts.mapInArrow(parse_lines, "doc_id long, text_key long, at int, template long, share float")
    # Most templates occur once: count rows first, and texts only where that can matter.  The entries take
    # as much room as the texts, so lines are parsed again for the second use instead of being stored.
    often = entries.groupBy("template").agg(F.count(F.lit(1)).alias("n"), F.max("share").alias("most"))
    often = often.where(F.col("n") >= F.when(F.col("most") > 0, min(min_docs, min_exact)).otherwise(min_docs))
    # A table of its own, here and below, so that the join can split a very common line.
    often = stored(often.select("template"), "line-often")
    busy = stored(entries.join(often, "template", "left_semi"), "line-candidates")
    held = stored(busy.select("template", "text_key", "share").distinct(), "line-texts")
    recurring = stored(recurring_templates(held, min_docs, min_exact), "line-recurring")
    dropped = (
        busy.join(recurring, "template", "left_semi")
        .groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
        .agg(F.collect_set("at").alias("dropped"))
    )
    dropped = stored(dropped, "line-drops")
    texts = docs.select("doc_id", "text")
    same = texts["doc_id"].eqNullSafe(dropped["__id"]) & (text_key() == dropped["__key"])
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    split = F.split(F.coalesce("text", F.lit("")), "\n")
    kept = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.filter(F.col("lines"), lambda line, at: ~F.array_contains(gone, at)), "\n")
    )
    return texts.join(dropped, same, "left").withColumn("lines", split).select(
        "doc_id",
        kept.alias("text"),
        F.when(F.coalesce("text", F.lit("")) == "", 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"),
    )
