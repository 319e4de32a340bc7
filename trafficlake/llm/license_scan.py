"""Licence detection with ordered signature rules.

The text is reduced to its words in lower case.  A few stems that all rules
share tell at once whether a document can hold a licence at all; most can't and
go no further.  In the others each rule runs only if its keyword occurs.  The
detections are then resolved in text order: one that lies within a detection
kept before it goes, unless it has a better (smaller) priority.

Everything is a column expression on the document's own row, so documents are
neither shuffled nor joined.  Rules run over blocks of ``BLOCK`` characters, each
with ``REACH`` characters of its neighbours, so lists of detections stay short and
a text full of licence lines takes time in proportion to its length.

Defined results: a NULL text is an empty text; without a match first_word and
last_word are NULL and the labels are empty strings; a phrase that occurs many
times counts every time.  Extra columns are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.common import lower_ascii
from trafficlake.llm.license_rules import parse_rules

#: Phrases that always count, as words in lower case, and their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Every rule's keyword contains one of these.
STEMS = [
    "licen", "rights reserved", "public domain", "creative", "cc by", "cc0", "gpl", " bsd", "openrail", "purpose",
    "permission", "redistribution", "advertising materials", "endorse or promote", "unauthorized copying",
]
#: How far a detection of each priority is to be trusted.
TRUST = [1.0, 0.8, 0.5]

#: Characters that the rules see at once, and more than any match and what it looks behind for can span.
BLOCK, REACH = 8192, 256

_DETECTIONS = "array<struct<start:int,stop:int,priority:int,label:string>>"


def spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def text_blocks() -> Column:
    """The column ``words`` in blocks: where each begins, its text with that around it, and where this begins."""
    around = f"concat(coalesce(right(get(pieces, k - 1), {REACH}), ''), piece, coalesce(left(get(pieces, k + 1), {REACH}), ''))"
    return F.expr(
        f"transform(pieces, (piece, k) -> named_struct('first', k * {BLOCK}, 'text', {around}, "
        f"'at', IF(k = 0, 0, k * {BLOCK} - {REACH})))"
    )


def find_rules() -> Column:
    """Detections that begin in each of ``blocks``, sorted by start, longer ones first."""
    hit = (
        "aggregate(zip_with(split(b.text, patterns[i]), regexp_extract_all(b.text, patterns[i], 0), "
        "(gap, hit) -> named_struct('gap', gap, 'hit', hit)), "
        f"named_struct('at', b.at, 'found', CAST(array() AS {_DETECTIONS})), "
        "(s, x) -> named_struct('at', s.at + char_length(x.gap) + coalesce(char_length(x.hit), 0), "
        "'found', IF(x.hit IS NULL, s.found, array_append(s.found, named_struct("
        "'start', s.at + char_length(x.gap), 'stop', s.at + char_length(x.gap) + char_length(x.hit), "
        "'priority', priorities[i], 'label', labels[i])))), s -> s.found)"
    )
    due = "filter(sequence(0, size(keywords) - 1), i -> contains(b.text, keywords[i]))"
    own = f"d -> d.start >= b.first AND d.start < b.first + {BLOCK}"
    in_order = (
        "(a, b) -> CASE WHEN a.start != b.start THEN a.start - b.start WHEN a.stop != b.stop THEN b.stop - a.stop "
        "ELSE a.priority - b.priority END"
    )
    return F.expr(f"transform(blocks, b -> array_sort(filter(flatten(transform({due}, i -> {hit})), {own}), {in_order}))")


def resolve(found: str) -> Column:
    """Drops detections that lie within one kept before them, unless their priority is better.

    ``found`` holds a list for each block; what was kept last carries over to the next.
    """
    inside = "d.stop <= s.stop AND d.priority >= s.priority"
    block = (
        f"aggregate(ds, named_struct('stop', t.stop, 'priority', t.priority, 'kept', CAST(array() AS {_DETECTIONS})), "
        f"(s, d) -> IF({inside}, s, named_struct('stop', greatest(s.stop, d.stop), "
        "'priority', IF(d.stop >= s.stop, d.priority, s.priority), 'kept', array_append(s.kept, d))), "
        "s -> named_struct('stop', s.stop, 'priority', s.priority, 'kept', array_append(t.kept, s.kept)))"
    )
    return F.expr(
        f"aggregate({found}, named_struct('stop', -1, 'priority', 9, 'kept', CAST(array() AS array<{_DETECTIONS}>)), "
        f"(t, ds) -> {block}, t -> flatten(t.kept))"
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text).

    doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score,
    and ``detections``: start, stop, priority and label of each kept detection,
    as positions in the text of words with a space before each.
    """
    apart = F.regexp_replace(lower_ascii(F.coalesce("text", F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    words = docs.select("doc_id", F.concat(F.lit(" "), F.trim(apart), F.lit(" ")).alias("words"))
    words = words.withColumn("n_words", F.greatest(spaces(F.col("words")) - 1, F.lit(0)).cast("long")).withColumn(
        "n_words", F.when(F.col("words") == "  ", 0).otherwise(F.col("n_words"))
    )
    suspect = F.lit(False)
    for stem in STEMS:
        suspect = suspect | F.contains("words", F.lit(stem))
    # Texts without any stem become NULL here, and every later expression skips them.
    words = words.select("doc_id", "n_words", F.when(suspect, F.col("words")).alias("words"))

    places = []
    for phrase, label in BASE_PHRASES.items():
        parts = F.split("words", f"(?<= ){phrase}(?= )")
        n = len(phrase.split())
        place = F.struct(
            F.lit(label).alias("label"),
            (F.size(parts) - 1).cast("long").alias("n"),
            (spaces(parts[0]) - 1).cast("long").alias("first"),
            (F.col("n_words") - (spaces(F.element_at(parts, -1)) - 1) - n).cast("long").alias("last"),
        )
        places.append(F.when(F.contains("words", F.lit(f" {phrase} ")), place))
    rules = parse_rules()
    columns = zip(["labels", "priorities", "keywords", "patterns"], zip(*rules))
    tables = [F.lit(list(values)).alias(name) for name, values in columns]
    tables[3] = F.lit([f"(?<= )(?:{r[3]})(?= )" for r in rules]).alias("patterns")
    based = words.select("doc_id", "n_words", "words", F.array_compact(F.array(*places)).alias("base"), *tables)
    pieces = F.regexp_extract_all("words", F.lit(f"(?s).{{1,{BLOCK}}}"), 0)
    based = based.withColumn("pieces", pieces).withColumn("blocks", text_blocks())
    found = based.select("doc_id", "n_words", "base", F.when(F.col("words").isNotNull(), find_rules()).alias("found"))
    kept = found.withColumn("detections", F.when(F.size("found") > 0, resolve("found")))

    base_labels = F.col("base.label")
    labels = F.array_union(base_labels, F.coalesce(F.col("detections.label"), F.array().cast("array<string>")))
    best = F.coalesce(F.array_min(F.col("detections.priority")), F.when(F.size("base") > 0, 1))
    return kept.select(
        "doc_id",
        "n_words",
        F.aggregate("base", F.lit(0).cast("long"), lambda n, b: n + b["n"]).alias("n_base"),
        F.array_min(F.col("base.first")).alias("first_word"),
        F.array_max(F.col("base.last")).alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.coalesce(F.get(F.lit(TRUST), best - 1), F.lit(0.0)).alias("score"),
        "detections",
    )
