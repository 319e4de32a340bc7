"""Benchmark decontamination by templates, which also catches re-parameterised questions.

Texts are made canonical: numbers, units and names become typed placeholders
that remember their value, all other words go to lower case and lose their
punctuation.  The benchmark's templates are cut into windows of ``window`` words
at every position, a document's at every ``step``-th position.  Any run of
``window + step - 1`` words that a document shares with an item therefore holds
a whole document window, and a hash join finds it.  Items too short for that
are matched whole, at every position of the documents.

The texts with a match are then laid along the item word by word, with the values
of their placeholders.  At least ``window + step - 1`` words must agree, or the whole
item, and the slots must be consistent: every value in the item stands for one
value in the document wherever it occurs, and the other way round.  "Tom has 3
apples and eats 3" matches "Ann has 5 apples and eats 5", not "... eats 4".  Only
the unbroken passage that agrees is judged so, and as many words that are equal
with their values match whatever follows them.

The benchmark's windows are broadcast if there are ``broadcast_windows`` of them
or fewer; a larger benchmark is joined by shuffling on the hashes.

Before that, every item is matched by its literal words in the same way, in any case and punctuation: there
``window + step - 1`` words in a row must be equal, or the whole item.  Items of fewer than ``shortest`` words say
too little as templates and are only matched literally.

A capitalised word is a name wherever it stands, unless it is one of the words that commonly begin English questions and
sentences.  Other first words become placeholders too, in the item and the document alike.

Defined results: NULL and empty texts match nothing; items that repeat or share text are all reported.  Extra columns are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.common import stored, text_key, without

#: Units of measure that stand as placeholders after a number.
UNITS = (
    "mm|cm|dm|m|km|inch|inches|ft|feet|foot|yards?|miles?|mg|g|kg|tons?|tonnes?|lbs?|oz|ounces?|pounds?|ml|cl|l|liters?"
    "|litres?|gallons?|seconds?|secs?|minutes?|mins?|hours?|hrs?|days?|weeks?|months?|years?|dollars?|cents?|euros?|usd|eur"
    "|percent|degrees?|mph|kmh|watts?|kw|kwh|volts?|amps?|joules?|kj|hz|khz|mhz|bytes?|kb|mb|gb|tb"
)
#: Marks that begin a placeholder: number, unit, name.  They occur in no word.
NUMBER, UNIT, NAME = "\u0001", "\u0002", "\u0003"
#: Words that are no names although they often begin a sentence.
COMMON = (
    "About|After|All|Although|Among|An|And|Another|Any|Are|As|Assume|At|Because|Before|Both|But|By|Calculate|Can|Choose"
    "|Compute|Consider|Could|Determine|Did|Do|Does|During|Each|Either|Estimate|Every|Evaluate|Explain|Find|First|For|From|Give"
    "|Given|Had|Has|Have|He|Her|Here|His|How|However|If|In|Is|It|Its|Let|Many|May|Most|My|Name|Next|No|Not|Now|Of|On|Once|One"
    "|Only|Or|Our|Over|Prove|Select|She|Should|Show|Since|Simplify|So|Solve|Some|Suppose|That|The|Their|Then|There|These|They"
    "|This|Those|To|Two|Under|Until|Use|Using|Was|We|Were|What|When|Where|Which|While|Who|Whose|Why|Will|With|Would|Write|You|Your"
)
#: What stands between words.
BREAKS = r"[\x00\x04-\x2F\x3A-\x60\x7B-\xBF\u2000-\u206F\u3000-\u303F]+"


def template_words(text: Column, values: bool) -> Column:
    """The words of a text; a placeholder is its mark, followed by its value if ``values``."""
    value = "$0" if values else ""
    # The look ahead for a capital comes first, so that other words cost nothing more.
    name = f"(?=\\p{{Lu}})(?<!\\p{{L}})(?!(?:{COMMON})(?!\\p{{L}}))\\p{{Lu}}\\p{{Ll}}+"
    out = F.regexp_replace(text, name, f"{NAME}{value}")
    if values:  # 1,000 and 2.5 are one value
        out = F.regexp_replace(out, r"(?<=[0-9])[.,](?=[0-9])", "")
    out = F.regexp_replace(F.lower(out), r"[0-9]+(?:[.,][0-9]+)*", f" {NUMBER}{value} ")
    unit = f"({NUMBER}[0-9]*) +({UNITS})(?![\\p{{L}}0-9])"
    out = F.regexp_replace(out, unit, f"$1 {UNIT}$2" if values else f"$1 {UNIT}")
    words = F.split(out, BREAKS)
    return F.filter(words, lambda w: w != "") if values else F.array_remove(words, "")


def literal_words(text: Column, values: bool) -> Column:
    """The words of a text in lower case; they are their own values."""
    return F.array_remove(F.split(F.lower(text), BREAKS), "")


def windows(length: int, step: int) -> str:
    """SQL for (at, hash) of the windows of the column ``words``."""
    return (
        f"transform(IF(size(words) < {length}, array(), sequence(1, size(words) - {length - 1}, {step})), "
        f"at -> named_struct('at', at, 'hash', xxhash64(slice(words, at, {length}))))"
    )


def benchmark_windows(items: DataFrame, window: int, run: int) -> DataFrame:
    """(item_id, length, whole, item_at, hash): every window of long items, short items whole."""
    short = F.expr("array(named_struct('at', 1, 'hash', xxhash64(words)))")
    whole = F.size("words") < run
    length = F.when(whole, F.size("words")).otherwise(window).alias("length")
    cut = F.explode(F.when(whole, short).otherwise(F.expr(windows(window, 1)))).alias("w")
    cuts = items.select("item_id", "words", length, whole.alias("whole"), cut)
    # Placeholders alone would match any list of names or numbers.
    return cuts.where("exists(slice(words, w.at, length), word -> ascii(word) > 3)").select(
        "item_id", "length", "whole", F.col("w.at").alias("item_at"), F.col("w.hash").alias("hash")
    )


def aligned_runs(candidates: DataFrame, run: int, window: int, literal: bool) -> DataFrame:
    """Keeps candidates whose words agree along the item and whose slots are consistent.

    ``candidates`` holds the words of a document and of an item with their values, and
    the offset between them.  Adds ``matched`` (words that agree) and ``reworded``.
    Slots are judged within each unbroken passage of ``window`` words or more, of which placeholders may
    make up half.  ``literal`` words have no slots and must be equal.
    """
    aligned = F.expr("transform(item_words, (w, i) -> named_struct('a', w, 'b', get(doc_words, i + offset)))")
    # A letter for each word of the item: equal, a slot with another value, or different.
    letters = F.expr(
        "array_join(transform(aligned, p -> CASE WHEN p.a = p.b THEN 'e' "
        "WHEN ascii(p.a) BETWEEN 1 AND 3 AND ascii(p.a) = ascii(p.b) THEN 's' ELSE '-' END), '')"
    )
    passages = F.expr(
        "filter(transform(filter(sequence(1, length(letters)), "
        "i -> substr(letters, i, 1) != '-' AND (i = 1 OR substr(letters, i - 1, 1) = '-')), "
        "i -> named_struct('at', i, 'length', length(regexp_extract(substr(letters, i), '^[es]+', 0)))), "
        f"r -> r.length >= least({window}, length(letters)) "
        "AND 2 * size(filter(slice(aligned, r.at, r.length), p -> ascii(p.a) > 3)) >= r.length)"
    )
    slots = F.expr(
        "transform(passages, r -> array_distinct(filter(slice(aligned, r.at, r.length), p -> ascii(p.a) BETWEEN 1 AND 3)))"
    )
    consistent = F.expr(
        "filter(slots, s -> size(array_distinct(s.a)) = size(s) AND size(array_distinct(s.b)) = size(s))"
    )
    matched = F.length(F.translate("letters", "-", ""))
    needed = F.least(F.lit(run), F.length("letters"))
    equal = F.expr(f"contains(letters, repeat('e', least({run}, length(letters))))")
    judged = candidates.withColumn("aligned", aligned).withColumn("letters", letters).where(matched >= needed)
    judged = judged.withColumn("passages", passages).withColumn("slots", slots).withColumn("consistent", consistent)
    return judged.where(equal if literal else equal | (F.size("consistent") > 0)).select(
        "doc_id",
        "text_key",
        "item_id",
        matched.alias("matched"),
        F.expr("greatest(offset, 0)").cast("long").alias("first_word"),
        F.expr("exists(consistent, s -> exists(s, p -> p.a != p.b))").alias("reworded"),
    )


def leaks(
    named: DataFrame, items: DataFrame, literal: bool, window: int, step: int, shortest: int, broadcast_windows: int
) -> DataFrame:
    """Where texts (doc_id, text_key, text) and ``items`` (item_id, text) agree, by literal words or by templates."""
    run = window + step - 1
    words_of = literal_words if literal else template_words
    worded = items.select("item_id", words_of(F.col("text"), False).alias("words")).where(F.size("words") >= shortest)
    keys = stored(benchmark_windows(worded, window, run), "benchmark-windows")
    # One step for each length of window; whole items must be met wherever they begin.
    steps = {r.length: 1 if r.whole else step for r in keys.groupBy("length").agg(F.max("whole").alias("whole")).collect()}
    if keys.count() <= broadcast_windows:
        keys = F.broadcast(keys)

    words = named.select("doc_id", "text_key", words_of(F.col("text"), False).alias("words"))
    families = [F.expr(windows(n, k)) for n, k in sorted(steps.items() or [(window, step)])]
    probes = words.select("doc_id", "text_key", F.explode(F.concat(*families)).alias("w"))
    probes = probes.select("doc_id", "text_key", F.col("w.at").alias("at"), F.col("w.hash").alias("hash"))
    hits = probes.join(keys, "hash").select("doc_id", "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("offset"))
    hits = stored(hits.distinct(), "leak-candidates")

    # Only the texts with a hit are read again, with the values of their placeholders.
    suspects = hits.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    same = named["doc_id"].eqNullSafe(suspects["__id"]) & (named["text_key"] == suspects["__key"])
    suspect_texts = named.join(suspects, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    suspect_words = suspect_texts.select(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), words_of(F.col("text"), True).alias("doc_words")
    )
    item_words = items.select("item_id", words_of(F.col("text"), True).alias("item_words")).distinct()
    candidates = hits.join(item_words, "item_id").join(
        suspect_words, hits["doc_id"].eqNullSafe(F.col("__id")) & (hits["text_key"] == F.col("__key"))
    )
    return aligned_runs(candidates, run, window, literal)


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    step: int = 6,
    shortest: int = 8,
    broadcast_windows: int = 2_000_000,
) -> DataFrame:
    """Leaks of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    One row per document and item: doc_id, item_id, matched (words of the longest match),
    first_word (its place in the document), reworded (whether slot values differ), text_key.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    named = docs.select("doc_id", text_key().alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    found = leaks(named, items, True, window, step, 1, broadcast_windows).unionByName(
        leaks(named, items, False, window, step, shortest, broadcast_windows)
    )
    best = F.max(F.struct("matched", -F.col("first_word"), ~F.col("reworded")))
    return found.groupBy("doc_id", "text_key", "item_id").agg(best.alias("best")).select(
        "doc_id",
        "item_id",
        F.col("best.matched").cast("long").alias("matched"),
        (-F.col("best.col2")).alias("first_word"),
        (~F.col("best.col3")).alias("reworded"),
        "text_key",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a leaked benchmark item, with all their columns."""
    return without(docs, stored(contaminated(docs, benchmark).select("doc_id", "text_key"), "leaks"))
