"""Toxicity grades by cumulative-link (ordinal) logistic regression on sparse text features.

A text's features are its distinct words and their beginnings, so that inflected
forms of an insult share weights.  One weight vector serves all grades; ordered
thresholds cut its score into severity grades: P(grade > k) = s(x.w - c_k).  The
output is the expected severity, the sum of these chances over the thresholds.

Labels say toxic or not.  Severity grades for the toxic ones come from how much
toxic vocabulary they hold: grade 1 holds one or two of the words that mark
toxic texts, grade 2 three to five, grade 3 more.

The model is fitted on at most ``sample`` labelled documents, drawn by the hash of
their ids.  Every document is then scored over its whole text, with one lookup for
most of its distinct words.

Defined results: a NULL text is an empty text; empty texts get the chance of a
text without any feature.  Labelled rows with a NULL label are left out of the
fit.  Without labelled documents of both kinds nothing can be learned and every
severity is 0.  Extra columns are ignored.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.common import stored, text_blocks

#: Turns every ASCII character but a-z into a space.
LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
#: A word's features besides itself: its first letters, so many of them.
STEMS = (4, 5, 6, 7, 8)
#: Highest number of toxic words in each toxic grade but the last.
GRADES = (2, 5)


def distinct_words(text: bytes) -> set:
    """All distinct words of a text, as UTF-8 in lower case."""
    found = set()
    for block in text_blocks(text):
        found.update(block.decode("utf-8", "replace").lower().encode().translate(LETTERS).split())
    return found


def sample_words(labelled: DataFrame) -> pa.Table:
    """(toxic, distinct words) of the labelled texts."""

    def run(batches):
        for batch in batches:
            words = [[w.decode("utf-8", "replace") for w in distinct_words(t.as_py())] for t in batch.column("text").cast(pa.binary())]
            yield pa.record_batch([batch.column("toxic"), pa.array(words, pa.list_(pa.string()))], names=["toxic", "words"])

    return labelled.select("toxic", "text").mapInArrow(run, "toxic int, words array<string>").toArrow()


def stems_of(words: pa.Array, n: int) -> pa.Array:
    """The first ``n`` letters of each word and a star; NULL for shorter words."""
    stem = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "", "*")
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), n), stem, pa.scalar(None, pa.string()))


def marking(toxic: np.ndarray, owner: np.ndarray, feature: np.ndarray, size: int, least: int, lift: float) -> np.ndarray:
    """Which features mark toxic texts; ``owner`` and ``feature`` say what each text holds."""
    once = np.unique(owner * np.int64(size) + feature)
    bad = toxic[once // size] == 1
    in_toxic, in_clean = (np.bincount(once[b] % size, minlength=size) for b in (bad, ~bad))
    rate = in_toxic / toxic.sum() / ((in_clean + 0.5) / (len(toxic) - toxic.sum()))
    return (in_toxic >= least) & (rate >= lift)


def fit(toxic: np.ndarray, lengths: np.ndarray, words: pa.Array, least: int = 4, lift: float = 25.0, rounds: int = 400) -> dict:
    """Fits the model on texts of ``lengths`` words each: weights by feature, and thresholds.

    Only features that occur in ``least`` toxic texts, and ``lift`` times as often in
    toxic texts as in others, take part.
    """
    nothing = {"weights": {}, "thresholds": np.full(len(GRADES) + 1, np.inf)}
    if not toxic.any() or toxic.all():
        return nothing
    n = len(toxic)
    text = np.repeat(np.arange(n, dtype=np.int32), lengths)
    coded = words.dictionary_encode()
    word = coded.indices.to_numpy()
    names, owners, columns, toxic_word = [], [], [], np.zeros(len(coded.dictionary), bool)
    for stem in (0, *STEMS):  # one kind of feature at a time keeps the driver's memory small
        kind = (stems_of(coded.dictionary, stem) if stem else coded.dictionary).dictionary_encode()
        if not len(kind.dictionary):
            continue
        of_word = kind.indices.fill_null(-1).to_numpy()
        feature = of_word[word]
        held = feature >= 0
        chosen = marking(toxic, text[held], feature[held], len(kind.dictionary), least, lift)
        toxic_word |= (of_word >= 0) & chosen[of_word]
        held &= chosen[feature]
        owners.append(text[held])
        columns.append((np.cumsum(chosen) - 1 + len(names))[feature[held]])
        names += kind.dictionary.filter(pa.array(chosen)).to_pylist()
    if not names:
        return nothing
    owner, column = np.concatenate(owners), np.concatenate(columns)
    counts = np.bincount(text[toxic_word[word]], minlength=n)
    grade = np.where(toxic == 1, 1 + np.searchsorted(GRADES, counts), 0)

    k = len(names)
    weights, momentum, cuts = np.zeros(k), np.zeros(k), np.arange(1.0, len(GRADES) + 2)
    above = (grade[:, None] > np.arange(len(cuts))).astype(float)
    scale = np.maximum(np.bincount(column, minlength=k), 1.0)
    for _ in range(rounds):
        x = np.bincount(owner, weights[column], n)
        error = above - 1 / (1 + np.exp(np.clip(cuts - x[:, None], -30, 30)))
        slope = np.bincount(column, error.sum(axis=1)[owner], k) / scale - 0.01 * weights
        momentum = 0.9 * momentum + 0.1 * slope
        weights = np.maximum(weights + 0.5 * momentum, 0)
        cuts = np.sort(cuts - 2.0 * error.mean(axis=0))
    return {"weights": dict(zip(names, weights.tolist())), "thresholds": cuts}


def train(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> dict:
    """Fits the model on at most ``sample`` rows of ``docs`` (doc_id, text) labelled by ``labels`` (doc_id, toxic)."""
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "toxicity-labels")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    table = sample_words(texts.withColumn("toxic", F.col("toxic").cast("int"))).combine_chunks()
    if not len(table):
        return fit(np.zeros(0, int), np.zeros(0, int), pa.array([], pa.string()))
    words = table.column("words").chunk(0)
    return fit(table.column("toxic").to_numpy(), pc.list_value_length(words).to_numpy(), words.flatten())


def word_score(word: str, weights: dict) -> float:
    return weights.get(word, 0.0) + sum(weights.get(word[:n] + "*", 0.0) for n in STEMS if len(word) >= n)


def scorer(model):
    """For mapInArrow: puts ``severity`` in the place of the last column, the text."""

    def run(batches):
        weights, cuts = model.value["weights"], model.value["thresholds"]
        # Few words can have a weight at all, and their first letters tell.
        starts = {name.rstrip("*").encode()[: STEMS[0]] for name in weights}
        for batch in batches:
            scores = []
            for text in batch.column(batch.num_columns - 1).cast(pa.binary()):
                words = sorted(w for w in distinct_words(text.as_py()) if w[: STEMS[0]] in starts)
                scores.append(sum(word_score(w.decode("utf-8", "replace"), weights) for w in words))
            chances = 1 / (1 + np.exp(np.clip(cuts - np.array(scores)[:, None], -30, 30)))
            chances[:, np.isinf(cuts)] = 0
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            names = [*batch.schema.names[:-1], "severity"]
            yield pa.record_batch([*columns, pa.array(chances.sum(axis=1))], names=names)

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, limit: float = 0.3, sample: int = 10_000) -> DataFrame:
    """One row per row of ``docs``: doc_id, severity (0 to 3, expected grade) and toxic (severity >= limit)."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, sample))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("__text"))
    scored = texts.mapInArrow(scorer(model), "doc_id long, severity double")
    return scored.withColumn("toxic", F.col("severity") >= limit)


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.3, sample: int = 10_000) -> DataFrame:
    """``docs`` without the toxic ones, with all their columns; rows are scored in place and never shuffled."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, sample))
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    text = F.coalesce(F.col(f"c{names.index('text')}"), F.lit("")).alias("__text")
    schema = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(docs.schema)) + ", severity double"
    scored = plain.select("*", text).mapInArrow(scorer(model), schema)
    return scored.where(F.col("severity") < limit).drop("severity").toDF(*names)
