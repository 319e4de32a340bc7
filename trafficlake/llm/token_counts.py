"""Token counts of whole texts with a tokenizer file, looked up rather than encoded.

The tokenizer never joins characters across white space, so the tokens of a
text are the sum over its white-space separated pieces.  Lengths of pieces come
from two tiers.  A compact table of the pieces that are frequent in ordinary
text, the whole words of the tokenizer's own vocabulary, is broadcast once.
Its size is bound by the vocabulary.  All other pieces are encoded by the
tokenizer itself, once per Python worker, and remembered in a bounded cache.
No piece is ever shuffled.

Defined results: a NULL text counts as empty and has no tokens; special tokens
written out in a text are counted as the tokenizer's defaults have it.
"""

import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.llm.common import text_blocks

#: Pieces that a worker remembers, and the longest piece worth remembering, in bytes.
CACHE_PIECES, CACHE_BYTES = 1_000_000, 64

_cache = {}


def load_tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encoded_lengths(tokenizer, pieces: list) -> list:
    """Number of tokens of each piece of UTF-8 bytes."""
    texts = [p.decode("utf-8", "replace") for p in pieces]
    return [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def frequent_lengths(tokenizer) -> dict:
    """Lengths of the whole words in the vocabulary: those that end a word and hold no white space."""
    ends = "</w>"
    words = {w.removesuffix(ends) for w in tokenizer.get_vocab() if w.endswith(ends)}
    pieces = sorted(w.encode() for w in words if w.isascii() and w.isprintable() and w)
    return dict(zip(pieces, encoded_lengths(tokenizer, pieces)))


def count_with(definition, frequent):
    """A function for mapInArrow that adds n_tokens to (doc_id, n_bytes, text) batches."""

    def count(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, table, cache = load_tokenizer(definition.value), frequent.value, _cache
        if cache.get("of") != hash(definition.value):
            cache.clear()
            cache["of"] = hash(definition.value)
        for batch in batches:
            counts = []
            for text in batch.column("text").cast(pa.binary()):
                total = 0
                for block in text_blocks(text.as_py()):
                    misses = {}
                    for piece in block.split():
                        n = table.get(piece) or cache.get(piece)
                        if n is None:
                            misses[piece] = misses.get(piece, 0) + 1
                        else:
                            total += n
                    lengths = encoded_lengths(tokenizer, list(misses))
                    total += sum(n * k for n, k in zip(lengths, misses.values()))
                    if len(cache) + len(misses) > CACHE_PIECES:
                        cache.clear()
                        cache["of"] = hash(definition.value)
                    cache.update((p, n) for p, n in zip(misses, lengths) if len(p) <= CACHE_BYTES)
                counts.append(total)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer_file`` is a file of the tokenizers library whose pre-tokenizer
    splits at white space and drops it; the driver reads it and ships its text.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(frequent_lengths(load_tokenizer(definition)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sized = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    counted = sized.mapInArrow(count_with(context.broadcast(definition), frequent), "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
