"""The corpus operators over a folder of tables, with the parameters used in production.

Each function takes (spark, folder) and reads ``documents``, ``benchmark``, ``labels``,
``pages`` or ``conversations`` from it, whole.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from trafficlake.llm.chat_format import rotate_perspectives
from trafficlake.llm.decontaminate import contaminated
from trafficlake.llm.exact_dedup import exact_duplicates
from trafficlake.llm.html_text import extract_text
from trafficlake.llm.jaccard_join import similar_texts
from trafficlake.llm.license_scan import scan_licenses
from trafficlake.llm.line_dedup import drop_recurring_lines
from trafficlake.llm.simhash import simhash_components
from trafficlake.llm.source_mix import mix_sources
from trafficlake.llm.token_counts import count_tokens
from trafficlake.llm.toxicity import score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each participant, with what to learn in it."""
    return rotate_perspectives(table(spark, folder, "conversations"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays."""
    return exact_duplicates(table(spark, folder, "documents")).drop("text_key")


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mix_sources(table(spark, folder, "documents")).drop("text_key")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document with the tokenizer in the folder TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(table(spark, folder, "documents"), tokenizer)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate component of every document."""
    return simhash_components(table(spark, folder, "documents")).drop("text_key")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, folder, "pages"))


def without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(table(spark, folder, "documents"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licenses(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, as they are or with other values."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_key")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The expected toxicity grade of every document."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, joined into components."""
    return similar_texts(table(spark, folder, "documents"), shingle=3, percent=90)
