"""From raw documents to a training corpus, in five stages.

Toxic documents go; of equal and then of nearly equal texts one stays; documents
that hold benchmark items go; and the rest is mixed from its sources by weight.
Every stage is a function of (spark, docs, folder), where ``folder`` holds the
tables ``documents``, ``labels`` and ``benchmark``.  All but the last return the
columns of ``documents``; the last repeats rows as often as the mix takes them
and numbers the copies in ``copy``.
"""

from pyspark.sql import DataFrame, SparkSession

from trafficlake.llm.common import stored
from trafficlake.llm.decontaminate import drop_contaminated
from trafficlake.llm.exact_dedup import drop_exact_duplicates
from trafficlake.llm.queries import table
from trafficlake.llm.simhash import drop_near_duplicates
from trafficlake.llm.source_mix import take_mix
from trafficlake.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_toxic(docs, table(spark, folder, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return take_mix(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each one's result is written and read again by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
