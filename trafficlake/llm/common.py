"""Helpers that the corpus operators share."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlake.session import work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is.

    Pure ASCII text, told by its byte length, takes Spark's fast ``lower``.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared checkpoint folder, which goes when the application ends."""
    path = work_dir(spark, name)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder in the shared checkpoint folder and reads it back.

    Cuts the lineage so that lost executors cost no recomputation, and gives
    the planner the table's true size.  The folder goes when the application ends.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """64-bit hash of a row's text; together with doc_id it names the row."""
    return F.xxhash64(F.col(text))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows named by ``rejected`` (doc_id, text_key).

    A row goes only when both its doc_id (NULL equals NULL) and its text match,
    so rows that share an id by mistake are judged one by one.
    """
    bad = rejected.select(F.col("doc_id").alias("__bad_id"), F.col("text_key").alias("__bad_key")).distinct()
    same = docs["doc_id"].eqNullSafe(bad["__bad_id"]) & (text_key() == bad["__bad_key"])
    return docs.join(bad, same, "left_anti")


_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def text_blocks(text: bytes, block: int = 1 << 20):
    """The text in pieces of ``block`` bytes or so, cut at white space.

    A very long text is then never taken apart into words all at once.
    """
    start = 0
    while len(text) - start > 2 * block:
        space = _SPACE.search(text, start + block)
        if not space:
            break
        yield text[start : space.start()]
        start = space.end()
    yield text[start:] if start else text
