"""Access to the stored tables of a lake folder.

A lake folder holds one Parquet table per name: ``readings``,
``traffic_messages``, ``raw_batches`` and ``consumer_offsets``.  Readers pass
the folder, never a built-in location.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlake.schema import READING_COLUMNS, READING_SCHEMA


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """A path from which Spark streams the stored table ``name``, be it one file or a folder of files.

    Streams can't start at the path of a single file, but at a pattern that only this file matches.
    """
    return os.path.join(root, f"[{name[0]}]{name[1:]}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name``."""
    return spark.read.parquet(table_path(root, name))


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings with exactly the eight typed columns."""
    return enforce_reading_types(read_table(spark, root, "readings"))


def enforce_reading_types(df: DataFrame) -> DataFrame:
    """Project any table carrying the reading columns onto the reading schema.

    Missing columns become typed NULLs; others are converted with ``try_cast``
    so that an unconvertible value is NULL rather than an error.
    """
    present = set(df.columns)
    cols = []
    for field in READING_SCHEMA.fields:
        if field.name in present and df.schema[field.name].dataType == field.dataType:
            cols.append(F.col(field.name))
        elif field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records of the readings topic: topic_partition, msg_offset, broker_ts, msg_key, msg_value."""
    return read_table(spark, root, "traffic_messages")


def read_raw_batches(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the legacy raw zone: file_path, modified_at, size_bytes, content."""
    return read_table(spark, root, "raw_batches")


def read_consumer_offsets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consumer_offsets")


__all__ = [
    "READING_COLUMNS",
    "enforce_reading_types",
    "read_consumer_offsets",
    "read_messages",
    "read_raw_batches",
    "read_readings",
    "read_table",
    "stream_path",
    "table_path",
]
