"""Recovery of quarantined topic messages whose damage leaves no doubt about the reading.

A producer may wrap its object in a list, add text after it, use single quotes or
encode it as ISO-8859-1.  Such readings are filed like archived ones, in a folder
of their own beside the archive; the quarantine itself is never changed.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlake.functions import jsonfields as J
from trafficlake.operators.messages import with_reading_fields
from trafficlake.streaming.archive import archive_rows
from trafficlake.streaming.triggers import with_trigger

QUARANTINE_SCHEMA = "topic_partition int, msg_offset long, broker_ts timestamp, reason string, msg_value binary"


def holds_object(text: Column) -> Column:
    return J.is_object(J.parse_single_value(text))


def leading_object(text: Column) -> Column:
    """The JSON object that the text begins with, if no '{' follows it; else NULL."""
    tail = F.substring_index(text, "{", -1)
    head = F.left(text, F.char_length(text) - F.char_length(tail))
    # The parser stops after the first value, so this tells whether an object ends before the last '{'.
    ends_earlier = J.is_object(F.try_parse_json(F.left(head, F.char_length(head) - 1)))

    def longer(found, piece):
        more = F.concat(found["text"], piece, F.lit("}"))
        return F.when(found["whole"], found).otherwise(F.struct(more.alias("text"), holds_object(more).alias("whole")))

    start = F.struct(head.alias("text"), F.lit(False).alias("whole"))
    found = F.aggregate(F.split(tail, "[}]"), start, longer, lambda f: F.when(f["whole"], f["text"]))
    return F.when(text.startswith("{") & J.is_object(F.try_parse_json(text)) & ~ends_earlier, found)


def recovered_text(value: str = "msg_value") -> Column:
    """The message's one JSON object as text, or NULL when the damage is ambiguous.

    Tried in this order: the text itself; the only element of an array; an object with text
    after it that holds no '{'; the text with double quotes for single ones.  Bytes that aren't
    valid UTF-8 are read as ISO-8859-1.
    """
    text = F.coalesce(J.utf8_text(value), F.decode(F.col(value), "ISO-8859-1"))
    text = F.regexp_replace(text, r"^\s+|\s+$", "")
    element = F.when(text.startswith("[") & text.endswith("]"), F.substring(text, F.lit(2), F.char_length(text) - 2))
    requoted = F.replace(text, F.lit("'"), F.lit('"'))
    return F.coalesce(*[F.when(holds_object(t), t) for t in (text, element)], leading_object(text), F.when(holds_object(requoted), requoted))


def recovered_messages(quarantined: DataFrame) -> DataFrame:
    """Archive rows of the quarantined messages (table or stream) that can be recovered."""
    texts = quarantined.select("topic_partition", "msg_offset", recovered_text().alias("raw_value"))
    return archive_rows(with_reading_fields(texts.withColumn("obj", J.parse_reading("raw_value"))))


def recovery_stream(spark: SparkSession, quarantine_root: str, recovered_root: str, checkpoint: str, trigger=None):
    """Files what can be recovered from the archiving stream's quarantine, each message once.

    A later run with the same checkpoint reads only what came into quarantine since.
    :func:`~trafficlake.streaming.archive.read_archive` reads ``recovered_root`` too.
    """
    rows = recovered_messages(spark.readStream.schema(QUARANTINE_SCHEMA).parquet(quarantine_root))
    return with_trigger(
        rows.repartition("event_date", "zone_key")
        .writeStream.format("json")
        .partitionBy("event_date", "zone_key")
        .option("checkpointLocation", os.path.join(checkpoint, "recovery"))
        .outputMode("append"),
        trigger,
    ).start(recovered_root)
