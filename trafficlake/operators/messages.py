"""Topic messages: decoding, schema enforcement, encoding, quarantine and delivery reports.

A message is well-formed when its bytes are valid UTF-8 and the text, with
white space around it, is exactly one strict JSON object.  Decoding is done
by Spark's variant parser (see :mod:`trafficlake.functions.jsonfields`), so
it stays inside the JVM and works the same on tables and streams.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.functions import jsonfields as J
from trafficlake.functions.time import instant_epoch_micros
from trafficlake.schema import DOUBLE_FIELDS, INT_FIELDS, READING_COLUMNS, TEXT_FIELDS


def parsed_messages(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Adds ``raw_value`` (text when valid UTF-8), ``obj`` (the JSON object or NULL) and ``reason``
    (NULL for a well-formed message, else 'empty', 'invalid_utf8' or 'not_json_object')."""
    text = J.utf8_text(value)
    parsed = messages.withColumn("raw_value", text).withColumn("_v", J.parse_reading("raw_value"))
    reason = (
        F.when(F.length(F.col(value)) == 0, F.lit("empty"))
        .when(F.col("raw_value").isNull(), F.lit("invalid_utf8"))
        .when(~J.is_object("_v"), F.lit("not_json_object"))
    )
    return (
        parsed.withColumn("obj", F.when(J.is_object("_v"), F.col("_v")))
        .withColumn("reason", reason)
        .drop("_v")
    )


def with_reading_fields(parsed: DataFrame, flag: str = None) -> DataFrame:
    """Adds the eight reading columns decoded from ``obj``, and optionally a wrong-kind flag."""
    cols, wrong = J.reading_fields(F.col("obj"))
    out = parsed
    for name in READING_COLUMNS:
        out = out.withColumn(name, cols[name])
    if flag:
        out = out.withColumn(flag, F.col("obj").isNull() | wrong)
    return out


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message: position, the eight reading columns, ``is_corrupt`` and ``raw_value``.

    ``is_corrupt`` marks messages that are not well-formed or that carry a
    field of the wrong kind; the field itself is then NULL.
    """
    decoded = with_reading_fields(parsed_messages(messages), flag="is_corrupt")
    return decoded.select("topic_partition", "msg_offset", *READING_COLUMNS, "is_corrupt", "raw_value")


def enforce_schema(messages: DataFrame) -> DataFrame:
    """Exactly the eight typed reading columns for every message; unconvertible values NULL."""
    return with_reading_fields(parsed_messages(messages)).select(*READING_COLUMNS)


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded as one JSON reading, with the reason and the unchanged bytes."""
    return (
        parsed_messages(messages)
        .where(F.col("reason").isNotNull())
        .select("topic_partition", "msg_offset", "broker_ts", "reason", "msg_value")
    )


def encode_messages(readings: DataFrame) -> DataFrame:
    """One JSON message value per reading, all eight fields present, NULL as null."""
    return readings.select(J.reading_json().alias("value"))


def message_lateness(messages: DataFrame, late_seconds: float = 300.0) -> DataFrame:
    """Per UTC day of broker time: messages with a valid reading time, late ones, early ones and the worst delay.

    The reading's instant is its text read as UTC, or shifted by its offset.
    Lateness is broker time minus that instant, in seconds.  Messages without
    a valid time have no lateness and are not counted; no row filter sits
    between parsing and aggregation, so each message is parsed once.
    """
    parsed = parsed_messages(messages)
    et = F.try_variant_get("obj", "$.event_time", "variant")
    texts = parsed.select(
        "broker_ts", F.when(J.kind(et) == "STRING", F.try_variant_get(et, "$", "string")).alias("et_text")
    )
    reading_us = instant_epoch_micros("et_text")
    broker_us = F.unix_micros("broker_ts")
    timed = texts.select(
        F.date_from_unix_date(F.floor(broker_us / F.lit(86400 * 1000000)).cast("int")).alias("day"),
        ((broker_us - reading_us) / F.lit(1e6)).alias("lateness"),
    )
    per_day = timed.groupBy("day").agg(
        F.count("lateness").alias("n_messages"),
        F.count_if(F.col("lateness") > F.lit(float(late_seconds))).alias("n_late"),
        F.count_if(F.col("lateness") < 0).alias("n_ahead"),
        F.max("lateness").alias("max_lateness_s"),
    )
    return per_day.where(F.col("n_messages") > 0)


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per consumer group and topic partition: retained range, committed position, lag and expired messages.

    Partitions come from the topic and groups from the commits.  The report
    covers every group on every partition: the list of group names (one
    entry per consumer group, a configuration-sized list) is a scalar
    subquery exploded beside each partition's range, then the deduplicated
    commits are joined on (group, partition).
    """
    ranges = messages.groupBy("topic_partition").agg(
        F.min("msg_offset").alias("log_start"),
        (F.max("msg_offset") + 1).alias("log_end"),
    )
    groups = offsets.agg(F.array_sort(F.collect_set("consumer_group"))).scalar()
    commits = offsets.groupBy("consumer_group", "topic_partition").agg(
        F.max("committed_offset").alias("committed_offset")
    )
    pairs = ranges.select(F.explode(groups).alias("consumer_group"), "topic_partition", "log_start", "log_end")
    joined = pairs.join(commits, ["consumer_group", "topic_partition"], "left")
    committed = F.col("committed_offset")
    position = F.when(committed.isNull() | (committed < F.col("log_start")), F.col("log_start")).otherwise(committed)
    return joined.select(
        "consumer_group",
        "topic_partition",
        "log_start",
        "log_end",
        "committed_offset",
        F.greatest(F.col("log_end") - position, F.lit(0)).cast("bigint").alias("lag"),
        F.when(committed < F.col("log_start"), F.col("log_start") - committed).otherwise(F.lit(0)).cast("bigint").alias(
            "expired"
        ),
    )


def topic_redelivery_rate(messages: DataFrame) -> DataFrame:
    """Per topic partition and UTC day of broker time: messages, redelivered copies
    (same bytes as a message at a lower offset of the same partition) and their share.

    The first offset of each distinct value is an aggregate per (partition,
    digest), combined map-side, so a value repeated very often (such as empty
    messages) is not collected in one task; it is joined back on the same key.
    """
    keyed = messages.select(
        "topic_partition",
        "msg_offset",
        F.date_from_unix_date(F.floor(F.unix_micros("broker_ts") / F.lit(86400 * 1000000)).cast("int")).alias("day"),
        F.sha2("msg_value", 256).alias("digest"),
    )
    first = keyed.groupBy("topic_partition", "digest").agg(F.min("msg_offset").alias("first_offset"))
    marked = keyed.join(first, ["topic_partition", "digest"]).select(
        "topic_partition", "day", (F.col("msg_offset") > F.col("first_offset")).alias("copy")
    )
    return (
        marked.groupBy("topic_partition", "day")
        .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if("copy").alias("n_redelivered"))
        .withColumn("redelivered_share", F.col("n_redelivered") / F.col("n_messages"))
    )


def message_schema_drift(messages: DataFrame) -> DataFrame:
    """Every field and kind of value in the messages, with its first and last day and whether a reading has it.

    Only a message's own fields count, not those of objects in it.
    """
    obj = J.parse_single_value(J.utf8_text("msg_value"))
    own = F.get(F.filter(F.array(obj), J.is_object), F.lit(0))
    fields = messages.select(
        F.date_from_unix_date(F.floor(F.unix_micros("broker_ts") / 86_400_000_000).cast("int")).alias("day"),
        F.explode(F.try_variant_get(own, "$", "map<string,variant>")).alias("field_name", "value"),
    )
    kind = J.kind("value")
    whole = kind.isin(*J.INTEGER_KINDS) & F.try_variant_get("value", "$", "int").isNotNull()
    value_kind = (
        F.when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.isNull() | (kind == "VOID"), "null")
        .when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
        .when(whole, "integer")
        .otherwise("number")
    )
    expected = {"string": TEXT_FIELDS, "integer": INT_FIELDS + DOUBLE_FIELDS, "number": DOUBLE_FIELDS, "null": READING_COLUMNS}
    known = reduce(or_, [(F.col("value_kind") == k) & F.col("field_name").isin(names) for k, names in expected.items()])
    found = fields.groupBy("field_name", value_kind.alias("value_kind")).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_messages")
    )
    return found.withColumn("is_expected", known)
