"""The readings topic: a Kafka topic in production, or a folder of topic records offline.

Streams delivered by :func:`topic_stream` always have the columns
``topic_partition``, ``msg_offset``, ``broker_ts`` and ``value`` (bytes), so
the decoding and archiving code does not depend on the transport.  Offline,
a topic is a folder of Parquet files with the columns of a topic reader's
records (``topic_partition``, ``msg_offset``, ``broker_ts``, ``msg_key``,
``msg_value``); each new file is a new slice of the topic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType, TimestampType

from trafficlake.operators.messages import encode_messages

TOPIC_RECORD_SCHEMA = StructType(
    [
        StructField("topic_partition", IntegerType(), True),
        StructField("msg_offset", LongType(), True),
        StructField("broker_ts", TimestampType(), True),
        StructField("msg_key", BinaryType(), True),
        StructField("msg_value", BinaryType(), True),
    ]
)


def topic_stream(
    spark: SparkSession,
    folder: str = None,
    glob: str = None,
    max_files_per_trigger: int = None,
    kafka_servers: str = None,
    topic: str = None,
    max_offsets_per_trigger: int = None,
    starting_offsets: str = "earliest",
    min_partitions: int = None,
) -> DataFrame:
    """Subscribes to the readings topic from the earliest retained offset.

    With ``kafka_servers`` the Kafka source is used (``startingOffsets``
    applies on first start only; later starts resume from the checkpoint).
    Otherwise ``folder`` is read as a file-backed topic; ``glob`` restricts it
    to matching file names.  Micro-batches are bounded by
    ``max_offsets_per_trigger`` or ``max_files_per_trigger``.
    """
    if kafka_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", int(min_partitions))
        raw = reader.load()
        return raw.select(
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_ts"),
            "value",
        )
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    raw = reader.parquet(folder)
    return raw.select("topic_partition", "msg_offset", "broker_ts", F.col("msg_value").alias("value"))


def publish_readings(
    readings: DataFrame, folder: str = None, kafka_servers: str = None, topic: str = None
) -> None:
    """Publishes every reading as one unkeyed JSON message (batch)."""
    publish_texts(encode_messages(readings), folder, kafka_servers, topic)


def publish_texts(texts: DataFrame, folder: str = None, kafka_servers: str = None, topic: str = None) -> None:
    """Publishes the text column ``value`` of every row as one unkeyed UTF-8 message (batch)."""
    messages = texts.select(
        F.lit(None).cast("binary").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value")
    )
    if kafka_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save()
    else:
        messages.write.mode("append").parquet(folder)


def publish_stream(
    readings: DataFrame,
    checkpoint: str,
    folder: str = None,
    kafka_servers: str = None,
    topic: str = None,
    trigger=None,
):
    """Publishes a stream of readings as unkeyed JSON messages; returns the streaming query.

    The Kafka sink delivers at least once (a replayed micro-batch may publish
    twice); the offline file-backed topic is an exactly-once file sink.
    """
    from trafficlake.streaming.triggers import with_trigger

    messages = encode_messages(readings).select(
        F.lit(None).cast("binary").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value")
    )
    writer = messages.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if kafka_servers:
        writer = writer.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic)
        return with_trigger(writer, trigger).start()
    return with_trigger(writer.format("parquet"), trigger).start(folder)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of a file-backed topic written by :func:`publish_readings`: key bytes and value text."""
    return spark.read.parquet(folder).select("key", F.col("value").cast("string").alias("value"))


def readings_stream(spark: SparkSession, folder: str, schema, glob: str = None, max_files_per_trigger: int = None):
    """A folder of Parquet reading files as a stream (new files are new readings)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
