"""Alerts for live readings far below their road's usual speed at that hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.functions import jsonfields as J
from trafficlake.functions.time import wall_clock
from trafficlake.streaming.triggers import with_trigger


def usual_speeds(readings: DataFrame) -> DataFrame:
    """Mean plausible speed (0 to 300) per road and hour of day."""
    return (
        readings.where(F.col("road_id").isNotNull() & F.col("average_speed").between(0, 300))
        .groupBy("road_id", F.hour(wall_clock("event_time")).alias("hour"))
        .agg(F.avg("average_speed").alias("usual_speed"))
        .where(F.col("hour").isNotNull())
    )


def slowdown_alerts(messages: DataFrame, usual: DataFrame, share: float = 0.5) -> DataFrame:
    """Messages whose speed is below ``share`` of the usual one; only JSON text counts as a road or time."""
    obj = messages.select(
        "topic_partition", "msg_offset", J.parse_single_value(J.utf8_text("value")).alias("obj")
    )

    def text(name):
        return F.when(J.kind(F.try_variant_get("obj", f"$.{name}", "variant")) == "STRING", J.text_field("obj", name)[0])

    reading = F.struct(
        "topic_partition",
        "msg_offset",
        text("road_id").alias("road_id"),
        text("event_time").alias("event_time"),
        J.double_field("obj", "average_speed")[0].alias("average_speed"),
        F.hour(wall_clock(text("event_time"))).alias("hour"),
    )
    # The join's filters on plain columns would be pushed below the parsing and parse every message many times.
    live = obj.select(reading.alias("reading")).select(F.inline(F.array("reading")))
    slow = (F.col("average_speed") >= 0) & (F.col("average_speed") < F.lit(share) * F.col("usual_speed"))
    return (
        live.join(usual, ["road_id", "hour"])
        .where(slow)
        .select("topic_partition", "msg_offset", "road_id", "event_time", "average_speed", "usual_speed")
    )


def slowdown_stream(messages: DataFrame, usual: DataFrame, out_root: str, checkpoint: str, trigger=None):
    """Appends each alert once, as its message arrives.

    ``usual`` is read again for every micro-batch, so pass a stored table of :func:`usual_speeds`.
    """
    return with_trigger(
        slowdown_alerts(messages, usual)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append"),
        trigger,
    ).start(out_root)
