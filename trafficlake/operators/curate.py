"""The curated readings table: one row per real reading, with clean names, times and measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.functions.time import instant_epoch_micros
from trafficlake.operators.quality import zone_name_variants


def _usable():
    """True for readings with a sensor and a valid time, else false."""
    return F.col("sensor_id").isNotNull() & instant_epoch_micros("event_time").isNotNull()


def _within(column: str, low, high=None):
    value = F.col(column)
    return F.when((value >= low) if high is None else value.between(low, high), value).alias(column)


def curated(readings: DataFrame) -> DataFrame:
    """Usable readings, each once however often and in whatever spelling it was delivered.

    Zones take their most frequent spelling in all readings, road types are trimmed and in
    lower case, times are instants (UTC unless an offset is given), and measures outside
    their range are NULL.
    """
    # One row per spelling; joined by size, so a short list is broadcast.
    spellings = zone_name_variants(readings).select("zone", "canonical_zone")
    road_type = F.lower(F.trim("road_type"))
    return (
        readings.where(_usable())
        .join(spellings, "zone", "left")
        .select(
            "sensor_id",
            "road_id",
            F.when(road_type != "", road_type).alias("road_type"),
            F.col("canonical_zone").alias("zone"),
            _within("vehicle_count", 0),
            _within("average_speed", 0, 300),
            _within("occupancy_rate", 0, 100),
            F.timestamp_micros(instant_epoch_micros("event_time")).alias("reading_ts"),
        )
        .distinct()
    )


def rejected(readings: DataFrame) -> DataFrame:
    """Readings without a sensor or a valid time, unchanged."""
    return readings.where(~_usable())
