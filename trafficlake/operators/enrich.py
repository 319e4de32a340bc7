"""Per-reading derived columns.  Each adds one or two columns and keeps every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.functions.text import legacy_partition_path, zone_key
from trafficlake.functions.time import event_date_text, is_rush_hour, iso_text, wall_clock

# Speed offset per road type, in km/h; exact type text only, anything else adds 0.
SPEED_OFFSETS = {"autoroute": 20.0, "rue": -10.0}


def flag_rush_hour(df: DataFrame) -> DataFrame:
    """Adds ``is_rush_hour``: hour of the reading time in 8-10 or 17-19; NULL without a time."""
    return df.withColumn("is_rush_hour", is_rush_hour(wall_clock("event_time")))


def adjust_speed(df: DataFrame, offsets: dict = None, floor: float = 0.0) -> DataFrame:
    """Adds ``adjusted_speed`` = max(floor, average_speed + road-type offset); NULL stays NULL."""
    offsets = SPEED_OFFSETS if offsets is None else offsets
    offset = F.lit(0.0)
    for road_type, delta in reversed(list(offsets.items())):
        offset = F.when(F.col("road_type") == F.lit(road_type), F.lit(float(delta))).otherwise(offset)
    adjusted = F.greatest(F.lit(float(floor)), F.col("average_speed") + offset)
    return df.withColumn(
        "adjusted_speed", F.when(F.col("average_speed").isNotNull(), adjusted).cast("double")
    )


def derive_event_date(df: DataFrame) -> DataFrame:
    """Adds ``event_date``: the text of ``event_time`` before its first 'T', unvalidated."""
    return df.withColumn("event_date", event_date_text("event_time"))


def sanitize_zone(df: DataFrame) -> DataFrame:
    """Adds ``zone_key``: the zone with each space replaced by '_'."""
    return df.withColumn("zone_key", zone_key("zone"))


def partition_path(df: DataFrame, root: str) -> DataFrame:
    """Adds ``partition_path`` = <root>/<event_date>/<zone_key> of the legacy layout."""
    return df.withColumn("partition_path", legacy_partition_path(root))


def convert_event_time(df: DataFrame) -> DataFrame:
    """Adds ``event_ts`` (wall-clock ``timestamp_ntz``) and ``iso_text`` (its canonical text)."""
    return df.withColumn("event_ts", wall_clock("event_time")).withColumn("iso_text", iso_text("event_ts"))


def with_time(df: DataFrame, name: str = "ts") -> DataFrame:
    """Adds the parsed reading time under ``name``."""
    return df.withColumn(name, wall_clock("event_time"))
