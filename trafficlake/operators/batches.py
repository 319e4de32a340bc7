"""Packing readings into JSON arrays, the content of legacy raw-zone files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.operators.numbering import number_within_groups
from trafficlake.schema import READING_COLUMNS
from trafficlake.sources.raw_zone import with_zone_partitions

# Readings per legacy file.
BATCH_SIZE = 50
# Order of readings inside a date and zone: time first, then every other field.
BATCH_ORDER = ["event_time", "sensor_id", "road_id", "road_type", "zone", "vehicle_count", "average_speed", "occupancy_rate"]


def pack_json_batches(df: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """One row per (event_date, zone_key, batch_no): at most ``size`` readings as one JSON array.

    Readings are numbered within their date and zone without a per-group
    sort in one task (see :mod:`trafficlake.operators.numbering`); each batch
    then holds at most ``size`` rows, so the final grouping is bounded.
    """
    keyed = with_zone_partitions(df.select(*READING_COLUMNS))
    numbered = number_within_groups(keyed, ["event_date", "zone_key"], BATCH_ORDER)
    reading = F.struct(*[F.col(c) for c in READING_COLUMNS])
    batched = numbered.withColumn("batch_no", F.floor((F.col("n") - 1) / size).cast("int"))
    packed = batched.groupBy("event_date", "zone_key", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_readings"),
        F.sort_array(F.collect_list(F.struct(F.col("n"), reading.alias("r")))).alias("items"),
    )
    return packed.select(
        "event_date",
        "zone_key",
        "batch_no",
        "n_readings",
        F.to_json(F.transform("items", lambda x: x["r"]), {"ignoreNullFields": "false"}).alias("payload"),
    )
