"""Schemas of readings and of the published KPI tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The eight fields of a sensor reading, in their published order.
READING_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType(), True),
        StructField("road_id", StringType(), True),
        StructField("road_type", StringType(), True),
        StructField("zone", StringType(), True),
        StructField("vehicle_count", IntegerType(), True),
        StructField("average_speed", DoubleType(), True),
        StructField("occupancy_rate", IntegerType(), True),
        StructField("event_time", StringType(), True),
    ]
)

READING_COLUMNS = [f.name for f in READING_SCHEMA.fields]
TEXT_FIELDS = ["sensor_id", "road_id", "road_type", "zone", "event_time"]
INT_FIELDS = ["vehicle_count", "occupancy_rate"]
DOUBLE_FIELDS = ["average_speed"]
MEASURES = ["vehicle_count", "average_speed", "occupancy_rate"]

# Partition columns of the native raw zone.
ZONE_PARTITIONS = ["event_date", "zone_key"]
NATIVE_ZONE_SCHEMA = StructType(
    READING_SCHEMA.fields
    + [
        StructField("event_date", StringType(), True),
        StructField("zone_key", StringType(), True),
    ]
)

ZONE_STATS_SCHEMA = StructType(
    [
        StructField("zone", StringType(), True),
        StructField("avg_traffic", DoubleType(), True),
        StructField("max_traffic", IntegerType(), True),
    ]
)
ROAD_STATS_SCHEMA = StructType(
    [
        StructField("road_id", StringType(), True),
        StructField("road_type", StringType(), True),
        StructField("avg_speed", DoubleType(), True),
    ]
)
CONGESTION_SCHEMA = StructType(
    [
        StructField("zone", StringType(), True),
        StructField("congestion_incidents", LongType(), True),
    ]
)

# The three tables the refresh job publishes, in publishing order.
KPI_TABLE_SCHEMAS = {
    "zone_stats": ZONE_STATS_SCHEMA,
    "road_stats": ROAD_STATS_SCHEMA,
    "congestion": CONGESTION_SCHEMA,
}

# Congestion threshold: a reading is congested when occupancy exceeds it.
CONGESTION_THRESHOLD = 80
