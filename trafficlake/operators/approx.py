"""Approximate aggregates for dashboards: distinct sensors and speed percentiles.

Both use Spark's mergeable sketches (HyperLogLog++ and Greenwald-Khanna
quantile summaries), which aggregate map-side, so a zone or road holding a
large share of the readings never reaches one task as raw rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps
# estimates well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Percentile accuracy: rank error at most n / accuracy.  Groups smaller than
# the sketch's buffer are summarized without compression, hence exactly.
PERCENTILE_ACCURACY = 10000
PERCENTILES = (0.5, 0.9, 0.99)


def approx_distinct_sensors_by_zone(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL sensor ids per zone."""
    return df.groupBy("zone").agg(
        F.approx_count_distinct("sensor_id", rsd).cast("double").alias("approx_sensors")
    )


def approx_speed_percentiles(df: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of speed per road."""
    q = F.percentile_approx("average_speed", list(PERCENTILES), accuracy)
    return (
        df.where(F.col("road_id").isNotNull() & F.col("average_speed").isNotNull())
        .groupBy("road_id")
        .agg(q.alias("q"))
        .select(
            "road_id",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )
