"""Daily zone summaries that answer for any period without the readings.

A summary holds the number of a day's readings, a HyperLogLog sketch of their sensors and a KLL sketch of
their speeds.  Sketches of several days merge into that of the period, so summaries of a few kilobytes can
outlive the readings.  Errors don't grow with the period: distinct sensors are about 1% off, and the rank of a
speed percentile less than 1%.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlake.functions.time import wall_clock
from trafficlake.session import ensure_checkpoint_dir
from trafficlake.sources import files

#: Sizes of the sketches: 2^14 registers, and 400 values on the lowest level.
SENSOR_BITS, SPEED_K = 14, 400


def daily_summaries(readings: DataFrame) -> DataFrame:
    """One summary per day and zone; readings without a valid time have none."""
    days = readings.select(F.to_date(wall_clock("event_time")).alias("day"), "zone", "sensor_id", "average_speed")
    summaries = days.groupBy("day", "zone").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.hll_sketch_agg("sensor_id", SENSOR_BITS).alias("sensors"),
        F.kll_sketch_agg_double("average_speed", SPEED_K).alias("speeds"),
    )
    return summaries.where("day IS NOT NULL")


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("n_readings").alias("n_readings"),
        F.hll_union_agg("sensors").alias("sensors"),
        F.kll_merge_agg_double("speeds", SPEED_K).alias("speeds"),
    )


def add_to_summaries(readings: DataFrame, path: str) -> None:
    """Adds new readings, late ones too, to the summaries stored at ``path``; only their days are rewritten."""
    spark = readings.sparkSession
    ensure_checkpoint_dir(spark)
    new = daily_summaries(readings).checkpoint()
    if files.exists(spark, path):
        stored = spark.read.parquet(path).join(new.select("day").distinct(), "day", "left_semi")
        new = merged(stored.unionByName(new), "day", "zone").checkpoint()
    new.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def zone_summary(spark: SparkSession, path: str, first_day, last_day) -> DataFrame:
    """Per zone with readings from ``first_day`` to ``last_day``, both inclusive: their exact number, and
    estimates of their distinct sensors and of the median and 90th percentile of their speeds."""
    period = merged(spark.read.parquet(path).where(F.col("day").between(F.lit(first_day), F.lit(last_day))), "zone")
    measured = F.kll_sketch_get_n_double("speeds") > 0

    def percentile(q):
        return F.when(measured, F.kll_sketch_get_quantile_double("speeds", F.lit(q)))

    return period.select(
        "zone",
        "n_readings",
        F.hll_sketch_estimate("sensors").cast("double").alias("approx_sensors"),
        percentile(0.5).alias("speed_p50"),
        percentile(0.9).alias("speed_p90"),
    )
