"""A per-day zone KPI table maintained incrementally.

The stored table is Parquet partitioned by day.  When new readings arrive,
only the days they touch are recomputed from all readings so far, and those
day partitions are replaced with Spark's dynamic partition overwrite; other
days are not rewritten.

A day's partition is named by the first ten characters of the date text.  A time
written with a space has its clock time in the date text, which would otherwise
make a partition for each such reading.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlake.functions.time import event_date_text
from trafficlake.operators.kpis import congested

DAILY_COLUMNS = ["event_date", "zone", "n_readings", "avg_traffic", "max_traffic", "congestion_incidents"]


def _day_part(col):
    """Partition value of a date text: never NULL or empty, so '' and NULL stay distinct days."""
    return F.when(col.isNull(), F.lit("null")).otherwise(F.concat(F.lit("d"), F.left(col, F.lit(10))))


def daily_zone_kpis(readings: DataFrame) -> DataFrame:
    """Per (event_date, zone): readings, mean and peak traffic, congested readings."""
    return (
        readings.withColumn("event_date", event_date_text("event_time"))
        .groupBy("event_date", "zone")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.avg("vehicle_count").alias("avg_traffic"),
            F.max("vehicle_count").alias("max_traffic"),
            F.count_if(congested()).alias("congestion_incidents"),
        )
    )


def _write(table: DataFrame, path: str, dynamic: bool) -> None:
    (
        table.withColumn("day_part", _day_part(F.col("event_date")))
        .repartition("day_part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy("day_part")
        .parquet(path)
    )


def build_daily_kpis(readings: DataFrame, path: str) -> None:
    """Writes the whole table from all readings."""
    _write(daily_zone_kpis(readings), path, dynamic=False)


def upsert_daily_kpis(all_readings: DataFrame, new_readings: DataFrame, path: str) -> None:
    """Recomputes the days touched by ``new_readings`` from ``all_readings`` (which include
    them) and replaces only those day partitions."""
    touched = new_readings.select(_day_part(event_date_text("event_time")).alias("day_part")).distinct()
    affected = all_readings.withColumn("day_part", _day_part(event_date_text("event_time"))).join(
        touched, "day_part", "left_semi"
    )
    _write(daily_zone_kpis(affected.drop("day_part")), path, dynamic=True)


def read_daily_kpis(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*DAILY_COLUMNS)
