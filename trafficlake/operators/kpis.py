"""The published KPI tables and the partial aggregate they roll up from.

All aggregates plan as partial (map-side) plus final hash aggregation, so a
zone or road holding a large share of the readings is combined inside each
task before the shuffle.  Group keys compare as exact text and NULL is a group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlake.schema import CONGESTION_THRESHOLD


def congested(threshold: int = CONGESTION_THRESHOLD):
    """Congestion predicate: occupancy strictly above the threshold; NULL never."""
    return F.coalesce(F.col("occupancy_rate") > F.lit(threshold), F.lit(False))


def count_readings(df: DataFrame) -> DataFrame:
    """One row, ``event_count``: every row counts, repeats and all-NULL rows included."""
    return df.agg(F.count(F.lit(1)).alias("event_count"))


def filter_congested(df: DataFrame, threshold: int = CONGESTION_THRESHOLD) -> DataFrame:
    """Readings with occupancy strictly above the threshold."""
    return df.where(F.col("occupancy_rate") > F.lit(threshold))


def zone_stats(df: DataFrame) -> DataFrame:
    """Mean and largest vehicle count per zone."""
    return df.groupBy("zone").agg(
        F.avg("vehicle_count").alias("avg_traffic"),
        F.max("vehicle_count").alias("max_traffic"),
    )


def road_stats(df: DataFrame) -> DataFrame:
    """Mean speed per (road, road type), each reading counting once."""
    return df.groupBy("road_id", "road_type").agg(F.avg("average_speed").alias("avg_speed"))


def road_type_stats(df: DataFrame) -> DataFrame:
    """Mean speed per road type over readings (not over per-road means)."""
    return df.groupBy("road_type").agg(F.avg("average_speed").alias("avg_speed"))


def congestion_by_zone(df: DataFrame, threshold: int = CONGESTION_THRESHOLD) -> DataFrame:
    """Congested readings per zone; zones without any are absent."""
    return (
        filter_congested(df.select("zone", "occupancy_rate"), threshold)
        .groupBy("zone")
        .agg(F.count(F.lit(1)).alias("congestion_incidents"))
    )


def rank_congestion(counts: DataFrame) -> DataFrame:
    """Order a (zone, congestion_incidents) table, busiest first, ties by zone, NULL last."""
    return counts.orderBy(F.col("congestion_incidents").desc(), F.col("zone").asc_nulls_last())


def congestion_ranked(df: DataFrame, threshold: int = CONGESTION_THRESHOLD) -> DataFrame:
    """The published congestion table: incidents per zone, highest first."""
    return rank_congestion(congestion_by_zone(df, threshold))


def congestion_rate_by_zone(df: DataFrame, threshold: int = CONGESTION_THRESHOLD) -> DataFrame:
    """Share of measured readings that are congested, per zone."""
    out = df.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count("occupancy_rate").alias("n_measured"),
        F.count_if(congested(threshold)).alias("congestion_incidents"),
    )
    return out.withColumn(
        "congestion_rate",
        F.try_divide(F.col("congestion_incidents").cast("double"), F.col("n_measured").cast("double")),
    ).withColumn(
        "congestion_rate", F.when(F.col("n_measured") > 0, F.col("congestion_rate"))
    )


def kpi_partial_aggregate(df: DataFrame, threshold: int = CONGESTION_THRESHOLD) -> DataFrame:
    """Per (zone, road_id, road_type): the sums, counts and maxima every KPI rolls up from.

    One scan feeds all published tables; the result has one row per distinct
    key triple, so it is small whatever the number of readings.
    """
    return df.groupBy("zone", "road_id", "road_type").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.sum(F.col("vehicle_count").cast("bigint")).alias("vc_sum"),
        F.count("vehicle_count").alias("vc_count"),
        F.max("vehicle_count").alias("vc_max"),
        F.sum("average_speed").alias("speed_sum"),
        F.count("average_speed").alias("speed_count"),
        F.count_if(congested(threshold)).alias("congested"),
    )


def merge_partials(partial: DataFrame) -> DataFrame:
    """One row per (zone, road_id, road_type) from partial aggregates of several sets of readings."""
    sums = ["n_readings", "vc_sum", "vc_count", "speed_sum", "speed_count", "congested"]
    merged = partial.groupBy("zone", "road_id", "road_type").agg(
        *[F.sum(c).alias(c) for c in sums], F.max("vc_max").alias("vc_max")
    )
    return merged.select(*partial.columns)


def _mean(total: str, n: str):
    return F.try_divide(F.sum(total).cast("double"), F.sum(n).cast("double"))


def zone_stats_from_partial(partial: DataFrame) -> DataFrame:
    return partial.groupBy("zone").agg(
        _mean("vc_sum", "vc_count").alias("avg_traffic"),
        F.max("vc_max").alias("max_traffic"),
    )


def road_stats_from_partial(partial: DataFrame) -> DataFrame:
    return partial.groupBy("road_id", "road_type").agg(_mean("speed_sum", "speed_count").alias("avg_speed"))


def congestion_from_partial(partial: DataFrame) -> DataFrame:
    return (
        partial.groupBy("zone")
        .agg(F.sum("congested").alias("congestion_incidents"))
        .where(F.col("congestion_incidents") > 0)
    )
