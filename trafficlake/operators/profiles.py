"""Time profiles of traffic: per day, per hour of day, per rush-hour band.

Reading times are parsed with :func:`trafficlake.functions.time.wall_clock`.
Rows without a valid time are left out by dropping, after aggregating, the
groups that counted no parsed time (``count(ts) = 0``).  A filter on the
parsed time itself, or on a day or hour key derived from it, would be pushed
below the projection and parse every reading twice; a filter on an aggregate
result stays where it is.  Every report
aggregates first (partial aggregation absorbs hot zones and roads) and only
then applies windows or joins, which therefore run over small aggregated
tables rather than over readings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlake.functions.time import RUSH_HOURS, epoch_micros, wall_clock
from trafficlake.operators.kpis import congested
from trafficlake.schema import CONGESTION_THRESHOLD


def _timed(df: DataFrame, *cols: str) -> DataFrame:
    """Selects the needed columns plus the parsed time ``ts`` (NULL when invalid)."""
    return df.select(*cols, wall_clock("event_time").alias("ts"))


def daily_zone_traffic(df: DataFrame, threshold: int = CONGESTION_THRESHOLD) -> DataFrame:
    """Per (day, zone): readings, vehicles, mean speed and congested readings."""
    return (
        _timed(df, "zone", "vehicle_count", "average_speed", "occupancy_rate")
        .groupBy(F.to_date("ts").alias("day"), "zone")
        .agg(
            F.count("ts").alias("_timed"),
            F.count(F.lit(1)).alias("n_readings"),
            F.sum(F.col("vehicle_count").cast("bigint")).alias("total_vehicles"),
            F.avg("average_speed").alias("avg_speed"),
            F.count_if(congested(threshold)).alias("congestion_incidents"),
        )
        .where(F.col("_timed") > 0)
        .drop("_timed")
    )


def hourly_congestion_profile(df: DataFrame, threshold: int = CONGESTION_THRESHOLD) -> DataFrame:
    """Per (zone, hour of day): measured readings, congested ones and their share."""
    return (
        _timed(df, "zone", "occupancy_rate")
        .where(F.col("occupancy_rate").isNotNull())
        .groupBy("zone", F.hour("ts").alias("hour"))
        .agg(
            F.count("ts").alias("_timed"),
            F.count(F.lit(1)).alias("n_measured"),
            F.count_if(congested(threshold)).alias("congested"),
        )
        .where(F.col("_timed") > 0)
        .drop("_timed")
        .withColumn("congestion_rate", F.col("congested") / F.col("n_measured"))
    )


def zone_daily_rank(df: DataFrame, threshold: int = CONGESTION_THRESHOLD) -> DataFrame:
    """Per (day, zone) with incidents: their number and the zone's competition rank that day."""
    daily = (
        _timed(df, "zone", "occupancy_rate")
        .where(congested(threshold))
        .groupBy(F.to_date("ts").alias("day"), "zone")
        .agg(F.count(F.lit(1)).alias("congestion_incidents"), F.count("ts").alias("_timed"))
        .where(F.col("_timed") > 0)
        .drop("_timed")
    )
    # One row per zone and day: the window sorts a handful of zones per day.
    w = Window.partitionBy("day").orderBy(F.col("congestion_incidents").desc())
    return daily.withColumn("zone_rank", F.rank().over(w).cast("int"))


def peak_hour_by_zone(df: DataFrame) -> DataFrame:
    """Per zone: the hour of day with the highest mean vehicle count (ties to the earlier hour)."""
    hourly = (
        _timed(df, "zone", "vehicle_count")
        .where(F.col("vehicle_count").isNotNull())
        .groupBy("zone", F.hour("ts").alias("hour"))
        .agg(F.avg("vehicle_count").alias("mean"), F.count("ts").alias("_timed"))
        .where(F.col("_timed") > 0)
        .drop("_timed")
    )
    best = hourly.groupBy("zone").agg(F.max(F.struct(F.col("mean"), (-F.col("hour")).alias("neg_hour"))).alias("b"))
    return best.select(
        "zone",
        (-F.col("b.neg_hour")).cast("int").alias("peak_hour"),
        F.col("b.mean").alias("peak_avg_traffic"),
    )


def road_speed_trend(df: DataFrame) -> DataFrame:
    """Per (road, day): mean speed, the previous calendar day's mean and the change.

    The previous day comes from a window over the daily table (one row per
    road and day), so the readings are aggregated once and the window sorts
    a road's days, never its readings.
    """
    daily = (
        _timed(df, "road_id", "average_speed")
        .where(F.col("road_id").isNotNull() & F.col("average_speed").isNotNull())
        .groupBy("road_id", F.to_date("ts").alias("day"))
        .agg(F.avg("average_speed").alias("avg_speed"), F.count("ts").alias("_timed"))
        .where(F.col("_timed") > 0)
        .drop("_timed")
    )
    by_road = Window.partitionBy("road_id").orderBy("day")
    prev_day, prev_speed = F.lag("day").over(by_road), F.lag("avg_speed").over(by_road)
    prev = F.when(prev_day == F.date_sub("day", 1), prev_speed)
    return daily.select("road_id", "day", "avg_speed", prev.alias("prev_avg_speed")).withColumn(
        "speed_change", F.col("avg_speed") - F.col("prev_avg_speed")
    )


def rush_hour_speed_gap(df: DataFrame) -> DataFrame:
    """Per road type: mean speed in rush hour, at other hours, and their difference."""
    rush = F.hour("ts").isin(*RUSH_HOURS)
    out = (
        _timed(df, "road_type", "average_speed")
        .where(F.col("average_speed").isNotNull())
        .groupBy("road_type")
        .agg(
            F.count("ts").alias("n_timed"),
            F.avg(F.when(rush, F.col("average_speed"))).alias("rush_speed"),
            F.avg(F.when(~rush, F.col("average_speed"))).alias("other_speed"),
        )
        .where(F.col("n_timed") > 0)
    )
    return out.select(
        "road_type", "rush_speed", "other_speed", (F.col("other_speed") - F.col("rush_speed")).alias("speed_gap")
    )


def busiest_roads_top_k(df: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the k roads with the most vehicles, ranked 1..k (ties by road_id)."""
    daily = (
        _timed(df, "road_id", "vehicle_count")
        .where(F.col("road_id").isNotNull() & F.col("vehicle_count").isNotNull())
        .groupBy(F.to_date("ts").alias("day"), "road_id")
        .agg(F.sum(F.col("vehicle_count").cast("bigint")).alias("total_vehicles"), F.count("ts").alias("_timed"))
        .where(F.col("_timed") > 0)
        .drop("_timed")
    )
    # The window runs over one row per (day, road); Spark plans it as a
    # per-partition top-k (WindowGroupLimit) before the shuffle.
    w = Window.partitionBy("day").orderBy(F.col("total_vehicles").desc(), F.col("road_id").asc())
    return (
        daily.withColumn("road_rank", F.row_number().over(w).cast("int"))
        .where(F.col("road_rank") <= k)
        .select("day", "road_rank", "road_id", "total_vehicles")
    )


def occupancy_histogram(df: DataFrame) -> DataFrame:
    """Per (zone, ten-point occupancy bucket): readings; -1 collects values outside 0-100."""
    occ = F.col("occupancy_rate")
    bucket = (
        F.when((occ < 0) | (occ > 100), F.lit(-1))
        .when(occ == 100, F.lit(90))
        .otherwise((occ / 10).cast("int") * 10)
    )
    return (
        df.where(occ.isNotNull())
        .groupBy("zone", bucket.cast("int").alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )


def zone_vehicle_share(df: DataFrame) -> DataFrame:
    """Per (day, zone): the zone's vehicles, the day's vehicles and the zone's share.

    The day's total is a window sum over the daily table (one row per day and
    zone), so the readings are aggregated once.
    """
    daily = (
        _timed(df, "zone", "vehicle_count")
        .where(F.col("vehicle_count").isNotNull())
        .groupBy(F.to_date("ts").alias("day"), "zone")
        .agg(F.sum(F.col("vehicle_count").cast("bigint")).alias("zone_vehicles"), F.count("ts").alias("_timed"))
        .where(F.col("_timed") > 0)
        .drop("_timed")
    )
    total = F.sum("zone_vehicles").over(Window.partitionBy("day"))
    return daily.select("day", "zone", "zone_vehicles", total.alias("day_vehicles")).withColumn(
        "vehicle_share",
        F.try_divide(F.col("zone_vehicles").cast("double"), F.col("day_vehicles").cast("double")),
    )


def rush_hour_zone_stats(df: DataFrame, threshold: int = CONGESTION_THRESHOLD) -> DataFrame:
    """Per (zone, is_rush_hour): readings, mean traffic, mean speed, congested readings.

    Rows without a valid time form the ``is_rush_hour`` NULL group.
    """
    return (
        df.select("zone", "vehicle_count", "average_speed", "occupancy_rate", wall_clock("event_time").alias("ts"))
        .groupBy("zone", F.hour("ts").isin(*RUSH_HOURS).alias("is_rush_hour"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.avg("vehicle_count").alias("avg_traffic"),
            F.avg("average_speed").alias("avg_speed"),
            F.count_if(congested(threshold)).alias("congestion_incidents"),
        )
    )


def sensor_activity(df: DataFrame) -> DataFrame:
    """Per sensor: readings, first and last valid time, rows without a time or without measures."""
    return (
        df.where(F.col("sensor_id").isNotNull())
        .select(
            "sensor_id",
            wall_clock("event_time").alias("ts"),
            (
                F.col("vehicle_count").isNull()
                & F.col("average_speed").isNull()
                & F.col("occupancy_rate").isNull()
            ).alias("no_measure"),
        )
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.count_if(F.col("ts").isNull()).alias("n_bad_time"),
            F.count_if("no_measure").alias("n_no_measure"),
        )
    )


def silent_sensors(df: DataFrame, silence_hours: float = 6.0) -> DataFrame:
    """Sensors whose last reading is more than ``silence_hours`` before the network's newest one."""
    last = (
        _timed(df, "sensor_id")
        .where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(F.max("ts").alias("last_seen"))
        .where(F.col("last_seen").isNotNull())
    )
    # The network's newest time is a scalar subquery, evaluated once and used
    # as a constant; no join is needed.
    now = last.agg(F.max("last_seen")).scalar()
    gap_us = epoch_micros(now) - epoch_micros("last_seen")
    return last.select("sensor_id", "last_seen", (gap_us / 3.6e9).alias("silent_hours")).where(
        F.col("silent_hours") > F.lit(float(silence_hours))
    )


# Five-minute intervals in a day.
INTERVALS_PER_DAY = 288


def sensor_uptime_daily(df: DataFrame) -> DataFrame:
    """Per (sensor, day): readings, five-minute intervals holding at least one reading,
    and their share of the day's 288 intervals, to spot sensors with partial outages.

    Readings are first counted per (sensor, day, interval), which spreads a busy
    sensor over its intervals, then rolled up per day.
    """
    slot = F.hour("ts") * 12 + F.floor(F.minute("ts") / 5)
    per_slot = (
        _timed(df, "sensor_id")
        .where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", F.to_date("ts").alias("day"), slot.alias("slot"))
        .agg(F.count(F.lit(1)).alias("n"), F.count("ts").alias("_timed"))
        .where(F.col("_timed") > 0)
    )
    return (
        per_slot.groupBy("sensor_id", "day")
        .agg(F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("active_intervals"))
        .withColumn("uptime", F.col("active_intervals") / F.lit(float(INTERVALS_PER_DAY)))
    )
