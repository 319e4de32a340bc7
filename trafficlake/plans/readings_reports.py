"""Reports over the readings table of a lake folder."""

from pyspark.sql import DataFrame, SparkSession

from trafficlake.operators import approx, enrich, kpis, models, patterns, profiles, quality, sequences
from trafficlake.sources.tables import read_readings

# Root of the legacy raw-zone folder layout used for partition paths.
LEGACY_ROOT = "/lake/raw"


def count_readings(spark: SparkSession, root: str) -> DataFrame:
    return kpis.count_readings(read_readings(spark, root))


def zone_stats(spark: SparkSession, root: str) -> DataFrame:
    return kpis.zone_stats(read_readings(spark, root))


def road_stats(spark: SparkSession, root: str) -> DataFrame:
    return kpis.road_stats(read_readings(spark, root))


def road_type_stats(spark: SparkSession, root: str) -> DataFrame:
    return kpis.road_type_stats(read_readings(spark, root))


def congestion_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return kpis.congestion_by_zone(read_readings(spark, root))


def congestion_ranked(spark: SparkSession, root: str) -> DataFrame:
    return kpis.congestion_ranked(read_readings(spark, root))


def filter_congested(spark: SparkSession, root: str) -> DataFrame:
    return kpis.filter_congested(read_readings(spark, root))


def kpi_partial_aggregate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_partial_aggregate(read_readings(spark, root))


def congestion_rate_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return kpis.congestion_rate_by_zone(read_readings(spark, root))


def flag_rush_hour(spark: SparkSession, root: str) -> DataFrame:
    return enrich.flag_rush_hour(read_readings(spark, root))


def adjust_speed(spark: SparkSession, root: str) -> DataFrame:
    return enrich.adjust_speed(read_readings(spark, root))


def derive_event_date(spark: SparkSession, root: str) -> DataFrame:
    return enrich.derive_event_date(read_readings(spark, root))


def sanitize_zone(spark: SparkSession, root: str) -> DataFrame:
    return enrich.sanitize_zone(read_readings(spark, root))


def partition_path(spark: SparkSession, root: str) -> DataFrame:
    return enrich.partition_path(read_readings(spark, root), LEGACY_ROOT)


def convert_event_time(spark: SparkSession, root: str) -> DataFrame:
    return enrich.convert_event_time(read_readings(spark, root))


def daily_zone_traffic(spark: SparkSession, root: str) -> DataFrame:
    return profiles.daily_zone_traffic(read_readings(spark, root))


def hourly_congestion_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.hourly_congestion_profile(read_readings(spark, root))


def zone_daily_rank(spark: SparkSession, root: str) -> DataFrame:
    return profiles.zone_daily_rank(read_readings(spark, root))


def peak_hour_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return profiles.peak_hour_by_zone(read_readings(spark, root))


def road_speed_trend(spark: SparkSession, root: str) -> DataFrame:
    return profiles.road_speed_trend(read_readings(spark, root))


def rush_hour_speed_gap(spark: SparkSession, root: str) -> DataFrame:
    return profiles.rush_hour_speed_gap(read_readings(spark, root))


def busiest_roads_top_k(spark: SparkSession, root: str) -> DataFrame:
    return profiles.busiest_roads_top_k(read_readings(spark, root))


def occupancy_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profiles.occupancy_histogram(read_readings(spark, root))


def zone_vehicle_share(spark: SparkSession, root: str) -> DataFrame:
    return profiles.zone_vehicle_share(read_readings(spark, root))


def rush_hour_zone_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiles.rush_hour_zone_stats(read_readings(spark, root))


def sensor_activity(spark: SparkSession, root: str) -> DataFrame:
    return profiles.sensor_activity(read_readings(spark, root))


def silent_sensors(spark: SparkSession, root: str) -> DataFrame:
    return profiles.silent_sensors(read_readings(spark, root))


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_readings(read_readings(spark, root))


def reading_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.reading_quality_profile(read_readings(spark, root))


def invalid_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_readings(read_readings(spark, root))


def event_time_formats(spark: SparkSession, root: str) -> DataFrame:
    return quality.event_time_formats(read_readings(spark, root))


def zone_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.zone_name_variants(read_readings(spark, root))


def road_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.road_type_conflicts(read_readings(spark, root))


def sensor_location_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.sensor_location_conflicts(read_readings(spark, root))


def speed_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return quality.speed_anomalies(read_readings(spark, root))


def approx_distinct_sensors_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_sensors_by_zone(read_readings(spark, root))


def approx_speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_speed_percentiles(read_readings(spark, root))


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    return sequences.congestion_episodes(read_readings(spark, root))


def stuck_sensors(spark: SparkSession, root: str) -> DataFrame:
    return sequences.stuck_sensors(read_readings(spark, root))


def congestion_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.congestion_forecast(read_readings(spark, root))


def traffic_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.traffic_profile_clusters(read_readings(spark, root))


def sensor_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    return sequences.sensor_reporting_gaps(read_readings(spark, root))


def sensor_uptime_daily(spark: SparkSession, root: str) -> DataFrame:
    return profiles.sensor_uptime_daily(read_readings(spark, root))


def road_speed_shifts(spark: SparkSession, root: str) -> DataFrame:
    return patterns.road_speed_shifts(read_readings(spark, root))


def zone_rush_hours(spark: SparkSession, root: str) -> DataFrame:
    return patterns.zone_rush_hours(read_readings(spark, root))


def simultaneous_zone_jams(spark: SparkSession, root: str) -> DataFrame:
    return patterns.simultaneous_zone_jams(read_readings(spark, root))
