"""Reports over the legacy raw-zone file listing of a lake folder."""

from pyspark.sql import DataFrame, SparkSession

from trafficlake.operators import legacy
from trafficlake.sources.tables import read_raw_batches


def scan_raw_json(spark: SparkSession, root: str) -> DataFrame:
    return legacy.scan_raw_json(read_raw_batches(spark, root))


def legacy_file_health(spark: SparkSession, root: str) -> DataFrame:
    return legacy.legacy_file_health(read_raw_batches(spark, root))


def misfiled_legacy_batches(spark: SparkSession, root: str) -> DataFrame:
    return legacy.misfiled_legacy_batches(read_raw_batches(spark, root))
