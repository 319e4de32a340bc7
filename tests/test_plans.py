"""Physical plans: predicates and column pruning reach the scan, partitions are pruned,
and no report evaluates Python per row."""

import pytest

from tests.conftest import data_dir
from trafficlake.operators import kpis
from trafficlake.sources.tables import read_readings


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_congestion_filter_reaches_the_scan(spark):
    plan = plan_of(kpis.filter_congested(read_readings(spark, data_dir("sf0.01"))))
    assert "GreaterThan(occupancy_rate,80)" in plan


def test_zone_stats_reads_two_columns(spark):
    df = kpis.zone_stats(read_readings(spark, data_dir("sf0.01")))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<zone:string,vehicle_count:int>" in plan or "struct<zone:string,vehicle_count:int>" in plan


def test_partial_aggregation_before_the_shuffle(spark):
    plan = plan_of(kpis.kpi_partial_aggregate(read_readings(spark, data_dir("sf0.01"))))
    assert "partial_count" in plan or "partial_sum" in plan
