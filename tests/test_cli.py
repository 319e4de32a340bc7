"""The command-line runner lists the plans and runs one over a folder of tables."""

import os

from tests.conftest import data_dir
from trafficlake.__main__ import main


def test_runs_a_report_to_parquet(spark, scratch):
    out = os.path.join(scratch, "zone_stats")
    assert main(["run", "zone_stats", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_dir('sf0.001')}/readings.parquet").select("zone").distinct().count()


def test_unknown_report():
    assert main(["run", "no_such_report", "--tables", "/nowhere"]) == 2
