"""Message and legacy-file reports against brute-force Python versions on the sample tables."""

import json

import pyarrow.parquet as pq
import pytest

from tests import brute_force as ref
from tests.compare import rows_of, same_value
from tests.conftest import data_dir
from trafficlake.plans import legacy_reports as lr

SCALES = ["sf0.01", "odd"]


def table(sf, name):
    return pq.read_table(f"{data_dir(sf)}/{name}.parquet").to_pylist()


def check(df, expected):
    got = rows_of(df.collect())
    exp = rows_of(expected)
    assert len(got) == len(exp)
    for a, b in zip(got, exp):
        assert same_value(a, b), (a, b)


@pytest.mark.parametrize("sf", SCALES)
def test_scan_raw_json(spark, sf):
    check(lr.scan_raw_json(spark, data_dir(sf)), ref.scan_raw_json(table(sf, "raw_batches")))


@pytest.mark.parametrize("sf", SCALES)
def test_legacy_file_health(spark, sf):
    check(lr.legacy_file_health(spark, data_dir(sf)), ref.legacy_file_health(table(sf, "raw_batches")))


@pytest.mark.parametrize("sf", SCALES)
def test_misfiled_legacy_batches(spark, sf):
    check(lr.misfiled_legacy_batches(spark, data_dir(sf)), ref.misfiled(table(sf, "raw_batches")))
