"""Writers and batch jobs: KPI publishing and checks, snapshots, the serving database,
the native raw zone, compaction, legacy migration, batch packing and the daily upsert."""

import datetime
import glob
import json
import os
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of, same_rows
from tests.conftest import data_dir
from tests.rows import edge_df
from trafficlake.operators import batches, daily
from trafficlake.schema import READING_COLUMNS
from trafficlake.sources import files
from trafficlake.sources.tables import read_readings


def zone_folders(readings):
    """The files that a read of the zone opens, by date and zone folder."""
    out = {}
    for url in readings.inputFiles():
        path = unquote(url.removeprefix("file://"))
        out.setdefault(path[path.index("event_date=") : path.rindex("/")], []).append(path)
    return out


def test_pack_json_batches_laws(spark):
    df = edge_df(spark).unionByName(edge_df(spark).where("zone = 'Centre-Ville'"))
    packed = batches.pack_json_batches(df, size=2).collect()
    decoded = []
    for r in packed:
        items = json.loads(r.payload)
        assert len(items) == r.n_readings <= 2
        decoded.extend(tuple(i[c] for c in READING_COLUMNS) for i in items)
    assert same_rows(rows_of(decoded), rows_of([tuple(r) for r in df.collect()]))
    groups = {}
    for r in sorted(packed, key=lambda r: (str(r.event_date), str(r.zone_key), r.batch_no)):
        groups.setdefault((r.event_date, r.zone_key), []).append(r.batch_no)
    assert all(v == list(range(len(v))) for v in groups.values())


def test_pack_json_batches_order_at_scale(spark):
    df = read_readings(spark, data_dir("sf0.01"))
    packed = batches.pack_json_batches(df).collect()
    assert sum(r.n_readings for r in packed) == df.count()

    def key(item):
        return tuple((v is not None, v if v is not None else 0) for v in (item[c] for c in batches.BATCH_ORDER))

    by_group = {}
    for r in packed:
        by_group.setdefault((r.event_date, r.zone_key), []).append((r.batch_no, json.loads(r.payload)))
    for group in by_group.values():
        seq = [item for _, items in sorted(group, key=lambda t: t[0]) for item in items]
        assert all(key(a) <= key(b) for a, b in zip(seq, seq[1:]))
        assert all(len(items) == 50 for _, items in sorted(group, key=lambda t: t[0])[:-1])


def test_daily_upsert_equals_full_recompute(spark, scratch):
    readings = read_readings(spark, data_dir("sf0.01"))
    old = readings.where(F.col("vehicle_count") % 10 != 3)
    new = readings.where(F.col("vehicle_count") % 10 == 3).unionByName(edge_df(spark))
    path = os.path.join(scratch, "daily")
    daily.build_daily_kpis(old, path)
    untouched_before = set(os.listdir(path))
    daily.upsert_daily_kpis(old.unionByName(new), new, path)
    full = daily.daily_zone_kpis(old.unionByName(new))
    assert same_rows(rows_of(daily.read_daily_kpis(spark, path).collect()), rows_of(full.collect()))
    assert untouched_before <= set(os.listdir(path))


def test_daily_table_keeps_times_with_a_space_in_their_day(spark, scratch):
    # Made-up readings of two days whose times have no 'T'; each text is a date of its own.
    times = [f"2026-03-0{day} 10:{minute:02d}:00" for day in (2, 3) for minute in range(20)]
    readings = edge_df(spark).limit(1).drop("event_time").crossJoin(spark.createDataFrame([(t,) for t in times], "event_time string"))
    path = os.path.join(scratch, "daily")
    daily.build_daily_kpis(readings, path)
    third = os.path.join(path, "day_part=d2026-03-03")
    before = set(os.listdir(third))
    new = readings.where("event_time = '2026-03-02 10:00:00'")
    daily.upsert_daily_kpis(readings.unionByName(new), new, path)
    assert sorted(f for f in os.listdir(path) if "=" in f) == ["day_part=d2026-03-02", "day_part=d2026-03-03"]
    assert set(os.listdir(third)) == before
    full = daily.daily_zone_kpis(readings.unionByName(new))
    assert same_rows(rows_of(daily.read_daily_kpis(spark, path).collect()), rows_of(full.collect()))
