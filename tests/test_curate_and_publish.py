"""Curated readings, replay, slowdown alerts and the published KPI tables, on small hand-written input."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F
from trafficlake.operators import curate, sequences
from trafficlake.schema import READING_SCHEMA
from trafficlake.streaming import slowdown


def instant(*parts):
    return datetime.datetime(*parts, tzinfo=datetime.timezone.utc).timestamp()


def test_curated_readings(spark):
    rows = [
        ("s1", "r1", " Rue ", "Zone  A", 5, 30.0, 50, "2026-03-01T10:00:00"),
        ("s1", "r1", "rue", "zone a", 5, 30.0, 50, "2026-03-01 11:00+01:00"),  # the same reading, written otherwise
        ("s2", "r1", "", "zone a", -1, 301.0, 101, "2026-03-01"),
        ("s3", None, None, None, None, None, None, "2026-03-01T10:00:00.5Z"),
        (None, "r1", "rue", "Zone  A", 5, 30.0, 50, "2026-03-01T10:00:00"),
        ("s4", "r1", "rue", "Zone  A", 5, 30.0, 50, "2026-02-30T10:00:00"),
        ("s4", "r1", "rue", "Zone  A", 5, 30.0, 50, None),
    ]
    df = spark.createDataFrame(rows, READING_SCHEMA)
    got = {tuple(r) for r in curate.curated(df).withColumn("reading_ts", F.col("reading_ts").cast("double")).collect()}
    assert got == {
        ("s1", "r1", "rue", "Zone  A", 5, 30.0, 50, instant(2026, 3, 1, 10)),
        ("s2", "r1", None, "Zone  A", None, None, None, instant(2026, 3, 1)),
        ("s3", None, None, None, None, None, None, instant(2026, 3, 1, 10, 0, 0, 500_000)),
    }
    assert sorted(map(str, curate.rejected(df).collect())) == sorted(map(str, df.collect()[4:]))
    assert curate.curated(df.limit(0)).count() == 0


def test_slowdown_alerts(spark):
    history = [("r1", 60.0, "2026-03-01T10:00:00"), ("r1", 40.0, "2026-03-02 10:59"), ("r1", 900.0, "2026-03-02T10:00")]
    usual = slowdown.usual_speeds(
        spark.createDataFrame(history, "road_id string, average_speed double, event_time string")
    )
    at = "2026-03-09T10:30:00"
    messages = [
        {"road_id": "r1", "event_time": at, "average_speed": 24},
        {"road_id": "r1", "event_time": at, "average_speed": 24},
        {"road_id": "r1", "event_time": at, "average_speed": 26},
        {"road_id": "r1", "event_time": at, "average_speed": -1},
        {"road_id": "r1", "event_time": at, "average_speed": "1"},
        {"road_id": 1, "event_time": at, "average_speed": 1},
        {"road_id": "r1", "event_time": "2026-03-09T11:30:00", "average_speed": 1},
        [{"road_id": "r1", "event_time": at, "average_speed": 1}],
    ]
    topic = spark.createDataFrame(
        [(0, i, bytearray(json.dumps(m).encode())) for i, m in enumerate(messages)],
        "topic_partition int, msg_offset long, value binary",
    )
    got = sorted(tuple(r) for r in slowdown.slowdown_alerts(topic, usual).collect())
    assert got == [(0, 0, "r1", at, 24.0, 50.0), (0, 1, "r1", at, 24.0, 50.0)]


def test_slowdown_alerts_parse_each_message_once(spark):
    topic = spark.createDataFrame(
        [(0, 0, bytearray(b"{}"))], "topic_partition int, msg_offset long, value binary"
    )
    usual = spark.createDataFrame([("r1", 10, 50.0)], "road_id string, hour int, usual_speed double")
    plan = slowdown.slowdown_alerts(topic, usual)._jdf.queryExecution().optimizedPlan().toString()
    parsing = [line.lstrip(" :+-") for line in plan.splitlines() if "parseJson" in line]
    assert len(parsing) == 1 and parsing[0].startswith("Project")


def sensor_rows(spark, times, occupancy=90):
    return spark.createDataFrame([("s", "r", "t", "z", 1, 2.0, occupancy, t) for t in times], READING_SCHEMA)


def test_runs_across_midnight(spark):
    times = ["2026-03-01T23:50:00", "2026-03-01T23:58:00", "2026-03-02T00:05:00", "2026-03-02T00:16:00", "bad"]
    got = sorted(
        (str(r.episode_start), str(r.episode_end), r.n_instants, r.max_occupancy)
        for r in sequences.congestion_episodes(sensor_rows(spark, times + times)).collect()
    )
    assert got == [
        ("2026-03-01 23:50:00", "2026-03-02 00:05:00", 3, 90),
        ("2026-03-02 00:16:00", "2026-03-02 00:16:00", 1, 90),
    ]
    days = [f"2026-03-0{d}T12:00:00" for d in range(1, 6)]
    stuck = sequences.stuck_sensors(sensor_rows(spark, days + days), min_run=5).collect()
    assert [(str(r.run_start), str(r.run_end), r.n_readings) for r in stuck] == [
        ("2026-03-01 12:00:00", "2026-03-05 12:00:00", 5)
    ]


def test_runs_are_found_with_one_sort_of_the_readings(spark):
    """Only the runs at the edges of a day are sorted again; no reading is joined with others."""
    rows = sensor_rows(spark, [f"2026-03-01T12:{m:02d}:00" for m in range(30)])
    for runs in (sequences.stuck_sensors(rows), sequences.congestion_episodes(rows)):
        plan = runs._jdf.queryExecution().sparkPlan().toString()
        assert "Join" not in plan
        assert len(runs.collect()) == 1


def test_runs_part_and_join_at_midnight(spark):
    """A whole day within a run, a second run inside a day, and an instant without congestion between two days."""
    times = [f"2026-03-0{d}T{h:02d}:00:00" for d in (1, 2, 3) for h in (0, 8, 16)]
    stuck = sequences.stuck_sensors(
        sensor_rows(spark, times[:7]).unionByName(sensor_rows(spark, times[7:], occupancy=10)), min_run=2
    )
    assert sorted((str(r.run_start), r.n_readings, r.occupancy_rate) for r in stuck.collect()) == [
        ("2026-03-01 00:00:00", 7, 90),
        ("2026-03-03 08:00:00", 2, 10),
    ]
    hot = sensor_rows(spark, ["2026-03-01T23:55:00", "2026-03-02T00:01:00"])
    calm = sensor_rows(spark, ["2026-03-01T23:59:00"], occupancy=10)
    assert sequences.congestion_episodes(hot).count() == 1
    assert sequences.congestion_episodes(hot.unionByName(calm)).count() == 2
