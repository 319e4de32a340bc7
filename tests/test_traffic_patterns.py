"""Speed shifts, rush hours, jams at the same time, daily summaries and field kinds."""

import datetime
import json
import random

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from trafficlake.operators import messages, patterns, summaries
from trafficlake.plans import readings_reports
from trafficlake.schema import READING_SCHEMA


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["road_speed_shifts", "zone_rush_hours", "simultaneous_zone_jams"])
def test_equals_sql(spark, sf, name):
    assert_same(getattr(readings_reports, name)(spark, data_dir(sf)), data_dir(sf), name)


def reading(at, sensor="s", road="r", zone="z", speed=None, occupancy=None):
    return (sensor, road, "rue", zone, 1, speed, occupancy, at)


def test_planted_speed_drop(spark):
    """Twenty days at about 50 km/h, then ten at about 30; a second road has too few days."""
    r = random.Random(1)
    days = [f"2026-03-{d:02d}T10:00:00" for d in range(1, 31)]
    rows = [reading(t, speed=(50.0 if i < 20 else 30.0) + r.uniform(-3, 3)) for i, t in enumerate(days)]
    rows += [reading(t, road="short", speed=40.0) for t in days[:13]]
    (found,) = patterns.road_speed_shifts(spark.createDataFrame(rows, READING_SCHEMA)).collect()
    assert (found.road_id, found.shift_day) == ("r", datetime.date(2026, 3, 21))
    assert found.speed_before > 45 > 35 > found.speed_after and found.explained > 0.9


def test_rush_hours_of_a_profile():
    profile = [10.0] * 24
    profile[7:10], profile[16:20] = [60, 62, 61], [70, 70, 71, 69]
    assert patterns.rush_hours_of(profile) == (7, 9, 16, 19)
    assert patterns.rush_hours_of([5.0] * 24) is None


def test_late_readings_update_their_day(spark, scratch):
    path = scratch + "/summaries"
    first = [reading(f"2026-03-0{d}T08:00:00", sensor=f"s{k}", speed=float(k)) for d in (1, 2, 3) for k in range(100)]
    late = [reading("2026-03-02T09:00:00", sensor=f"late{k}", speed=200.0) for k in range(300)]
    for rows in (first, late, [reading("2026-03-02", zone=None)]):
        summaries.add_to_summaries(spark.createDataFrame(rows, READING_SCHEMA), path)

    def period(a, b):
        days = datetime.date(2026, 3, a), datetime.date(2026, 3, b)
        return {r.zone: r for r in summaries.zone_summary(spark, path, *days).collect()}

    assert period(3, 3)["z"].n_readings == 100 and abs(period(3, 3)["z"].speed_p50 - 49.5) < 3
    both = period(1, 2)
    assert (both["z"].n_readings, both["z"].speed_p90) == (500, 200.0) and abs(both["z"].approx_sensors - 400) <= 20
    assert tuple(both[None])[1:] == (1, 1.0, None, None)


def test_field_kinds(spark):
    """A field that turns from number to text, and fields that no reading has."""
    bodies = [
        (1, {"zone": "a", "vehicle_count": 3, "average_speed": 50}),
        (2, {"zone": None, "vehicle_count": "3", "average_speed": 50.5, "extra": {"zone": 1}}),
        (3, {"vehicle_count": 3_000_000_000, "list": [1], "on": True}),
    ]
    rows = [(datetime.datetime(2026, 3, d, 12), bytearray(json.dumps(b).encode())) for d, b in bodies]
    rows += [(datetime.datetime(2026, 3, 4), bytearray(bad)) for bad in (b"[1]", b"", b"{'zone': 1}", b"\xff")]
    found = messages.message_schema_drift(spark.createDataFrame(rows, "broker_ts timestamp, msg_value binary"))
    assert {(r.field_name, r.value_kind, r.first_day.day, r.n_messages, r.is_expected) for r in found.collect()} == {
        ("zone", "string", 1, 1, True), ("zone", "null", 2, 1, True),
        ("vehicle_count", "integer", 1, 1, True), ("vehicle_count", "string", 2, 1, False),
        ("vehicle_count", "number", 3, 1, False), ("average_speed", "integer", 1, 1, True),
        ("average_speed", "number", 2, 1, True), ("extra", "object", 2, 1, False),
        ("list", "array", 3, 1, False), ("on", "boolean", 3, 1, False),
    }
