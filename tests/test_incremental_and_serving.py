"""The refresh of new files only, tables replaced together, comparison of copies, and jam events."""

import datetime
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from trafficlake.operators import incremental, reconcile


def listing(spark, names, counter=None):
    """Raw files made up for the test; ``counter`` counts how often a file's content is read."""
    r = random.Random(7)
    rows = []
    for name in sorted(names):
        readings = [
            {"zone": r.choice("abc"), "road_id": r.choice("xy"), "road_type": "rue", "vehicle_count": r.randint(0, 9),
             "average_speed": r.uniform(10, 90), "occupancy_rate": r.randint(60, 100)} for _ in range(5)
        ]
        rows.append((name, json.dumps(readings)))
    return spark.createDataFrame(rows, "file_path string, content string")


def test_stopped_refresh_counts_nothing(spark, scratch, monkeypatch):
    ledger, whole = scratch + "/ledger", listing(spark, ["a.json", "b.json"])
    with monkeypatch.context() as m:
        m.setattr(incremental.files, "move_in", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            incremental.count_new_files(whole, ledger)
    assert incremental.runs(spark, ledger) == []
    assert incremental.count_new_files(whole, ledger) == 2
    assert incremental.count_new_files(whole, ledger) == 0


def test_counted_files_are_not_read(spark, scratch):
    """A counted file may be gone or damaged: its content isn't looked at again."""
    ledger = scratch + "/ledger"
    incremental.count_new_files(listing(spark, ["a.json"]), ledger)
    broken = F.when(F.col("file_path") == "a.json", F.raise_error(F.lit("read again"))).otherwise(F.col("content"))
    rows = listing(spark, ["a.json", "b.json"]).withColumn("content", broken)
    assert incremental.count_new_files(rows, ledger) == 1


def test_different_rows(spark):
    rows = [("a", 1.0), ("a", 1.0), ("b", None), (None, None), ("c", 2.0)]
    source = spark.createDataFrame(rows, "k string, v double")
    same = source.orderBy(F.desc("v")).repartition(3).select("v", "k")
    assert reconcile.different_rows(source, same).collect() == []
    assert reconcile.fingerprint(source).first() == reconcile.fingerprint(same).first()
    for change in ([("a", 1.0), *rows], rows[1:], [*rows[:4], ("c", 2.5)], [*rows[:3], ("", None), rows[4]]):
        copy = spark.createDataFrame(change, "k string, v double")
        assert reconcile.fingerprint(source).first() != reconcile.fingerprint(copy).first()
        found = {(r.k, r.v): r.n_source - r.n_copy for r in reconcile.different_rows(source, copy).collect()}
        expected = {k: rows.count(k) - change.count(k) for k in {*rows, *change} if rows.count(k) != change.count(k)}
        assert found == expected
