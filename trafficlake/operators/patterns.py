"""Patterns in the traffic of roads and zones: speed shifts, rush hours and jams at the same time.

Readings are first reduced to one row per road and day, zone and hour, or zone and ten minutes, combined before
the shuffle.  Everything after that works on these small tables.
"""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlake.functions.time import epoch_micros, wall_clock
from trafficlake.schema import CONGESTION_THRESHOLD

#: Sums of squares that differ by no more count as equal.
TIE = 1e-6


def road_speed_shifts(readings: DataFrame, min_days: int = 7) -> DataFrame:
    """Per road with two times ``min_days`` days or more: the day on which its speed shifted most.

    The series of daily mean speeds is cut into two parts of at least ``min_days`` days so that the squared
    differences from the parts' means are smallest.  ``explained`` is the share of the series' own
    squared differences that the cut takes away.  Speeds outside 0 to 300 don't count.
    """
    days = (
        readings.where("road_id IS NOT NULL AND average_speed BETWEEN 0 AND 300")
        .groupBy("road_id", F.to_date(wall_clock("event_time")).alias("day"))
        .agg(F.avg("average_speed").alias("speed"))
        .where("day IS NOT NULL")
    )
    road = Window.partitionBy("road_id")
    before = road.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # Differences from the road's mean keep the squares small and exact.
    series = days.withColumn("mean", F.avg("speed").over(road)).withColumn("d", F.col("speed") - F.col("mean"))
    cuts = series.select(
        "road_id",
        "day",
        "mean",
        F.count(F.lit(1)).over(road).alias("n"),
        F.sum("d").over(road).alias("total"),
        F.sum(F.col("d") * F.col("d")).over(road).alias("whole"),
        F.count(F.lit(1)).over(before).alias("k"),
        F.sum("d").over(before).alias("first"),
    ).where((F.col("k") >= min_days) & (F.col("n") - F.col("k") >= min_days))
    first, rest = F.col("first") / F.col("k"), (F.col("total") - F.col("first")) / (F.col("n") - F.col("k"))
    left = F.col("whole") - first * F.col("first") - rest * (F.col("total") - F.col("first"))
    cuts = cuts.withColumn("left", left).withColumn("least", F.min("left").over(road))
    found = cuts.where(F.col("left") <= F.col("least") + TIE)
    best = found.groupBy("road_id").agg(
        F.min_by(
            F.struct(
                F.col("day").alias("shift_day"),
                (F.col("mean") + first).alias("speed_before"),
                (F.col("mean") + rest).alias("speed_after"),
                F.when(F.col("whole") < TIE, 0.0).otherwise(1 - F.col("left") / F.col("whole")).alias("explained"),
            ),
            "day",
        ).alias("best")
    )
    return best.select("road_id", "best.*")


#: All ways to cut 24 hours into five runs, as the first hours of the second to fifth run, in order.
CUTS = np.array(list(combinations(range(1, 24), 4)))


def rush_hours_of(profile) -> tuple:
    """First and last hour of the morning and the evening rush in 24 hourly means; None without a fitting cut."""
    hours = np.asarray(profile, float)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (hours - hours.mean(), (hours - hours.mean()) ** 2))
    edges = np.hstack([np.zeros((len(CUTS), 1), int), CUTS, np.full((len(CUTS), 1), 24)])
    parts, lengths = np.diff(sums[edges], axis=1), np.diff(edges, axis=1)
    means = parts / lengths
    left = squares[-1] - (parts * means).sum(axis=1)
    peaks = np.minimum(means[:, 1], means[:, 3]) > means[:, 2]
    fits = peaks & (means[:, 1] > means[:, 0]) & (means[:, 3] > means[:, 4])
    if not fits.any():
        return None
    good = fits & (left <= left[fits].min() + TIE)
    return min((int(a), int(b) - 1, int(c), int(d) - 1) for a, b, c, d in CUTS[good])


def zone_rush_hours(readings: DataFrame) -> DataFrame:
    """Each zone's own morning and evening rush hours, from its mean occupancy per hour of day.

    The day is cut into five runs of hours so that the squared differences from the runs' means are smallest
    and the second and fourth run are busier than both neighbours.  Zones without readings in some hour, or without
    two such peaks, are absent.  Occupancy outside 0 to 100 doesn't count.
    """
    hourly = (
        readings.where("zone IS NOT NULL AND occupancy_rate BETWEEN 0 AND 100")
        .groupBy("zone", F.hour(wall_clock("event_time")).alias("hour"))
        .agg(F.avg("occupancy_rate").alias("busy"))
        .where("hour IS NOT NULL")
    )
    profiles = hourly.groupBy("zone").agg(F.array_sort(F.collect_list(F.struct("hour", "busy"))).alias("hours"))
    columns = ["morning_start", "morning_end", "evening_start", "evening_end"]

    def run(batches):
        for batch in batches:
            found = [(zone, rush_hours_of(busy)) for zone, busy in zip(batch["zone"], batch["busy"])]
            yield pd.DataFrame([(zone, *cut) for zone, cut in found if cut], columns=["zone", *columns])

    whole = profiles.where(F.size("hours") == 24).select("zone", F.col("hours.busy").alias("busy"))
    return whole.mapInPandas(run, "zone string, " + ", ".join(f"{c} int" for c in columns))


def zone_jams(readings: DataFrame, gap_minutes: int = 10, threshold: int = CONGESTION_THRESHOLD) -> DataFrame:
    """Each zone's jams (zone, start, end in microseconds): runs of congested readings at most ``gap_minutes`` apart.

    Readings within one stretch of that length always belong together, so only the first and the last
    of each stretch are ordered, however many readings a zone has.
    """
    gap = gap_minutes * 60_000_000
    congested = readings.where(F.col("zone").isNotNull() & (F.col("occupancy_rate") > threshold))
    at = congested.select("zone", epoch_micros(wall_clock("event_time")).alias("at"))
    stretches = at.groupBy("zone", F.floor(F.col("at") / gap).alias("stretch"))
    stretches = stretches.agg(F.min("at").alias("start"), F.max("at").alias("end")).where("stretch IS NOT NULL")
    order = Window.partitionBy("zone").orderBy("stretch")
    opens = F.coalesce(F.col("start") - F.lag("end").over(order) > gap, F.lit(True))
    numbered = stretches.withColumn("opens", opens.cast("int")).withColumn("jam", F.sum("opens").over(order))
    return numbered.groupBy("zone", "jam").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("jam")


def simultaneous_zone_jams(readings: DataFrame, cell_minutes: int = 60) -> DataFrame:
    """Pairs of zones that are jammed at the same time, how often and for how many minutes.

    Jams meet in the cells of ``cell_minutes`` that they touch, so only jams close in time are compared,
    and a pair counts in the cell where the later of the two begins.
    """
    cell = cell_minutes * 60_000_000
    jams = zone_jams(readings).where("end > start")
    cells = F.sequence(F.floor(F.col("start") / cell), F.floor(F.col("end") / cell))
    spread = jams.withColumn("cell", F.explode(cells))
    a, b = (spread.select("cell", *[F.col(c).alias(f"{c}_{side}") for c in ("zone", "start", "end")]) for side in "ab")
    start, end = F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    shared = a.join(b, "cell").where((F.col("zone_a") < F.col("zone_b")) & (start < end))
    once = shared.where(F.floor(start / cell) == F.col("cell"))
    return once.groupBy("zone_a", "zone_b").agg(
        F.count(F.lit(1)).alias("n_overlaps"), (F.sum(end - start) / 60e6).alias("shared_minutes")
    )
