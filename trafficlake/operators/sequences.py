"""Runs in each sensor's ordered readings: congestion episodes and frozen detectors.

Both are gaps-and-islands problems over a sensor's readings in time order.
A plain window partitioned by sensor would send all readings of a sensor to
one task, and one sensor may send a third of all readings.  Instead the
ordered sequence is cut into (sensor, day) segments:

1. readings are reduced to distinct instants, combined before the shuffle, and
   windows that share one sort find the runs of each (sensor, day) segment;
2. only runs are kept: those that count by themselves, and each segment's first
   and last one, which may be parts of a longer run;
3. a window over the latter, at most two rows per sensor and day, joins the parts.

Readings are sorted once and never joined with themselves, so a task holds them once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlake.functions.time import epoch_micros, wall_clock
from trafficlake.schema import CONGESTION_THRESHOLD


def _runs_in_segments(rows: DataFrame, order: list, goes_on) -> DataFrame:
    """Finds the runs within each (sensor, day) segment of ``rows``.

    ``goes_on`` says whether a row continues the run of the row before it, whose
    columns it gets from the function it is given.  Each row gets its position in
    the segment (``pos``), its run's first position and time (``first_pos``,
    ``run_start``), whether it ends its run (``ends``), and ``at_edge``: it is the
    segment's last row or in the segment's first run.
    """
    in_seg = Window.partitionBy("sensor_id", "seg").orderBy(*order)
    so_far = in_seg.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.select(
        "*",
        F.row_number().over(in_seg).alias("pos"),
        F.lead("ts").over(in_seg).isNull().alias("is_last"),
        (~F.coalesce(goes_on(lambda c: F.lag(c).over(in_seg)), F.lit(False))).alias("starts"),
    )
    return placed.select(
        "*",
        F.coalesce(F.lead("starts").over(in_seg), F.lit(True)).alias("ends"),
        F.last(F.when(F.col("starts"), F.col("pos")), ignorenulls=True).over(so_far).alias("first_pos"),
        F.last(F.when(F.col("starts"), F.col("ts")), ignorenulls=True).over(so_far).alias("run_start"),
    ).withColumn("at_edge", (F.col("first_pos") == 1) | F.col("is_last"))


def _joined_segments(runs: DataFrame, goes_on):
    """Groups the runs of all segments so that the parts of a run across days are one group.

    A segment's first run may continue the last run of the sensor's segment before.
    Runs inside a segment are complete; they are kept apart by their day.
    """
    inside = F.when(~F.col("at_edge"), F.col("seg"))
    in_order = Window.partitionBy("sensor_id", "inside").orderBy("seg", "first_pos")
    joins = (F.col("first_pos") == 1) & F.coalesce(goes_on(lambda c: F.lag(c).over(in_order)), F.lit(False))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        runs.withColumn("inside", inside)
        .withColumn("joins", joins)
        .withColumn("run_no", F.count_if(~F.col("joins")).over(so_far))
        .groupBy("sensor_id", "inside", "run_no")
    )


def congestion_episodes(
    df: DataFrame, gap_minutes: int = 10, threshold: int = CONGESTION_THRESHOLD
) -> DataFrame:
    """One row per episode: a maximal run of a sensor's congested instants, each within
    ``gap_minutes`` of the previous instant.

    An instant is a sensor's readings at one exact time; it is congested when
    any of them is.  Rows without sensor, time or occupancy are left out.
    """
    instants = (
        df.where(F.col("sensor_id").isNotNull() & F.col("occupancy_rate").isNotNull())
        .select("sensor_id", "occupancy_rate", wall_clock("event_time").alias("ts"))
        .withColumn("seg", F.to_date("ts"))
        .where(F.col("seg").isNotNull())
        .groupBy("sensor_id", "seg", "ts")
        .agg(
            F.max("occupancy_rate").alias("max_occ"),
            F.max(F.col("occupancy_rate") > F.lit(threshold)).alias("hot"),
        )
    )
    gap = F.lit(int(gap_minutes) * 60_000_000)

    def near(start, end):
        return epoch_micros(start) - epoch_micros(end) <= gap

    placed = _runs_in_segments(
        instants, ["ts"], lambda before: F.col("hot") & before("hot") & near(F.col("ts"), before("ts"))
    )
    # Instants without congestion are runs of their own; at a segment's edge they part its neighbours' runs.
    runs = (
        placed.where(F.col("hot") | F.col("at_edge"))
        .groupBy("sensor_id", "seg", "first_pos", "run_start", "hot")
        .agg(
            F.max("ts").alias("run_end"),
            F.count(F.lit(1)).alias("n"),
            F.max("max_occ").alias("max_occ"),
            F.max("at_edge").alias("at_edge"),
        )
    )
    joined = _joined_segments(
        runs, lambda before: F.col("hot") & before("hot") & near(F.col("run_start"), before("run_end"))
    )
    episodes = joined.agg(
        F.min("run_start").alias("episode_start"),
        F.max("run_end").alias("episode_end"),
        F.sum("n").alias("n_instants"),
        F.max("max_occ").alias("max_occupancy"),
        F.max("hot").alias("hot"),
    )
    return episodes.where("hot").select("sensor_id", "episode_start", "episode_end", "n_instants", "max_occupancy")


def stuck_sensors(df: DataFrame, min_run: int = 10) -> DataFrame:
    """Runs of at least ``min_run`` consecutive distinct readings of a sensor with identical measures.

    Readings are reduced to distinct (time, vehicle_count, average_speed,
    occupancy_rate) tuples without NULLs and ordered by time, then measures.
    """
    measures = ["vehicle_count", "average_speed", "occupancy_rate"]
    tuples = (
        df.where(
            F.col("sensor_id").isNotNull()
            & F.col("vehicle_count").isNotNull()
            & F.col("average_speed").isNotNull()
            & F.col("occupancy_rate").isNotNull()
        )
        .select("sensor_id", wall_clock("event_time").alias("ts"), *measures)
        .withColumn("seg", F.to_date("ts"))
        .where(F.col("seg").isNotNull())
        .distinct()
    )

    def same_measures(before):
        return F.struct(*measures) == F.struct(*[before(m).alias(m) for m in measures])

    # A run's last reading stands for the run.
    runs = (
        _runs_in_segments(tuples, ["ts", *measures], same_measures)
        .where("ends")
        .withColumn("n", F.col("pos") - F.col("first_pos") + 1)
        .where(F.col("at_edge") | (F.col("n") >= min_run))
    )
    return (
        _joined_segments(runs, same_measures)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("ts").alias("run_end"),
            F.sum("n").alias("n_readings"),
            *[F.first(m).alias(m) for m in measures],
        )
        .where(F.col("n_readings") >= min_run)
        .select("sensor_id", "run_start", "run_end", "n_readings", *measures)
    )


def sensor_reporting_gaps(df: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per silence longer than ``gap_minutes`` between consecutive reading times of a sensor.

    Consecutive distinct times are compared within each (sensor, day) segment, and
    each segment's first time with the previous segment's last one, through a window
    over one row per segment, so no task holds a whole sensor's history.
    """
    times = (
        df.where(F.col("sensor_id").isNotNull())
        .select("sensor_id", wall_clock("event_time").alias("ts"))
        .withColumn("seg", F.to_date("ts"))
        .where(F.col("seg").isNotNull())
        .distinct()
    )
    in_seg = Window.partitionBy("sensor_id", "seg").orderBy("ts")
    within = times.select("sensor_id", F.lag("ts").over(in_seg).alias("gap_start"), F.col("ts").alias("gap_end"))
    segments = times.groupBy("sensor_id", "seg").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    by_seg = Window.partitionBy("sensor_id").orderBy("seg")
    between = segments.select(
        "sensor_id", F.lag("last_ts").over(by_seg).alias("gap_start"), F.col("first_ts").alias("gap_end")
    )
    gap_us = epoch_micros("gap_end") - epoch_micros("gap_start")
    gaps = within.unionByName(between).withColumn("gap_minutes", gap_us / 6e7)
    return gaps.where(F.col("gap_minutes") > F.lit(float(gap_minutes)))
