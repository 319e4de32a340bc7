"""Data-quality reports on readings: repeats, invalid values, time formats,
spelling variants and inconsistent sensor or road attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlake.functions.text import normalize_name
from trafficlake.functions.time import wall_clock
from trafficlake.schema import READING_COLUMNS

# Plausible ranges; NULL measures are missing, not invalid.
MAX_SPEED = 300.0
MAX_OCCUPANCY = 100

# Reasons a reading is quarantined, in the order they are listed.
INVALID_REASONS = (
    "missing_sensor",
    "missing_zone",
    "bad_time",
    "vehicle_count_out_of_range",
    "occupancy_out_of_range",
    "speed_out_of_range",
)

_D = "[0-9]"
_DATE = f"{_D}{{4}}-{_D}{{2}}-{_D}{{2}}"
_CLOCK = f"{_D}{{2}}:{_D}{{2}}:{_D}{{2}}"
_FRACTION = rf"\.{_D}{{1,6}}"
# Shapes of event_time text, checked in this order; anything else is 'other'.
TIME_FORMATS = (
    ("iso_fraction", rf"^{_DATE}T{_CLOCK}{_FRACTION}\z"),
    ("iso_seconds", rf"^{_DATE}T{_CLOCK}\z"),
    ("iso_utc", rf"^{_DATE}T{_CLOCK}(?:{_FRACTION})?Z\z"),
    ("iso_offset", rf"^{_DATE}T{_CLOCK}(?:{_FRACTION})?[+-]{_D}{{2}}:{_D}{{2}}\z"),
    ("space_separated", rf"^{_DATE} {_CLOCK}(?:{_FRACTION})?\z"),
)


def duplicate_readings(df: DataFrame) -> DataFrame:
    """Sets of readings equal in all eight columns (NULL equal to NULL) with two or more copies."""
    return (
        df.groupBy(*READING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def _text_invalid(c: str):
    v = F.col(c)
    return (v == "") | v.rlike(r"^\s") | v.rlike(r"\s\z")


def invalid_rules():
    """Column name -> predicate that is true for a non-NULL value breaking its rule."""
    rules = {c: _text_invalid(c) for c in ("sensor_id", "road_id", "road_type", "zone")}
    rules["vehicle_count"] = F.col("vehicle_count") < 0
    rules["average_speed"] = (F.col("average_speed") < 0) | (F.col("average_speed") > MAX_SPEED)
    rules["occupancy_rate"] = (F.col("occupancy_rate") < 0) | (F.col("occupancy_rate") > MAX_OCCUPANCY)
    rules["event_time"] = wall_clock("event_time").isNull()
    return rules


def reading_quality_profile(df: DataFrame) -> DataFrame:
    """One row per reading column: rows, NULLs and invalid non-NULL values, in one scan."""
    rules = invalid_rules()
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in READING_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null__{c}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & rules[c]).alias(f"invalid__{c}"))
    wide = df.agg(*aggs)
    stacked = ", ".join(f"'{c}', `null__{c}`, `invalid__{c}`" for c in READING_COLUMNS)
    return wide.selectExpr(
        "n_rows", f"stack({len(READING_COLUMNS)}, {stacked}) as (column_name, n_null, n_invalid)"
    ).select("column_name", "n_rows", "n_null", "n_invalid")


def invalid_reasons():
    """Array column of the reasons a reading is invalid, in :data:`INVALID_REASONS` order."""
    vc, occ, spd = F.col("vehicle_count"), F.col("occupancy_rate"), F.col("average_speed")
    checks = [
        F.col("sensor_id").isNull(),
        F.col("zone").isNull(),
        wall_clock("event_time").isNull(),
        F.coalesce(vc < 0, F.lit(False)),
        F.coalesce((occ < 0) | (occ > MAX_OCCUPANCY), F.lit(False)),
        F.coalesce((spd < 0) | (spd > MAX_SPEED), F.lit(False)),
    ]
    return F.array_compact(F.array(*[F.when(ok, F.lit(r)) for ok, r in zip(checks, INVALID_REASONS)]))


def split_readings(df: DataFrame):
    """(valid, quarantine): readings with no reason, and the others with their ``reasons``."""
    judged = df.withColumn("reasons", invalid_reasons())
    valid = judged.where(F.size("reasons") == 0).drop("reasons")
    quarantine = judged.where(F.size("reasons") > 0)
    return valid, quarantine


def invalid_readings(df: DataFrame) -> DataFrame:
    """The quarantine side of :func:`split_readings`."""
    return split_readings(df)[1]


def time_format(text="event_time"):
    """Name of the shape of a time text, by pattern only."""
    t = F.col(text) if isinstance(text, str) else text
    out = F.lit("other")
    for name, pattern in reversed(TIME_FORMATS):
        out = F.when(t.rlike(pattern), F.lit(name)).otherwise(out)
    return F.when(t.isNull(), F.lit("null")).otherwise(out)


def event_time_formats(df: DataFrame) -> DataFrame:
    """Readings per time-text shape and their share of all readings."""
    counts = df.groupBy(time_format("event_time").alias("format")).agg(F.count(F.lit(1)).alias("n_readings"))
    # At most seven rows: the total is a window over the whole, tiny table.
    total = F.sum("n_readings").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n_readings") / total)


def zone_name_variants(df: DataFrame) -> DataFrame:
    """Each raw zone spelling with its normalized form, canonical spelling and number of variants.

    Normalization runs on distinct spellings only, after the readings have
    been reduced to one row per spelling.
    """
    spellings = (
        df.where(F.col("zone").isNotNull())
        .groupBy("zone")
        .agg(F.count(F.lit(1)).alias("n_readings"))
        .withColumn("zone_normalized", normalize_name("zone"))
    )
    by_norm = Window.partitionBy("zone_normalized")
    ranked = by_norm.orderBy(F.col("n_readings").desc(), F.col("zone").asc())
    return spellings.select(
        "zone",
        "n_readings",
        "zone_normalized",
        F.first("zone").over(ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "canonical_zone"
        ),
        F.count(F.lit(1)).over(by_norm).alias("n_variants"),
    )


def road_type_conflicts(df: DataFrame) -> DataFrame:
    """Roads reported under two or more types, with the usual type and off-type readings."""
    per_type = (
        df.where(F.col("road_id").isNotNull() & F.col("road_type").isNotNull())
        .groupBy("road_id", "road_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_road = Window.partitionBy("road_id")
    ranked = by_road.orderBy(F.col("n").desc(), F.col("road_type").asc())
    return (
        per_type.select(
            "road_id",
            F.sum("n").over(by_road).alias("n_readings"),
            F.count(F.lit(1)).over(by_road).alias("n_types"),
            F.row_number().over(ranked).alias("pos"),
            F.col("road_type").alias("main_type"),
            "n",
        )
        .where((F.col("pos") == 1) & (F.col("n_types") >= 2))
        .select(
            "road_id",
            "n_readings",
            "n_types",
            "main_type",
            (F.col("n_readings") - F.col("n")).alias("n_off_type"),
        )
    )


def sensor_location_conflicts(df: DataFrame) -> DataFrame:
    """Sensors reporting from more than one road or zone.

    Readings are first reduced to (sensor, road, zone) counts, so a sensor
    sending a large share of all rows is combined map-side before the
    distinct counts.
    """
    places = (
        df.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", "road_id", "zone")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        places.groupBy("sensor_id")
        .agg(
            F.sum("n").alias("n_readings"),
            F.count_distinct("road_id").alias("n_roads"),
            F.count_distinct("zone").alias("n_zones"),
        )
        .where((F.col("n_roads") > 1) | (F.col("n_zones") > 1))
    )


def speed_anomalies(df: DataFrame, limit: float = 3.0) -> DataFrame:
    """Readings whose speed is more than ``limit`` population standard deviations from their road's mean.

    Per-road statistics are a small aggregate joined back on road_id; adaptive
    execution broadcasts it when its measured size allows and otherwise splits
    a hot road's partition in the sort-merge join.
    """
    stats = (
        df.where(F.col("road_id").isNotNull() & F.col("average_speed").isNotNull())
        .groupBy("road_id")
        .agg(F.avg("average_speed").alias("road_mean"), F.stddev_pop("average_speed").alias("road_sd"))
        .where(F.col("road_sd") > 0)
    )
    dev = F.col("average_speed") - F.col("road_mean")
    return (
        df.where(F.col("road_id").isNotNull() & F.col("average_speed").isNotNull())
        .join(stats, "road_id")
        .where(F.abs(dev) > F.lit(float(limit)) * F.col("road_sd"))
        .select(*READING_COLUMNS, "road_mean", "road_sd", (dev / F.col("road_sd")).alias("z_score"))
    )


def write_split(df: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Writes valid readings to ``clean_path`` and invalid ones, with reasons, to ``quarantine_path``.

    The readings are scanned once for each output: a cached copy would fill the
    executors' disks when the table is large.
    """
    judged = df.withColumn("reasons", invalid_reasons())
    judged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_path)
    judged.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
