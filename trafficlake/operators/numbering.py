"""Consecutive numbering of rows within groups, without sending a group to one task.

``row_number()`` over a window partitioned by the group key sorts each group
in a single task, so a group holding a third of all rows becomes one huge
task.  Here the rows are range-partitioned on (group, order) instead, which
splits a large group over several partitions, then numbered in three cheap
steps:

1. inside each partition, rows are sorted and tagged with
   ``monotonically_increasing_id`` (consecutive within a partition);
2. a small table of per-(partition, group) first id and row count is
   prefix-summed over partitions, per group;
3. that table is joined back, giving each row its rank within its group.

The small table has at most one row per partition and group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlake.session import ensure_checkpoint_dir


def number_within_groups(df: DataFrame, group_cols, order_cols, name: str = "n", partitions: int = None) -> DataFrame:
    """Adds ``name`` = 1, 2, ... per group in the given order (ascending, NULLs first).

    Rows equal in all order columns get distinct consecutive numbers in an
    unspecified order among themselves.  The result is checkpointed when a
    checkpoint folder is set, so that numbers stay stable if tasks are retried.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = [F.col(c).asc_nulls_first() for c in group_cols + order_cols]
    # Without an explicit count the range shuffle uses spark.sql.shuffle.partitions
    # and adaptive execution sizes the partitions from the data.
    ranged = (df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys))
    ranged = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = _stable(ranged)
    counts = ranged.groupBy("_pid", *group_cols).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    if group_cols:
        cond = [ranged["_pid"] == offsets["_pid"]] + [ranged[c].eqNullSafe(offsets[c]) for c in group_cols]
        joined = ranged.join(offsets, cond, "inner").select(ranged["*"], offsets["_first"], offsets["_offset"])
    else:
        joined = ranged.join(offsets.drop("_cnt"), "_pid")
    return joined.withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")).drop(
        "_pid", "_mid", "_first", "_offset"
    )


def _stable(df: DataFrame) -> DataFrame:
    """Materializes the tagged rows in the session's checkpoint folder.

    Both uses of the tagged rows must see the same ids; recomputing the
    range shuffle could order equal keys differently, so lineage is cut here.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
