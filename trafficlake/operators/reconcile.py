"""Comparison of a table with its copy, whatever the order of their rows and files.

Rows are equal when all columns are, NULL equal to NULL; repeated rows count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def different_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row per distinct row that the two tables don't hold equally often, with
    ``n_source`` and ``n_copy``, the times that each holds it.

    Both tables are counted in one aggregation, combined before the shuffle, so a row
    that is repeated very often is no hot key.
    """
    columns = source.columns
    if set(columns) != set(copy.columns):
        raise ValueError(f"columns differ: {columns} and {copy.columns}")
    one, none = F.lit(1), F.lit(0)
    both = source.select("*", one.alias("__source"), none.alias("__copy")).unionByName(
        copy.select("*", none.alias("__source"), one.alias("__copy"))
    )
    counted = both.groupBy(*columns).agg(F.sum("__source").alias("n_source"), F.sum("__copy").alias("n_copy"))
    return counted.where("n_source != n_copy")


def fingerprint(table: DataFrame) -> DataFrame:
    """One row with ``n_rows`` and ``digest``; tables with equal rows have equal ones, in any order.

    The digest adds up two 64-bit hashes of every row, so a lost, changed or doubled row shows.
    It tells whether two tables that lie far apart differ at all, without moving their rows.
    """
    columns = sorted(table.columns)
    # NULL is hashed as a value of its own: a hash alone would skip it.
    values = [v for c in columns for v in (F.col(c).isNull(), F.col(c))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
    digest = F.sha2(F.concat_ws(",", F.lit(",".join(columns)), *[F.coalesce(s, F.lit(0)).cast("string") for s in sums]), 256)
    return table.agg(F.count(F.lit(1)).alias("n_rows"), digest.alias("digest"))
