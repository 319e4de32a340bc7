"""A KPI refresh that reads only raw files it hasn't counted yet.

The ledger is a folder with one subfolder per refresh, ``run-<number>``, which holds

* ``files``: the paths counted in that refresh,
* ``totals``: the partial aggregates of all files counted so far, a row per zone, road and road type.

A refresh writes both into a hidden folder and renames it when they are complete.  That one step
counts the files, so a refresh that stops midway counts none of them, and one that stops later, before
the tables are published, leaves the totals for the next.  Every ``WHOLE_LIST``-th refresh lists the files of
all earlier ones too, so a refresh reads few lists however long the ledger is.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from trafficlake.operators import kpis, legacy
from trafficlake.operators.publish import JdbcTarget, publish_totals
from trafficlake.sources import files

WHOLE_LIST = 100


def runs(spark: SparkSession, ledger: str) -> list:
    """Numbers of the refreshes in the ledger, in order."""
    return sorted(int(name[4:]) for name in files.child_folders(spark, ledger) if name.startswith("run-"))


def run_folder(ledger: str, number: int) -> str:
    return f"{ledger.rstrip('/')}/run-{number:010d}"


def counted_files(spark: SparkSession, ledger: str, before: int = None) -> DataFrame:
    """Paths of all files counted so far (``file_path``), or in refreshes before number ``before``."""
    done = [n for n in runs(spark, ledger) if before is None or n < before]
    if not done:
        return spark.createDataFrame([], "file_path string")
    first = max(done[0], done[-1] // WHOLE_LIST * WHOLE_LIST)
    return spark.read.parquet(*[f"{run_folder(ledger, n)}/files" for n in done if n >= first])


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """The partial aggregates of all files counted so far."""
    return spark.read.parquet(f"{run_folder(ledger, runs(spark, ledger)[-1])}/totals")


def count_new_files(raw_files: DataFrame, ledger: str) -> int:
    """Adds the files of the listing ``raw_files`` that aren't in the ledger; returns how many there were.

    Of two refreshes that run at once, the later one fails without effect.
    """
    spark = raw_files.sparkSession
    done = runs(spark, ledger)
    number = done[-1] + 1 if done else 1
    draft = f"{ledger.rstrip('/')}/.draft-{uuid.uuid4().hex}"
    known = counted_files(spark, ledger)
    raw_files.select("file_path").join(known, "file_path", "left_anti").write.parquet(f"{draft}/new")
    new = spark.read.parquet(f"{draft}/new")
    count = new.count()
    if not count and done:
        files.remove_own(spark, draft)
        return 0
    partial = kpis.kpi_partial_aggregate(legacy.legacy_readings(raw_files.join(new, "file_path", "left_semi")))
    if done:
        partial = kpis.merge_partials(totals(spark, ledger).unionByName(partial))
    partial.write.parquet(f"{draft}/totals")
    listed = new.unionByName(known) if number % WHOLE_LIST == 0 else new
    listed.write.parquet(f"{draft}/files")
    files.move_in(spark, draft, run_folder(ledger, number))
    return count


def refresh_new_files(raw_files: DataFrame, ledger: str, out_root: str, jdbc: JdbcTarget = None) -> DataFrame:
    """Counts new raw files and publishes the KPI tables of all files counted so far.

    ``raw_files`` lists the raw zone (``file_path``, ``content``); contents are read for new files only.  The
    published tables equal those of a refresh that reads everything.  Returns the report
    of :func:`trafficlake.operators.publish.publish_kpis`.
    """
    count_new_files(raw_files, ledger)
    return publish_totals(totals(raw_files.sparkSession, ledger), out_root, jdbc)
