"""Session settings and work folders.

Jobs never create their own SparkSession: callers pass one.  ``build_session``
is a convenience for command-line use and tests.
"""

import os
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on or recommends for large inputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = None, app_name: str = "trafficlake", conf: dict = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, the SparkContext's checkpoint folder is used,
    and if that is unset too, a folder in the user's home on Spark's default file
    system.  On a cluster that must be a shared one: a local disk is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    home = jvm.org.apache.hadoop.fs.FileSystem.get(conf).getHomeDirectory().toString()
    if home.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(f"{home}/trafficlake-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Registers the checkpoint root with the SparkContext for ``DataFrame.checkpoint``."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "trafficlake", f"{name}-{uuid.uuid4().hex}")
