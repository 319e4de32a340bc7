"""Small file-system helpers over Hadoop's FileSystem API (works for any Hadoop-supported store)."""

import re
import uuid
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def modified_ms(spark: SparkSession, path: str):
    """Modification time in epoch milliseconds, or None when the path is absent."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    return int(fs.getFileStatus(p).getModificationTime())


@contextmanager
def shared_listing(spark: SparkSession):
    """While it holds, a few tasks per core list the folders and files that are opened.

    Spark otherwise starts a task for each of them, which takes longer than listing it.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    earlier = spark.conf.get(key)
    spark.conf.set(key, str(min(int(earlier), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, earlier)


def input_files(table: DataFrame) -> list:
    """Paths of the files that a table is read from."""
    return [unquote(url) for url in table.inputFiles()]


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list:
    """Data files under a folder, recursively, without those below names that begin with '_' or '.'."""
    if not exists(spark, path):
        return []
    with shared_listing(spark):
        found = spark.read.text(path, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
    # As Hadoop writes paths, without the empty host name of a URL.
    return sorted(re.sub("^([^:/]+):///", r"\1:/", file) for file in input_files(found))


def child_files(spark: SparkSession, path: str, suffix: str = ""):
    """Names of the files directly in ``path``, sorted."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    names = (st.getPath().getName() for st in fs.listStatus(p) if not st.isDirectory())
    return sorted(n for n in names if n.endswith(suffix) and not n.startswith((".", "_")))


def child_folders(spark: SparkSession, path: str) -> list:
    """Names of the folders directly in ``path``, sorted."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def move_in(spark: SparkSession, new: str, path: str) -> None:
    """Renames the folder ``new`` to ``path``; raises if there is something already."""
    fs, source = _fs_path(spark, new)
    _, target = _fs_path(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Removes a draft folder that the caller has made itself in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file's whole content."""
    return spark.read.text(path, wholetext=True).first()[0]


def switch_in(spark: SparkSession, new: str, path: str) -> str:
    """Renames the folder ``new`` to ``path``.  What was there stays beside it under a
    hidden name, which is returned (None if there was nothing), and returns to its
    place if the switch fails."""
    fs, source = _fs_path(spark, new)
    _, target = _fs_path(spark, path)
    earlier = None
    if fs.exists(target):
        earlier = f"{target.getParent()}/.{target.getName()}-until-{uuid.uuid4().hex}"
        if not fs.rename(target, _fs_path(spark, earlier)[1]):
            raise OSError(f"cannot replace {path}")
    if not fs.rename(source, target):
        if earlier:
            fs.rename(_fs_path(spark, earlier)[1], target)
        raise OSError(f"cannot move {new} to {path}")
    return earlier


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Creates a text file in one atomic step; raises if the file exists already."""
    fs, p = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{p.getParent()}/.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(p) or not fs.rename(draft, p):
        raise FileExistsError(path)
