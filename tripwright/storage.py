"""Small file-system helpers over Hadoop's FileSystem API, so paths on any store work."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write job finished and marked ``folder`` with ``_SUCCESS``."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step; one that exists already is an error and stays as it is."""
    fs, hpath = _fs_and_path(spark, path)
    staged = _fs_and_path(spark, f"{path}.{uuid.uuid4().hex[:12]}.tmp")[1]
    stream = fs.create(staged, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hpath) or not fs.rename(staged, hpath):
        fs.delete(staged, False)
        raise FileExistsError(path)


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and every executor can read and write.

    It is the folder named by ``spark.checkpoint.dir``.  Only a session on a local master, where
    all tasks share one disk, gets a new temporary folder when none is named; on a cluster that
    would scatter files over the executors' own disks, so a missing setting is an error there.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local") or context.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return context.getCheckpointDir().rstrip("/")


class Workspace:
    """Intermediate tables of one job, written as Parquet in a new folder of the shared folder.

    A written table cuts the lineage like a checkpoint: a lost executor costs a re-read, and
    nothing before it runs again.  ``drop`` removes a table that this workspace wrote.
    """

    def __init__(self, spark: SparkSession, purpose: str, within: str | None = None):
        """``within`` names another folder for tables that are to outlive the session."""
        self.spark = spark
        self.folder = join(within or shared_folder(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
        self._written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = join(self.folder, name)
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._written:
                fs, hpath = _fs_and_path(self.spark, join(self.folder, name))
                fs.delete(hpath, True)
                self._written.discard(name)
