"""Session-level helpers: shared work folders and file-system access.

Jobs write their tables and lineage cuts to a shared folder that every
executor can reach. The folder comes from the session setting
``spark.checkpoint.dir``; only when it is unset (a local session, as in
tests) is a private temporary folder created and set.

File-system calls go through Hadoop's ``FileSystem`` API, so the same code
works on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a local session gets a fresh temporary folder,
    set as both the setting and the context's checkpoint directory; on a cluster,
    whose executors could not share it, this is an error.
    """
    current = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="kiln-")
        spark.conf.set(CHECKPOINT_DIR_KEY, current)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/{purpose}-{stamp}-{uuid.uuid4().hex[:8]}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the file or folder exists."""
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of a file or folder (0 if it does not exist)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Names of the files directly in ``path`` ending in ``suffix``."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName() for s in fs.listStatus(p)
        if s.isFile() and s.getPath().getName().endswith(suffix)
    )


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file; creation of a new file is atomic."""
    fs, p = _jvm_path(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """The text of a small marker file."""
    fs, p = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if missing."""
    fs, p = _jvm_path(spark, path)
    fs.mkdirs(p)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds. Callers pass only folders that they made themselves."""
    fs, p = _jvm_path(spark, path)
    fs.delete(p, True)
