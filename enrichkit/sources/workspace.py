"""Working folders of a run and file-system helpers.

Intermediate tables and published outputs go under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local temporary
folder, so any executor can read what another one wrote and a lost executor
costs only a recomputation.  In local mode, where the setting is often
unset, a private folder is created and registered instead.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Raises on a cluster when the setting is missing: a machine-local folder
    would not be visible to the other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="enrichkit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/enrichkit/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """The name of a folder for intermediate data, removed at the end even if the job fails."""
    path = run_folder(spark, job)
    try:
        yield path
    finally:
        remove_own(spark, path)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files directly inside ``folder`` (hidden and marker files skipped)."""
    fs, p = _hadoop(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(st.getPath().toString())
    return sorted(out)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """The size of all files in and below ``folder``."""
    fs, p = _hadoop(spark, folder)
    return int(fs.getContentSummary(p).getLength())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _hadoop(spark, src)
    _, d = _hadoop(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging areas only)."""
    fs, p = _hadoop(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, manifests) through Hadoop's file system."""
    fs, p = _hadoop(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def local_path(path: str) -> str:
    """A path usable by Python file APIs on executors (``file:`` prefix removed)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether Python file APIs can reach ``path`` (see :func:`local_path`)."""
    fs, _ = _hadoop(spark, path)
    return fs.getUri().getScheme() == "file"


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Sub-folders directly inside ``folder``."""
    fs, p = _hadoop(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())


def set_modified(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time (orders files for the file stream source)."""
    fs, p = _hadoop(spark, path)
    fs.setTimes(p, millis, millis)
