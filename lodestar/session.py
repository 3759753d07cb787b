"""Session-level helpers: shared work folders and Hadoop file-system access.

Jobs that persist intermediate or final tables write below the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so written tables survive the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The value comes from ``spark.checkpoint.dir`` (session or context
    configuration) or from a checkpoint folder already set on the context.
    Only a local-mode session without any setting gets a fresh folder of its
    own; on a cluster a missing setting is an error, because a machine-local
    folder would not be visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
            )
        root = tempfile.mkdtemp(prefix="lodestar-checkpoint-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder to write to; return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lodestar/{job}/{uuid.uuid4().hex}"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system."""
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str, files_only: bool = False) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it is missing), without folders if ``files_only``."""
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if not (files_only and status.isDirectory()))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run, with all that is in it."""
    fs, hpath = _jvm_path(spark, path)
    fs.delete(hpath, True)


def copy_file(spark: SparkSession, src: str, dst: str) -> str:
    """Copy one file between any two Hadoop URIs, replacing ``dst``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_fs, src_path = _jvm_path(spark, src)
    dst_fs, dst_path = _jvm_path(spark, dst)
    dst_fs.mkdirs(dst_path.getParent())
    ok = jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, src_path, dst_fs, dst_path, False, True, conf)
    if not ok:
        raise OSError(f"could not copy {src} to {dst}")
    return dst


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, pointers) through the Hadoop file system."""
    fs, hpath = _jvm_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None when it is missing."""
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)
