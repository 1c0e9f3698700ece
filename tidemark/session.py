"""Session-scoped locations: where a run keeps its scratch data and tables.

Scratch space lives under the shared checkpoint folder the cluster names in
`spark.checkpoint.dir`, never on a machine-local path. Each run takes a fresh
sub-folder, so concurrent and repeated runs never share scratch files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be named (spark.checkpoint.dir); in local mode, where
    this machine is the whole cluster, a fresh local folder is taken when none is.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", "")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for scratch data")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str, parent: str | None = None) -> str:
    """A new, not yet existing folder path for this run, under `parent` or the checkpoint folder."""
    base = (parent or f"{checkpoint_root(spark)}/tidemark").rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (scratch output); never call it on inputs."""
    p, fs = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 text file, such as a marker."""
    p, fs = _fs_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The existing paths that match a glob pattern, sorted."""
    p, fs = _fs_path(spark, pattern)
    return sorted(str(found.getPath()) for found in fs.globStatus(p) or [])
