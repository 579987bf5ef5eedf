"""Small file-system helpers over Hadoop's FileSystem API, so they work on any cluster storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(full path, is directory) of the entries directly under a folder; empty when it is missing."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return [(str(s.getPath().toString()), bool(s.isDirectory())) for s in fs.listStatus(hpath)]


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, in one listing call; empty when nothing matches."""
    fs, hpath = _path(spark, pattern)
    found = fs.globStatus(hpath)
    return [] if found is None else sorted(str(s.getPath().toString()) for s in found)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Every data file under a folder, recursively, skipping hidden and bookkeeping entries."""
    out: list[str] = []
    for child, directory in children(spark, path):
        name = child.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith(("_", ".")):
            continue
        if directory:
            out.extend(data_files(spark, child))
        else:
            out.append(child)
    return sorted(out)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _path(spark, path)
    fs.mkdirs(hpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to commit a folder after it is fully written)."""
    fs, hpath = _path(spark, path)
    fs.create(hpath, True).close()


def qualified(spark: SparkSession, path: str) -> str:
    """The full path with its file system, as listings give it."""
    fs, hpath = _path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def uri(spark: SparkSession, path: str) -> str:
    """The path as Spark writes it in ``_metadata.file_path``: qualified, with special characters encoded."""
    fs, hpath = _path(spark, path)
    return str(fs.makeQualified(hpath).toUri().toString())


def move(spark: SparkSession, path: str, target: str) -> None:
    """Give a file that this job wrote its final place, in a folder that is created if needed."""
    fs, hpath = _path(spark, path)
    htarget = _path(spark, target)[1]
    fs.mkdirs(htarget.getParent())
    if not fs.rename(hpath, htarget):
        raise OSError(f"cannot move {path} to {target}")


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file in one step; an error if it exists already."""
    if exists(spark, path):
        raise FileExistsError(path)
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}-{uuid.uuid4().hex[:12]}"
    write_text(spark, draft, text)
    move(spark, draft, path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _path(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small text file."""
    fs, hpath = _path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints (``spark.checkpoint.dir``).

    Only a local-mode session without one gets a fresh folder of its own; on a cluster the
    setting is required, because a machine-local folder is not visible to other executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="townsquare-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one job run under the session's checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/townsquare/{label}-{uuid.uuid4().hex[:12]}"


def new_name() -> str:
    """A short unique name."""
    return uuid.uuid4().hex[:12]
