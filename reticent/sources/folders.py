"""Helpers for Hadoop-compatible file systems and the cluster's shared working directory."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _shared_dir_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir and urlsplit(configured_dir).path.strip("./") in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not _LOCAL_MASTER.fullmatch(sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="reticent-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/tables-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a path from `new_temp_path` and delete it recursively on exit."""
    temp_dir = new_temp_path(spark)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, including the file system Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_empty_dir(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return not fs.listFiles(hadoop_path, True).hasNext()


def list_subdirs_with_marker(
    spark: SparkSession, parent: str, marker: str, prefix: str = ""
) -> list[str]:
    """Return the sorted names of the `<parent>/<prefix>*` directories containing a `marker` file."""
    fs, pattern = _resolve_hadoop_path(spark, f"{parent}/{prefix}*/{marker}")
    statuses = fs.globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def list_subdir_suffixes(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Return the sorted names that match `<parent>/<prefix>*`, with `prefix` removed."""
    fs, pattern = _resolve_hadoop_path(spark, f"{parent}/{prefix}*")
    names = (status.getPath().getName() for status in fs.globStatus(pattern) or [])
    return sorted(name.removeprefix(prefix) for name in names)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories, unless it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)
