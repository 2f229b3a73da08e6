"""File-system checks through Spark's Hadoop configuration.

Paths may name any file system Spark can write to (local, HDFS, object
stores), so checks go through Hadoop's ``FileSystem`` rather than ``os``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write committed (``_SUCCESS`` present)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def has_files(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and len(fs.listStatus(p)) > 0)


def completed_steps(spark: SparkSession, base: str, prefix: str = "round=") -> list[int]:
    """Numbers ``n`` of the committed sub-tables ``base/<prefix>n``, ascending."""
    fs, p = _fs_path(spark, base)
    if not fs.exists(p):
        return []
    steps = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith(prefix) and is_complete_table(spark, status.getPath().toString()):
            steps.append(int(name[len(prefix):]))
    return sorted(steps)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
