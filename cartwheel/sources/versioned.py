"""Tables kept as numbered Parquet versions below one folder.

A write never replaces its input: it adds ``version-<n+1>`` next to the
version it read. Spark's ``_SUCCESS`` marker tells a finished version from one
whose job died, and readers only see finished versions. One writer per table
is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^version-(\d{6})$")


def _fs(spark: SparkSession, path: str):
    # PySpark has no API to list or test folders, so use Hadoop's FileSystem
    # through the session's JVM gateway: it works the same on local disk,
    # HDFS and object stores.
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """Finished versions of the table at ``path``, oldest first."""
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def current_version_path(spark: SparkSession, path: str) -> str | None:
    versions = list_versions(spark, path)
    if not versions:
        return None
    return f"{path.rstrip('/')}/version-{versions[-1]:06d}"


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version, or None when the table does not exist yet."""
    current = current_version_path(spark, path)
    return spark.read.parquet(current) if current else None


def write_next(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version and return its folder."""
    spark = df.sparkSession
    versions = list_versions(spark, path)
    fs, hpath, jvm = _fs(spark, path)
    nxt = (versions[-1] if versions else 0) + 1
    while fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, f"version-{nxt:06d}")):
        nxt += 1  # skip the folder of an unfinished earlier write
    target = f"{path.rstrip('/')}/version-{nxt:06d}"
    df.write.mode("errorifexists").parquet(target)
    return target


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a plain Parquet table (used for reject and result logs)."""
    df.write.mode("append").parquet(path)
