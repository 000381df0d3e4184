"""Tables that grow by whole loads.

Every load is a folder of its own, ``load-<number>-<attempt>``, and counts only
once Spark has put its ``_SUCCESS`` file there. A load that broke off is not seen
by readers; it is repeated as the next attempt, and of several finished attempts
the last one counts. Nothing is ever changed or deleted, so a load costs what it
writes, however large the table is.

A table with a key gets its current rows on reading: those of the newest load.
Now and then a ``full`` load stores them all, and older loads are no longer read.
One writer per table is assumed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.operators.merge import MergeConflict

# Changes that a keyed table collects before they are stored together.
LOADS_PER_FULL = 30
_FOLDER = re.compile(r"/(load|full)-(\d+)-(\d+)(?:/|$)")


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    # Hadoop's FileSystem finds folders on every kind of storage; PySpark itself has no call for it.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def finished(spark: SparkSession, root: str, up_to: int | None = None) -> dict[int, str]:
    """Folder of each load that makes up the table, by number; later loads than ``up_to`` are left out."""
    loads: dict[int, tuple[int, str, str]] = {}
    for marker in _matching(spark, f"{root}/*-*-*/_SUCCESS"):
        kind, number, attempt = _FOLDER.search(marker).groups()
        if up_to is None or int(number) <= up_to:
            loads[int(number)] = max(loads.get(int(number), (-1, "", "")), (int(attempt), kind, marker.rsplit("/", 1)[0]))
    first = max((number for number, (_, kind, _) in loads.items() if kind == "full"), default=0)
    return {number: folder for number, (_, _, folder) in sorted(loads.items()) if number >= first}


def write(df: DataFrame, root: str, number: int | None = None, kind: str = "load", partition_by: Sequence[str] = (),
          fmt: str = "parquet") -> int:
    """Store ``df`` as one load, by default as the next one, and return its number.

    Naming a number makes the load repeatable: its last finished attempt counts.
    """
    spark = df.sparkSession
    if number is None:
        number = max(finished(spark, root), default=-1) + 1
    earlier = [int(_FOLDER.search(folder).group(3)) for folder in _matching(spark, f"{root}/*-{number:09d}-*")]
    df.write.partitionBy(*partition_by).format(fmt).save(f"{root}/{kind}-{number:09d}-{max(earlier, default=-1) + 1:03d}")
    return number


def read(spark: SparkSession, root: str, schema: StructType | str, parts: Sequence[str] = (), up_to: int | None = None,
         since: int = 0, number_as: str | None = None, fmt: str = "parquet") -> DataFrame:
    """All rows of the table, none if nothing was loaded yet.

    ``parts`` picks ``column=value`` folders of loads written with
    ``partition_by``, ``since`` and ``up_to`` the first and last load to read;
    ``number_as`` names a column for each row's load.
    """
    folders = [folder for number, folder in finished(spark, root, up_to).items() if number >= since]
    if parts:
        present = {path for part in parts for path in _matching(spark, f"{root}/*-*-*/{part}")}
        folders = [f"{folder}/{part}" for folder in folders for part in parts if f"{folder}/{part}" in present]
    rows = spark.read.schema(schema).format(fmt).load(folders) if folders else spark.createDataFrame([], schema)
    if number_as is None:
        return rows
    number = F.regexp_extract("_metadata.file_path", r"/(?:load|full)-(\d+)-", 1).cast("long") if folders else F.lit(None).cast("long")
    return rows.select("*", number.alias(number_as))


def current(spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], up_to: int | None = None) -> DataFrame:
    """One row per key, from the newest load that holds it; rows with a null key stay as they are.

    The rows of one key are reduced in every task before they are shuffled.
    """
    rows = read(spark, root, schema, up_to=up_to, number_as="__load")
    columns = [column for column in rows.columns if column != "__load"]
    keyed = F.lit(True)
    for key in keys:
        keyed = keyed & F.col(key).isNotNull()
    newest = rows.filter(keyed).groupBy(*[F.col(key).alias(f"__{i}") for i, key in enumerate(keys)]).agg(
        F.max_by(F.struct(*columns), "__load").alias("__row"))
    return newest.select("__row.*").unionByName(rows.filter(~keyed).select(columns))


def upsert(df: DataFrame, root: str, keys: Sequence[str], number: int | None = None) -> int:
    """Give every key of ``df`` its row there; other keys keep theirs. Writes ``df`` and nothing else.

    Two rows of one key would both match one stored row: that raises
    MergeConflict, and the table stays as it was.
    """
    spark = df.sparkSession
    df = df.checkpoint()
    twice = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    if not twice.isEmpty():
        raise MergeConflict(f"several rows of one key on {list(keys)}")
    stored = finished(spark, root, None if number is None else number - 1)
    if len(stored) >= LOADS_PER_FULL:
        last = max(stored)
        write(current(spark, root, df.schema, keys, up_to=last), root, last, kind="full")
    return write(df, root, number)
