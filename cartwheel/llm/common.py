"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cartwheel.config import job_dir, ship_package
from cartwheel.sources.tables import load

# Text handled at once inside a task; a single longer text is handled alone.
CHUNK_BYTES = 1 << 18
# Bytes of a batch of rows that Spark hands to a Python worker, which holds it while it works on its slices.
BATCH_BYTES, BATCH_BYTES_SETTING = 4 << 20, "spark.sql.execution.arrow.maxBytesPerBatch"


def documents(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a re-run. Python
    workers get the rows in small batches meanwhile.
    """
    spark = df.sparkSession
    path = job_dir(spark, f"llm-{name}")
    before = spark.conf.get(BATCH_BYTES_SETTING, None)
    spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(BATCH_BYTES_SETTING)
        else:
            spark.conf.set(BATCH_BYTES_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows holding about ``limit`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes.astype(np.int64)) - 1) // limit
        starts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]])
        for a, b in zip(starts[:-1], starts[1:]):
            yield batch.slice(int(a), int(b - a))


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` for functions of this library, which is sent to the executors first."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
