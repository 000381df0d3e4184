"""Incremental loading: cursor-based appends and loading each landing file once.

The loaded table itself is the source of truth for progress: the cursor mark
is the greatest cursor value stored, and the loaded files are the files it
holds. Each run adds one load, which counts once it is finished, so a run that
dies at any point leaves progress unchanged and is repeated whole. The stored
mark and file list are written afterwards, for readers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources import loads, versioned


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    A table that exists but cannot be read raises: taking it for a missing one
    would load everything again.
    """
    if not versioned.path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # a folder without any data file
            return None
        raise


def _stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """All finished loads of the table, or None before the first one."""
    return loads.read(spark, path, schema) if loads.finished(spark, path) else None


def _add(rows: DataFrame, path: str) -> DataFrame:
    """Add ``rows`` as one load and return them as stored."""
    number = loads.write(rows, path)
    return loads.read(rows.sparkSession, path, rows.schema, since=number)


def rows_past_mark(source: DataFrame, target: DataFrame | None, cursor: str):
    """(rows to append, mark) for a cursor load into ``target``.

    Rows past the mark are all new; rows exactly at the mark are new unless
    an identical row is already stored (a strict ``>`` would lose rows that
    share the last loaded cursor value).
    """
    if target is None:
        return source, None
    mark = target.agg(F.max(cursor)).first()[0]
    if mark is None:
        return source, None
    after = source.filter(F.col(cursor) > F.lit(mark))
    at_mark = source.filter(F.col(cursor) == F.lit(mark))
    stored = target.filter(F.col(cursor) == F.lit(mark)).select(*source.columns).distinct()
    cond = None
    for c in source.columns:
        e = at_mark[c].eqNullSafe(stored[c])
        cond = e if cond is None else cond & e
    fresh = at_mark.join(stored, cond, "left_anti")
    return after.unionByName(fresh), mark


def incremental_append(spark: SparkSession, source: DataFrame, target_path: str, cursor: str,
                       state_path: str, stream: str) -> DataFrame:
    """Append source rows past the stored cursor mark; no mark means a full load.

    Returns the rows this run appended. Afterwards the state table holds the
    stream's mark: the greatest cursor value in the target.
    """
    new_rows, _ = rows_past_mark(source, _stored(spark, target_path, source.schema), cursor)
    added = _add(new_rows, target_path)
    mark = (loads.read(spark, target_path, source.schema).agg(F.max(cursor).alias("mark"))
            .withColumn("stream", F.lit(stream)).withColumn("stored_at", F.current_timestamp()))
    mark.write.mode("append").parquet(f"{state_path}/marks")
    return added


def stored_mark(spark: SparkSession, state_path: str, stream: str):
    """The latest mark recorded for ``stream``, or None."""
    marks = _read_or_none(spark, f"{state_path}/marks")
    if marks is None:
        return None
    row = marks.filter(F.col("stream") == stream).orderBy(F.col("stored_at").desc()).select("mark").first()
    return None if row is None else row[0]


def new_file_rows(landed: DataFrame, processed_files: DataFrame | None, file_col: str = "source_file") -> DataFrame:
    """Rows of landing files not yet processed, repeated rows kept."""
    if processed_files is None:
        return landed
    done = processed_files.select(F.col(file_col)).distinct()
    return landed.join(done, file_col, "left_anti").select(*landed.columns)


def load_new_files(spark: SparkSession, landed: DataFrame, raw_path: str, checkpoint_path: str,
                   file_col: str = "source_file") -> DataFrame:
    """Append rows of files not seen before to the raw table and record those files.

    A file counts as processed once it is in the checkpoint or in the raw
    table, so a restart after a stop at any point loads no file twice.
    """
    parts = [df for df in (_read_or_none(spark, checkpoint_path), _stored(spark, raw_path, landed.schema)) if df is not None]
    done = None
    for df in parts:
        files = df.select(file_col)
        done = files if done is None else done.unionByName(files)
    added = _add(new_file_rows(landed, done, file_col), raw_path)
    record_processed(added, checkpoint_path, file_col)
    return added


def record_processed(files: DataFrame, checkpoint_path: str, file_col: str = "source_file") -> None:
    """Add files to a processed-files checkpoint."""
    files.select(file_col).distinct().withColumn("processed_at", F.current_timestamp()) \
        .write.mode("append").parquet(checkpoint_path)


def ingest_new_files(spark: SparkSession, landing_path: str, schema, raw_path: str, checkpoint_path: str,
                     fmt: str = "json") -> DataFrame:
    """Load the landing files not loaded before into the raw table, with Spark's file stream.

    The stream checkpoint records every file it has committed, so repeated or
    restarted runs load each file exactly once; ``availableNow`` makes each
    run a bounded batch over the files present when it starts. Returns the
    raw table.
    """
    from cartwheel.streaming.runner import run_available
    stream = spark.readStream.format(fmt).schema(schema).load(landing_path)
    run_available(stream, raw_path, checkpoint_path)
    return spark.read.schema(schema).parquet(raw_path)
