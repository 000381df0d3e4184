"""Start a stream against a file sink with a checkpoint and run it over the available input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def dedupe(df: DataFrame, keys: Sequence[str], event_time: str, delay: str) -> DataFrame:
    """Drop repeated keys: bounded state on a stream (keys are forgotten after ``delay``)."""
    if df.isStreaming:
        return df.withWatermark(event_time, delay).dropDuplicatesWithinWatermark(list(keys))
    return df.dropDuplicates(list(keys))


class state_partitions:
    """Start streams with one state partition per core of the cluster.

    Stateful operators keep as many state-store partitions as the shuffle had
    when the query first started (the checkpoint pins it afterwards), so the
    setting is applied around ``start()`` only.
    """

    def __init__(self, spark: SparkSession, partitions: int | None = None):
        self.spark = spark
        self.partitions = partitions or spark.sparkContext.defaultParallelism
        self.saved = None

    def __enter__(self):
        self.saved = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.partitions))
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.shuffle.partitions", self.saved)
        return False


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_available(df: DataFrame, sink_path: str, checkpoint: str, fmt: str = "parquet",
                  partition_by: Sequence[str] | None = None, query_name: str | None = None) -> None:
    """Process everything available now into an exactly-once file sink, then stop.

    The checkpoint records source offsets and the sink's commit log, so a
    restart after a stop at any point neither loses nor repeats output.
    """
    writer = (df.writeStream.format(fmt).option("path", sink_path)
              .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    with state_partitions(df.sparkSession):
        query = writer.start()
    _await(query)


def run_available_batches(df: DataFrame, handler, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``.

    The handler must be idempotent per batch id: a batch replayed after a
    failure rewrites the same output.
    """
    with state_partitions(df.sparkSession):
        query = (df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
                 .outputMode(output_mode).trigger(availableNow=True).start())
    _await(query)


def read_sink(spark: SparkSession, sink_path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read back what a file sink committed (its metadata log hides unfinished files)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(sink_path)


def final_watermark(df: DataFrame, event_time: str, delay_seconds: int) -> Column | None:
    """The watermark a stream reaches after all of ``df``: newest event time minus the delay.

    It is worked out in epoch time, so no time zone has a part in it.
    """
    newest = df.agg(F.unix_micros(F.max(event_time))).first()[0]
    return None if newest is None else F.timestamp_micros(F.lit(newest - delay_seconds * 1_000_000))


def print_available(df: DataFrame, checkpoint: str, rows: int = 20) -> None:
    """Print each micro-batch's records to stdout (the console sink), over the available input."""
    query = (df.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
             .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def append_to_table(df: DataFrame, table: str, checkpoint: str) -> None:
    """Append a stream to an existing catalog table, exactly once per micro-batch."""
    with state_partitions(df.sparkSession):
        query = (df.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
                 .trigger(availableNow=True).toTable(table))
    _await(query)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str, checkpoint: str) -> None:
    """Publish keyed messages (``msg_key``, ``msg_value``) to a Kafka topic (needs the Kafka connector)."""
    out = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    query = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
