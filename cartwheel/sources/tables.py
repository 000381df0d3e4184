"""Read the landed retail tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table as a DataFrame; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base, name))


def load_with_schema(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read landing files under a declared schema instead of inferring one."""
    return spark.read.format(fmt).schema(schema).load(path)


def kafka_messages(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                   min_partitions: int | None = None) -> DataFrame:
    """A Kafka topic as a stream with the order-message columns (needs the Kafka connector on the classpath).

    Keys and values arrive as bytes and are decoded as UTF-8 text; the broker
    timestamp is the publication time.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(
        F.col("offset").alias("msg_offset"), F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("published_at"))


def stream_table(spark: SparkSession, base: str, name: str, schema,
                 max_files_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """A landed table's folder as a file stream: each new file is new input.

    ``min_partitions`` spreads each micro-batch over that many tasks (the file
    source's counterpart of the Kafka source's ``minPartitions``), for
    CPU-heavy parsing of a few large files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # a pattern, unlike a plain path, takes a single file as well as a folder of part files
    df = reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]")
    return df.repartition(min_partitions) if min_partitions else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when it has fewer (batch input only).

    Only worth it before CPU-heavy row work; on inputs that already have
    enough partitions it adds nothing to the plan.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df
