"""Store every row of a stream once, whatever order its files are read in.

What a stream has stored so far is also its memory: a micro-batch leaves out rows
whose key an earlier one stored. Copies of a row arrive within a known time of
each other, so only stored rows from around the batch's own arrival times are
looked at, and no state grows with the stream. Nothing is dropped for being late.

Each micro-batch is one load under its own number. A batch that is replayed after
a stop writes its load again, and readers see it once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources import loads
from cartwheel.streaming.runner import run_available_batches

# How far apart copies of one row may arrive.
COPY_SPAN = "1 day"
# Rows of a micro-batch that one task compares, however large the micro-batch is.
ROWS_PER_TASK = 250_000


def new_rows(batch: DataFrame, stored: DataFrame, key: Sequence[str], arrival: str, span: str = COPY_SPAN) -> DataFrame:
    """One row per key of ``batch`` that is not among ``stored`` (the key and arrival columns).

    The rows are dealt out by key before they are sorted, to more tasks if there are more rows.
    """
    first, last, rows = batch.agg(F.unix_micros(F.min(arrival)), F.unix_micros(F.max(arrival)), F.count(F.lit(1))).first()
    margin = F.expr(f"INTERVAL {span}")
    near = F.col(arrival).isNull()
    if first is not None:
        near = near | F.col(arrival).between(F.timestamp_micros(F.lit(first)) - margin, F.timestamp_micros(F.lit(last)) + margin)
    tasks = max(batch.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return batch.repartition(tasks, *key).dropDuplicates(list(key)).join(stored.filter(near).select(*key), list(key), "left_anti")


def take_in(stream: DataFrame, root: str, key: Sequence[str], arrival: str, shape: Callable[[DataFrame], DataFrame] = lambda rows: rows,
            routes: Sequence[str] = (), then: Callable[[int], None] | None = None) -> None:
    """Store what is available of ``stream`` below ``root``, each key once, as ``shape`` makes of it.

    With ``routes``, the shaped rows have a column ``route``, and each route has
    a folder of its own; the first ones together hold every key. ``then(number)``
    runs after each load. A later call goes on where this one stopped.
    """
    spark = stream.sparkSession
    kinds = {field.name: field.dataType.simpleString() for field in stream.schema.fields}
    seen = ", ".join(f"`{name}` {kinds[name]}" for name in [*key, arrival])
    parts = [f"route={route}" for route in routes]

    def store(batch: DataFrame, number: int) -> None:
        stored = loads.read(spark, f"{root}/rows", seen, parts, up_to=number - 1)
        loads.write(shape(new_rows(batch, stored, key, arrival)), f"{root}/rows", number, partition_by=["route"] if routes else [])
        if then:
            then(number)

    run_available_batches(stream, store, f"{root}/_checkpoint", "append")


def taken_in(spark: SparkSession, root: str, schema, *routes: str, up_to: int | None = None) -> DataFrame:
    """The rows stored below ``root``, of some routes or of a stream without routes."""
    return loads.read(spark, f"{root}/rows", schema, [f"route={route}" for route in routes], up_to)


def as_table(spark: SparkSession, name: str, root: str, schema: str) -> DataFrame:
    """Offer the stored rows as a named table that has one partition per load.

    A load is added by name only, once it is finished, and only once.
    """
    folder = f"{root}/rows"
    known = spark.catalog.tableExists(name) and spark.sql(f"SHOW TBLPROPERTIES {name} ('loads')").first()["value"] == folder
    if not known:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({schema}, load BIGINT) USING parquet PARTITIONED BY (load) LOCATION '{folder}' "
                  f"TBLPROPERTIES ('loads' = '{folder}')")
    added = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    fresh = [f"PARTITION (load = {number}) LOCATION '{path}'" for number, path in loads.finished(spark, folder).items() if f"load={number}" not in added]
    if fresh:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(fresh)}")
    return spark.table(name)
