"""Lakehouse layers: raw order files -> bronze -> silver -> user features.

Bronze keeps the raw columns, one row per ``order_id`` exactly as landed.
Silver trims ids, parses amounts and converts times, one row per trimmed id.
Both are upserted, so a key missing from today's files keeps its stored row.
Features are rebuilt from silver on every run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.config import job_dir, state_dir
from cartwheel.functions.columns import epoch_ms_to_ts, parse_decimal, trim_spaces
from cartwheel.operators.dedup import latest_by_key
from cartwheel.operators.merge import merge_update_columns
from cartwheel.sources import loads, versioned
from cartwheel.sources.tables import load, load_with_schema, table_path

SILVER_COLUMNS = ["order_id", "user_id", "total_amount", "status", "payment_method",
                  "shipping_address", "created_at", "updated_at", "source_file", "landed_at"]


# ---------------------------------------------------------------- bronze

def bronze_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (one row per non-null order_id, rows without a key)."""
    rejects = raw.filter(F.col("order_id").isNull())
    keyed = latest_by_key(raw.filter(F.col("order_id").isNotNull()), ["order_id"], ["updated_at"])
    return keyed, rejects


def ingest_raw_to_bronze(spark: SparkSession, landing_path: str, bronze_path: str,
                         reject_path: str, landing_format: str = "parquet") -> DataFrame:
    """Upsert landing files into bronze; keyless rows go to the reject table.

    Only the files' own rows are written. Returns bronze after the run. A rerun on the same files leaves it unchanged,
    since every key is replaced by the identical row.
    """
    raw = load_with_schema(spark, landing_path, schemas.RAW_ORDER, landing_format)
    keyed, rejects = bronze_rows(raw)
    versioned.append_rows(rejects.withColumn("rejected_at", F.current_timestamp())
                          .withColumn("reject_reason", F.lit("null order_id")), reject_path)
    loads.upsert(keyed, bronze_path, ["order_id"])
    return current_bronze(spark, bronze_path)


def current_bronze(spark: SparkSession, path: str, up_to: int | None = None) -> DataFrame:
    return loads.current(spark, path, schemas.RAW_ORDER, ["order_id"], up_to)


# ---------------------------------------------------------------- silver

def clean_orders(bronze: DataFrame, *further: str) -> DataFrame:
    """Trim ids (spaces only), parse the amount text, convert epoch-ms times; ``further`` columns stay as they are."""
    return bronze.select(
        trim_spaces("order_id").alias("order_id"),
        trim_spaces("user_id").alias("user_id"),
        parse_decimal(F.col("total_amount").cast("string")).alias("total_amount"),
        "status", "payment_method", "shipping_address",
        epoch_ms_to_ts("created_at").alias("created_at"),
        epoch_ms_to_ts("updated_at").alias("updated_at"),
        "source_file", "landed_at", *further,
    )


def silver_rows(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one cleaned row per trimmed order_id, rows whose trimmed id is empty)."""
    cleaned = clean_orders(bronze.filter(F.col("order_id").isNotNull()))
    rejects = cleaned.filter(F.col("order_id") == "")
    keyed = latest_by_key(cleaned.filter(F.col("order_id") != ""), ["order_id"], ["updated_at"])
    return keyed, rejects


SILVER = "order_id string, user_id string, total_amount double, status string, payment_method string, shipping_address string, " \
         "created_at timestamp, updated_at timestamp, source_file string, landed_at timestamp"


def current_silver(spark: SparkSession, path: str, up_to: int | None = None) -> DataFrame:
    return loads.current(spark, path, SILVER, ["order_id"], up_to)


def clean_bronze_to_silver(spark: SparkSession, bronze_path: str, silver_path: str,
                           reject_path: str) -> DataFrame:
    """Clean what is new in bronze into silver and upsert it on order_id; returns silver.

    New are the orders of bronze loads that silver has not taken in yet, with all
    of their stored rows, since ids that differ by blanks share one silver row.
    """
    stored = loads.finished(spark, bronze_path)
    if not stored:
        raise FileNotFoundError(f"no bronze table at {bronze_path}")
    taken = max(loads.finished(spark, f"{silver_path}/_taken"), default=-1)
    if taken < max(stored):
        order = trim_spaces("order_id").alias("trimmed")
        new = loads.read(spark, bronze_path, schemas.RAW_ORDER, since=taken + 1).select(order).distinct()
        bronze = current_bronze(spark, bronze_path).withColumn("trimmed", order).join(new, "trimmed", "left_semi").drop("trimmed")
        keyed, rejects = silver_rows(bronze)
        versioned.append_rows(rejects.withColumn("rejected_at", F.current_timestamp())
                              .withColumn("reject_reason", F.lit("empty order_id")), reject_path)
        loads.upsert(keyed, silver_path, ["order_id"])
        loads.write(spark.range(1), f"{silver_path}/_taken", max(stored))
    return current_silver(spark, silver_path)


def silver_from_raw(raw: DataFrame) -> DataFrame:
    """Silver rows computed straight from raw rows, for read-only analyses.

    Equal to bronze-then-silver into empty tables, except where rows of one raw
    id tie on updated_at: bronze compares their raw texts, this their cleaned values.
    """
    keyed, _ = silver_rows(raw.filter(F.col("order_id").isNotNull()))
    return keyed


# ---------------------------------------------------------------- features

def user_features(silver: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per user of silver (nulls form one row): order count, amount sum and mean."""
    return silver.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.sum("total_amount").alias("lifetime_value"),
        F.avg("total_amount").alias("average_order_value"),
    ).withColumn("features_updated_at", F.lit(as_of).cast("timestamp"))


def generate_user_features(spark: SparkSession, silver_path: str, features_path: str,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """Rebuild the Parquet feature table from the current silver, replacing it whole.

    Each run writes a complete new version, which becomes the table's content;
    users gone from silver are gone from it. Older versions are not deleted.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    if not loads.finished(spark, silver_path):
        raise FileNotFoundError(f"no silver table at {silver_path}")
    return spark.read.parquet(versioned.write_next(user_features(current_silver(spark, silver_path), as_of), features_path))


@dataclass
class LakehousePaths:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/orders"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/orders"

    @property
    def rejects(self) -> str:
        """Raw rows without a key."""
        return f"{self.root}/rejects/orders"

    @property
    def silver_rejects(self) -> str:
        """Cleaned rows whose trimmed key is empty; their columns have other types than raw rows."""
        return f"{self.root}/rejects/silver_orders"

    @property
    def features(self) -> str:
        return f"{self.root}/features/users"


def run_nightly(spark: SparkSession, landing_path: str, paths: LakehousePaths,
                as_of: dt.datetime | None = None, landing_format: str = "parquet") -> DataFrame:
    """Bronze, then silver, then features; a failing step raises and skips the rest."""
    ingest_raw_to_bronze(spark, landing_path, paths.bronze, paths.rejects, landing_format)
    clean_bronze_to_silver(spark, paths.bronze, paths.silver, paths.silver_rejects)
    return generate_user_features(spark, paths.silver, paths.features, as_of)


# ---------------------------------------------------------------- later batches

def upsert_silver_batch(spark: SparkSession, silver_path: str, batch: DataFrame) -> DataFrame:
    """Upsert a cleaned, reduced batch into silver, writing that batch only; returns the result."""
    loads.upsert(batch, silver_path, ["order_id"])
    return current_silver(spark, silver_path)


def merge_status_batch(spark: SparkSession, silver_path: str, batch: DataFrame) -> DataFrame:
    """Matched orders take only status and updated_at from the batch; new orders go in whole.

    Only the matched orders are completed from silver and written.
    """
    matched = current_silver(spark, silver_path).join(batch.select("order_id"), "order_id", "left_semi")
    merged = merge_update_columns(matched, batch, ["order_id"], {"status": "s.status", "updated_at": "s.updated_at"})
    return upsert_silver_batch(spark, silver_path, merged)


# ---------------------------------------------------------------- jobs over a data folder

def bronze_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    """Upsert landed raw orders into bronze on order_id; keyless rows go to the reject table."""
    root = state_dir(spark, "bronze_ingest")
    return ingest_raw_to_bronze(spark, table_path(base, "raw_orders"), f"{root}/bronze",
                                f"{root}/rejects")


def silver_orders_job(spark: SparkSession, base: str) -> DataFrame:
    """Bronze, then cleaned silver upserted on the trimmed order_id."""
    paths = LakehousePaths(state_dir(spark, "silver_orders"))
    ingest_raw_to_bronze(spark, table_path(base, "raw_orders"), paths.bronze, paths.rejects)
    return clean_bronze_to_silver(spark, paths.bronze, paths.silver, paths.silver_rejects)


def user_feature_build_job(spark: SparkSession, base: str) -> DataFrame:
    """Per-user purchase count, lifetime value and mean order value, rebuilt from silver."""
    paths = LakehousePaths(state_dir(spark, "user_feature_build"))
    ingest_raw_to_bronze(spark, table_path(base, "raw_orders"), paths.bronze, paths.rejects)
    clean_bronze_to_silver(spark, paths.bronze, paths.silver, paths.silver_rejects)
    return generate_user_features(spark, paths.silver, paths.features)


def lakehouse_nightly_job(spark: SparkSession, base: str) -> DataFrame:
    """Nightly run: raw orders into bronze, bronze into silver, silver into user features."""
    return run_nightly(spark, table_path(base, "raw_orders"),
                       LakehousePaths(state_dir(spark, "lakehouse_nightly")))


def load_warehouse_staging(spark: SparkSession, silver: DataFrame, table: str, location: str) -> DataFrame:
    """Replace a named warehouse staging table with the given silver rows.

    The rows go to a new load folder below ``location`` and the table name is
    repointed to it, so a second load replaces the content without deleting
    the earlier files.
    """
    folder = f"{location}/load-{uuid.uuid4().hex}"
    silver.write.format("parquet").save(folder)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")
    return spark.table(table)


def warehouse_staging_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Copy silver orders into a named warehouse staging table, replacing it."""
    root = job_dir(spark, "warehouse_staging_load")
    silver = silver_from_raw(load(spark, base, "raw_orders"))
    return load_warehouse_staging(spark, silver, "stg_silver_orders", f"{root}/stg_silver_orders")


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Clean every raw row with a key, then keep the greatest row per trimmed id.
SILVER_ORDERS_SQL = r"""
WITH c AS (
  SELECT trim(order_id, ' ') AS order_id, trim(user_id, ' ') AS user_id,
         CASE WHEN regexp_full_match(total_amount, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(total_amount AS DOUBLE) END AS total_amount,
         status, payment_method, shipping_address,
         make_timestamp(created_at * 1000) AS created_at,
         make_timestamp(updated_at * 1000) AS updated_at,
         source_file, landed_at
  FROM raw_orders WHERE order_id IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
      order_id DESC NULLS LAST, user_id DESC NULLS LAST, total_amount DESC NULLS LAST,
      status DESC NULLS LAST, payment_method DESC NULLS LAST, shipping_address DESC NULLS LAST,
      created_at DESC NULLS LAST, source_file DESC NULLS LAST, landed_at DESC NULLS LAST) AS rn
  FROM c WHERE order_id <> ''
)
SELECT order_id, user_id, total_amount, status, payment_method, shipping_address,
       created_at, updated_at, source_file, landed_at
FROM r WHERE rn = 1
"""

BRONZE_INGEST_SQL = """
SELECT order_id, user_id, total_amount, status, payment_method, shipping_address,
       created_at, updated_at, source_file, landed_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
      order_id DESC NULLS LAST, user_id DESC NULLS LAST, total_amount DESC NULLS LAST,
      status DESC NULLS LAST, payment_method DESC NULLS LAST, shipping_address DESC NULLS LAST,
      created_at DESC NULLS LAST, source_file DESC NULLS LAST, landed_at DESC NULLS LAST) AS rn
  FROM raw_orders WHERE order_id IS NOT NULL
) WHERE rn = 1
"""

USER_FEATURES_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS total_purchases, sum(total_amount) AS lifetime_value,
       avg(total_amount) AS average_order_value
FROM ({SILVER_ORDERS_SQL}) s GROUP BY user_id
"""

