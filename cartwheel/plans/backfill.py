"""Replay past nights of the lakehouse in one go, on tables that are kept.

Night by night, each landing day's rows would be upserted into bronze and cleaned
into silver. The replay gives the same tables and the same figures for each night
without running the nights one after another: a stored row holds from its own
night until its key lands again, so the silver row of an order after a night is
the best of those that hold then. All orders and nights are worked out together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.config import state_dir
from cartwheel.functions.columns import trim_spaces
from cartwheel.operators.dedup import latest_by_key
from cartwheel.plans.lakehouse import (SILVER_COLUMNS, LakehousePaths, clean_orders, current_bronze, current_silver,
                                       generate_user_features)
from cartwheel.sources import loads
from cartwheel.sources.tables import load_with_schema, table_path

REPORT = ("night date, landed_rows bigint, rejected_rows bigint, new_orders bigint, changed_orders bigint, total_orders bigint, "
          "total_value double")
# The night of rows that were stored before the replay.
STORED = dt.date(1900, 1, 1)


def landing_night() -> F.Column:
    return F.to_date("landed_at")


def silver_by_night(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Silver row of each order after every night that landed rows of it: the silver columns and night.

    ``rows`` are bronze rows with their ``night``, one per night and raw id;
    ``stored`` are those from before, which hold until replaced.
    """
    trimmed = trim_spaces("order_id")
    nights = rows.filter(trimmed != "").select(trimmed.alias("touched_id"), F.col("night").alias("touched")).distinct()
    held = stored.withColumn("night", F.lit(STORED)).join(
        nights.select("touched_id").distinct(), trimmed == F.col("touched_id"), "left_semi").unionByName(rows)
    held = held.withColumn("until", F.lead("night").over(Window.partitionBy("order_id").orderBy("night")))
    cleaned = clean_orders(held.filter(trimmed != ""), "night", "until")
    holding = nights.join(cleaned, (F.col("touched_id") == F.col("order_id")) & (F.col("night") <= F.col("touched")) & (
        F.col("until").isNull() | (F.col("until") > F.col("touched"))))
    best = latest_by_key(holding.select(*SILVER_COLUMNS, "touched"), ["order_id", "touched"], ["updated_at"])
    return best.withColumnRenamed("touched", "night")


def changes_by_night(silver: DataFrame, stored: DataFrame) -> DataFrame:
    """Per night: new and changed orders, and by how much the value of all orders grew."""
    before = stored.join(silver.select("order_id").distinct(), "order_id", "left_semi").withColumn("night", F.lit(STORED))
    row = F.struct(*SILVER_COLUMNS)
    previous = F.lag(row).over(Window.partitionBy("order_id").orderBy("night"))
    steps = silver.unionByName(before).select("night", row.alias("row"), previous.alias("previous")).filter(F.col("night") != F.lit(STORED))
    grown = F.coalesce("row.total_amount", F.lit(0.0)) - F.coalesce("previous.total_amount", F.lit(0.0))
    return steps.groupBy("night").agg(
        F.count_if(F.col("previous").isNull()).alias("new_orders"),
        F.count_if(F.col("previous").isNotNull() & ~F.col("row").eqNullSafe(F.col("previous"))).alias("changed_orders"),
        F.sum(grown).alias("grown"))


def replay_nights(spark: SparkSession, raw: DataFrame, paths: LakehousePaths, until: dt.date | None = None) -> DataFrame:
    """Replay the nights of ``raw`` that are not replayed yet, up to ``until``; returns the report on all nights.

    Every run stores its tables under one number, the report last. A run that
    broke off left no report, so the next one takes its number and replaces what
    it wrote; until then, no other job may write these tables.
    """
    reports, started = f"{paths.root}/reports/nights", f"{paths.root}/reports/_started"
    done = loads.read(spark, reports, REPORT)
    pending = raw.withColumn("night", landing_night()).join(done.select("night"), "night", "left_anti")
    if until is not None:
        pending = pending.filter(F.col("night") <= F.lit(until))
    if pending.isEmpty():
        return done
    reported, begun = (max(loads.finished(spark, path), default=-1) for path in (reports, started))
    number = begun if begun > reported else 1 + max(
        max(loads.finished(spark, path), default=-1) for path in (reports, paths.bronze, paths.silver))
    loads.write(spark.range(1), started, number)

    old_bronze, old_silver = current_bronze(spark, paths.bronze, number - 1), current_silver(spark, paths.silver, number - 1)
    rows = latest_by_key(pending.filter("order_id is not null"), ["night", "order_id"], ["updated_at"]).checkpoint()
    silver = silver_by_night(rows, old_bronze).checkpoint()
    loads.upsert(latest_by_key(rows, ["order_id"], ["night"]).drop("night"), paths.bronze, ["order_id"], number)
    loads.upsert(latest_by_key(silver, ["order_id"], ["night"]).drop("night"), paths.silver, ["order_id"], number)
    loads.write(spark.range(1), f"{paths.silver}/_taken", number)   # silver is up to date with this bronze load

    keyless = F.coalesce(trim_spaces("order_id") == "", F.lit(True))
    loads.write(pending.filter(keyless), paths.rejects, number)
    generate_user_features(spark, paths.silver, paths.features)

    landed = pending.groupBy("night").agg(F.count(F.lit(1)).alias("landed_rows"), F.count_if(keyless).alias("rejected_rows"))
    nights = landed.join(changes_by_night(silver, old_silver), "night", "left").na.fill(0)
    before = old_silver.agg(F.count(F.lit(1)), F.coalesce(F.sum("total_amount"), F.lit(0.0))).first()
    so_far = Window.orderBy("night")   # one row per night
    report = nights.select(
        "night", "landed_rows", "rejected_rows", "new_orders", "changed_orders",
        (F.sum("new_orders").over(so_far) + before[0]).alias("total_orders"), (F.sum("grown").over(so_far) + before[1]).alias("total_value"))
    loads.write(report, reports, number)
    return loads.read(spark, reports, REPORT)


def lakehouse_backfill_job(spark: SparkSession, base: str) -> DataFrame:
    """Replay every past landing day over bronze and silver, and report what each night changed."""
    raw = load_with_schema(spark, table_path(base, "raw_orders"), schemas.RAW_ORDER)
    return replay_nights(spark, raw, LakehousePaths(state_dir(spark, "lakehouse_backfill")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_ROW = "row(user_id, total_amount, status, payment_method, shipping_address, created_at, updated_at, source_file, landed_at)"

# Works out the whole of silver after every night, then compares each night with the one before.
LAKEHOUSE_BACKFILL_SQL = rf"""
WITH raw AS (SELECT *, CAST(landed_at AS DATE) AS night FROM raw_orders),
nights AS (SELECT night, row_number() OVER (ORDER BY night) AS k, landed_rows, rejected_rows FROM (
  SELECT night, count(*) AS landed_rows, count(*) FILTER (WHERE coalesce(trim(order_id, ' '), '') = '') AS rejected_rows FROM raw GROUP BY 1)),
b AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY night, order_id ORDER BY updated_at DESC NULLS LAST, user_id DESC NULLS LAST,
    total_amount DESC NULLS LAST, status DESC, payment_method DESC, shipping_address DESC, created_at DESC, source_file DESC, landed_at DESC) AS rn
  FROM raw WHERE trim(order_id, ' ') <> '') WHERE rn = 1),
held AS (SELECT n.k, b.* FROM nights n JOIN b ON b.night <= n.night
         QUALIFY row_number() OVER (PARTITION BY n.k, b.order_id ORDER BY b.night DESC) = 1),
c AS (SELECT k, trim(order_id, ' ') AS order_id, trim(user_id, ' ') AS user_id,
             CASE WHEN regexp_full_match(total_amount, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(total_amount AS DOUBLE) END AS total_amount,
             status, payment_method, shipping_address, created_at, updated_at, source_file, landed_at FROM held),
s AS (SELECT k, order_id, total_amount, {_ROW} AS r FROM c
      QUALIFY row_number() OVER (PARTITION BY k, order_id ORDER BY updated_at DESC NULLS LAST, user_id DESC NULLS LAST,
        total_amount DESC NULLS LAST, status DESC, payment_method DESC, shipping_address DESC, created_at DESC, source_file DESC, landed_at DESC) = 1),
d AS (SELECT s.k, count(*) FILTER (WHERE p.order_id IS NULL) AS new_orders,
             count(*) FILTER (WHERE p.order_id IS NOT NULL AND s.r IS DISTINCT FROM p.r) AS changed_orders,
             count(*) AS total_orders, coalesce(sum(s.total_amount), 0.0) AS total_value
      FROM s LEFT JOIN s p ON p.k = s.k - 1 AND p.order_id = s.order_id GROUP BY s.k)
SELECT night, landed_rows, rejected_rows, coalesce(new_orders, 0) AS new_orders, coalesce(changed_orders, 0) AS changed_orders,
       coalesce(total_orders, 0) AS total_orders, coalesce(total_value, 0.0) AS total_value
FROM nights LEFT JOIN d USING (k)
"""
