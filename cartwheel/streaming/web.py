"""Click-stream streams: stock deductions and levels, session activity, dedup, archive, windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.config import state_dir
from cartwheel.operators.sequence import BUCKET, SEQ, hour_bucket, neighbour_values, with_sequence
from cartwheel.operators.sizing import broadcast_if_small
from cartwheel.plans.web import web_event_check_cause
from cartwheel.sources import loads
from cartwheel.sources.tables import load, stream_table
from cartwheel.streaming.intake import as_table, take_in, taken_in
from cartwheel.streaming.runner import dedupe, read_sink, run_available

def stock_deductions(events: DataFrame) -> DataFrame:
    """One unit per distinct add_to_cart event; other types deduct nothing."""
    ev = events.filter(F.col("event_type") == "add_to_cart").dropDuplicates(["event_id"])
    return ev.select("event_id", "product_id", F.lit(1).cast("int").alias("quantity_deducted"), "timestamp")


def session_activity(events: DataFrame) -> DataFrame:
    """Per distinct event: its session, device and an always-true active flag."""
    ev = events.dropDuplicates(["event_id"])
    return ev.select("event_id", "session_id", F.col("device_type").alias("device"), F.lit(True).alias("active"))


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date(F.timestamp_millis("timestamp")))


def stock_levels(catalog: DataFrame, deduction_counts: DataFrame) -> DataFrame:
    """Opening stock minus deductions per catalog product, plus deducted unknown products."""
    cat = catalog.select("product_id", "opening_stock", F.lit(True).alias("__cat"))
    j = cat.join(deduction_counts, "product_id", "full_outer")
    units = F.coalesce("units_deducted", F.lit(0)).cast("bigint")
    return j.select("product_id", "opening_stock", units.alias("units_deducted"),
                    (F.col("opening_stock").cast("bigint") - units).alias("stock_level"))


def deduction_counts(deductions: DataFrame) -> DataFrame:
    return (deductions.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("units_deducted")))


def stock_outs(catalog: DataFrame, deductions: DataFrame) -> DataFrame:
    """Catalog products whose deductions reached opening stock, with the event time it happened.

    The stock-out is the deduction whose position in the product's
    (timestamp, event_id) order equals the opening stock. Positions come from
    per-hour numbering plus per-hour offsets, so a product carted by a crawler
    millions of times is still spread over many tasks.
    """
    cat = broadcast_if_small(catalog.select("product_id", "opening_stock"))
    d = deductions.filter(F.col("product_id").isNotNull()).join(cat, "product_id")
    counts = deduction_counts(d)
    totals = catalog.select("product_id", "opening_stock").join(counts, "product_id", "left").withColumn(
        "units_deducted", F.coalesce("units_deducted", F.lit(0)))
    timed = d.filter(F.col("timestamp").isNotNull())
    seq = with_sequence(timed, ["product_id"], ["timestamp", "event_id"], hour_bucket(F.timestamp_millis("timestamp")))
    reach = (seq.filter((F.col("opening_stock") > 0) & (F.col(SEQ) == F.col("opening_stock")))
             .select("product_id", F.timestamp_millis("timestamp").alias("stockout_at")))
    out = totals.filter(F.col("units_deducted") >= F.col("opening_stock")).join(reach, "product_id", "left")
    return out.select("product_id", "opening_stock", F.col("units_deducted").cast("bigint"),
                      (F.col("opening_stock") - F.col("units_deducted")).cast("bigint").alias("stock_level"),
                      "stockout_at")


def device_activity(events: DataFrame, size: str = "1 hour", lateness: str = "3 days") -> DataFrame:
    """Per (hourly window of event time, device): events and distinct active sessions."""
    ev = events.filter(F.col("timestamp").isNotNull()).withColumn("event_time", F.timestamp_millis("timestamp"))
    return window_activity(dedupe(ev, ["event_id"], "event_time", lateness), size)


def window_activity(events: DataFrame, size: str = "1 hour") -> DataFrame:
    """The same for events that are there once each, with their ``event_time``.

    Two chained aggregations, (window, device, session) then (window, device),
    stand in for a distinct count, which streams do not support.
    """
    per_session = events.groupBy(F.window("event_time", size).alias("window"), "device_type", "session_id").agg(
        F.count(F.lit(1)).alias("n"))
    agg = per_session.groupBy("window", "device_type").agg(
        F.sum("n").cast("bigint").alias("events"), F.count("session_id").alias("active_sessions"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "device_type", "events", "active_sessions")


def session_stats(events: DataFrame, gap: str = "30 minutes", lateness: str = "3 days") -> DataFrame:
    """Start, end and event count of each session window per (session_id, device)."""
    ev = events.filter(F.col("session_id").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
        "event_time", F.timestamp_millis("timestamp"))
    ev = dedupe(ev, ["event_id"], "event_time", lateness)
    agg = ev.groupBy("session_id", "device_type", F.session_window("event_time", gap).alias("sw")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"))
    return agg.select("session_id", "device_type", "session_start", "session_end", "event_count",
                      F.col("sw.end").alias("closes_at"))


def sessions_batch(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Session windows in batch: a new session starts when the gap to the previous event exceeds ``gap``.

    The previous event and the running session number are computed per
    (session, device, hour) with one copied row and per-hour offsets, so a
    crawler's session of millions of events is not a single task.
    """
    return distinct_sessions(events.dropDuplicates(["event_id"]), gap_seconds)


def distinct_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The same for events that are there once each."""
    keys = ["session_id", "device_type"]
    ev = events.filter(F.col("session_id").isNotNull() & F.col("timestamp").isNotNull())
    bucket = hour_bucket(F.timestamp_millis("timestamp"))
    ev = neighbour_values(ev, keys, ["timestamp", "event_id"], bucket, ["timestamp"], -1)
    ev = ev.withColumn("__new", F.coalesce(F.col("timestamp") - F.col("prev_timestamp") > gap_seconds * 1000,
                                           F.lit(True)).cast("long"))
    local = F.sum("__new").over(Window.partitionBy(*keys, BUCKET).orderBy(SEQ)
                                .rowsBetween(Window.unboundedPreceding, 0))
    per_bucket = ev.groupBy(*keys, BUCKET).agg(F.sum("__new").alias("__f"))
    offsets = per_bucket.withColumn("__off", F.coalesce(F.sum("__f").over(
        Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ev = ev.withColumn("__local", local).join(offsets.select(*keys, BUCKET, "__off"), keys + [BUCKET])
    ev = ev.withColumn("__sid", F.col("__off") + F.col("__local"))
    agg = ev.groupBy(*keys, "__sid").agg(
        F.timestamp_millis(F.min("timestamp")).alias("session_start"),
        F.timestamp_millis(F.max("timestamp")).alias("session_end"), F.count(F.lit(1)).alias("event_count"))
    return agg.select("session_id", "device_type", "session_start", "session_end", "event_count",
                      (F.col("session_end") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("closes_at"))


# ---------------------------------------------------------------- windows that close

CLOSING = "event_id string, session_id string, device_type string, timestamp bigint, received_at timestamp"
WINDOWS = "window_start timestamp, window_end timestamp, device_type string, events bigint, active_sessions bigint"
SESSIONS = ("session_id string, device_type string, session_start timestamp, session_end timestamp, event_count bigint, "
            "closes_at timestamp")
LATENESS_MS, HOUR_MS, GAP_MS = 3 * 86_400_000, 3_600_000, 1_800_000
BEFORE_ALL = -2**60   # a time before all events


def closed_up_to(events: DataFrame, number: int | None = None) -> tuple[int, int]:
    """Epoch ms up to which windows were closed before load ``number`` of ``events``, and are closed by all of them."""
    before = F.max(F.when(F.col("load") < F.lit(number), F.col("timestamp")))
    return tuple(BEFORE_ALL if newest is None else newest - LATENESS_MS for newest in events.agg(before, F.max("timestamp")).first())


def activity_to_emit(events: DataFrame, number: int) -> DataFrame:
    """The hours to emit after load ``number``: those that closed by it, and closed ones that it added to."""
    earlier, closed = (time // HOUR_MS * HOUR_MS for time in closed_up_to(events, number))   # starts of the first open hour
    time = F.col("timestamp")
    old = events.filter(time < earlier).withColumn("hour", F.floor(time / HOUR_MS))
    again = old.join(old.filter(F.col("load") == number).select("hour").distinct(), "hour", "left_semi").drop("hour")
    due = events.filter((time >= earlier) & (time < closed)).unionByName(again)
    return window_activity(due.withColumn("event_time", F.timestamp_millis("timestamp")))


def sessions_to_emit(events: DataFrame, number: int) -> DataFrame:
    """Closed sessions of every session id of which one closed by load ``number`` or was added to by it.

    An id without closed sessions has a row without times, which takes back what was emitted of it.
    """
    before, now = closed_up_to(events, number)
    keys, time = ["session_id", "device_type"], F.col("timestamp")
    closing = (time > before - GAP_MS) & (time <= now - GAP_MS)
    due = events.filter(closing | ((F.col("load") == number) & (time <= before))).select(*keys).distinct()
    ends = F.unix_millis("closes_at")
    return due.join(distinct_sessions(events.join(due, keys, "left_semi")).filter(ends <= now), keys, "left")


def newest_emitted(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each key's newest load, which replace what earlier loads emitted of it."""
    newest = rows.groupBy(*keys).agg(F.max("load").alias("load"))
    return rows.join(newest, [*keys, "load"]).select([column for column in rows.columns if column != "load"])


def run_windows(spark: SparkSession, events: DataFrame, root: str, emit: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Store the events of a stream and, load by load, the windows that ``emit`` finds due; returns the stored events.

    A window is emitted once events may no longer arrive for it. When files are
    read out of order, windows that a load adds to are worked out again, and no
    others.
    """
    def stored(number: int | None = None) -> DataFrame:
        return loads.read(spark, f"{root}/rows", CLOSING, up_to=number, number_as="load")

    take_in(events.filter(F.col("timestamp").isNotNull()), root, ["event_id"], "received_at",
            lambda rows: rows.select("event_id", "session_id", "device_type", "timestamp", "received_at"),
            then=lambda number: loads.write(emit(stored(number), number), f"{root}/windows", number))
    return stored()


# ---------------------------------------------------------------- jobs over a data folder

# Files that one micro-batch takes at most.
FILES_PER_BATCH = 1024


def events_stream(spark: SparkSession, base: str) -> DataFrame:
    return stream_table(spark, base, "web_events", schemas.WEB_EVENT, max_files_per_trigger=FILES_PER_BATCH)


def stock_deduction_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Stream a one-unit stock deduction for every distinct add-to-cart event."""
    root = state_dir(spark, "stock_deduction_stream")
    take_deductions(events_stream(spark, base), root)
    return taken_in(spark, root, DEDUCTION).drop("received_at")


DEDUCTION = "event_id string, product_id string, quantity_deducted int, timestamp bigint, received_at timestamp"


def take_deductions(events: DataFrame, root: str, then: Callable[[int], None] | None = None) -> None:
    take_in(events.filter(F.col("event_type") == "add_to_cart"), root, ["event_id"], "received_at",
            lambda rows: rows.select("event_id", "product_id", F.lit(1).alias("quantity_deducted"), "timestamp", "received_at"), then=then)


ACTIVITY = "event_id string, session_id string, device string, active boolean, received_at timestamp"


def activity_rows(events: DataFrame) -> DataFrame:
    return events.select("event_id", "session_id", F.col("device_type").alias("device"), F.lit(True).alias("active"), "received_at")


def session_activity_stream_job(spark, base):
    """Stream each distinct event's session, device and active flag to a staging table."""
    root = state_dir(spark, "session_activity_stream")
    take_in(events_stream(spark, base), root, ["event_id"], "received_at", activity_rows)
    return as_table(spark, "staging_session_activity", root, ACTIVITY).select("event_id", "session_id", "device", "active")


def web_event_dedup_stream_job(spark, base):
    """Stream each web event once, however often it was redelivered."""
    root = state_dir(spark, "web_event_dedup_stream")
    take_in(events_stream(spark, base), root, ["event_id"], "received_at")
    return taken_in(spark, root, schemas.WEB_EVENT)


ROUTED_EVENT = T.StructType([*schemas.WEB_EVENT.fields, T.StructField("cause", T.StringType()), T.StructField("routed_at", T.TimestampType())])


def route_events(events: DataFrame) -> DataFrame:
    """Adds the first failing schema check, the routing time, and the sink: valid or dead_letters."""
    cause = web_event_check_cause()
    return events.select("*", cause.alias("cause"), F.current_timestamp().alias("routed_at"),
                         F.when(cause.isNull(), "valid").otherwise("dead_letters").alias("route"))


def take_events(events: DataFrame, root: str, table: str) -> None:
    """Store each event once, valid ones apart from dead letters, and append its activity to the named staging table."""
    spark = events.sparkSession

    def append_activity(number: int) -> None:
        new = loads.read(spark, f"{root}/rows", ROUTED_EVENT, ["route=valid", "route=dead_letters"], up_to=number, since=number)
        loads.write(activity_rows(new), f"{root}/activity/rows", number)
        as_table(spark, table, f"{root}/activity", ACTIVITY)

    take_in(events, root, ["event_id"], "received_at", route_events, ["valid", "dead_letters"], append_activity)


def web_event_dead_letters_job(spark, base):
    """Stream web events on to the valid ones or, with the first failing check, to the dead letters."""
    root = state_dir(spark, "web_event_dead_letters")
    take_in(events_stream(spark, base), root, ["event_id"], "received_at", route_events, ["valid", "dead_letters"])
    dead = taken_in(spark, root, ROUTED_EVENT, "dead_letters")
    return dead.select("event_id", "session_id", "event_type", "timestamp", "device_type", "cause")


def web_event_archive_job(spark, base):
    """Stream web events into Parquet folders partitioned by event date."""
    root = state_dir(spark, "web_event_archive")
    run_available(with_event_date(events_stream(spark, base)), f"{root}/archive", f"{root}/_checkpoints/a",
                  partition_by=["event_date"])
    schema = T.StructType(schemas.WEB_EVENT.fields + [T.StructField("event_date", T.DateType())])
    return read_sink(spark, f"{root}/archive", schema)


LEVEL = "product_id string, opening_stock int, units_deducted bigint, stock_level bigint"


def stock_levels_job(spark, base):
    """Stream deductions; each micro-batch stores the new levels of the products it changed, joined to the static catalog."""
    root = state_dir(spark, "stock_levels")
    catalog = load(spark, base, "products").select("product_id", "opening_stock")
    levels = spark.createDataFrame([], LEVEL).schema

    def publish(number: int) -> None:
        counts = deduction_counts(loads.read(spark, f"{root}/rows", DEDUCTION, up_to=number, since=number))
        before = loads.current(spark, f"{root}/levels", levels, ["product_id"], up_to=number - 1).select(
            "product_id", F.col("units_deducted").alias("before"))
        units = F.col("units_deducted") + F.coalesce("before", F.lit(0))
        changed = counts.join(before, "product_id", "left").select("product_id", units.alias("units_deducted")).join(catalog, "product_id", "left")
        loads.write(changed.select("product_id", "opening_stock", "units_deducted", (F.col("opening_stock") - F.col("units_deducted")).alias("stock_level")),
                    f"{root}/levels", number)

    take_deductions(events_stream(spark, base), root, publish)
    return stock_levels(catalog, loads.current(spark, f"{root}/levels", levels, ["product_id"]).select("product_id", "units_deducted"))


def stock_out_alerts_job(spark, base):
    """Catalog products whose deductions reached opening stock, and when."""
    return stock_outs(load(spark, base, "products"), stock_deductions(load(spark, base, "web_events")))


def device_activity_job(spark, base):
    """Closed hours come from the stream; hours still open at the end of the input are added from the stored events."""
    root = state_dir(spark, "device_activity")
    events = run_windows(spark, events_stream(spark, base), root, activity_to_emit)
    emitted = newest_emitted(loads.read(spark, f"{root}/windows", WINDOWS, number_as="load"), ["window_start", "device_type"])
    _, now = closed_up_to(events)
    still_open = events.filter(F.col("timestamp") >= now // HOUR_MS * HOUR_MS).withColumn("event_time", F.timestamp_millis("timestamp"))
    return emitted.unionByName(window_activity(still_open))


def session_stats_job(spark, base):
    """Closed sessions come from the stream; sessions still open at the end of the input are added from the stored events."""
    root = state_dir(spark, "session_stats")
    events = run_windows(spark, events_stream(spark, base).filter(F.col("session_id").isNotNull()), root, sessions_to_emit)
    keys = ["session_id", "device_type"]
    emitted = newest_emitted(loads.read(spark, f"{root}/windows", SESSIONS, number_as="load"), keys).filter("session_start is not null")
    _, now = closed_up_to(events)
    open_keys = events.filter(F.col("timestamp") > now - GAP_MS).select(*keys).distinct()
    still_open = distinct_sessions(events.join(open_keys, keys, "left_semi")).filter(F.unix_millis("closes_at") > now)
    return emitted.unionByName(still_open).drop("closes_at")


# ---------------------------------------------------------------- reference SQL (DuckDB)

DISTINCT_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM web_events) WHERE rn = 1
"""

STOCK_DEDUCTION_STREAM_SQL = f"""
SELECT event_id, product_id, CAST(1 AS INTEGER) AS quantity_deducted, "timestamp"
FROM ({DISTINCT_EVENTS_SQL}) e WHERE event_type = 'add_to_cart'
"""

SESSION_ACTIVITY_STREAM_SQL = f"""
SELECT event_id, session_id, device_type AS device, true AS active FROM ({DISTINCT_EVENTS_SQL}) e
"""

WEB_EVENT_DEDUP_STREAM_SQL = DISTINCT_EVENTS_SQL

WEB_EVENT_ARCHIVE_SQL = """
SELECT *, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS event_date FROM web_events
"""

STOCK_LEVELS_SQL = f"""
WITH d AS (SELECT product_id, count(*) AS n FROM ({DISTINCT_EVENTS_SQL}) e
           WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL GROUP BY 1)
SELECT coalesce(p.product_id, d.product_id) AS product_id, p.opening_stock,
       CAST(coalesce(d.n, 0) AS BIGINT) AS units_deducted,
       CAST(p.opening_stock - coalesce(d.n, 0) AS BIGINT) AS stock_level
FROM products p FULL JOIN d ON p.product_id = d.product_id
"""

STOCK_OUT_ALERTS_SQL = f"""
WITH d AS (SELECT e.event_id, e.product_id, e."timestamp", p.opening_stock
           FROM ({DISTINCT_EVENTS_SQL}) e JOIN products p ON e.product_id = p.product_id
           WHERE e.event_type = 'add_to_cart'),
t AS (SELECT p.product_id, p.opening_stock, count(d.product_id) AS n
      FROM products p LEFT JOIN d ON p.product_id = d.product_id GROUP BY 1, 2),
r AS (SELECT product_id, "timestamp",
             row_number() OVER (PARTITION BY product_id ORDER BY "timestamp", event_id) AS rn
      FROM d WHERE "timestamp" IS NOT NULL)
SELECT t.product_id, t.opening_stock, CAST(t.n AS BIGINT) AS units_deducted,
       CAST(t.opening_stock - t.n AS BIGINT) AS stock_level, make_timestamp(r."timestamp" * 1000) AS stockout_at
FROM t LEFT JOIN r ON t.product_id = r.product_id AND r.rn = t.opening_stock AND t.opening_stock > 0
WHERE t.n >= t.opening_stock
"""

DEVICE_ACTIVITY_SQL = f"""
SELECT make_timestamp(("timestamp" // 3600000) * 3600000 * 1000) AS window_start,
       make_timestamp((("timestamp" // 3600000) + 1) * 3600000 * 1000) AS window_end,
       device_type, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT session_id) AS BIGINT) AS active_sessions
FROM ({DISTINCT_EVENTS_SQL}) e WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""

SESSION_STATS_SQL = f"""
WITH e AS (SELECT * FROM ({DISTINCT_EVENTS_SQL}) x WHERE session_id IS NOT NULL AND "timestamp" IS NOT NULL),
g AS (SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w > 1800000
                     THEN 1 ELSE 0 END AS new_session
      FROM e WINDOW w AS (PARTITION BY session_id, device_type ORDER BY "timestamp", event_id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY session_id, device_type ORDER BY "timestamp", event_id
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT session_id, device_type, make_timestamp(min("timestamp") * 1000) AS session_start,
       make_timestamp(max("timestamp") * 1000) AS session_end, CAST(count(*) AS BIGINT) AS event_count
FROM s GROUP BY session_id, device_type, sid
"""
