import datetime as dt
import json
import math

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.streaming import intake
from cartwheel.streaming import web as sw
from cartwheel.streaming.runner import read_sink, run_available

T0 = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)


def messages(spark, values, start=0):
    rows = [(start + i, 0, f"k{i}", v, T0 + dt.timedelta(minutes=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.ORDER_MESSAGE)


def test_stock_deductions_ignore_removals_and_keep_null_products(spark):
    ev = spark.createDataFrame(
        [("e1", "s", "u", "remove_from_cart", "p", "c", 1, "ip", "mobile", T0),
         ("e2", "s", "u", "add_to_cart", None, "c", 2, "ip", "mobile", T0),
         ("e2", "s", "u", "add_to_cart", None, "c", 2, "ip", "mobile", T0),
         ("e3", "s", "u", "ADD_TO_CART", "p", "c", 3, "ip", "mobile", T0)], schemas.WEB_EVENT)
    got = [(r.event_id, r.product_id, r.quantity_deducted) for r in sw.stock_deductions(ev).collect()]
    assert got == [("e2", None, 1)]


def _land(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in order, one write each, like files landing over time."""
    import time
    n = df.count()
    ordered = df.withColumn("__i", F.row_number().over(Window.orderBy("published_at", "msg_offset")))
    size = math.ceil(n / parts)
    for i in range(parts):
        ordered.filter((F.col("__i") > i * size) & (F.col("__i") <= (i + 1) * size)).drop("__i") \
            .coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def _same(a, b):
    ra = sorted(tuple(str(v) for v in r) for r in a.collect())
    rb = sorted(tuple(str(v) for v in r) for r in b.collect())
    assert ra == rb


def test_stream_appends_to_a_named_table_once(spark, tmp_dir):
    from cartwheel.streaming.runner import append_to_table
    ev = spark.createDataFrame(
        [("e1", "s", "u", "view_item", "p", "c", 1, "ip", "mobile", T0),
         ("e1", "s", "u", "view_item", "p", "c", 1, "ip", "mobile", T0),
         ("e2", None, "u", "search", None, None, 2, "ip", "tablet", T0)], schemas.WEB_EVENT)
    ev.write.parquet(f"{tmp_dir}/landing")
    spark.sql("DROP TABLE IF EXISTS staging_session_activity")
    spark.sql(f"CREATE TABLE staging_session_activity (event_id STRING, session_id STRING, device STRING, "
              f"active BOOLEAN) USING parquet LOCATION '{tmp_dir}/table'")
    for _ in range(2):
        stream = spark.readStream.schema(schemas.WEB_EVENT).parquet(f"{tmp_dir}/landing")
        append_to_table(sw.session_activity(stream), "staging_session_activity", f"{tmp_dir}/ck")
    got = sorted((r.event_id, r.session_id, r.device, r.active) for r in spark.table("staging_session_activity").collect())
    assert got == [("e1", "s", "mobile", True), ("e2", None, "tablet", True)]


def _web_rows(n=120, seed=5):
    import random
    rnd = random.Random(seed)
    start = 1736150400000
    rows, arrival = [], start
    for i in range(n):
        arrival += rnd.randint(60_000, 7_200_000)
        late = rnd.random() < 0.1
        t = arrival - (rnd.randint(3_600_000, 2 * 86_400_000) if late else rnd.randint(0, 60_000))
        received = dt.datetime.fromtimestamp(arrival / 1000, dt.timezone.utc)
        rows.append((f"e{i:03d}", f"s{rnd.randint(0, 6)}", "u", "view_item", "p", "c", t, "ip",
                     rnd.choice(["mobile", "desktop"]), received))
    rows.append(rows[7])   # a redelivered event
    return rows


def _land_events(spark, rows, folder, parts):
    import time
    rows = sorted(rows, key=lambda r: r[9])
    size = math.ceil(len(rows) / parts)
    for i in range(parts):
        spark.createDataFrame(rows[i * size:(i + 1) * size], schemas.WEB_EVENT).coalesce(1) \
            .write.mode("append").parquet(folder)
        time.sleep(0.05)


def test_windows_over_several_batches_and_a_restart_equal_the_batch_rule(spark, tmp_dir):
    rows = _web_rows()
    _land_events(spark, rows, f"{tmp_dir}/landing", 5)

    def stream():
        return spark.readStream.schema(schemas.WEB_EVENT).option("maxFilesPerTrigger", "2").parquet(
            f"{tmp_dir}/landing")

    for _ in range(2):   # the second run restarts from the checkpoints
        run_available(sw.device_activity(stream()), f"{tmp_dir}/windows", f"{tmp_dir}/ck_w")
        run_available(sw.session_stats(stream()), f"{tmp_dir}/sessions", f"{tmp_dir}/ck_s")
    static = spark.createDataFrame(rows, schemas.WEB_EVENT)
    newest = max(r[6] for r in rows)
    wm = dt.datetime.fromtimestamp((newest - 3 * 86_400_000) / 1000, dt.timezone.utc).replace(tzinfo=None)
    closed = sw.device_activity(static).filter(F.col("window_end") <= F.lit(wm))
    assert closed.count() > 10
    _same(read_sink(spark, f"{tmp_dir}/windows").select(*closed.columns), closed)
    cols = ["session_id", "device_type", "session_start", "session_end", "event_count"]
    closed_sessions = sw.sessions_batch(static).filter(F.col("closes_at") <= F.lit(wm)).select(*cols)
    assert closed_sessions.count() > 10
    _same(read_sink(spark, f"{tmp_dir}/sessions").select(*cols), closed_sessions)


def _order(order_id, created, amount=10.0, user="u", **more):
    return json.dumps({"order_id": order_id, "user_id": user, "status": "created", "total_amount": amount,
                       "created_at": created, **more})


def test_rows_of_a_large_micro_batch_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(intake, "ROWS_PER_TASK", 100)
    batch = spark.range(1000).selectExpr("id", "timestamp_millis(id) AS at")
    stored = batch.filter("id < 10")
    new = intake.new_rows(batch.unionByName(batch), stored, ["id"], "at")
    sizes = [row["count"] for row in new.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 990 and max(sizes) <= 100
