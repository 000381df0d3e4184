"""Results that once went missing: tables stored as folders, and rows without amounts, deductions or sessions."""

from pyspark.sql import functions as F

from cartwheel.plans.commerce import payment_reconciliation
from cartwheel.plans.recommend import latest_session_scores
from cartwheel.sources.tables import load, stream_table
from cartwheel.streaming.web import stock_outs


def streamed(spark, base, name, schema, out):
    query = (stream_table(spark, base, name, schema).writeStream.format("parquet").option("path", f"{out}/rows")
             .option("checkpointLocation", f"{out}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(schema).parquet(f"{out}/rows").count()


def test_streams_read_files_and_folders_alike(spark, sf, tmp_dir):
    table = load(spark, sf, "order_messages")
    table.repartition(3).write.parquet(f"{tmp_dir}/folder/order_messages.parquet")
    rows = table.count()
    assert streamed(spark, sf, "order_messages", table.schema, f"{tmp_dir}/a") == rows
    assert streamed(spark, f"{tmp_dir}/folder", "order_messages", table.schema, f"{tmp_dir}/b") == rows


def test_an_unknown_order_without_amounts_is_reported(spark):
    silver = spark.createDataFrame([], "order_id string, status string, total_amount double")
    charges = spark.createDataFrame([("ch_1", "ord_1", None, "eur", "succeeded", 1)],
                                    "payment_id string, order_id string, amount double, currency string, status string, created_at long")
    refunds = spark.createDataFrame([], "refund_id string, payment_id string, amount double, currency string, reason string, status string, created_at long")
    row, = payment_reconciliation(silver, charges, refunds).collect()
    assert (row.order_id, row.paid, row.outcome) == ("ord_1", 0.0, "unknown_order")


def test_a_product_without_stock_is_out_before_any_deduction(spark):
    catalog = spark.createDataFrame([("SKU-1", 0), ("SKU-2", 3)], "product_id string, opening_stock int")
    deductions = spark.createDataFrame([], "event_id string, product_id string, timestamp long")
    row, = stock_outs(catalog, deductions).collect()
    assert (row.product_id, row.units_deducted, row.stock_level, row.stockout_at) == ("SKU-1", 0, 0, None)


def test_an_event_without_session_does_not_hide_the_latest_session(spark):
    events = spark.createDataFrame([("e1", "u", "s1", 1, "view_item", "SKU-1"), ("e2", "u", None, 2, "view_item", "SKU-2")],
                                   "event_id string, user_id string, session_id string, timestamp long, event_type string, product_id string")
    assert [r.product_id for r in latest_session_scores(events).select(F.col("product_id")).collect()] == ["SKU-1"]
