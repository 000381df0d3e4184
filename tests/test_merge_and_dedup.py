import pytest
from pyspark.sql import functions as F

from cartwheel.operators.dedup import latest_by_key
from cartwheel.plans.lakehouse import clean_orders, silver_rows
from cartwheel.sources import versioned

SCHEMA = "order_id string, status string, updated_at long"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_identical_rows_deduplicate_to_one(spark):
    # two identical rows of one order and one row of another
    df = spark.createDataFrame(
        [("ORD-1", "USR-A", "100.0", 1600000000000, 1600000000000),
         ("ORD-1", "USR-A", "100.0", 1600000000000, 1600000000000),
         ("ORD-2", "USR-B", "250.0", 1600000100000, 1600000100000)],
        "order_id string, user_id string, total_amount string, created_at long, updated_at long")
    out = latest_by_key(df, ["order_id"], ["updated_at"])
    assert sorted(r.order_id for r in out.collect()) == ["ORD-1", "ORD-2"]


def test_padded_ids_collapse_to_the_later_version(spark):
    # made-up order rows for the test: padded ids, a tab, a blank id, an unparseable amount
    raw = spark.createDataFrame(
        [(" ORD-1 ", "u", "10.0", "created", "card", "addr", 1, 100, "f1", None),
         ("ORD-1", "u", "abc", "completed", "card", "addr", 1, 200, "f2", None),
         ("\tORD-2", "v", "5", "created", "card", "addr", 1, 50, "f1", None),
         ("   ", "w", "1", "created", "card", "addr", 1, 50, "f1", None)],
        "order_id string, user_id string, total_amount string, status string, payment_method string, "
        "shipping_address string, created_at long, updated_at long, source_file string, landed_at timestamp")
    keyed, rejects = silver_rows(raw)
    got = {r.order_id: r for r in keyed.collect()}
    assert set(got) == {"ORD-1", "\tORD-2"}
    assert got["ORD-1"].status == "completed" and got["ORD-1"].total_amount is None
    assert rejects.count() == 1


def test_amount_text_parsing(spark):
    # made-up amount texts for the test, most deliberately malformed
    raw = spark.createDataFrame([(t,) for t in ["12.50", "-3", "+4.0", "N/A", "12,50", "", "1.299,00", "7.", None]],
                                "total_amount string")
    for c in ["order_id", "user_id", "status", "payment_method", "shipping_address", "source_file"]:
        raw = raw.withColumn(c, F.lit("x"))
    raw = raw.withColumn("created_at", F.lit(0).cast("long")).withColumn("updated_at", F.lit(0).cast("long")) \
        .withColumn("landed_at", F.lit(None).cast("timestamp"))
    vals = [r.total_amount for r in clean_orders(raw).collect()]
    assert vals == [12.5, -3.0, 4.0, None, None, None, None, None, None]


def test_versions_are_added_never_overwritten(spark, tmp_dir):
    path = f"{tmp_dir}/table"
    assert versioned.read_current(spark, path) is None
    versioned.write_next(spark.createDataFrame([(1,)], "x int"), path)
    versioned.write_next(spark.createDataFrame([(2,)], "x int"), path)
    assert versioned.list_versions(spark, path) == [1, 2]
    assert [r.x for r in versioned.read_current(spark, path).collect()] == [2]
