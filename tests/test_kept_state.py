"""Jobs that build on what their last run stored."""

import pytest

from cartwheel.config import STATE_SETTING, state_dir
from cartwheel.plans import lakehouse
from cartwheel.sources.incremental import incremental_append

CHANGE = ("order_id string, lsn long, op string, after struct<user_id string, total_amount double, status string, "
          "payment_method string, shipping_address string, created_at long, updated_at long>")


@pytest.fixture
def kept(spark, tmp_dir):
    spark.conf.set(STATE_SETTING, f"{tmp_dir}/state")
    yield
    spark.conf.unset(STATE_SETTING)


def test_second_run_upserts_and_both_reject_tables_can_be_read(spark, odd, kept):
    first = lakehouse.silver_orders_job(spark, odd)
    second = lakehouse.silver_orders_job(spark, odd)
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0
    paths = lakehouse.LakehousePaths(state_dir(spark, "silver_orders"))
    assert list(lakehouse.loads.finished(spark, paths.silver)) == [0, 1]
    for table in (paths.rejects, paths.silver_rejects):
        assert all(r.reject_reason for r in spark.read.parquet(table).collect())


def test_unreadable_target_raises_instead_of_loading_everything_again(spark, tmp_dir):
    rows = spark.createDataFrame([("a", 10)], "id string, created_at long")
    with open(f"{tmp_dir}/broken.parquet", "wb") as file:
        file.write(b"deliberately no table, made up for this test")
    with pytest.raises(Exception):
        incremental_append(spark, rows, f"{tmp_dir}/broken.parquet", "created_at", f"{tmp_dir}/s", "p")
