import datetime as dt
import os
from cartwheel.plans import lakehouse
from tests.oracle import assert_same_rows, duck


def test_feature_table_rows_and_single_run_time(spark, sf, odd):
    for base in (sf, odd):
        out = lakehouse.user_feature_build_job(spark, base)
        assert out.select("features_updated_at").distinct().count() == 1
        assert_same_rows(out.drop("features_updated_at").toPandas(), duck(base, lakehouse.USER_FEATURES_SQL))


def test_nightly_rerun_keeps_tables_and_replaces_features(spark, sf, tmp_dir):
    paths = lakehouse.LakehousePaths(f"{tmp_dir}/lake")
    raw = os.path.join(sf, "raw_orders.parquet")
    first = lakehouse.run_nightly(spark, raw, paths, as_of=dt.datetime(2025, 4, 1))
    bronze1 = lakehouse.current_bronze(spark, paths.bronze).checkpoint()
    second = lakehouse.run_nightly(spark, raw, paths, as_of=dt.datetime(2025, 4, 2))
    bronze2 = lakehouse.current_bronze(spark, paths.bronze).checkpoint()
    assert bronze1.exceptAll(bronze2).count() == 0 and bronze2.exceptAll(bronze1).count() == 0
    cols = ["user_id", "total_purchases", "lifetime_value", "average_order_value"]
    assert first.select(*cols).exceptAll(second.select(*cols)).count() == 0
    assert [r[0] for r in second.select("features_updated_at").distinct().collect()] == [dt.datetime(2025, 4, 2)]
    assert spark.read.parquet(lakehouse.versioned.current_version_path(spark, paths.features)).count() == first.count()
