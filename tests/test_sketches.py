import math
import os

from pyspark.sql import functions as F
from cartwheel.plans import commerce
from cartwheel.plans.lakehouse import silver_from_raw
from cartwheel.sources.tables import load


def test_daily_quantiles_are_data_values_within_the_rank_bound(spark, sf):
    silver = silver_from_raw(load(spark, sf, "raw_orders"))
    got = {r.day: r for r in commerce.order_amount_quantiles(silver).collect()}
    amounts = {}
    for r in silver.filter("total_amount IS NOT NULL AND NOT isnan(total_amount)").select(
            F.to_date("created_at").alias("day"), "total_amount").collect():
        amounts.setdefault(r.day, []).append(r.total_amount)
    assert got.keys() == amounts.keys()
    for day, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row.order_count == n and row.min_amount == values[0] and row.max_amount == values[-1]
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and any(abs(rk - target) <= slack for rk in ranks), (day, q, est)


def test_data_dir_is_configured():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
