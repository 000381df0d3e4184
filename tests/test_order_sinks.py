"""One pass over the order topic fills all of its sinks."""

import datetime as dt
import json
import os
import subprocess
import sys

import pytest

import cartwheel

DAY = dt.datetime(2025, 2, 3, 12, tzinfo=dt.timezone.utc)


def message(offset, days, amount):
    """A made-up order message; without an amount it is broken on purpose."""
    order = {"order_id": f"o{offset}", "user_id": "u", "status": "created", "payment_method": "card", "shipping_address": "x",
             "created_at": 1, "updated_at": 2, "total_amount": amount}
    return offset, 0, "k", json.dumps(order) if amount else '{"order_id"', DAY + dt.timedelta(days=days)


def test_console_sink_prints_the_rows(spark, tmp_dir):
    """In a process of its own, since the rows are printed by the JVM."""
    spark.createDataFrame([("shown",)], "word string").write.parquet(f"{tmp_dir}/in")
    script = ("from cartwheel.config import build_session\nfrom cartwheel.streaming.runner import print_available\n"
              f"words = build_session('local[1]').readStream.schema('word string').parquet('{tmp_dir}/in')\n"
              f"print_available(words, '{tmp_dir}/ck')\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(cartwheel.__file__)))
    printed = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, check=True, cwd=root)
    assert "|shown|" in printed.stdout
