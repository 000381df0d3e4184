"""Tables that grow by loads: broken loads, repeated ones, and the newest row per key."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F
from cartwheel.sources import loads
from cartwheel.streaming.runner import final_watermark

SCHEMA = "id string, value int"


def table(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def contents(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_load_counts_once_it_is_finished(spark, tmp_dir):
    root = f"{tmp_dir}/t"
    assert loads.read(spark, root, SCHEMA).count() == 0
    assert loads.write(table(spark, ("a", 1)), root) == 0
    assert loads.write(table(spark, ("b", 2)), root) == 1
    os.remove(f"{root}/load-000000001-000/_SUCCESS")   # as if the run had died while it committed
    assert contents(loads.read(spark, root, SCHEMA)) == [("a", 1)]
    assert loads.write(table(spark, ("b", 3)), root) == 1
    assert contents(loads.read(spark, root, SCHEMA, number_as="n")) == [("a", 1, 0), ("b", 3, 1)]


def test_a_repeated_load_replaces_its_first_attempt(spark, tmp_dir):
    for value in (1, 2):
        loads.write(table(spark, ("a", value)), f"{tmp_dir}/t", number=5)
    assert contents(loads.read(spark, f"{tmp_dir}/t", SCHEMA)) == [("a", 2)]
    assert loads.read(spark, f"{tmp_dir}/t", SCHEMA, up_to=4).count() == 0


def test_parts_of_loads(spark, tmp_dir):
    loads.write(table(spark, ("a", 1), ("b", 2)), f"{tmp_dir}/t", partition_by=["id"])
    loads.write(table(spark, ("a", 3)), f"{tmp_dir}/t", partition_by=["id"])
    assert contents(loads.read(spark, f"{tmp_dir}/t", "value int", parts=["id=b"])) == [(2,)]
    assert contents(loads.read(spark, f"{tmp_dir}/t", "value int", parts=["id=a"])) == [(1,), (3,)]
    assert contents(loads.read(spark, f"{tmp_dir}/t", "value int", parts=["id=a", "id=b"])) == [(1,), (2,), (3,)]
    assert loads.read(spark, f"{tmp_dir}/t", "value int", parts=["id=c"]).count() == 0


def test_upserts_keep_the_newest_row_and_write_only_their_batch(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(loads, "LOADS_PER_FULL", 3)
    rnd, want, root = random.Random(1), {}, f"{tmp_dir}/t"
    for value in range(8):
        batch = {rnd.choice("abcdefg"): value for _ in range(3)}
        want |= batch
        number = loads.upsert(table(spark, *batch.items()), root, ["id"])
        assert spark.read.parquet(loads.finished(spark, root)[number]).count() == len(batch)
        assert contents(loads.current(spark, root, table(spark).schema, ["id"])) == sorted(want.items())
    assert len(loads.finished(spark, root)) <= 4


def test_watermark_is_the_same_in_any_time_zone(spark, monkeypatch):
    """Around the change of clocks in March."""
    newest = spark.createDataFrame([(1_743_300_000_000,)], "ms long").select(F.timestamp_millis("ms").alias("t")).checkpoint()
    found = set()
    for zone in ("UTC", "Europe/Berlin", "America/New_York"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        found.add(newest.select(F.unix_millis(final_watermark(newest, "t", 86_400))).first()[0])
    monkeypatch.undo()
    time.tzset()
    assert found == {1_743_300_000_000 - 86_400_000}
