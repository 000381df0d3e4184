"""Streams over one file and over shuffled part files, read one by one, give the same rows."""

import shutil

import pytest
from pyspark.sql import functions as F

from cartwheel.config import STATE_SETTING
from cartwheel.sources import loads
from cartwheel.streaming import web
from tests.oracle import assert_same_rows, duck

CASES = [
    (web.stock_deduction_stream_job, web.STOCK_DEDUCTION_STREAM_SQL),
    (web.session_activity_stream_job, web.SESSION_ACTIVITY_STREAM_SQL),
    (web.web_event_dedup_stream_job, web.WEB_EVENT_DEDUP_STREAM_SQL),
    (web.stock_levels_job, web.STOCK_LEVELS_SQL),
    (web.device_activity_job, web.DEVICE_ACTIVITY_SQL),
    (web.session_stats_job, web.SESSION_STATS_SQL),
    (web.web_event_archive_job, web.WEB_EVENT_ARCHIVE_SQL),
]


@pytest.fixture(scope="module")
def shuffled(spark, data_root, tmp_path_factory):
    """The smallest tables, with the events in six files that each reach over all weeks."""
    folder = str(tmp_path_factory.mktemp("shuffled"))
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/web_events.parquet").repartition(6).write.parquet(f"{folder}/web_events.parquet")
    shutil.copy(f"{source}/products.parquet", folder)
    return folder


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_part_files_give_the_rows_of_one_file(spark, data_root, shuffled, monkeypatch, job, sql):
    monkeypatch.setattr(web, "FILES_PER_BATCH", 1)
    assert_same_rows(job(spark, shuffled).toPandas(), duck(f"{data_root}/sf0.001", sql))


def test_a_later_run_takes_in_only_new_files(spark, data_root, tmp_dir, monkeypatch):
    """Days arrive one after another, some events late, and each run starts anew."""
    events = spark.read.parquet(f"{data_root}/sf0.001/web_events.parquet")
    spark.conf.set(STATE_SETTING, f"{tmp_dir}/state")
    try:
        for low, high in (("2025-01-01", "2025-02-10"), ("2025-02-10", "2025-02-14"), ("2025-02-14", "2025-06-01")):
            arrived = events.filter(F.col("received_at").between(low, high) & (F.col("received_at") < high))
            arrived.write.mode("append").parquet(f"{tmp_dir}/web_events.parquet")
            sessions = web.session_stats_job(spark, tmp_dir)
            activity = web.device_activity_job(spark, tmp_dir)
        root = f"{tmp_dir}/state/session_stats"
        assert len(loads.finished(spark, f"{root}/rows")) == 3
        assert_same_rows(sessions.toPandas(), duck(f"{data_root}/sf0.001", web.SESSION_STATS_SQL))
        assert_same_rows(activity.toPandas(), duck(f"{data_root}/sf0.001", web.DEVICE_ACTIVITY_SQL))
    finally:
        spark.conf.unset(STATE_SETTING)
