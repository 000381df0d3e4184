"""Streams that run day by day: a run that stops half-way and is started again leaves no trace."""

import datetime as dt

import pytest

from cartwheel.streaming import daily, web


def test_a_stopped_day_is_finished_by_the_next_start(spark, data_root, tmp_dir, monkeypatch):
    source, last = f"{data_root}/sf0.001", dt.date(2025, 6, 1)

    def land(root, table, time, low, high):
        rows = spark.read.parquet(f"{source}/{table}.parquet").filter(f"{time} >= '{low}' and {time} < '{high}'")
        rows.write.mode("append").parquet(f"{root}/landed/{table}.parquet")

    def stop(*_):
        raise InterruptedError

    reports = []
    for root, stops in ((f"{tmp_dir}/smooth", False), (f"{tmp_dir}/stopped", True)):
        for low, day in (("2025-01-01", dt.date(2025, 2, 10)), ("2025-02-11", last)):
            for table, time in (("order_messages", "published_at"), ("web_events", "received_at")):
                land(root, table, time, low, day + dt.timedelta(1))
            run = spark, f"{root}/landed", root, day, dt.date.fromisoformat(low)
            if stops:
                with monkeypatch.context() as patch, pytest.raises(Exception, match="InterruptedError"):
                    patch.setattr(web, "activity_rows", stop)   # the events are stored by then, their activity is not
                    daily.run_day(*run)
            daily.run_day(*run)
        reports.append(sorted(map(tuple, daily.reports(spark, root).collect())))
    assert reports[0] == reports[1] and len(reports[0]) == 2
    assert reports[0][1][-1] == spark.read.parquet(f"{source}/web_events.parquet").select("event_id").distinct().count()
