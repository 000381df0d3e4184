"""Run the order and web event streams day by day, each run going on where the last one stopped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources import loads
from cartwheel.streaming import orders, web
from cartwheel.streaming.intake import taken_in

REPORT = ("run_day date, order_messages bigint, alerts bigint, alert_log bigint, order_dead_letters bigint, web_events bigint, "
          "web_dead_letters bigint, session_rows bigint")
ACTIVITY_TABLE = "daily_session_activity"


def run_day(spark: SparkSession, landed: str, root: str, day: dt.date, since: dt.date | None = None) -> None:
    """Take in what has landed by the end of ``day`` and report on it.

    ``landed`` is the folder of the landed tables, ``root`` where all runs keep
    their positions and sinks. The report counts what arrived on ``day``, or from
    ``since`` on, and the size of the alert log and the staging table afterwards.
    Calling it again for a day, after a stop or not, leaves the same rows.
    """
    orders.take_messages(orders.messages_stream(spark, landed), f"{root}/orders")
    log = orders.keep_alert_log(spark, f"{root}/orders", day)
    web.take_events(web.events_stream(spark, landed), f"{root}/web", ACTIVITY_TABLE)

    def arrived(time: str) -> Column:
        first = dt.datetime.combine(since or day, dt.time(), dt.timezone.utc)
        return (F.col(time) >= F.lit(first)) & (F.col(time) < F.lit(dt.datetime.combine(day + dt.timedelta(1), dt.time(), dt.timezone.utc)))

    routes = "valid", "dead_letters"
    one, dead = F.count(F.lit(1)), F.count("cause")
    counts = [
        taken_in(spark, f"{root}/orders", orders.ROUTED_MESSAGE, *routes).filter(arrived("published_at")).agg(
            one.alias("order_messages"), dead.alias("order_dead_letters")),
        orders.stored_alerts(spark, f"{root}/orders").filter(arrived("published_at")).agg(one.alias("alerts")),
        log.agg(one.alias("alert_log")),
        taken_in(spark, f"{root}/web", web.ROUTED_EVENT, *routes).filter(arrived("received_at")).agg(
            one.alias("web_events"), dead.alias("web_dead_letters")),
        spark.table(ACTIVITY_TABLE).agg(one.alias("session_rows"))]
    rows = counts[0]
    for count in counts[1:]:
        rows = rows.unionByName(count, allowMissingColumns=True)
    names = [field.split()[0] for field in REPORT.split(", ")[1:]]
    report = rows.agg(*[F.sum(name).alias(name) for name in names]).select(F.lit(day).alias("run_day"), *names)
    loads.write(report.coalesce(1), f"{root}/reports", day.toordinal())


def reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per day that was run."""
    return loads.read(spark, f"{root}/reports", REPORT)
