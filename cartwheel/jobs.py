"""Command-line runner for the jobs over a folder of landed tables.

    python -m cartwheel list
    python -m cartwheel run mart_revenue --data /lake/landed --out /lake/marts/revenue
    spark-submit --master yarn -m cartwheel run session_stats --data s3://bucket/landed --show 20

Jobs that keep state (tables, stream checkpoints, models) write below the
session's ``spark.checkpoint.dir``; ``--checkpoint-dir`` names one when the
cluster configuration does not.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwheel.config import STATE_SETTING, build_session, ensure_checkpoint_dir
from cartwheel.plans import backfill, commerce, lakehouse, landing, order_log, quality, recommend, shopping, warehouse, web
from cartwheel.sources import avro
from cartwheel.streaming import orders as order_streams
from cartwheel.streaming import web as web_streams

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Every job that reads a folder of landed tables, by name."""
    modules = [warehouse, lakehouse, backfill, landing, commerce, shopping, web, order_log, quality, recommend, avro, order_streams, web_streams]
    jobs: dict[str, Job] = {}
    for module in modules:
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                jobs[name[: -len("_job")]] = getattr(module, name)
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result to this new folder (it must not exist)")
    run.add_argument("--format", default="parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None)
    run.add_argument("--state-dir", default=None, help="keep the job's tables here, so that its next run builds on them")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(master=args.master, shuffle_partitions=None)
    if args.checkpoint_dir:
        ensure_checkpoint_dir(spark, args.checkpoint_dir)
    if args.state_dir:
        spark.conf.set(STATE_SETTING, args.state_dir)
    result = jobs[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
