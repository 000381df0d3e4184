"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_SETTING = "spark.cartwheel.state.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "cartwheel", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job assumes.

    Times are interpreted in UTC; adaptive execution re-plans joins and
    coalesces small shuffle partitions at run time. Pass ``master=None`` and
    ``shuffle_partitions=None`` under spark-submit to keep the cluster's values.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir).

    Jobs keep tables, stream checkpoints and lineage cuts below it, so that a
    lost executor never takes state with it.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Use ``fallback`` as the checkpoint folder only when the session names none."""
    sc = spark.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(fallback)


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/cartwheel/{job}/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, name: str) -> str:
    """Where jobs keep the tables that their next run builds on.

    With ``spark.cartwheel.state.dir`` set it is the same folder in every run,
    so upserts, change-log snapshots and result logs carry on; otherwise each run starts
    afresh in a folder of its own.
    """
    root = spark.conf.get(STATE_SETTING, None)
    return f"{root.rstrip('/')}/{name}" if root else job_dir(spark, name)


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application (as --py-files does)."""
    sc = spark.sparkContext
    if getattr(sc, "_cartwheel_shipped", False):
        return
    package = os.path.dirname(os.path.realpath(__file__))
    target = os.path.realpath(tempfile.mkdtemp(prefix="cartwheel-pkg-"))
    archive = shutil.make_archive(os.path.join(target, "cartwheel"), "zip",
                                  root_dir=os.path.dirname(package), base_dir=os.path.basename(package))
    sc.addPyFile(archive)
    sc._cartwheel_shipped = True
