"""Session helpers: recommended settings, shared output folders and job clocks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RUN_DATE_KEY = "spark.shelfrank.runDate"
NOW_KEY = "spark.shelfrank.now"
WORK_DIR_KEY = "spark.shelfrank.workDir"


def build_session(master: str | None = None, app_name: str = "shelfrank",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs are written for: AQE (partition
    coalescing, skew-join splitting, runtime broadcast choice), UTC session
    time and no web UI."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
          .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
          .config("spark.sql.adaptive.skewJoin.enabled", "true")
          .config("spark.sql.session.timeZone", "UTC")
          .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        b = b.config("spark.driver.memory", driver_memory)
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path; other paths are returned unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Only a local-mode session without one gets a fresh temporary
    folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return local_path(current)
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="shelfrank-")
    sc.setCheckpointDir(configured)
    return local_path(sc.getCheckpointDir() or configured)


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for stored job outputs (snapshots, indexes, stores).

    ``spark.shelfrank.workDir`` wins; otherwise a ``shelfrank`` folder inside
    the shared checkpoint folder.
    """
    root = spark.conf.get(WORK_DIR_KEY, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "shelfrank")
    return os.path.join(root, *parts) if parts else root


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under :func:`work_dir` for one run of a job."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where a job keeps what it stores from day to day: ``out_dir``, else the
    job's folder under ``spark.shelfrank.workDir``. Without either there is no
    lasting place, and each run gets a folder of its own."""
    if out_dir:
        return out_dir
    return work_dir(spark, job) if spark.conf.get(WORK_DIR_KEY, None) else fresh_dir(spark, job)


def run_date(spark: SparkSession, value: str | dt.date | None = None) -> dt.date:
    """The run date of a daily job: the argument, else the session setting
    ``spark.shelfrank.runDate``, else today in UTC."""
    if isinstance(value, dt.date):
        return value
    text = value or spark.conf.get(RUN_DATE_KEY, None)
    return dt.date.fromisoformat(text) if text else dt.datetime.now(dt.timezone.utc).date()


def job_now(spark: SparkSession, value: str | dt.datetime | None = None) -> dt.datetime:
    """The UTC clock of a feed job: the argument, else ``spark.shelfrank.now``,
    else the current time."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    text = value or spark.conf.get(NOW_KEY, None)
    if not text:
        return dt.datetime.now(dt.timezone.utc)
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
