"""Defaults of the pipeline and helpers for the Spark session it runs in."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# First-run export start (inclusive), UTC.
FIRST_RUN_START = _dt.datetime(2018, 8, 8, 0, 0, 0, tzinfo=_dt.timezone.utc)

# Topic and message key used for published articles.
TOPIC = "news"
MESSAGE_KEY = "raw"

# Records per streaming micro-batch read from the topic.
MAX_RECORDS_PER_TRIGGER = 1000

# Regions whose articles are not analysed (exact, case-sensitive).
EXCLUDED_REGIONS = ("canada",)

# Analysis language chosen from the region; every other region uses DEFAULT_LANGUAGE.
LANGUAGE_BY_REGION = {"brazil": "pt", "united states": "en"}
DEFAULT_LANGUAGE = "es"

# Event-time rules of the window job.
WATERMARK_DELAY = "15 minutes"
WINDOW_DURATION = "30 minutes"
WINDOW_SECONDS = 1800

# The report keeps windows whose start is within this many seconds of the newest start.
RETENTION_SECONDS = 1800

# Refresh period of the rolling report.
REPORT_REFRESH = "300 seconds"

# Word-cloud font sizes.
WEIGHT_MIN = 12.0
WEIGHT_MAX = 24.0

# Upper bound on rows of a language resource that is shipped to every task.
MAX_RESOURCE_ROWS = 200_000


def use_utc(spark: SparkSession) -> None:
    """Run the session in UTC: all times of the pipeline are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for checkpoints, staged streams and sink tables of one run.

    It lives under the shared folder named by ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a folder of its own, which is
    then recorded in the session so later runs share it.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="newsprism-"))
        base = sc.getCheckpointDir()
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def local_session(app_name: str = "newsprism", cores: int = 8,
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the pipeline expects (UTC, AQE on, no UI)."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
