"""Session settings and storage locations shared by all jobs."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

#: Settings every job relies on. Timestamps are UTC instants and all calendar logic (dates, hours, months)
#: is defined in UTC, so the session time zone must be UTC.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streamed sessions are merged in each task first, so that a busy key sends sessions, not events.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tidewater", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the pipelines expect; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings a job depends on (UTC calendar, adaptive execution)."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Change a session setting for the jobs started inside the ``with`` block only."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, stream checkpoints and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir``. Only a local-mode session without one gets a fresh
    temporary folder of its own, so that tests and single-machine runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        root = tempfile.mkdtemp(prefix="tidewater-")
        log.warning("spark.checkpoint.dir is unset; using %s for this local session", root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the shared work root; never reused."""
    return f"{work_root(spark)}/tidewater/{name}/{uuid.uuid4().hex}"
