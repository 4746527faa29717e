"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import functools
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def get_session(app: str = "tillcast", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session or build one with the settings the jobs expect.

    Timestamps are handled as UTC wall clocks, so the session zone is pinned to
    UTC.  AQE stays on so shuffle partitions are coalesced and skewed joins split.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


#: Folders made here for local sessions without the setting, by application.
_own_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session without the
    setting gets a fresh folder of its own; a cluster session must name one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or _own_dirs.get(spark.sparkContext.applicationId)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="tillcast-")
        _own_dirs[spark.sparkContext.applicationId] = base
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/tillcast/{purpose}/{uuid.uuid4().hex}"


def stable_location(spark: SparkSession, purpose: str, *parts: str) -> str:
    """A location that is the same for the same purpose and inputs.

    Used where a job must find its own earlier output again: cached results,
    resumable ingestion, stream checkpoints and answered requests.
    """
    digest = hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tillcast/{purpose}/{digest}"


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """A digest of this library's source files.

    Stable locations include it, so results saved by one version of the
    code are never served as results of another.
    """
    root = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha1()
    for base, _, files in sorted(os.walk(root)):
        for f in sorted(files):
            if f.endswith(".py"):
                path = os.path.join(base, f)
                h.update(os.path.relpath(path, root).encode())
                with open(path, "rb") as fh:
                    h.update(fh.read())
    return h.hexdigest()[:12]
