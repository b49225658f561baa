"""Spark session setup and the shared work folder that jobs write into.

Jobs that save tables, write files or keep streaming checkpoints need a folder
that every executor can reach. On a cluster that folder is the one named by
`spark.checkpoint.dir`; the library reads it from the session and never picks a
machine-local folder there. Only when the setting is missing and Spark runs in
local mode (tests, a laptop) does it create a private temporary folder itself.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (frame keys, post ids) lives on disk rather than in heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


_run_folders: set[str] = set()


def build_session(app_name: str = "postlytics", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """All post times are defined in UTC; make the session render them so."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for job output, from `spark.checkpoint.dir`.

    Falls back to the context's checkpoint folder, and in local mode only to a
    new private temporary folder, which then also becomes the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="postlytics-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the shared folder for one run of one job.

    Nothing is created here: Spark's writers, the catalog and the streaming
    checkpoints create what they write into, on whatever file system the
    shared folder lives.
    """
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", name)
    folder = f"{shared_folder(spark)}/postlytics/{safe}-{uuid.uuid4().hex[:12]}"
    _run_folders.add(folder)
    return folder


def is_of_this_run(path: str) -> bool:
    """True for paths below a folder that `run_folder` named in this process."""
    return any(path.startswith(f"{folder}/") and ".." not in path for folder in _run_folders)


def run_database(spark: SparkSession, folder: str, prefix: str = "postlytics") -> str:
    """Create an empty catalog database stored under `folder` and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = f"{folder}/{name}.db".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
