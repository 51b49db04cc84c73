"""Session settings and the shared work folder.

Jobs that write intermediate or output tables do so under the folder the
cluster names in ``spark.checkpoint.dir``, which must be on shared storage.
Only a local-mode session without that setting gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state (one entry per event id or rollup key) lives in RocksDB off the
# JVM heap, with changelog checkpoints so each micro-batch uploads only changes.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings every clickflow session wants: adaptive execution re-plans joins
# and shuffle sizes at run time and splits skewed join partitions; checkpoints
# that no DataFrame reads any more are deleted.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **STATE_CONF,
}


def build_session(app_name: str = "clickflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local-mode session without ``spark.checkpoint.dir`` gets a fresh
    temporary folder; any other session without it is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickflow-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared root for one run's tables."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """``path`` for the Hadoop file system that holds it, and that file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same run made."""
    folder, fs = hadoop_path(spark, path)
    fs.delete(folder, True)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder under the shared root for tables that only one run needs; deleted when the run ends."""
    path = work_dir(spark, name)
    try:
        yield path
    finally:
        delete_folder(spark, path)


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Streams started inside copy these settings; the session gets its own back."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def durable_state(spark: SparkSession):
    """Streams started inside keep their state as :data:`STATE_CONF` says, whatever the session's own settings."""
    return _settings(spark, STATE_CONF)


_LOG_WRITER = "spark.sql.streaming.checkpointFileManagerClass"


def light_stream_logs(spark: SparkSession, checkpoint: str):
    """Streams started inside write their logs without starting processes, if ``checkpoint`` is on a local or mounted disk.

    There, Spark's usual way starts several for each log file, which takes about a third of a small micro-batch. Other
    file systems and sessions with a setting of their own keep theirs. The log files are the same either way.
    """
    _, fs = hadoop_path(spark, checkpoint)
    if fs.getScheme() != "file" or spark.conf.get(_LOG_WRITER, None):
        return _settings(spark, {})
    return _settings(spark, {_LOG_WRITER: "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"})
