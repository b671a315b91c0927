"""Session settings and the shared work folder.

Jobs that must materialise data (written objects, refreshed tables, stream
checkpoints) put it under a work folder.  On a cluster that folder is the
shared location named by ``spark.checkpoint.dir``; ``quarry.output.dir``
overrides it.  Only a local-mode session without either setting gets a fresh
folder of its own under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "quarry.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "quarry",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    AQE stays on so that shuffle partitions coalesce at small scale and skewed
    join partitions split at large scale; the UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state grows with the feed, so it is kept on disk rather than in the heap.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if master and master.startswith("local"):
        # Plans of the decode jobs carry large expression trees; the default
        # 1g heap of a local driver is too small to optimise several of them.
        conf["spark.driver.memory"] = "6g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    path = tempfile.mkdtemp(prefix="quarry-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run under the shared work root."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        root = os.path.join(checkpoint_dir(spark), "quarry-output")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
