"""Streaming jobs as runnable plans over a folder of captured tables.

The page and traffic tables are read as file streams; sinks and
checkpoints live under the session's work folder.  Running a job again
with the same ``out`` resumes from its checkpoint and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_dir
from quarry.streaming import feeds


def stream_bills(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Bill snapshots read as a stream; each bill appended once."""
    out = out or work_dir(spark, "bill-stream")
    return feeds.stream_bills(spark, base, f"{out}/bills", f"{out}/checkpoint")


def stream_captures(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Browser traffic read as a stream into the capture catalog and parts."""
    out = out or work_dir(spark, "capture-stream")
    return feeds.stream_captures(spark, base, f"{out}/sink", f"{out}/checkpoint")
