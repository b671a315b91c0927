"""Incremental jobs: bill page snapshots and browser traffic as streams.

Neither feed has an event time, so there are no watermarks or windows.
Progress lives in the checkpoint folder, so a restarted query resumes where it
stopped. A batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bills as B
from quarry.operators import captures as C
from quarry.operators import parts as P
from quarry.sources.keyed import merge_keyed, read_keyed
from quarry.sources.tables import SCHEMAS, read_table


def _table_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table ``name`` of ``base`` as a stream, stored as one file or as a
    folder of files, with at most ``files_per_batch`` of them at a time."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream takes a single file only through a pattern; this one matches just the table.
    return reader.parquet(f"{base.rstrip('/')}/{{{name}.parquet}}")


def stream_bills(
    spark: SparkSession, base: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parse bill page snapshots as they arrive into a table with one row per bill.

    ``table`` keeps, per (type, bill_id), the sighting of the smallest round,
    then block, whatever the order of arrival. Each batch rewrites only the
    parts of the table in which a bill is new or seen earlier than before.
    Returns the bills after all waiting input.
    """

    def merge(batch: DataFrame, _: int) -> None:
        merge_keyed(B.extract_bills(batch), table, ["type", "bill_id"], ["round", "block_no"])

    stream = _table_stream(spark, base, "bill_pages", files_per_batch).writeStream.foreachBatch(merge)
    stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    none = B.extract_bills(spark.createDataFrame([], SCHEMAS["bill_pages"]))
    stored = read_keyed(none, table)
    return (none if stored is None else stored).select(*B.BILL_COLUMNS)


def stream_captures(
    spark: SparkSession, base: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Add arriving browser traffic to the capture catalog and the parts table.

    Keeps successful RPC calls of wanted methods. Calls whose request an
    earlier run captured, by ``captures`` or ``capture_catalog``, are left out.
    Spark's streaming state remembers each (run, ord), so copies of a call are
    dropped over all batches and restarts, and no batch reads what earlier ones
    wrote. New calls go to ``sink/catalog`` and their parts to ``sink/parts``.
    Returns all new calls after the waiting input.
    """
    known = read_table(spark, base, "captures").select("payload").union(
        read_table(spark, base, "capture_catalog").select("payload")
    )
    calls = C.wanted_calls(_table_stream(spark, base, "traffic", files_per_batch))
    calls = C.capture_rows(calls.join(known, "payload", "left_anti").dropDuplicates(["run", "ord"]), F.col("ord"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        written = f"{sink}/catalog/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(written)
        rows = batch.sparkSession.read.parquet(written).withColumn("batch", F.col("run"))
        # The requests are known to be wanted, so the bodies alone are decoded.
        asked_parts = rows.where(F.col("method") == C.rpc.PARTS_METHOD)
        bodies = asked_parts.select("batch", "stem", F.lit(None).cast("string").alias("payload"), "body")
        entries = rows.withColumn("dump", F.col("stem")).withColumn("indent_id", F.lit(None).cast("string"))
        P.extract_parts(bodies, entries).write.mode("overwrite").parquet(f"{sink}/parts/batch_id={batch_id}")

    stream = calls.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(calls.schema).parquet(f"{sink}/catalog")
