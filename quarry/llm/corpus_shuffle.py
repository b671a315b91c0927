"""Global shuffle of a corpus into shards, in two passes over external storage.

The first pass scatters records uniformly into buckets that fit in memory. The
second shuffles each bucket on its own and writes it. The buckets one after
another are then a random order of the whole corpus, which is dealt to the
shards in turn.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quarry.llm.storage import materialise

BUCKET_BYTES = 32_000_000


def shuffle_into_shards(
    documents: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Put every row into a shard and a slot, in an order random over the whole corpus.

    Reads ``doc_id`` and ``text`` and returns them with ``shard`` (from 0) and
    ``slot`` (gapless from 0 in each shard); other columns play no part. Shards
    differ by one row at most. The same rows, seed and bucket size give the
    same order, however the input is split.

    Null and repeated ids and texts are rows like any other. Buckets are chosen
    by a hash of id and text, so only rows equal in both stay together.
    """
    rows = documents.select("doc_id", "text")
    total = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0] or 0
    buckets = max(1, math.ceil(total / bucket_bytes))
    place = F.xxhash64(F.lit(seed), "doc_id", "text")

    def shuffle(bucket: pa.Table) -> pa.Table:
        """Fisher-Yates over the bucket's rows, from an order that does not depend on their arrival."""
        bucket = bucket.sort_by([("place", "ascending"), ("doc_id", "ascending")])
        random = np.random.default_rng([seed, bucket["bucket"][0].as_py()])
        order = pa.array(random.permutation(len(bucket)))
        return bucket.take(order).drop_columns("place").append_column("at", pa.array(np.arange(len(bucket))))

    scattered = rows.select(F.pmod(place, F.lit(buckets)).alias("bucket"), place.alias("place"), "doc_id", "text")
    schema = StructType([f for f in scattered.schema if f.name != "place"]).add("at", LongType())
    shuffled = materialise(scattered.groupBy("bucket").applyInArrow(shuffle, schema), "shuffled-buckets")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        shuffled.groupBy("bucket")
        .count()
        .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    position = F.col("start") + F.col("at")
    # One small row per bucket of text, so the texts need not be shuffled again.
    return shuffled.join(F.broadcast(starts), "bucket").select(
        "doc_id",
        "text",
        F.pmod(position, F.lit(shards)).cast("int").alias("shard"),
        F.floor(position / shards).alias("slot"),
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write one folder per shard, rows in slot order within each file."""
    shuffled.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
