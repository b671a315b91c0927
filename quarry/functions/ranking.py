"""Ordered numbering that never puts a whole group into one task.

``row_number`` over ``partitionBy(type)`` sends every row of a type to one
task.  When the order key is a distinct integer within the group, the rank
can be computed from fixed-width key buckets instead: count rows per bucket
(a partial aggregation, one row per bucket), prefix-sum the small bucket
table, and number rows inside each bucket, which holds at most ``width``
rows because keys are distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bucketed_rank(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    rank_col: str = "rank",
    width: int = 1 << 16,
) -> DataFrame:
    """Add ``rank_col``: 1-based position of ``order_col`` within ``group_cols``.

    ``order_col`` must be an integral column whose values are distinct within
    each group (as bill ids are within a bill type).
    """
    bucket = F.floor(F.col(order_col) / F.lit(width)).alias("_bucket")
    with_bucket = df.withColumn("_bucket", bucket)
    counts = with_bucket.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy(*group_cols)
                .orderBy("_bucket")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    inner = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col)
    return (
        with_bucket.join(offsets, [*group_cols, "_bucket"], "inner")
        .withColumn(rank_col, F.row_number().over(inner) + F.col("_offset"))
        .drop("_bucket", "_offset")
    )


def number_sorted(df: DataFrame, order_cols: list[str], path: str, number_col: str) -> DataFrame:
    """Add ``number_col``: 1-based position of every row in the order of ``order_cols``.

    The sorted rows are written to ``path``, which keeps their partitions
    fixed. Only the row counts of these partitions are then summed in one task.
    """
    row = F.monotonically_increasing_id()
    numbered = df.orderBy(*order_cols).select("*", F.shiftright(row, 33).alias("_part"), (row % (1 << 33)).alias("_row"))
    numbered.write.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    return (
        stored.join(F.broadcast(offsets), "_part")
        .withColumn(number_col, F.col("_row") + F.col("_before") + 1)
        .drop("_part", "_row", "_before")
    )
