"""Tables with one row per key, kept up to date by rewriting only what changes.

Rows are stored as Parquet in buckets by the hash of their key. An update finds
the new rows that win over the stored ones, and overwrites just the buckets
that hold such a key. Spark writes these buckets aside and puts them in place
when the whole job has succeeded, so a failed update leaves the table as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 64
_BUCKET = "key_bucket"


def read_keyed(df: DataFrame, path: str) -> DataFrame | None:
    """The table stored at ``path``, or None before its first update."""
    try:
        return df.sparkSession.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _first_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    whole = F.struct(*rows.columns)
    return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(F.min_by(whole, F.struct(*order)).alias("row")).select("row.*")


def merge_keyed(rows: DataFrame, path: str, key: list[str], order: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Merge ``rows`` into the table at ``path`` and return the table.

    Of all rows with the same ``key`` that were ever merged, the table keeps the
    one with the smallest ``order``, so neither the order of updates nor a
    repeated one changes it. Null keys count as equal. ``buckets`` must stay
    the same over the table's life.
    """
    columns = rows.columns
    stored = read_keyed(rows, path)
    new = _first_per_key(rows, key, order).withColumn(_BUCKET, F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    if stored is not None:
        held = stored.select(*[F.col(k).alias(f"_{k}") for k in key], F.struct(*order).alias("_order"))
        same: Column = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
        won = F.col("_order").isNull() | (F.struct(*order) < F.col("_order"))
        new = new.join(held, same, "left").where(won).select(*columns, _BUCKET)
        changed = [r[0] for r in new.select(_BUCKET).distinct().collect()]  # at most ``buckets`` numbers
        if not changed:
            return stored.select(*columns)
        kept = stored.where(F.col(_BUCKET).isin(changed)).select(*columns, _BUCKET)
        new = _first_per_key(kept.unionByName(new), key, order)
    (
        new.repartition(_BUCKET)
        .write.partitionBy(_BUCKET)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )
    stored = read_keyed(rows, path)
    return rows.limit(0) if stored is None else stored.select(*columns)
