"""Sums of numeric arrays over all rows of a table, added up by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], whole: bool = False) -> np.ndarray:
    """Sum of the flat arrays that ``measure`` gives for the Arrow batches of ``rows``.

    Every task adds up its own batches and sends one array. Spark adds these
    place by place, so only one array reaches the session. ``whole`` sums are
    exact 64-bit integers, others are doubles. A table without rows gives an
    empty array.
    """
    kind = pa.int64() if whole else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = measure(batch)
                total = own if total is None else total + own
        if total is not None:
            places = np.arange(len(total), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total, kind)], names=["place", "value"])

    sums = rows.mapInArrow(add, f"place int, value {'long' if whole else 'double'}")
    found = sums.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
    return found["value"].to_numpy(np.int64 if whole else np.float64)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of lists of ``width`` numbers as a two-dimensional array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def finite_vector(vector: str) -> Column:
    """Whether an array of numbers is present and holds only finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col(vector).isNotNull() & finite


def scaled_vectors(vectors: DataFrame, vector: str, factor: int, offset: int = 0, multiple: int = 1) -> tuple[DataFrame, int]:
    """Rows with a usable vector, as whole numbers ``floor(factor * c) + offset`` in ``x``, and their width.

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors count as ending in zeros, up to the longest one and to a
    ``multiple`` of components.
    """
    usable = vectors.where(finite_vector(vector))
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(1, -(-longest // multiple)) * multiple
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * factor) + F.lit(offset).cast("long"))
    filled = F.concat(x, F.array_repeat(F.lit(offset).cast("long"), F.lit(width) - F.size(vector)))
    return usable.withColumn("x", filled), width
