"""Whitened embeddings: uncorrelated components of unit variance, by falling share of the variance.

The covariance matrix is never built. Its eigenvectors come from products of
the centred vectors with a few columns at a time, each one pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.array_sums import matrix, scaled_vectors, summed
from quarry.llm.eigenpairs import leading_eigenpairs
from quarry.llm.storage import materialise

SCALE = 64
OFFSET = 1_000_000
NEGLIGIBLE = 1e-12  # share of the variance under which a component is rounding error

RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


class Centre:
    """The mean of whole vectors, kept as whole sums so that centring loses no digits."""

    def __init__(self, rows: int, sums: np.ndarray) -> None:
        self.rows = rows
        self.whole, self.rest = np.divmod(sums, rows)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.rows

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum of the squares of ``rows * x - sums``; null where 64 bits can't hold it."""
        # Whole numbers wrap around, so every sum that fits comes out right.
        exact = ((self.rows * (x - self.whole) - self.rest) ** 2).sum(axis=1)
        rough = ((self.rows * self.centred(x)) ** 2).sum(axis=1)
        return pa.array(exact, mask=(exact < 0) | (rough > 9.3e18))


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Project every vector on the leading components of the distinct vectors, scaled to unit variance.

    Reads ``vec_id`` and ``embedding``; other columns play no part. A component
    c counts as the whole number ``x = floor(64 * c) + 1000000``. Returns one
    row per vector and component: ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (sum over dimensions of
    the squares of n * x less the sum of x, exact; null if it exceeds 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the whitened distinct vectors
    is from the identity at most).

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors count as ending in zeros. Repeated rows each get their own
    result. Components without variance are left out: a table whose vectors
    are all equal gives no rows, like an empty one.
    """
    scaled, width = scaled_vectors(embeddings.select("vec_id", "embedding"), "embedding", SCALE, OFFSET)
    fit = materialise(scaled.select("x").distinct(), "distinct-vectors")
    rows = fit.count()
    if not rows:
        return embeddings.sparkSession.createDataFrame([], RESULT)
    centre = Centre(rows, summed(fit, lambda batch: matrix(batch["x"], width).sum(axis=0), whole=True))

    def product(columns: np.ndarray) -> np.ndarray:
        """The covariance matrix times a block of columns."""

        def share(batch: pa.RecordBatch) -> np.ndarray:
            own = centre.centred(matrix(batch["x"], width))
            return (own.T @ (own @ columns)).ravel()

        return summed(fit, share).reshape(columns.shape) / rows

    variance = summed(fit, lambda batch: (centre.centred(matrix(batch["x"], width)) ** 2).sum(axis=0)).sum() / rows
    if not variance:
        return embeddings.sparkSession.createDataFrame([], RESULT)
    values, vectors = leading_eigenpairs(product, width, components)
    kept = values > NEGLIGIBLE * variance
    values, project = values[kept], vectors[:, kept] / np.sqrt(values[kept])

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        own = centre.centred(matrix(batch["x"], width)) @ project
        return np.concatenate([own.sum(axis=0), (own.T @ own).ravel()])

    found = summed(fit, moments) / rows
    mean, squares = found[: len(values)], found[len(values) :].reshape(len(values), -1)
    identity_error = float(np.abs(squares - np.outer(mean, mean) - np.eye(len(values))).max())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], width)
            own = centre.centred(x) @ project
            places = np.arange(0, own.size + 1, own.shape[1], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(places), pa.array(own.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], centre.deviations(x), lists], names=["vec_id", "deviation", "values"]
            )

    shares = F.array(*[F.lit(float(v / variance)) for v in values])
    return (
        scaled.select("vec_id", "x")
        .mapInArrow(place, "vec_id long, deviation long, values array<double>")
        .select("vec_id", "deviation", F.posexplode("values").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(rows).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, "place").alias("explained"),
            F.lit(identity_error).alias("identity_error"),
        )
    )
