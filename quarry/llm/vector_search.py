"""Nearest neighbours by inner product over randomly rotated one-bit codes.

A vector is normalised, rotated into ``CODE_BITS`` dimensions, and stored as
the signs of its coordinates, with its length and one correction factor. The
signs estimate its inner product with a query together with an error bound.
Only vectors whose upper bound reaches the k-th best lower bound are compared
exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import materialise

CODE_BITS = 512
BOUND = 3.0  # standard errors on either side of an estimate
QUERY_BLOCK = 4096
VECTOR_BLOCK = 16384


def rotation(dimensions: int, bits: int, seed: int = 7) -> np.ndarray:
    """``bits`` by ``dimensions`` matrix that keeps lengths and angles."""
    basis, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((max(bits, dimensions), dimensions)))
    return basis


def encode(vectors: np.ndarray, rotate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, and the scale and error that turn their products into inner products."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ rotate.T
    bits = turned.shape[1]
    match = np.abs(turned).sum(axis=1) / math.sqrt(bits)  # cosine between a vector and its code
    scale = lengths / match / math.sqrt(bits)
    error = lengths * np.sqrt(np.maximum(1 - match**2, 0)) / match / math.sqrt(bits - 1)
    return np.packbits(turned > 0, axis=1), scale.astype(np.float32), error.astype(np.float32)


def estimate(codes: np.ndarray, scale: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Estimated inner products of rotated queries (rows) with encoded vectors (columns)."""
    signs = np.unpackbits(codes, axis=1, count=queries.shape[1]).astype(np.float32) * 2 - 1
    return (queries.astype(np.float32) @ signs.T) * scale


def _search(queries: pd.DataFrame, vectors: pd.DataFrame, k: int, bits: int) -> pd.DataFrame:
    """The k nearest groups of equal vectors in one block, for each query of one block."""
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query": [], "found": [], "score": []})
    wanted = np.stack(queries["vector"]).astype(np.float64)
    given = np.stack(vectors["vector"]).astype(np.float64)
    rotate = rotation(given.shape[1], bits)
    codes, scale, error = encode(given, rotate)
    turned, margin = wanted @ rotate.T, BOUND * np.linalg.norm(wanted, axis=1)
    rows = []
    top = min(k, len(given))
    for at in range(0, len(wanted), 256):
        guess = estimate(codes, scale, turned[at : at + 256])
        spread = margin[at : at + 256, None] * error
        limit = np.partition(guess - spread, len(given) - top, axis=1)[:, len(given) - top]
        for row, close in enumerate(guess + spread >= limit[:, None]):
            near = np.flatnonzero(close)
            exact = (given[near] * wanted[at + row]).sum(axis=1)
            best = np.lexsort((vectors["first"].to_numpy()[near], -exact))[:top]
            rows.append((np.full(len(best), at + row), near[best], exact[best]))
    query, found, score = (np.concatenate(x) for x in zip(*rows))
    return pd.DataFrame(
        {"query": queries["first"].to_numpy()[query], "found": vectors["first"].to_numpy()[found], "score": score}
    )


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20, bits: int = CODE_BITS) -> DataFrame:
    """Find the ``k`` vectors of largest inner product for every row that ``is_query`` picks.

    Reads ``vec_id`` (not null) and ``embedding``; other columns play no part.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product of the original vectors in double precision; ties go to the smaller
    vec_id. A query never finds its own row.

    Vectors that are null or zero, or hold null or non-finite components, take
    no part. A query meets only vectors of its own dimension. With fewer than k
    candidates it finds them all. Rows that repeat a vec_id count once.

    Equal vectors are searched once. Of each group only the k + 1 smallest ids
    can be among the nearest, so larger groups cost no more. Queries and
    vectors meet block by block; no task holds more than one block of each.
    """
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    ) & F.exists("embedding", lambda x: x != 0)
    usable = embeddings.where(finite & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    order = Window.partitionBy("vector").orderBy("vec_id")
    groups = materialise(
        usable.select("vector", "vec_id")
        .withColumn("copy", F.row_number().over(order))
        .where(F.col("copy") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
        .withColumn("first", F.col("ids")[0]),
        "vector-groups",
    )
    asked = materialise(
        usable.where("asks").select("vector", F.col("vec_id").alias("query_id")).distinct().join(
            groups.select("vector", "first"), "vector"
        ),
        "vector-queries",
    )
    wanted = asked.groupBy("vector").agg(F.min("first").alias("first"))
    query_blocks = max(1, math.ceil(wanted.count() / QUERY_BLOCK))
    vector_blocks = max(1, math.ceil(groups.count() / VECTOR_BLOCK))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Every row once per block of the other side."""
        return df.select(
            "first",
            "vector",
            F.size("vector").alias("dimension"),
            F.pmod(F.xxhash64("first"), F.lit(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other),
        )

    # One more than k, as the query's own row may be among them.
    pairs = (
        dealt(wanted, "q", query_blocks, "v", vector_blocks)
        .groupBy("dimension", "q", "v")
        .cogroup(dealt(groups, "v", vector_blocks, "q", query_blocks).groupBy("dimension", "q", "v"))
        .applyInPandas(lambda a, b: _search(a, b, k + 1, bits), "query long, found long, score double")
    )
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    members = (
        pairs.withColumn("place", F.row_number().over(by_score))
        .where(F.col("place") <= k + 1)
        .join(groups.select(F.col("first").alias("found"), "ids"), "found")
        .select("query", "score", F.explode("ids").alias("vec_id"))
    )
    by_id = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    nearest = members.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.select("query_id", F.col("first").alias("query"))
        .join(nearest, "query")
        .where("query_id != vec_id")
        .withColumn("rank", F.row_number().over(by_query))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
