"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by ball k-means. The parts that share a home entry
form a ball around it. Only entries at most twice the ball's radius away are
its neighbours. A part closer to its home than half the way to the nearest
neighbour lies in the stable core and is not compared at all. The others lie
in rings, one per neighbour by distance, and are compared with the neighbours
up to their ring. All numbers are whole, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.array_sums import matrix, scaled_vectors, summed
from quarry.llm.storage import materialise

SCALE = 4096
LARGEST = 1 << 28  # whole components below this keep all squared distances exact


def nearest_entries(parts: np.ndarray, home: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part and its squared distance; ties go to the lower entry.

    ``home`` is any entry per part. The closer it is, the fewer entries are
    compared.
    """
    apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    from_home = ((parts - entries[home]) ** 2).sum(axis=1)
    found, least = home.copy(), from_home.copy()
    for entry in np.unique(home):
        members = np.flatnonzero(home == entry)
        reach = 4 * from_home[members]  # squared twice the distance from home
        neighbours = np.flatnonzero(apart[entry] <= reach.max())
        neighbours = neighbours[neighbours != entry]
        neighbours = neighbours[np.argsort(apart[entry, neighbours], kind="stable")]
        ring = np.searchsorted(apart[entry, neighbours], reach, side="right")
        for place, other in enumerate(neighbours):
            inside = members[ring > place]
            distance = ((parts[inside] - entries[other]) ** 2).sum(axis=1)
            better = (distance < least[inside]) | ((distance == least[inside]) & (other < found[inside]))
            found[inside[better]], least[inside[better]] = other, distance[better]
    return found, least


def _assign(x: np.ndarray, homes: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances of whole vectors; ``books`` is part by entry by position."""
    if np.abs(x).max(initial=0) >= LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST // SCALE} in size")
    width = books.shape[2]
    found = [nearest_entries(x[:, p * width : (p + 1) * width], homes[:, p], b) for p, b in enumerate(books)]
    return np.stack([f for f, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def _first_entries(vectors: DataFrame, entries: int, parts: int, width: int) -> np.ndarray:
    """Codebooks from the vectors of the smallest ids; of rows that repeat an id, the smallest vector counts."""
    ids = [r[0] for r in vectors.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").take(entries)]
    chosen = vectors.where(F.col("vec_id") <= (ids[-1] if ids else None)).groupBy("vec_id").agg(F.min("x").alias("x"))
    rows = [r["x"] for r in chosen.orderBy("vec_id").collect()]
    return np.array(rows, np.int64).reshape(len(rows), parts, width // parts).transpose(1, 0, 2)


def code_vectors(embeddings: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Fit codebooks to all vectors and give every vector its code.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns play no part.
    Returns ``vec_id``, ``code`` (two hex digits per part), ``error`` (squared
    distances from the chosen entries, in whole units of 1/4096),
    ``label_error`` (errors summed over the rows of the same label, rows
    without one together) and ``codebooks_sha256`` (of all final components,
    comma-joined).

    Vectors that are null or hold null or non-finite components are left out.
    Shorter vectors count as ending in zeros. Codebooks start from the
    ``entries`` smallest ids; with fewer ids they have fewer entries. Repeated
    rows count each time, except as starting entries. If no row has an id, all
    are left out. Components of 65,536 and more are refused.

    The first assignment is written once as the home of every part, and each
    round reads that table and sends one array of sums per task.
    """
    vectors, width = scaled_vectors(embeddings.select("vec_id", "label", "embedding"), "embedding", SCALE, multiple=parts)
    vectors = vectors.select("vec_id", "label", "x")
    ids = f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}"
    first = books = _first_entries(vectors, entries, parts, width)
    if not books.shape[1]:
        vectors = vectors.limit(0)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], width)
            homes, _ = _assign(x, np.zeros((len(x), parts), np.int64), first)
            rows = pa.array([h.tobytes() for h in homes.astype(np.uint16)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, rows], names=["vec_id", "label", "x", "homes"])

    settled = materialise(vectors.mapInArrow(settle, f"{ids}, x array<long>, homes binary"), "vector-homes")

    def codes(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = matrix(batch["x"], width)
        homes = np.frombuffer(b"".join(batch["homes"].to_pylist()), np.uint16).reshape(len(x), parts).astype(np.int64)
        return x, *_assign(x, homes, books)

    for _ in range(rounds):

        def members(batch: pa.RecordBatch, books: np.ndarray = books) -> np.ndarray:
            """Per part and entry: how many parts chose it, then their sum."""
            x, found, _ = codes(batch, books)
            total = np.zeros((parts, books.shape[1], 1 + width // parts), np.int64)
            for p in range(parts):
                own = x[:, p * width // parts : (p + 1) * width // parts]
                np.add.at(total[p], found[:, p], np.column_stack([np.ones(len(x), np.int64), own]))
            return total.ravel()

        total = summed(settled, members, whole=True).reshape(parts, -1, 1 + width // parts)
        if total.size:
            books = np.where(total[:, :, :1] > 0, total[:, :, 1:] // np.maximum(total[:, :, :1], 1), books)

    def final(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found, distances = codes(batch, books)
            code = pa.array(["".join(f"{e:02x}" for e in row) for row in found.tolist()], pa.string())
            errors = pa.array(distances.sum(axis=1), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], code, errors], names=["vec_id", "label", "code", "error"]
            )

    coded = materialise(settled.mapInArrow(final, f"{ids}, code string, error long"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("shared")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("shared"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
