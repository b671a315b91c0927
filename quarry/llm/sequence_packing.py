"""Packing of pieces into as few fixed-size sequences as possible.

Which lengths share a sequence depends only on how many pieces there are of
each length. That histogram has at most ``capacity`` entries, however large
the corpus. A linear program over filling patterns is solved on it by
multiplicative weights: scarce cover makes a length dear, and a knapsack finds
the dearest pattern. Whole multiples of the patterns are kept, and best fit
packs the few pieces left. Spark then ranks the pieces of each length and
looks up their places.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.storage import materialise

PRICINGS = 250  # knapsacks solved for the linear program
STEP = 0.25  # share of its scarcest length that a pattern covers at once
RANK_GROUPS = 64  # parts in which the pieces of one length are numbered

Pattern = dict[int, int]  # pieces of each length in one sequence


def dearest_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> Pattern:
    """The filling of one sequence with the highest total price, by dynamic programming."""
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(lengths, room, side="right")
        best[room] = best[room - 1]
        if fitting:
            values = best[room - lengths[:fitting]] + prices[:fitting]
            top = int(values.argmax())
            if values[top] > best[room]:
                best[room], last[room] = values[top], lengths[top]
    pattern: Pattern = {}
    room = capacity
    while room > 0:
        if last[room]:
            pattern[int(last[room])] = pattern.get(int(last[room]), 0) + 1
            room -= int(last[room])
        else:
            room -= 1
    return pattern


def fractional_cover(counts: Pattern, capacity: int, pricings: int = PRICINGS) -> list[tuple[Pattern, float]]:
    """Patterns and how often to use each, by multiplicative weights on the lengths."""
    lengths = np.array(sorted(counts))
    demand = np.array([counts[x] for x in lengths], float)
    covered = np.zeros(len(lengths))
    uses: dict[tuple[tuple[int, int], ...], float] = {}
    for _ in range(pricings):
        # Longer pieces start dearer; each share of a length that is covered makes it cheaper.
        prices = np.where(covered < 1, lengths * np.exp(-covered), 0)
        pattern = {x: min(n, counts[x]) for x, n in dearest_pattern(lengths, prices, capacity).items()}
        if not pattern:
            break
        at = np.searchsorted(lengths, list(pattern))
        taken = np.array(list(pattern.values()))
        amount = max(1.0, STEP * float((demand[at] / taken).min()))
        covered[at] += amount * taken / demand[at]
        key = tuple(sorted(pattern.items()))
        uses[key] = uses.get(key, 0) + amount
    return [(dict(key), amount) for key, amount in uses.items()]


def best_fit(left: Pattern, capacity: int) -> list[tuple[Pattern, int]]:
    """Pack pieces longest first, each gap taking the longest piece that fits, in bulk."""
    left, packed = dict(left), []
    while left:
        pattern: Pattern = {}
        room = capacity
        for length in sorted(left, reverse=True):
            taken = min(room // length, left[length])
            if taken:
                pattern[length] = taken
                room -= taken * length
        times = min(left[x] // n for x, n in pattern.items())
        packed.append((pattern, times))
        for x, n in pattern.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
    return packed


def plan_patterns(counts: Pattern, capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns and their whole multiples that hold exactly the given pieces.

    Takes the better of the rounded linear program and best fit alone.
    """
    left, rounded = dict(counts), []
    for pattern, amount in sorted(fractional_cover(counts, capacity), key=lambda x: -x[1]):
        times = min(int(amount), *(left[x] // n for x, n in pattern.items()))
        if times and sum(x * n for x, n in pattern.items()) == capacity:
            rounded.append((pattern, times))
            for x, n in pattern.items():
                left[x] -= n * times
    rounded += best_fit({x: n for x, n in left.items() if n}, capacity)
    plain = best_fit(counts, capacity)
    return min(rounded, plain, key=lambda plan: sum(times for _, times in plan))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (from 1 to
    ``capacity``) and keeps all its columns. It is read more than once, so it
    should be a stored table. Offsets are gapless from 0 in each sequence.
    Which of several equally long pieces goes where follows doc_id and piece.
    """
    spark = pieces.sparkSession
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).alias("rank_group")
    sizes = materialise(pieces.groupBy("length", group).count(), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for pattern, times in plan_patterns(counts, capacity):
        offset = 0
        for length, each in pattern.items():
            slots.append((length, used[length], used[length] + each * times, each, sequence, offset))
            used[length] += each * times
            offset += length * each
        sequence += times
    places = spark.createDataFrame(
        slots, "length long, low long, high long, each long, first_sequence long, first_offset long"
    )
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "rank_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece")
    # Both small tables are bounded by the capacity, not by the corpus.
    ranked = (
        pieces.withColumn("rank_group", group)
        .withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), ["length", "rank_group"])
        .withColumn("place", F.col("place") + F.col("before"))
    )
    copy = F.col("place") - F.col("low")
    return (
        ranked.join(F.broadcast(places), "length")
        .where("place >= low and place < high")
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(copy / F.col("each"))).alias("sequence_id"),
            (F.col("first_offset") + copy % F.col("each") * F.col("length")).alias("offset"),
        )
    )
