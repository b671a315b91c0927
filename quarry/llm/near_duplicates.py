"""Near-duplicate documents by order-sensitive MinHash and banded alignment.

Each text is cut into runs of five words. A run that repeats is labelled with
its occurrence number. Each of ``SKETCHES`` hash functions picks the
``PICKS`` smallest labelled runs and keeps them in the order of the text, so
two texts agree on a sketch only if they share the runs and their order.
``SINGLES`` more functions pick one run each: edits spread over a text leave
few runs whole, and two texts at the threshold share a pair of them too seldom.
Texts that agree on a sketch are compared by edit distance over words inside
a widening band, and those of at least 80% similarity are linked.

Unrelated texts with a common passage agree on sketches too. Among them only
texts that also share ``RARE`` of their rarest words are compared: a fifth of a
text's words and ``RARE`` more, rarest first, always hold so many that a similar
text has there too. So this leaves out no similar pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType

from quarry.llm.components import connected_components
from quarry.llm.storage import materialise
from quarry.llm.wordhash import hash_words, mix, ngrams
from quarry.session import checkpoint_dir

SHINGLE = 5
SKETCHES = 24
PICKS = 2
SINGLES = 24
SIMILARITY = 0.8
ALIGNED_CELLS = 1 << 20  # cells of all bands that one alignment step holds
BUCKETS = 256  # word counts that a text is summed up in
FIRST_EVERY = 6  # one in so many sketches serves to find the first links
RARE = 8  # rare words that two texts of a group of many share if they are similar
FREQUENCIES = 1 << 16  # word counts, by hash, that tell rare words from common ones
MARKS = 1 << 20  # most rows of the broadcast table that marks the texts to compare

_LARGEST = np.uint64(0xFFFFFFFFFFFFFFFF)
_SEEDS = mix(np.arange(1, 1025, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _told_apart(items: np.ndarray) -> np.ndarray:
    """Hashes in their order, each repeat changed by its occurrence number."""
    order = np.argsort(items, kind="stable")
    first = np.diff(items[order], prepend=~items[order[:1]]) != 0
    if first.all():
        return items
    places = np.arange(len(items))
    seen = np.empty(len(items), np.uint64)
    seen[order] = places - np.maximum.accumulate(np.where(first, places, 0))
    return mix(items + seen * np.uint64(0xA0761D6478BD642F))


def order_sketches(words: np.ndarray, sketches: int = SKETCHES, singles: int = SINGLES) -> np.ndarray:
    """One signed 64-bit key per sketch for a text given as word hashes.

    A text of fewer than five words counts as a single run; a text without
    words has no keys.
    """
    if not len(words):
        return np.empty(0, np.int64)
    runs = _told_apart(ngrams(words, min(SHINGLE, len(words))))
    ranks = runs[None, :] * _SEEDS[: sketches + singles, None]
    ranks ^= ranks >> np.uint64(31)
    keys, best = _SEEDS[: sketches + singles].copy(), ranks.argmin(axis=1)
    keys[sketches:] = mix(keys[sketches:] ^ runs[best[sketches:]])
    rows, chosen = np.arange(sketches), [best[:sketches]]
    for _ in range(1, min(PICKS, len(runs))):
        ranks[rows, chosen[-1]] = _LARGEST
        chosen.append(ranks[:sketches].argmin(axis=1))
    for place in np.sort(np.stack(chosen), axis=0):
        keys[:sketches] = mix(keys[:sketches] ^ runs[place])
    return keys.view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def _sketch(texts: pd.Series) -> pd.Series:
    keys = []
    for at in range(0, len(texts), 256):
        words, starts = hash_words(list(texts.iloc[at : at + 256]))
        keys += [order_sketches(words[a:b]) for a, b in zip(starts, starts[1:])]
    return pd.Series(keys, dtype=object)


@F.pandas_udf(BinaryType())
def _word_counts(texts: pd.Series) -> pd.Series:
    """The number of words, in eight bytes, then the words per hash bucket, each at most 255."""
    counts = []
    for at in range(0, len(texts), 256):
        words, starts = hash_words(list(texts.iloc[at : at + 256]))
        buckets = (words % np.uint64(BUCKETS)).astype(np.int64)
        for a, b in zip(starts, starts[1:]):
            own = np.minimum(np.bincount(buckets[a:b], minlength=BUCKETS), 255).astype(np.uint8)
            counts.append(np.int64(b - a).tobytes() + own.tobytes())
    return pd.Series(counts, dtype=object)


def _sizes_and_buckets(counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    table = np.frombuffer(b"".join(counts), np.uint8).reshape(len(counts), 8 + BUCKETS)
    return table[:, :8].copy().view(np.int64)[:, 0], table[:, 8:].astype(np.int16)


def _may_align(surplus: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """Whether texts can be similar, by the surplus of one over the other in each bucket.

    Every edit adds and removes at most one word, so the surplus of either text
    is a lower bound of their distance.
    """
    more = np.maximum(surplus, 0).sum(axis=1)
    return np.maximum(more, more - surplus.sum(axis=1)) <= np.floor(longest * (1 - SIMILARITY) + 1e-9)


@F.pandas_udf(BooleanType())
def _possible(first: pd.Series, second: pd.Series) -> pd.Series:
    found = [np.empty(0, bool)]
    for at in range(0, len(first), 2048):
        sizes, buckets = _sizes_and_buckets(list(first.iloc[at : at + 2048]))
        others, meant = _sizes_and_buckets(list(second.iloc[at : at + 2048]))
        found.append(_may_align(meant - buckets, np.maximum(sizes, others)))
    return pd.Series(np.concatenate(found))


def _band_distances(pairs: list[tuple[np.ndarray, np.ndarray]], width: int) -> np.ndarray:
    """Word edit distance of each pair along paths at most ``width`` off the diagonal.

    All pairs advance together, one word of the first text per step.
    """
    rows = np.array([len(a) for a, _ in pairs])
    columns = np.array([len(b) for _, b in pairs])
    far = 1 << 30
    side = int(max(rows.max(), columns.max())) + 2 * width + 2
    first = np.zeros((len(pairs), int(rows.max()) + 1), np.uint64)
    second = np.zeros((len(pairs), side), np.uint64)
    for k, (a, b) in enumerate(pairs):
        first[k, : len(a)] = a
        second[k, width : width + len(b)] = b
    steps = np.arange(2 * width + 1, dtype=np.int64)
    cost = np.where(steps >= width, steps - width, far)[None, :].repeat(len(pairs), 0)
    result = np.full(len(pairs), far)
    ends = columns - rows + width
    reachable = (ends >= 0) & (ends <= 2 * width)
    for row in range(int(rows.max()) + 1):
        done = np.flatnonzero((rows == row) & reachable)
        result[done] = cost[done, ends[done]]
        if row == rows.max():
            break
        # Column j of this band step is word row + step - width of the second text.
        other = second[:, row : row + 2 * width + 1]
        following = cost + (first[:, row : row + 1] != other)
        if row < width:
            following[:, : width - row] = far
            following[:, width - row - 1] = row + 1
        np.minimum(following[:, :-1], cost[:, 1:] + 1, out=following[:, :-1])
        cost = np.minimum.accumulate(following - steps, axis=1) + steps
    return result


def _shared_words(a: np.ndarray, b: np.ndarray) -> int:
    """Words that the texts have in common, counting repeats."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return int(np.minimum(n[i], m[j]).sum())


def aligned(pairs: list[tuple[np.ndarray, np.ndarray]], similarity: float = SIMILARITY) -> np.ndarray:
    """Which pairs of word-hash arrays need at most ``1 - similarity`` edits per word.

    Edits are counted against the longer text. The band starts narrow and
    widens fourfold for the pairs that are still open, up to the number of
    edits allowed, so the answer is exact.
    """
    longest = np.array([max(len(a), len(b)) for a, b in pairs], np.int64)
    allowed = np.floor(longest * (1 - similarity) + 1e-9).astype(np.int64)
    similar = np.zeros(len(pairs), bool)
    possible = [k for k, (a, b) in enumerate(pairs) if longest[k] - _shared_words(a, b) <= allowed[k]]
    waiting = sorted(possible, key=lambda k: longest[k])
    width = 8
    while waiting:
        still, at = [], 0
        while at < len(waiting):
            group, at = [waiting[at]], at + 1
            while at < len(waiting) and (len(group) + 1) * (longest[waiting[at]] + 2 * width) <= ALIGNED_CELLS:
                group.append(waiting[at])
                at += 1
            found = _band_distances([pairs[k] for k in group], width)
            similar[group] = found <= allowed[group]
            still += [k for k in group if not similar[k] and width < allowed[k]]
        waiting, width = still, width * 4
    return similar


@F.pandas_udf(BooleanType())
def _similar(first: pd.Series, second: pd.Series) -> pd.Series:
    found = [np.empty(0, bool)]
    for at in range(0, len(first), 512):
        some = list(first.iloc[at : at + 512])
        words, starts = hash_words([*some, *second.iloc[at : at + 512]])
        texts = [words[i:j] for i, j in zip(starts, starts[1:])]
        found.append(aligned(list(zip(texts[: len(some)], texts[len(some) :]))))
    return pd.Series(np.concatenate(found))


def _pair(first: str | Column, second: str | Column) -> list[Column]:
    return [F.greatest(first, second).alias("a"), F.least(first, second).alias("b")]


def _degrees(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))


def _with_classes(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of groups with the ``class`` that the links put each in, and how many ``links`` it has."""
    known = connected_components(links).join(_degrees(links), "node")
    return members.join(known, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("class"), F.coalesce("links", F.lit(0)).alias("links")
    )


def _divided(members: DataFrame) -> DataFrame:
    """The members of groups of several classes, each with a member of the first and
    of the last class (``low``, ``high``) and the best linked one (``hub``)."""
    own = F.struct("class", "node")
    ends = members.groupBy("key").agg(
        F.min(own).alias("low"),
        F.max(own).alias("high"),
        F.max_by(own, F.struct("links", "node")).alias("hub"),
        F.count("*").alias("texts"),
    )
    return members.join(ends.where("low.class < high.class"), "key")


def _pairs_across(divided: DataFrame) -> DataFrame:
    """Each member with those three of its group that are of another class."""
    met = divided.select("node", "class", F.explode(F.array("low", "high", "hub")).alias("other"))
    return met.where("class != other.class").select(*_pair("node", "other.node")).distinct()


def _frequencies(texts: DataFrame) -> np.ndarray:
    """How often words occur in the texts, by the remainder of their hash."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FREQUENCIES, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                words, _ = hash_words(list(batch["text"].iloc[at : at + 256]))
                total += np.bincount((words % np.uint64(FREQUENCIES)).astype(np.int64), minlength=FREQUENCIES)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"remainder": found, "count": total[found]})

    counted = texts.select("text").mapInPandas(count, "remainder int, count long").groupBy("remainder").agg(F.sum("count"))
    frequencies = np.zeros(FREQUENCIES, np.int64)
    for remainder, total in counted.collect():
        frequencies[remainder] = total
    return frequencies


def rarest_words(words: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """As many of the rarest words as similar texts can differ in, and ``RARE`` more.

    Similar texts have all other words in common, so they share ``RARE`` of these.
    """
    own = _told_apart(words)
    order = np.lexsort((own, frequencies[(words % np.uint64(FREQUENCIES)).astype(np.int64)]))
    return own[order[: int(len(words) * (1 - SIMILARITY) + 1e-9) + RARE]].view(np.int64)


def _pairs_by_rare_words(divided: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs of different classes in a group that share enough of their rarest words to be similar.

    Classes are paired first, so that the members of a large one never meet each other.
    """
    frequencies = _frequencies(texts)

    @F.pandas_udf(ArrayType(LongType()))
    def rarest(texts: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(texts), 256):
            words, starts = hash_words(list(texts.iloc[at : at + 256]))
            found += [rarest_words(words[a:b], frequencies) for a, b in zip(starts, starts[1:])]
        return pd.Series(found, dtype=object)

    rare = texts.select("node", rarest("text").alias("words"))
    # A text of fewer words than ``RARE`` can share no more than it has, less its edits.
    enough = F.least(F.lit(RARE), F.size("words") - F.floor(F.size("words") * (1 - SIMILARITY) + 1e-9))
    rare = materialise(rare.withColumn("enough", enough), "rare-words")
    held = divided.join(rare, "node").select("key", "class", F.explode("words").alias("word"))
    held = held.select(F.xxhash64("key", "word").alias("place"), "word", "class")
    # A window and the distinct rows both use one shuffle by place; these rows are the most of all steps.
    place = Window.partitionBy("place")
    held = held.withColumn("low", F.min("class").over(place)).withColumn("high", F.max("class").over(place))
    held = materialise(held.where("low < high").select("place", "word", "class").distinct(), "shared-words")
    classes = held.join(held.select("place", F.col("class").alias("other")), "place").where("class < other")
    classes = classes.select("word", "class", "other").distinct()
    members = divided.select("node", "class").distinct().join(rare, "node")
    members = members.select("node", "class", "enough", F.explode("words").alias("word"))
    wanted = held.select("word", "class").distinct()
    members = materialise(members.join(wanted, ["word", "class"], "left_semi"), "members-by-word")
    partners = members.select(
        "word", F.col("class").alias("other"), F.col("node").alias("partner"), F.col("enough").alias("less")
    )
    met = classes.join(members, ["word", "class"]).join(partners, ["word", "other"])
    met = met.groupBy("node", "partner").agg(F.count("*").alias("common"), F.min(F.least("enough", "less")).alias("enough"))
    return met.where("common >= enough").select(*_pair("node", "partner"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Give every document the class of its near duplicates.

    Reads ``doc_id`` (integer) and ``text``; other columns play no part.
    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest
    doc_id of the class), ``links`` (texts found similar to this text; texts known
    to be of one class are not all compared) and ``copies`` (rows with exactly this
    text).

    Equal texts always share a class, empty texts included. A document with a
    null text stands alone. Rows that repeat a doc_id are judged by their own
    texts. A class in which no row has an id has a null class_id.

    Exact copies are merged first, so a text that fills a third of the corpus
    costs one row. Texts that agree on a sketch form a group. In the groups of
    the first few sketches, each text is compared with the first and the last
    one. That joins most near copies, so in the groups of all sketches only
    texts of different classes still need a comparison: each with members of the
    first and last class, and with the best linked one, which finds the original
    among many copies that do not resemble each other. In groups that still hold
    several classes, all texts of different classes are compared that share some of
    their rarest words, which similar texts always do. So no similar pair of a group
    stays apart, and unrelated texts with a common passage seldom meet. Pairs
    whose word counts show that they cannot be similar are never aligned.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text", F.unhex(F.md5("text")).alias("content"))
    present = texts.where("text is not null")
    distinct = materialise(
        present.select("doc_id", "content", _sketch("text").alias("keys"), _word_counts("text").alias("counts"))
        .groupBy("content")
        .agg(
            F.min("doc_id").alias("text_id"),
            F.count("*").alias("copies"),
            F.any_value("keys").alias("keys"),
            F.any_value("counts").alias("counts"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "text-sketches",
    )
    sketched = distinct.select("node", F.posexplode("keys").alias("sketch", "key"))
    ends = sketched.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = materialise(sketched.join(ends, "key"), "shared-sketches")

    def bodies(nodes: DataFrame) -> DataFrame:
        """The texts of some nodes; marks of bounded number keep most others out of the shuffle."""
        named = nodes.distinct().join(distinct.select("node", "content", "text_id"), "node")
        mark = F.pmod(F.xxhash64("content"), F.lit(MARKS)).alias("mark")
        marks = F.broadcast(named.select(mark).distinct())
        first = F.col("doc_id").eqNullSafe(F.col("text_id"))  # one of all rows with this text
        marked = present.select("*", mark).join(marks, "mark", "left_semi")
        return marked.join(named, "content").where(first).groupBy("node").agg(F.any_value("text").alias("text"))

    def similar(pairs: DataFrame) -> DataFrame:
        found = bodies(pairs.select(F.explode(F.array("a", "b")).alias("node")))
        return materialise(
            pairs.join(found.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(found.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .where(_similar("text_a", "text_b"))
            .select("a", "b"),
            "text-links",
        )

    counts = distinct.select("node", "counts")

    def possible(pairs: DataFrame) -> DataFrame:
        """The pairs whose word counts do not rule out that they are similar."""
        return materialise(
            pairs.join(counts.select(F.col("node").alias("a"), F.col("counts").alias("counts_a")), "a")
            .join(counts.select(F.col("node").alias("b"), F.col("counts").alias("counts_b")), "b")
            .where(_possible("counts_a", "counts_b"))
            .select("a", "b"),
            "text-pairs",
        )

    met = (
        shared.where(F.col("sketch") % FIRST_EVERY == 0)
        .select("node", F.explode(F.array("low", "high")).alias("end"))
        .where("node != end")
        .select(*_pair("node", "end"))
        .distinct()
    )
    compared = possible(met)
    links = similar(compared)
    for by_rare_words in (False, True):
        divided = _divided(_with_classes(shared.select("key", "node"), links))
        if by_rare_words:
            # In groups of up to three texts, every pair has been compared by now.
            divided = materialise(divided.where("texts > 3").select("key", "node", "class"), "divided-groups")
            pairs = _pairs_by_rare_words(divided, materialise(bodies(divided.select("node")), "divided-texts"))
        else:
            pairs = _pairs_across(divided)
        pairs = possible(pairs.join(compared, ["a", "b"], "left_anti"))
        compared, links = compared.union(pairs), links.union(similar(pairs))
    classed = (
        distinct.select("node", "content", "text_id", "copies")
        .join(connected_components(links), "node", "left")
        .join(_degrees(links), "node", "left")
        .withColumn("class", F.coalesce("component", "node"))
    )
    named = classed.groupBy("class").agg(F.min("text_id").alias("class_id"))
    labelled = classed.join(named, "class").select("content", "class_id", "links", "copies")
    return (
        texts.drop("text")
        .join(labelled, "content", "left")
        .select(
            "doc_id",
            F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce("links", F.lit(0)).alias("links"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )
    )
