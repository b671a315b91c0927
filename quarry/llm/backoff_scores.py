"""Stupid-backoff language-model scores from the corpus's own n-gram counts.

The counts form a table that is partitioned by n-gram hash. Texts are dealt into
blocks of bounded size, and each block sends its distinct n-grams with their
counts to that table. The counts of all other blocks are joined back to the
block's texts, scored and summed per text. One row carries all n-grams that a
block and a part of the table share: a row for every single one takes several
times the space of the texts. A frequent n-gram costs one entry per block, so
none can fill a partition.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import materialise
from quarry.llm.wordhash import hash_words, ngrams

ORDER = 3
BACKOFF = 0.4
BLOCK_CHARS = 4_000_000
HASH_BITS = 57  # of an n-gram; a step from one hash of a block to the next then takes five bytes
MOST_PARTS = 4096  # of the count table, so that rows grow with the number of blocks only


def _grams(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The text of each word, the n-grams of 1 to ``order`` words, and per n their last words."""
    words, starts = hash_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    hashes, ends = [], []
    for n in range(1, order + 1):
        last = np.arange(n - 1, len(words))
        inside = owner[last] == owner[last - n + 1]
        hashes.append(ngrams(words, n)[inside])
        ends.append(last[inside])
    return owner, (np.concatenate(hashes) >> np.uint64(64 - HASH_BITS)).view(np.int64), ends


def _packed(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of 64-bit values, equal places together, which compresses well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(packed: bytes, width: int) -> np.ndarray:
    values = np.zeros((len(packed) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(packed, np.uint8).reshape(width, -1).T
    return values.view("<i8").ravel()


def _block_counts(docs: pd.DataFrame, order: int, parts: int) -> pd.DataFrame:
    """The distinct n-grams of a block, as steps from one hash to the next, and their counts.

    One row per part of the count table; ``parts`` is a power of two.
    """
    _, found, _ = _grams(list(docs["text"]), order)
    grams, counts = np.unique(found, return_counts=True)
    starts = np.arange(parts + 1) * ((1 << HASH_BITS) // parts)
    edges = np.searchsorted(grams, starts)
    rows = [
        (docs["block"].iat[0], part, _packed(np.diff(grams[a:b], prepend=starts[part]), 8), _packed(counts[a:b], 4))
        for part, (a, b) in enumerate(zip(edges, edges[1:]))
        if a < b
    ]
    return pd.DataFrame(rows, columns=["block", "part", "steps", "counts"])


def _counts_of_others(sent: pd.DataFrame) -> pd.DataFrame:
    """For each block's n-grams in one part of the count table, how often all other blocks hold them."""
    counts = np.concatenate([_unpacked(x, 4) for x in sent["counts"]])
    _, place = np.unique(np.concatenate([_unpacked(x, 8).cumsum() for x in sent["steps"]]), return_inverse=True)
    others = np.bincount(place, counts).astype(np.int64)[place] - counts
    ends = np.cumsum(sent["counts"].str.len().to_numpy() // 4)[:-1]
    return sent[["block", "part"]].assign(others=[_packed(x, 8) for x in np.split(others, ends)])


def _block_scores(docs: pd.DataFrame, sums: pd.DataFrame, order: int) -> pd.DataFrame:
    """The summed scores of each text of a block, but for the size of the corpus."""
    owner, found, ends = _grams(list(docs["text"]), order)
    _, place, here = np.unique(found, return_inverse=True, return_counts=True)
    others = [np.empty(0, np.int64), *(_unpacked(x, 8) for x in sums.sort_values("part")["others"])]
    totals = np.concatenate(others) + here
    logs = np.full(len(owner), math.log(0.5 * BACKOFF ** (order - 1)))
    level = np.zeros(len(owner), np.int64)
    context = np.ones(len(owner), np.int64)
    places = np.split(place, np.cumsum([len(x) for x in ends])[:-1])
    for n, (last, gram) in enumerate(zip(ends, places), 1):
        _, same, own = np.unique(gram * len(docs) + owner[last], return_inverse=True, return_counts=True)
        elsewhere = np.zeros(len(owner), np.int64)
        elsewhere[last] = totals[gram] - own[same]
        seen = elsewhere > 0
        logs[seen] = np.log(elsewhere[seen] / context[seen]) + (order - n) * math.log(BACKOFF)
        level[seen] = n
        context = np.concatenate([[0], elsewhere[:-1]])  # the same n-gram without its last word
    size = len(docs)
    return pd.DataFrame(
        {
            "doc_id": docs["doc_id"],
            "words": np.bincount(owner, minlength=size),
            "logs": np.bincount(owner, logs, size),
            "single": np.bincount(owner, level < 2, size).astype(np.int64),
            "unseen": np.bincount(owner, level < 1, size).astype(np.int64),
        }
    )


def score_documents(documents: DataFrame, order: int = ORDER, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Score every document by how well the other documents predict its words.

    Reads ``doc_id`` and ``text``; other columns play no part. Returns one row
    per input row: ``doc_id``, ``words``, ``log_score`` (the sum over words of
    the natural logarithm of the stupid-backoff score), ``mean_log_score`` (by
    word) and ``unseen`` (words found in no other document).

    A word's score is the count of the longest n-gram ending in it that other
    documents contain, over the count of that n-gram without the word, times
    0.4 for each order backed off. A document's own n-grams are taken off the
    counts, so that it cannot vouch for itself; exact copies vouch for each
    other. A word unknown elsewhere counts as seen half a time. A null or
    empty text has no words, a log_score of 0 and a null mean.
    """
    bodies = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chars = bodies.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    count = math.ceil(chars / block_chars)
    parts = min(1 << (count - 1).bit_length(), MOST_PARTS)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).alias("block")
    # Both steps below read the same shuffle of the texts. Ids travel as text, since pandas has no null integers.
    blocks = bodies.select(block, F.col("doc_id").cast("string"), "text").groupBy("block")
    sent = blocks.applyInPandas(
        lambda docs: _block_counts(docs, order, parts), "block long, part int, steps binary, counts binary"
    )
    others = sent.groupBy("part").applyInPandas(_counts_of_others, "block long, part int, others binary")
    scored = materialise(
        blocks.cogroup(others.groupBy("block")).applyInPandas(
            lambda docs, sums: _block_scores(docs, sums, order),
            "doc_id string, words long, logs double, single long, unseen long",
        ),
        "backoff-scores",
    )
    # Single words are scored against the size of the rest of the corpus, known only now.
    corpus_words = scored.agg(F.sum("words")).first()[0] or 0
    rest = F.greatest(F.lit(corpus_words) - F.col("words"), F.lit(1))
    log_score = F.col("logs") - F.col("single") * F.log(rest)
    return scored.select(
        F.col("doc_id").cast(documents.schema["doc_id"].dataType),
        "words",
        log_score.alias("log_score"),
        F.when(F.col("words") > 0, log_score / F.col("words")).alias("mean_log_score"),
        "unseen",
    )
