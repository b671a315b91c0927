"""Benchmark items found inside long documents by containment search.

Each item is described by its smallest shingle hashes. How many are kept, and
how many of them a document must hold to be looked at closely, depends on the
size class of the item, so a long document needs no sketch of its own and its
length does not blur the estimate. Documents that hold enough are verified by
counting every shingle of the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import pinned
from quarry.llm.storage import materialise

SHINGLE = 5
SHORTEST = 3  # words of the shortest item that is searched; one or two words say nothing about their source
CONTAINMENT = 0.8
SKETCH = 16  # hashes kept of an item of up to 64 shingles; as many more for each doubling


def words_of(text: str) -> Column:
    """The words of a column, lower-cased; everything but letters and digits parts them."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def shingles(table: DataFrame, key: str, lengths: Column) -> DataFrame:
    """One row per run of words, of each of the ``lengths``: ``key`` and its 64-bit ``shingle``.

    ``lengths`` is an array and may depend on the number of ``words``. A text
    has no runs longer than itself.
    """

    def runs(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") - length + 1)
        return F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, length)))

    return (
        table.select(key, pinned(words_of("text")).alias("words"))
        .where(F.size("words") >= SHORTEST)
        .withColumn("runs", F.transform(F.filter(lengths, lambda n: n <= F.size("words")), runs))
        .select(key, F.explode(F.flatten("runs")).alias("shingle"))
    )


def run_length(words: Column) -> Column:
    """Words in each run of an item: all of a short item, else ``SHINGLE``."""
    return F.least(words, F.lit(SHINGLE))


def sketch_size(size: Column) -> Column:
    """Hashes kept for an item of ``size`` shingles, by its size class."""
    doublings = F.greatest(F.ceil(F.log2(size / 64)), F.lit(0))
    return F.least(size, SKETCH * (1 + doublings)).cast("int")


def find_contamination(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Find the documents that hold at least ``containment`` of a benchmark item.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of
    the benchmark; other columns play no part. Returns one row per document
    and item: ``doc_id``, ``item_id``, ``shingles`` (distinct runs of five words
    in the item) and ``containment`` (the share of them in the document, exact).

    An item of three or four words is one run, which a document must hold
    whole. Shorter items, and null or empty texts on either side, match nothing. Rows that repeat a doc_id or an item_id count as one text;
    a null id is never reported.
    """
    asked = benchmark.where("item_id is not null")
    items = materialise(shingles(asked, "item_id", F.array(run_length(F.size("words")))).distinct(), "benchmark-shingles")
    # At most three lengths: documents are cut into short runs only where there are short items.
    found = asked.agg(F.collect_set(run_length(F.size(words_of("text"))))).first()[0]
    lengths = F.array(*[F.lit(n) for n in sorted({SHINGLE, *(n for n in found if n >= SHORTEST)})])
    sketches = materialise(
        items.groupBy("item_id")
        .agg(F.sort_array(F.collect_list("shingle")).alias("hashes"))
        .withColumn("kept", sketch_size(F.size("hashes")))
        .select("item_id", "kept", F.explode(F.slice("hashes", F.lit(1), F.col("kept"))).alias("shingle")),
        "benchmark-sketches",
    )
    named = documents.where("doc_id is not null")
    # A text that holds 80% of an item misses three quarters of the sketch only once in millions.
    candidates = materialise(
        shingles(named, "doc_id", lengths)
        .join(sketches, "shingle")
        .groupBy("doc_id", "item_id", "kept")
        .agg(F.count_distinct("shingle").alias("hits"))
        .where(F.col("hits") >= F.col("kept") * containment * 0.3)
        .select("doc_id", "item_id"),
        "contamination-candidates",
    )
    sizes = items.groupBy("item_id").agg(F.count("*").alias("shingles"))
    suspects = named.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    return (
        shingles(suspects, "doc_id", lengths)
        .join(items, "shingle")
        .join(candidates, ["doc_id", "item_id"])
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("shingle").alias("found"))
        .join(sizes, "item_id")
        .select("doc_id", "item_id", "shingles", (F.col("found") / F.col("shingles")).alias("containment"))
        .where(F.col("containment") >= containment)
    )
