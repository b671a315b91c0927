"""Licence notices found by comparing passages with templates.

Passages and templates are normalised and compared by the Dice coefficient
over their sets of word pairs. The coefficient cannot reach the threshold when
the sets differ too much in size, so most templates are ruled out by a count.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import pinned
from quarry.llm.license_templates import TEMPLATES

THRESHOLD = 0.8
#: Word pairs that tell a notice from other text; a template is looked for around the first that it has.
ANCHORS = [
    "apache license", "mit license", "hereby granted", "redistribution and", "general public", "cc by",
    "creative commons", "cc0 1", "mozilla public", "boost software", "eclipse public", "unencumbered software",
    "license identifier",
]
GAP = "[^A-Za-z0-9]+"
PARTS = "array<struct<dice: double, order: int, license: string, notice: string>>"


def word_pairs(text: str) -> list[str]:
    """The distinct pairs of neighbouring words of a template."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def anchor_of(text: str) -> str:
    """The first anchor among the word pairs of a template, or else its longest word pair."""
    pairs = word_pairs(text)
    if not pairs:
        raise ValueError(f"A licence template needs at least two words: {text!r}")
    return next((a for a in ANCHORS if a in pairs), max(pairs, key=len))


def window(text: str, anchor: str) -> str:
    """A pattern for as many words around ``anchor`` as the template has."""
    before, after = (len(part.split()) for part in " ".join(re.findall(r"[a-z0-9]+", text.lower())).split(anchor, 1))
    found = anchor.replace(" ", GAP)
    return rf"(?i)(?<![a-z0-9])(?:[a-z0-9]++{GAP}){{0,{before}}}{found}(?![a-z0-9])(?:{GAP}[a-z0-9]++){{0,{after}}}"


def neighbours(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    pair = lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1))
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0))), pair))


def scan_licenses(
    documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """Find the licence notices in every document.

    Reads ``doc_id`` and ``text``; other columns play no part. Each line is
    compared, and each paragraph of several lines (set off by blank lines).
    Returns one row per notice: ``doc_id``, ``passage`` (its number in the
    document, lines first), ``license``, ``dice`` and ``notice`` (the passage as
    written). The nearest template counts; of equally near ones, the first.

    Where a passage as a whole is not near enough, the words around each typical
    word pair are compared, as many as the template has; ``notice`` is then that
    part. A line that is near enough by itself is also reported within its paragraph.
    Documents without a notice have no row, nor have null and empty texts.
    Repeated rows give repeated notices. A template of fewer than two words is an error.
    """
    pairs = [(name, word_pairs(text)) for name, text in templates]
    anchors = list(dict.fromkeys(anchor_of(text) for _, text in templates))
    lines = F.split("text", r"\R")
    paragraphs = F.filter(F.split("text", r"\R\s*\R"), lambda p: p.rlike(r"\S\s*\R\s*\S"))
    normal = lambda text: F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))
    shares = threshold / (2 - threshold)
    smallest, largest = min(len(p) for _, p in pairs) * shares, max(len(p) for _, p in pairs) / shares

    def dice(own: Column, template: list[str]) -> Column:
        """Null where the sizes alone keep the coefficient under the threshold."""
        size, shared = len(template), F.array_intersect(own, F.array(*map(F.lit, template)))
        near = F.size(own).between(size * shares, size / shares)
        return F.when(near, 2 * F.size(shared) / (F.size(own) + size))

    # A passage near any template shares at least this part of its own pairs with it.
    known = F.size(F.filter("pairs", lambda p: p.isin(sorted({pair for _, own in pairs for pair in own}))))
    typical = F.exists("pairs", lambda p: p.isin(anchors))
    passages = (
        documents.select("doc_id", F.posexplode(F.concat(lines, paragraphs)).alias("passage", "notice"))
        .withColumn("words", pinned(F.split(normal("notice"), " ")))
        # Pairs may repeat, so only the lower bound holds for a count of words.
        .where(F.size("words") > smallest)
        .withColumn("pairs", pinned(neighbours(F.col("words"))))
        .withColumn("typical", typical)
        .withColumn("near", pinned(F.size("pairs").between(smallest, largest) & (known >= F.size("pairs") * shares - 1e-9)))
        .where("near or typical")
    )
    scores = [
        F.struct(dice(F.col("pairs"), own).alias("dice"), F.lit(-k).alias("order"), F.lit(name).alias("license"))
        for k, (name, own) in enumerate(pairs)
    ]

    def parts(anchor: str) -> Column:
        """The nearest template at each place of the anchor, with the words compared."""
        own = [(k, name, text) for k, (name, text) in enumerate(templates) if anchor_of(text) == anchor]
        if not own:
            return F.array().cast(PARTS)
        found = [F.regexp_extract_all("notice", F.lit(window(text, anchor)), F.lit(0)) for _, _, text in own]

        def nearest(texts: Column) -> Column:
            near = []
            for at, (k, name, _) in enumerate(own):
                text = texts.getField(str(at))
                score = dice(neighbours(F.split(normal(text), " ")), pairs[k][1])
                near.append(F.struct(score.alias("dice"), F.lit(-k).alias("order"), F.lit(name).alias("license"), text.alias("notice")))
            return F.array_max(F.array(*near))

        present = F.array_contains("pairs", anchor)
        return F.when(present, F.transform(F.arrays_zip(*found), nearest).cast(PARTS)).otherwise(F.array().cast(PARTS))

    # A part within one line belongs to that line and not to its paragraph.
    several = F.col("notice").rlike(r"\R")
    inner = F.filter(
        F.concat(*map(parts, anchors)), lambda p: (p.dice >= threshold) & (~several | p.notice.rlike(r"\R"))
    )
    whole = F.array(F.struct("best.dice", "best.order", "best.license", "notice")).cast(PARTS)
    return (
        passages.withColumn("best", pinned(F.when(F.col("near"), F.array_max(F.array(*scores)))))
        .withColumn("found", pinned(F.when(F.col("best.dice") >= threshold, whole).when(F.col("typical"), inner)))
        .select("doc_id", "passage", F.explode("found").alias("found"))
        .select("doc_id", "passage", "found.license", "found.dice", "found.notice")
    )
