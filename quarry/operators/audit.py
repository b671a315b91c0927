"""Audits and merges over extracted parts: coverage against advertised
category counts, the gap work list, what is left to re-capture, the
priority merge of final, batch and gap extractions, bundle reconciliation
and the recall of the display-name pattern.

Every aggregate here is keyed (category, id, file) and partially combined
before its shuffle, so a hot key costs one row per map task, not one row
per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.classify import DISPLAY_NAME_RE
from quarry.functions.text import collapse_ws, strip_ws
from quarry.operators.catalogue import profile_tiles

COVERAGE_THRESHOLD = 0.70
MIN_GAP = 5

# Extraction tiers of the merge, highest priority first.
TIER_FINAL, TIER_BATCH, TIER_GAP = 0, 1, 2

BROAD_NAME_RE = r"(?U)^[^(]+\(.*\).*\.\d+$"


def expected_parts(label: Column) -> Column:
    """Advertised part count of a category label ('N Parts'), else 0."""
    n = F.regexp_extract(F.lower(label), r"(?U)(\d+)\s+parts?", 1)
    return F.coalesce(F.nullif(n, F.lit("")).try_cast("bigint"), F.lit(0).cast("bigint"))


def normalised_label(label: Column) -> Column:
    """Lower-cased label with white space collapsed, for matching."""
    return F.lower(collapse_ws(label))


def is_gap_batch(batch: Column) -> Column:
    return batch.contains("gap")


def parsed_per_category(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parts parsed per category label, from the ``parts`` of every response
    (``batch``, ``stem``).  Each response counts under the category of the last
    catalog entry of its own batch naming its stem."""
    last_entry = catalog.groupBy("batch", F.col("dump").alias("stem")).agg(
        F.max_by("category", "ord").alias("category")
    )
    return (
        counts.join(last_entry, ["batch", "stem"])
        .where(F.col("category").isNotNull() & (F.col("category") != ""))
        .groupBy("category")
        .agg(F.sum("parts").alias("parsed"))
    )


def coverage_gaps(
    catalog: DataFrame,
    counts: DataFrame,
    threshold: float = COVERAGE_THRESHOLD,
    min_gap: int = MIN_GAP,
) -> DataFrame:
    """Under-extracted categories of the collection batches.

    Per non-empty category label of the catalog: expected (from the label),
    parsed (parts of responses filed under it, duplicates counted), rpcs
    (catalog entries), how many entity ids and batches they name, and the first
    catalog position (batch, ord) for stable ordering.  Keeps expected > 0,
    coverage below ``threshold`` and gap >= ``min_gap``.  Gap-fill batches are
    left out, as they are what the audit plans.  ``counts`` gives the ``parts``
    of every response.
    """
    entries = catalog.where(
        ~is_gap_batch(F.col("batch")) & F.col("category").isNotNull() & (F.col("category") != "")
    )
    per_cat = entries.groupBy("category").agg(
        F.count(F.lit(1)).alias("rpcs"),
        F.count_distinct("entity_id").alias("entities"),
        F.count_distinct("batch").alias("batches"),
        F.min(F.struct("batch", "ord")).alias("first_seen"),
    )
    parsed = parsed_per_category(counts.where(~is_gap_batch(F.col("batch"))), entries)
    g = per_cat.join(parsed, "category", "left").select(
        "category",
        expected_parts(F.col("category")).alias("expected"),
        F.coalesce("parsed", F.lit(0)).cast("bigint").alias("parsed"),
        F.col("rpcs").cast("bigint").alias("rpcs"),
        "entities",
        "batches",
        "first_seen",
    )
    # Coverage rounded half-up to three places with integer arithmetic.
    cov = F.floor((F.col("parsed") * 2000 + F.col("expected")) / (F.col("expected") * 2)) / 1000
    return (
        g.where((F.col("expected") > 0) & (F.col("parsed") < F.col("expected") * F.lit(threshold)))
        .withColumn("coverage", F.when(F.col("expected") > 0, cov).cast("double"))
        .withColumn("gap", F.col("expected") - F.col("parsed"))
        .where(F.col("gap") >= min_gap)
        .select(
            "category", "expected", "parsed", "rpcs", "coverage", "gap", "entities", "batches",
            F.col("first_seen.batch").alias("first_batch"), F.col("first_seen.ord").alias("first_ord"),
        )
    )


def gap_members(gaps: DataFrame, catalog: DataFrame) -> DataFrame:
    """The entity ids to request again for each gap category, one row each."""
    entries = catalog.where(~is_gap_batch(F.col("batch")) & F.col("entity_id").isNotNull())
    return entries.select("category", "entity_id", "batch").distinct().join(gaps.select("category"), "category", "left_semi")


def gap_report(gaps: DataFrame, n: int | None = None) -> DataFrame:
    """Largest gaps first (ties by first catalog appearance), each carrying
    the totals over all gaps; only the first ``n`` if given."""
    totals = gaps.agg(
        F.count(F.lit(1)).alias("categories"),
        F.coalesce(F.sum("expected"), F.lit(0)).cast("bigint").alias("total_expected"),
        F.coalesce(F.sum("parsed"), F.lit(0)).cast("bigint").alias("total_parsed"),
        F.coalesce(F.sum("gap"), F.lit(0)).cast("bigint").alias("total_gap"),
    )
    # Only the distinct gap sizes are counted up in one task.
    larger = Window.orderBy(F.desc("gap")).rowsBetween(Window.unboundedPreceding, -1)
    before = gaps.groupBy("gap").count().select("gap", F.coalesce(F.sum("count").over(larger), F.lit(0)).alias("before"))
    equal = Window.partitionBy("gap").orderBy("first_batch", "first_ord", "category")
    ranked = gaps.join(before, "gap").withColumn("rank", (F.row_number().over(equal) + F.col("before")).cast("int"))
    top = ranked.where(F.col("rank") <= n) if n else ranked
    return top.crossJoin(F.broadcast(totals)).orderBy("rank").select(
        "rank", "category", "expected", "parsed", "gap", "coverage",
        "categories", "total_expected", "total_parsed", "total_gap",
    )


def remaining_gaps(gaps: DataFrame, catalog: DataFrame, tiles: DataFrame) -> DataFrame:
    """Gap categories no gap-fill batch has captured yet, with the leaf
    tiles whose normalised label matches (count and first by run, pos)."""
    recaptured = (
        catalog.where(is_gap_batch(F.col("batch")) & F.col("category").isNotNull())
        .select(normalised_label(F.col("category")).alias("key"))
        .distinct()
    )
    open_gaps = gaps.withColumn("key", normalised_label(F.col("category"))).join(recaptured, "key", "left_anti")
    leaves = (
        profile_tiles(tiles)
        .where("is_leaf")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("tiles"), F.min(F.struct("run", "pos")).alias("first_tile"))
    )
    return open_gaps.join(leaves, "key", "left").select(
        "category",
        "key",
        "expected",
        "parsed",
        "gap",
        F.coalesce("tiles", F.lit(0)).cast("bigint").alias("matching_tiles"),
        F.col("first_tile.run").alias("tile_run"),
        F.col("first_tile.pos").alias("tile_pos"),
    )


def merge_by_priority(records: DataFrame, key: str = "id") -> DataFrame:
    """One record per non-empty ``key``: the lowest (tier, file, seq) wins.

    ``records`` carries ``tier`` (0 final, 1 batch, 2 gap), ``file`` and
    ``seq`` (position within the file).  ``min_by`` is combined map-side,
    so a key repeated across many files is reduced before the shuffle.
    """
    order = F.struct("tier", "file", "seq")
    cols = [c for c in records.columns]
    won = (
        records.where(F.col(key).isNotNull() & (F.col(key) != ""))
        .groupBy(key)
        .agg(F.min_by(F.struct(*cols), order).alias("w"))
    )
    return won.select("w.*")


def merge_counts(merged: DataFrame) -> DataFrame:
    """Total merged records and how many came first from a gap-fill run."""
    return merged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("tier") == TIER_GAP).alias("gap_added"),
        F.count_if(F.col("tier") != TIER_GAP).alias("existing"),
    )


def changed_parts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every part id of two extractions, with its prices and quantity in both and whether they changed.

    The first row per id by batch, stem and position counts on each side. Ids
    that are null or empty are left out.
    """
    values = ("price_last_purchase", "price_market", "purchase_qty")

    def side(parts: DataFrame, name: str) -> DataFrame:
        first = parts.where("id != ''").groupBy("id").agg(F.min_by(F.struct(*values), F.struct("batch", "stem", "seq")).alias(name))
        return first.withColumn(f"has_{name}", F.lit(True))

    both = side(old, "old").join(side(new, "new"), "id", "full_outer")
    change = (
        F.when(F.col("has_old").isNull(), "added").when(F.col("has_new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed").otherwise("same")
    )
    pairs = [F.col(f"{name}.{v}").alias(f"{name}_{v}") for v in values for name in ("old", "new")]
    return both.select("id", change.alias("change"), *pairs)


def check_catalogue(tiles: DataFrame, catalog: DataFrame, parts: DataFrame) -> DataFrame:
    """How far each advertised category has been collected.

    ``parts`` has ``id`` and ``category_path``; a part counts once in each
    category that any of its rows ends in. Categories compare by their
    normalised label; those without a leaf tile are left out.
    """
    leaves = profile_tiles(tiles).where("is_leaf").groupBy("key").agg(F.max("expected").alias("expected"))
    asked = catalog.groupBy(normalised_label(F.col("category")).alias("key")).agg(F.count(F.lit(1)).alias("requests"))
    category = F.try_element_at("category_path", F.lit(-1))
    found = parts.where("id != ''").select(normalised_label(category).alias("key"), "id").distinct()
    found = found.groupBy("key").agg(F.count(F.lit(1)).alias("found"))
    counts = leaves.join(asked, "key", "left").join(found, "key", "left").fillna(0, ["requests", "found"])
    state = (
        F.when((F.col("requests") == 0) & (F.col("found") == 0), "uncaptured")
        .when(F.col("found") < F.col("expected"), "partial").otherwise("complete")
    )
    missing = F.greatest(F.col("expected") - F.col("found"), F.lit(0)).alias("missing")
    return counts.select("key", "expected", "requests", "found", missing, state.alias("state"))


def reconcile_counts(parsed: DataFrame, bundles: DataFrame) -> DataFrame:
    """Per bundle file: records parsed for it, records it holds and the total
    it declares, with their three differences.

    ``parsed`` has one row per extracted record with ``file``; ``bundles``
    one row per bundle with ``file``, its declared ``total`` and the number
    of records it ``held``.  Bundles of a file are summed.
    """
    p = parsed.groupBy("file").agg(F.count(F.lit(1)).alias("parsed"))
    b = bundles.groupBy("file").agg(F.sum("total").alias("declared"), F.sum("held").alias("held"))
    return p.join(b, "file", "full_outer").select(
        "file",
        F.coalesce("parsed", F.lit(0)).cast("bigint").alias("parsed"),
        F.col("held").cast("bigint").alias("held"),
        F.col("declared").cast("bigint").alias("declared"),
        (F.coalesce("parsed", F.lit(0)) - F.col("held")).cast("bigint").alias("parsed_minus_held"),
        (F.col("held") - F.col("declared")).cast("bigint").alias("held_minus_declared"),
        (F.coalesce("parsed", F.lit(0)) - F.col("declared")).cast("bigint").alias("parsed_minus_declared"),
    )


def pattern_gap(dictionary: DataFrame, parts: DataFrame) -> DataFrame:
    """What a looser display-name pattern would recover.

    Over every string-table entry (trimmed): strict and broad matches, broad
    minus strict, strict names missing from the extracted parts, and broad
    but not strict names missing from them.  One row per set and name.  Both
    inputs are read once, since each may be a whole decode.
    """
    name = F.col("name")
    strict, broad = name.rlike(DISPLAY_NAME_RE), name.rlike(BROAD_NAME_RE)
    listed = dictionary.select(strip_ws(F.col("value")).alias("name"), F.lit(False).alias("extracted")).where(strict | broad)
    seen = (
        listed.union(parts.select("display_name", F.lit(True)))
        .groupBy("name")
        .agg(F.max("extracted").alias("extracted"), F.min("extracted").alias("only_extracted"))
        .where(~F.col("only_extracted"))
    )
    missing = ~F.col("extracted")
    sets = {
        "strict": strict,
        "broad": broad,
        "broad_not_strict": broad & ~strict,
        "strict_not_extracted": strict & missing,
        "broad_not_strict_not_extracted": broad & ~strict & missing,
    }
    labels = F.array_compact(F.array(*[F.when(holds, F.lit(label)) for label, holds in sets.items()]))
    return seen.select(F.explode(labels).alias("set"), "name")
