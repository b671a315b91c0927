"""Parts-catalogue jobs as runnable plans over a folder of captured tables.

Each public function takes ``(spark, base)``; ``base`` holds one Parquet
file per input table.  The decode-level jobs (tokens, dictionary, classes,
anchors, segments and per-segment attributes) expose the steps of the
parts extraction one by one; ``extract_parts`` composes them.  Jobs that
write (bundles, tables) do so under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import rpc
from quarry.functions.ranking import number_sorted
from quarry.operators import audit as A
from quarry.operators import captures as C
from quarry.operators import catalogue as K
from quarry.operators import decode as D
from quarry.operators import parts as P
from quarry.session import work_dir
from quarry.sources import records as R
from quarry.sources.keyed import merge_keyed
from quarry.sources.tables import read_table

PROFILE_OF_METHOD = {rpc.PARTS_METHOD: "parts", rpc.DETAIL_METHOD: "detail", rpc.LIST_METHOD: "list"}


def _captures(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "captures")


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "capture_catalog")


def _responses(spark: SparkSession, base: str, method: str | None = None) -> DataFrame:
    caps = _captures(spark, base)
    if method:
        caps = caps.where(rpc.payload_method(F.col("payload")) == method)
    return D.decoded_responses(caps)


# ------------------------------------------------------------ decode steps


def decode_responses(spark: SparkSession, base: str) -> DataFrame:
    """Every response shredded into rows: stream tokens (``part`` 'token'),
    string-table entries ('table', 1-based ``pos``) and tail items ('tail').
    Undecodable responses give one row with their ``error``.  Each response
    is decoded once and exploded once."""
    r = _responses(spark, base)
    item_t = "struct<part:string,pos:int,kind:string,i:bigint,d:double,s:string>"

    def tagged(col: str, part: str):
        return F.transform(
            col,
            lambda t: F.struct(F.lit(part).alias("part"), t["pos"].alias("pos"), t["kind"].alias("kind"),
                               t["i"].alias("i"), t["d"].alias("d"), t["s"].alias("s")),
        )

    table = F.transform(
        "table",
        lambda s, k: F.struct(F.lit("table").alias("part"), (k + 1).cast("int").alias("pos"), F.lit("string").alias("kind"),
                              F.lit(None).cast("bigint").alias("i"), F.lit(None).cast("double").alias("d"), s.alias("s")),
    )
    items = F.when(
        F.col("error").isNull(), F.concat(tagged("tokens", "token"), table, tagged("tail", "tail"))
    ).otherwise(F.array(F.lit(None).cast(item_t)))
    return r.select("batch", "stem", "error", F.explode_outer(items).alias("x")).select(
        "batch", "stem", "error", "x.part", "x.pos", "x.kind", "x.i", "x.d", "x.s"
    )


def decode_report(spark: SparkSession, base: str) -> DataFrame:
    """Per response: table and stream lengths, anchor counts, first tail
    items and warnings; undecodable responses with their error."""
    return D.decode_report(_with_method(spark, base), F.col("method"))


def _with_method(spark: SparkSession, base: str) -> DataFrame:
    caps = _captures(spark, base).withColumn("method", rpc.payload_method(F.col("payload")))
    return D.decoded_responses(caps, keep=("method",))


def classify_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Every string-table entry with its class under the profile of the
    response's method: detail and list responses have their own rules,
    all others are read as parts responses."""
    r = _with_method(spark, base)
    return D.classify_dictionary_rows(r, D.profile_of(F.col("method")))


def resolve_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Stream tokens with the string each table reference resolves to."""
    return D.resolve_token_rows(_responses(spark, base))


def find_anchors(spark: SparkSession, base: str) -> DataFrame:
    """Anchors of every response, one row each: the first reference to each
    display name in parts responses, and to each circuit string in indent
    detail responses."""
    r = D.with_classes(_with_method(spark, base), D.profile_of(F.col("method")))
    r = D.with_circuit_anchors(D.with_name_anchors(r, "_names"), "_circuits")
    is_detail = F.col("method") == rpc.DETAIL_METHOD
    kind = F.when(is_detail, F.lit("circuit")).otherwise(F.lit("display_name"))
    anchors = F.when(is_detail, F.col("_circuits")).otherwise(F.col("_names"))
    return r.select("batch", "stem", kind.alias("kind"), F.posexplode(anchors).alias("seq", "a")).select(
        "batch", "stem", "kind", F.col("seq").cast("int"), "a.pos", "a.key", "a.name"
    )


def _segment_tokens(segs: DataFrame) -> DataFrame:
    return segs.select("batch", "stem", "seq", F.col("pos").alias("anchor_pos"), F.explode("tokens").alias("t")).select(
        "batch", "stem", "seq", "anchor_pos", "t.pos", "t.kind", "t.i", "t.d", "t.s", "t.entry.ref", "t.entry.cls"
    )


def assign_segments(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of parts responses with the display-name anchor at or before
    them; tokens before the first anchor are dropped."""
    return _segment_tokens(P.part_segments(_responses(spark, base)))


def _part_segments(spark: SparkSession, base: str) -> DataFrame:
    return P.part_segments(_responses(spark, base))


def part_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Per part segment: ordered distinct images and vendors, first location
    and creator, vendor count."""
    s = _part_segments(spark, base)
    return s.select("batch", "stem", "seq", F.col("name").alias("display_name"), P.part_attributes(F.col("tokens")).alias("a")).select(
        "batch", "stem", "seq", "display_name", "a.*"
    )


def price_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Per part segment: last purchase (min) and market (max) price among
    unreferenced numbers over 100, 0.0 when none."""
    s = _part_segments(spark, base)
    return s.select("batch", "stem", "seq", F.col("name").alias("display_name"), P.price_envelope(F.col("tokens")).alias("p")).select(
        "batch", "stem", "seq", "display_name", "p.*"
    )


def purchase_quantity(spark: SparkSession, base: str) -> DataFrame:
    """Per part segment: the quantity of the first (price, zero, quantity) triple."""
    s = _part_segments(spark, base)
    return s.select("batch", "stem", "seq", F.col("name").alias("display_name"), P.purchase_quantity(F.col("tokens")).alias("purchase_qty"))


# ------------------------------------------------------------ extraction


def extract_parts(spark: SparkSession, base: str) -> DataFrame:
    """One part row per display-name anchor of every parts response, with
    identity, prices, quantity, vendors, images, location, creator and the
    category path of the response's catalog entry."""
    return P.extract_parts(_captures(spark, base), _catalog(spark, base))


def pattern_gap(spark: SparkSession, base: str) -> DataFrame:
    """Strict versus broad display-name patterns over all string tables of
    parts responses, against the extracted parts."""
    r = _responses(spark, base)
    dictionary = D.dictionary_rows(r)
    parts = P.parts_from_segments(P.part_segments(r))
    return A.pattern_gap(dictionary, parts)


# ------------------------------------------------------------ audit and merge


def _earlier(spark: SparkSession, base: str) -> DataFrame:
    """Parts of earlier final bundles, the highest merge tier."""
    missing = {"specifications": F.create_map().cast("map<string,string>")}
    return read_table(spark, base, "prior_parts").select(
        F.lit(A.TIER_FINAL).alias("tier"),
        "file",
        F.struct(F.lit("").alias("stem"), F.col("pos").cast("int").alias("seq")).alias("seq"),
        *[missing.get(c, F.col(c)).alias(c) for c in P.PART_COLUMNS],
    )


def _tiered(parts: DataFrame) -> DataFrame:
    """Parts with merge tier (batch or gap run), file and position."""
    return parts.select(
        F.when(A.is_gap_batch(F.col("batch")), F.lit(A.TIER_GAP)).otherwise(F.lit(A.TIER_BATCH)).alias("tier"),
        F.col("batch").alias("file"),
        F.struct("stem", "seq").alias("seq"),
        *[c for c in P.PART_COLUMNS],
    )


def coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Categories of the collection batches parsed below 70% of their
    advertised part count, with a gap of at least five parts.  Gap-fill
    batches are filtered out before decoding, at the scan."""
    caps = _captures(spark, base).where(~A.is_gap_batch(F.col("batch")) & P.may_hold_parts(F.col("payload")))
    return A.coverage_gaps(_catalog(spark, base), P.part_counts(D.decoded_responses(caps)))


def gap_report(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """Largest coverage gaps first, with totals over all gaps."""
    return A.gap_report(coverage_gaps(spark, base), n)


def remaining_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gap categories not yet re-captured by a gap-fill batch, with the
    leaf tiles that match them."""
    return A.remaining_gaps(coverage_gaps(spark, base), _catalog(spark, base), read_table(spark, base, "tiles"))


def merge_by_priority(spark: SparkSession, base: str) -> DataFrame:
    """One part per non-empty id: earlier final bundles before batch runs
    before gap runs, then file or batch name, then position."""
    return A.merge_by_priority(_earlier(spark, base).unionByName(_tiered(extract_parts(spark, base))))


def merge_counts(spark: SparkSession, base: str) -> DataFrame:
    """Parts after the merge and how many the gap runs added."""
    return A.merge_counts(merge_by_priority(spark, base))


def _write_bundles(spark: SparkSession, base: str, out: str, layout: str = "documents") -> DataFrame:
    parts = extract_parts(spark, base)
    R.write_records(parts, out, layout)
    return parts


def parts_catalogue_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Decode parts responses, extract one typed part per anchor with its
    category path, and write per-response documents and per-shard bundles
    (JSON) plus the parts table (Parquet) under ``out``."""
    out = out or work_dir(spark, "parts")
    parts = extract_parts(spark, base)
    parts.write.mode("overwrite").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    R.write_records(table, f"{out}/documents", "documents")
    R.write_records(table, f"{out}/bundles", "bundle")
    return table


def scan_bundles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Parts read back from the bundles the catalogue job writes, one row
    per record with its source file and position."""
    out = out or work_dir(spark, "parts-bundles")
    parts_catalogue_job(spark, base, out)
    return R.scan_bundles(spark, [f"{out}/bundles"])


def union_bundles(spark: SparkSession, base: str) -> DataFrame:
    """All per-response part documents unioned without dedup, with the grand
    total on every row. ``record_no`` counts the records in the order of batch,
    response and position."""
    out = work_dir(spark, "parts-union")
    parts_catalogue_job(spark, base, out)
    recs = R.scan_bundles(spark, [f"{out}/documents"]).select(
        F.get_json_object("record", "$.batch").alias("batch"), F.get_json_object("record", "$.stem").alias("stem"), "seq", "record"
    )
    recs = number_sorted(recs, ["batch", "stem", "seq"], f"{out}/numbered", "record_no")
    total = recs.agg(F.count(F.lit(1)).alias("total"))
    return recs.crossJoin(total)


def reconcile_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per response: parts extracted from it, records its document holds and
    the total the document declares, with their differences."""
    out = work_dir(spark, "parts-reconcile")
    parts = parts_catalogue_job(spark, base, out)
    return A.reconcile_counts(
        parts.select(F.concat_ws("/", "batch", "stem").alias("file")), R.document_totals(spark, f"{out}/documents")
    )


def conform_records(spark: SparkSession, base: str) -> DataFrame:
    """Bundled part records conformed to the typed parts table."""
    out = work_dir(spark, "parts-conform")
    parts_catalogue_job(spark, base, out)
    return R.conform_records(R.scan_bundles(spark, [f"{out}/bundles"]))


def parts_gap_fill_job(spark: SparkSession, base: str, out: str | None = None, table: str | None = None) -> DataFrame:
    """Audit coverage, write the gap manifest, its members and the remaining
    work list, then merge the extracted parts into the final parts table.

    ``table`` holds one part per id over all runs and is created from the
    earlier final bundles at first. Only the parts of it that gain or change
    an id are rewritten, so a second run over the same captures changes
    nothing. Returns the merged parts, also written as a bundle."""
    out = out or work_dir(spark, "parts-gap-fill")
    table = table or f"{out}/merged"
    extract_parts(spark, base).write.mode("overwrite").parquet(f"{out}/parts")
    parts = spark.read.parquet(f"{out}/parts")
    counts = parts.groupBy("batch", "stem").agg(F.count(F.lit(1)).alias("parts"))
    gaps = A.coverage_gaps(_catalog(spark, base), counts)
    gaps.write.mode("overwrite").json(f"{out}/gap_manifest")
    gaps = spark.read.schema(gaps.schema).json(f"{out}/gap_manifest")
    A.gap_members(gaps, _catalog(spark, base)).write.mode("overwrite").json(f"{out}/gap_members")
    A.remaining_gaps(gaps, _catalog(spark, base), read_table(spark, base, "tiles")).write.mode("overwrite").json(
        f"{out}/remaining"
    )
    for rows in (_earlier(spark, base), _tiered(parts)):
        merged = merge_keyed(rows.where("id != ''"), table, ["id"], ["tier", "file", "seq"])
    R.write_records(merged.drop("tier", "file", "seq"), f"{out}/merged_bundle", "bundle", doc_keys=(), order=("id",))
    return merged


def parts_refresh_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Put good replays into the capture table, extract their parts again and
    report what changed. Writes the refreshed captures and the new parts table
    under ``out``; only refreshed responses are decoded a second time."""
    out = out or work_dir(spark, "parts-refresh")
    captures = _captures(spark, base)
    C.refresh_captures(captures, read_table(spark, base, "replays")).write.mode("overwrite").parquet(f"{out}/captures")
    renewed = spark.read.parquet(f"{out}/captures").where("ok")
    extract_parts(spark, base).write.mode("overwrite").parquet(f"{out}/old_parts")
    old = spark.read.parquet(f"{out}/old_parts")
    kept = old.join(renewed.select("batch", "stem"), ["batch", "stem"], "left_anti")
    kept.unionByName(P.extract_parts(renewed, _catalog(spark, base))).write.mode("overwrite").parquet(f"{out}/parts")
    return A.changed_parts(old, spark.read.parquet(f"{out}/parts"))


def catalogue_check_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Which advertised categories are complete, partly collected or never
    captured; those to collect again are also written to ``out``."""
    out = out or work_dir(spark, "catalogue-check")
    columns = ["id", "category_path"]
    parts = read_table(spark, base, "prior_parts").select(*columns).union(extract_parts(spark, base).select(*columns))
    A.check_catalogue(read_table(spark, base, "tiles"), _catalog(spark, base), parts).write.mode("overwrite").parquet(f"{out}/check")
    checked = spark.read.parquet(f"{out}/check")
    checked.where("state != 'complete'").write.mode("overwrite").json(f"{out}/to_collect")
    return checked


def parts_table_load(spark: SparkSession, base: str, target: str | None = None, mode: str = "recreate") -> DataFrame:
    """Merged parts conformed and loaded into the typed parts table with
    surrogate import ids, load time, source file and leftover keys."""
    out = work_dir(spark, "parts-load")
    merged = parts_gap_fill_job(spark, base, f"{out}/gap-fill")
    records = R.scan_bundles(spark, [f"{out}/gap-fill/merged_bundle"])
    typed = R.conform_records(records)
    return R.load_table(spark, typed, target or f"{out}/table", mode)


def load_table(spark: SparkSession, base: str) -> DataFrame:
    """Extracted parts loaded into a fresh typed table, then appended again:
    import ids keep rising and every row is stamped."""
    out = work_dir(spark, "parts-table")
    parts_catalogue_job(spark, base, f"{out}/job")
    R.conform_records(R.scan_bundles(spark, [f"{out}/job/bundles"])).write.parquet(f"{out}/typed")
    typed = spark.read.parquet(f"{out}/typed")
    target = f"{out}/table"
    R.load_table(spark, typed, target, "create")
    return R.load_table(spark, typed, target, "append")


def write_records(spark: SparkSession, base: str) -> DataFrame:
    """Parts written as JSON lines, per-response documents and bundles,
    then read back as lines: one row per written record and layout."""
    out = work_dir(spark, "parts-records")
    parts = extract_parts(spark, base)
    parts.write.mode("overwrite").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    for layout in R.LAYOUTS:
        R.write_records(table, f"{out}/{layout}", layout)
    lines = spark.read.schema(table.schema).json(f"{out}/lines").select(F.lit("lines").alias("layout"), "id", "display_name")
    docs = R.scan_bundles(spark, [f"{out}/documents"]).select(
        F.lit("documents").alias("layout"),
        F.get_json_object("record", "$.id").alias("id"),
        F.get_json_object("record", "$.display_name").alias("display_name"),
    )
    bundles = R.scan_bundles(spark, [f"{out}/bundle"]).select(
        F.lit("bundle").alias("layout"),
        F.get_json_object("record", "$.id").alias("id"),
        F.get_json_object("record", "$.display_name").alias("display_name"),
    )
    return lines.unionByName(docs).unionByName(bundles)


def cross_reference(spark: SparkSession, base: str) -> DataFrame:
    """RPC-extracted parts beside the first rendered card of the same display name."""
    return K.cross_reference(extract_parts(spark, base), read_table(spark, base, "cards"))
