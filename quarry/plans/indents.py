"""Indent (material requisition) jobs as runnable plans over a folder of
captured tables.

Each public function takes ``(spark, base)``.  Detail responses give
requisition lines; list responses give indent ids, page summaries and the
work list of detail requests still to make.  Jobs that write do so under
the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import rpc
from quarry.operators import captures as C
from quarry.operators import decode as D
from quarry.operators import indents as I
from quarry.session import work_dir
from quarry.sources import records as R
from quarry.sources.tables import read_table


def _captures(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "captures")


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "captures")


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "capture_catalog")


def _detail_responses(spark: SparkSession, base: str) -> DataFrame:
    return D.decoded_responses(I.detail_captures(_raw(spark, base), _catalog(spark, base)))


def _list_responses(spark: SparkSession, base: str) -> DataFrame:
    return D.decoded_responses(I.list_captures(_raw(spark, base), _catalog(spark, base)))


def circuit_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every circuit string of every response body, split into system,
    part, supply type, four quantities, remarks and two dates."""
    return I.circuit_lines(read_table(spark, base, "captures"))


def assign_overlapping_segments(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of detail responses with every circuit segment they fall in:
    five tokens before each anchor up to the next, so segments overlap."""
    segs = I.indent_segments(_detail_responses(spark, base))
    return segs.select("batch", "stem", "seq", F.col("pos").alias("anchor_pos"), F.explode("tokens").alias("t")).select(
        "batch", "stem", "seq", "anchor_pos", "t.pos", "t.kind", "t.i", "t.d", "t.s", "t.entry.ref", "t.entry.cls"
    )


def indent_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Per circuit segment: ordered distinct reference lists and the first
    unit, vendor, location, status, supply type and two categories."""
    segs = I.indent_segments(_detail_responses(spark, base))
    return segs.select("batch", "stem", "seq", F.col("raw").alias("circuit_raw"), I.indent_attributes(F.col("tokens")).alias("a")).select(
        "batch", "stem", "seq", "circuit_raw", "a.*"
    )


def reconcile_tax(spark: SparkSession, base: str) -> DataFrame:
    """Per circuit segment: its unlabelled numbers and the net amount, tax
    and total found among them, with the tier that found them."""
    segs = I.indent_segments(_detail_responses(spark, base))
    s = segs.select("batch", "stem", "seq", F.col("raw").alias("circuit_raw"), I.amounts(F.col("tokens"), F.col("n_table")).alias("amounts"))
    return I.with_tax(s)


def extract_indent_lines(spark: SparkSession, base: str) -> DataFrame:
    """One requisition line per circuit anchor of every detail response,
    with circuit fields, attributes, tax and indent id; responses without
    anchors fall back to their circuit strings."""
    return I.lines_from_responses(_detail_responses(spark, base), _raw(spark, base), _catalog(spark, base))


def list_ids(spark: SparkSession, base: str) -> DataFrame:
    """Indent ids of every list response, one row each, in stream order."""
    d = I.with_list_ids(_list_responses(spark, base))
    # The outer form stops Catalyst from inferring a filter on the id array
    # and pushing it, with the whole decode expression, below the decode.
    return d.select("batch", "stem", F.posexplode_outer("indent_ids").alias("seq", "indent_id")).where(
        F.col("indent_id").isNotNull()
    )


def list_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per list response: references, categories, vendors, dates, ids and counts."""
    return I.list_summary(_list_responses(spark, base))


def _request_headers(spark: SparkSession, base: str) -> DataFrame:
    """Header strings for new detail requests: those of the first captured
    detail request, else of the first list request (service and method of
    the detail call)."""
    req = C.request_table(read_table(spark, base, "captures")).where(F.col("base_url").isNotNull())
    pick = req.where(F.col("method").isin(rpc.DETAIL_METHOD, rpc.LIST_METHOD)).agg(
        F.min_by(
            F.struct("base_url", "permutation", "service"),
            F.struct((F.col("method") != rpc.DETAIL_METHOD).alias("not_detail"), "batch", "stem"),
        ).alias("h")
    )
    return pick.where(F.col("h").isNotNull()).select("h.*")


def detail_worklist(spark: SparkSession, base: str) -> DataFrame:
    """Listed indent ids with no detail capture yet, ascending, as new
    catalog rows with encoded id and request text."""
    listed = list_ids(spark, base)
    return I.detail_worklist(listed, _catalog(spark, base), _request_headers(spark, base))


def indent_detail_planning_job(spark: SparkSession, base: str, out: str | None = None, page_size: int = 100) -> DataFrame:
    """Plan the next collection: requests for the list pages still missing and
    detail requests for listed ids without details, written as catalog rows."""
    out = out or work_dir(spark, "indent-plan")
    pages = C.missing_pages(_catalog(spark, base), page_size)
    I.list_requests(pages, _request_headers(spark, base), page_size).write.mode("overwrite").parquet(f"{out}/missing_pages")
    work = detail_worklist(spark, base)
    work.write.mode("overwrite").parquet(f"{out}/detail_requests")
    return spark.read.parquet(f"{out}/detail_requests")


def indent_lines_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Extract requisition lines, write them as Parquet, per-response
    documents and bundles, and return the written lines."""
    out = out or work_dir(spark, "indent-lines")
    extract_indent_lines(spark, base).write.mode("overwrite").parquet(f"{out}/table")
    lines = spark.read.parquet(f"{out}/table")
    R.write_records(lines, f"{out}/documents", "documents")
    R.write_records(lines, f"{out}/bundles", "bundle")
    return lines


def indent_status_job(spark: SparkSession, base: str) -> DataFrame:
    """The current state of every indent."""
    return I.indent_status(extract_indent_lines(spark, base))


def open_materials_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """What indents still wait for, written as Parquet to ``out``."""
    out = out or work_dir(spark, "open-materials")
    I.open_materials(extract_indent_lines(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def indent_load_job(spark: SparkSession, base: str, target: str | None = None, mode: str = "recreate") -> DataFrame:
    """Bundled indent lines conformed and loaded into the typed indent table
    with import id, load time, source file and leftover keys."""
    out = work_dir(spark, "indent-load")
    indent_lines_job(spark, base, f"{out}/job")
    records = R.scan_bundles(spark, [f"{out}/job/bundles"])
    typed = R.conform_records(
        records, text=R.INDENT_TEXT, doubles=R.INDENT_DOUBLE, ints=(), lists=R.INDENT_LIST, dicts=(), drop_private=True
    )
    return R.load_table(spark, typed, target or f"{out}/table", mode)


# ------------------------------------------------------------------ SQL

# Circuit strings of every body: JSON string literals with four or more
# delimiters, split by position.
CIRCUIT_LINES_SQL = r"""
WITH m AS (
  SELECT batch, stem, unnest(regexp_extract_all(coalesce(body, ''), '"(?:[^"\\]|\\.)*"')) AS lit FROM captures
), l AS (
  SELECT DISTINCT batch, stem, json_extract_string(lit, '$') AS circuit_raw FROM m WHERE json_valid(lit)
), c AS (
  SELECT *, string_split(circuit_raw, '#~#') AS f FROM l WHERE len(string_split(circuit_raw, '#~#')) - 1 >= 4
)
SELECT batch, stem, circuit_raw,
       nullif(regexp_replace(f[1], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS circuit_system,
       nullif(regexp_replace(f[2], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS circuit_part_name,
       nullif(regexp_replace(f[3], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS supply_type,
       CASE WHEN regexp_full_match(trim(f[6]), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f[6]) AS DOUBLE) END AS indent_qty,
       CASE WHEN regexp_full_match(trim(f[7]), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f[7]) AS DOUBLE) END AS approved_qty,
       CASE WHEN regexp_full_match(trim(f[8]), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f[8]) AS DOUBLE) END AS dispatched_qty,
       CASE WHEN regexp_full_match(trim(f[9]), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(trim(f[9]) AS DOUBLE) END AS remaining_qty,
       nullif(regexp_replace(f[11], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS remarks,
       nullif(regexp_replace(f[12], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS indent_date,
       nullif(regexp_replace(f[13], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS required_date
FROM c
"""
