"""Vendor-bill jobs as runnable plans over a folder of captured tables.

Each public function takes ``(spark, base)``: ``base`` holds one Parquet
file per input table.  Jobs whose work includes a write (objects, ledger,
metadata, manifest) perform it under the session's work folder and return
the written result read back.  The ``*_SQL`` constants state the same
results in plain SQL over the input tables, for cross-checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bills as B
from quarry.operators import catalogue as K
from quarry.session import work_dir
from quarry.sources.objects import write_objects
from quarry.sources.tables import METADATA_FIELDS, read_table


def _pages(spark, base):
    return read_table(spark, base, "bill_pages")


def extract_bills(spark: SparkSession, base: str) -> DataFrame:
    """Bill blocks of every page snapshot, twelve text fields each."""
    return B.extract_bills(_pages(spark, base))


def idle_cutoff(spark: SparkSession, base: str, k: int = 25) -> DataFrame:
    """Per feed, the snapshot round at which scrolling should have stopped."""
    return B.idle_cutoff(_pages(spark, base), k)


def recover_journal(spark: SparkSession, base: str) -> DataFrame:
    """Bills rebuilt from the JSON-lines journal, the last line per bill winning."""
    return B.recover_journal(read_table(spark, base, "bill_journal"))


def append_new(spark: SparkSession, base: str) -> DataFrame:
    """Prior manifest metadata plus bills first seen in this scrape."""
    existing = B.manifest_metadata(read_table(spark, base, "prior_manifest"))
    scraped = B.first_sighting(B.extract_bills(_pages(spark, base)))
    return B.append_new(existing, scraped)


def scraped_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Journal records plus first sightings of bills the journal lacks ('' for gaps)."""
    existing = B.blank_to_empty(B.recover_journal(read_table(spark, base, "bill_journal")))
    scraped = B.first_sighting(B.extract_bills(_pages(spark, base)))
    return B.append_new(existing, scraped)


def bill_scrape_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Recover the journal, parse snapshots, keep first sightings, append unseen
    bills and write the metadata table (Parquet) to ``out``."""
    out = out or work_dir(spark, "bill-metadata")
    scraped_metadata(spark, base).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def scan_blob_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Bills that already have a stored PDF, from the object-store listing."""
    return B.scan_blob_inventory(read_table(spark, base, "stored_objects"))


def id_table(spark: SparkSession, base: str, bill_type: str = "PO", spec: str = "1000-1100") -> DataFrame:
    """Ordered work table of an id range or list, flagged when already stored."""
    return B.id_table(spark, bill_type, spec, scan_blob_inventory(spark, base))


def validate_blobs(spark: SparkSession, base: str) -> DataFrame:
    """Verdict per download attempt: accepted, or the rejection reason."""
    return B.validate_blobs(read_table(spark, base, "pdf_attempts")).drop("error")


def bill_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Attempts and bills per (type, validation reason)."""
    return B.bill_reason_counts(B.validate_blobs(read_table(spark, base, "pdf_attempts")))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Bills attempted, succeeded and failed per type with a grand total."""
    return B.run_summary(B.validate_blobs(read_table(spark, base, "pdf_attempts")))


def pending_bills(
    spark: SparkSession,
    base: str,
    mode: str = "normal",
    explicit_ids: dict[str, list[int]] | None = None,
) -> DataFrame:
    """Bills whose PDF still needs downloading."""
    return B.pending_bills(
        spark,
        read_table(spark, base, "prior_manifest"),
        read_table(spark, base, "failure_ledger"),
        scan_blob_inventory(spark, base),
        mode,
        explicit_ids,
    )


def slice_work(
    spark: SparkSession, base: str, limit: int | None = None, batch_size: int = B.DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Pending bills ranked per type, capped and numbered into download batches."""
    return B.slice_work(pending_bills(spark, base), limit, batch_size)


def store_blobs(
    spark: SparkSession, base: str, root: str | None = None, url_base: str = B.DEFAULT_URL_BASE
) -> DataFrame:
    """Write every accepted PDF once at ``<type>/<bill_id>.pdf`` under ``root``
    and return its URL.  Rerunning writes the same keys."""
    root = root or work_dir(spark, "bill-pdfs")
    pdfs = B.accepted_pdfs(read_table(spark, base, "pdf_attempts")).select(
        "type", "bill_id", B.blob_key(F.col("type"), F.col("bill_id")).alias("key"), "content"
    )
    written = write_objects(spark, pdfs, root)
    urls = written.select(F.concat(F.lit(url_base.rstrip("/") + "/"), "key").alias("url"))
    return B.stored_now(read_table(spark, base, "pdf_attempts"), url_base).join(urls, "url", "left_semi").select(
        "type", "bill_id", "url"
    )


def update_failure_ledger(
    spark: SparkSession, base: str, run_time: str | None = None, out: str | None = None
) -> DataFrame:
    """Failed-download ledger after this run's attempts, written to ``out``."""
    out = out or work_dir(spark, "failure-ledger")
    ledger = B.update_failure_ledger(
        read_table(spark, base, "failure_ledger"),
        B.validate_blobs(read_table(spark, base, "pdf_attempts")),
        run_time,
    )
    ledger.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def merge_bill_manifest(
    spark: SparkSession,
    base: str,
    explicit_ids: dict[str, list[int]] | None = None,
    url_base: str = B.DEFAULT_URL_BASE,
) -> DataFrame:
    """Manifest rows for journal bills (and explicit ids) with their PDF URLs."""
    meta = B.recover_journal(read_table(spark, base, "bill_journal"))
    urls = B.stored_now(read_table(spark, base, "pdf_attempts"), url_base)
    return B.merge_bill_manifest(
        spark, meta, urls, read_table(spark, base, "prior_manifest"), explicit_ids, url_base
    )


def _write_manifest(spark: SparkSession, base: str, out: str, url_base: str) -> tuple[DataFrame, DataFrame]:
    """Write metadata, PDFs, manifest and its counts under ``out``; return the manifest and the stored bills."""
    meta = bill_scrape_job(spark, base, out=f"{out}/metadata")
    stored = store_blobs(spark, base, root=f"{out}/pdfs", url_base=url_base)
    manifest = B.merge_bill_manifest(
        spark, meta, stored, read_table(spark, base, "prior_manifest"), None, url_base
    )
    # Counted while the rows are written, so the manifest is not read again for it.
    counts = Observation("manifest")
    manifest.observe(
        counts,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("s3_url") != "").alias("with_url"),
        F.count_if(F.col("metadata").isNotNull()).alias("with_metadata"),
    ).write.mode("overwrite").json(f"{out}/manifest")
    spark.createDataFrame([counts.get]).write.mode("overwrite").json(f"{out}/manifest_counts")
    return spark.read.schema(manifest.schema).json(f"{out}/manifest"), stored


def bill_manifest_job(
    spark: SparkSession, base: str, out: str | None = None, url_base: str = B.DEFAULT_URL_BASE
) -> DataFrame:
    """Scrape metadata, store valid PDFs, merge URLs and write the manifest
    (JSON), with the number of its rows that have a URL and metadata."""
    return _write_manifest(spark, base, out or work_dir(spark, "bill-manifest"), url_base)[0]


def migration_report_job(
    spark: SparkSession, base: str, out: str | None = None, url_base: str = B.DEFAULT_URL_BASE
) -> DataFrame:
    """Run the migration from downloads to manifest and report every stage."""
    manifest, stored = _write_manifest(spark, base, out or work_dir(spark, "bill-migration"), url_base)
    return B.migration_report(B.validate_blobs(read_table(spark, base, "pdf_attempts")), stored, manifest)


def bill_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Whether every known bill has a manifest URL and a whole stored PDF."""
    return B.audit_bills(*[read_table(spark, base, t) for t in ("prior_manifest", "stored_objects", "failure_ledger")])


def invoice_check_job(spark: SparkSession, base: str) -> DataFrame:
    """How often every supplier invoice was billed."""
    return B.check_invoices(scraped_metadata(spark, base))


def vendor_master_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """One vendor directory from bills and card popups, written as Parquet to ``out``."""
    out = out or work_dir(spark, "vendors")
    offers = K.popup_offers(read_table(spark, base, "cards"))
    B.vendor_directory(scraped_metadata(spark, base), offers).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def bill_download_job(
    spark: SparkSession, base: str, out: str | None = None, url_base: str = B.DEFAULT_URL_BASE
) -> DataFrame:
    """Plan pending PDFs, validate attempts, store valid ones, update the ledger
    and report per-stage counts (planned, downloaded, stored, ledger)."""
    out = out or work_dir(spark, "bill-download")
    attempts = read_table(spark, base, "pdf_attempts")
    pending = pending_bills(spark, base)
    validated = B.validate_blobs(attempts)
    stored = store_blobs(spark, base, root=f"{out}/pdfs", url_base=url_base)
    ledger = update_failure_ledger(spark, base, out=f"{out}/ledger")
    outcomes = B.bill_outcomes(validated)
    stages = [
        pending.groupBy("type").agg(F.count(F.lit(1)).alias("total")).select(
            F.lit("planned").alias("stage"), "type", "total", F.col("total").alias("success")
        ),
        outcomes.groupBy("type").agg(
            F.count(F.lit(1)).alias("total"), F.count_if("succeeded").alias("success")
        ).select(F.lit("download").alias("stage"), "type", "total", "success"),
        stored.groupBy("type").agg(F.count(F.lit(1)).alias("total")).select(
            F.lit("store").alias("stage"), "type", "total", F.col("total").alias("success")
        ),
        ledger.groupBy("type").agg(F.count(F.lit(1)).alias("total")).select(
            F.lit("ledger").alias("stage"), "type", "total", F.lit(0).cast("bigint").alias("success")
        ),
    ]
    rows = stages[0]
    for s in stages[1:]:
        rows = rows.unionByName(s)
    return rows.select(
        "stage",
        "type",
        F.col("total").cast("bigint"),
        F.col("success").cast("bigint"),
        (F.col("total") - F.col("success")).cast("bigint").alias("failed"),
    )


# ------------------------------------------------------------------ SQL

_WS = r"[\s\x0b\x1c-\x1f\x85\pZ\x{2028}\x{2029}]"

_FLAT = rf"trim(regexp_replace(text, '{_WS}+', ' ', 'g'))"

# Bill blocks of every snapshot: split before each marker, keep blocks with a
# bill head whose number ends in digits.
EXTRACT_BILLS_SQL = rf"""
WITH flat AS (
  SELECT type, round,
         string_split(regexp_replace({_FLAT}, '((?:PO|WO) BILL NO\.)', chr(1) || '\1', 'g'), chr(1)) AS blocks
  FROM bill_pages
), blk AS (
  SELECT type, round, b.block, b.i
  FROM flat, unnest(list_zip(blocks, range(1, len(blocks) + 1))) AS u(b)
    CROSS JOIN LATERAL (SELECT u.b[1] AS block, u.b[2] AS i) AS b
), head AS (
  SELECT *, trim(regexp_extract(block, '(?:PO|WO) BILL NO\.(.+?)\| ?INVOICE NO\. ?(\S+)', 1)) AS bill_no,
         trim(regexp_extract(block, '(?:PO|WO) BILL NO\.(.+?)\| ?INVOICE NO\. ?(\S+)', 2)) AS invoice_no
  FROM blk WHERE regexp_matches(block, '(?:PO|WO) BILL NO\.(.+?)\| ?INVOICE NO\. ?(\S+)')
), ok AS (
  SELECT *, regexp_extract(bill_no, '(\d+)\s*$', 1) AS id_text FROM head
)
SELECT round,
       CAST(row_number() OVER (PARTITION BY type, round ORDER BY i) AS INTEGER) AS block_no,
       CAST(id_text AS BIGINT) AS bill_id, type, bill_no, invoice_no,
       trim(regexp_extract(block, 'VENDOR V (.+?) ENTITY ', 1)) AS vendor,
       trim(regexp_extract(block, 'ENTITY E (.+?) INVOICE DATE', 1)) AS entity,
       trim(regexp_extract(block, 'INVOICE DATE ([0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}})', 1)) AS invoice_date,
       trim(regexp_extract(block, 'ENTERED BY (.+?) LOCATION', 1)) AS entered_by,
       trim(regexp_extract(block, 'LOCATION \([0-9]+\) (.+?) ITEM CATEGORIES', 1)) AS location,
       trim(regexp_extract(block, 'ITEM CATEGORIES \([0-9]+\) (.+?) BILL/INVOICE STATUS', 1)) AS item_categories,
       trim(regexp_extract(block, 'TOTAL VALUE ₹ ?([0-9,.]+)', 1)) AS total_value,
       trim(regexp_extract(block, '(?:PO|WO) NOs: ?([0-9]+)', 1)) AS po_count
FROM ok WHERE id_text <> ''
"""

_FIELDS = ", ".join(METADATA_FIELDS)

FIRST_SIGHTING_SQL = rf"""
SELECT bill_id, type, {_FIELDS} FROM (
  SELECT *, row_number() OVER (PARTITION BY type, bill_id ORDER BY round, block_no) AS rn
  FROM ({EXTRACT_BILLS_SQL})
) WHERE rn = 1
"""

APPEND_NEW_SQL = rf"""
WITH existing AS (
  SELECT bill_id, type, {", ".join(f"metadata.{f} AS {f}" for f in METADATA_FIELDS)} FROM prior_manifest
), scraped AS ({FIRST_SIGHTING_SQL})
SELECT * FROM existing
UNION ALL
SELECT s.* FROM scraped s WHERE NOT EXISTS (
  SELECT 1 FROM existing e WHERE e.type = s.type AND e.bill_id = s.bill_id)
"""

RECOVER_JOURNAL_SQL = rf"""
WITH j AS (
  SELECT line_no, try_cast(line AS JSON) AS v FROM bill_journal
), recs AS (
  SELECT line_no, v->>'type' AS type, CAST(v->>'bill_id' AS BIGINT) AS bill_id,
         {", ".join(f"v->>'{f}' AS {f}" for f in METADATA_FIELDS)}
  FROM j
  WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.bill_id') IN ('BIGINT', 'UBIGINT')
)
SELECT bill_id, type, {_FIELDS} FROM (
  SELECT *, row_number() OVER (PARTITION BY type, bill_id ORDER BY line_no DESC) AS rn FROM recs
) WHERE rn = 1
"""

BILL_SCRAPE_JOB_SQL = rf"""
WITH existing AS (
  SELECT bill_id, type, {", ".join(f"coalesce({f}, '') AS {f}" for f in METADATA_FIELDS)}
  FROM ({RECOVER_JOURNAL_SQL})
), scraped AS ({FIRST_SIGHTING_SQL})
SELECT * FROM existing
UNION ALL
SELECT s.* FROM scraped s WHERE NOT EXISTS (
  SELECT 1 FROM existing e WHERE e.type IS NOT DISTINCT FROM s.type AND e.bill_id = s.bill_id)
"""

IDLE_CUTOFF_SQL = rf"""
WITH b AS ({EXTRACT_BILLS_SQL}),
firsts AS (SELECT type, bill_id, min(round) AS round FROM b GROUP BY ALL),
news AS (SELECT type, round, count(*) AS new FROM firsts GROUP BY ALL),
rounds AS (SELECT DISTINCT type, round FROM bill_pages),
per AS (
  SELECT r.type, r.round, coalesce(n.new, 0) AS new
  FROM rounds r LEFT JOIN news n USING (type, round)
),
flag AS (
  SELECT type, round,
    count(*) OVER w = $k AND sum(CASE WHEN new > 0 THEN 1 ELSE 0 END) OVER w = 0 AS ends_run
  FROM per
  WINDOW w AS (PARTITION BY type ORDER BY round ROWS BETWEEN $k - 1 PRECEDING AND CURRENT ROW)
)
SELECT type, CAST(min(CASE WHEN ends_run THEN round END) AS BIGINT) AS cutoff_round
FROM flag GROUP BY type
""".replace("$k", "25")

SCAN_BLOB_INVENTORY_SQL = r"""
SELECT DISTINCT upper(split_part(key, '/', 1)) AS type,
       CAST(replace(parts[len(parts)], '.pdf', '') AS BIGINT) AS bill_id
FROM (SELECT key, string_split(key, '/') AS parts FROM stored_objects)
WHERE split_part(key, '/', 1) IN ('po', 'wo')
  AND suffix(parts[len(parts)], '.pdf')
  AND regexp_full_match(replace(parts[len(parts)], '.pdf', ''), '[0-9]+')
  AND try_cast(replace(parts[len(parts)], '.pdf', '') AS BIGINT) IS NOT NULL
"""

_OK_SQL = "(status = 200 AND octet_length(content) >= 100 AND starts_with(hex(content), '255044462D'))"

RUN_SUMMARY_SQL = rf"""
WITH a AS (SELECT type, bill_id, bool_or({_OK_SQL}) AS ok FROM pdf_attempts GROUP BY ALL),
per AS (SELECT type, count(*) AS total, count(*) FILTER (WHERE ok) AS success FROM a GROUP BY type),
both_ AS (
  SELECT type, total, success FROM per
  UNION ALL
  SELECT NULL, coalesce(sum(total), 0), coalesce(sum(success), 0) FROM per
)
SELECT type, CAST(total AS BIGINT) AS total, CAST(success AS BIGINT) AS success,
       CAST(total - success AS BIGINT) AS failed,
       CASE WHEN total - success = 0 THEN 'OK' ELSE 'WARN' END AS status
FROM both_
"""

PENDING_BILLS_SQL = rf"""
SELECT DISTINCT type, bill_id FROM prior_manifest p
WHERE metadata IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({SCAN_BLOB_INVENTORY_SQL}) s WHERE s.type = p.type AND s.bill_id = p.bill_id)
"""

SLICE_WORK_SQL = rf"""
SELECT type, bill_id, rank, CAST(floor((rank - 1) / 200) AS BIGINT) AS batch_no FROM (
  SELECT type, bill_id, CAST(row_number() OVER (PARTITION BY type ORDER BY bill_id) AS BIGINT) AS rank
  FROM ({PENDING_BILLS_SQL})
)
"""

STORE_BLOBS_SQL = rf"""
SELECT DISTINCT type, bill_id, '{B.DEFAULT_URL_BASE}/' || lower(type) || '/' || CAST(bill_id AS VARCHAR) || '.pdf' AS url
FROM pdf_attempts WHERE {_OK_SQL}
"""

ID_TABLE_SQL = rf"""
SELECT CAST(r.range AS BIGINT) AS bill_id, CAST(r.range - 1000 AS INTEGER) AS ord,
       EXISTS (SELECT 1 FROM ({SCAN_BLOB_INVENTORY_SQL}) s WHERE s.type = 'PO' AND s.bill_id = r.range) AS stored
FROM range(1000, 1101) r
"""

_META_STRUCT_SQL = "CASE WHEN m.bill_id IS NULL THEN NULL ELSE {" + ", ".join(
    f"'{f}': m.{f}" for f in METADATA_FIELDS
) + "} END"


def _manifest_sql(metadata_sql: str) -> str:
    return rf"""
WITH m AS ({metadata_sql}),
now_ AS ({STORE_BLOBS_SQL}),
prev AS (SELECT type, bill_id, max(s3_url) AS url FROM prior_manifest WHERE s3_url <> '' GROUP BY ALL)
SELECT m.bill_id, m.type, coalesce(n.url, p.url, '') AS s3_url, {_META_STRUCT_SQL} AS metadata
FROM m LEFT JOIN now_ n ON n.type = m.type AND n.bill_id = m.bill_id
       LEFT JOIN prev p ON p.type = m.type AND p.bill_id = m.bill_id
"""


MERGE_BILL_MANIFEST_SQL = _manifest_sql(RECOVER_JOURNAL_SQL)
BILL_MANIFEST_JOB_SQL = _manifest_sql(BILL_SCRAPE_JOB_SQL)

# Verdict per distinct attempt.  The first 20 bytes of bad content are shown
# as a Python bytes literal: printable ASCII as is, backslash, the quote and
# tab, newline, carriage return escaped, anything else as \xNN; the literal
# is quoted with ' unless the bytes hold ' and no ".
VALIDATE_BLOBS_SQL = r"""
WITH a AS (
  SELECT DISTINCT type, bill_id, attempt, status, content FROM pdf_attempts
), h AS (
  SELECT *, left(hex(content), 40) AS h20, left(hex(content), 1000) AS h500 FROM a
), b AS (
  SELECT *,
    list_transform(range(0, len(h20) // 2),
      lambda i: (instr('0123456789ABCDEF', substr(h20, 2 * i + 1, 1)) - 1) * 16
           + instr('0123456789ABCDEF', substr(h20, 2 * i + 2, 1)) - 1) AS b20,
    list_transform(range(0, len(h500) // 2),
      lambda i: (instr('0123456789ABCDEF', substr(h500, 2 * i + 1, 1)) - 1) * 16
           + instr('0123456789ABCDEF', substr(h500, 2 * i + 2, 1)) - 1) AS b500
  FROM h
), l AS (
  SELECT *,
    ' ' || array_to_string(list_transform(b500, lambda x: format('{:02x}', CASE WHEN x BETWEEN 65 AND 90 THEN x + 32 ELSE x END)), ' ') || ' ' AS low,
    CASE WHEN list_contains(b20, 39) AND NOT list_contains(b20, 34) THEN '"' ELSE '''' END AS q
  FROM b
), lit AS (
  SELECT *, 'b' || q || array_to_string(list_transform(b20, lambda x:
      CASE WHEN x = 92 THEN '\\'
           WHEN x = ascii(q) THEN '\' || q
           WHEN x = 9 THEN '\t' WHEN x = 10 THEN '\n' WHEN x = 13 THEN '\r'
           WHEN x BETWEEN 32 AND 126 THEN chr(CAST(x AS INTEGER))
           ELSE '\x' || format('{:02x}', x) END), '') || q AS shown
  FROM l
)
SELECT type, bill_id, attempt,
  CASE WHEN status <> 200 THEN 'HTTP ' || CAST(status AS VARCHAR)
       WHEN content IS NULL OR octet_length(content) = 0 THEN 'Empty response'
       WHEN NOT starts_with(hex(content), '255044462D') THEN
         CASE WHEN contains(low, ' 3c 68 74 6d 6c ') OR contains(low, ' 3c 21 64 6f 63 74 79 70 65 ')
              THEN 'HTML error page returned instead of PDF'
              ELSE 'Bad magic bytes: ' || shown END
       WHEN octet_length(content) < 100 THEN 'Suspiciously small PDF (' || CAST(octet_length(content) AS VARCHAR) || ' bytes)'
       ELSE '' END AS reason
FROM lit
"""

VALIDATE_BLOBS_SQL = rf"""
SELECT type, bill_id, attempt, reason = '' AS ok, reason FROM ({VALIDATE_BLOBS_SQL})
"""

BILL_REASON_COUNTS_SQL = rf"""
SELECT type, reason, count(DISTINCT (bill_id, attempt)) AS attempts, count(DISTINCT bill_id) AS bills
FROM ({VALIDATE_BLOBS_SQL}) GROUP BY ALL
"""
