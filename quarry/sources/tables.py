"""Typed readers for the captured input tables.

Every table is read with an explicit schema so that no job depends on
inference, and so that column pruning and filter pushdown reach the Parquet
scan.  ``base`` is a folder holding one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

METADATA_FIELDS = (
    "bill_no",
    "invoice_no",
    "vendor",
    "entity",
    "invoice_date",
    "entered_by",
    "location",
    "item_categories",
    "total_value",
    "po_count",
)

_METADATA_STRUCT = "struct<" + ",".join(f"{f}:string" for f in METADATA_FIELDS) + ">"

SCHEMAS: dict[str, str] = {
    "traffic": (
        "run string, ord bigint, http_method string, url string, payload string, "
        "status int, body string, captured_at_ms bigint, folder string, category string"
    ),
    "captures": "batch string, stem string, payload string, body string",
    "capture_catalog": (
        "batch string, ord bigint, dump string, payload string, captured_at_ms bigint, "
        "url string, entity_id string, folder string, category string, method string, "
        "indent_id string, offset int, source string"
    ),
    "replays": "batch string, stem string, ord bigint, status int, body string",
    "tiles": "run string, pos bigint, label string, css_class string",
    "cards": (
        "run string, folder_path string, pos bigint, text string, "
        "by_class map<string,string>, popup_link string, popup_text string"
    ),
    "bill_pages": "type string, round bigint, text string",
    "pdf_attempts": (
        "type string, bill_id bigint, attempt int, status int, content binary, error string"
    ),
    "stored_objects": "key string, size bigint, last_modified timestamp",
    "prior_manifest": f"bill_id bigint, type string, s3_url string, metadata {_METADATA_STRUCT}",
    "failure_ledger": "type string, bill_id bigint, error string, timestamp string",
    "bill_journal": "line_no bigint, line string",
    "pages": "page_id bigint, url string, html string",
    "prior_parts": (
        "file string, pos bigint, id string, display_name string, brand string, model string, "
        "price_last_purchase double, price_market double, purchase_qty int, vendor_count int, images array<string>, "
        "vendors array<string>, location string, category_path array<string>, created_by string"
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def metadata_struct_type() -> str:
    return _METADATA_STRUCT
