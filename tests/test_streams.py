"""The bill stream equals the batch first sightings, also after a restart."""

from __future__ import annotations

import tempfile
from quarry.operators import captures as C
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming import feeds


def test_stored_bills_are_unique_in_any_order(spark):
    """Files in any order, a repeated file and a restart leave the earliest sighting of each bill."""
    base, out = (tempfile.mkdtemp(prefix="quarry-stream-test-") for _ in range(2))
    page = "{} BILL NO. X/{} | INVOICE NO. {} VENDOR V {} ENTITY E INVOICE DATE"

    def add(*pages):
        rows = [(t, r, page.format(t, bill, r, vendor)) for t, r, bill, vendor in pages]
        spark.createDataFrame(rows, "type string, round long, text string").coalesce(1).write.mode("append").parquet(
            f"{base}/bill_pages.parquet"
        )
        feeds.stream_bills(spark, base, f"{out}/bills", f"{out}/checkpoint", files_per_batch=1)
        stored = spark.read.parquet(f"{out}/bills").orderBy("type", "bill_id").select("type", "bill_id", "vendor")
        return [tuple(r) for r in stored.collect()]

    assert add(("PO", 5, 1, "late"), ("WO", 5, 1, "other")) == [("PO", 1, "late"), ("WO", 1, "other")]
    assert add(("PO", 2, 1, "early"), ("PO", 9, 2, "new")) == [("PO", 1, "early"), ("PO", 2, "new"), ("WO", 1, "other")]
    assert add(("PO", 5, 1, "late"), ("PO", 2, 1, "early")) == [("PO", 1, "early"), ("PO", 2, "new"), ("WO", 1, "other")]


def test_captured_calls_come_once_and_not_from_earlier_runs(spark):
    """Copies over several files, a restart, and requests that earlier runs captured."""
    base, out = (tempfile.mkdtemp(prefix="quarry-stream-test-") for _ in range(2))

    def request(entity: int) -> str:
        return f"7|0|5|https://a.test/|HASH|svc|{C.rpc.PARTS_METHOD}|{entity}|1|2|3|4|"

    def write(name, rows, columns):
        spark.createDataFrame(rows, SCHEMAS[name]).select(*columns).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")

    def call(ord_, entity, status=200):
        return ("r", ord_, "POST", "https://a.test/erp/catalog", request(entity), status, "//OK[]", 1000 + ord_, "f", "c")

    write("captures", [("old", "1_1", request(1), "//OK[]")], ["*"])
    write("capture_catalog", [("old", 0, "1_2", request(2), 5, *[None] * 8)], ["*"])
    traffic = [[call(1, 1), call(2, 2), call(3, 3), call(3, 3)], [call(4, 4), call(3, 3), call(5, 5, 500)]]
    for rows, want in zip(traffic, [[3], [3, 4]]):
        write("traffic", rows, ["*"])
        found = feeds.stream_captures(spark, base, f"{out}/sink", f"{out}/checkpoint", files_per_batch=1)
        assert sorted(r["ord"] for r in found.collect()) == want
    assert {r["stem"] for r in found.collect()} == {"1003_3", "1004_4"}
