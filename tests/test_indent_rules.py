"""Hand-made vectors for circuit strings and the four tax tiers."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import indents as I


def test_circuit_fields_positions_and_blanks(spark):
    raw = " BMS #~#HDPE Elbow#~#SUPPLY_ONLY#~#0#~#3#~#34#~#23#~#x#~#27#~#0#~# #~# 2024-09-01"
    row = spark.createDataFrame([(raw,)], "raw string").select(I.circuit_fields(F.col("raw")).alias("c")).first().c
    assert row.circuit_system == "BMS"
    assert row.supply_type == "SUPPLY_ONLY"
    assert row.indent_qty == 34.0 and row.approved_qty == 23.0
    assert row.dispatched_qty is None  # not a number
    assert row.remaining_qty == 27.0
    assert row.remarks is None  # blank after trimming
    assert row.indent_date == "2024-09-01"
    assert row.required_date is None  # missing


def _tax(spark, values):
    df = spark.createDataFrame([(values,)], "amounts array<double>")
    return I.with_tax(df).select("amount", "gst_amount", "total_amount", "tax_tier").first()


def test_tier1_amount_tax_total(spark):
    r = _tax(spark, [1347.05, 161.65, 1508.7, 9.0])
    assert (r.amount, r.gst_amount, r.total_amount, r.tax_tier) == (1347.05, 161.65, 1508.7, 1)


def test_tier2_total_without_tax(spark):
    r = _tax(spark, [1000.0, 1050.0])
    assert (r.amount, r.gst_amount, r.total_amount, r.tax_tier) == (1000.0, None, 1050.0, 2)


def test_tier3_pair_summing_to_largest(spark):
    r = _tax(spark, [300.0, 700.0, 1000.0])
    assert (r.amount, r.gst_amount, r.total_amount, r.tax_tier) == (700.0, 300.0, 1000.0, 3)


def test_tier4_largest_only_and_empty(spark):
    r = _tax(spark, [7.0, 3000.0])
    assert (r.amount, r.gst_amount, r.total_amount, r.tax_tier) == (None, None, 3000.0, 4)
    r = _tax(spark, [])
    assert (r.amount, r.gst_amount, r.total_amount, r.tax_tier) == (None, None, None, None)


def test_detail_worklist_skips_captured_ids(spark):
    listed = spark.createDataFrame([(6505,), (1,), (6505,), (64,)], "indent_id bigint")
    catalog = spark.createDataFrame(
        [("getIndentDetails", "B"), ("getIndentList", "Blp"), ("getIndentDetails", None)],
        "method string, indent_id string",
    )
    # Made-up request header strings for the test.
    headers = spark.createDataFrame([("https://erp.test/app/", "PERM", "svc.IndentService")], "base_url string, permutation string, service string")
    rows = I.detail_worklist(listed, catalog, headers).orderBy("ord").collect()
    assert [(r.ord, r.listed_id, r.indent_id, r.dump) for r in rows] == [(0, 64, "BA", "detail_64"), (1, 6505, "Blp", "detail_6505")]
    assert rows[1].payload.startswith("7|0|6|https://erp.test/app/|PERM|svc.IndentService|getIndentDetails|")
    assert rows[1].payload.endswith("|Blp|")


def test_list_ids_join_two_words_after_long_marker(spark):
    from quarry.operators import decode as D

    # Made-up list response: table entry 3 is the long type marker.
    body = (
        '//OK[3,0,6505,7,3,1,5,3,0,6505,3,0,-1,3,3,9,0,'
        '["java.util.ArrayList/1","https://x.test/a","java.lang.Long/4227064769","J-A-B-Ind-1-2024-1"],0,7]'
    )
    caps = spark.createDataFrame([("b", "s", None, body)], "batch string, stem string, payload string, body string")
    ids = I.with_list_ids(D.decoded_responses(caps)).first().indent_ids
    # 6505 once; (1 << 32) | 5; the low word -1 read unsigned; (3 << 32) | 9
    # and (9 << 32) | 0 are above the largest indent id and are dropped.
    assert ids == [6505, (1 << 32) | 5, 4294967295]
