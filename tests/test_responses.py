"""Steps of response decoding on made-up responses, with every expected row written out."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quarry.functions import rpc
from quarry.operators import audit as A
from quarry.operators import captures as C
from quarry.operators import catalogue as K
from quarry.operators import decode as D
from quarry.operators import indents as I
from quarry.operators import parts as P
from quarry.plans import bills

TYPES = ["java.util.ArrayList/1", "com.acme.Row/2"]  # a string table is known by such entries
PARTS_TABLE = ["http://i/a", "Acme Ltd", "Dorlo(M1).7", "Goa", "Bolt(M2).8", "Jane Doe"]
PARTS_STREAM = [3, 1, 2, 250.5, 0.0, 12.0, 4, 3, 6, 99, 5, 1]

CIRCUIT = "BMS#~#Pipe#~#SUPPLY_ONLY#~#0#~#3#~#34#~#23#~#2#~#27#~#0#~#soon#~#2024-09-01#~#2024-10-01"
SHORT_CIRCUIT = "HVAC#~#Duct#~#SUPPLY_ONLY#~#0#~#1"
DETAIL_TABLE = [CIRCUIT, "KG", "Pipes (Nos)", "Acme Metals", "Goa", "PO(12)", "12#~#x", "J-AB-CD-Ind-5-2024", "STAGE2",
                "http://i/b", "2024-01-02", "Jane Doe", SHORT_CIRCUIT, "Valves (Set)"]
DETAIL_STREAM = [2, 3, 14, 3, 4, 5, 1, 6, 7, 8, 9, 1347.05, 161.65, 1508.7, 10, 11, 12, 12, 13, 2]


def body(stream, table):
    return "//OK" + json.dumps([*stream, table, 0, 7])


def captured(spark, *bodies):
    rows = [("b", f"s{k}", None, b) for k, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "batch string, stem string, payload string, body string")


def responses(spark, *bodies):
    return D.decoded_responses(captured(spark, *bodies))


def found(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_references_resolve_to_table_strings(spark):
    rows = D.resolve_token_rows(responses(spark, body(PARTS_STREAM, PARTS_TABLE), "//EX[1]"))
    assert found(rows.select("stem", "pos", "kind", "d", "is_ref", "ref"), "pos") == [
        ("s0", 0, "int", 3.0, True, "Dorlo(M1).7"), ("s0", 1, "int", 1.0, True, "http://i/a"), ("s0", 2, "int", 2.0, True, "Acme Ltd"),
        ("s0", 3, "float", 250.5, False, None), ("s0", 4, "float", 0.0, False, None), ("s0", 5, "float", 12.0, False, None),
        ("s0", 6, "int", 4.0, True, "Goa"), ("s0", 7, "int", 3.0, True, "Dorlo(M1).7"), ("s0", 8, "int", 6.0, True, "Jane Doe"),
        ("s0", 9, "int", 99.0, False, None), ("s0", 10, "int", 5.0, True, "Bolt(M2).8"), ("s0", 11, "int", 1.0, True, "http://i/a"),
    ]


def test_classes_depend_on_the_profile(spark):
    table = ["http://i/a", "Acme Ltd", "Steel House", "Goa", "Jane Doe", "KG", "Pipes (Nos)", "PO(1)", "2024-01-02", "com.x Y"]
    decoded = responses(spark, body([0], table))

    def classes(profile):
        rows = D.classify_dictionary_rows(decoded, profile).select("idx", "value", "class", "profile")
        assert [(r[0], r[1], r[3]) for r in found(rows, "idx")] == [(k, v, profile) for k, v in enumerate(table, 1)]
        return [r[2] for r in found(rows, "idx")]

    assert classes("parts") == ["image", "vendor", "creator", "location", "creator", None, "creator", None, None, None]
    assert classes("detail") == ["image", "vendor", "vendor", "location", "person", "unit", "category", "po_ref", "date", None]
    assert classes("list") == [None, "vendor", "vendor", None, None, None, "category", "po_ref", "date", None]


def test_report_counts_and_warnings(spark):
    bodies = [body(PARTS_STREAM, PARTS_TABLE), body(DETAIL_STREAM, DETAIL_TABLE), body([2], [CIRCUIT, *TYPES]), "//EX[1]", body([1], TYPES)]
    method = F.when(F.col("stem").isin("s1", "s2"), rpc.DETAIL_METHOD).otherwise(rpc.PARTS_METHOD)
    assert found(D.decode_report(responses(spark, *bodies), method).drop("batch"), "stem") == [
        ("s0", True, None, 6, 12, 2, 0, ["0", "7"], []),
        ("s1", True, None, 14, 20, 0, 2, ["0", "7"], []),
        ("s2", True, None, 3, 1, 0, 0, ["0", "7"], ["no_circuit_info_anchors_found", "used_string_table_fallback_for_parts"]),
        ("s3", False, "exception", None, None, None, None, None, []),
        ("s4", True, None, 2, 1, 0, 0, ["0", "7"], ["no_display_names_found"]),
    ]


def test_segments_start_at_the_first_reference_to_a_name(spark):
    segs = P.part_segments(responses(spark, body([1, *PARTS_STREAM], PARTS_TABLE)))
    rows = segs.select("seq", "pos", "name", F.transform("tokens", lambda t: t["pos"]).alias("at"))
    assert found(rows, "seq") == [(0, 1, "Dorlo(M1).7", list(range(1, 11))), (1, 11, "Bolt(M2).8", [11, 12])]


def test_indent_segments_reach_back_five_tokens(spark):
    segs = I.indent_segments(responses(spark, body(DETAIL_STREAM, DETAIL_TABLE)))
    rows = segs.select("seq", "pos", "raw", F.transform("tokens", lambda t: t["pos"]).alias("at"))
    assert found(rows, "seq") == [(0, 6, CIRCUIT, list(range(1, 18))), (1, 18, SHORT_CIRCUIT, list(range(13, 20)))]
    attributes = segs.select("seq", I.indent_attributes(F.col("tokens")).alias("a")).select("seq", "a.*")
    assert found(attributes, "seq") == [
        (0, "Pipes (Nos)", "Valves (Set)", None, "Acme Metals", "Goa", ["PO(12)"], ["12#~#x"], ["J-AB-CD-Ind-5-2024"], "STAGE2", None,
         ["http://i/b"], ["Jane Doe"], ["2024-01-02"]),
        (1, None, None, "KG", None, None, [], [], [], None, None, ["http://i/b"], ["Jane Doe"], ["2024-01-02"]),
    ]


CATALOG = "batch string, ord long, dump string, method string, folder string, category string, indent_id string, entity_id string"


def test_indent_lines_from_capture_to_amounts(spark):
    bodies = [body(DETAIL_STREAM, DETAIL_TABLE), body([2], [SHORT_CIRCUIT, *TYPES, SHORT_CIRCUIT]), body(DETAIL_STREAM, DETAIL_TABLE)]
    catalog = [("b", 1, "s0", rpc.DETAIL_METHOD, None, None, "BA", None), ("b", 2, "s1", rpc.DETAIL_METHOD, None, None, None, None),
               ("b", 3, "s2", rpc.LIST_METHOD, None, None, None, None)]
    lines = I.extract_indent_lines(captured(spark, *bodies), spark.createDataFrame(catalog, CATALOG))
    columns = ["stem", "seq", "fallback", "indent_id", "circuit_part_name", "supply_type", "remaining_qty", "required_date", "uom",
               "amount", "gst_amount", "total_amount", "tax_tier"]
    assert found(lines.select(*columns), "stem", "seq") == [
        ("s0", 0, False, "BA", "Pipe", "SUPPLY_ONLY", 27.0, "2024-10-01", None, 1347.05, 161.65, 1508.7, 1),
        ("s0", 1, False, "BA", "Duct", "SUPPLY_ONLY", None, None, "KG", None, None, 1508.7, 4),
        ("s1", 0, True, None, "Duct", "SUPPLY_ONLY", None, None, None, None, None, None, None),
    ]


def test_list_summary_keeps_repeated_references(spark):
    table = ["java.lang.Long/4227064769", "J-A-B-Ind-1-2024", "PO(1)", "J-A-B-Ind-1-2024", "Pipes (Nos)", "Pipes (Nos)", "Acme Ltd",
             "5#~#x", "2024-01-02", "PO(1)"]
    rows = I.list_summary(responses(spark, body([1, 0, 77, 2, 1, 0, 77], table), "//EX[1]"))
    row = rows.collect()
    assert len(row) == 1
    assert (row[0]["j_indent_refs"], row[0]["po_references"], row[0]["progress_refs"]) == (
        ["J-A-B-Ind-1-2024"] * 2, ["PO(1)"] * 2, ["5#~#x"]
    )
    assert (row[0]["part_categories"], row[0]["vendors"], row[0]["dates"]) == (["Pipes (Nos)"], ["Acme Ltd"], ["2024-01-02"])
    assert (row[0]["indent_ids"], row[0]["string_table_len"], row[0]["primitive_len"], row[0]["j_ref_count"]) == ([77], 10, 7, 2)


def test_names_that_a_looser_pattern_finds(spark):
    names = ["A(x).1", " A(x).1 ", "B(y) z.2", "C(w).3", "D (q)", "E(v)-.4"]
    dictionary = spark.createDataFrame([(n,) for n in names], "value string")
    parts = spark.createDataFrame([("A(x).1",), ("E(v)-.4",), (None,)], "display_name string")
    assert found(A.pattern_gap(dictionary, parts), "set", "name") == [
        ("broad", "A(x).1"), ("broad", "B(y) z.2"), ("broad", "C(w).3"), ("broad", "E(v)-.4"),
        ("broad_not_strict", "B(y) z.2"), ("broad_not_strict", "E(v)-.4"), ("broad_not_strict_not_extracted", "B(y) z.2"),
        ("strict", "A(x).1"), ("strict", "C(w).3"), ("strict_not_extracted", "C(w).3"),
    ]


def test_gaps_without_a_gap_fill_capture(spark):
    gaps = [("Pipes (Nos) 20 Parts", 20, 5, 15), ("Rods 9 Parts", 9, 0, 9), ("Nuts 7 Parts", 7, 0, 7)]
    catalog = [("gap1", "rods  9 PARTS"), ("b1", "Nuts 7 Parts"), ("gap1", None)]
    tiles = [("r", 4, "pipes (nos) 20 parts"), ("r", 2, "Pipes (Nos) 20 Parts"), ("s", 1, "Pipes (Nos) 20 Parts"), ("r", 3, "Rods 9 Parts")]
    left = A.remaining_gaps(
        spark.createDataFrame(gaps, "category string, expected long, parsed long, gap long"),
        spark.createDataFrame(catalog, "batch string, category string"),
        spark.createDataFrame(tiles, "run string, pos long, label string"),
    )
    assert found(left, "category") == [
        ("Nuts 7 Parts", "nuts 7 parts", 7, 0, 7, 0, None, None),
        ("Pipes (Nos) 20 Parts", "pipes (nos) 20 parts", 20, 5, 15, 3, "r", 2),
    ]


def test_first_card_of_a_name_in_each_folder_visit(spark):
    cards = [("r", "A", 3, "n1\nx"), ("r", "A", 1, " n1 "), ("r", "B", 5, "n1"), ("s", "A", 9, "n1"), ("r", "A", 7, "n2"), ("r", "A", 8, None)]
    table = spark.createDataFrame(cards, "run string, folder_path string, pos long, text string")
    assert found(K.first_seen_cards(table), "pos") == [("r", "A", "n1", 1), ("r", "B", "n1", 5), ("r", "A", "n2", 7), ("s", "A", "n1", 9)]


def test_scanned_captures_mark_gap_batches(spark):
    rows = [("gap_2", "s", "p", "b", 1), ("day1", "t", None, None, 2)]
    table = spark.createDataFrame(rows, "batch string, stem string, payload string, body string, extra int")
    assert found(C.scan_captures(table), "stem") == [("gap_2", "s", "p", "b", True), ("day1", "t", None, None, False)]


def test_parts_beside_the_first_card_of_their_name(spark):
    parts = [("b", "s2", 0, "M1.7", "Dorlo(M1).7", ["late"], 1.0, 2.0, ["F"]), ("b", "s1", 4, "M1.7", "Dorlo(M1).7", ["http://i/a"], 250.5, 561.0, ["F", "G"]),
             ("b", "s1", 5, "M9.9", "Rolo(M9).9", [], 0.0, 0.0, [])]
    part_columns = ("batch string, stem string, seq int, id string, display_name string, images array<string>, "
                    "price_last_purchase double, price_market double, category_path array<string>")
    price = "\nLast Purchase Price\n\u20b9 1,961.26\n16-Nov-2024"
    cards = [("r", "B", 5, "Dorlo(M1).7"), ("r", "A", 2, "Dorlo(M1).7" + price), ("r", "A", 3, "Bolt(M2).8"), ("r", "A", 4, None)]
    card_rows = [(*c, None, None, None) for c in cards]
    card_columns = "run string, folder_path string, pos long, text string, by_class map<string,string>, popup_link string, popup_text string"
    joined = K.cross_reference(spark.createDataFrame(parts, part_columns), spark.createDataFrame(card_rows, card_columns))
    assert found(joined, "display_name") == [
        ("Bolt(M2).8", None, None, None, None, None, "A", None, [], False, True),
        ("Dorlo(M1).7", "M1.7", ["http://i/a"], 250.5, 561.0, ["F", "G"], "A", "\u20b9 1,961.26", [], True, True),
        ("Rolo(M9).9", "M9.9", [], 0.0, 0.0, [], None, None, None, True, False),
    ]


def test_stored_pdfs_hold_the_first_accepted_attempt(spark, tmp_path):
    # Made-up files: the magic bytes of a PDF and filling.
    first, second = b"%PDF-1" + b"a" * 5000, b"%PDF-2" + b"b" * 5000
    attempts = [("PO", 1, 3, 200, second, None), ("PO", 1, 1, 500, first, "x"), ("PO", 1, 2, 200, first, None),
                ("WO", 2, 1, 200, b"<html>", None), ("WO", 3, 1, 200, second, None), ("WO", 3, 1, 200, second, None)]
    columns = "type string, bill_id long, attempt int, status int, content binary, error string"
    spark.createDataFrame(attempts, columns).write.parquet(str(tmp_path / "pdf_attempts.parquet"))
    stored = bills.store_blobs(spark, str(tmp_path), str(tmp_path / "pdfs"), "https://files.test/")
    assert found(stored, "bill_id") == [("PO", 1, "https://files.test/po/1.pdf"), ("WO", 3, "https://files.test/wo/3.pdf")]
    files = {str(f.relative_to(tmp_path / "pdfs")): f.read_bytes() for f in (tmp_path / "pdfs").rglob("*.pdf")}
    assert files == {"po/1.pdf": first, "wo/3.pdf": second}
