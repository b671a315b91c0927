"""Reports on bills, indents, pages and requests, on small made-up rows with the results written out."""

from __future__ import annotations

from datetime import date
from quarry.operators import captures as C
from quarry.operators import catalogue as K
from quarry.operators import indents as I


def found(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_folder_summary_has_a_total_without_cards(spark):
    cards = spark.createDataFrame(
        [("r", "A", 1, "n1"), ("r", "A", 2, "n1"), ("s", "A", 1, "n1"), ("r", "B", 3, " \nn2"), ("r", "B", 4, " ")],
        "run string, folder_path string, pos long, text string",
    )
    assert found(K.folder_summary(cards), "folder_path") == [(None, 3), ("A", 2), ("B", 1)]
    assert found(K.folder_summary(cards.limit(0)), "folder_path") == [(None, 0)]


def test_first_selector_that_matches(spark):
    html = ["<div class='x listItem'><p class=\"a-partItem\"><i class='partItem partItem'>", "<a class='part.card PARTROW'>", None, "", "<b class='listItem'>"]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string")
    assert found(K.selector_probe(pages), "page_id") == [(0, "partItem", 2), (1, None, 0), (2, None, 0), (3, None, 0), (4, "listItem", 1)]
    assert found(K.selector_probe(pages, ("part.card", "listItem")), "page_id")[:2] == [(0, "listItem", 1), (1, "part.card", 1)]


CATALOG = "batch string, ord long, method string, offset int, payload string, captured_at_ms long"


def test_requests_for_missing_pages(spark):
    rows = [("a", 1, C.rpc.LIST_METHOD, 100, "7|0|x|50|100||", 5), ("b", 1, C.rpc.LIST_METHOD, 300, "7|0|y|50|300||", 5),
            ("b", 2, C.rpc.DETAIL_METHOD, 200, "z", 9), ("b", 3, C.rpc.LIST_METHOD, None, "7|0|old|1|2|", 1)]
    catalog = spark.createDataFrame(rows, CATALOG)
    assert found(C.missing_pages(catalog), "offset") == [(200,)]
    assert found(C.missing_pages(catalog, 150, 450), "offset") == [(150,), (450,)]
    assert found(C.list_page_requests(catalog), "offset") == [(o, f"7|0|y|100|{o}||") for o in (200, 400, 500)]
    assert found(C.list_page_requests(catalog.limit(0), 10), "offset") == [(10, None), (20, None)]
    assert C.missing_pages(catalog.limit(0)).count() == 0


def test_indents_by_their_latest_response(spark):
    columns = ("batch string, stem string, indent_id string, circuit_system string, circuit_part_name string, uom string, "
               "remaining_qty double, required_date string, total_amount double")
    rows = [("a", "9_1", "X", "BMS", "Pipe", "KG", 5.0, "2024-01-01", 1.0), ("a", "10_2", "X", "BMS", "Pipe", "KG", 2.0, "2024-03-01", 2.0),
            ("a", "10_2", "X", "BMS", "Pipe", "KG", None, "2023-01-01", None), ("a", "10_10", "x", "BMS", "Pipe", "KG", 1.0, "soon", None),
            ("b", "10_10", "x", "BMS", "Pipe", "KG", 3.0, "2024-02-01", None), ("b", "10_3", "x", "BMS", "Rod", None, 9.0, None, 7.0),
            ("b", "11_1", "Y", None, "Rod", None, 4.0, "2024-13-01", 7.0), ("b", "11_1", None, None, "Rod", None, 4.0, None, 7.0),
            ("b", "11_1", "Z", "BMS", "Rod", None, 0.0, "2024-01-01", 7.0)]
    lines = spark.createDataFrame(rows, columns)
    assert found(I.indent_status(lines), "indent_id") == [
        ("X", "10_2", 2, 1, date(2024, 3, 1), 2.0), ("Y", "11_1", 1, 1, None, 7.0), ("Z", "11_1", 1, 0, None, 7.0),
        ("x", "10_10", 1, 1, date(2024, 2, 1), None),
    ]
    assert found(I.open_materials(lines), "circuit_part_name") == [
        ("BMS", "Pipe", "KG", 5.0, 2, 2, date(2024, 2, 1)), (None, "Rod", None, 4.0, 1, 1, None)
    ]
