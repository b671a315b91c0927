"""Prices of part cards and vendors of their popups, on made-up cards."""

from __future__ import annotations

from quarry.operators import catalogue as K

SCHEMA = (
    "run string, folder_path string, pos bigint, text string, by_class map<string,string>, popup_link string, popup_text string"
)


def test_each_price_is_filled_on_its_own(spark):
    text = "Acme(X).1\nLast Purchase Price\n₹ 10\n01-Jan-2024\nMarketplace Price\n₹ 12\n02-Feb-2024"
    cards = [("r", "f", 1, text, {}, None, None), ("r", "f", 2, text, {"last-purchase-price": "₹ 9"}, None, None)]
    rows = K.extract_cards(spark.createDataFrame(cards, SCHEMA)).orderBy("pos").collect()
    assert [r.last_purchase_price for r in rows] == ["₹ 10", "₹ 9"]
    for r in rows:
        assert (r.last_purchase_date, r.marketplace_price, r.marketplace_price_date) == ("01-Jan-2024", "₹ 12", "02-Feb-2024")


def test_popup_lines_are_trimmed_only(spark):
    popup = "2 Vendors\nMY VENDORS\n1.\n Zed  Tools \nPune\n---\nMARKETPLACE\n|\nDelhi\n2.\nSolo"
    cards = spark.createDataFrame([("r", "f", 1, "x", {}, None, popup)], SCHEMA)
    row = K.extract_popup_vendors(cards).first()
    assert [tuple(v) for v in row.vendors] == [
        ("my_vendor", "Zed  Tools", "Pune"), ("marketplace", "|", "Delhi"), ("marketplace", "Solo", "")
    ]
    assert row.vendor_count == 3
