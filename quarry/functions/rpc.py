"""Column expressions for GWT-RPC request payloads and encoded ids.

A version-7 request payload is pipe-delimited: ``7|flags|N|s1|…|sN|stream…``.
Field 2 (0-based) is the number of strings that follow; the first four are
the base URL, the permutation hash, the service class and the method.
Java longs in requests are written in a 64-character alphabet, most
significant digit first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digit alphabet of encoded longs: value 0 is 'A', 63 is '_'.
LONG_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789$_"

DETAIL_METHOD = "getIndentDetails"
LIST_METHOD = "getIndentList"
PARTS_METHOD = "getCategoryParts"


def payload_fields(payload: Column) -> Column:
    return F.split(payload, r"\|")


def payload_strings(payload: Column) -> Column:
    """The N strings of a payload; empty when N is missing or not a number."""
    fields = payload_fields(payload)
    n = F.get(fields, 2).try_cast("int")
    return F.when(
        n.isNotNull() & (n > 0),
        F.slice(fields, 4, F.greatest(n, F.lit(1))),
    ).otherwise(F.array().cast("array<string>"))


def payload_method(payload: Column) -> Column:
    return F.get(payload_strings(payload), 3)


def last_digit_string(strings: Column) -> Column:
    """The last of the strings made only of digits, else null."""
    digits = F.filter(strings, lambda s: s.rlike(r"^[0-9]+$"))
    return F.when(F.size(digits) > 0, F.element_at(digits, -1))


def payload_last_field(payload: Column) -> Column:
    """The final field once trailing empty fields are removed."""
    trimmed = F.regexp_replace(payload, r"\|+$", "")
    return F.when(trimmed != "", F.element_at(F.split(trimmed, r"\|"), -1))


def decode_long(token: Column) -> Column:
    """Value of an encoded long; null if a character is outside the alphabet."""
    digits = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(LONG_ALPHABET), c) - 1)
    value = F.aggregate(
        digits,
        F.lit(0).cast("bigint"),
        lambda acc, d: F.try_add(F.try_multiply(acc, F.lit(64).cast("bigint")), d.cast("bigint")),
    )
    bad = F.exists(digits, lambda d: d < 0)
    return F.when((token != "") & ~bad, value)


def encode_long(value: Column) -> Column:
    """Encoded text of a non-negative long (0 is 'A'), without leading zero digits."""
    v = value.cast("bigint")
    digits = [
        F.substr(F.lit(LONG_ALPHABET), (F.shiftright(v, 6 * p).bitwiseAND(F.lit(63)) + 1).cast("int"), F.lit(1))
        for p in range(10, -1, -1)
    ]
    return F.regexp_replace(F.concat(*digits), "^A+(?=.)", "")


def detail_payload(base_url: Column, permutation: Column, service: Column, encoded_id: Column) -> Column:
    """Request text asking for the details of one indent."""
    return F.format_string(
        "7|0|6|%s|%s|%s|%s|J|I|1|2|3|4|2|5|6|%s|",
        base_url,
        permutation,
        service,
        F.lit(DETAIL_METHOD),
        encoded_id,
    )


def list_payload(base_url: Column, permutation: Column, service: Column, offset: Column, page_size: int) -> Column:
    """Request text asking for one page of the indent list."""
    return F.format_string(
        "7|0|6|%s|%s|%s|%s|I|I|1|2|3|4|2|5|5|%d|%d|",
        base_url,
        permutation,
        service,
        F.lit(LIST_METHOD),
        F.lit(page_size),
        offset,
    )
