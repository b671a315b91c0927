"""Response decoding: chunked bodies decode like whole ones; errors are kept apart."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions import gwt
from quarry.operators import decode as D
from quarry.operators import parts as P

# Made-up response bodies in the RPC format, written for this test.
WHOLE = (
    '//OK[2,3,517.88,0.0,561.0,4,5,6,'
    '["java.util.ArrayList/1","com.acme.Row/2","Dorlo(MI787).492","https://img.test/a.jpg",'
    '"Yugarhar Enterprises","Puducherry"],0,7]'
)
CHUNKED = (
    '//OK[2,3,517.88].concat([0.0,561.0,4,5,6,'
    '["java.util.ArrayList/1","com.acme.Row/2","Dorlo(MI787).492","https://img.test/a.jpg",'
    '"Yugarhar Enterprises","Puducherry"],0,7])'
)

TABLE_APART = CHUNKED.replace('6,[', '6],[').replace("0,7])", "0,7)")


def _decoded(spark, bodies):
    rows = [("b", f"s{i}", None, body) for i, body in enumerate(bodies)]
    caps = spark.createDataFrame(rows, "batch string, stem string, payload string, body string")
    return D.decoded_responses(caps)


def test_chunked_body_decodes_like_whole(spark):
    r = {row.stem: row for row in _decoded(spark, [WHOLE, CHUNKED]).collect()}
    assert r["s0"].error is None and r["s1"].error is None
    assert r["s0"].tokens == r["s1"].tokens
    assert r["s0"].table == r["s1"].table
    assert len(r["s0"].table) == 6


def test_string_table_may_be_an_argument_of_its_own(spark):
    whole, apart = _decoded(spark, [WHOLE, TABLE_APART]).orderBy("stem").collect()
    assert apart.error is None
    assert (apart.tokens, apart.table) == (whole.tokens, whole.table)


def test_errors_are_flagged(spark):
    r = {row.stem: row.error for row in _decoded(spark, ["//EX[1,2]", "//OK[1,2", ""]).collect()}
    assert r["s0"] == "exception"
    assert r["s1"] == "malformed"


def test_part_from_segment(spark):
    parts = P.parts_from_segments(P.part_segments(_decoded(spark, [WHOLE]))).collect()
    assert len(parts) == 1
    p = parts[0]
    assert (p.brand, p.model, p.id) == ("Dorlo", "MI787", "MI787.492")
    assert p.images == ["https://img.test/a.jpg"]
    assert p.vendors == ["Yugarhar Enterprises"] and p.vendor_count == 1
    assert p.location == "Puducherry"
    assert (p.price_last_purchase, p.price_market, p.purchase_qty) == (517.88, 561.0, 561)


def test_runs_of_values_are_single_lexemes(spark):
    """A long response has as many lexemes as lists and words, not as values."""
    numbers = ",".join(f"{k},{k}.5" for k in range(5000))
    names = ",".join(f'"java.Type{k}/1"' for k in range(3000))
    rows = spark.createDataFrame([(f"//OK[{numbers},[{names}],0,7]",)], "body string")
    lexemes = rows.select(F.regexp_extract_all(F.substring("body", 5, 1 << 30), F.lit(gwt.LEXEME), 0).alias("x")).first().x
    assert len(lexemes) == 7
    decoded = gwt.decode(rows).first().decoded
    assert [(t.pos, t.kind, t.i, t.d) for t in decoded.tokens[-2:]] == [(9998, "int", 4999, 4999.0), (9999, "float", None, 4999.5)]
    assert len(decoded.tokens) == 10000 and len(decoded.table) == 3000
    assert [t.i for t in decoded.tail] == [0, 7]


def test_brackets_are_followed_once_per_response(spark):
    plan = _decoded(spark, [WHOLE])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 2  # the brackets, and the choice of the string table


def test_odd_bodies(spark):
    # Made-up bodies, some of them broken on purpose for this test.
    bodies = [
        None, "//OK", "//OK [1,-0x1F,1e3,true,null] ", "//OK[1].concat([2,[3],'it\\'s'])", "//OK[1]]", "//OK[1](2)",
        '//OK[0,4,2,["com.a1.B2/7","x.Y/8",""]]', "//OK[99999999999999999999,.5]",
    ]
    found = _decoded(spark, bodies).orderBy("stem").collect()
    assert [r.error for r in found] == ["malformed", "malformed", None, None, "malformed", "malformed", None, None]
    assert [(t.kind, t.i, t.d, t.s) for t in found[2].tokens] == [
        ("int", 1, 1.0, None), ("int", -31, -31.0, None), ("float", None, 1000.0, None), ("bool", 1, None, "true"), ("null", None, None, None)
    ]
    assert [(t.kind, t.s) for t in found[3].tokens] == [("int", None), ("int", None), ("list", None), ("string", "it's")]
    assert found[6].table == ["com.a1.B2/7", "x.Y/8", ""]
    entries = D.with_classes(_decoded(spark, bodies[6:7]), "parts").select(F.transform("resolved", lambda t: t["entry"]["ref"]).alias("refs"))
    assert entries.first().refs == [None, None, "x.Y/8"]
    assert [(t.kind, t.i, t.d) for t in found[7].tokens] == [("int", None, None), ("float", None, 0.5)]
