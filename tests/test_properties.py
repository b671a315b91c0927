"""Properties: chunking never changes decoded tokens; ids round-trip; the
priority merge is idempotent and ignores input order."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from quarry.functions import rpc
from quarry.operators import audit as A
from quarry.operators import decode as D


def _body(items, table, cuts):
    """A response body with the stream split into chunks at ``cuts``."""
    text = [json.dumps(x) if isinstance(x, str) else repr(x) for x in items]
    parts, last = [], 0
    for c in sorted(set(cuts)) + [len(text)]:
        parts.append(text[last:c])
        last = c
    parts = [p for p in parts if p] or [[]]
    tail = [json.dumps(table), "0", "7"]
    parts[-1] = parts[-1] + tail
    head = "[" + ",".join(parts[0]) + "]"
    rest = "".join(".concat([" + ",".join(p) + "])" for p in parts[1:])
    return "//OK" + head + rest


def test_chunking_never_changes_tokens(spark):
    rnd = random.Random(7)
    rows = []
    for case in range(40):
        items = [rnd.choice([rnd.randint(-5, 60), round(rnd.uniform(0, 5000), 2), f"s{rnd.randint(0, 9)}"]) for _ in range(rnd.randint(1, 25))]
        # Made-up string table: two URL-like cells make it qualify.
        table = ["http://x.test/a", "https://x.test/b"] + [f"name {k}" for k in range(rnd.randint(0, 6))]
        cuts = [rnd.randint(1, len(items)) for _ in range(rnd.randint(0, 4))]
        rows.append(("b", f"{case}_whole", None, _body(items, table, [])))
        rows.append(("b", f"{case}_chunked", None, _body(items, table, cuts)))
    caps = spark.createDataFrame(rows, "batch string, stem string, payload string, body string")
    got = {r.stem: r for r in D.decoded_responses(caps).collect()}
    for case in range(40):
        whole, chunked = got[f"{case}_whole"], got[f"{case}_chunked"]
        assert whole.error is None, whole
        assert whole.tokens == chunked.tokens
        assert whole.table == chunked.table


def test_encoded_ids_round_trip(spark):
    rnd = random.Random(11)
    ids = [0, 1, 63, 64, 6505, 9_999_999_999] + [rnd.randint(0, 2**62) for _ in range(50)]
    df = spark.createDataFrame([(i,) for i in ids], "v bigint")
    out = df.select("v", rpc.decode_long(rpc.encode_long(F.col("v"))).alias("back")).collect()
    assert all(r.v == r.back for r in out)


def test_priority_merge_is_idempotent(spark):
    rows = [
        (1, "b1", ("s1", 0), "X.1", "batch copy"),
        (2, "g1", ("s9", 0), "X.1", "gap copy"),
        (2, "g1", ("s9", 1), "Y.2", "gap only"),
        (1, "b2", ("s2", 3), "", "no id"),
        (1, "b0", ("s5", 1), "Z.3", "earlier batch"),
        (1, "b3", ("s1", 0), "Z.3", "later batch"),
    ]
    df = spark.createDataFrame(rows, "tier int, file string, seq struct<stem:string,seq:int>, id string, note string")
    once = A.merge_by_priority(df)
    twice = A.merge_by_priority(once.unionByName(df.orderBy(F.desc("note"))))
    got = {r.id: r.note for r in once.collect()}
    assert got == {"X.1": "batch copy", "Y.2": "gap only", "Z.3": "earlier batch"}
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
