"""Record files and table loads: bundle round trip, conforming, load modes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.functions.ranking import number_sorted
from quarry.functions.text import strip_ws
from quarry.operators.audit import reconcile_counts
from quarry.plans import parts
from quarry.sources import records as R
from quarry.sources.tables import SCHEMAS


def _parts(spark):
    return spark.createDataFrame(
        [("b", "s1", 0, "A.1", " Acme ", "12.5"), ("b", "s1", 1, "B.2", "", "x"), ("b", "s2", 0, "C.3", "Zed", None)],
        "batch string, stem string, seq int, id string, brand string, price_market string",
    )


def test_documents_and_bundles_round_trip(spark):
    out = tempfile.mkdtemp(prefix="quarry-records-test-")
    df = _parts(spark)
    R.write_records(df, f"{out}/docs", "documents")
    R.write_records(df, f"{out}/bundle", "bundle")
    for path in (f"{out}/docs", f"{out}/bundle"):
        recs = R.scan_bundles(spark, [path])
        assert recs.count() == 3
    typed = R.conform_records(R.scan_bundles(spark, [f"{out}/docs"]))
    rows = {r.entity_ref: r for r in typed.collect()}
    assert rows["A.1"].brand == "Acme" and rows["A.1"].price_market == 12.5
    assert rows["B.2"].brand is None and rows["B.2"].price_market is None
    assert rows["A.1"].images == [] and rows["A.1"].specifications == {}
    assert set(rows["A.1"].extras) == {"batch", "stem", "seq"}


def test_bundle_without_parts_is_rejected(spark):
    out = tempfile.mkdtemp(prefix="quarry-records-test-")
    # Made-up bundle files: one valid, one whose parts is not an array.
    spark.createDataFrame(
        [('{"total": 1, "parts": [{"id": "A.1"}, 7]}',), ('{"total": 1, "parts": {"id": "B.2"}}',)], "value string"
    ).coalesce(1).write.text(f"{out}/b")
    recs = R.scan_bundles(spark, [f"{out}/b"]).collect()
    assert [r.record for r in recs] == ['{"id":"A.1"}']


def test_load_modes(spark):
    out = tempfile.mkdtemp(prefix="quarry-load-test-")
    target = f"{out}/table"
    typed = R.conform_records(
        spark.createDataFrame([("f", '{"id": "A.1"}'), ("f", '{"id": "B.2"}')], "source_file string, record string")
    )
    first = R.load_table(spark, typed, target, "create")
    assert sorted(r.import_id for r in first.collect()) == sorted(set(r.import_id for r in first.collect()))
    with pytest.raises(Exception):
        R.load_table(spark, typed, target, "create")
    both = R.load_table(spark, typed, target, "append").collect()
    assert len(both) == 4 and len({r.import_id for r in both}) == 4
    assert all(r.imported_at is not None for r in both)
    assert R.load_table(spark, typed, target, "truncate").count() == 2


def test_removed_record_shows_as_difference(spark):
    out = tempfile.mkdtemp(prefix="quarry-records-test-")
    df = _parts(spark)
    R.write_records(df.where("id != 'B.2'"), f"{out}/docs", "documents")
    found = reconcile_counts(df.selectExpr("concat_ws('/', batch, stem) AS file"), R.document_totals(spark, f"{out}/docs"))
    rows = {r.file: (r.parsed, r.held, r.declared, r.parsed_minus_held) for r in found.collect()}
    assert rows == {"b/s1": (2, 1, 1, 1), "b/s2": (1, 1, 1, 0)}


def test_rows_are_numbered_in_order(spark):
    out = tempfile.mkdtemp(prefix="quarry-records-test-")
    rows = number_sorted(spark.range(1000).selectExpr("999 - id AS v").repartition(7), ["v"], f"{out}/sorted", "n").collect()
    assert sorted((r.v, r.n) for r in rows) == [(k, k + 1) for k in range(1000)]


def parses(df, kind):
    """How often the plan of ``df`` parses JSON text into ``kind``."""
    return df._jdf.queryExecution().optimizedPlan().toString().count(f"from_json({kind}")


def test_documents_and_records_are_parsed_once(spark, tmp_path):
    # Made-up documents; the last two are broken on purpose.
    (tmp_path / "b.json").write_text('{"total":2,"parts":[{"id":" a "},"\\u00a0{",{"id":"","brand":"B"}]}\n{"parts":{"id":"x"}}\n{"parts":[NaN,{}]}\n')
    records = R.scan_bundles(spark, [str(tmp_path)])
    assert [tuple(r) for r in records.select("seq", "record").orderBy("seq").collect()] == [
        (0, '{"id":" a "}'), (1, "\u00a0{"), (2, '{"id":"","brand":"B"}'),
    ]
    typed = R.conform_records(records)
    assert {(r.entity_ref, r.brand) for r in typed.collect()} == {("a", None), (None, "B"), (None, None)}
    assert parses(records, "StructField(parts") == 1
    assert parses(typed, "MapType(StringType,StringType,true), record") == 1


def test_white_space_of_any_kind_is_trimmed(spark):
    spaces = [chr(c) for c in range(0x10000) if chr(c).isspace()]
    rows = spark.createDataFrame([(f"{s}a{s}b{s}{s}", f"a{s}b") for s in spaces] + [("\u200ba\u200b", "\u200ba\u200b")], "text string, expected string")
    assert rows.where(strip_ws(F.col("text")) != F.col("expected")).count() == 0
    assert "regexp" not in rows.select(strip_ws(F.col("text")))._jdf.queryExecution().optimizedPlan().toString()


def test_records_are_conformed_once_for_both_loads(spark, tmp_path, monkeypatch):
    # A made-up response with one part.
    body = '//OK[1,["Bolt(M2).8","http://i/a","java.util.ArrayList/1"],0,7]'
    tables = {"captures": [("b", "s", None, body)], "capture_catalog": []}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    loaded, load = [], R.load_table

    def watched(session, df, *args):
        loaded.append(df._jdf.queryExecution().optimizedPlan().toString())
        return load(session, df, *args)

    monkeypatch.setattr(R, "load_table", watched)
    table = parts.load_table(spark, str(tmp_path)).collect()
    assert [r.entity_ref for r in table] == ["M2.8", "M2.8"] and len({r.import_id for r in table}) == 2
    assert len(loaded) == 2 and not any("from_json" in plan for plan in loaded)
