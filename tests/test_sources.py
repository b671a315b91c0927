"""Manifest files, keyed tables and stored objects on small made-up rows."""

from __future__ import annotations

import os

import pytest
from quarry.sources import manifests
from quarry.sources.keyed import merge_keyed
from quarry.sources.objects import object_root
from quarry.sources.tables import read_table


def test_manifests_of_all_batches(spark, tmp_path):
    """Positions, odd elements, and manifests that are missing, empty or broken."""
    texts = {
        "b +1": '[{"dump": "é ", "offset": 3}, 5, null, {"url": "u", "url": "v", "more": [1]}, ["x"]]',
        "b2": "[]", "b3": '[{"dump": "cut"', "b4": "  ", "b5": '{"dump": "no array"}', "b6": '[{"dump": "a"}] rest',
        "b8": '[{"dump": "\u00e9"}]',  # not written as UTF-8
    }
    for batch, text in texts.items():
        (tmp_path / "in" / batch).mkdir(parents=True)
        (tmp_path / "in" / batch / manifests.MANIFEST).write_text(text, encoding="latin-1" if batch == "b8" else "utf-8")
    (tmp_path / "in" / "b7").mkdir()
    (tmp_path / "in" / "b7" / "other.json").write_text('[{"dump": "not a manifest"}]')
    rows = manifests.scan_catalog(spark, str(tmp_path / "in"), str(tmp_path / "report")).orderBy("ord").collect()
    assert [(r["batch"], r["ord"], r["dump"], r["offset"], r["url"]) for r in rows] == [
        ("b +1", 0, "é ", 3, None), ("b +1", 3, None, None, "v")
    ]
    assert {r["batch"] for r in spark.read.json(str(tmp_path / "report")).collect()} == {"b3", "b4", "b5", "b6", "b8"}


def test_keyed_table_rewrites_only_what_changes(spark, tmp_path):
    path = str(tmp_path / "table")

    def merge(*rows):
        found = merge_keyed(spark.createDataFrame(rows, "k string, at int, v string"), path, ["k"], ["at"], buckets=4)
        return {r["k"]: (r["at"], r["v"]) for r in found.collect()}

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    assert merge(("a", 2, "x"), ("a", 3, "y"), (None, 1, "n"), *[(f"k{i}", 1, "o") for i in range(20)])["a"] == (2, "x")
    before = files()
    assert merge(("a", 2, "x"), ("a", 5, "z"), (None, 4, "late"))[None] == (1, "n") and files() == before
    after = merge(("a", 1, "w"))
    assert after["a"] == (1, "w") and len(after) == 22
    assert len(files() - before) == 1 == len(before - files())


@pytest.mark.parametrize(
    "root, named", [("file:///a/b", "/a/b"), ("file:/a", "/a"), ("/a/b", "/a/b"), ("s3a://store/x", "s3://store/x"), ("gs://b/x", "gs://b/x")]
)
def test_object_roots(root, named):
    assert object_root(root) == named
