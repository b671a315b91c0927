"""Coverage audit and gap report on small tables built here."""

from __future__ import annotations

from quarry.operators import audit as A
from quarry.operators import decode as D
from quarry.operators import parts as P
from quarry.plans import parts
from quarry.sources.tables import read_table

CATALOG = "batch string, ord bigint, dump string, entity_id string, category string"
COUNTS = "batch string, stem string, parts int"


def test_coverage_gaps_rules(spark):
    catalog = spark.createDataFrame(
        [
            ("b0", 1, "s1", "10", "Pipes (Nos) 20 Parts 2 Specifications"),
            ("b0", 2, "s2", "10", "Pipes (Nos) 20 Parts 2 Specifications"),
            ("b1", 1, "s3", "11", "Pipes (Nos) 20 Parts 2 Specifications"),
            ("b0", 3, "s4", "12", "Valves (Kg) 10 Parts"),
            ("b0", 4, "s5", "13", "Clamps (Set) 8 Parts"),
            ("b0", 5, "s6", None, "No count here"),
            ("b0", 6, "s7", "14", ""),
            # A gap-fill batch: left out of the audit.
            ("gap0", 1, "s8", "12", "Valves (Kg) 10 Parts"),
        ],
        CATALOG,
    )
    counts = spark.createDataFrame(
        [("b0", "s1", 3), ("b1", "s3", 2), ("b0", "s4", 7), ("b0", "s5", 1), ("gap0", "s8", 10)], COUNTS
    )
    got = {r.category: r for r in A.coverage_gaps(catalog, counts).collect()}
    # Pipes: 5 of 20 parsed, gap 15; Valves: 7 of 10 is not below 70%;
    # Clamps: 1 of 8 is a gap of 7; labels without a count are skipped.
    assert set(got) == {"Pipes (Nos) 20 Parts 2 Specifications", "Clamps (Set) 8 Parts"}
    pipes = got["Pipes (Nos) 20 Parts 2 Specifications"]
    assert (pipes.expected, pipes.parsed, pipes.rpcs, pipes.gap) == (20, 5, 3, 15)
    assert pipes.coverage == 0.25
    assert (pipes.entities, pipes.batches) == (2, 2)
    members = A.gap_members(A.coverage_gaps(catalog, counts), catalog).orderBy("entity_id").collect()
    assert [(r.entity_id, r.batch) for r in members] == [("10", "b0"), ("11", "b1"), ("13", "b0")]
    clamps = got["Clamps (Set) 8 Parts"]
    assert (clamps.parsed, clamps.gap, clamps.coverage) == (1, 7, 0.125)

    report = A.gap_report(A.coverage_gaps(catalog, counts), n=1).collect()
    assert len(report) == 1
    top = report[0]
    assert (top.rank, top.category, top.categories, top.total_gap) == (1, pipes.category, 2, 22)


def test_min_gap_is_inclusive(spark):
    catalog = spark.createDataFrame([("b0", 1, "s1", "1", "Rods (Nos) 5 Parts")], CATALOG)
    counts = spark.createDataFrame([], COUNTS)
    assert A.coverage_gaps(catalog, counts).count() == 1
    assert A.coverage_gaps(catalog, counts, min_gap=6).count() == 0


def test_final_beats_batch_beats_gap(spark, small_dir):
    """On the stored tables: earlier final bundles keep their values, and a second merge changes nothing."""
    merged = parts.merge_by_priority(spark, small_dir).collect()
    by_id = {r["id"]: r for r in merged}
    assert len(by_id) == len(merged) and "" not in by_id and None not in by_id
    final = {}
    for row in read_table(spark, small_dir, "prior_parts").orderBy("file", "pos").collect():
        if row["id"]:
            final.setdefault(row["id"], row)
    for key, row in final.items():
        assert (by_id[key]["tier"], by_id[key]["price_market"]) == (A.TIER_FINAL, row["price_market"])
    tier = {}
    for row in parts.extract_parts(spark, small_dir).where("id != ''").collect():
        own = A.TIER_GAP if "gap" in row["batch"] else A.TIER_BATCH
        tier[row["id"]] = min(own, tier.get(row["id"], own))
    assert {k: r["tier"] for k, r in by_id.items() if k not in final} == {k: t for k, t in tier.items() if k not in final}


def test_part_counts_equal_extracted_parts(spark, small_dir):
    responses = D.decoded_responses(read_table(spark, small_dir, "captures"))
    counts = {(r["batch"], r["stem"]): r["parts"] for r in P.part_counts(responses).where("parts > 0").collect()}
    segments = P.part_segments(responses).groupBy("batch", "stem").count().collect()
    assert counts == {(r["batch"], r["stem"]): r["count"] for r in segments} and counts


def test_changed_parts(spark):
    columns = "batch string, stem string, seq int, id string, price_last_purchase double, price_market double, purchase_qty int"
    old = [("b", "2", 0, "kept", 1.0, 2.0, None), ("b", "1", 5, "kept", 9.0, 2.0, None), ("b", "1", 0, "gone", 1.0, 1.0, 1),
           ("b", "1", 1, "moved", 1.0, 1.0, None), ("b", "1", 2, "", 1.0, 1.0, 1)]
    new = [("b", "1", 0, "kept", 9.0, 2.0, None), ("b", "1", 1, "moved", 1.0, 1.0, 3), ("c", "1", 1, "fresh", 4.0, 5.0, 6)]
    found = A.changed_parts(spark.createDataFrame(old, columns), spark.createDataFrame(new, columns)).orderBy("id")
    assert [tuple(r) for r in found.collect()] == [
        ("fresh", "added", None, 4.0, None, 5.0, None, 6),
        ("gone", "removed", 1.0, None, 1.0, None, 1, None),
        ("kept", "same", 9.0, 9.0, 2.0, 2.0, None, None),
        ("moved", "changed", 1.0, 1.0, 1.0, 1.0, None, 3),
    ]


def test_catalogue_check_states(spark):
    tiles = spark.createDataFrame(
        [("r", 0, "Top 2 Categories 9 Parts", "tile-top"), ("r", 1, "Pipes (Nos)\u00a02 Parts", "tile-child"),
         ("s", 4, "pipes (nos) 2 parts ", "tile-child"), ("r", 2, "Rods 3 Parts", "tile-child"), ("r", 3, "Nuts 1 Part", "tile-child")],
        "run string, pos long, label string, css_class string",
    )
    catalog = spark.createDataFrame([("Pipes (Nos) 2 Parts",), ("Pipes  (Nos) 2 Parts",), (None,), ("Other 1 Part",)], "category string")
    rows = [("a", ["Top", "Pipes (Nos) 2 Parts"]), ("a", ["Pipes (Nos) 2 Parts"]), ("b", ["PIPES (Nos) 2 Parts"]), ("c", ["Rods 3 Parts"]),
            ("a", ["Rods 3 Parts"]), ("", ["Nuts 1 Part"]), ("d", []), ("e", None)]
    found = A.check_catalogue(tiles, catalog, spark.createDataFrame(rows, "id string, category_path array<string>")).orderBy("key")
    assert [tuple(r) for r in found.collect()] == [
        ("nuts 1 part", 1, 0, 0, 1, "uncaptured"),
        ("pipes (nos) 2 parts", 2, 2, 2, 0, "complete"),
        ("rods 3 parts", 3, 0, 2, 1, "partial"),
    ]


def test_pattern_gap_reads_each_input_once(spark):
    # Made-up names, written for this test.
    values = [" Dorlo(MI787).492 ", "Dorlo(MI787).492", "Dorlo(X).1", "Brand().7", "plain", None]
    dictionary = spark.createDataFrame([(v,) for v in values], "value string")
    parts = spark.createDataFrame([("Dorlo(MI787).492",), ("Other(Y).2",), (None,)], "display_name string")
    gap = A.pattern_gap(dictionary, parts)
    assert gap._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2
    found = {(r["set"], r["name"]) for r in gap.collect()}
    assert {n for s, n in found if s == "strict"} == {"Dorlo(MI787).492", "Dorlo(X).1"}
    assert {n for s, n in found if s == "broad_not_strict"} == {"Brand().7"}
    assert {n for s, n in found if s == "strict_not_extracted"} == {"Dorlo(X).1"}
    assert {n for s, n in found if s == "broad_not_strict_not_extracted"} == {"Brand().7"}
    assert gap.count() == len(found)
