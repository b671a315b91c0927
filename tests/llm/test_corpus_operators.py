"""The corpus operators on small made-up tables, against brute force or an exact law."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from quarry.llm import (
    backoff_scores,
    contamination,
    corpus_shuffle,
    license_scan,
    near_duplicates,
    pseudonyms,
    queries,
    sequence_packing,
    tokens,
    toxicity,
    url_rules,
    vector_search,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> list[str]:
    """Invented words; no seed shares a run of five with another."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, empty and repeated texts, a very long one, and columns named like results."""
    texts = [None, "", "", "?!", "one two", "word " * 60_000, " ".join(prose(1, 50)), " ".join(prose(1, 50)), None]
    return documents(spark, texts).selectExpr("*", "1 as class_id", "'x' as score", "2 as shard", "3 as words")


def test_url_rules_decide_by_the_longest_fit(spark):
    rows = [
        (1, "http://Blog.Example.ORG/es/a?b#c", "blog.example.org", "/es/a", "example.org/es/", "block"),
        (2, "https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
        (3, "https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (4, "http://a.com/x.org/", "a.com", "/x.org/", None, "allow"),
        (5, "http://b.com/de/é", "b.com", "/de/é", "com/de/", "block"),
        (6, None, "", "", None, "allow"),
        (7, "no scheme", "", "", None, "allow"),
        (8, "x://org", "org", "", None, "allow"),
        (9, "x://" + "a" * 50_000 + ".org/", "a" * 50_000 + ".org", "/", "org/", "allow"),
    ]
    pages = spark.createDataFrame([(r[0], r[1], "html") for r in rows], "page_id long, url string, host string")
    judged = url_rules.judge_urls(pages, queries.URL_RULES).orderBy("page_id").collect()
    assert [tuple(r) for r in judged] == [(r[0], *r[2:]) for r in rows]
    assert url_rules.judge_urls(pages.limit(0), queries.URL_RULES).count() == 0


def test_globs_match_like_regular_expressions():
    rng = random.Random(5)
    globs = ["".join(rng.choice("ab/?*") for _ in range(rng.randint(1, 30))) for _ in range(60)]
    texts = ["".join(rng.choice("ab/") for _ in range(rng.randint(0, 12))) for _ in range(200)]
    found = url_rules.GlobAutomaton(globs).match([t.encode() for t in texts])
    for k, glob in enumerate(globs):
        pattern = re.sub(r"\*+", lambda m: ".*" if len(m[0]) > 1 else "[^/]*", glob.replace("?", "."))
        assert [bool(re.fullmatch(pattern, t)) for t in texts] == found[:, k].tolist(), glob


def test_vector_search_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 24)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]  # one common vector
    rows = [(i, [float(x) for x in v], i) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 24, 0), (902, [float("nan")] + [1.0] * 23, 0), (903, [2.0], 0), (960, [3.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).toPandas()
    assert [tuple(r) for r in found[found["query_id"] >= 900].to_numpy()] == [(960, 1, 903, 6.0)]
    hits = 0
    for query in range(0, 600, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:5]
        own = found[found["query_id"] == query].sort_values("rank")
        assert list(own["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(own["score"], scores[own["vec_id"]], rtol=1e-12)
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 0.97 * 150
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # All values are made up for this test.
    text = (
        "card 4111 1111 1111 1111, not 4111 1111 1111 1112; born 1984-02-29, id 123-45-6789, "
        "call +1 (456) 555-2186 or 10.0.0.1, write a.b+c@mail.example.com"
    )
    docs = documents(spark, [text, "x " + text, "clean 12 text", None, ""])
    first, second, clean, null, empty = [
        r["text"] for r in pseudonyms.pseudonymise(docs, "k").orderBy("doc_id").collect()
    ]
    assert second == "x " + first and (clean, null, empty) == ("clean 12 text", None, "")
    parts = re.fullmatch(
        r"card (4\d{3} \d{4} \d{4} \d{4}), not 4111 1111 1111 1112; born ((?:19|20)\d\d-\d\d-\d\d), "
        r"id (\d{3}-\d\d-\d{4}), call (\+1 \(456\) \d{3}-\d{4}) or (\d+\.\d+\.\d+\.\d+), write (\S+@\S+)",
        first,
    )
    assert parts and not any(p in text for p in parts.groups())
    digits = [int(c) for c in parts[1] if c.isdigit()][::-1]
    assert sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def test_pseudonyms_of_common_forms(spark):
    # All values are made up for this test.
    values = {
        "4111 1111 1111 1111": (" 09/27", " 123", ""),
        "12 4111-1111-1111-1111": ("",),
        "3782 822463 10005": (" 1234",),
        "+14155552671": ("",),
        "+1 4155552671": (".",),
        "415-555-2671": ("", ", x"),
        "1.415.555.2671": ("",),
        "(415) 555-2671": ("",),
        "02/29/1984": ("",),
        "29.2.1984": ("",),
        "31/12/1999": ("",),
        "1984/02/29": ("",),
        "29 February 1984": ("",),
        "Feb 29, 1984": ("",),
    }
    cases = [(value, rest) for value, rests in values.items() for rest in rests]
    found = pseudonyms.pseudonymise(documents(spark, [f"a {v}{r}" for v, r in cases]), "k").orderBy("doc_id").collect()
    for (value, rest), row in zip(cases, found):
        assert row["text"].startswith("a ") and row["text"].endswith(rest) and value not in row["text"], row
        if value[0] in "+(14" and "/" not in value:
            assert re.sub(r"\d", "0", row["text"]) == re.sub(r"\d", "0", f"a {value}{rest}")


def test_permuted_digits_are_a_permutation(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    found = numbers.select(pseudonyms.permuted_digits(F.col("n"), F.lit("k"))).distinct().collect()
    assert sorted(r[0] for r in found) == [f"{i:03}" for i in range(1000)]


def test_license_notices(spark, odd_documents):
    mit = dict(license_scan.TEMPLATES[::-1])["MIT"]
    wrapped = mit.replace("under ", "under\n")
    docs = documents(spark, [f"a b c\n{mit}\nd", "Licensed under CC BY-NC 4.0.", f"x\n\n{wrapped}\n\ny", "no licence"])
    found = license_scan.scan_licenses(docs).select("doc_id", "license", "dice").orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(0, "MIT", 1.0), (1, "CC-BY-NC-4.0", 1.0), (2, "MIT", 1.0)]
    assert license_scan.scan_licenses(odd_documents).count() == 0


def test_license_notices_within_other_words(spark):
    mit = dict(license_scan.TEMPLATES[::-1])["MIT"]
    block = "\n * ".join(["/* " + " ".join(prose(1, 60)), *re.findall(r".{1,70}(?: |$)", mit), " ".join(prose(2, 60))])
    texts = [
        "This article is licensed under CC BY 4.0.",
        "Copyright 2020 Jane Doe. Released under the MIT License.",
        block,
        " ".join([*prose(3, 300), "Licensed under CC BY-NC 4.0. Images are licensed under CC BY 4.0.", *prose(4, 300)]),
    ]
    found = license_scan.scan_licenses(documents(spark, texts)).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [
        (0, "CC-BY-4.0"), (1, "MIT"), (2, "MIT"), (3, "CC-BY-4.0"), (3, "CC-BY-NC-4.0")
    ]


def test_notices_of_common_licences(spark):
    notices = {
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "BSL-1.0": "// Distributed under the Boost Software License, Version 1.0.",
        "CC-BY-3.0": "Text is licensed under CC BY 3.0.",
        "CC-BY-SA-3.0": "Licensed under CC BY-SA 3.0",
        "BSD-3-Clause": "# SPDX-License-Identifier: BSD-3-Clause",
        "GPL-2.0-only": "/* SPDX-License-Identifier: GPL-2.0-only */",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        **{name: text for name, text in license_scan.TEMPLATES if name in ("GPL", "LGPL", "AGPL", "EPL-2.0", "ISC", "BSD")},
    }
    around = [" ".join([*prose(50, 80), text, *prose(51, 80)]) for text in notices.values()]
    found = license_scan.scan_licenses(documents(spark, [*notices.values(), *around])).collect()
    assert {r["doc_id"]: r["license"] for r in found} == dict(enumerate([*notices, *notices])) and len(found) == 2 * len(notices)


def test_templates_of_the_caller_are_found_within_other_words(spark):
    own = [("House", "Only members of the archive may copy this page.")]
    text = " ".join([*prose(52, 50), own[0][1], *prose(53, 50)])
    found = license_scan.scan_licenses(documents(spark, [text, "members of the archive"]), own).collect()
    assert [(r["doc_id"], r["license"], r["dice"]) for r in found] == [(0, "House", 1.0)]
    with pytest.raises(ValueError, match="two words"):
        license_scan.scan_licenses(documents(spark, [text]), [("x", "word")])


def test_shuffle_keeps_every_row_once(spark, odd_documents):
    docs = documents(spark, [f"text {i}" for i in range(300)]).unionByName(odd_documents.select(*DOCS.split()[::2]))
    found = corpus_shuffle.shuffle_into_shards(docs, 8, bucket_bytes=2000)
    rows = found.collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert corpus_shuffle.shuffle_into_shards(docs.limit(0), 8).count() == 0


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_alignment_against_the_full_table():
    rng, pairs = np.random.default_rng(0), []
    for _ in range(300):
        a = rng.integers(0, 30, rng.integers(1, 80)).tolist()
        b = [x for x in a if rng.random() > 0.1]
        for _ in range(rng.integers(0, 12)):
            b.insert(rng.integers(0, len(b) + 1), 99)
        pairs.append((a, b or [1]))
    expected = [edits(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9 for a, b in pairs]
    found = near_duplicates.aligned([(np.array(a, np.uint64), np.array(b, np.uint64)) for a, b in pairs])
    assert found.tolist() == expected and 0 < sum(expected) < 300


def test_near_duplicates_join_copies_and_leave_the_rest(spark, odd_documents):
    texts, expected = [], []
    for base in range(20):
        words = prose(100 + base, 120)
        for copy in range(4):
            changed = list(words)
            for k in range(copy):
                changed[(17 * copy + 31 * k) % 120] = f"new{copy}{k}"
            expected.append(base * 4)
            texts.append(" ".join(changed))
    shared = " ".join(prose(7, 60))
    for k in range(10):  # a common passage alone makes no duplicate
        expected.append(len(texts))
        texts.append(shared + " " + " ".join(prose(500 + k, 90)))
    found = near_duplicates.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["class_id"] for r in found] == expected
    odd = near_duplicates.near_duplicates(odd_documents).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["class_id"]) for r in odd] == [*zip(range(9), [0, 1, 1, 3, 4, 5, 6, 6, 8])]
    assert near_duplicates.near_duplicates(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("similarity", [0.8, 0.85, 0.9])
def test_similar_texts_share_a_sketch(similarity):
    rng, missed = np.random.default_rng(1), 0
    for _ in range(500):
        first = rng.integers(0, 1 << 60, 400).astype(np.uint64)
        second = first.copy()
        second[rng.choice(400, round(400 * (1 - similarity)), replace=False)] += np.uint64(1)
        missed += not (near_duplicates.order_sketches(first) == near_duplicates.order_sketches(second)).any()
    assert missed <= 5


def test_an_original_joins_copies_that_differ_from_each_other(spark):
    rng, original = random.Random(3), prose(40, 300)
    texts = [" ".join(f"n{copy}x{k}" if rng.random() < 0.12 else w for k, w in enumerate(original)) for copy in range(120)]
    texts[60] = " ".join(original)
    found = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r["class_id"] for r in found} == {0}


def test_similar_texts_meet_inside_a_group_of_others(spark):
    """Similar pairs among texts that share most of their sketches, but too few words to be similar."""
    rng, passage = random.Random(6), prose(600, 140)
    texts = [" ".join(passage + prose(700 + k, 60)) for k in range(150)]
    pairs = {30 + k: 70 + k for k in range(12)}
    for first, second in pairs.items():
        texts[second] = " ".join("new" if rng.random() < 0.1 else w for w in texts[first].split())
    found = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    partners = {second: first for first, second in pairs.items()}
    assert {r["doc_id"]: r["class_id"] for r in found} == {k: partners.get(k, k) for k in range(150)}


def test_similar_texts_that_share_only_a_common_passage_meet(spark):
    """Every fifth word outside the passage differs, so no other run of five words is left in common."""
    passage = prose(800, 50)
    texts = [" ".join(passage + prose(900 + k, 100)) for k in range(200)]
    partners = {90 + k: 40 + k for k in range(10)}
    for second, first in partners.items():
        texts[second] = " ".join("new" if k >= 50 and k % 5 == 2 else w for k, w in enumerate(texts[first].split()))
    found = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {k: partners.get(k, k) for k in range(200)}


def test_token_table_equals_the_tokenizer(odd_documents):
    with open(queries.default_tokenizer(), encoding="utf-8") as file:
        table = tokens.WordTokens(file.read())
    texts = ["", "  a b\tc\r\nd ", "I'll<|endoftext|> x\u0301 É\x1cq ΑΣ, 12ab３\x85k", "don't " * 3, "The cat. THE CAT!"]
    texts += ["<|ENDOFTEXT|> a<|endoftext|>b", "('S 'twas we'Re, o'clock=\u0338 9'll é.É,x", "K\u0307.I\u0307!\x0b-\xa0a_b"]
    direct = table.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in table.encode(pa.array(texts))] == [x.ids for x in direct]


def test_packing_places_every_token_once(spark, odd_documents):
    docs = documents(spark, [" ".join(prose(i, 5 + 7 * i % 90)) for i in range(150)]).unionByName(
        odd_documents.select(*DOCS.split()[::2]).withColumn("doc_id", F.col("doc_id") + 1000)
    )
    pieces = tokens.token_pieces(docs, queries.default_tokenizer(), 256).persist()
    packed = sequence_packing.pack_pieces(pieces, 256).toPandas()
    assert len(packed) == pieces.count()
    total = 0
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = sequence["offset"] + sequence["length"]
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 256
        total += 1
    assert total <= math.ceil(packed["length"].sum() / 256) * 1.02 + 1
    assert sequence_packing.pack_pieces(pieces.limit(0), 256).count() == 0


def test_backoff_scores_against_counting(spark, odd_documents):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abcdef") for _ in range(rng.randint(0, 25))) for _ in range(40)] + ["zz a b", None]
    found = backoff_scores.score_documents(documents(spark, texts)).orderBy("doc_id").collect()
    grams = [Counter(tuple(w[i : i + n]) for n in (1, 2, 3) for i in range(len(w) - n + 1)) for w in ((t or "").split() for t in texts)]
    total = sum(grams, Counter())
    words = sum(len((t or "").split()) for t in texts)
    for row, text, own in zip(found, texts, grams):
        split, expected = (text or "").split(), 0.0
        rest = max(1, words - len(split))
        for i in range(len(split)):
            for n in range(min(3, i + 1), 0, -1):
                gram = tuple(split[i - n + 1 : i + 1])
                if count := total[gram] - own[gram]:
                    context = total[gram[:-1]] - own[gram[:-1]] if n > 1 else rest
                    expected += math.log(0.4 ** (3 - n) * count / context)
                    break
            else:
                expected += math.log(0.5 * 0.4**2 / rest)
        assert row["log_score"] == pytest.approx(expected), text
    assert backoff_scores.score_documents(odd_documents).count() == 9
    assert backoff_scores.score_documents(odd_documents.limit(0)).count() == 0


def test_backoff_counts_take_little_more_space_than_the_texts(spark):
    """A block sends each distinct n-gram once, in about five bytes, and gets the counts of the other blocks."""
    texts = [" ".join(prose(seed, 20_000)) for seed in (1, 1, 2)]
    blocks = [pd.DataFrame({"block": k, "doc_id": str(k), "text": [t]}) for k, t in enumerate(texts)]
    sent = [backoff_scores._block_counts(b, 3, 16) for b in blocks]
    grams = sum(len(x) // 4 for x in sent[2]["counts"])
    assert 50_000 < grams < 60_000 and sent[2]["part"].is_unique
    everything = pd.concat(sent)
    others = pd.concat(backoff_scores._counts_of_others(rows) for _, rows in everything.groupby("part"))
    unseen = [backoff_scores._block_scores(b, others[others["block"] == k], 3)["unseen"].item() for k, b in enumerate(blocks)]
    assert unseen[0] == unseen[1] == 0 < unseen[2]
    # The scores don't depend on how texts are dealt into blocks.
    docs = documents(spark, [" ".join(prose(k % 7, 40 + k)) for k in range(30)])
    one, many = (backoff_scores.score_documents(docs, block_chars=n).orderBy("doc_id").collect() for n in (10**6, 900))
    assert [r["unseen"] for r in one] == [r["unseen"] for r in many]
    assert [r["log_score"] for r in one] == pytest.approx([r["log_score"] for r in many])


def test_contamination_is_exact_containment(spark, odd_documents):
    items = [prose(900 + i, 20 + 30 * i) for i in range(5)] + [["too", "short"]]
    long = prose(1, 3000)
    texts = [" ".join([*long[:2000], *item, *long[2000:]]) for item in items]
    texts += [" ".join(items[2][: len(items[2]) // 2]), " ".join(long), None, ""]
    bench = spark.createDataFrame([(i, " ".join(x), 1) for i, x in enumerate(items)], "item_id long, text string, doc_id int")
    found = contamination.find_contamination(documents(spark, texts), bench).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["item_id"], r["containment"]) for r in found] == [(i, i, 1.0) for i in range(5)]
    assert contamination.find_contamination(odd_documents, bench).count() == 0
    assert contamination.find_contamination(odd_documents, bench.limit(0)).count() == 0


def test_short_benchmark_items_must_occur_whole(spark):
    items = [(1, "Grolk snarv, TIV!"), (2, "a b c d"), (3, "two words"), (4, "one two three four five"), (5, "")]
    texts = ["x grolk snarv tiv y", "grolk snarv", "a b c", "z a-b c d", "two words", "grolk snarv tiv", "one two three four", "Grolk snarv x tiv"]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_contamination(documents(spark, texts), bench).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (3, 2, 1, 1.0), (5, 1, 1, 1.0)]


def test_items_that_a_document_holds_in_part(spark):
    """The share of an item's runs is exact on both sides of the threshold."""
    item = prose(77, 104)  # 100 runs of five words
    texts = [" ".join(prose(78, 500) + item[:n] + prose(79, 500)) for n in (104, 94, 84, 83, 60)]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = contamination.find_contamination(documents(spark, texts), bench).orderBy("doc_id").collect()
    assert [(r["doc_id"], round(r["containment"], 9)) for r in found] == [(0, 1.0), (1, 0.9), (2, 0.8)]


def test_toxicity_learns_held_out_rows(spark, odd_documents):
    # "grolk" and "snarv" are made-up insults.
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        words = prose(i, 40) + ([["grolk", "snarv"][i % 2]] if toxic else [])
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 400"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 400"), model).collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 5 == 0) for r in scored)
    odd = toxicity.score_toxicity(odd_documents, model).collect()
    assert len(odd) == 9 and all(0 <= r["score"] <= 1 for r in odd)
    assert toxicity.fit_toxicity(table, table.limit(0)).share == 0


def test_toxicity_sample_counts_an_id_once(spark):
    texts = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (3, None), (3, 0), (9, 1), (None, 1)], "doc_id long, toxic int"
    )
    assert toxicity.fit_toxicity(texts, labels).share == pytest.approx(1 / 3)


def test_checksums_of_shards(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: r["text"] for r in queries.read_table(spark, folder, "documents").collect()}
    for row in queries.corpus_shards(spark, folder).collect():
        assert row["text_crc32"] == zlib.crc32(texts[row["doc_id"]].encode())
