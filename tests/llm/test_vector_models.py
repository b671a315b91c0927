"""Vector codes, whitening and subword ids on small made-up tables, against plain computations."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from quarry.llm import eigenpairs, piece_encoding, vector_codes, whitening

VECTORS = "vec_id long, embedding array<float>, label int, x string, code int"


def odd_vectors(spark, count: int, width: int, seed: int):
    """Grouped random vectors with copies, nulls and columns named like results."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, width))
    vectors = (centres[rng.integers(0, 6, count)] + rng.standard_normal((count, width)) * 0.3).astype(np.float32)
    vectors[5:40] = vectors[5]
    rows = [(i * 3, v.tolist(), None if i % 7 == 0 else i % 4, "x", 1) for i, v in enumerate(vectors)]
    unusable = [None, [math.nan] * width, [math.inf] + [0.0] * (width - 1), [None] * width]
    return vectors, spark.createDataFrame(rows + [(i, v, 1, None, None) for i, v in enumerate(unusable)], VECTORS)


def plain_codebooks(x: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].copy()
    for step in range(rounds + 1):
        distances = ((x[:, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=1)
        if step == rounds:
            return codes, distances.min(axis=1).sum(axis=1), books.transpose(1, 0, 2)
        for p in range(parts):
            for e in range(len(books)):
                if (codes[:, p] == e).any():
                    own = x[codes[:, p] == e, p]
                    books[e, p] = own.sum(axis=0) // len(own)


def test_vector_codes_against_comparing_all_entries(spark):
    vectors, table = odd_vectors(spark, 500, 24, 3)
    x = np.floor(vectors.astype(np.float64) * 4096).astype(np.int64)
    codes, errors, books = plain_codebooks(x, 8, 16, 6)
    found = {r["vec_id"]: r for r in vector_codes.code_vectors(table.repartition(3)).collect()}
    assert sorted(found) == [i * 3 for i in range(500)]
    labels = [None if i % 7 == 0 else i % 4 for i in range(500)]
    shared = {k: sum(int(e) for e, own in zip(errors, labels) if own == k) for k in set(labels)}
    digest = hashlib.sha256(",".join(str(c) for c in books.ravel()).encode()).hexdigest()
    for i in range(500):
        row = found[i * 3]
        assert row["code"] == "".join(f"{c:02x}" for c in codes[i])
        assert (row["error"], row["label_error"]) == (errors[i], shared[labels[i]])
        assert row["codebooks_sha256"] == digest


def test_ball_search_keeps_ties_with_the_lower_entry():
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-3, 4, (4000, 2)), rng.integers(-3, 4, (12, 2))
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    for home in (np.zeros(4000, np.int64), rng.integers(0, 12, 4000)):
        found, least = vector_codes.nearest_entries(parts, home, entries)
        assert (found == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_vector_codes_of_few_and_odd_rows(spark):
    _, table = odd_vectors(spark, 10, 24, 4)
    assert vector_codes.code_vectors(table.limit(0)).count() == 0
    assert vector_codes.code_vectors(table.where("embedding is null")).count() == 0
    few = vector_codes.code_vectors(table.where("vec_id < 6 or vec_id is null").union(table.where("vec_id = 3")))
    assert sorted((r["vec_id"], r["error"]) for r in few.collect()) == [(0, 0), (3, 0), (3, 0)]
    short = spark.createDataFrame([(1, [0.5], None), (2, [0.5] + [0.0] * 8, None)], "vec_id long, embedding array<double>, label int")
    assert {r["code"] for r in vector_codes.code_vectors(short).collect()} == {"00" * 8}
    with pytest.raises(Exception, match="must stay below"):
        vector_codes.code_vectors(short.selectExpr("vec_id", "array(1e9D) as embedding", "label")).count()


@pytest.mark.parametrize("size, basis", [(1, None), (12, None), (90, None), (200, 40)])
def test_leading_eigenpairs_reach_double_precision(size, basis):
    rng = np.random.default_rng(size)
    rows = rng.standard_normal((3 * size, size)) * (1 + 0.02 * np.arange(size))
    matrix = rows.T @ rows / len(rows)
    values, vectors = eigenpairs.leading_eigenpairs(lambda block: matrix @ block, size, 10, basis)
    wanted, known = np.linalg.eigh(matrix)
    assert np.allclose(values, wanted[::-1][:10], rtol=1e-13)
    assert np.allclose(np.abs((vectors * known[:, ::-1][:, :10]).sum(axis=0)), 1, atol=1e-12)


def test_equal_eigenvalues_are_all_found():
    matrix = np.diag([5.0, 5, 5, 2, 2, 1, 0, 0])
    values, vectors = eigenpairs.leading_eigenpairs(lambda block: matrix @ block, 8, 5)
    assert np.allclose(values, [5, 5, 5, 2, 2]) and np.allclose(vectors.T @ vectors, np.eye(5))


def test_whitening_against_a_full_decomposition(spark):
    vectors, table = odd_vectors(spark, 400, 20, 6)
    x = np.floor(vectors.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, known = np.linalg.eigh(centred.T @ centred / len(fit))
    values, known = values[::-1], known[:, ::-1]
    wanted = (x - fit.mean(axis=0)) @ known[:, :16] / np.sqrt(values[:16])
    found = whitening.whiten(table.repartition(3)).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 400 * 16 and set(found["n"]) == {len(fit)}
    own = found["whitened"].to_numpy().reshape(400, 16)
    signs = np.sign((own * wanted).sum(axis=0))
    assert np.allclose(own * signs, wanted, atol=1e-9)
    deviations = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(axis=0))) for row in x]
    assert found["deviation"].tolist() == [d for d in deviations for _ in range(16)]
    assert np.allclose(found["explained"].to_numpy()[:16], values[:16] / values.sum(), rtol=1e-12)
    assert found["identity_error"].max() < 1e-9


def test_whitening_of_few_and_odd_rows(spark):
    _, table = odd_vectors(spark, 60, 5, 7)
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.where("vec_id between 15 and 100")).count() == 0  # all equal
    assert whitening.whiten(table.where("vec_id in (0, 6, 12)")).groupBy("vec_id").count().collect()[0]["count"] == 2
    schema = "vec_id long, embedding array<double>"
    short = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [])], schema)
    assert sorted(r["vec_id"] for r in whitening.whiten(short).where("component = 1").collect()) == [1, 2, 2, 3]


def test_deviations_beyond_64_bits_are_null():
    centre = whitening.Centre(3_000_000_000, np.array([3_000_000_000 * 7 + 5]))
    assert centre.deviations(np.array([[7], [8], [11]])).to_pylist() == [25, (3_000_000_000 - 5) ** 2, None]


@pytest.fixture(scope="module")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts() -> list[str]:
    """Made-up texts: runs of spaces and letters, control characters, several scripts and special pieces."""
    rng = random.Random(1)
    alphabets = ["ab ", "aAbB ▁", "etaoin shrdlu  ", "wxcaled ", "0123 .,-", "▁ \n\t<>s/", "中文字符的 日本"]
    texts = ["".join(rng.choice(a) for _ in range(rng.randint(0, 300))) for a in alphabets for _ in range(60)]
    texts += ["", " ", "   a", "x" + " " * 40 + "y", "▁", "<s> </s> <0x0A>", "\x00a\x00", "﻿a", "�", "😀😀 👨‍👩‍👧"]
    return texts + ["a" * 3000, " " * 3000 + "the" + " " * 900, "".join(rng.choice("etaoinshr") for _ in range(9000))]


def test_pieces_equal_those_of_the_library(spark, piece_model):
    texts = [*odd_texts(), None]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, *texts[:9]])], "doc_id long, text string, ids string")
    encoded = piece_encoding.encode_pieces(table.repartition(3), piece_model)
    found = piece_encoding.decode_pieces(encoded, piece_model).orderBy("doc_id").collect()
    library = SentencePieceProcessor(model_file=piece_model)
    assert len(found) == len(texts) + 9
    for row, text in zip(found, [*texts, *texts[:9]]):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids, text
        assert row["text"] == library.decode(ids), text
    assert piece_encoding.decode_pieces(piece_encoding.encode_pieces(table.limit(0), piece_model), piece_model).count() == 0


def test_any_ids_decode_like_the_library(piece_model):
    with open(piece_model, "rb") as file:
        pieces = piece_encoding.PieceModel(file.read())
    library, rng = SentencePieceProcessor(model_file=piece_model), random.Random(2)
    for size in range(200):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(size % 12)]
        assert pieces.decode([np.array(ids, np.int64)]) == [library.decode(ids)], ids
