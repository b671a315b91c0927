"""The corpus operators applied to whole tables, with their production settings.

Each function takes the session and the folder of the tables, one
``<table>.parquet`` each, and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.backoff_scores import score_documents
from quarry.llm.contamination import find_contamination
from quarry.llm.corpus_shuffle import shuffle_into_shards
from quarry.llm.license_scan import scan_licenses
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.piece_encoding import decode_pieces, encode_pieces
from quarry.llm.pseudonyms import pseudonymise
from quarry.llm.storage import materialise, read_table
from quarry.llm.sequence_packing import pack_pieces
from quarry.llm.tokens import token_pieces
from quarry.llm.toxicity import fit_toxicity, score_toxicity
from quarry.llm.url_rules import UrlRule, judge_urls
from quarry.llm.vector_codes import code_vectors
from quarry.llm.vector_search import nearest_vectors
from quarry.llm.whitening import whiten

URL_RULES = [
    UrlRule("org/", "allow"),
    UrlRule("example.org/es/", "block"),
    UrlRule("example.org/en/1", "block"),
    UrlRule("com/fr/", "allow"),
    UrlRule("com/de/", "block"),
]
PSEUDONYM_KEY = "corpus"  # a deployment passes its own secret
SHARDS = 8
SEQUENCE_TOKENS = 2048
TOXIC_SCORE = 0.3


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymise(read_table(spark, folder, "documents"), PSEUDONYM_KEY)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return scan_licenses(read_table(spark, folder, "documents"))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a global shuffle, with a checksum of its text."""
    shuffled = shuffle_into_shards(read_table(spark, folder, "documents"), SHARDS)
    return shuffled.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequence and place of every piece of the documents, with a checksum of its ids."""
    pieces = token_pieces(read_table(spark, folder, "documents"), default_tokenizer(), SEQUENCE_TOKENS)
    summed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(materialise(summed, "token-pieces"), SEQUENCE_TOKENS)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts every document."""
    return score_documents(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a benchmark item."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(documents, read_table(spark, folder, "labels").where(~held_out))
    scores = score_toxicity(documents, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """An eight-byte code for every embedding, and how far off the codes are."""
    return code_vectors(read_table(spark, folder, "embeddings"))


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's subword ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(read_table(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of every embedding."""
    return whiten(read_table(spark, folder, "embeddings"))
