"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its words, each hashed into a wide feature space. A
chi-squared test keeps the features that go with the label, so that rare words
cannot be learnt by heart. Beside a weight per feature, the model learns a
short vector per feature, whose products weigh pairs of words that say more
together than each alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import materialise

FEATURES = 1 << 26
DEPENDENCE = 24.0  # chi-squared value that a feature must reach; chance exceeds it once in a million
KEPT_FEATURES = 1 << 14  # size of the space in which the kept features are learnt
FACTORS = 4
TRAINING_ROWS = 20_000  # bound of the labelled sample that the model is fitted on


@dataclass(frozen=True)
class ToxicityModel:
    """Features that go with the label, and the machine over them; without one, ``share`` scores every text."""

    share: float
    features: tuple[int, ...] = ()
    machine: FMClassificationModel | None = None


def hashed_terms(text: Column) -> Column:
    """The distinct words of a text, lower-cased and hashed; none for a null text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(
        F.transform(F.filter(words, lambda w: w != ""), lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)))
    )


def _vectors(rows: DataFrame, features: tuple[int, ...]) -> DataFrame:
    """Add ``features``, a vector of the chosen features among ``terms``."""
    kept = F.array_intersect(F.array(*map(F.lit, features)).cast("array<long>"), "terms").cast("array<string>")
    hashing = HashingTF(numFeatures=KEPT_FEATURES, binary=True, inputCol="kept", outputCol="features")
    return hashing.transform(rows.withColumn("kept", kept)).drop("terms", "kept")


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, seed: int = 3) -> ToxicityModel:
    """Fit a model on the labelled documents, or on about ``rows`` of them if there are more.

    Reads ``doc_id`` and ``text`` of the documents, ``doc_id`` and ``toxic`` (0
    or 1) of the labels; text and label are all the model sees. An id that is
    labelled both ways counts as toxic, and one with several texts gives one of
    them. Where nothing can be learnt (one label only, or no word that goes
    with it), the share of toxic rows becomes the score of every text.

    The sample is drawn from the ids, so only its own texts are shuffled. Of its
    terms, the model keeps the ``KEPT_FEATURES // 4`` that go with one label most.
    """
    known = materialise(
        labels.where("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi"),
        "toxicity-labels",
    )
    share = min(1.0, rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The drawn ids are bounded by ``rows``, however many labels there are.
    sample = materialise(
        documents.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .select("toxic", hashed_terms(F.col("text")).alias("terms")),
        "toxicity-sample",
    )
    count, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    if not 0 < toxic < count:
        return ToxicityModel(toxic / max(count, 1))
    both, seen = F.sum("toxic"), F.count("*")
    difference = both * count - seen * toxic
    dependence = count * difference * difference / (seen * (count - seen) * toxic * (count - toxic))
    chosen = (
        sample.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.when(seen < count, dependence).alias("dependence"))
        .where(F.col("dependence") >= DEPENDENCE)
        .orderBy(F.desc("dependence"), "term")
        .limit(KEPT_FEATURES // 4)
    )
    features = tuple(sorted(r["term"] for r in chosen.collect()))
    if not features:
        return ToxicityModel(toxic / count)
    vectors = materialise(_vectors(sample, features).coalesce(8), "toxicity-features")
    machine = FMClassifier(
        labelCol="toxic", factorSize=FACTORS, maxIter=60, stepSize=0.1, regParam=0.001, seed=seed
    ).fit(vectors)
    return ToxicityModel(toxic / count, features, machine)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text from 0 to 1; higher is likelier toxic.

    Reads ``doc_id`` and ``text``; other columns play no part. Returns one row
    per input row: ``doc_id`` and ``score``. Null and empty texts have no words
    and get the model's score for none.
    """
    if model.machine is None:
        return documents.select("doc_id", F.lit(model.share).alias("score"))
    terms = documents.select("doc_id", hashed_terms(F.col("text")).alias("terms"))
    scored = model.machine.transform(_vectors(terms, model.features))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("score"))
