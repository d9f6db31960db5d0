"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

The features of a text are its words, its pairs of neighbouring words and its pairs
with one word between them. FTRL-proximal training gives each feature a learning
rate of its own and leaves most weights at exactly 0, so what every task needs for
scoring is a short list of features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sightrank.llm.ftrl import Ftrl
from sightrank.llm.staging import staged
from sightrank.llm.word_hashes import runs_of_words, word_hashes

#: Labelled documents of the training sample, about.
SAMPLE = 12_000
#: Features that fewer sampled documents have are left out.
LEAST_DOCUMENTS = 3
EPOCHS = 4


class ToxicityModel(NamedTuple):
    features: np.ndarray  # hashes, ascending
    weights: np.ndarray
    bias: float


def features_of(text: str) -> np.ndarray:
    """32-bit hashes of the text's features, each once, ascending."""
    words = word_hashes(text)
    hashes = np.concatenate([words, runs_of_words(words, 2), runs_of_words(words, 2, gap=2)])
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32))


@F.arrow_udf(BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features_of(x.as_py() or "").tobytes() for x in texts], pa.binary())


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each distinct text and label one doc_id, with the text's hash instead of the text.

    The hash is worked out where the documents are read, so no text moves to meet its label.
    """
    hashed = docs.select("doc_id", F.xxhash64(F.lit("sample"), "text").alias("text_hash"))
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    return hashed.join(known, "doc_id").groupBy("text_hash", "toxic").agg(F.min("doc_id").alias("doc_id"))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model to the ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    The weights come from a random sample of about ``sample`` distinct whole texts,
    which is all that reaches the driver. Without both labels the model scores all texts alike.
    """
    texts = staged(labelled_texts(docs, labels), "labelled-texts")
    share = sample / max(texts.count(), 1)
    drawn = texts.where(F.pmod("text_hash", F.lit(1 << 30)) < share * (1 << 30)).select("doc_id", "toxic", "text_hash")
    # The sample's size bounds this broadcast.
    same_text = F.xxhash64(F.lit("sample"), "text") == F.col("text_hash")
    found = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where(same_text)
    taken = found.select("toxic", "text_hash", _features("text").alias("features")).toPandas()
    taken = taken.drop_duplicates(["text_hash", "toxic"])  # repeated rows of a document
    taken = taken.sort_values(["toxic", "features"]).sample(frac=1, random_state=7)
    found = [np.frombuffer(x, np.uint32) for x in taken["features"]]
    labels = taken["toxic"].to_numpy(float)
    if not 0 < labels.sum() < len(labels):
        rate = (labels.sum() + 1) / (len(labels) + 2)
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), float(np.log(rate / (1 - rate))))
    known, counts = np.unique(np.concatenate(found), return_counts=True)
    known = known[counts >= LEAST_DOCUMENTS]
    examples = [np.append(_places(x, known), len(known)) for x in found]  # the last is the bias
    model = Ftrl(len(known) + 1, 1, alpha=0.5, beta=1.0, l1=2.0, l2=0.1)
    for _ in range(EPOCHS):
        for at, label in zip(examples, labels):
            weights = model.weights(at)
            chance = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30)))
            model.learn(at, weights, np.full_like(weights, chance - label))
    weights = model.weights(slice(None))[:, 0]
    used = np.flatnonzero(weights[:-1])
    return ToxicityModel(known[used], weights[used], float(weights[-1]))


def _places(features: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where those of ``features`` that are known stand in ``known``."""
    at = np.searchsorted(known, features)
    at[at == len(known)] = 0
    return at[known[at] == features] if len(known) else at[:0]


def toxicity(text, model: ToxicityModel):
    """Column expression: how likely the text is toxic, from 0 to 1; null reads as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sums = [model.weights[_places(features_of(x.as_py() or ""), model.features)].sum() for x in texts]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float) + model.bias, -30, 30))), pa.float64())

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with toxicity, by a model trained on those that ``labels`` (doc_id, toxic) marks.

    Only text enters a score. A column named toxicity is replaced. Labels other than 0 and 1,
    and those of unknown or missing documents, are left out.
    """
    kept = [c for c in docs.columns if c != "toxicity"]
    return docs.select(*kept, toxicity("text", train(docs, labels)).alias("toxicity"))
