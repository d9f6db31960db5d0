"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weights of hashed n-grams,
trained with follow-the-regularised-leader, whose probabilities are then
calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sightrank.llm.ftrl import Ftrl, softmax
from sightrank.llm.sampling import drawn_texts

#: Prediction for a text without any letter.
UNDETERMINED = "und"
#: N-grams of 1 to LONGEST characters share BUCKETS features.
LONGEST, BUCKETS = 3, 1 << 15
#: Documents of the training sample, about; every fifth of them serves to calibrate.
SAMPLE = 4000
EPOCHS = 3


def has_letter(text: str) -> Column:
    """Column expression: whether the column ``text`` has a letter of any script; number signs are none."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def ngram_counts(text: str) -> np.ndarray:
    """How often the n-grams of each bucket occur in the whole text, in lower case."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    run = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST + 1):
        run = run[: len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1 :]
        hashed = (run * np.uint32(0x9E3779B1)) >> np.uint32(32 - (BUCKETS.bit_length() - 1))
        counts += np.bincount(hashed, minlength=BUCKETS)
    return counts


def tfidf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weights of the n-grams, with a Euclidean length of 1."""
    values = np.log1p(counts) * idf[buckets]
    return values / max(float(np.linalg.norm(values)), 1e-12)


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all texts each bucket occurs, summed task by task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found += ngram_counts(text.as_py()) > 0
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(BUCKETS)
    frequencies[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return frequencies


@F.arrow_udf(BinaryType())
def _sparse_counts(texts: pa.Array) -> pa.Array:
    """Buckets that occur, then their counts, as unsigned 32-bit integers."""

    def packed(text: str) -> bytes:
        counts = ngram_counts(text)
        at = np.flatnonzero(counts)
        return np.concatenate([at, counts[at]]).astype("<u4").tobytes()

    return pa.array([packed(x.as_py()) for x in texts], pa.binary())


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit a model to ``labelled`` (text, lang); rows without either, or without a letter, are left out.

    N-gram statistics cover all rows. The weights come from a random sample of about
    ``sample`` distinct whole texts, drawn alike from every language so that rare ones
    count, which is all that reaches the driver.
    """
    rows = labelled.select("text", "lang").where(has_letter("text") & F.col("lang").isNotNull())
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"), F.count_distinct(F.xxhash64("text")).alias("texts"))
    sizes = {r["lang"]: (r["n"], r["texts"]) for r in counts.collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    frequencies = _document_frequencies(rows.select("text"))
    idf = np.log((1 + sum(n for n, _ in sizes.values())) / (1 + frequencies)) + 1
    each = sample / len(languages)
    share = F.element_at(F.create_map(*(F.lit(v) for k in languages for v in (k, each / sizes[k][1]))), F.col("lang"))
    taken = drawn_texts(rows, share).select("lang", _sparse_counts("text").alias("counts")).toPandas()
    taken = taken.sort_values(["lang", "counts"]).sample(frac=1, random_state=7)

    examples = []
    for lang, packed in zip(taken["lang"], taken["counts"]):
        buckets, counts = np.frombuffer(packed, "<u4").reshape(2, -1)
        examples.append((languages.index(lang), buckets, tfidf(buckets, counts, idf)))
    learned = examples if len(examples) < 50 else [x for i, x in enumerate(examples) if i % 5]
    model = Ftrl(BUCKETS + 1, len(languages), alpha=1.0, beta=0.1, l1=0.02, l2=0.01)
    for _ in range(EPOCHS):
        for lang, buckets, values in learned:
            rows_of, values = np.append(buckets, BUCKETS), np.append(values, 0.1)  # the last is the bias
            weights = model.weights(rows_of)
            error = softmax(values @ weights)
            error[lang] -= 1
            model.learn(rows_of, weights, values[:, None] * error)
    weights = model.weights(slice(None))
    fitted = LanguageModel(languages, idf, weights[:-1], weights[-1] * 0.1, 1.0)
    kept = examples[::5]
    scores = np.array([values @ fitted.weights[buckets] + fitted.bias for _, buckets, values in kept])
    answers = np.array([lang for lang, *_ in kept])
    return fitted._replace(temperature=_temperature(scores, answers))


def _temperature(scores: np.ndarray, answers: np.ndarray) -> float:
    """The divisor of the scores under which the right answers are likeliest.

    A small share of doubt, less with more answers, keeps a faultless sample from
    asking for certainty.
    """
    doubt = 1 / (len(answers) + 2)

    def loss(temperature: float) -> float:
        logs = np.log(softmax(scores / temperature) + 1e-300)
        return -(1 - doubt) * logs[np.arange(len(answers)), answers].mean() - doubt * logs.mean()

    return float(min(np.geomspace(0.02, 20, 200), key=loss))


def predicted_language(text, model: LanguageModel):
    """Column expression: a struct of lang and score, the calibrated probability of that language.

    A null text, one without a letter, and any text under a model that has seen no
    language get ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        found: list[tuple[str, float]] = []
        for x in texts:
            text = x.as_py()
            if not text or not model.languages or not any(map(str.isalpha, text)):
                found.append((UNDETERMINED, 0.0))
                continue
            counts = ngram_counts(text)
            buckets = np.flatnonzero(counts)
            scores = tfidf(buckets, counts[buckets], model.idf) @ model.weights[buckets] + model.bias
            chances = softmax(scores / model.temperature)
            best = int(chances.argmax())
            found.append((model.languages[best], min(1.0, float(chances[best]))))
        langs, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
        )

    return predict(text)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with lang_pred and lang_score, by a model trained on ``labelled`` (text, lang).

    Only text enters a prediction. Columns of those two names are replaced.
    """
    guess = predicted_language("text", train(labelled))
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    return docs.select(*kept, guess.alias("guess")).select(
        *kept, F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("lang_score")
    )
