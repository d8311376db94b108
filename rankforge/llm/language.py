"""Language identification by sparse logistic regression on character n-grams.

Texts are described by the TF-IDF weights of their character 1- to 3-grams,
hashed into :data:`BUCKETS` buckets. Document frequencies come from all
documents that may be learned from. The regression itself is fitted on a
bounded sample of them, with the follow-the-regularised-leader rule: L1 keeps
most weights at zero, L2 keeps the others small. A temperature, fitted on
documents the regression has not seen, turns its scores into honest
probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
GRAMS = 3
#: Labelled documents of each language that the regression is fitted on.
SAMPLE_PER_LANGUAGE = 500
EPOCHS = 4
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.001
UNKNOWN = "und"

_OTHER = re.compile(r"[\W\d_]+")
_CHUNK = 1 << 20


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket's n-grams occur in the letters of a text; None without letters."""
    letters = _OTHER.sub(" ", (text or "").lower())
    if not any(map(str.isalpha, letters)):
        return None  # fractions and Roman numerals are numbers too
    counts = np.zeros(BUCKETS)
    letters = f" {letters} "
    for start in range(0, len(letters) - 1, _CHUNK):
        part = letters[start: start + _CHUNK + GRAMS - 1]
        points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        gram = np.zeros(len(points), np.uint32)
        for n in range(1, GRAMS + 1):
            if len(points) < n:
                break
            gram = gram[: len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1:] + np.uint32(n)
            mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x9E3779B1)
            counts += np.bincount((mixed >> np.uint32(18))[:_CHUNK], minlength=BUCKETS)
    return counts


@dataclass
class Model:
    """Weights by bucket and language; ``idf`` by bucket; ``temperature`` divides the scores."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / max(np.sqrt(weighted @ weighted), 1e-12)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _softmax((features @ self.weights + self.bias) / self.temperature)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _frequencies(labelled: DataFrame) -> DataFrame:
    """Documents per language and bucket; bucket -1 counts the documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                counts = gram_counts(text.as_py())
                if counts is not None:
                    own = found.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                    own[1:] += counts > 0
                    own[0] += 1
        for lang, own in found.items():
            buckets = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(buckets)), "bucket": pa.array(buckets - 1, pa.int32()), "n": own[buckets],
            })

    return labelled.select("text", "lang").mapInArrow(run, "lang string, bucket int, n bigint")


def _sampled_features(sample: DataFrame) -> tuple[list[np.ndarray], list[np.ndarray], list[str]]:
    """Buckets, counts and language of each sampled document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                counts = gram_counts(text.as_py())
                if counts is not None:
                    buckets = np.flatnonzero(counts)
                    rows.append({"lang": lang, "buckets": buckets.astype(np.int32), "counts": counts[buckets]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("lang", pa.string()), ("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.float32())),
            ]))

    found = sample.select("text", "lang").mapInArrow(
        run, "lang string, buckets array<int>, counts array<float>"
    ).toArrow().sort_by("lang")
    return (
        [x.values.to_numpy() for x in found.column("buckets")],
        [x.values.to_numpy().astype(float) for x in found.column("counts")], found.column("lang").to_pylist(),
    )


def _fit(buckets: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias by follow-the-regularised-leader over sparse documents."""
    z, squares = np.zeros((BUCKETS + 1, n)), np.zeros((BUCKETS + 1, n))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -pull / ((SMOOTHING + np.sqrt(squares[at])) / RATE + L2)

    order = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for i in order.permutation(len(labels)):
            at, x = np.append(buckets[i], BUCKETS), np.append(values[i], 1.0)
            w = weights(at)
            error = _softmax(x @ w)
            error[labels[i]] -= 1
            gradient = x[:, None] * error
            step = (np.sqrt(squares[at] + gradient**2) - np.sqrt(squares[at])) / RATE
            z[at] += gradient - step * w
            squares[at] += gradient**2
    fitted = weights(slice(None))
    return fitted[:-1], fitted[-1]


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """A model learned from ``text`` and ``lang``; None if no labelled text has a letter.

    Document frequencies cover all rows of ``labelled``; about
    ``per_language`` documents of each language are used to fit the weights
    (four fifths) and the temperature (one fifth).
    """
    labelled = labelled.where("lang is not null")
    frequencies = _frequencies(labelled).groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # One row per language and bucket, whatever the number of documents.
    counted = frequencies.toPandas()
    documents = counted[counted.bucket < 0].set_index("lang").n
    if documents.empty:
        return None
    in_documents = np.zeros(BUCKETS)
    grams = counted[counted.bucket >= 0]
    np.add.at(in_documents, grams.bucket.to_numpy(), grams.n.to_numpy())
    idf = np.log((1 + documents.sum()) / (1 + in_documents)) + 1

    shares = {lang: min(1.0, per_language / n) for lang, n in documents.items()}
    buckets, counts, langs = _sampled_features(labelled.sampleBy("lang", shares, seed=5))
    languages = sorted(documents.index)
    labels = np.array([languages.index(lang) for lang in langs], int)
    values = []
    for at, count in zip(buckets, counts):
        weighted = np.log1p(count) * idf[at]
        values.append(weighted / np.sqrt(weighted @ weighted))
    check = np.arange(len(labels)) % 5 == 4
    fit = np.flatnonzero(~check)
    weights, bias = _fit([buckets[i] for i in fit], [values[i] for i in fit], labels[fit], len(languages))
    model = Model(languages, idf, weights, bias)
    if check.any():
        scores = np.array([values[i] @ weights[buckets[i]] + bias for i in np.flatnonzero(check)])
        right = np.arange(len(scores)), labels[check]
        losses = {t: -np.log(_softmax(scores / t)[right] + 1e-12).mean() for t in np.geomspace(0.05, 20, 61)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def identify(text: Column | str, model: Model | None) -> Column:
    """The language of each text and its probability, as a struct ``lang_pred, score``.

    A text that is NULL or has no letter is ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def run(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            counts = gram_counts(text.as_py()) if model else None
            if counts is None:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            likely = model.probabilities(model.features(counts))
            langs.append(model.languages[int(likely.argmax())])
            scores.append(float(likely.max()))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return run.asNondeterministic()(text)
