"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The updates follow McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). All
labelled rows are used. They are hash-partitioned into shards of bounded size, one model is trained
per shard, and the models' weights are averaged. The model has ``2**bits + 1`` weights regardless of
corpus size, and scoring is a sparse dot product that needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.arrays import (
    from_utf8_bytes,
    ngram_hashes,
    slices,
    tally,
    iter_text_slices,
    utf8_bytes,
    word_hashes,
)
from tallymill.llm.documents import text_or_empty
from tallymill.operators.skew import broadcast_if_small
from tallymill.session import create_local_df

SparseFeatures = tuple[np.ndarray, np.ndarray]

_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_REPEATED_WORD_HASH = np.uint64(0xD1770D1770D1770D)


@dataclass(frozen=True)
class HashedNgrams:
    """Word n-gram features of length 1 to ``longest``, hashed to ``bits`` bits.

    Case is preserved, a run of punctuation counts as a word, and a word that repeats the previous one
    is replaced by a sentinel hash. This lets the model recognise noise around out-of-vocabulary words.
    """

    bits: int = 20
    longest: int = 2

    @property
    def size(self) -> int:
        return (1 << self.bits) + 1

    def vectors(self, texts: pa.Array) -> Iterator[SparseFeatures]:
        """Yield each text's feature indices and values: square roots of relative frequencies, then a bias term."""
        for words in word_hashes(_pad_punctuation(texts)):
            words[1:][words[1:] == words[:-1]] = _REPEATED_WORD_HASH
            ngrams = np.concatenate(
                [ngram_hashes(words, n + 1) for n in range(self.longest)]
            )
            indices, counts = tally((ngrams >> (64 - self.bits)).astype(np.int32))
            values = np.sqrt(counts / max(1, len(ngrams)))
            yield np.append(indices, np.int32(self.size - 1)), np.append(
                values, 1.0
            ).astype(np.float32)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-feature learning rates.

    With a smaller ``beta`` or ``l1``, a model trained on a few hundred examples can overfit to rare words.
    """

    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.001
    epochs: int = 6

    def fit(
        self, vectors: Sequence[SparseFeatures], labels: Sequence[float], size: int
    ) -> np.ndarray:
        linear_acc = np.zeros(size)
        squared_grad_acc = np.zeros(size)
        for _ in range(self.epochs):
            for (indices, values), label in zip(vectors, labels):
                z = linear_acc[indices]
                n = squared_grad_acc[indices]
                weights = self._leader(z, n)
                gradient = (_sigmoid(weights @ values) - label) * values.astype(
                    np.float64
                )
                squared_grad_acc[indices] = new_n = n + gradient**2
                linear_acc[indices] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
                )
        return self._leader(linear_acc, squared_grad_acc)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss; zero where ``abs(z) <= l1``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    features: HashedNgrams
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder, as one Parquet row with the nonzero weights."""
        nonzero_indices = np.flatnonzero(self.weights)
        row = (
            self.features.bits,
            self.features.longest,
            nonzero_indices,
            self.weights[nonzero_indices],
        )
        schema = "bits int, longest int, learned array<bigint>, weights array<double>"
        create_local_df(spark, [row], schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        featurizer = HashedNgrams(row.bits, row.longest)
        weights = np.zeros(featurizer.size)
        weights[row.learned] = row.weights
        return cls(featurizer, weights)

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, using the full text as the only input.

        A null or blank text is scored by the bias term alone, and identical texts get the same score.
        """
        featurizer = self.features
        num_features = len(self.weights)
        nonzero_indices = np.flatnonzero(self.weights)
        nonzero_weights = self.weights[nonzero_indices]

        def score(texts: pa.Array) -> pa.Array:
            weights = np.zeros(num_features)
            weights[nonzero_indices] = nonzero_weights
            vectors = (
                vector
                for chunk in slices(texts)
                for vector in featurizer.vectors(texts[chunk])
            )
            return pa.array(
                [_sigmoid(weights[indices] @ values) for indices, values in vectors],
                pa.float64(),
            )

        return F.arrow_udf(score, "double")(F.coalesce(text, F.lit("")))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    featurizer: HashedNgrams = HashedNgrams(),
    optimizer: Ftrl = Ftrl(),
    shard_rows: int = 2000,
) -> QualityModel:
    """Train a classifier on the ``quality`` (0 or 1) in ``labels``, joined to the documents on ``doc_id``.

    Null labels and ids are ignored, multiple labels for an id are averaged, and documents are not
    deduplicated. With no training examples, every text scores 0.5. Examples are sharded and sorted by
    hash, so the model doesn't depend on how the input is partitioned.
    """
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    doc_labels = broadcast_if_small(doc_labels, doc_labels.count())
    examples = documents.select("doc_id", text_or_empty().alias("text")).join(
        doc_labels, "doc_id"
    )
    example_count = examples.count()
    shard_count = max(1, math.ceil(example_count / shard_rows))

    def fit_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for chunk in iter_text_slices(batches):
            rows += zip(
                chunk["lot"].to_pylist(),
                featurizer.vectors(chunk["text"]),
                chunk["label"].to_pylist(),
            )
        _, vectors, targets = zip(*sorted(rows, key=itemgetter(0)))
        weights = optimizer.fit(vectors, targets, featurizer.size)
        nonzero_indices = np.flatnonzero(weights)
        yield pa.record_batch(
            {
                "feature": nonzero_indices,
                "weight": weights[nonzero_indices] * len(rows) / example_count,
            }
        )

    # Decimal sums are exact, so the model doesn't depend on the order in which shards are aggregated.
    averaged = (
        examples.withColumn("lot", F.xxhash64("doc_id", "text"))
        .groupBy(F.pmod("lot", F.lit(shard_count)))
        .applyInArrow(fit_shard, "feature bigint, weight double")
        .groupBy("feature")
        .agg(
            F.sum(F.col("weight").cast("decimal(18,12)")).cast("double").alias("weight")
        )
        .toArrow()
    )
    weights = np.zeros(featurizer.size)
    weights[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
    return QualityModel(featurizer, weights)


def _pad_punctuation(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    is_punctuation = _IS_PUNCTUATION[data]
    boundaries = np.flatnonzero(is_punctuation[1:] != is_punctuation[:-1]) + 1
    return from_utf8_bytes(
        np.insert(data, boundaries, ord(" ")),
        offsets + np.searchsorted(boundaries, offsets),
    )


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
