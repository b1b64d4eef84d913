"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are case-sensitive word unigrams and bigrams, with runs of punctuation treated as
separate words, plus the same n-grams of word shapes, which generalise to unseen words. Training
follows McMahan et al. (KDD 2013) on each shard of the examples, and Spark averages the shards'
accumulators after every epoch.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBatch,
    SparseRows,
    hash_spans,
    mix,
    parent_indices,
)
from moodmill.llm.cluster import distribute_library
from moodmill.llm.frames import column
from moodmill.operators.sampling import sample_per_group
from moodmill.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# Character classes, indexed from 0; all other bytes share one extra class.
_CHAR_CLASSES = (
    string.whitespace,
    string.punctuation,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
)
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(b) in chars),
            len(_CHAR_CLASSES),
        )
        for b in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-feature learning rates.

    The state array has two rows: the adjusted gradient sum ``z`` and the squared gradient sum ``n``.
    It has one column per feature, plus a final column for the bias.
    """

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 2

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, shard: pa.Table) -> pa.Table:
        """Train on one shard, one example at a time, and return the deltas from ``state``."""
        shard = shard.sort_by([("hash", "ascending"), ("label", "ascending")])
        bias_index = state.shape[1] - 1
        vectors = [
            (np.append(features, bias_index), np.append(values, 1))
            for _, chunk in TextBatch.of(shard["text"]).split()
            for features, values in _vectorize(chunk, bias_index.bit_length() - 1)
        ]
        z, n = state.copy()
        for (features, values), label in [
            *zip(vectors, shard["label"].to_pylist())
        ] * self.passes:
            old_z, old_n = z[features], n[features]
            weights = self.weights(old_z, old_n)
            gradient = (_sigmoid(weights @ values) - label) * values
            n[features] = new_n = old_n + gradient * gradient
            z[features] = (
                old_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )
        updated = np.flatnonzero(n != state[1])
        return pa.table(
            {
                "feature": updated,
                "z": z[updated] - state[0, updated],
                "n": n[updated] - state[1, updated],
            }
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature. The feature count is a power of two."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        *,
        max_examples: int = 20_000,
        shard_examples: int = 2_500,
        epochs: int = 3,
        feature_bits: int = 18,
        optimizer: Ftrl = Ftrl(),
    ) -> QualityModel:
        """Train on the documents labelled 0 or 1 in ``labels``.

        At most ``max_examples`` labelled ids are sampled by hash and broadcast to avoid shuffling
        the corpus. Null ids and other labels are ignored, and examples are deduplicated by text and
        label. With no training examples, every text scores 0.5.
        """
        spark = docs.sparkSession
        distribute_library(spark)
        texts = docs.select(
            column(id_column).alias("id"), column(text_column).alias("text")
        )
        labelled = (
            labels.select(
                column(id_column).alias("id"),
                column(label_column).cast("double").alias("label"),
            )
            .filter("label IN (0, 1)")
            .distinct()
            .join(texts.select("id"), "id", "left_semi")
            .selectExpr("*", "xxhash64(id, label) AS hash", "0 AS pool")
        )
        state = np.zeros((2, 2**feature_bits + 1))
        with scratch_scope():
            sampled = sample_per_group(
                materialize(labelled), ["pool"], "hash", max_examples
            ).select("id", "label")
            examples = (
                texts.join(F.broadcast(sampled), "id")
                .select("text", "label")
                .distinct()
            )
            examples, metrics = materialize_with_metrics(
                examples.withColumn("hash", F.xxhash64("text")), size="count(*)"
            )
            n_shards = math.ceil(metrics["size"] / shard_examples)
            for _ in range(epochs if n_shards else 0):
                state = _train_epoch(examples, n_shards, optimizer, state)
        weights = optimizer.weights(*state)
        return cls(weights[:-1].astype(np.float32), float(weights[-1]))

    def score(
        self, df: DataFrame, text_column: str = "text", into: str = "quality_score"
    ) -> DataFrame:
        """Add or replace column ``into`` with the probability of label 1. Null and empty texts use only the bias."""
        return df.withColumn(into, self._chance(df.sparkSession, text_column))

    def keep(
        self, df: DataFrame, text_column: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, unchanged and including duplicates."""
        return df.filter(self._chance(df.sparkSession, text_column) >= min_score)

    def _chance(self, spark: SparkSession, text_column: str) -> Column:
        distribute_library(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        broadcast_model.value._predict(s)
                        for _, s in TextBatch.of(texts).split()
                    ]
                )
            )

        return quality_score(column(text_column).cast("string"))

    def _predict(self, texts: TextBatch) -> np.ndarray:
        vectors = _vectorize(texts, len(self.weights).bit_length() - 1)
        return _sigmoid(
            vectors.row_sums(vectors.values * self.weights[vectors.features])
            + self.bias
        )


def _train_epoch(
    examples: DataFrame, n_shards: int, optimizer: Ftrl, state: np.ndarray
) -> np.ndarray:
    """Train every shard from ``state`` for one epoch, and return a new state with the mean delta applied."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
    deltas = (
        examples.withColumn("shard", F.pmod("hash", F.lit(n_shards)))
        .repartition(4 * n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: optimizer.learn(broadcast_state.value, shard),
            "feature long, z double, n double",
        )
    )
    features, z, n = (
        values.to_numpy()
        for values in deltas.groupBy("feature").sum("z", "n").toArrow()
    )
    broadcast_state.destroy()
    state = state.copy()
    state[:, features] += np.array([z, n]) / n_shards
    return state


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _vectorize(texts: TextBatch, bits: int) -> SparseRows:
    """Build hashed n-gram vectors. Each value is the square root of the feature's relative frequency in the text."""
    char_classes = _CHAR_CLASS_BY_BYTE.take(texts.data)
    starts, ends, bounds = texts.runs(np.minimum(char_classes, 2))
    first_word_indices = bounds[:-1][np.diff(bounds) > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_word_indices] = 1
        return shifted

    words = hash_spans(texts.data, starts, ends)
    shape_features = [
        char_classes[starts],
        char_classes[ends - 1],
        np.minimum(ends - starts, 4),
        words == lag(words),
    ]
    shapes = mix(
        sum(
            feature.astype(np.uint64) << 8 * i
            for i, feature in enumerate(shape_features)
        )
        + GOLDEN_RATIO_64
    )
    ngrams = [
        words,
        shapes,
        lag(words) * GOLDEN_RATIO_64 + words,
        lag(shapes) * GOLDEN_RATIO_64 + shapes,
    ]
    row_indices = np.tile(parent_indices(bounds), len(ngrams))
    counts = SparseRows.count(
        row_indices, np.concatenate(ngrams) >> (64 - bits), len(texts), bits
    )
    return counts.with_unit_rows(np.sqrt(counts.values))
