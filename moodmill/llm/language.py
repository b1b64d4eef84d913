"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical
k-means fits several centroids per language, so long, short and atypical texts can form separate
clusters. A text is assigned the language of the centroid with the highest cosine similarity. The
prediction is rejected if the text is farther from that centroid than nearly all of its training texts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import TextBatch, SparseRows, parent_indices
from moodmill.llm.cluster import distribute_library
from moodmill.llm.frames import column, pack_row, unpack_row, valid_text
from moodmill.operators.sampling import sample_per_group
from moodmill.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
KMEANS_STEPS = 10
# Centroids of small clusters overfit, so cap the cosine similarity required to accept a prediction.
MAX_REJECTION_THRESHOLD = 0.5

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CENTROID_SCHEMA = "language string, centroid array<float>, least_cosine double"
_PREDICTION_SCHEMA = (
    "nearest_language string, language_score double, language_rejected boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``centroids`` has one column per entry of ``languages`` and ``least_cosines``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    least_cosines: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        *,
        centroids_per_language: int = 4,
        texts_per_language: int = 1000,
        rejection_quantile: float = 0.01,
        max_languages: int = 500,
    ) -> LanguageModel:
        """Fit the model on rows that have a language label and at least one letter of text.

        Document frequencies are computed over all such rows. Centroids and rejection thresholds are
        fitted on a hash-based sample of up to ``texts_per_language`` distinct texts per language. Each
        threshold is based on the ``rejection_quantile`` of its cluster's similarities. A centroid uses
        256 KB on every executor, so exceeding ``max_languages`` raises a ``ValueError``.
        """
        distribute_library(train_df.sparkSession)
        train_df = train_df.select(
            column(language_column).cast("string").alias("language"),
            valid_text(text_column).alias("text"),
        ).filter("language IS NOT NULL")
        idf = _compute_idf(train_df.select("text"))

        def fit_language(group: pa.Table) -> pa.Table:
            texts = TextBatch.of(group.sort_by("hash")["text"])
            vectors = [
                vector
                for _, chunk in texts.split()
                for vector in _tfidf_vectors(chunk, idf)
                if len(vector[0])
            ]
            clusters = list(
                _fit_centroids(vectors, centroids_per_language, rejection_quantile)
            )
            return pa.table(
                {
                    "language": group["language"][: len(clusters)],
                    "centroid": pa.array(
                        [centroid for centroid, _ in clusters], pa.list_(pa.float32())
                    ),
                    "least_cosine": pa.array(
                        [threshold for _, threshold in clusters], pa.float64()
                    ),
                }
            )

        with scratch_scope():
            sample_df = _sample_per_language(
                train_df, texts_per_language, max_languages
            )
            fitted = (
                sample_df.groupBy("language")
                .applyInArrow(fit_language, _CENTROID_SCHEMA)
                .toArrow()
                .sort_by("language")
            )
        centroids = (
            fitted["centroid"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, 2**FEATURE_BITS)
        )
        return cls(
            idf,
            centroids.T.copy(),
            fitted["language"].to_numpy(),
            fitted["least_cosine"].to_numpy(),
        )

    def identify(self, df: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the four language prediction columns, without a shuffle.

        ``nearest_language`` and ``language_score`` are the nearest centroid's language and cosine
        similarity, with ties broken by language in code point order. ``language`` is ``und`` if
        ``language_rejected``, and ``nearest_language`` otherwise. Null texts and texts without letters
        are rejected with a score of 0 and ``und`` in both language columns, as is every text if the
        model had no training examples.
        """
        distribute_library(df.sparkSession)
        broadcast_model = df.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value._judge(chunk)
                    for _, chunk in TextBatch.of(texts).split()
                ]
            )

        scored_df = pack_row(df, verdict=predict_udf(valid_text(text_column)))
        predictions = {
            name: F.col("verdict")[name]
            for name in scored_df.select("verdict.*").columns
        }
        language_expr = F.when(
            predictions["language_rejected"], UNDETERMINED
        ).otherwise(predictions["nearest_language"])
        return unpack_row(scored_df, {"language": language_expr, **predictions})

    def _judge(self, texts: TextBatch) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_rejected = np.ones(len(texts), bool)
        for i, (features, values) in enumerate(_tfidf_vectors(texts, self.idf)):
            if len(features) and len(self.languages):
                similarities = values @ self.centroids.take(features, axis=0)
                nearest_idx = similarities.argmax()
                languages[i], scores[i] = self.languages[nearest_idx], min(
                    similarities[nearest_idx], 1
                )
                is_rejected[i] = (
                    similarities[nearest_idx] < self.least_cosines[nearest_idx]
                )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores), pa.array(is_rejected)],
            ["nearest_language", "language_score", "language_rejected"],
        )


def _compute_idf(df: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature. The document count is tracked in an extra trailing slot."""
    num_features = 2**FEATURE_BITS

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_features + 1, np.int64)
        for batch in batches:
            for _, chunk in TextBatch.of(batch["text"]).split():
                ngrams = _ngram_counts(chunk)
                counts[:num_features] += np.bincount(
                    ngrams.features, minlength=num_features
                )
                counts[num_features] += np.count_nonzero(np.diff(ngrams.bounds))
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    totals_df = (
        df.mapInArrow(count_features, "feature long, texts long")
        .groupBy("feature")
        .sum("texts")
    )
    features, counts = (values.to_numpy() for values in totals_df.toArrow().columns)
    doc_freqs = np.bincount(features, counts, num_features + 1)
    return (
        1 + np.log((1 + doc_freqs[num_features]) / (1 + doc_freqs[:num_features]))
    ).astype(np.float32)


def _sample_per_language(
    train_df: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language. Only the sampled texts are shuffled."""
    hashed_df = train_df.withColumn("hash", F.xxhash64("text"))
    keys_df = materialize(hashed_df.select("language", "hash").distinct())
    if (num_languages := keys_df.select("language").distinct().count()) > max_languages:
        raise ValueError(
            f"The examples have {num_languages} languages, and max_languages is {max_languages}."
        )
    sampled_keys_df = sample_per_group(keys_df, ["language"], "hash", sample_size)
    return hashed_df.join(F.broadcast(sampled_keys_df), ["language", "hash"]).distinct()


def _fit_centroids(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    num_clusters: int,
    rejection_quantile: float,
) -> Iterator[tuple[np.ndarray, float]]:
    """Run spherical k-means and yield the centroid and rejection threshold of each non-empty cluster.

    Clusters are initialized by grouping texts with a similar number of distinct features.
    """
    if not vectors:
        return
    vectors = sorted(vectors, key=lambda vector: len(vector[0]))
    labels = np.arange(len(vectors)) * num_clusters // len(vectors)
    for _ in range(KMEANS_STEPS):
        centroids = np.zeros((2**FEATURE_BITS, num_clusters), np.float32)
        for cluster, (features, values) in zip(labels, vectors):
            centroids[features, cluster] += values
        centroids /= np.maximum(
            np.linalg.norm(centroids, axis=0), np.finfo(np.float32).tiny
        )
        similarities = np.array(
            [values @ centroids.take(features, axis=0) for features, values in vectors]
        )
        labels, prev_labels = similarities.argmax(axis=1), labels
        if np.array_equal(labels, prev_labels):
            break
    for cluster in np.unique(labels):
        threshold = np.quantile(
            similarities[labels == cluster, cluster], rejection_quantile, method="lower"
        )
        yield centroids[:, cluster], min(float(threshold), MAX_REJECTION_THRESHOLD)


def _tfidf_vectors(texts: TextBatch, idf: np.ndarray) -> SparseRows:
    ngrams = _ngram_counts(texts)
    return ngrams.with_unit_rows(
        (1 + np.log(ngrams.values, dtype=np.float32)) * idf[ngrams.features]
    )


def _ngram_counts(texts: TextBatch) -> SparseRows:
    """Count hashed n-grams of lowercase letters and word boundaries, skipping those with no letters."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded = [
        padding + text.decode() + padding for text in texts.to_arrow().to_pylist()
    ]
    code_points = _build_lowercase_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    row_idx = parent_indices(np.cumsum([0, *map(len, padded)]))
    hashes = np.zeros_like(code_points)
    rows = []
    features = []
    for offset in range(MAX_NGRAM_LENGTH):
        # Non-letters map to 0, so a zero hash identifies n-grams with no letters.
        hashes = (
            hashes[: len(code_points) - offset]
            + code_points[offset:] * (2 * offset + 1)
        ) * _HASH_MULTIPLIER
        has_letter = hashes != 0
        rows.append(row_idx[offset:][has_letter])
        features.append(hashes[has_letter] >> (32 - FEATURE_BITS))
    return SparseRows.count(
        np.concatenate(rows), np.concatenate(features), len(texts), FEATURE_BITS
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_letter = np.char.isalpha(table.view("<U1"))
    table[is_letter] = (
        np.char.lower(table[is_letter].view("<U1")).astype("<U1").view("<u4")
    )
    return table * is_letter
