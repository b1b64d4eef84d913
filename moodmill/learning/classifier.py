"""A polarity classifier trained on ratings to detect sentiment that lexicons miss.

The model is multinomial naive Bayes over hashed unigrams and bigrams. Training is a single-pass
aggregation of integer counts, so it is deterministic regardless of partitioning. Feature hashing
keeps the model size fixed, so prediction is a map-only step.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import POLARITIES
from moodmill.functions.tokens import tokens
from moodmill.learning.ratings import IS_RATED
from moodmill.operators.rowwise import RowSteps
from moodmill.storage.store import Store
from moodmill.storage.table import SINGLE_PARTITION

HASHED_FEATURES = 2**18
SMOOTHING = 0.3
HOLD_OUT_ONE_IN = 5


def with_split(messages: DataFrame) -> DataFrame:
    """Drop null messages and add a ``split`` column: ``train``, ``test`` or ``unrated``."""
    split_expr = f"""CASE WHEN ({IS_RATED}) IS NOT TRUE THEN 'unrated'
        WHEN record_id % {HOLD_OUT_ONE_IN} = 0 THEN 'test' ELSE 'train' END"""
    return messages.filter("message IS NOT NULL").withColumn(
        "split", F.expr(split_expr)
    )


def train(train_df: DataFrame) -> NaiveBayesModel:
    """Fit a model predicting ``rating`` from ``message``, adding one empty message per class so none is missing."""
    placeholder_df = train_df.sparkSession.sql(f"SELECT '', explode(array{POLARITIES})")
    examples = train_df.select("message", "rating").union(placeholder_df)
    labelled_df = examples.withColumn(
        "label", F.expr(f"array_position(array{POLARITIES}, rating) - 1")
    )
    return NaiveBayes(smoothing=SMOOTHING).fit(_with_hashed_features(labelled_df))


def predict(model: NaiveBayesModel, messages: DataFrame) -> DataFrame:
    """Add the ``predicted`` rating of each non-null ``message`` and its probability, ``confidence``."""
    predictions = model.transform(_with_hashed_features(messages))
    return predictions.select(
        *messages.columns,
        F.expr(f"array{POLARITIES}[int(prediction)] AS predicted"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def evaluate(model: NaiveBayesModel, test_df: DataFrame) -> DataFrame:
    """Return one row with ``n_test``, ``accuracy`` and the ``baseline_accuracy`` of the majority training class."""
    majority_class = POLARITIES[int(model.pi.toArray().argmax())]
    return predict(model, test_df).selectExpr(
        "count(*) AS n_test",
        "avg(int(predicted = rating)) AS accuracy",
        f"avg(int(rating = '{majority_class}')) AS baseline_accuracy",
    )


def run_classifier_job(
    messages: DataFrame, store_root: str
) -> tuple[DataFrame, DataFrame]:
    """Train a model, save it as a new version, and label every message with the saved model.

    Returns the labelled messages and the test split metrics. The metrics are also written to the store.
    """
    store = Store(messages.sparkSession, store_root)
    split_df = with_split(messages)
    version_path = f"models/polarity/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    train(split_df.filter("split = 'train'")).save(f"{store.root}/{version_path}/model")
    model = NaiveBayesModel.load(f"{store.root}/{version_path}/model")

    schema = "n_test bigint, accuracy double, baseline_accuracy double"
    metrics_table = store.table(f"{version_path}/evaluation", schema, SINGLE_PARTITION)
    metrics_table.replace(evaluate(model, split_df.filter("split = 'test'")))
    return predict(model, split_df), metrics_table.read()


def _with_hashed_features(messages: DataFrame) -> DataFrame:
    steps = RowSteps(messages).let(
        _words=f"transform({tokens('message')}, token -> lower(token))"
    )
    bigrams = "transform(_words, (word, i) -> word || ' ' || coalesce(get(_words, i + 1), ''))"
    hasher = HashingTF(
        numFeatures=HASHED_FEATURES, binary=True, inputCol="grams", outputCol="features"
    )
    return hasher.transform(steps.add(grams=f"concat(_words, {bigrams})"))
