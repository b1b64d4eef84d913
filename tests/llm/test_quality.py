import math

import numpy as np
import pyarrow as pa
import pytest

from moodmill.llm.quality import Ftrl, QualityModel
from tests.llm import corpus
from tests.samples import make_df, collect_sorted

LABELS = "doc_id bigint, quality int"


def make_sample_text(seed: int) -> str:
    """Return synthetic prose for even seeds and one of three kinds of low-quality text for odd seeds."""
    words = corpus.random_words(40, seed)
    low_quality_texts = (
        "### ".join(words),
        " ".join(words).upper(),
        f"{words[0]} " * 40,
    )
    return (
        low_quality_texts[seed % 3] if seed % 2 else " ".join(words).capitalize() + "."
    )


@pytest.fixture(scope="module")
def training():
    docs_df = corpus.make_docs_with_ids(
        [
            *((i, make_sample_text(i)) for i in range(200)),
            (0, make_sample_text(0)),
            (None, "x"),
            (200, None),
        ]
    )
    labels_df = make_df(
        LABELS,
        [
            *((i, 1 - i % 2) for i in range(200)),
            (0, 1),
            (None, 1),
            (1, None),
            (200, 0),
            (999, 1),
        ],
    )
    return corpus.with_conflicting_columns(docs_df), corpus.with_conflicting_columns(
        labels_df
    )


@pytest.fixture(scope="module")
def model(training) -> QualityModel:
    return QualityModel.fit(*training, shard_examples=70)


def test_keeps_held_out_prose_and_drops_low_quality_text(model):
    held_out_df = corpus.with_conflicting_columns(
        corpus.make_docs_with_ids((i, make_sample_text(i)) for i in range(300, 400))
    )
    filtered_rows = model.keep(held_out_df).collect()
    assert sorted(row.doc_id for row in filtered_rows) == list(range(300, 400, 2))
    corpus.assert_conflicting_columns_unchanged(filtered_rows)


def test_scores_are_probabilities_independent_of_row_order(model):
    scores = collect_sorted(
        model.score(corpus.make_docs(corpus.EDGE_CASE_TEXTS)), "doc_id", "quality_score"
    )
    reversed_df = corpus.make_docs_with_ids(
        reversed(list(enumerate(corpus.EDGE_CASE_TEXTS)))
    )
    assert scores == collect_sorted(model.score(reversed_df), "doc_id", "quality_score")
    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        scores[0][1] == scores[1][1] == pytest.approx(1 / (1 + math.exp(-model.bias)))
    )


def test_long_text_is_scored_without_truncation(model):
    assert model.keep(
        corpus.make_docs([make_sample_text(2) * 20 + make_sample_text(3) * 5000])
    ).isEmpty()


def test_partitioning_does_not_change_the_model(training, model):
    docs_df, labels_df = training
    refit_model = QualityModel.fit(docs_df.repartition(5), labels_df, shard_examples=70)
    assert np.allclose(refit_model.weights, model.weights, atol=1e-6)


def test_max_examples_limits_training_sample(training, model):
    subsampled_model = QualityModel.fit(*training, max_examples=3, epochs=1)
    assert (
        0 < np.count_nonzero(subsampled_model.weights) < np.count_nonzero(model.weights)
    )


def test_untrained_model_scores_one_half_and_keeps_all_rows():
    untrained_model = QualityModel.fit(corpus.make_docs(["a"]), make_df(LABELS, []))
    assert collect_sorted(
        untrained_model.score(untrained_model.keep(corpus.make_docs(["a", None]))),
        "quality_score",
    ) == [(0.5,), (0.5,)]
    assert untrained_model.score(corpus.make_docs([])).isEmpty()


def test_ftrl_update_matches_formula_and_l1_zeroes_small_weights():
    optimizer = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5, passes=1)
    state_delta = optimizer.learn(
        np.zeros((2, 9)), pa.table({"text": [""], "label": [1.0], "hash": [0]})
    )
    assert state_delta.to_pylist() == [{"feature": 8, "z": -0.5, "n": 0.25}]
    assert optimizer.weights(np.array([-0.5, 0.1]), np.array([0.25, 1])).tolist() == [
        0.2,
        0,
    ]
