import random

import numpy as np
import pytest

from moodmill.llm.language import LanguageModel
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    make_docs,
    with_conflicting_columns,
)
from tests.samples import make_df, collect_sorted

SCHEMA = "text string, lang string"
# Synthetic languages. The first is written in two scripts.
SYLLABLES = [
    ("ka", "ka ki ku ta no"),
    ("ka", "ка ки ку та но"),
    ("or", "or en ish th ble"),
    ("zé", "zé ou eau que"),
]


def random_sentence(syllables: str, seed: int, length: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(length))


@pytest.fixture(scope="module")
def examples():
    rows = [
        (random_sentence(syllables, seed), language)
        for language, syllables in SYLLABLES
        for seed in range(30)
    ]
    edge_case_rows = [(None, "or"), ("", "or"), ("12 !", "digits"), ("kakiku", None)]
    return with_conflicting_columns(
        make_df(SCHEMA, rows + rows[:1] * 50 + edge_case_rows)
    )


@pytest.fixture(scope="module")
def model(examples) -> LanguageModel:
    return LanguageModel.fit(examples, texts_per_language=40)


def test_identifies_held_out_texts_regardless_of_length_and_case(model):
    held_out_rows = [
        (apply_case(random_sentence(syllables, 99, length)), language)
        for language, syllables in SYLLABLES
        for length, apply_case in ((8, str.upper), (40, str), (100_000, str))
    ]
    predictions = (
        model.identify(with_conflicting_columns(make_df(SCHEMA, held_out_rows)))
        .drop("text")
        .collect()
    )
    assert all(
        row.language == row.lang and 0.5 < row.language_score <= 1
        for row in predictions
    )
    assert_conflicting_columns_unchanged(predictions)


def test_language_can_have_multiple_unit_norm_centroids(model):
    assert (
        set(model.languages) == {"ka", "or", "zé"}
        and list(model.languages).count("ka") > 1
    )
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_prediction_uses_full_text(model):
    text = f"{random_sentence(SYLLABLES[2][1], 1, 5)} {random_sentence(SYLLABLES[3][1], 1, 5000)}"
    assert collect_sorted(model.identify(make_docs([text])), "language") == [("zé",)]


def test_out_of_distribution_text_is_rejected_but_reports_nearest_language(model):
    row = model.identify(make_docs(["ミラゾネ ξψω wyx"])).first()
    assert (row.language, row.language_rejected) == (
        "und",
        True,
    ) and row.nearest_language in model.languages


def test_texts_without_letters_are_undetermined(model):
    predictions_df = model.identify(
        make_docs([None, "", "12 ?", "12 ?"]).selectExpr("*", "'old' AS language")
    )
    assert (
        collect_sorted(predictions_df, "language", "nearest_language", "language_score")
        == [("und", "und", 0.0)] * 4
    )


def test_partitioning_does_not_change_the_model(examples, model):
    assert np.array_equal(
        LanguageModel.fit(examples.repartition(5), texts_per_language=40).centroids,
        model.centroids,
    )


def test_ties_are_broken_by_language_sort_order():
    tied_model = LanguageModel.fit(make_df(SCHEMA, [("same", "b"), ("same", "a")]))
    assert collect_sorted(tied_model.identify(make_docs(["same"])), "language") == [
        ("a",)
    ]


def test_untrained_model_predicts_undetermined():
    untrained_model = LanguageModel.fit(make_df(SCHEMA, []))
    assert collect_sorted(
        untrained_model.identify(make_docs(["kaki"])), "language"
    ) == [("und",)]
    assert untrained_model.identify(make_docs([])).isEmpty()


def test_fit_raises_when_max_languages_is_exceeded(spark):
    examples = spark.range(3).selectExpr("'some text' AS text", "string(id) AS lang")
    with pytest.raises(ValueError, match="3 languages"):
        LanguageModel.fit(examples, max_languages=2)
