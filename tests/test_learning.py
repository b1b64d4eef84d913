"""Tests for the trained models. All messages and ratings built here are synthetic."""

import random

import pytest

from moodmill.learning.classifier import run_classifier_job
from moodmill.learning.ratings import learn_lexicon
from moodmill.learning.splitter import learn_boundary_words, split_learned
from moodmill.learning.themes import assign_themes, complaint_themes
from moodmill.operators.scoring import Scorer
from moodmill.queries import models
from moodmill.sources.tables import read_table
from tests.samples import make_df, post, make_posts, collect_sorted, texts

MESSAGES_SCHEMA = "record_id bigint, message string, rating string"


def make_messages(*rows: tuple[str | None, str | None]):
    return make_df(MESSAGES_SCHEMA, [(n, *row) for n, row in enumerate(rows)])


class TestClassifier:
    def test_held_out_accuracy_exceeds_baseline(self, spark, data_dir):
        metrics = models.classifier_accuracy(spark, f"{data_dir}/sf0.01").first()
        assert metrics.accuracy >= metrics.baseline_accuracy + 0.2

    def test_predictions_are_independent_of_test_labels_and_partitioning(self, store):
        rows = [("so zesty", "positive"), ("so drab", "negative")] * 12
        rows += [("", None), ("unseen words", "unsure"), (None, "neutral")]
        relabelled = [
            (text, "neutral" if n % 5 == 0 else rating)
            for n, (text, rating) in enumerate(rows)
        ]
        first_run, second_run = (
            collect_sorted(
                run_classifier_job(df, store.root)[0],
                "message",
                "predicted",
                "confidence",
            )
            for df in (make_messages(*rows), make_messages(*relabelled).repartition(5))
        )
        assert (
            first_run == second_run
            and len(first_run) == 26
            and len(set(first_run)) == 4
        )
        assert {("so zesty", "positive"), ("so drab", "negative")} <= {
            row[:2] for row in first_run
        }
        assert all(
            predicted and 1 / 3 <= confidence <= 1
            for _, predicted, confidence in first_run
        )


class TestLearnedLexicon:
    def test_new_entries_reflect_ratings_and_work_with_scorer(self, scorer):
        rows = [("Zesty zesty flight", "positive")] * 20 + [
            ("drab flight, bad", "negative")
        ] * 40
        rows += [("rare", "positive")] * 4 + [
            ("rare zesty", "unsure"),
            (None, "neutral"),
        ]
        lexicon_df = learn_lexicon(make_messages(*rows), scorer)
        drab, flight, zesty = collect_sorted(lexicon_df)
        assert drab[:4] == ("drab", 0, 40, 0) and -4 <= drab[4] < -3
        assert flight[:4] == ("flight", 20, 40, 0) and abs(flight[4]) < 0.5
        assert zesty[:4] == ("zesty", 20, 0, 0) and 3 < zesty[4] <= 4
        assert collect_sorted(
            Scorer(lexicon_df).score(texts("how zesty")), "polarity"
        ) == [("positive",)]

    def test_polar_word_keeps_valence_sign_under_class_imbalance(self, scorer):
        rows = (
            [("word", "positive")] * 15
            + [("word", "negative")] * 5
            + [("", "positive")] * 500
        )
        assert learn_lexicon(make_messages(*rows), scorer).first().valence > 0


class TestThemes:
    def test_recovers_synthetic_themes_and_their_shares(self, scorer):
        rng = random.Random(9)
        expected_themes = {
            ("lost", "luggage", "carousel"): 90,
            ("refund", "invoice", "charged"): 50,
        }
        lines = [
            "bad Acme today " + " ".join(rng.sample(words, 2))
            for words, count in expected_themes.items()
            for _ in range(count)
        ]
        lines += ["bad"] * 10 + ["good acme flight today"] * 900 + [None]
        posts_df = make_posts(
            *(post(n, n, text, "acme") for n, text in enumerate(lines))
        )
        actual = collect_sorted(
            complaint_themes(posts_df, scorer),
            "theme_no",
            "typical_words",
            "n",
            "share",
        )
        assert [
            (theme_no, set((words or "").split()), n)
            for theme_no, words, n, _ in actual
        ] == [
            (0, set(), 10),
            *(
                (theme_no, set(words), n)
                for theme_no, (words, n) in enumerate(expected_themes.items(), 1)
            ),
        ]
        assert sum(row[3] for row in actual) == pytest.approx(1)

    def test_iterates_until_all_themes_are_found_and_reuses_them_for_small_topics(
        self, scorer
    ):
        expected_themes = [
            [f"{theme}x{word}" for word in "abc"] for theme in "abcdefghijkl"
        ]
        lines = [
            f"bad {words[n % 3]} {words[(n + 1) % 3]}"
            for words in expected_themes
            for n in range(30)
        ]
        lines += ["good flight"] * 900
        posts_df = make_posts(
            *(post(n, n, text) for n, text in enumerate(lines)),
            post(-1, -1, "bad lxa", "small"),
        )
        actual = collect_sorted(
            complaint_themes(posts_df, scorer, seeds=18), "topic", "typical_words", "n"
        )
        assert actual[0] == ("small", "lxa", 1)
        assert [(sorted(words.split()), n) for _, words, n in actual[1:]] == [
            (words, 30) for words in expected_themes
        ]

    def test_assign_themes_does_not_shuffle_prepartitioned_complaints(
        self, spark, capsys
    ):
        complaints_df = spark.sql(
            "VALUES ('a', 1, array('bag', 'fee')), ('a', 2, array('gate'))"
        )
        model_df = spark.sql("VALUES (2, 'bag', 0.5D), (1, 'fee', 0.5D)").toDF(
            "theme", "term", "weight"
        )
        assigned_df = assign_themes(
            complaints_df.toDF("topic", "id", "terms").repartition(8, "topic", "id"),
            model_df,
        )
        assigned_df.explain()
        assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
        assert collect_sorted(assigned_df, "id", "theme") == [(1, 1), (2, 0)]


class TestSplitter:
    def test_learns_known_abbreviations_from_corpus_without_supervision(
        self, spark, data_dir
    ):
        tables_dir = f"{data_dir}/sf0.01"
        lines = collect_sorted(read_table(spark, tables_dir, "text_lines"))
        vocabulary = {word for _, line in lines for word in line.lower().split()}
        rules = collect_sorted(read_table(spark, tables_dir, "rule_words"))
        known_abbreviations = {word for word, kind in rules if kind == "abbreviation"}
        learned_abbreviations = (
            models.learned_boundary_words(spark, tables_dir)
            .filter("is_abbreviation")
            .collect()
        )
        assert known_abbreviations & vocabulary <= {
            f"{row.word}." for row in learned_abbreviations
        }
        assert len(learned_abbreviations) < 2 * len(known_abbreviations & vocabulary)

    def test_preserves_all_text_except_whitespace(self, spark, data_dir):
        tables_dir = f"{data_dir}/sf0.01"
        lines = collect_sorted(read_table(spark, tables_dir, "text_lines"))
        sentences = collect_sorted(models.learned_sentence_splitter(spark, tables_dir))
        assert [(row[0], word) for row in sentences for word in row[-1].split()] == [
            (row[0], word) for row in lines for word in row[-1].split()
        ]

    def test_trained_model_splits_held_out_lines(self):
        rng = random.Random(10)
        nouns = ["gate", "ticket", "desk", "bag"]
        names = ["Abara", "Lind", "Okafor"]
        corpus = [
            f"We met Sgt. {rng.choice(names)} at the {rng.choice(nouns)}. The {rng.choice(nouns)} of"
            " Acme Co. was... well, shut and we left."
            for _ in range(200)
        ]
        model_df = learn_boundary_words(texts(*corpus, None, ""), "text")
        expected = [
            "Ask Sgt. Moreau and J. Lind about the gate.",
            "it is... run by Acme Co.",
            "The desk of Acme Co. is shut!",
        ]
        sentences_df = split_learned(
            texts(" ".join(expected), None, " "), "text", model_df
        )
        assert [row[-1] for row in collect_sorted(sentences_df)] == expected

    def test_learns_frequent_long_abbreviation_despite_occasional_missing_period(
        self, spark
    ):
        text_sql = "IF(id % 500 = 0, 'see the chromat notes', 'see the chromat. notes') || ' on it and on ' || id || '.'"
        model_df = learn_boundary_words(
            spark.range(20_000).selectExpr(f"{text_sql} AS text"), "text"
        )
        assert "chromat" in {
            row.word for row in model_df.filter("is_abbreviation").collect()
        }
