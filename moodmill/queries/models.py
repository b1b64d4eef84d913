"""Queries that train or evaluate models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.learning import classifier, ratings, splitter, themes
from moodmill.queries import shared_sql as sql
from moodmill.queries.landed import LandingZone
from moodmill.storage.scratch import materialize

_RATED = f"""
    rated AS (
        SELECT * FROM airline_messages
        WHERE message IS NOT NULL AND rating IN ('positive', 'negative', 'neutral')),
    {sql.build_scores_cte("rated", "message")}"""


def rating_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the scorer's confusion matrix against human ratings, with recall and precision."""
    landing_zone = LandingZone(spark, folder)
    return ratings.rating_agreement(
        landing_zone.texts("airline_messages"), landing_zone.scorer
    )


RATING_AGREEMENT_SQL = f"""
    WITH {_RATED},
    grid AS (
        SELECT rating, unnest(['positive', 'negative', 'neutral']) AS polarity
        FROM (SELECT unnest(['positive', 'negative', 'neutral']) AS rating))
    SELECT rating, polarity, count(record_id) AS n,
        n / nullif(sum(n) OVER (PARTITION BY rating), 0) AS share_of_rating,
        n / nullif(sum(n) OVER (PARTITION BY polarity), 0) AS share_of_polarity
    FROM grid LEFT JOIN scored USING (rating, polarity) GROUP BY rating, polarity"""


def neutral_band_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate the width of the neutral score band around zero against human ratings."""
    landing_zone = LandingZone(spark, folder)
    return ratings.calibrate_neutral_band(
        landing_zone.texts("airline_messages"), landing_zone.scorer
    )


NEUTRAL_BAND_CALIBRATION_SQL = f"""
    WITH {_RATED},
    bands AS (
        SELECT range::INT AS band,
            (SELECT count(*) FROM scored WHERE rating = if(
                100 * abs(compound_score::DECIMAL(5, 4)) > range, polarity, 'neutral')) AS n_correct
        FROM range(100))
    SELECT *, n_correct / (SELECT nullif(count(*), 0) FROM rated) AS accuracy,
        row_number() OVER (ORDER BY n_correct DESC, band) = 1 AS chosen
    FROM bands"""


def learned_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Learn valences for out-of-vocabulary words from ratings and store them as new lexicon entries."""
    landing_zone = LandingZone(spark, folder)
    entries = materialize(
        ratings.learn_lexicon(
            landing_zone.texts("airline_messages"), landing_zone.scorer
        )
    )
    ratings.learned_lexicon_table(landing_zone.store).overwrite(entries)
    return entries


def polarity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a classifier on 80% of the rated messages and predict a label for every message."""
    landing_zone = LandingZone(spark, folder)
    predictions, _ = classifier.run_classifier_job(
        landing_zone.texts("airline_messages"), landing_zone.store.root
    )
    return predictions.select("record_id", "split", "predicted", "confidence")


def classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the classifier's accuracy on the 20% holdout set with a majority-class baseline."""
    landing_zone = LandingZone(spark, folder)
    _, evaluation = classifier.run_classifier_job(
        landing_zone.texts("airline_messages"), landing_zone.store.root
    )
    return evaluation


def complaint_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Find recurring themes in each topic's negative posts, with each theme's terms and share."""
    landing_zone = LandingZone(spark, folder)
    return themes.complaint_themes(landing_zone.current_posts(), landing_zone.scorer)


def learned_boundary_words(spark: SparkSession, folder: str) -> DataFrame:
    """Learn abbreviations and sentence starters from unlabelled lines."""
    return splitter.learn_boundary_words(
        LandingZone(spark, folder).texts("text_lines"), "line_text"
    )


def learned_sentence_splitter(spark: SparkSession, folder: str) -> DataFrame:
    """Split each line into numbered sentences using only boundary words learned from the input."""
    lines = LandingZone(spark, folder).texts("text_lines")
    return splitter.split_learned(
        lines, "line_text", learned_boundary_words(spark, folder)
    )
