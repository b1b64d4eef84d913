"""Evaluation and tuning of the lexicon scorer using human-rated messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.polarity import (
    COUNT_COLUMNS,
    POINTS_PER_SCORE,
    POLARITIES,
    class_counts,
    points,
)
from moodmill.operators.scoring import Scorer
from moodmill.sources import schemas
from moodmill.sources.lexicons import MAX_VALENCE
from moodmill.storage.store import Store
from moodmill.storage.table import SINGLE_PARTITION, Table

IS_RATED = f"message IS NOT NULL AND rating IN {POLARITIES}"
BANDS = 100

# Pseudo-count of average-sentiment messages used to smooth each term's valence.
PRIOR_MESSAGES = 5
# A term rated 75% positive or 75% negative has an absolute net sentiment of at least 0.5.
# Clamping the baseline below that preserves the term's sign in any corpus.
MAX_BASELINE_LEAN = 0.45


def rating_agreement(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the confusion matrix: all nine (rating, polarity) counts and their shares of each marginal total."""
    counts = (
        scorer.score(messages.filter(IS_RATED), "message")
        .groupBy("rating", "polarity")
        .count()
    )
    label_pairs = messages.sparkSession.sql(
        f"SELECT explode(array{POLARITIES}) AS rating"
    ).selectExpr("rating", f"explode(array{POLARITIES}) AS polarity")
    confusion_matrix = label_pairs.join(counts, ["rating", "polarity"], "left")
    return confusion_matrix.selectExpr(
        "rating", "polarity", "coalesce(count, 0) AS n"
    ).withColumns(
        {
            f"share_of_{label_col}": F.try_divide(
                "n", F.sum("n").over(Window.partitionBy(label_col))
            )
            for label_col in ("rating", "polarity")
        }
    )


def calibrate_neutral_band(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute the accuracy of each band, treating scores within ``band`` hundredths of zero as neutral.

    ``chosen`` marks the most accurate band, with ties going to the narrowest. Messages are scored
    once and grouped by the narrowest band containing them; bands are evaluated on that small aggregate.
    """
    min_band = F.ceil(F.abs(points()) / (POINTS_PER_SCORE // BANDS)).alias("narrowest")
    scored_df = scorer.score(messages.filter(IS_RATED), "message")
    counts = scored_df.groupBy("rating", "polarity", min_band).count()
    outcomes = counts.selectExpr(
        "*", f"explode(sequence(0, {BANDS - 1})) AS band"
    ).selectExpr(
        "band",
        "IF(rating = IF(band >= narrowest, 'neutral', polarity), count, 0) AS correct",
        "count",
    )
    all_bands = messages.sparkSession.sql(
        f"SELECT explode(sequence(0, {BANDS - 1})), 0L, 0L"
    )
    band_metrics = (
        outcomes.union(all_bands)
        .groupBy("band")
        .agg(
            F.sum("correct").alias("n_correct"),
            F.expr("try_divide(sum(correct), sum(count)) AS accuracy"),
        )
    )
    summary = band_metrics.agg(
        F.expr("collect_list(struct(band, n_correct, accuracy)) AS bands"),
        F.expr("max_by(band, struct(n_correct, -band)) AS best"),
    )
    return summary.selectExpr("inline(bands)", "best").selectExpr(
        "* EXCEPT (best)", "band = best AS chosen"
    )


def learned_lexicon_table(store: Store) -> Table:
    """Return the staging table, in the lexicon schema, for learned entries awaiting analyst approval."""
    return store.table("lexicon/learned", schemas.LEXICON, SINGLE_PARTITION)


def learn_lexicon(
    messages: DataFrame, scorer: Scorer, min_messages: int = 5
) -> DataFrame:
    """Estimate a valence for each word missing from the lexicon, along with its message counts by rating.

    A word's net sentiment is its share of positive messages minus its share of negative ones. Its
    valence is the deviation from the corpus baseline, scaled to the valence range and shrunk towards
    zero for rare words. This keeps neutral words near zero even in a mostly negative corpus.
    """
    rated_df = messages.filter(IS_RATED)
    totals = rated_df.agg(*class_counts("rating")).first()
    net_sentiment = (totals.n_positive - totals.n_negative) / max(sum(totals), 1)
    baseline = f"({max(-MAX_BASELINE_LEAN, min(MAX_BASELINE_LEAN, net_sentiment))!r}D)"

    n = f"({' + '.join(COUNT_COLUMNS)})"
    deviation = f"((n_positive - n_negative) / {n} - {baseline})"
    raw_valence = f"{MAX_VALENCE} * {deviation} / (1 - sign({deviation}) * {baseline})"
    return (
        scorer.terms(rated_df, "message")
        .select("rating", F.explode(F.array_distinct("terms")).alias("token"))
        .groupBy("token")
        .agg(*class_counts("rating"))
        .filter(f"{n} >= {min_messages}")
        .withColumn(
            "valence",
            F.expr(f"round({raw_valence} * {n} / ({n} + {PRIOR_MESSAGES}), 2)"),
        )
    )
