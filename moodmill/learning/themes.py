"""Cluster each topic's negative posts (complaints) into recurring themes.

A theme is a short list of weighted, co-occurring terms. Similar complaints appear under many
topics, so themes are fitted on all complaints together, which also helps topics with little data.
Fitting alternates two steps: assign each complaint to the theme with the highest total weight of
matching terms, then update each theme with the terms overrepresented in its complaints relative to
all posts. New themes are seeded from the most overrepresented terms in unassigned complaints.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.polarity import mean_score
from moodmill.operators.ranking import top_k
from moodmill.operators.scoring import Scorer
from moodmill.storage.scratch import (
    IterationMaterializer,
    materialize,
    materialize_with_metrics,
)

NO_THEME = 0
WORDS_PER_THEME = 16
MIN_POSTS_PER_WORD = 4
MIN_SHARE_OF_THEME = 0.03
# Critical value of the likelihood-ratio statistic at p = 0.0001.
MIN_EVIDENCE = 15.1
# Convergence tolerance: stop once an iteration raises the assigned fraction of complaints by at most this.
MIN_GAIN = 0.005

_MODEL = ("theme", "term", "weight", "rank")


def complaint_themes(
    posts: DataFrame, scorer: Scorer, seeds: int = 128, words_per_label: int = 6
) -> DataFrame:
    """Return each topic's themes, numbered by descending size, with theme 0 for unassigned complaints.

    Each row has the theme's most frequent terms within the topic (``typical_words``), the complaint
    count ``n`` and ``share``, the mean score and the most negative complaint (``example_id``). Each
    iteration tries ``seeds`` new themes. Topic keywords are excluded from theme terms.
    """
    scored = scorer.score_with_terms(posts.filter("full_text IS NOT NULL"), "full_text")
    posts, corpus_metrics = materialize_with_metrics(
        scored.selectExpr(
            "topic", "id", "compound_score", "array_distinct(terms) AS terms"
        ),
        size="count(*)",
        complaints="count_if(compound_score < 0)",
    )
    keywords = (
        posts.select("topic")
        .distinct()
        .selectExpr("explode(split(lower(topic), ' ')) AS term")
    )
    background = materialize(
        posts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .filter(f"count >= {MIN_POSTS_PER_WORD}")
        .join(keywords, "term", "left_anti")
        .selectExpr(
            "term", f"try_divide(count, {corpus_metrics['size']}) AS usual_share"
        )
    )
    # Repartition by the join key and cache, so theme assignment never reshuffles the complaints.
    n_partitions = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    complaints = (
        posts.filter("compound_score < 0")
        .repartition(n_partitions, "topic", "id")
        .persist()
    )
    try:
        return _summarize_themes(
            *_learn(complaints, corpus_metrics["complaints"], background, seeds),
            words_per_label,
        )
    finally:
        complaints.unpersist()


def _learn(
    complaints: DataFrame, n_complaints: int, background: DataFrame, seeds: int
) -> tuple[DataFrame, DataFrame]:
    """Fit themes until convergence and return the complaint assignments and the theme model."""

    def reseed_and_refine(
        model: DataFrame, assigned: DataFrame, theme_offset: int
    ) -> DataFrame:
        seed_terms = _find_overrepresented_terms(
            assigned.filter(f"theme = {NO_THEME}"), background, seeds
        )
        model = model.union(
            seed_terms.selectExpr(f"rank + {theme_offset}", "term", "weight", "1")
        )
        for _ in range(2):
            model = _refine_themes(
                assign_themes(complaints, materialize(model)), background
            )
        return model

    spark = complaints.sparkSession
    models = IterationMaterializer()
    results = IterationMaterializer()
    n_assigned = 0
    model = spark.sql("SELECT 0, '', 0D, 0 WHERE false").toDF(*_MODEL)
    assigned = complaints.withColumn("theme", F.lit(NO_THEME))
    for iteration in count():
        model = models.advance(
            spark, partial(reseed_and_refine, model, assigned, iteration * seeds)
        )
        assigned, metrics = results.write(
            assign_themes(complaints, model), themed=f"count_if(theme != {NO_THEME})"
        )
        if metrics["themed"] - n_assigned <= MIN_GAIN * n_complaints:
            return assigned, model
        n_assigned = metrics["themed"]


def _find_overrepresented_terms(
    assigned: DataFrame, background: DataFrame, limit: int
) -> DataFrame:
    """Return each theme's top ``limit`` terms by likelihood ratio against their background frequency."""
    # Append an empty sentinel term to every post; its count gives the theme size.
    exploded_terms = assigned.selectExpr(
        "theme", "explode(array_append(terms, '')) AS term"
    )
    counts = materialize(
        exploded_terms.groupBy("theme", "term")
        .count()
        .filter(f"count >= {MIN_POSTS_PER_WORD}")
    )
    overrepresented = (
        counts.join(
            counts.filter("term = ''").selectExpr("theme", "count AS size"), "theme"
        )
        .join(background, "term")
        .selectExpr(
            "*",
            "size * usual_share AS expected",
            "2 * (count * ln(count / expected) - count + expected) AS evidence",
            "evidence / size AS weight",
        )
        .filter("count >= expected")
    )
    return top_k(
        overrepresented, ["theme"], [F.desc("evidence"), F.desc("count"), "term"], limit
    )


def _refine_themes(assigned: DataFrame, background: DataFrame) -> DataFrame:
    """Recompute theme terms, dropping single-term themes and those whose top term is in an earlier theme."""
    top_terms = _find_overrepresented_terms(
        assigned.filter(f"theme != {NO_THEME}"), background, WORDS_PER_THEME
    )
    theme_window = Window.partitionBy("theme")
    return (
        top_terms.filter(
            f"evidence >= {MIN_EVIDENCE} AND count >= {MIN_SHARE_OF_THEME} * size"
        )
        .withColumn("n_words", F.count("*").over(theme_window))
        .filter("n_words > 1")
        .withColumn("owner", F.min("theme").over(Window.partitionBy("term")))
        .withColumn(
            "original",
            F.bool_or(F.expr("rank = 1 AND owner = theme")).over(theme_window),
        )
        .filter("original")
        .select(*_MODEL)
    )


def assign_themes(complaints: DataFrame, model: DataFrame) -> DataFrame:
    """Add each complaint's best-matching ``theme``, breaking ties by the lowest theme id.

    The model is safe to broadcast: each of at most ``1 / MIN_GAIN`` iterations adds a bounded number of terms.
    """
    matches = complaints.select("topic", "id", F.explode("terms").alias("term")).join(
        F.broadcast(model), "term"
    )
    best_themes = (
        matches.groupBy("topic", "id", "theme")
        .agg(F.expr("sum(bigint(rint(weight * 1e9))) AS affinity"))
        .groupBy("topic", "id")
        .agg(F.expr("min(struct(-affinity, theme)).theme AS theme"))
    )
    return complaints.join(best_themes.hint("merge"), ["topic", "id"], "left").fillna(
        {"theme": NO_THEME}
    )


def _summarize_themes(
    assigned: DataFrame, model: DataFrame, words_per_label: int
) -> DataFrame:
    theme_stats = assigned.groupBy("topic", "theme").agg(
        F.count("*").alias("n"),
        mean_score().alias("mean_compound"),
        F.expr("min(struct(compound_score, id)).id AS example_id"),
    )
    exploded_terms = assigned.select("topic", "theme", F.explode("terms").alias("term"))
    term_counts = (
        exploded_terms.groupBy("topic", "theme", "term")
        .count()
        .join(model, ["theme", "term"])
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    labels = (
        top_k(
            term_counts,
            ["topic", "theme"],
            [F.desc("count"), "rank"],
            words_per_label,
            "place",
        )
        .groupBy("topic", "theme")
        .agg(F.array_join(sorted_terms, " ").alias("typical_words"))
    )
    topic_window = Window.partitionBy("topic")
    is_unassigned = F.col("theme") == NO_THEME
    size_rank = F.row_number().over(
        topic_window.orderBy(is_unassigned, F.desc("n"), "theme")
    )
    return theme_stats.join(labels, ["topic", "theme"], "left").select(
        "topic",
        F.when(is_unassigned, NO_THEME).otherwise(size_rank).alias("theme_no"),
        "typical_words",
        "n",
        (F.col("n") / F.sum("n").over(topic_window)).alias("share"),
        "mean_compound",
        "example_id",
    )
