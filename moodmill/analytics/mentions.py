"""Mentions and co-occurrence of watchlist keywords."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import POINTS_PER_SCORE, mean_score, points
from moodmill.operators.matching import Watchlist
from moodmill.operators.scoring import Scorer
from moodmill.operators.sentences import split_sentences
from moodmill.storage.scratch import materialize_with_metrics


def union_sources(sources: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the DataFrames, renaming their columns to ``columns`` and adding each one's name as ``source``."""
    labelled_dfs = (
        df.toDF(*columns).withColumn("source", F.lit(name))
        for name, df in sources.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def keyword_presence(
    datasets: Mapping[str, DataFrame], watchlist: Watchlist
) -> DataFrame:
    """Return every keyword with one flag per single-column dataset indicating whether any text mentions it."""
    matches = watchlist.match(union_sources(datasets, "text"), "text").select(
        "topic", "source"
    )
    flags = (
        F.bool_or(F.col("source").eqNullSafe(name)).alias(name) for name in datasets
    )
    return (
        matches.unionByName(watchlist.topics, allowMissingColumns=True)
        .groupBy("topic")
        .agg(*flags)
    )


def co_mentions(
    df: DataFrame, text_col: str, watchlist: Watchlist, scorer: Scorer
) -> DataFrame:
    """Compute the count, lift and mean score for each pair of co-occurring keywords.

    Texts are first aggregated by keyword set, so pairs are generated once per distinct set rather
    than once per text. Only texts with at least two keywords are scored.
    """
    tagged = watchlist.tag(df.select(F.col(text_col).alias("text")).dropna(), "text")
    scoring_input = tagged.withColumn(
        "text", F.expr("IF(size(topics) > 1, text, NULL)")
    )
    topic_set_totals = (
        scorer.compound(scoring_input, "text", "compound_score")
        .groupBy("topics")
        .agg(F.count("*").alias("n"), F.sum(points()).alias("points"))
    )
    topic_set_totals, metrics = materialize_with_metrics(
        topic_set_totals, texts="coalesce(sum(n), 0)"
    )

    topic_counts = (
        topic_set_totals.select(F.explode("topics").alias("topic"), "n")
        .groupBy("topic")
        .sum("n")
    )
    pair_totals = (
        topic_set_totals.selectExpr("*", "posexplode(topics) AS (place, topic_a)")
        .selectExpr("*", "explode(slice(topics, place + 2, size(topics))) AS topic_b")
        .groupBy("topic_a", "topic_b")
        .agg(F.sum("n").alias("n_both"), F.sum("points").alias("points"))
    )
    return (
        pair_totals.join(topic_counts.toDF("topic_a", "n_a"), "topic_a")
        .join(topic_counts.toDF("topic_b", "n_b"), "topic_b")
        .selectExpr(
            "topic_a",
            "topic_b",
            "n_both",
            f"double(n_both) * {metrics['texts']} / (double(n_a) * n_b) AS lift",
            f"points / n_both / {POINTS_PER_SCORE} AS mean_compound",
        )
    )


def keyword_sentences(
    df: DataFrame,
    key_col: str,
    text_col: str,
    watchlist: Watchlist,
    scorer: Scorer,
    rule_words: DataFrame,
) -> DataFrame:
    """For each keyword and text, return the mean score of matching sentences and the full text's score."""
    tagged = watchlist.tag(df.select(key_col, text_col), text_col).filter(
        "size(topics) > 0"
    )
    sentences = (
        split_sentences(
            scorer.compound(tagged, text_col, "whole_compound"), text_col, rule_words
        )
        .withColumn("topics", F.expr("filter(topics, topic -> contains(text, topic))"))
        .filter("size(topics) > 0")
    )
    return (
        scorer.compound(sentences, "text", "compound_score")
        .withColumn("topic", F.explode("topics"))
        .groupBy("topic", key_col)
        .agg(
            F.count("*").alias("n_sentences"),
            mean_score().alias("sentence_compound"),
            F.max("whole_compound").alias("whole_compound"),
        )
    )
