"""Graph analytics on replies and mentions. All functions take scored posts with one row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import POINTS_PER_SCORE, class_counts, points
from moodmill.operators.graphs import connected_components, find_roots, page_rank
from moodmill.storage.scratch import materialize


def reply_threads(scored: DataFrame) -> DataFrame:
    """Return each thread's root post with its reply count, maximum depth and reply polarity counts.

    A post is a root unless it replies to a post in the input with a smaller id.
    """
    parent_id_sql = "IF(in_reply_to_id < id, in_reply_to_id, NULL) AS answers"
    posts = materialize(scored.selectExpr("id AS node", parent_id_sql, "polarity"))
    parent_links = posts.join(
        posts.selectExpr("node AS answers"), "answers"
    ).selectExpr(
        "inline(array(struct(node, answers AS parent), struct(answers AS node, NULL AS parent)))"
    )
    forest = parent_links.groupBy("node").agg(F.max("parent").alias("parent"))
    return (
        find_roots(forest)
        .join(posts, "node")
        .groupBy(F.col("root").alias("root_id"))
        .agg(
            F.expr("max(polarity) FILTER (WHERE depth = 0) AS root_polarity"),
            F.expr("count_if(depth > 0) AS n_replies"),
            F.max("depth").alias("depth"),
            *class_counts("IF(depth > 0, polarity, NULL)"),
        )
    )


def mention_edges(posts: DataFrame) -> DataFrame:
    """Return distinct edges from author (``source``) to mentioned account (``target``), excluding self-loops."""
    mentions = posts.selectExpr("screen_name AS source", "explode(mentions) AS target")
    return mentions.filter("source != target").distinct()


def author_influence(scored: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each account's PageRank in the mention graph and the mean score of its posts."""
    posts = _materialize_authored_posts(scored)
    influence = page_rank(mention_edges(posts), iterations).toDF(
        "screen_name", "influence"
    )
    return influence.join(_author_totals(posts), "screen_name", "left").selectExpr(
        "screen_name", "influence", f"points / n / {POINTS_PER_SCORE} AS mean_compound"
    )


def mention_circles(scored: DataFrame) -> DataFrame:
    """Label accounts in the mutual-mention graph with their connected component, its size and its mean score."""
    posts = _materialize_authored_posts(scored)
    mutual_edges = (
        mention_edges(posts)
        .groupBy(
            F.least("source", "target").alias("a"),
            F.greatest("source", "target").alias("b"),
        )
        .count()
        .filter("count = 2")
        .select("a", "b")
    )
    members = materialize(
        connected_components(mutual_edges).toDF("screen_name", "circle")
    )
    component_stats = (
        members.join(_author_totals(posts), "screen_name", "left")
        .groupBy("circle")
        .agg(
            F.count("*").alias("circle_size"),
            F.expr(f"sum(points) / sum(n) / {POINTS_PER_SCORE} AS circle_compound"),
        )
    )
    return members.join(materialize(component_stats), "circle").select(
        "screen_name", "circle", "circle_size", "circle_compound"
    )


def _materialize_authored_posts(scored: DataFrame) -> DataFrame:
    authored = scored.filter("screen_name IS NOT NULL")
    return materialize(authored.select("screen_name", "mentions", "compound_score"))


def _author_totals(posts: DataFrame) -> DataFrame:
    """Count scored posts and sum ``points`` per author. Too large to broadcast, so hint a sort-merge join."""
    return (
        posts.filter("compound_score IS NOT NULL")
        .groupBy("screen_name")
        .agg(F.count("*").alias("n"), F.sum(points()).alias("points"))
        .hint("merge")
    )
