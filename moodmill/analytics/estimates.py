"""Estimates from bounded-size sketches, histograms and samples, avoiding the large shuffles of exact queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.analytics.trends import filter_dated_posts
from moodmill.functions.polarity import POLARITIES
from moodmill.operators.reports import score_histogram
from moodmill.operators.salting import salted_join
from moodmill.operators.sampling import sample_per_group
from moodmill.operators.scoring import Scorer
from moodmill.sources.posts import current_posts
from moodmill.storage.scratch import materialize
from moodmill.storage.store import Store
from moodmill.storage.table import PartitionLayout, Table

# Sketches with 2^14 entries have a standard error of 0.8% and are exact for small sets.
SKETCH_BITS = 14
TRACKED_TERMS = 10_000


def author_sketch_table(store: Store) -> Table:
    """Return the table for :func:`daily_author_sketches`; each day's partition can be overwritten separately."""
    schema = "topic string, polarity string, day date, n_posts bigint, authors binary"
    return store.table("summaries/authors", schema, PartitionLayout({"date": "day"}))


def daily_author_sketches(scored: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of authors per topic, polarity and day."""
    return (
        filter_dated_posts(scored)
        .filter("screen_name IS NOT NULL")
        .groupBy("topic", "polarity", "day")
        .agg(
            F.count("*").alias("n_posts"),
            F.hll_sketch_agg(F.xxhash64("screen_name"), SKETCH_BITS).alias("authors"),
        )
    )


def distinct_authors(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches from any period to estimate distinct authors per topic and polarity."""
    return sketches.groupBy("topic", "polarity").agg(
        F.sum("n_posts").alias("n_posts"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("n_authors"),
    )


def score_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute quantiles of each topic's compound scores.

    A score takes one of 20,001 values, so the histogram has bounded size and the quantiles are exact.
    """
    topic_window = Window.partitionBy("topic")
    cumulative_counts = (
        score_histogram(scored)
        .withColumn("up_to", F.sum("n").over(topic_window.orderBy("compound_score")))
        .withColumn("n", F.sum("n").over(topic_window))
    )
    return (
        cumulative_counts.withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter("100 * up_to >= pct * n")
        .groupBy("topic", "pct", "n")
        .agg(F.min("compound_score").alias("score"))
    )


def frequent_terms(
    posts: DataFrame, scorer: Scorer, min_share: float = 0.005
) -> DataFrame:
    """Find terms with at least ``min_share`` of a polarity's term occurrences, and none below half that share.

    Each task keeps one frequent-items sketch per polarity, which avoids shuffling the vocabulary.
    """
    num_candidates = int(2 / min_share)
    max_tracked = max(TRACKED_TERMS, 10 * num_candidates)
    top_terms = (
        scorer.score_with_terms(posts, "full_text", keep_opinion_words=True)
        .select("polarity", F.explode("terms").alias("term"))
        .groupBy("polarity")
        .agg(
            F.expr(f"approx_top_k(term, {num_candidates}, {max_tracked}) AS top"),
            F.count("*").alias("n_total"),
        )
    )
    terms = top_terms.selectExpr(
        "polarity", "inline(top) AS (term, n_estimate)", "n_total"
    )
    return terms.filter(f"n_estimate >= {0.75 * min_share} * n_total")


def audience_overlap(posts: DataFrame, topics: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the author sets for each pair of brands in a sector.

    Posts are aggregated to one theta sketch per brand before the self-join.
    """
    audiences = (
        posts.filter("screen_name IS NOT NULL")
        .groupBy("topic")
        .agg(
            F.theta_sketch_agg(F.xxhash64("screen_name"), SKETCH_BITS).alias("audience")
        )
        .join(topics, "topic")
        .select("sector", "topic", "audience")
    )
    join_sides = audiences.toDF("sector", "topic_a", "a"), audiences.toDF(
        "sector", "topic_b", "b"
    )
    brand_pairs = salted_join(*join_sides, "sector", spread_by="topic_a")
    union_size_sql = f"theta_sketch_estimate(theta_union(a, b, {SKETCH_BITS + 1}))"
    return brand_pairs.filter("topic_a < topic_b").selectExpr(
        "topic_a",
        "topic_b",
        "sector",
        f"{union_size_sql} AS n_either",
        f"least(theta_sketch_estimate(theta_intersection(a, b)), {union_size_sql}) AS n_both",
    )


def sampled_shares(
    deliveries: DataFrame, scorer: Scorer, sample_size: int = 2_000
) -> DataFrame:
    """Estimate each topic's polarity shares by scoring a deterministic sample of its current posts.

    Sampling uses only the keys; texts are joined back for the sampled rows.
    """
    keys = deliveries.selectExpr(
        "topic", "id", "seq", "full_text IS NOT NULL AS has_text"
    )
    population = materialize(current_posts(keys).filter("has_text"))
    sampled_keys = materialize(
        sample_per_group(population, ["topic"], "id", sample_size).select("seq", "n")
    )
    sample = current_posts(deliveries.join(sampled_keys, "seq"))
    return (
        scorer.score(sample, "full_text")
        .groupBy("topic", "n")
        .agg(
            F.count("*").alias("n_sampled"),
            *(
                F.expr(f"count_if(polarity = '{name}') / count(*) AS {name}_share")
                for name in POLARITIES
            ),
        )
    )
