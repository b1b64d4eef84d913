"""Approximate queries that trade some accuracy for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.analytics import estimates
from moodmill.queries.landed import LandingZone
from moodmill.sources.posts import deduplicate_posts, flatten_posts


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct authors per topic and polarity from stored daily sketches."""
    landing_zone = LandingZone(spark, folder)
    sketches = estimates.author_sketch_table(landing_zone.store)
    sketches.replace(estimates.daily_author_sketches(landing_zone.scored_posts()))
    return estimates.distinct_authors(sketches.read())


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate compound score quantiles per topic, to distinguish polarized from neutral sentiment."""
    return estimates.score_quantiles(LandingZone(spark, folder).scored_posts())


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent terms in positive, negative and neutral posts."""
    landing_zone = LandingZone(spark, folder)
    return estimates.frequent_terms(
        deduplicate_posts(landing_zone.table("posts")), landing_zone.scorer
    )


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of authors shared by each pair of competing brands."""
    landing_zone = LandingZone(spark, folder)
    return estimates.audience_overlap(
        flatten_posts(landing_zone.table("posts")), landing_zone.table("topics")
    )


def sampled_polarity_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate polarity shares from a sample of 2,000 posts per topic."""
    landing_zone = LandingZone(spark, folder)
    return estimates.sampled_shares(landing_zone.table("posts"), landing_zone.scorer)
