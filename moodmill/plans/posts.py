"""Jobs that process posts from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import mean_score
from moodmill.operators.matching import Keywords, Watchlist, explode_topics
from moodmill.operators.reports import POSTS
from moodmill.operators.scoring import Scorer
from moodmill.operators.skew import split_hot_keys
from moodmill.plans.report import Report
from moodmill.sources.lexicons import apply_edits
from moodmill.sources.posts import (
    POST_KEY,
    current_posts,
    flatten_posts,
    search_posts,
    tag_posts,
)
from moodmill.sources.tables import rebalance_scan
from moodmill.storage.scratch import materialize
from moodmill.storage.store import Store

# Each task sorts its range partition twice (to deduplicate and to write); both sorts total less than one input split.
RANGES_PER_SPLIT = 4


def score_posts(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Flatten raw posts and score their text, including links and handles."""
    return scorer.score(flatten_posts(posts), "full_text")


def run_post_job(
    keywords: Keywords,
    posts: DataFrame,
    store_root: str,
    scorer: Scorer | None = None,
    limit: int | None = None,
) -> Report:
    """Search ``posts`` for every keyword, then archive, score, store and report the matches.

    If ``limit`` is set, only each keyword's most popular matches are kept. Nothing is
    stored for a keyword without matches. The job is idempotent.
    """
    store = Store(posts.sparkSession, store_root)
    watchlist = Watchlist.of(store.spark, keywords)
    scorer = scorer or Scorer.english(store.spark)
    if limit is None:
        matches = explode_topics(
            materialize(scorer.score(tag_posts(posts, watchlist), "full_text"))
        )
    else:
        matches = materialize(
            scorer.score(search_posts(posts, watchlist, limit), "full_text")
        )
    store.raw_posts.upsert(matches, unique_keys=True)
    store.scored_posts.replace(flatten_posts(matches))
    return Report(store.scored_posts.read_folders_of(matches), POSTS, watchlist)


def score_archive(posts: DataFrame, store_root: str, scorer: Scorer) -> None:
    """Score the latest version of each post and store the results by topic.

    A single range partitioning on topic and id co-locates both a post's versions and the rows of an
    output partition, while spreading large topics across tasks. Hot keys are deduplicated before
    this shuffle. ``posts`` is scanned several times, so it should be a stored table.
    """
    store = Store(posts.sparkSession, store_root)
    num_partitions = max(
        RANGES_PER_SPLIT * posts.rdd.getNumPartitions(),
        store.spark.sparkContext.defaultParallelism,
    )
    skew_split = split_hot_keys(posts, POST_KEY, num_partitions)
    # If over half of the rows are superseded within their input split, shuffling the rest twice moves less data.
    mostly_superseded = skew_split.rows_per_key > 2
    if not mostly_superseded:
        posts = skew_split.usual.union(
            current_posts(skew_split.hot)
        ).repartitionByRange(num_partitions, "topic", "id")
    store.scored_posts.replace(
        score_posts(current_posts(posts), scorer), regroup=mostly_superseded
    )


def score_latest_batches(posts: DataFrame, store_root: str, scorer: Scorer) -> None:
    """Overwrite each topic's scores with those of its latest fetch date, unless a later date is stored."""
    table = Store(posts.sparkSession, store_root).scored_posts
    latest = table.newer_than_stored(posts, version=F.to_date("fetched_at"))
    table.replace(score_posts(current_posts(latest), scorer))


def rescore_archive(
    lexicon: DataFrame, edits: DataFrame, rule_words: DataFrame, store_root: str
) -> DataFrame:
    """Store the edited lexicon, rescore all stored posts with it and count polarity transitions.

    Returns the post count, the number of changed scores and the mean score change for each
    combination of topic, ``old_polarity`` and ``new_polarity``.
    """
    store = Store(lexicon.sparkSession, store_root)
    store.lexicon.overwrite(materialize(apply_edits(lexicon, edits)))
    stored = rebalance_scan(store.scored_posts.read()).withColumnsRenamed(
        {"compound_score": "old_score", "polarity": "old_polarity"}
    )
    rescored = materialize(
        Scorer(store.lexicon.read(), rule_words).score(stored, "full_text")
    )
    store.scored_posts.replace(rescored)
    return (
        rescored.filter("polarity IS NOT NULL")
        .groupBy("topic", "old_polarity", F.col("polarity").alias("new_polarity"))
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(compound_score != old_score) AS n_changed"),
            mean_score("(compound_score - old_score)").alias("mean_shift"),
        )
    )
