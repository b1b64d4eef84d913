"""Queries that search, archive, score and store posts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.polarity import SCORE_COLUMNS
from moodmill.operators.batches import split_ordered_batches
from moodmill.plans import posts as jobs
from moodmill.plans.documents import ingest_documents
from moodmill.queries import shared_sql as sql
from moodmill.queries.landed import LandingZone
from moodmill.sources import posts as feed
from moodmill.sources.posts import POST_COLUMNS

_MATCHES = f"""{sql.WATCHED_TOPICS}, {sql.build_dedup_posts_cte("id")},
    matches AS (
        SELECT w.topic, p.* EXCLUDE (topic)
        FROM chosen_posts p JOIN watched w ON contains(lower(full_text), lower(w.topic))
        WHERE lang = 'en')"""


def search_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most popular English posts for each watchlist keyword."""
    landing_zone = LandingZone(spark, folder)
    matches = feed.search_posts(landing_zone.table("posts"), landing_zone.watchlist)
    return matches.select("topic", "rank", "id", "full_text", "popularity")


SEARCH_POSTS_SQL = f"""
    WITH {_MATCHES}
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY popularity DESC, id)::INT AS rank,
        id, full_text, popularity
    FROM (SELECT *, coalesce(retweet_count::BIGINT, 0) + coalesce(favorite_count, 0) AS popularity
          FROM matches)
    QUALIFY rank <= 10"""


def post_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the post job for all watchlist keywords and return polarity shares and top examples per topic."""
    landing_zone = LandingZone(spark, folder)
    posts = landing_zone.table("posts")
    keywords = landing_zone.table("topics")
    return jobs.run_post_job(
        keywords, posts, landing_zone.store.root, landing_zone.scorer
    ).summary


POST_REPORT_SQL = f"""
    WITH {_MATCHES}, {sql.build_scores_cte("matches", "full_text")}
    {sql.build_summary_query("Tweets", "id", 'id, full_text, "user", retweet_count, favorite_count')}"""


def upsert_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all posts into the raw archive in two batches and return its contents."""
    landing_zone = LandingZone(spark, folder)
    archive = landing_zone.store.raw_posts
    for batch in split_ordered_batches(landing_zone.table("posts"), "seq", 2):
        archive.upsert(batch)
    return feed.flatten_posts(archive.read()).select(
        "topic",
        "id",
        "seq",
        "fetched_at",
        "full_text",
        "user",
        "retweet_count",
        "favorite_count",
    )


UPSERT_POSTS_SQL = f"""
    WITH {sql.build_dedup_posts_cte("topic, id")}
    SELECT topic, id, seq, fetched_at, full_text, "user", retweet_count, favorite_count
    FROM chosen_posts"""


def overwrite_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite topic partitions with two batches in fetch date order and return the scored table."""
    landing_zone = LandingZone(spark, folder)
    posts = landing_zone.table("posts").selectExpr(
        "*", "unix_date(to_date(fetched_at)) AS fetch_day"
    )
    for batch in split_ordered_batches(posts, "fetch_day", 2):
        jobs.score_latest_batches(batch, landing_zone.store.root, landing_zone.scorer)
    return landing_zone.store.scored_posts.read().selectExpr(
        "topic",
        "tweet_id",
        "to_date(fetched_at) AS batch_date",
        "full_text",
        *SCORE_COLUMNS,
    )


OVERWRITE_TOPIC_SQL = f"""
    WITH last_batches AS (
        SELECT *, fetched_at::DATE AS batch_date FROM posts
        QUALIFY batch_date = max(batch_date) OVER (PARTITION BY topic)),
    {sql.build_dedup_posts_cte("topic, id", source="last_batches")},
    {sql.build_scores_cte("chosen_posts", "full_text")}
    SELECT topic, tweet_id, batch_date, full_text, {sql.SCORES} FROM scored"""


def score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Score the latest version of each post, store the results by topic and return them."""
    landing_zone = LandingZone(spark, folder)
    jobs.score_archive(
        landing_zone.table("posts"), landing_zone.store.root, landing_zone.scorer
    )
    return landing_zone.store.scored_posts.read().select(
        "topic", *POST_COLUMNS, *SCORE_COLUMNS
    )


SCORE_POSTS_SQL = f"WITH {sql.SCORED_POSTS} SELECT topic, {sql.POST_COLUMNS}, {sql.SCORES} FROM scored"

SCANNED_TOPICS = ("quorvair", "007", "a/b #c", "zzzzqq")


def scan_topic(
    spark: SparkSession, folder: str, topics: Sequence[str] = SCANNED_TOPICS
) -> DataFrame:
    """Score and store the posts, then read each of ``topics`` back from its own partition."""
    landing_zone = LandingZone(spark, folder)
    jobs.score_archive(
        landing_zone.table("posts"), landing_zone.store.root, landing_zone.scorer
    )
    topic_dfs = (
        landing_zone.store.scored_posts.read_where(topic=topic) for topic in topics
    )
    return reduce(DataFrame.union, topic_dfs).select(
        "topic", *POST_COLUMNS, *SCORE_COLUMNS
    )


SCAN_TOPIC_SQL = f"{SCORE_POSTS_SQL} WHERE topic IN {SCANNED_TOPICS}"


def rescore_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the pending lexicon edits, rescore the stored posts and count polarity transitions."""
    landing_zone = LandingZone(spark, folder)
    jobs.score_archive(
        landing_zone.table("posts"), landing_zone.store.root, landing_zone.scorer
    )
    lexicon = landing_zone.table("lexicon")
    edits = landing_zone.table("lexicon_edits")
    return jobs.rescore_archive(
        lexicon, edits, landing_zone.rule_words, landing_zone.store.root
    )


RESCORE_ARCHIVE_SQL = f"""
    WITH {sql.build_dedup_posts_cte("topic, id")},
    edited AS (
        SELECT token, valence FROM lexicon WHERE token NOT IN (SELECT token FROM lexicon_edits)
        UNION ALL
        SELECT token, valence FROM lexicon_edits
        QUALIFY edit_id = max(edit_id) OVER (PARTITION BY token) AND valence IS NOT NULL),
    earlier AS (WITH {sql.build_scores_cte("chosen_posts", "full_text")} SELECT * FROM scored),
    later AS (WITH {sql.build_scores_cte("chosen_posts", "full_text", "edited")} SELECT * FROM scored)
    SELECT topic, earlier.polarity AS old_polarity, later.polarity AS new_polarity, count(*) AS n,
        count(*) FILTER (earlier.compound_score != later.compound_score) AS n_changed,
        avg(later.compound_score - earlier.compound_score) AS mean_shift
    FROM earlier JOIN later USING (topic, id) WHERE earlier.full_text IS NOT NULL GROUP BY ALL"""


def flatten_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each valid JSON document into the seven typed post columns."""
    parsed = feed.parse_documents(LandingZone(spark, folder).texts("post_documents"))
    return feed.flatten_posts(parsed.filter("defect IS NULL")).select(
        "seq", "topic", *POST_COLUMNS
    )


FLATTEN_POSTS_SQL = f"""
    WITH {sql.PARSED_DOCUMENTS}
    SELECT seq, topic, {sql.POST_COLUMNS} FROM parsed_documents WHERE id IS NOT NULL"""


def ingest_post_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest JSON documents into the raw and scored tables and return each document's outcome."""
    landing_zone = LandingZone(spark, folder)
    return ingest_documents(
        landing_zone.texts("post_documents"),
        landing_zone.store.root,
        landing_zone.scorer,
    )


INGEST_POST_DOCUMENTS_SQL = f"""
    WITH {sql.PARSED_DOCUMENTS},
    judged AS (
        SELECT DISTINCT seq, topic, id, payload, full_text,
            CASE WHEN malformed THEN 'malformed' WHEN id IS NULL THEN 'bad_id'
                 WHEN seq = max(seq) OVER (PARTITION BY topic, id) THEN 'stored'
                 ELSE 'replaced' END AS outcome
        FROM parsed_documents),
    kept AS (SELECT *, if(outcome = 'stored', full_text, NULL) AS text FROM judged),
    {sql.build_scores_cte("kept", "text")}
    SELECT seq, topic, outcome, id, if(outcome = 'stored', payload, NULL) AS payload, {sql.SCORES}
    FROM scored"""
