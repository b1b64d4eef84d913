"""Queries that replay a landing zone table through a streaming job, with restarts during the replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.polarity import SCORE_COLUMNS
from moodmill.queries import shared_sql as sql
from moodmill.queries.landed import LandingZone
from moodmill.queries.uploads import JUDGED_UPLOADS
from moodmill.sources.posts import POST_COLUMNS
from moodmill.streaming.first_seen import (
    ComplaintReplies,
    HourlySentiment,
    NegativeAlerts,
    TopExamples,
)
from moodmill.streaming.job import StreamJob
from moodmill.streaming.last_seen import PolarityCounts, PostScores, VideoReports
from moodmill.streaming.replay import replay
from moodmill.streaming.uploads import UploadIntake

_FIRST_SEEN = sql.scored_posts_per("topic, id", order="seq")


def _replay(
    spark: SparkSession, folder: str, job: type[StreamJob], table: str
) -> DataFrame:
    landing = LandingZone(spark, folder)
    return replay(job(landing.store, landing.scorer), landing.table(table))


def stream_post_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score a stream of raw JSON documents and return the latest version of each post per topic."""
    landing = LandingZone(spark, folder)
    scored = replay(
        PostScores(landing.store, landing.scorer), landing.texts("post_documents")
    )
    return scored.select("topic", "seq", *POST_COLUMNS, *SCORE_COLUMNS)


STREAM_POST_SCORES_SQL = f"""
    WITH {sql.PARSED_DOCUMENTS},
    standing AS (
        SELECT * FROM parsed_documents WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY seq DESC) = 1),
    {sql.build_scores_cte("standing", "full_text")}
    SELECT topic, seq, {sql.POST_COLUMNS}, {sql.SCORES} FROM scored"""


def stream_polarity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return running polarity counts per topic, counting edited posts under their latest polarity."""
    return _replay(spark, folder, PolarityCounts, "posts")


STREAM_POLARITY_COUNTS_SQL = f"""
    WITH {sql.SCORED_POSTS}
    SELECT topic, {sql.POLARITY_COUNTS}, count(*) - count(full_text) AS n_unscored FROM scored GROUP BY topic"""


def stream_hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the sentiment of deduplicated posts by topic and creation hour."""
    return _replay(spark, folder, HourlySentiment, "posts")


STREAM_HOURLY_SENTIMENT_SQL = f"""
    WITH {_FIRST_SEEN}
    SELECT topic, date_trunc('hour', created_at) AS hour_start, {sql.SENTIMENT_AGGREGATES} FROM dated GROUP BY ALL"""


def stream_negative_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return active alerts for six-hour sliding windows in which a topic's posts are mostly negative."""
    return _replay(spark, folder, NegativeAlerts, "posts")


STREAM_NEGATIVE_ALERTS_SQL = f"""
    WITH {_FIRST_SEEN}
    SELECT topic, date_trunc('hour', created_at) - to_hours(back) AS window_start, count(*) AS n,
        count(*) FILTER (polarity = 'negative') AS n_negative
    FROM (SELECT *, unnest(range(6)) AS back FROM dated)
    GROUP BY ALL HAVING n_negative >= 3 AND 3 * n_negative >= 2 * n"""


def stream_top_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the most positive and most negative posts per topic, using each post's first-seen version."""
    return _replay(spark, folder, TopExamples, "posts")


STREAM_TOP_EXAMPLES_SQL = f"""
    WITH {_FIRST_SEEN}
    SELECT topic, polarity, row_number() OVER (
            PARTITION BY topic, polarity ORDER BY abs(compound_score) DESC, id)::INT AS rank,
        id, full_text, compound_score
    FROM scored WHERE compound_score != 0 QUALIFY rank <= 5"""


def stream_complaint_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the replies each complaint received within 24 hours, including complaints with none."""
    return _replay(spark, folder, ComplaintReplies, "posts")


STREAM_COMPLAINT_REPLIES_SQL = f"""
    WITH {sql.scored_posts_per("id", order="seq")}
    SELECT c.id, c.topic, count(a.id) AS n_answers,
        first(a.id ORDER BY a.created_at, a.id) AS first_answer_id,
        min(epoch_us(a.created_at) - epoch_us(c.created_at)) // 1000000 AS wait_seconds
    FROM dated c LEFT JOIN chosen_posts a ON a.in_reply_to_id = c.id AND a.id != c.id
        AND a.created_at BETWEEN c.created_at AND c.created_at + INTERVAL 24 HOURS
    WHERE c.polarity = 'negative' GROUP BY c.id, c.topic"""


def stream_video_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return polarity counts from each topic's latest response that contains videos."""
    return _replay(spark, folder, VideoReports, "video_responses")


STREAM_VIDEO_REPORTS_SQL = f"""
    WITH {sql.VIDEO_ITEMS},
    standing AS (
        SELECT DISTINCT * FROM items WHERE video_id IS NOT NULL
        QUALIFY seq = max(seq) OVER (PARTITION BY topic)),
    {sql.build_scores_cte("standing", "video_title")}
    SELECT topic, seq, {sql.POLARITY_COUNTS}, count(*) - count(video_title) AS n_unscored
    FROM scored GROUP BY topic, seq"""


def stream_upload_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Return running upload status and polarity counts per keyword."""
    landing = LandingZone(spark, folder)
    job = UploadIntake(landing.store, landing.scorer, landing.rule_words)
    return replay(job, landing.texts("uploads"), order="upload_id")


STREAM_UPLOAD_INTAKE_SQL = f"""
    WITH {JUDGED_UPLOADS}
    SELECT keyword, count(*) FILTER (status = 'ok') AS n_ok,
        count(*) FILTER (status = 'no_match') AS n_no_match,
        count(*) FILTER (status NOT IN ('ok', 'no_match')) AS n_failed,
        coalesce(sum(n_positive), 0)::BIGINT AS n_positive,
        coalesce(sum(n_negative), 0)::BIGINT AS n_negative,
        coalesce(sum(n_neutral), 0)::BIGINT AS n_neutral
    FROM judged GROUP BY keyword"""
