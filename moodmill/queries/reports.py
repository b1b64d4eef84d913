"""Queries that aggregate scored posts by topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.analytics import engagement, overview
from moodmill.functions.polarity import SCORE_COLUMNS
from moodmill.operators import reports
from moodmill.operators.scoring import Scorer
from moodmill.plans import posts as post_jobs
from moodmill.plans import videos as video_jobs
from moodmill.plans.stored import report_from_store
from moodmill.queries import shared_sql as sql
from moodmill.queries.landed import LandingZone
from moodmill.sources.posts import POST_COLUMNS, deduplicate_posts


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts by topic and compound score."""
    return reports.score_histogram(LandingZone(spark, folder).scored_posts())


SCORE_HISTOGRAM_SQL = f"""
    WITH {sql.SCORED_POSTS}
    SELECT topic, compound_score, count(*) AS n FROM scored WHERE full_text IS NOT NULL GROUP BY ALL"""


def polarity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count positive, negative, neutral and unscored posts for each watched or stored topic."""
    landing = LandingZone(spark, folder)
    return overview.watched_polarity_counts(
        landing.scored_posts(), landing.table("topics")
    )


POLARITY_COUNTS_SQL = f"""
    WITH {sql.SCORED_POSTS}
    SELECT topic, count(topics.topic) > 0 AS watched, {sql.POLARITY_COUNTS},
        count(id) - count(full_text) AS n_unscored
    FROM scored FULL JOIN topics USING (topic) WHERE topic != '' GROUP BY topic"""


def score_points(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts by topic, positive score and negative score for scatter plots."""
    return reports.score_points(LandingZone(spark, folder).scored_posts())


SCORE_POINTS_SQL = f"""
    WITH {sql.SCORED_POSTS}
    SELECT topic, positive_score, negative_score, count(*) AS n
    FROM scored WHERE full_text IS NOT NULL GROUP BY ALL"""


def top_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most positive and five most negative posts for each topic."""
    examples = reports.top_examples(
        LandingZone(spark, folder).scored_posts(), reports.POSTS
    )
    return examples.select("topic", "polarity", "rank", *POST_COLUMNS, *SCORE_COLUMNS)


TOP_EXAMPLES_SQL = f"""
    WITH {sql.SCORED_POSTS}
    SELECT topic, polarity, row_number() OVER (
            PARTITION BY topic, polarity ORDER BY abs(compound_score) DESC, id)::INT AS rank,
        {sql.POST_COLUMNS}, {sql.SCORES}
    FROM scored WHERE compound_score != 0 QUALIFY rank <= 5"""


def sentiment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate polarity counts by topic, language and month, including all subtotals."""
    return overview.sentiment_rollup(LandingZone(spark, folder).scored_posts())


SENTIMENT_ROLLUP_SQL = f"""
    WITH {sql.SCORED_POSTS}
    SELECT topic, lang, month, {sql.POLARITY_COUNTS}, count(DISTINCT id) AS n_distinct_posts,
        avg(compound_score) AS mean_compound
    FROM (SELECT * REPLACE (coalesce(lang, 'und') AS lang), date_trunc('month', day)::DATE AS month
          FROM dated)
    GROUP BY CUBE (topic, lang, month) HAVING count(*) > 0"""


def share_of_voice(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each brand's monthly share of total, positive and negative posts in its sector."""
    landing = LandingZone(spark, folder)
    return overview.share_of_voice(landing.scored_posts(), landing.table("topics"))


SHARE_OF_VOICE_SQL = f"""
    WITH {sql.SCORED_POSTS},
    monthly AS (
        SELECT topic, date_trunc('month', day)::DATE AS month, sector, count(*) AS n, {sql.POLARITY_COUNTS}
        FROM dated JOIN topics USING (topic) WHERE sector IS NOT NULL GROUP BY ALL)
    SELECT topic, month, sector, n, n / sum(n) OVER market AS voice_share,
        n_positive / nullif(sum(n_positive) OVER market, 0) AS positive_share,
        n_negative / nullif(sum(n_negative) OVER market, 0) AS negative_share
    FROM monthly WINDOW market AS (PARTITION BY sector, month)"""


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts per language that are neutral only because none of their tokens are in the lexicon."""
    landing = LandingZone(spark, folder)
    scorer = Scorer(landing.table("lexicon"))
    return overview.lexicon_coverage(deduplicate_posts(landing.table("posts")), scorer)


LEXICON_COVERAGE_SQL = f"""
    WITH {sql.build_dedup_posts_cte("id")}, {sql.build_tokens_cte("chosen_posts", "full_text")},
    counted AS (
        SELECT id, coalesce(lang, 'und') AS lang, count(token) AS tokens, count(listed) AS known
        FROM chosen_posts LEFT JOIN tokens ON scored_text = full_text
        WHERE full_text IS NOT NULL GROUP BY ALL)
    SELECT lang, count(*) AS n_posts, sum(tokens)::BIGINT AS n_tokens, sum(known)::BIGINT AS n_known,
        count(*) FILTER (known = 0) AS n_blind
    FROM counted GROUP BY lang"""


def engagement_weighted_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment per topic, weighted by reposts and likes."""
    return engagement.weighted_sentiment(LandingZone(spark, folder).scored_posts())


ENGAGEMENT_WEIGHTED_SENTIMENT_SQL = f"""
    WITH {sql.SCORED_POSTS}
    SELECT topic, count(*) AS n, sum(weight)::BIGINT AS total_weight, avg(compound_score) AS mean_compound,
        sum(weight * compound_score) / sum(weight) AS weighted_compound,
        sum(if(polarity = 'negative', weight, 0)) / sum(weight) AS negative_weight_share
    FROM (SELECT *, 1::BIGINT + greatest(retweet_count, 0) + greatest(favorite_count, 0) AS weight
          FROM scored WHERE full_text IS NOT NULL)
    GROUP BY topic"""


def engagement_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute repost and like growth for refetched posts, with polarity at the first and last fetch."""
    landing = LandingZone(spark, folder)
    return engagement.engagement_growth(landing.table("posts"), landing.scorer)


ENGAGEMENT_GROWTH_SQL = f"""
    WITH {sql.build_scores_cte("posts", "full_text")},
    spans AS (
        SELECT topic, id, count(DISTINCT seq) AS n_fetches,
            first(scored ORDER BY fetched_at, seq) AS a, last(scored ORDER BY fetched_at, seq) AS z
        FROM scored GROUP BY topic, id HAVING count(DISTINCT fetched_at) > 1)
    SELECT topic, id, n_fetches, z.retweet_count::BIGINT - a.retweet_count AS retweet_gain,
        z.favorite_count::BIGINT - a.favorite_count AS favorite_gain,
        favorite_gain / ((epoch_us(z.fetched_at) - epoch_us(a.fetched_at)) / 3.6e9) AS favorites_per_hour,
        a.polarity AS first_polarity, z.polarity AS last_polarity
    FROM spans"""


def stored_topic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store post and video scores, then read them to report polarity shares and top examples per watched topic."""
    landing = LandingZone(spark, folder)
    post_jobs.score_archive(landing.table("posts"), landing.store.root, landing.scorer)
    video_jobs.score_archive(
        landing.table("video_responses"), landing.store.root, landing.scorer
    )

    def build_summary(source: str, *example_exprs: str) -> DataFrame:
        report = report_from_store(
            spark, landing.store.root, source, landing.table("topics")
        )
        share_exprs = (
            f"'{source}' AS source",
            "topic",
            "polarity",
            "label",
            "n",
            "share_pct",
            "rank",
        )
        return report.summary.selectExpr(*share_exprs, *example_exprs, "compound_score")

    post_exprs = (
        "string(id) AS item_id",
        "full_text AS text",
        "`user` AS author",
        "NULL AS description",
    )
    video_exprs = (
        "video_id",
        "video_title",
        "channel_title",
        "description",
        "NULL",
        "NULL",
    )
    return build_summary("posts", *post_exprs, "retweet_count", "favorite_count").union(
        build_summary("videos", *video_exprs)
    )


_POST_EXAMPLE = """id::VARCHAR AS item_id, full_text AS text, "user" AS author, NULL::VARCHAR AS description,
    retweet_count, favorite_count"""
_VIDEO_EXAMPLE = (
    "video_id, video_title, channel_title, description, NULL::INT, NULL::INT"
)

STORED_TOPIC_REPORT_SQL = f"""
    WITH {sql.WATCHED_TOPICS},
    post_summary AS (WITH {sql.SCORED_POSTS} {sql.build_summary_query("Tweets", "id", _POST_EXAMPLE)}),
    video_summary AS (WITH {sql.SCORED_VIDEOS} {sql.build_summary_query("Videos", "video_id", _VIDEO_EXAMPLE)})
    FROM (SELECT 'posts' AS source, * FROM post_summary UNION ALL SELECT 'videos', * FROM video_summary)
    WHERE topic IN (FROM watched)"""
