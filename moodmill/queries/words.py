"""Queries over the words and hashtags that drive each topic's sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.analytics import hashtags, terms
from moodmill.queries import shared_sql as sql
from moodmill.queries.landed import LandingZone
from moodmill.sources.posts import deduplicate_posts, flatten_posts

_EACH_HASHTAG = "unnest(list_distinct([lower(tag) FOR tag IN entities.hashtags IF tag != ''])) AS hashtag"


def sentiment_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lexicon words with the largest positive and negative total valence per topic."""
    landing = LandingZone(spark, folder)
    return terms.top_sentiment_words(landing.current_posts(), landing.scorer)


SENTIMENT_DRIVERS_SQL = f"""
    WITH {sql.SCORED_POSTS},
    totals AS (
        SELECT topic, word, count(*) AS n, sum(v) AS total, if(total > 0, 'up', 'down') AS direction
        FROM chosen_posts JOIN valences ON scored_text = full_text
        WHERE v != 0 GROUP BY topic, word HAVING total != 0)
    SELECT topic, direction,
        row_number() OVER (PARTITION BY topic, direction ORDER BY abs(total) DESC, word)::INT AS rank,
        word AS token, n, total::DOUBLE AS total_valence
    FROM totals QUALIFY rank <= 10"""


def complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-lexicon terms most associated with each topic's negative posts."""
    landing = LandingZone(spark, folder)
    return terms.complaint_terms(landing.current_posts(), landing.scorer)


COMPLAINT_TERMS_SQL = f"""
    WITH {sql.SCORED_POSTS},
    counted AS (
        SELECT topic, word AS term, count(DISTINCT id) FILTER (polarity = 'negative') AS n_negative,
            count(DISTINCT id) FILTER (polarity != 'negative') AS n_other,
            (n_negative + 1) / (n_other + 1) AS ratio
        FROM scored JOIN tokens USING (scored_text)
        WHERE {sql.IS_TERM} AND listed IS NULL GROUP BY topic, word HAVING n_negative >= 3)
    SELECT topic,
        row_number() OVER (PARTITION BY topic ORDER BY ratio DESC, n_negative DESC, term)::INT AS rank,
        term, n_negative, n_other, ratio
    FROM counted QUALIFY rank <= 20"""


def hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sentiment by topic and hashtag."""
    return hashtags.hashtag_sentiment(LandingZone(spark, folder).scored_posts())


HASHTAG_SENTIMENT_SQL = f"""
    WITH {sql.SCORED_POSTS}
    SELECT topic, hashtag, {sql.SENTIMENT_AGGREGATES}
    FROM (SELECT *, {_EACH_HASHTAG} FROM scored WHERE full_text IS NOT NULL) GROUP BY topic, hashtag"""


def trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten fastest-rising hashtags per day, with their mean compound score."""
    return hashtags.trending_hashtags(
        LandingZone(spark, folder).scored_distinct_posts()
    )


TRENDING_HASHTAGS_SQL = f"""
    WITH {sql.scored_posts_per("id")},
    daily AS (
        SELECT day, hashtag, count(*) AS n, avg(compound_score) AS mean_compound
        FROM (SELECT *, {_EACH_HASHTAG} FROM dated) GROUP BY day, hashtag),
    surges AS (
        SELECT this.*, coalesce(sum(earlier.n), 0)::BIGINT AS n_before
        FROM daily this LEFT JOIN daily earlier
        ON earlier.hashtag = this.hashtag AND this.day - earlier.day BETWEEN 1 AND 7
        GROUP BY ALL)
    SELECT day,
        row_number() OVER (PARTITION BY day ORDER BY n / (n_before + 1) DESC, n DESC, hashtag)::INT AS rank,
        hashtag, n, n_before, n / (n_before + 1) AS surge, mean_compound
    FROM surges QUALIFY rank <= 10"""


def hashtag_valence_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate valences over the co-occurrence graph to hashtags missing from the lexicon."""
    landing = LandingZone(spark, folder)
    posts = flatten_posts(deduplicate_posts(landing.table("posts")))
    return hashtags.propagate_valences(posts, landing.table("lexicon"))


_SPREAD_STEPS = ",".join(
    f"""
    values{step + 1} AS (
        SELECT n.hashtag, coalesce(any_value(l.valence), sum(weight * v.valence) / sum(weight)) AS valence
        FROM neighbours n JOIN values{step} v ON v.hashtag = n.other
        LEFT JOIN lexicon l ON l.token = n.hashtag GROUP BY n.hashtag)"""
    for step in range(10)
)

HASHTAG_VALENCE_SPREAD_SQL = f"""
    WITH {sql.build_dedup_posts_cte("id")},
    tagged AS (SELECT id, {_EACH_HASHTAG} FROM chosen_posts),
    neighbours AS (
        SELECT a.hashtag, b.hashtag AS other, count(*) AS weight
        FROM tagged a JOIN tagged b ON a.id = b.id AND a.hashtag != b.hashtag GROUP BY ALL),
    values0 AS (
        SELECT DISTINCT hashtag, coalesce(valence, 0) AS valence
        FROM neighbours LEFT JOIN lexicon ON token = hashtag),{_SPREAD_STEPS}
    SELECT hashtag, hashtag IN (SELECT token FROM lexicon) AS in_lexicon, valence FROM values10"""
