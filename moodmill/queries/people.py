"""Queries over accounts and their reply and mention graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodmill.analytics import authors, network
from moodmill.queries import shared_sql as sql
from moodmill.queries.landed import LandingZone

_EDGES = f"""{sql.scored_posts_per("id")},
    edges AS (
        SELECT DISTINCT source, target
        FROM (SELECT screen_name AS source, unnest(entities.mentions) AS target FROM chosen_posts)
        WHERE source != target)"""


def advocates_and_critics(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each topic's top five advocates and top five critics by total compound score."""
    return authors.advocates_and_critics(LandingZone(spark, folder).scored_posts())


ADVOCATES_AND_CRITICS_SQL = f"""
    WITH {sql.SCORED_POSTS},
    totals AS (
        SELECT topic, screen_name, count(*) AS n, sum(compound_score::DECIMAL(5, 4)) AS total,
            if(total > 0, 'advocate', 'critic') AS side
        FROM scored WHERE full_text IS NOT NULL AND screen_name IS NOT NULL
        GROUP BY topic, screen_name HAVING total != 0)
    SELECT topic, side,
        row_number() OVER (PARTITION BY topic, side ORDER BY abs(total) DESC, screen_name)::INT AS rank,
        screen_name, n, total::DOUBLE AS total_compound
    FROM totals QUALIFY rank <= 5"""


def opinion_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Count polarity transitions, including self-transitions, between an author's consecutive posts on a topic."""
    return authors.opinion_shifts(LandingZone(spark, folder).scored_posts())


OPINION_SHIFTS_SQL = f"""
    WITH {sql.SCORED_POSTS},
    steps AS (
        SELECT topic, screen_name, polarity AS to_polarity,
            lag(polarity) OVER (PARTITION BY topic, screen_name ORDER BY created_at, id) AS from_polarity
        FROM dated WHERE screen_name IS NOT NULL QUALIFY from_polarity IS NOT NULL)
    SELECT topic, from_polarity, to_polarity, count(*) AS n_steps, count(DISTINCT screen_name) AS n_authors,
        count(*) / sum(count(*)) OVER (PARTITION BY topic, from_polarity) AS share
    FROM steps GROUP BY topic, from_polarity, to_polarity"""


def reply_thread_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each thread's root post with polarity counts for its replies at any depth."""
    return network.reply_threads(LandingZone(spark, folder).scored_distinct_posts())


REPLY_THREAD_SENTIMENT_SQL = f"""
    WITH RECURSIVE {sql.scored_posts_per("id")},
    replies AS (
        SELECT * FROM scored WHERE in_reply_to_id < id AND in_reply_to_id IN (SELECT id FROM scored)),
    threads AS (
        SELECT id AS root_id, polarity AS root_polarity, id, 0 AS depth, polarity
        FROM scored WHERE id NOT IN (SELECT id FROM replies)
        UNION ALL
        SELECT root_id, root_polarity, r.id, depth + 1, r.polarity
        FROM threads t JOIN replies r ON r.in_reply_to_id = t.id)
    SELECT root_id, root_polarity, count(*) AS n_replies, max(depth) AS depth, {sql.POLARITY_COUNTS}
    FROM threads WHERE id != root_id GROUP BY root_id, root_polarity"""


def author_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's PageRank in the mention graph and the mean compound score of its posts."""
    return network.author_influence(LandingZone(spark, folder).scored_distinct_posts())


_RANK_STEPS = ",".join(
    f"""
    ranks{step + 1} AS MATERIALIZED (
        SELECT node, degree, size, 0.15 / size + 0.85 * (coalesce(received, 0)
            + (SELECT coalesce(sum(influence), 0) FROM ranks{step} WHERE degree = 0) / size) AS influence
        FROM nodes LEFT JOIN (
            SELECT target AS node, sum(influence / degree) AS received
            FROM edges JOIN ranks{step} ON node = source GROUP BY target) USING (node))"""
    for step in range(20)
)

AUTHOR_INFLUENCE_SQL = f"""
    WITH {_EDGES},
    nodes AS (
        SELECT node, sum(leaves) AS degree, count(*) OVER () AS size
        FROM (SELECT unnest([source, target]) AS node, unnest([1, 0]) AS leaves FROM edges) GROUP BY node),
    ranks0 AS (SELECT *, 1 / size AS influence FROM nodes),{_RANK_STEPS}
    SELECT node AS screen_name, influence,
        (SELECT avg(compound_score) FROM scored WHERE scored.screen_name = node) AS mean_compound
    FROM ranks20"""


def mention_circles(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the mutual-mention graph, each with its mean compound score."""
    return network.mention_circles(LandingZone(spark, folder).scored_distinct_posts())


MENTION_CIRCLES_SQL = f"""
    WITH RECURSIVE {_EDGES},
    links AS (SELECT * FROM edges WHERE (target, source) IN (SELECT (source, target) FROM edges)),
    reached AS (
        SELECT source AS origin, source AS member FROM links GROUP BY source HAVING source < min(target)
        UNION
        SELECT origin, target FROM reached JOIN links ON source = member WHERE target > origin),
    members AS (SELECT member AS screen_name, min(origin) AS circle FROM reached GROUP BY member),
    circles AS (
        SELECT circle, count(DISTINCT screen_name) AS circle_size, avg(compound_score) AS circle_compound
        FROM members LEFT JOIN scored USING (screen_name) GROUP BY circle)
    SELECT * FROM members JOIN circles USING (circle)"""
