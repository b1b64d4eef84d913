"""Queries over video search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.analytics import videos as analytics
from moodmill.functions.polarity import SCORE_COLUMNS
from moodmill.operators.batches import split_ordered_batches
from moodmill.operators.reports import VIDEOS, top_examples
from moodmill.plans import videos as jobs
from moodmill.queries import shared_sql as sql
from moodmill.queries.landed import LandingZone
from moodmill.sources import videos as feed
from moodmill.sources.videos import VIDEO_COLUMNS

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_MATCHES = f"""{sql.WATCHED_TOPICS}, {sql.build_dedup_videos_cte("video_id")},
    matches AS (
        SELECT w.topic, v.* EXCLUDE (topic),
            coalesce(contains(lower(video_title), lower(w.topic)), false) AS title_hit
        FROM chosen_videos v JOIN watched w
        ON contains(lower(video_title), lower(w.topic)) OR contains(lower(description), lower(w.topic)))"""


def explode_video_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per response item, including non-video items, with the full item as JSON."""
    items = feed.explode_items(LandingZone(spark, folder).table("video_responses"))
    item_json = F.to_json(F.struct("etag", "id", "snippet"), _JSON_OPTIONS)
    return items.select("seq", "topic", "item_no", "id.kind", item_json.alias("item"))


EXPLODE_VIDEO_ITEMS_SQL = """
    SELECT seq, topic, item_no::INT AS item_no, v.id.kind AS kind,
        json_object('etag', v.etag, 'id', v.id, 'snippet', if(v.snippet IS NULL, NULL, struct_update(
            v.snippet, published_at := strftime(v.snippet.published_at, '%Y-%m-%dT%H:%M:%S.%f'))))
        ::VARCHAR AS item
    FROM (SELECT *, unnest(video_items) AS v, generate_subscripts(video_items, 1) AS item_no
          FROM video_responses)"""


def flatten_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per response item, flattened into the four video columns."""
    items = feed.explode_items(LandingZone(spark, folder).table("video_responses"))
    return feed.flatten_items(items).select(
        "seq", "topic", "item_no", "etag", *VIDEO_COLUMNS
    )


FLATTEN_VIDEOS_SQL = f"""
    WITH {sql.VIDEO_ITEMS} SELECT seq, topic, item_no, etag, {sql.VIDEO_COLUMNS} FROM items"""


def search_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to 50 videos per watchlist keyword, ranking title matches first."""
    landing = LandingZone(spark, folder)
    matches = feed.search_videos(landing.table("video_responses"), landing.watchlist)
    return matches.select("topic", "rank", "video_id", "video_title", "title_hit")


SEARCH_VIDEOS_SQL = f"""
    WITH {_MATCHES}
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY title_hit DESC, video_id)::INT AS rank,
        video_id, video_title, title_hit
    FROM matches QUALIFY rank <= 50"""


def video_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the video job for all watchlist keywords and return polarity shares and top videos per topic."""
    landing = LandingZone(spark, folder)
    responses = landing.table("video_responses")
    keywords = landing.table("topics")
    return jobs.run_video_job(
        keywords, responses, landing.store.root, landing.scorer
    ).summary


VIDEO_REPORT_SQL = f"""
    WITH {_MATCHES}, {sql.build_scores_cte("matches", "video_title")}
    {sql.build_summary_query("Videos", "video_id", "video_id, video_title, channel_title, description")}"""


def upsert_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all response items by topic and etag in two batches, and return the raw archive."""
    landing = LandingZone(spark, folder)
    for batch in split_ordered_batches(landing.table("video_responses"), "seq", 2):
        jobs.archive_items(feed.explode_items(batch), landing.store)
    archived = feed.flatten_items(landing.store.raw_videos.read())
    return archived.select("topic", "etag", "seq", *VIDEO_COLUMNS)


UPSERT_VIDEOS_SQL = f"""
    WITH {sql.VIDEO_ITEMS}
    SELECT topic, etag, seq, {sql.VIDEO_COLUMNS} FROM items WHERE etag IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, etag ORDER BY seq DESC, item_no DESC) = 1"""


def score_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Score the title of every current video, store the results by topic and return them."""
    landing = LandingZone(spark, folder)
    jobs.score_archive(
        landing.table("video_responses"), landing.store.root, landing.scorer
    )
    return landing.store.scored_videos.read().select(
        "topic", *VIDEO_COLUMNS, *SCORE_COLUMNS
    )


SCORE_VIDEOS_SQL = f"""
    WITH {sql.SCORED_VIDEOS} SELECT topic, {sql.VIDEO_COLUMNS}, {sql.SCORES} FROM scored"""


def _top_videos(landing: LandingZone, polarity: str) -> DataFrame:
    examples = top_examples(
        landing.scored_videos().filter(F.col("polarity") == polarity), VIDEOS
    )
    return examples.select("topic", "rank", *VIDEO_COLUMNS, *SCORE_COLUMNS)


def _top_videos_sql(polarity: str) -> str:
    return f"""
    WITH {sql.SCORED_VIDEOS}
    SELECT topic,
        row_number() OVER (PARTITION BY topic ORDER BY abs(compound_score) DESC, video_id)::INT AS rank,
        {sql.VIDEO_COLUMNS}, {sql.SCORES}
    FROM scored WHERE polarity = '{polarity}' QUALIFY rank <= 5"""


def top_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five videos with the most positive titles per topic."""
    return _top_videos(LandingZone(spark, folder), "positive")


TOP_POSITIVE_SQL = _top_videos_sql("positive")


def top_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five videos with the most negative titles per topic."""
    return _top_videos(LandingZone(spark, folder), "negative")


TOP_NEGATIVE_SQL = _top_videos_sql("negative")


def channel_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate title sentiment by topic and channel."""
    return analytics.channel_sentiment(LandingZone(spark, folder).scored_videos())


CHANNEL_SENTIMENT_SQL = f"""
    WITH {sql.SCORED_VIDEOS}
    SELECT topic, channel_id, first(channel_title ORDER BY seq DESC, item_no DESC) AS channel_title,
        {sql.SENTIMENT_AGGREGATES}
    FROM scored WHERE channel_id IS NOT NULL AND video_title IS NOT NULL GROUP BY topic, channel_id"""


def title_description_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the video count and mean score gap by topic, title polarity and description polarity."""
    landing = LandingZone(spark, folder)
    return analytics.title_description_gap(landing.current_videos(), landing.scorer)


TITLE_DESCRIPTION_GAP_SQL = f"""
    WITH {sql.build_dedup_videos_cte("topic, video_id")},
    both_kinds AS (SELECT unnest([video_title, description]) AS text FROM chosen_videos),
    {sql.build_scores_cte("both_kinds", "text")}
    SELECT topic, t.polarity AS title_polarity, d.polarity AS description_polarity, count(*) AS n,
        avg(t.compound_score - d.compound_score) AS mean_gap
    FROM chosen_videos
    JOIN scores t ON t.scored_text = video_title JOIN scores d ON d.scored_text = description
    GROUP BY ALL"""


def video_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's title history (SCD Type 2), with a validity interval and score per version."""
    landing = LandingZone(spark, folder)
    return analytics.title_history(landing.table("video_responses"), landing.scorer)


VIDEO_TITLE_HISTORY_SQL = f"""
    WITH {sql.VIDEO_ITEMS},
    changes AS (
        SELECT *, video_title IS DISTINCT FROM
            lag(video_title) OVER (PARTITION BY video_id ORDER BY fetched_at, seq, item_no) AS changed
        FROM (SELECT DISTINCT * FROM items WHERE video_id IS NOT NULL AND video_title IS NOT NULL)),
    runs AS (
        SELECT video_id, version_no, video_title, min(fetched_at) AS valid_from, count(*) AS n_sightings
        FROM (SELECT *, sum(changed::INT)
                  OVER (PARTITION BY video_id ORDER BY fetched_at, seq, item_no)::INT AS version_no
              FROM changes)
        GROUP BY ALL),
    {sql.build_scores_cte("runs", "video_title")}
    SELECT video_id, version_no, video_title, valid_from,
        lead(valid_from) OVER (PARTITION BY video_id ORDER BY version_no) AS valid_to,
        n_sightings, compound_score
    FROM scored"""
