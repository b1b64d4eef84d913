"""Deduplication, search, flattening and raw JSON parsing for landed posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodmill.functions import json_values
from moodmill.operators.matching import Watchlist, explode_topics
from moodmill.operators.ranking import get_latest_records, top_k
from moodmill.operators.rowwise import RowSteps
from moodmill.sources import schemas

POST_COLUMNS = (
    "tweet_id",
    "full_text",
    "user",
    "retweet_count",
    "favorite_count",
    "lang",
    "retweeted",
)
POST_KEY = ("id", "topic")
SEARCH_LANGUAGE = "en"
DEFAULT_SEARCH_LIMIT = 10


def current_posts(posts: DataFrame) -> DataFrame:
    """Return the latest record for each post id and topic."""
    return get_latest_records(posts, POST_KEY)


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Return the latest record for each post id, regardless of topic."""
    return get_latest_records(posts, ["id"])


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Flatten the author and entities structs into top-level columns; ``user`` is the display name."""
    return posts.selectExpr(
        "* EXCEPT (author, entities, retweeted)",
        "string(id) AS tweet_id",
        "author.name AS `user`",
        "string(retweeted) AS retweeted",
        "author.screen_name",
        "entities.hashtags",
        "entities.mentions",
    )


def tag_posts(
    posts: DataFrame, watchlist: Watchlist, language: str = SEARCH_LANGUAGE
) -> DataFrame:
    """Return deduplicated posts in ``language`` that match any keyword (case-insensitive), with their ``topics``."""
    candidates = deduplicate_posts(posts).filter(F.col("lang") == language)
    return watchlist.tag(candidates, "full_text", ignore_case=True).filter(
        "size(topics) > 0"
    )


def search_posts(
    posts: DataFrame,
    watchlist: Watchlist,
    limit: int | None = DEFAULT_SEARCH_LIMIT,
    language: str = SEARCH_LANGUAGE,
) -> DataFrame:
    """Return the posts in ``language`` that match each keyword (case-insensitive), with the keyword as ``topic``.

    If ``limit`` is set, keep that many of the most popular posts per keyword and add ``popularity`` and ``rank``.
    """
    matches = explode_topics(tag_posts(posts, watchlist, language))
    if limit is None:
        return matches
    popularity = F.expr("coalesce(retweet_count, 0L) + coalesce(favorite_count, 0L)")
    candidates = matches.withColumn("popularity", popularity)
    return top_k(candidates, ["topic"], [F.desc("popularity"), "id"], limit)


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse the JSON ``payload`` into the landed post columns and add a ``defect`` column.

    ``defect`` is ``malformed`` if the payload is not exactly one JSON object, ``bad_id`` if its id is
    not an integer that fits in 64 bits, ``over_limit`` if it exceeds the JSON parser's limits, and
    null otherwise. Any other field that is missing or does not match its declared type becomes null
    without affecting the remaining fields.
    """
    json_values.allow_duplicate_json_keys(documents.sparkSession)
    post_sql = json_values.typed_value(StructType.fromDDL(schemas.POST_PAYLOAD))
    steps = RowSteps(documents).let(
        **json_values.document_steps("payload"), _post=post_sql
    )
    defect_sql = f"""CASE
        WHEN _document IS NULL THEN {json_values.parse_failure_reason("payload")}
        WHEN NOT {json_values.is_json_object("payload")} THEN 'malformed'
        WHEN _post.id IS NULL THEN 'bad_id' END"""
    parsed = steps.add(defect=defect_sql, post="_post")
    return parsed.selectExpr("* EXCEPT (post)", "post.*").withColumnRenamed(
        "user", "author"
    )
