"""Item extraction, deduplication, search and flattening for landed video search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from moodmill.functions import json_values
from moodmill.operators.matching import Watchlist, explode_topics
from moodmill.operators.ranking import get_latest_records, top_k
from moodmill.operators.rowwise import RowSteps

VIDEO_COLUMNS = ("video_id", "video_title", "description", "channel_title")
# Item recency is determined by response sequence, then by position within the response.
ITEM_ORDER = ("seq", "item_no")
DEFAULT_SEARCH_LIMIT = 50

# JSON path of each column within a raw response item.
_ITEM_PATHS = {
    "etag": "$.etag",
    "video_id": "$.id.videoId",
    "video_title": "$.snippet.title",
    "description": "$.snippet.description",
    "channel_title": "$.snippet.channelTitle",
    "channel_id": "$.snippet.channelId",
}


def explode_items(responses: DataFrame) -> DataFrame:
    """Explode ``video_items`` to one row per item with a 1-based ``item_no``, keeping nested structs."""
    response_columns = ["seq", "topic", "fetched_at"]
    items = responses.selectExpr(
        *response_columns, "posexplode(video_items) AS (position, item)"
    )
    return items.selectExpr(*response_columns, "position + 1 AS item_no", "item.*")


def flatten_items(items: DataFrame) -> DataFrame:
    """Add the video columns and ``channel_id``. Missing fields become null; no rows are dropped."""
    return items.selectExpr(
        "*",
        "id.video_id",
        "snippet.title AS video_title",
        "snippet.description",
        "snippet.channel_title",
        "snippet.channel_id",
    )


def extract_videos(responses: DataFrame) -> DataFrame:
    """Return the flattened video items, dropping results with no video id, such as channels."""
    return flatten_items(explode_items(responses)).filter("video_id IS NOT NULL")


def current_videos(responses: DataFrame) -> DataFrame:
    """Return the latest item for each video id and topic."""
    return get_latest_records(
        extract_videos(responses), ["video_id", "topic"], ITEM_ORDER
    )


def tag_videos(responses: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return deduplicated videos that match any keyword (case-insensitive), with their ``topics``."""
    videos = get_latest_records(extract_videos(responses), ["video_id"], ITEM_ORDER)
    return watchlist.tag(videos, "video_title", "description", ignore_case=True).filter(
        "size(topics) > 0"
    )


def search_videos(
    responses: DataFrame, watchlist: Watchlist, limit: int | None = DEFAULT_SEARCH_LIMIT
) -> DataFrame:
    """Return the videos whose title or description matches each keyword (case-insensitive), by ``topic``.

    If ``limit`` is set, keep that many per keyword, title matches first, and add ``title_hit`` and ``rank``.
    """
    matches = explode_topics(tag_videos(responses, watchlist))
    if limit is None:
        return matches
    is_title_match = F.expr("contains(lower(video_title), lower(topic)) IS TRUE")
    candidates = matches.withColumn("title_hit", is_title_match)
    return top_k(candidates, ["topic"], [F.desc("title_hit"), "video_id"], limit)


def parse_responses(documents: DataFrame) -> DataFrame:
    """Parse each JSON ``payload`` into one row per element of ``items``, with a 1-based ``item_no``.

    ``item`` holds the full element as JSON; ``etag`` and the video columns are null unless their JSON
    values are strings. A response with no items produces one row with ``item_no`` 0, and only these
    rows retain the payload. Their ``defect`` is null for an empty array, and otherwise gives the reason
    the array is missing: ``malformed``, ``over_limit``, ``not_an_object`` or ``no_items_array``.
    """
    json_values.allow_duplicate_json_keys(documents.sparkSession)
    steps = RowSteps(documents.withColumnRenamed("payload", "_payload")).let(
        _exact=json_values.preserve_number_literals("_payload"),
        **json_values.document_steps("_exact"),
        _items="try_variant_get(_document, '$[0].items', 'array<variant>')",
    )
    defect_sql = f"""CASE WHEN _document IS NULL THEN {json_values.parse_failure_reason("_payload")}
        WHEN NOT {json_values.is_json_object("_payload")} THEN 'not_an_object'
        WHEN _items IS NULL THEN 'no_items_array' END"""
    fields_sql = ", ".join(
        f"'{name}', {json_values.typed_value(StringType(), path, 'item')}"
        for name, path in _ITEM_PATHS.items()
    )
    items_sql = f"transform(_items, item -> named_struct('item', {json_values.to_json_text('item')}, {fields_sql}))"
    parsed = steps.add(
        defect=defect_sql,
        payload="IF(size(_items) > 0, NULL, _payload)",
        items=items_sql,
    )
    exploded = parsed.selectExpr(
        "* EXCEPT (_payload, items)", "posexplode_outer(items) AS (position, fields)"
    )
    return exploded.selectExpr(
        "* EXCEPT (position, fields)",
        "coalesce(position + 1, 0) AS item_no",
        "fields.*",
    )
