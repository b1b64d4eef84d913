"""Ingestion jobs for raw JSON posts and video search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodmill.functions.polarity import SCORE_COLUMNS
from moodmill.operators.ranking import get_latest_records
from moodmill.operators.scoring import Scorer
from moodmill.plans.posts import score_posts
from moodmill.sources.posts import current_posts, parse_documents
from moodmill.sources.videos import ITEM_ORDER, VIDEO_COLUMNS, parse_responses
from moodmill.storage.scratch import materialize
from moodmill.storage.store import Store


def validate_documents(documents: DataFrame, store: Store) -> DataFrame:
    """Parse and materialize the documents, quarantining invalid ones with their ``defect``."""
    parsed = materialize(parse_documents(documents))
    store.bad_documents.append_missing(
        parsed.filter("defect IS NOT NULL").dropDuplicates(["seq"])
    )
    return parsed


def upsert_scores(parsed: DataFrame, store: Store, scorer: Scorer) -> None:
    """Score the latest valid version of each post and upsert it into ``scored_documents``."""
    scored = score_posts(current_posts(parsed.filter("defect IS NULL")), scorer)
    store.scored_documents.upsert(scored, unique_keys=True)


def ingest_documents(
    documents: DataFrame, store_root: str, scorer: Scorer | None = None
) -> DataFrame:
    """Quarantine invalid documents, archive valid ones unchanged and store their scores.

    Returns each document's ``outcome``: its defect, ``stored``, or ``replaced`` by a newer
    version. Stored documents include their archived payload and scores. The job is idempotent.
    """
    store = Store(documents.sparkSession, store_root)
    parsed = validate_documents(documents, store)
    store.raw_documents.upsert(parsed.filter("defect IS NULL"))
    upsert_scores(parsed, store, scorer or Scorer.english(store.spark))

    archived = store.raw_documents.read_folders_of(parsed).select(
        "seq", "topic", "id", "payload"
    )
    scores = store.scored_documents.read_folders_of(parsed).select(
        "seq", "topic", "id", *SCORE_COLUMNS
    )
    return (
        parsed.select("seq", "topic", "id", "defect")
        .dropDuplicates(["seq", "topic", "id"])
        .join(archived, ["seq", "topic", "id"], "left")
        .join(scores, ["seq", "topic", "id"], "left")
        .selectExpr(
            "seq",
            "topic",
            "coalesce(defect, IF(payload IS NULL, 'replaced', 'stored')) AS outcome",
            "id",
            "payload",
            *SCORE_COLUMNS,
        )
    )


def ingest_video_documents(
    documents: DataFrame, store_root: str, scorer: Scorer | None = None
) -> DataFrame:
    """Archive the full items of raw responses by topic and etag, and store their title scores.

    Returns each item's ``outcome``: ``stored`` (with its archived JSON and scores), ``replaced`` by
    a later item, or ``no_etag`` (stored separately). A response without items yields one row: ``empty``,
    or ``malformed`` if it was quarantined. Responses are deduplicated, and the job is idempotent.
    """
    store = Store(documents.sparkSession, store_root)
    parsed = materialize(parse_responses(get_latest_records(documents, ["seq"])))
    store.bad_responses.append_missing(parsed.filter("defect IS NOT NULL"))
    store.unkeyed_video_items.append_missing(
        parsed.filter("item_no > 0 AND etag IS NULL")
    )

    latest = get_latest_records(
        parsed.filter("etag IS NOT NULL"), store.raw_video_items.key, ITEM_ORDER
    )
    latest = materialize(
        (scorer or Scorer.english(store.spark)).score(latest, "video_title")
    )
    store.raw_video_items.upsert(latest, unique_keys=True)
    store.scored_video_items.upsert(latest, unique_keys=True)

    join_keys = [*ITEM_ORDER, "topic"]
    archived = store.raw_video_items.read_folders_of(latest).select(
        *join_keys, "item", "etag"
    )
    scores = store.scored_video_items.read_folders_of(latest).select(
        *join_keys, *VIDEO_COLUMNS, *SCORE_COLUMNS
    )
    outcome_sql = """CASE WHEN defect IS NOT NULL THEN 'malformed' WHEN item_no = 0 THEN 'empty'
        WHEN unkeyed THEN 'no_etag' WHEN item IS NULL THEN 'replaced' ELSE 'stored' END AS outcome"""
    return (
        parsed.selectExpr(*join_keys, "defect", "etag IS NULL AS unkeyed")
        .join(archived, join_keys, "left")
        .join(scores, join_keys, "left")
        .selectExpr(
            *join_keys, outcome_sql, "item", "etag", *VIDEO_COLUMNS, *SCORE_COLUMNS
        )
    )
