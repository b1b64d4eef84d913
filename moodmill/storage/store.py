"""The store: all tables persisted by the jobs, under a single root directory."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from moodmill.sources import schemas
from moodmill.sources.posts import POST_KEY
from moodmill.sources.videos import ITEM_ORDER
from moodmill.storage.filesystem import glob_paths, read_small_file, write_new_file
from moodmill.storage.table import (
    BY_FILE,
    BY_TOPIC,
    BY_TOPIC_BUCKET,
    SINGLE_PARTITION,
    PartitionLayout,
    Table,
    by_id_range,
    by_week,
)
from moodmill.storage.upserts import StagedMergeTable, BucketedTopicTable, UpsertTable

SCORES = "compound_score double, positive_score double, negative_score double, polarity string"
COUNTS = "n_positive bigint, n_negative bigint, n_neutral bigint"

_FILE_METADATA = "upload_id bigint, format string, file_name string"
_RAW_DOCUMENTS = f"{schemas.POST_DOCUMENTS}, id bigint"
_BAD_DOCUMENTS = f"{schemas.POST_DOCUMENTS}, defect string"
_RAW_VIDEOS = f"seq bigint, topic string, fetched_at timestamp_ntz, item_no int, {schemas.VIDEO_ITEM}"
_RAW_VIDEO_ITEMS = "seq bigint, topic string, item_no int, etag string, item string"
_BAD_RESPONSES = f"{schemas.VIDEO_DOCUMENTS}, defect string"
_RAW_FILES = f"""{_FILE_METADATA}, record_no int,
    column_names array<string>, json_types array<string>, cells array<string>"""
_PREPARED_TEXTS = f"{_FILE_METADATA}, text_no int, text string"
_SCORED_POSTS = f"""topic string, tweet_id string, full_text string, `user` string,
    retweet_count int, favorite_count int, lang string, retweeted string, {SCORES},
    id bigint, seq bigint, fetched_at timestamp_ntz, created_at timestamp_ntz, screen_name string,
    in_reply_to_id bigint, hashtags array<string>, mentions array<string>"""
_SCORED_VIDEOS = f"""topic string, video_id string, video_title string, description string,
    channel_title string, {SCORES}, channel_id string, seq bigint, item_no int"""
_SCORED_TEXTS = f"topic string, upload_id bigint, text string, {SCORES}"
_UPLOAD_STATUSES = f"""upload_id bigint, file_name string, keyword string, status string, {COUNTS},
    positive_pct int, negative_pct int, neutral_pct int, most_positive string, most_negative string"""


@dataclass(frozen=True)
class Buckets:
    """Bucket granularity within each topic of an upsert table. A batch rewrites every bucket it touches.

    The default id range covers three days of Snowflake-style ids (a millisecond timestamp shifted left by 22 bits).
    """

    post_ids_per_bucket: int = 2**50
    video_buckets: int = 4


class Store:
    """Tables for raw archives, prepared texts and scores. Opening a store does not write to storage."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.buckets = Buckets(
            **json.loads(read_small_file(spark, f"{self.root}/buckets.json") or "{}")
        )

        post_table_args = (
            by_id_range(self.buckets.post_ids_per_bucket, BY_TOPIC),
            POST_KEY,
        )
        etag_bucket = f"pmod(xxhash64(etag), {self.buckets.video_buckets})"
        video_table_args = (
            BY_TOPIC.bucketed(etag_bucket=etag_bucket),
            ("etag", "topic"),
            ITEM_ORDER,
        )

        self.raw_posts = self.upserted("raw/posts", schemas.POSTS, *post_table_args)
        self.raw_documents = self.upserted(
            "raw/documents", _RAW_DOCUMENTS, *post_table_args
        )
        self.raw_videos = self.upserted("raw/videos", _RAW_VIDEOS, *video_table_args)
        self.raw_video_items = self.upserted(
            "raw/video_items", _RAW_VIDEO_ITEMS, *video_table_args
        )
        self.raw_files = self.table(
            "raw/files", _RAW_FILES, BY_FILE, key=("upload_id", "record_no")
        )
        self.prepared_texts = self.table(
            "prepared/texts", _PREPARED_TEXTS, BY_FILE, key=("upload_id", "text_no")
        )

        # Searches overwrite a topic's scores, while raw JSON feeds upsert into their own tables.
        self.scored_posts = self.table("scored/posts", _SCORED_POSTS, BY_TOPIC)
        self.scored_videos = self.table("scored/videos", _SCORED_VIDEOS, BY_TOPIC)
        self.scored_texts = BucketedTopicTable(
            spark, f"{self.root}/scored/texts", _SCORED_TEXTS, BY_TOPIC_BUCKET
        )
        self.scored_documents = self.upserted(
            "scored/documents", _SCORED_POSTS, *post_table_args
        )
        self.scored_video_items = self.upserted(
            "scored/video_items", f"{_SCORED_VIDEOS}, etag string", *video_table_args
        )

        self.bad_documents = self.table(
            "quarantine/documents", _BAD_DOCUMENTS, by_week("fetched_at"), key=("seq",)
        )
        self.bad_responses = self.table(
            "quarantine/responses", _BAD_RESPONSES, SINGLE_PARTITION, key=("seq",)
        )
        self.unkeyed_videos = self.table(
            "quarantine/videos",
            _RAW_VIDEOS,
            by_week("fetched_at"),
            key=(*ITEM_ORDER, "topic"),
        )
        self.unkeyed_video_items = self.table(
            "quarantine/video_items", _RAW_VIDEO_ITEMS, SINGLE_PARTITION, key=ITEM_ORDER
        )
        self.malformed_files = self.table(
            "quarantine/files",
            f"{_FILE_METADATA}, defect string",
            SINGLE_PARTITION,
            key=("upload_id",),
        )
        self.upload_verdicts = self.table(
            "uploads/verdicts", _UPLOAD_STATUSES, SINGLE_PARTITION, key=("upload_id",)
        )
        self.lexicon = self.table("lexicon/current", schemas.LEXICON, SINGLE_PARTITION)

    @classmethod
    def create(cls, spark: SparkSession, root: str, buckets: Buckets) -> Store:
        """Create a store with custom bucket settings, which cannot be changed afterwards."""
        if glob_paths(spark, f"{root}/*"):
            raise FileExistsError(root)
        write_new_file(
            spark, f"{root}/buckets.json", json.dumps(asdict(buckets)).encode()
        )
        return cls(spark, root)

    def table(
        self, name: str, schema: str, layout: PartitionLayout, key: Sequence[str] = ()
    ) -> Table:
        """Return a table under the store root. Jobs can use this to define their own tables."""
        return Table(self.spark, f"{self.root}/{name}", schema, layout, key)

    def merged(
        self, name: str, schema: str, layout: PartitionLayout, key: Sequence[str] = ()
    ) -> StagedMergeTable:
        """Return a merge table under the store root, which is rewritten from its existing rows."""
        return StagedMergeTable(self.spark, f"{self.root}/{name}", schema, layout, key)

    def upserted(
        self,
        name: str,
        schema: str,
        layout: PartitionLayout,
        key: Sequence[str],
        version_columns: Sequence[str] = ("seq",),
    ) -> UpsertTable:
        """Return an upsert table under the store root, which keeps the latest row for each key."""
        return UpsertTable(
            self.spark, f"{self.root}/{name}", schema, layout, key, version_columns
        )
