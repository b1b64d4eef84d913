"""Streaming jobs that keep the latest version of each record, regardless of arrival order."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import POLARITIES
from moodmill.operators.ranking import get_latest_records
from moodmill.operators.reports import polarity_counts
from moodmill.plans.documents import validate_documents, upsert_scores
from moodmill.plans.videos import archive_items
from moodmill.sources import schemas
from moodmill.sources.posts import POST_KEY, current_posts
from moodmill.sources.videos import explode_items, extract_videos
from moodmill.storage.scratch import materialize
from moodmill.storage.store import COUNTS
from moodmill.storage.table import SINGLE_PARTITION, by_id_range
from moodmill.storage.upserts import StagedMergeTable, UpsertTable
from moodmill.streaming.job import StreamJob, update_running_totals, sum_columns

_CLASSES = (*POLARITIES, "unscored")


class PostScores(StreamJob):
    """Upserts scores for a stream of raw JSON posts and quarantines invalid records."""

    name = "post_scores"
    input_schema = schemas.POST_DOCUMENTS

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upsert_scores(validate_documents(batch, self.store), self.store, self.scorer)

    def result(self) -> DataFrame:
        return self.store.scored_documents.read()


class PolarityCounts(StreamJob):
    """Maintains running polarity counts per topic, reclassifying posts when they are edited.

    An upsert table stores each post's latest polarity transition. Each batch reads and rewrites
    only the id-range partitions containing its posts, then adds the net changes to the counts.
    """

    name = "polarity_counts"
    input_schema = schemas.POSTS

    @cached_property
    def moves(self) -> UpsertTable:
        schema = "id bigint, topic string, seq bigint, entered string, exited string, batch_id bigint"
        layout = by_id_range(self.store.buckets.post_ids_per_bucket)
        return self.store.upserted(
            f"streams/{self.name}/moves", schema, layout, POST_KEY
        )

    @cached_property
    def counts(self) -> StagedMergeTable:
        schema = f"topic string, {COUNTS}, n_unscored bigint, batch_id bigint"
        return self.table("counts", schema, SINGLE_PARTITION, key=("topic",))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*POST_KEY, "seq", "full_text")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        scored_posts = self.scorer.score(current_posts(batch), "full_text")
        updates = materialize(
            scored_posts.selectExpr(
                *POST_KEY, "seq", "coalesce(polarity, 'unscored') AS entered"
            )
        )
        self.moves.upsert(self._moves_of(updates, batch_id), unique_keys=True)
        deltas = (
            F.expr(
                f"count_if(entered = '{name}') - count_if(exited = '{name}') AS n_{name}"
            )
            for name in _CLASSES
        )
        increments = (
            self.moves.read_folders_of(updates)
            .filter(f"batch_id = {batch_id}")
            .groupBy("topic")
            .agg(*deltas)
        )
        update_running_totals(
            self.counts,
            increments,
            batch_id,
            *sum_columns(*(f"n_{name}" for name in _CLASSES)),
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("batch_id")

    def _moves_of(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Return new posts and newer versions of stored posts, with their new and previous polarity."""
        key = list(POST_KEY)
        existing = self.moves.read_folders_of(updates).join(updates, key, "left_semi")
        previous_state = existing.selectExpr(
            *key, "seq AS standing_seq", "entered AS exited"
        )
        return (
            updates.join(previous_state, key, "left")
            .filter("standing_seq IS NULL OR seq > standing_seq")
            .withColumn("batch_id", F.lit(batch_id))
        )


class VideoReports(StreamJob):
    """Archives every response and scores each topic's latest response that contains videos."""

    name = "video_reports"
    input_schema = schemas.VIDEO_RESPONSES

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        responses = materialize(get_latest_records(batch, ["seq"]))
        archive_items(explode_items(responses), self.store)
        table = self.store.scored_videos
        latest = table.newer_than_stored(extract_videos(responses), F.col("seq"))
        table.replace(self.scorer.score(latest, "video_title"))

    def result(self) -> DataFrame:
        return polarity_counts(self.store.scored_videos.read(), by=["topic", "seq"])
