"""Streaming jobs that deduplicate posts, keeping the first delivery of each.

Batches must arrive in ``seq`` order. There is no watermark: late posts are always counted at their
event time, and duplicates are detected no matter how late they arrive.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import (
    COUNT_COLUMNS,
    POINTS_PER_SCORE,
    class_counts,
    points,
)
from moodmill.operators.reports import POSTS, top_examples
from moodmill.sources import schemas
from moodmill.sources.posts import POST_KEY
from moodmill.storage.scratch import materialize
from moodmill.storage.store import COUNTS
from moodmill.storage.table import SINGLE_PARTITION, by_day, by_week
from moodmill.storage.upserts import StagedMergeTable
from moodmill.streaming.job import StreamJob, update_running_totals, sum_columns


class FirstSeenJob(StreamJob):
    """Base job that scores the first delivery of each new post and passes it to :meth:`apply_new`.

    Spark's streaming deduplication shuffles all duplicates of a key to one task and keeps an arbitrary row.
    This job instead tracks a delivery count per key in state, which is partially aggregated before the shuffle.
    A key is new if all of its deliveries so far are in the current batch; the row with the lowest ``seq`` is kept.
    """

    input_schema = schemas.POSTS
    key: tuple[str, ...] = POST_KEY
    columns: tuple[str, ...] = ("created_at", "full_text")

    def prepare(self, stream: DataFrame) -> DataFrame:
        deliveries = stream.select(
            *self.key, "seq", F.struct(*self.columns).alias("post")
        )
        delivery_counts = stream.groupBy(*self.key).agg(
            F.count("*").alias("deliveries_so_far")
        )
        return deliveries.unionByName(delivery_counts, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_posts = (
            batch.groupBy(*self.key)
            .agg(
                F.expr("min_by(post, seq) AS post"),
                F.expr("count(seq) = max(deliveries_so_far) AS is_new"),
            )
            .filter("is_new")
            .select(*self.key, "post.*")
        )
        self.apply_new(self.scorer.score(new_posts, "full_text"), batch_id)

    @abstractmethod
    def apply_new(self, scored_posts: DataFrame, batch_id: int) -> None:
        """Process new posts. Evaluate ``scored_posts`` exactly once, since doing so updates streaming state."""


class HourlySentiment(FirstSeenJob):
    """Aggregates polarity counts and mean score by topic and event-time hour."""

    name = "hourly_sentiment"

    @cached_property
    def hours(self) -> StagedMergeTable:
        schema = f"topic string, hour_start timestamp_ntz, {COUNTS}, points bigint, batch_id bigint"
        return self.table(
            "hours", schema, by_week("hour_start"), key=("topic", "hour_start")
        )

    def apply_new(self, scored_posts: DataFrame, batch_id: int) -> None:
        increments = (
            scored_posts.filter("polarity IS NOT NULL")
            .groupBy(
                "topic", F.window("created_at", "1 hour")["start"].alias("hour_start")
            )
            .agg(*class_counts(), F.sum(points()).alias("points"))
        )
        update_running_totals(
            self.hours, increments, batch_id, *sum_columns(*COUNT_COLUMNS, "points")
        )

    def result(self) -> DataFrame:
        mean_expr = f"points / ({' + '.join(COUNT_COLUMNS)}) / {POINTS_PER_SCORE} AS mean_compound"
        return self.hours.read().selectExpr(
            "topic", "hour_start", *COUNT_COLUMNS, mean_expr
        )


class NegativeAlerts(FirstSeenJob):
    """Raises an alert for each six-hour window in which a topic's posts are mostly negative.

    An alert requires at least three negative posts, making up at least two thirds of the total.
    Windows slide hourly, and a late post can raise or clear an alert.
    """

    name = "negative_alerts"
    window_length = "6 hours"
    window_step = "1 hour"
    enough_negatives = "n_negative >= 3"
    mostly_negative = "3 * n_negative >= 2 * n"

    _WINDOW = "topic string, window_start timestamp_ntz, n bigint, n_negative bigint"

    @cached_property
    def windows(self) -> StagedMergeTable:
        schema = f"{self._WINDOW}, batch_id bigint"
        return self.table(
            "windows", schema, by_week("window_start"), key=("topic", "window_start")
        )

    @cached_property
    def alerts(self) -> StagedMergeTable:
        """Windows that meet the minimum negative count; ``standing`` marks the active alerts."""
        return self.table(
            "alerts", f"{self._WINDOW}, standing boolean", by_week("window_start")
        )

    def apply_new(self, scored_posts: DataFrame, batch_id: int) -> None:
        window = F.window("created_at", self.window_length, self.window_step)
        increments = (
            scored_posts.filter("polarity IS NOT NULL")
            .groupBy("topic", window["start"].alias("window_start"))
            .agg(
                F.count("*").alias("n"),
                F.expr("count_if(polarity = 'negative') AS n_negative"),
            )
        )
        window_updates = materialize(increments)
        update_running_totals(
            self.windows, window_updates, batch_id, *sum_columns("n", "n_negative")
        )
        alert_candidates = self.windows.read_folders_of(window_updates).filter(
            self.enough_negatives
        )
        self.alerts.replace(
            alert_candidates.withColumn("standing", F.expr(self.mostly_negative))
        )

    def result(self) -> DataFrame:
        return self.alerts.read().filter("standing").drop("standing")


class TopExamples(FirstSeenJob):
    """Maintains the five most positive and five most negative posts per topic."""

    name = "top_examples"
    columns = ("full_text",)

    @cached_property
    def board(self) -> StagedMergeTable:
        schema = """topic string, polarity string, rank int, id bigint, full_text string,
            compound_score double"""
        return self.table("board", schema, SINGLE_PARTITION)

    def apply_new(self, scored_posts: DataFrame, batch_id: int) -> None:
        self.board.merge(
            top_examples(scored_posts, POSTS),
            lambda existing, candidates: top_examples(
                existing.union(candidates).drop("rank").distinct(), POSTS
            ),
        )

    def result(self) -> DataFrame:
        return self.board.read()


class ComplaintReplies(FirstSeenJob):
    """Joins each negative post to the replies created within 24 hours of it.

    Posts and replies can arrive in either order with unbounded delay, so both are stored in a log.
    Each batch reads and writes only the daily partitions within the join window of its posts.
    """

    name = "complaint_replies"
    key = ("id",)
    columns = ("topic", "created_at", "full_text", "in_reply_to_id")
    patience = timedelta(hours=24)

    @cached_property
    def log(self) -> StagedMergeTable:
        schema = """id bigint, topic string, created_at timestamp_ntz, in_reply_to_id bigint,
            is_complaint boolean, batch_id bigint"""
        return self.table("log", schema, by_day("created_at"), key=("id",))

    @cached_property
    def complaints(self) -> StagedMergeTable:
        schema = """id bigint, topic string, created_at timestamp_ntz, n_answers bigint,
            first_answer struct<created_at: timestamp_ntz, id: bigint>, batch_id bigint"""
        return self.table(
            "complaints",
            schema,
            by_day("created_at"),
            key=("id", "topic", "created_at"),
        )

    def apply_new(self, scored_posts: DataFrame, batch_id: int) -> None:
        entries = scored_posts.selectExpr(
            "id",
            "topic",
            "created_at",
            "nullif(in_reply_to_id, id) AS in_reply_to_id",
            "polarity = 'negative' AS is_complaint",
            f"{batch_id}L AS batch_id",
        ).filter(
            "created_at IS NOT NULL AND (is_complaint OR in_reply_to_id IS NOT NULL)"
        )
        new = materialize(entries)
        self.log.append_missing(new)
        created_at = F.col("created_at")
        join_dates = F.sequence(
            F.to_date(created_at - self.patience), F.to_date(created_at + self.patience)
        )
        existing = self.log.read_folders_of(
            new.select(F.explode(join_dates).alias("created_at"))
        )
        existing = existing.filter(f"batch_id < {batch_id}")

        new_complaints = new.filter("is_complaint").selectExpr(
            "id", "topic", "created_at", "NULL AS answer"
        )
        events = new_complaints.union(self._answers(new, new.union(existing))).union(
            self._answers(existing, new)
        )
        increments = events.groupBy(*self.complaints.key).agg(
            F.count("answer").alias("n_answers"), F.min("answer").alias("first_answer")
        )
        earliest_reply = F.min("first_answer").alias("first_answer")
        update_running_totals(
            self.complaints,
            increments,
            batch_id,
            *sum_columns("n_answers"),
            earliest_reply,
        )

    def result(self) -> DataFrame:
        return self.complaints.read().selectExpr(
            "id",
            "topic",
            "n_answers",
            "first_answer.id AS first_answer_id",
            "bigint(first_answer.created_at - created_at) AS wait_seconds",
        )

    def _answers(self, complaints: DataFrame, replies: DataFrame) -> DataFrame:
        replies_by_parent = replies.selectExpr(
            "in_reply_to_id AS id", "struct(created_at, id) AS answer"
        )
        reply_delay = F.col("answer.created_at") - F.col("created_at")
        return (
            complaints.filter("is_complaint")
            .join(replies_by_parent, "id")
            .filter(reply_delay.between(timedelta(0), self.patience))
            .select("id", "topic", "created_at", "answer")
        )
