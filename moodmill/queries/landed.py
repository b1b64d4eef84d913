"""Landing zone tables and the derived views shared by most queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators.matching import Watchlist
from moodmill.operators.scoring import Scorer
from moodmill.plans.posts import score_posts
from moodmill.sources.posts import current_posts, deduplicate_posts
from moodmill.sources.tables import read_table, rebalance_scan
from moodmill.sources.videos import current_videos
from moodmill.storage.scratch import create_scratch_folder
from moodmill.storage.store import Store


@dataclass(frozen=True)
class LandingZone:
    """A folder of input tables, each stored as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def texts(self, name: str) -> DataFrame:
        """Read and rebalance a table for text processing that has no upstream shuffle to distribute it."""
        return rebalance_scan(self.table(name))

    @cached_property
    def rule_words(self) -> DataFrame:
        return self.table("rule_words")

    @cached_property
    def scorer(self) -> Scorer:
        return Scorer(self.table("lexicon"), self.rule_words)

    @cached_property
    def watchlist(self) -> Watchlist:
        return Watchlist(self.spark, self.table("topics"))

    @cached_property
    def store(self) -> Store:
        """A temporary, initially empty store scoped to the session."""
        return Store(self.spark, create_scratch_folder(self.spark, "store"))

    def current_posts(self) -> DataFrame:
        return current_posts(self.table("posts"))

    def scored_posts(self) -> DataFrame:
        """Score the latest version of each post per topic."""
        return score_posts(self.current_posts(), self.scorer)

    def scored_distinct_posts(self) -> DataFrame:
        """Score the latest version of each post, deduplicated across topics."""
        return score_posts(deduplicate_posts(self.table("posts")), self.scorer)

    def current_videos(self) -> DataFrame:
        return current_videos(self.table("video_responses"))

    def scored_videos(self) -> DataFrame:
        """Score the title of the latest version of each video per topic."""
        return self.scorer.score(self.current_videos(), "video_title")
