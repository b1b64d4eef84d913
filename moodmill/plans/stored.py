"""Reporting and backfill jobs over previously stored data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.polarity import class_counts
from moodmill.operators.matching import Keywords, Watchlist, explode_topics
from moodmill.operators.reports import POSTS, TEXTS, VIDEOS, strongest_texts
from moodmill.operators.scoring import Scorer
from moodmill.plans.report import Report
from moodmill.sources.tables import rebalance_scan
from moodmill.storage.scratch import materialize
from moodmill.storage.store import Store

# Each source's scores are stored in the ``scored_<source>`` table.
SOURCES = {
    "posts": POSTS,
    "videos": VIDEOS,
    "texts": TEXTS,
    "documents": POSTS,
    "video_items": VIDEOS,
}


@dataclass(frozen=True)
class TextReport(Report):
    """A report on prepared texts. ``matches`` retains each text's source upload and file name."""

    matches: DataFrame

    @property
    def by_file(self) -> DataFrame:
        """Upload count, polarity counts and the most positive and negative text per topic and file name."""
        upload_count = F.count_distinct("upload_id").alias("n_uploads")
        return self.matches.groupBy("topic", "file_name").agg(
            upload_count, *class_counts(), *strongest_texts()
        )


def report_from_store(
    spark: SparkSession, store_root: str, source: str, topics: Keywords
) -> Report:
    """Report on the stored scores of ``topics``, reading only their partitions and writing nothing.

    Topics without stored scores appear as ``no_match`` in the report's ``keywords``.
    """
    if source not in SOURCES:
        raise ValueError(f"Unknown source {source!r}; use one of {', '.join(SOURCES)}.")
    watchlist = Watchlist.of(spark, topics)
    table = getattr(Store(spark, store_root), f"scored_{source}")
    scored = table.read_folders_of(watchlist.topics).join(
        watchlist.topics, "topic", "left_semi"
    )
    return Report(scored, SOURCES[source], watchlist)


def backfill_keywords(
    spark: SparkSession,
    keywords: Keywords,
    store_root: str,
    scorer: Scorer | None = None,
) -> TextReport:
    """Score keyword matches across all prepared texts without rereading the source files.

    Overwrites the scored texts of each keyword that has matches. The job is idempotent.
    """
    store = Store(spark, store_root)
    return score_prepared(
        rebalance_scan(store.prepared_texts.read()), keywords, store, scorer
    )


def score_prepared(
    texts: DataFrame,
    keywords: Keywords,
    store: Store,
    scorer: Scorer | None,
    ignore_case: bool = False,
) -> TextReport:
    """Score each matching prepared text once and store it under every keyword it matches."""
    watchlist = Watchlist.of(store.spark, keywords)
    tagged = watchlist.tag(
        texts.select("upload_id", "file_name", "text"), "text", ignore_case=ignore_case
    )
    scorer = scorer or Scorer.english(store.spark)
    matches = explode_topics(
        materialize(scorer.score(tagged.filter("size(topics) > 0")))
    )
    # These scores are not versioned by upload_id, so any later upload may overwrite them.
    store.scored_texts.replace(matches.withColumn("upload_id", F.lit(None)))
    return TextReport(
        matches.select(*store.scored_texts.columns), TEXTS, watchlist, matches
    )
