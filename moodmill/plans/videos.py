"""Jobs that process video search responses from the landing zone. Titles are scored, descriptions are not."""

from __future__ import annotations

from pyspark.sql import DataFrame

from moodmill.operators.matching import Keywords, Watchlist, explode_topics
from moodmill.operators.reports import VIDEOS
from moodmill.operators.scoring import Scorer
from moodmill.plans.report import Report
from moodmill.sources.videos import current_videos, search_videos, tag_videos
from moodmill.storage.scratch import materialize
from moodmill.storage.store import Store


def archive_items(items: DataFrame, store: Store) -> None:
    """Upsert full items by topic and etag, so a changed video is stored as a new version.

    Items without an etag have no upsert key and are written to ``unkeyed_videos`` instead.
    """
    store.raw_videos.upsert(items.filter("etag IS NOT NULL"))
    unkeyed = items.filter("etag IS NULL").dropDuplicates(
        list(store.unkeyed_videos.key)
    )
    store.unkeyed_videos.append_missing(unkeyed)


def run_video_job(
    keywords: Keywords,
    responses: DataFrame,
    store_root: str,
    scorer: Scorer | None = None,
    limit: int | None = None,
) -> Report:
    """Search ``responses`` for every keyword, then archive, score, store and report the matches.

    If ``limit`` is set, only each keyword's first matches are kept. Nothing is stored for
    a keyword without matches. The job is idempotent.
    """
    store = Store(responses.sparkSession, store_root)
    watchlist = Watchlist.of(store.spark, keywords)
    scorer = scorer or Scorer.english(store.spark)
    if limit is None:
        matches = explode_topics(
            materialize(scorer.score(tag_videos(responses, watchlist), "video_title"))
        )
    else:
        matches = materialize(
            scorer.score(search_videos(responses, watchlist, limit), "video_title")
        )
    archive_items(matches, store)
    store.scored_videos.replace(matches)
    return Report(store.scored_videos.read_folders_of(matches), VIDEOS, watchlist)


def score_archive(responses: DataFrame, store_root: str, scorer: Scorer) -> None:
    """Score the latest version of each video and store the results by topic."""
    store = Store(responses.sparkSession, store_root)
    store.scored_videos.replace(scorer.score(current_videos(responses), "video_title"))
