"""Moodmill: keyword sentiment analysis for posts, videos and files on Spark."""

from moodmill.operators.idioms import IdiomScorer
from moodmill.operators.matching import Watchlist
from moodmill.operators.scoring import Scorer, score_english
from moodmill.plans.datasets import run_dataset_job
from moodmill.plans.documents import ingest_documents, ingest_video_documents
from moodmill.plans.posts import run_post_job
from moodmill.plans.stored import backfill_keywords, report_from_store
from moodmill.plans.uploads import run_upload_job
from moodmill.plans.videos import run_video_job
from moodmill.sources.lexicons import (
    english_lexicon,
    english_rule_words,
    read_word_list,
)
from moodmill.storage.store import Buckets, Store

__all__ = [
    "Buckets",
    "IdiomScorer",
    "Scorer",
    "Store",
    "Watchlist",
    "backfill_keywords",
    "english_lexicon",
    "english_rule_words",
    "ingest_documents",
    "ingest_video_documents",
    "read_word_list",
    "report_from_store",
    "run_dataset_job",
    "run_post_job",
    "run_upload_job",
    "run_video_job",
    "score_english",
]
