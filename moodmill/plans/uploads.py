"""Sentiment job for a batch of uploaded files, each with its own keyword."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import COUNT_COLUMNS, POLARITIES, class_counts, percent
from moodmill.operators import reports
from moodmill.operators.scoring import Scorer
from moodmill.operators.sentences import Splitter, as_splitter
from moodmill.operators.text_column import detect_text_columns, project_text
from moodmill.sources.tables import rebalance_scan
from moodmill.sources.uploads import explode_records, parse_uploads
from moodmill.storage.scratch import materialize
from moodmill.storage.store import Store

_REJECTION_REASON_SQL = """CASE
    WHEN format = 'unsupported' THEN 'unsupported'
    WHEN keyword = '' THEN 'empty_keyword'
    ELSE defect END"""


@dataclass(frozen=True)
class UploadReport:
    """Statuses (``verdicts``) of all input uploads, and the ``matches`` of those processed in this run."""

    verdicts: DataFrame
    matches: DataFrame

    @property
    def examples(self) -> DataFrame:
        """Each upload's five most positive and five most negative texts."""
        return reports.top_examples(self.matches, reports.TEXTS, by=["upload_id"])

    @property
    def points(self) -> DataFrame:
        """Each upload's (positive, negative) score pairs."""
        return reports.score_points(self.matches, by=["upload_id"])


def prepare_texts(
    parsed: DataFrame, splitter: Splitter | DataFrame | None = None
) -> DataFrame:
    """Extract numbered texts from parsed uploads. ``parsed`` is scanned three times.

    Text files are split into sentences. A CSV or JSON file yields one nullable text per record
    from its text column, or no rows if it has no text column.
    """
    upload_columns = ["upload_id", "format", "file_name", "keyword"]
    text_files = parsed.filter("format = 'txt'").selectExpr(
        *upload_columns, r"array_join(flatten(records.cells), '\n') AS text"
    )
    sentences = as_splitter(splitter)(text_files, "text").select(
        *upload_columns, "sentence_no", "text"
    )
    records = explode_records(parsed.filter("format != 'txt'"))
    record_texts = project_text(records, detect_text_columns(records)).select(
        *upload_columns, "record_no", "text"
    )
    return sentences.union(record_texts).toDF(*upload_columns, "text_no", "text")


def archive_uploads(
    uploads: DataFrame, store_root: str, splitter: Splitter | DataFrame | None = None
) -> None:
    """Write the raw and prepared tables, running only the first stage of :func:`run_upload_job`."""
    _write_raw_and_prepared(uploads, Store(uploads.sparkSession, store_root), splitter)


def run_upload_job(
    uploads: DataFrame,
    store_root: str,
    scorer: Scorer | None = None,
    splitter: Splitter | DataFrame | None = None,
) -> UploadReport:
    """Archive, prepare, match and score each upload without a stored status, then record its status.

    Only the status is stored for unsupported files, malformed files and empty keywords. A keyword's
    scored texts come from its latest successful upload. Statuses are written last and all
    earlier writes skip existing data, so the job can safely be rerun after a failure at any
    point. ``splitter`` is a sentence splitter or a table of rule words. ``splitter`` and
    ``scorer`` default to English.
    """
    store = Store(uploads.sparkSession, store_root)
    parsed, texts = _write_raw_and_prepared(
        store.upload_verdicts.missing(uploads), store, splitter
    )

    matching_texts = texts.filter("contains(text, keyword)").selectExpr(
        "keyword AS topic", "upload_id", "text"
    )
    matches = materialize(
        (scorer or Scorer.english(store.spark)).score(rebalance_scan(matching_texts))
    )
    store.scored_texts.replace(
        store.scored_texts.newer_than_stored(matches, F.col("upload_id"))
    )

    store.upload_verdicts.append(_build_upload_statuses(parsed, texts, matches))
    return UploadReport(store.upload_verdicts.read_keys_of(uploads), matches)


def summarize_store(store: Store) -> DataFrame:
    """Count rows and uploads per file name (raw and prepared tables) and per keyword (scored table)."""
    combined = (
        store.raw_files.read()
        .selectExpr("'raw' AS store", "file_name AS name", "upload_id")
        .union(
            store.prepared_texts.read().selectExpr(
                "'prepared'", "file_name", "upload_id"
            )
        )
        .union(store.scored_texts.read().selectExpr("'scored'", "topic", "upload_id"))
    )
    return combined.groupBy("store", "name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("upload_id").alias("n_uploads"),
        F.max("upload_id").alias("last_upload_id"),
    )


def summarize_archive(store: Store) -> DataFrame:
    """Count uploads, rows and non-null values in the raw archive per format and file name."""
    return (
        store.raw_files.read()
        .groupBy("format", "file_name")
        .agg(
            F.count_distinct("upload_id").alias("n_uploads"),
            F.count("*").alias("n_rows"),
            F.sum(F.size(F.array_compact("cells"))).alias("n_values"),
        )
    )


def _write_raw_and_prepared(
    uploads: DataFrame, store: Store, splitter: Splitter | DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    parsed = materialize(
        parse_uploads(uploads).withColumn("rejection", F.expr(_REJECTION_REASON_SQL))
    )
    accepted = parsed.filter("rejection IS NULL")
    store.raw_files.append_missing(explode_records(accepted))
    texts = materialize(prepare_texts(accepted, splitter))
    store.prepared_texts.append_missing(texts)
    return parsed, texts


def _build_upload_statuses(
    parsed: DataFrame, texts: DataFrame, matches: DataFrame
) -> DataFrame:
    match_stats = matches.groupBy("upload_id").agg(
        *class_counts(), *reports.strongest_texts()
    )
    status_sql = """CASE
        WHEN rejection IS NOT NULL THEN rejection
        WHEN format != 'txt' AND n_texts IS NULL THEN 'no_text_column'
        WHEN n_neutral IS NULL THEN 'no_match'
        ELSE 'ok' END"""
    shares = {
        f"{name}_pct": percent(f"n_{name}", " + ".join(COUNT_COLUMNS))
        for name in POLARITIES
    }
    return (
        parsed.join(
            texts.groupBy("upload_id").agg(F.count("*").alias("n_texts")),
            "upload_id",
            "left",
        )
        .join(match_stats, "upload_id", "left")
        .withColumns({"status": F.expr(status_sql), **shares})
    )
