"""Streaming sentiment analysis of uploaded files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.polarity import COUNT_COLUMNS
from moodmill.operators.scoring import Scorer
from moodmill.plans.uploads import run_upload_job
from moodmill.sources import schemas
from moodmill.storage.store import COUNTS, Store
from moodmill.storage.table import SINGLE_PARTITION, by_week
from moodmill.storage.upserts import StagedMergeTable
from moodmill.streaming.job import StreamJob, update_running_totals, sum_columns

_FAILED = "status NOT IN ('ok', 'no_match')"


class UploadIntake(StreamJob):
    """Runs the upload job on each batch and maintains status and polarity counts per keyword."""

    name = "upload_intake"
    input_schema = schemas.UPLOADS

    def __init__(self, store: Store, scorer: Scorer, rule_words: DataFrame) -> None:
        super().__init__(store, scorer)
        self.rule_words = rule_words

    @cached_property
    def totals(self) -> StagedMergeTable:
        schema = f"keyword string, n_ok bigint, n_no_match bigint, n_failed bigint, {COUNTS}, batch_id bigint"
        return self.table("totals", schema, SINGLE_PARTITION, key=("keyword",))

    @cached_property
    def arrivals(self) -> StagedMergeTable:
        """The first batch id seen for each upload, used to avoid double-counting duplicates."""
        schema = "upload_id bigint, uploaded_at timestamp_ntz, batch_id bigint"
        return self.table(
            "arrivals", schema, by_week("uploaded_at"), key=("upload_id",)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.arrivals.append_missing(batch.withColumn("batch_id", F.lit(batch_id)))
        upload_results = run_upload_job(
            batch, self.store.root, self.scorer, self.rule_words
        ).verdicts
        new_uploads = self.arrivals.read_folders_of(batch).filter(
            f"batch_id = {batch_id}"
        )
        increments = (
            upload_results.join(new_uploads, "upload_id", "left_semi")
            .groupBy("keyword")
            .agg(
                F.expr("count_if(status = 'ok') AS n_ok"),
                F.expr("count_if(status = 'no_match') AS n_no_match"),
                F.expr(f"count_if({_FAILED}) AS n_failed"),
                *(
                    F.expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in COUNT_COLUMNS
                ),
            )
        )
        update_running_totals(
            self.totals,
            increments,
            batch_id,
            *sum_columns("n_ok", "n_no_match", "n_failed", *COUNT_COLUMNS),
        )

    def result(self) -> DataFrame:
        return self.totals.read().drop("batch_id")

    def failures(self) -> DataFrame:
        """Return uploads that could not be analysed, with the failure reason in ``status``."""
        failed_uploads = self.store.upload_verdicts.read().filter(_FAILED)
        return failed_uploads.select("upload_id", "file_name", "keyword", "status")
