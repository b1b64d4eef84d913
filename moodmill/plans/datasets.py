"""Sentiment job for a single large dataset: a folder of text, CSV or JSON files."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.matching import Keywords
from moodmill.operators.scoring import Scorer
from moodmill.operators.sentences import Splitter, as_splitter
from moodmill.operators.text_column import detect_text_columns, string_cell_at
from moodmill.plans.stored import TextReport, score_prepared
from moodmill.sources.datasets import detect_format, read_dataset
from moodmill.sources.tables import rebalance_scan
from moodmill.storage.scratch import scratch_scope
from moodmill.storage.store import Store
from moodmill.storage.table import Table


def run_dataset_job(
    folder: str,
    keywords: Keywords,
    store_root: str,
    scorer: Scorer | None = None,
    splitter: Splitter | DataFrame | None = None,
    *,
    spark: SparkSession | None = None,
    data_format: str | None = None,
    name: str | None = None,
    text_column: str | None = None,
    options: Mapping[str, str] | None = None,
    ignore_case: bool = False,
    run_id: int | None = None,
) -> TextReport:
    """Archive a dataset and extract its texts, then score, store and report each keyword's matches.

    Text files are split into sentences by ``splitter``, which may also be a table of rule words.
    ``splitter`` and ``scorer`` default to English. CSV and JSON files use the unsplit values of
    ``text_column``, which defaults to the string column with the longest value. By default, the
    format is inferred from the file names and ``name`` is the folder name.

    Each run appends the dataset to the raw and prepared tables again, and each step reads the
    previous step's stored output. A retry with the same ``run_id`` skips completed steps.
    """
    spark = spark or SparkSession.active()
    store = Store(spark, store_root)
    data_format = data_format or detect_format(spark, folder)
    run_key = {
        "format": data_format,
        "file_name": name or folder.rstrip("/").rpartition("/")[2],
        "upload_id": time.time_ns() if run_id is None else run_id,
    }

    def load_or_compute(table: Table, compute: Callable[[], DataFrame]) -> DataFrame:
        if run_id is None or table.read_where(**run_key).isEmpty():
            # Records and texts are unordered across files, so their sequence numbers are null.
            constants = {**run_key, "record_no": None, "text_no": None}
            with scratch_scope():
                df = compute().withColumns(
                    {column: F.lit(value) for column, value in constants.items()}
                )
                table.append(df, regroup=False)
        return rebalance_scan(table.read_where(**run_key))

    def extract_texts() -> DataFrame:
        if data_format == "txt":
            return as_splitter(splitter)(
                records.select(F.get("cells", 0).alias("text")), "text"
            )
        return _select_text_column(records, text_column, data_format, folder)

    records = load_or_compute(
        store.raw_files, lambda: read_dataset(spark, folder, data_format, options)
    )
    return score_prepared(
        load_or_compute(store.prepared_texts, extract_texts),
        keywords,
        store,
        scorer,
        ignore_case,
    )


def _select_text_column(
    records: DataFrame, column: str | None, data_format: str, folder: str
) -> DataFrame:
    detected = (
        None
        if column
        else detect_text_columns(records).filter("column_name IS NOT NULL").first()
    )
    position = F.array_position(
        "column_names",
        F.lit(detected.column_name if detected else column).cast("string"),
    )
    if not detected and records.filter(position > 0).isEmpty():
        raise ValueError(
            f"{folder} has no text column" + (f" named {column!r}." if column else ".")
        )
    if detected and data_format == "csv":
        # Select by position, since a CSV header may contain duplicate column names.
        position = F.lit(detected.column_no)
    return records.withColumn("place", position.cast("int")).select(
        string_cell_at("place - 1").alias("text")
    )
