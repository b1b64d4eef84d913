"""Parallel CSV reader for files of any size that preserves cell values exactly.

In multiline mode, Spark's reader uses one task per file, normalizes embedded line breaks and
silently reads past unclosed quotes. This reader splits files into lines as plain text. If any line
is not a complete record, it scans the quote state to determine which lines to merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from moodmill.operators.rowwise import RowSteps
from moodmill.sources.uploads import CSV_CELL, csv_cells, csv_rows
from moodmill.storage.scratch import materialize, materialize_with_metrics

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_REMAINING_CELLS = rf"(?:[,\r]{CSV_CELL})*+\z"
# Whether a line ends inside quotes, given that it starts outside or inside quotes, respectively.
_OPENS_QUOTE = rf"NOT text RLIKE r'\A{CSV_CELL}{_REMAINING_CELLS}'"
_QUOTE_STAYS_OPEN = rf"""NOT text RLIKE r'\A{_QUOTED_TEXT}"{_REMAINING_CELLS}'"""


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as ``column_names`` and ``cells``. Raise on malformed quotes or mismatched headers."""
    lines = spark.read.text(folder, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS line) AS place",
        "value AS text",
    )
    lines, metrics = materialize_with_metrics(
        lines.withColumn("opens", F.expr(_OPENS_QUOTE)), spanning="any(opens)"
    )
    chunks = _merge_multiline_records(lines) if metrics["spanning"] else lines
    parsed, metrics = materialize_with_metrics(
        RowSteps(chunks).add(rows=csv_rows("text")).select("file", "place", "rows"),
        broken="min(IF(rows IS NULL, file, NULL))",
    )
    if metrics["broken"]:
        raise ValueError(
            f"{metrics['broken']} has a quote that is not closed, or text after a closing quote."
        )

    first_row = F.expr("min(struct(place, rows[0] AS names))").alias("first")
    headers = materialize(
        parsed.filter("size(rows) > 0")
        .groupBy("file")
        .agg(first_row)
        .select("file", "first.*")
    )
    header, *other_headers = [
        row.names for row in headers.select("names").distinct().take(2)
    ] or [[]]
    if other_headers:
        raise ValueError(
            f"One header does not conform to another in {folder}: {header} and {other_headers[0]}."
        )
    rows = parsed.join(headers, ["file", "place"], "left").selectExpr(
        "names", "posexplode(rows) AS (n, cells)"
    )
    return rows.filter("names IS NULL OR n > 0").select(
        F.lit(header).cast("array<string>").alias("column_names"),
        F.expr(f"{csv_cells('cells', len(header))} AS cells"),
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into chunks of complete records.

    Each window partition holds either one file split or one row per split of a file.
    """
    split_window = Window.partitionBy("file", "split").orderBy("place")
    lines = lines.selectExpr("*", "place.split", f"{_QUOTE_STAYS_OPEN} AS stays_open")
    line_states = materialize(lines.withColumns(_cumulative_quote_state(split_window)))

    file_window = Window.partitionBy("file").orderBy("split")
    end_states = (
        F.max_by(name, "place").alias(name) for name in ("opens", "stays_open")
    )
    splits = (
        line_states.groupBy("file", "split")
        .agg(*end_states)
        .withColumns(_cumulative_quote_state(file_window))
    )
    splits = splits.select(
        "file",
        "split",
        F.lag("opens", default=False).over(file_window).alias("begins_open"),
    )

    ends_in_quotes = F.when(F.col("begins_open"), F.col("stays_open")).otherwise(
        F.col("opens")
    )
    start_pos = F.when(
        ~F.coalesce(F.lag(ends_in_quotes).over(split_window), "begins_open"),
        F.col("place"),
    )
    record_id, last_record_id = (
        F.max(start_pos).over(w)
        for w in (split_window, Window.partitionBy("file", "split"))
    )
    # Records that may cross a split boundary (one per split) are grouped into a single chunk per file.
    keyed_lines = line_states.join(splits, ["file", "split"]).withColumn(
        "piece", F.nullif(record_id, last_record_id)
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "text")))
    return keyed_lines.groupBy("file", "piece").agg(
        F.min("place").alias("place"),
        F.array_join(sorted_lines["text"], "\n").alias("text"),
    )


def _cumulative_quote_state(ordered_window: WindowSpec) -> dict[str, Column]:
    """Return cumulative ``opens`` and ``stays_open`` columns up to the current row.

    Each row preserves the quote state, toggles it or resets it to a constant.
    """
    frame = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    toggled = F.count_if(F.expr("opens AND NOT stays_open")).over(frame) % 2 == 1
    base_state = F.last(
        F.when(F.expr("opens = stays_open"), F.col("opens") != toggled),
        ignorenulls=True,
    ).over(frame)
    return {
        "opens": F.coalesce(base_state, F.lit(False)) != toggled,
        "stays_open": F.coalesce(base_state, F.lit(True)) != toggled,
    }
