"""Readers for large datasets: folders of files that share a format and schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.json_values import split_json_array
from moodmill.functions.sql import quote_identifier
from moodmill.sources.csv_files import read_csv_records
from moodmill.sources.uploads import FORMATS, explode_records, file_format, parse_bodies
from moodmill.storage.scratch import materialize, materialize_with_metrics

# For dialects that only Spark's CSV reader supports. Its defaults split quoted line breaks and misread doubled quotes.
CSV_READER_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": "false",
}


def list_files_with_format(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``format`` of every file in a folder without opening the files."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select("path", file_format("path").alias("format"))


def detect_format(spark: SparkSession, folder: str) -> str:
    """Detect a folder's format from its file extensions. All files must share one supported format."""
    formats = sorted(
        row[0]
        for row in list_files_with_format(spark, folder)
        .select("format")
        .distinct()
        .collect()
    )
    if len(formats) != 1 or formats[0] not in FORMATS:
        raise ValueError(
            f"{folder} must hold only .txt, only .csv or only .json files;"
            f" found: {', '.join(formats) or 'no files'}"
        )
    return formats[0]


def read_dataset(
    spark: SparkSession,
    folder: str,
    data_format: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read every line or record as ``column_names``, ``json_types`` and ``cells``, in no guaranteed order.

    Files are parsed like uploads, except that JSON Lines is supported and malformed files raise an
    error. Passing ``options`` switches CSV files to Spark's permissive built-in reader, to support
    other delimiters or encodings.
    """
    if data_format not in FORMATS:
        raise ValueError(
            f"Unsupported format {data_format!r}; use one of {', '.join(FORMATS)}."
        )
    if options and data_format != "csv":
        raise ValueError("Reader options apply to CSV files only.")
    if data_format == "json":
        return _read_json_records(spark, folder).select(
            "column_names", "json_types", "cells"
        )
    if data_format == "txt":
        records = _as_records(spark.read.text(folder))
    elif options:
        records = _as_records(
            spark.read.options(**{**CSV_READER_OPTIONS, **options}).csv(folder)
        )
    else:
        records = read_csv_records(spark, folder)
    return records.withColumn("json_types", F.lit(None).cast("array<string>"))


def _as_records(df: DataFrame) -> DataFrame:
    cells = F.array(
        *(F.col(quote_identifier(name)).cast("string") for name in df.columns)
    )
    return df.select(
        F.lit(df.columns).cast("array<string>").alias("column_names"),
        cells.alias("cells"),
    )


def _read_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines files in parallel, and parse any other file as a single document."""

    def read_bodies(**options: bool) -> DataFrame:
        texts = spark.read.text(folder, **options).selectExpr(
            "_metadata.file_path AS file",
            r"regexp_replace(value, r'\A\x{FEFF}', '') AS text",
        )
        return texts.selectExpr(
            "file", "'json' AS format", f"explode({split_json_array('text')}) AS body"
        )

    # A regex pre-check rejects most lines of a multiline document without parsing them.
    candidate_body = r"IF(body RLIKE r'(?s)\A\s*+[\[{].*[\]}]\s*+\z', body, NULL)"
    lines = (
        read_bodies()
        .filter(r"body RLIKE r'\S'")
        .withColumn("body", F.expr(candidate_body))
    )
    lines, metrics = materialize_with_metrics(
        parse_bodies(lines), spanning="any(defect IS NOT NULL)"
    )
    if not metrics["spanning"]:
        return explode_records(lines)

    multiline_files = materialize(
        lines.filter("defect IS NOT NULL").select("file").distinct()
    )
    documents, metrics = materialize_with_metrics(
        parse_bodies(
            read_bodies(wholetext=True).join(multiline_files, "file", "left_semi")
        ),
        broken="min(file || ' is ' || replace(defect, '_', ' '))",
    )
    if metrics["broken"]:
        raise ValueError(
            f"{metrics['broken']}; expected an object, an array of objects or JSON Lines."
        )
    return explode_records(
        lines.join(multiline_files, "file", "left_anti").unionByName(documents)
    )
