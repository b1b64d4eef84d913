"""Text column detection for uploaded files.

These operators work on records, a common schema for all files regardless of their columns:
``upload_id``, ``format``, ``record_no`` and the parallel arrays ``column_names``, ``cells`` and,
for JSON only, ``json_types``. Each ``upload_id`` is profiled independently, all in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodmill.functions.cell_types import first_type, compatible_types


def explode_cells(records: DataFrame) -> DataFrame:
    """Explode records into one row per field: ``place``, ``column_name``, ``json_type`` and ``cell``.

    A record with no fields produces one row with a null ``column_name``.
    """
    fields = """CAST(arrays_zip(column_names, coalesce(json_types, array()), coalesce(cells, array()))
        AS array<struct<column_name: string, json_type: string, cell: string>>)"""
    keys = ["upload_id", "format", "record_no"]
    exploded_df = records.selectExpr(
        *keys, f"posexplode_outer({fields}) AS (position, field)"
    )
    return exploded_df.selectExpr(*keys, "position + 1 AS place", "field.*")


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute each column's ``column_no``, ``data_type``, ``n_values`` and string ``max_length``.

    CSV columns are numbered by header position, with types inferred from their cells. JSON keys
    are numbered in code point order; a key with at least one string value has type ``string``,
    and any other key has a null type.
    """
    column_stats = (
        explode_cells(records)
        .groupBy(
            "upload_id",
            F.expr("IF(format = 'csv', place, NULL) AS place"),
            "column_name",
        )
        .agg(
            F.expr(
                f"bit_and(IF(format = 'csv', {compatible_types('cell')}, NULL)) AS fits"
            ),
            F.expr("count(cell) AS n_values"),
            F.expr("max(IF(json_type != 'string', NULL, length(cell))) AS max_length"),
        )
    )
    data_type = f"""CASE WHEN place IS NOT NULL THEN {first_type("fits")}
        WHEN max_length IS NOT NULL THEN 'string' END AS data_type"""
    upload_window = Window.partitionBy("upload_id").orderBy(
        "place", F.asc_nulls_last("column_name")
    )
    return column_stats.select(
        "upload_id",
        F.row_number().over(upload_window).alias("column_no"),
        "column_name",
        F.expr(data_type),
        "n_values",
        "max_length",
    )


def detect_text_columns(records: DataFrame) -> DataFrame:
    """Select each upload's string column with the longest value, breaking ties by lowest ``column_no``.

    ``column_no``, ``column_name`` and ``max_length`` are null if no column contains text.
    """
    longest_column = F.expr(
        """max_by(struct(column_no, column_name, max_length), struct(max_length, -column_no))
        FILTER (WHERE data_type = 'string' AND max_length > 0) AS choice"""
    )
    text_columns = profile_columns(records).groupBy("upload_id").agg(longest_column)
    return text_columns.select("upload_id", "choice.*")


def string_cell_at(position: str) -> Column:
    """Return the cell at ``position``, a zero-based SQL index, or null for a non-string JSON value."""
    return F.expr(
        f"IF(get(json_types, {position}) != 'string', NULL, get(cells, {position}))"
    )


def project_text(records: DataFrame, text_columns: DataFrame) -> DataFrame:
    """Replace each record's fields with ``text``: its string in the upload's text column, or null.

    Records from uploads with no text column are dropped.
    """
    position = "IF(format = 'csv', column_no, int(array_position(column_names, column_name))) - 1"
    detected_columns = text_columns.filter("column_name IS NOT NULL")
    return (
        records.join(
            detected_columns.select("upload_id", "column_no", "column_name"),
            "upload_id",
        )
        .withColumn("text", string_cell_at(position))
        .drop("column_names", "json_types", "cells", "column_no", "column_name")
    )
