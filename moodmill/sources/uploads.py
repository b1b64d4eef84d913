"""Reading and parsing of uploads: many small files, one per row, each with its own format and columns.

Spark's file readers take one schema per scan, which would require a job per upload. Instead, all
uploads are parsed in a single map-only pass, and a bad file affects only its own row.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions import json_values
from moodmill.functions.sql import let
from moodmill.operators.rowwise import RowSteps
from moodmill.storage.filesystem import read_skipped_files
from moodmill.storage.scratch import materialize, materialize_with_metrics

FORMATS = ("txt", "csv", "json")

# Each upload must fit in one row. Larger files are marked ``over_limit``; use the dataset job for those.
MAX_UPLOAD_BYTES = 64 * 2**20

_IDS_PER_SECOND = 10**9
_SKIPPED_FILES_BATCH_SIZE = 256

_LINE = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"
# Matches a double-quoted cell (quotes escaped by doubling) or a cell that does not start with a quote.
CSV_CELL = r'(?>"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
_CSV_RECORD = rf"(?=[^\r\n]){CSV_CELL}(?:,{CSV_CELL})*+"
_CSV_FILE = rf"\A{CSV_CELL}(?:[,\r\n]{CSV_CELL})*+\z"


def file_format(file_name_col: str) -> Column:
    """Detect the format from the file extension (case-insensitive): ``txt``, ``csv``, ``json`` or ``unsupported``."""
    when_clauses = " ".join(
        rf"WHEN {file_name_col} RLIKE r'(?i)\.{extension}\z' THEN '{extension}'"
        for extension in FORMATS
    )
    return F.expr(f"CASE {when_clauses} ELSE 'unsupported' END")


def add_file_format(uploads: DataFrame) -> DataFrame:
    """Add a ``format`` column derived from each upload's file name."""
    return uploads.withColumn("format", file_format("file_name"))


def read_upload_folder(spark: SparkSession, folder: str, keyword: str) -> DataFrame:
    """Recursively read every file under ``folder`` as an upload for ``keyword``.

    The upload id combines the modification time in seconds with a hash of the path and keyword,
    so ids follow arrival order and stay stable as long as the file is unchanged.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    oversized = files.filter(f"length > {MAX_UPLOAD_BYTES}").withColumn(
        "content", F.lit(None)
    )
    files = (
        files.filter(f"length <= {MAX_UPLOAD_BYTES}")
        .union(oversized)
        .select("path", "modificationTime", "content")
    )
    for batch in batched(
        read_skipped_files(spark, folder, MAX_UPLOAD_BYTES), _SKIPPED_FILES_BATCH_SIZE
    ):
        batch_df = spark.createDataFrame(
            batch, "path string, millis bigint, content binary"
        )
        files = files.union(
            materialize(
                batch_df.selectExpr(
                    "path", "timestamp_millis(millis) AS changed", "content"
                )
            )
        )
    return files.join(_assign_upload_ids(files, keyword), "path").select(
        "upload_id",
        F.expr("substring_index(path, '/', -1) AS file_name"),
        F.lit(keyword).alias("keyword"),
        F.expr("convert_timezone('UTC', modificationTime) AS uploaded_at"),
        F.expr("make_valid_utf8(string(content)) AS body"),
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Add each upload's ``format`` and parse its body with :func:`parse_bodies`."""
    return parse_bodies(add_file_format(uploads))


def parse_bodies(files: DataFrame) -> DataFrame:
    """Parse ``body`` and replace it with ``header``, a ``records`` array and ``defect``.

    ``header`` holds the column names shared by all records; JSON records have their own keys instead.
    ``records`` is null if the ``format`` is unsupported or ``defect`` is set. ``defect`` is ``malformed``,
    or ``over_limit`` if the file was too large to load or exceeds the JSON parser's limits.
    """
    json_values.allow_duplicate_json_keys(files.sparkSession)
    steps = RowSteps(files).let(
        _content=r"regexp_replace(body, r'\A\x{FEFF}', '')",
        _file=f"""CASE format
            WHEN 'txt' THEN {_parse_text_sql()}
            WHEN 'csv' THEN {_parse_csv_sql()}
            WHEN 'json' THEN {_parse_json_sql()} END""",
    )
    defect_sql = f"""CASE WHEN _file.records IS NOT NULL OR format = 'unsupported' THEN NULL
        WHEN body IS NULL THEN 'over_limit'
        WHEN format = 'json' THEN {json_values.parse_failure_reason("_content")} ELSE 'malformed' END"""
    return steps.add(
        header="_file.header", records="_file.records", defect=defect_sql
    ).drop("body")


def malformed_uploads(parsed: DataFrame) -> DataFrame:
    """Return the uploads that have a supported format but failed to parse."""
    return parsed.filter("defect IS NOT NULL").drop("header", "records")


def explode_records(parsed: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode to one row per line or record, with ``record_no``, ``column_names``, ``json_types`` and ``cells``.

    A JSON cell holds the decoded string, or the JSON text of a non-string value. If
    ``keep_empty_files`` is set, a well-formed file with no records produces one row with null cells.
    """
    generator = "posexplode_outer" if keep_empty_files else "posexplode"
    exploded = parsed.filter("records IS NOT NULL").selectExpr(
        "* EXCEPT (records)", f"{generator}(records) AS (position, record)"
    )
    return exploded.selectExpr(
        "* EXCEPT (header, position, record)",
        "position + 1 AS record_no",
        "coalesce(record.keys, header) AS column_names",
        "record.json_types",
        "record.cells",
    )


def csv_rows(text: str) -> str:
    """Build SQL that parses CSV text into records of unquoted cells, or null if the quoting is invalid."""
    unquoted = """IF(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    rows = f"""transform(
        regexp_extract_all({text}, r'{_CSV_RECORD}', 0),
        line -> transform(regexp_extract_all(line || ',', r'({CSV_CELL}),', 1), cell -> {unquoted}))"""
    return f"IF({text} RLIKE r'{_CSV_FILE}', {rows}, NULL)"


def csv_cells(cells: str, num_columns: str | int) -> str:
    """Build SQL that truncates a record to ``num_columns`` cells and converts empty strings to null."""
    return f"transform(slice({cells}, 1, {num_columns}), cell -> IF(cell = '', NULL, cell))"


def _assign_upload_ids(files: DataFrame, keyword: str) -> DataFrame:
    """Assign each file a unique id. On a collision, the first path keeps the id and the others are rehashed."""

    def generate_id(attempt: int) -> Column:
        hash_offset = F.pmod(
            F.xxhash64("path", F.lit(keyword), F.lit(attempt)), F.lit(_IDS_PER_SECOND)
        )
        return F.unix_seconds("modificationTime") * _IDS_PER_SECOND + hash_offset

    ids, attempt = (
        files.select("path", "modificationTime", generate_id(0).alias("upload_id")),
        0,
    )
    is_collision = (
        F.row_number().over(Window.partitionBy("upload_id").orderBy("path")) > 1
    )
    while True:
        ids, metrics = materialize_with_metrics(
            ids.withColumn("clashes", is_collision), clashes="any(clashes)"
        )
        if not metrics["clashes"]:
            return ids.select("path", "upload_id")
        attempt += 1
        ids = ids.withColumn(
            "upload_id",
            F.when(F.col("clashes"), generate_id(attempt)).otherwise(
                F.col("upload_id")
            ),
        )


def _file_struct_sql(header: str, records: str) -> str:
    return f"named_struct('header', {header}, 'records', {records})"


def _record_struct_sql(cells: str, keys: str = "NULL", json_types: str = "NULL") -> str:
    return f"named_struct('keys', {keys}, 'json_types', {json_types}, 'cells', {cells})"


def _parse_text_sql() -> str:
    lines = f"regexp_extract_all(_content, r'{_LINE}', 1)"
    return _file_struct_sql(
        "array('value')",
        f"transform({lines}, line -> {_record_struct_sql('array(line)')})",
    )


def _parse_csv_sql() -> str:
    records = f"transform(slice(_rows, 2, size(_rows)), cells -> {_record_struct_sql(csv_cells('cells', 'size(_rows[0])'))})"
    return let(
        {"_rows": csv_rows("_content")}, _file_struct_sql("get(_rows, 0)", records)
    )


def _parse_json_sql() -> str:
    objects = f"""IF({json_values.is_json_object("_content")},
        array(try_variant_get(_document, '$[0]', 'map<string,variant>')),
        try_variant_get(_document, '$[0]', 'array<map<string,variant>>'))"""
    cell = f"""CASE kind WHEN 'string' THEN string(member) WHEN 'null' THEN NULL
        ELSE {json_values.to_json_text("member")} END"""
    record = let(
        {
            "_kinds": f"transform(map_values(members), member -> {json_values.json_type('member')})"
        },
        _record_struct_sql(
            f"zip_with(map_values(members), _kinds, (member, kind) -> {cell})",
            "map_keys(members)",
            "_kinds",
        ),
    )
    records = f"""IF(forall(_objects, members -> members IS NOT NULL),
        transform(_objects, members -> {record}), NULL)"""
    lossless_json = json_values.preserve_number_literals("_content")
    bindings = {
        "_exact": lossless_json,
        **json_values.document_steps("_exact"),
        "_objects": objects,
    }
    return let(bindings, _file_struct_sql("NULL", records))
