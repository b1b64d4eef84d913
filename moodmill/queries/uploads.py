"""Queries over uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators import text_column
from moodmill.operators.batches import split_ordered_batches
from moodmill.plans import stored
from moodmill.plans import uploads as jobs
from moodmill.queries import shared_sql as sql
from moodmill.queries.landed import LandingZone
from moodmill.sources.uploads import (
    FORMATS,
    explode_records,
    malformed_uploads,
    parse_uploads,
    add_file_format,
)
from moodmill.storage.scratch import materialize

_FILES = r"""
    files AS (
        SELECT *, regexp_replace(body, '^\x{FEFF}', '') AS content,
            coalesce(nullif(regexp_extract(lower(file_name), '\.(txt|csv|json)$', 1), ''),
                'unsupported') AS format
        FROM uploads)"""

_LINES = r"""
    lines AS (
        SELECT upload_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS value
        FROM (SELECT upload_id,
                  string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
              FROM files WHERE format = 'txt' AND content != ''))"""

_CSV = r"""
    csv_files AS (
        SELECT upload_id,
            regexp_extract_all(content || chr(10), '("([^"]|"")*"|[^",\r\n][^,\r\n]*|)[,\r\n]') AS parts
        FROM files WHERE format = 'csv' AND array_to_string(parts, '') = content || chr(10)),
    csv_fields AS (
        SELECT upload_id, part_no,
            if(part[1] = '"', replace(part[2:-3], '""', '"'), left(part, -1)) AS field,
            sum((part[-1] != ',')::INT) OVER (PARTITION BY upload_id ORDER BY part_no)
                - (part[-1] != ',')::INT AS record_no
        FROM (SELECT * FROM (SELECT upload_id, unnest(parts) AS part,
                                 generate_subscripts(parts, 1) AS part_no FROM csv_files)
              QUALIFY part NOT IN (chr(10), chr(13))
                  OR lag(part[-1]) OVER (PARTITION BY upload_id ORDER BY part_no) = ',')),
    csv_grid AS (
        SELECT upload_id, record_no::INT AS record_no, field,
            row_number() OVER (PARTITION BY upload_id, record_no ORDER BY part_no)::INT AS column_no
        FROM csv_fields),
    csv_header AS (SELECT upload_id, column_no, field AS column_name FROM csv_grid WHERE record_no = 0),
    csv_cells AS (
        SELECT upload_id, record_no, column_no, column_name, nullif(field, '') AS cell
        FROM (SELECT DISTINCT upload_id, record_no FROM csv_grid WHERE record_no > 0)
        JOIN csv_header USING (upload_id) LEFT JOIN csv_grid USING (upload_id, record_no, column_no)),
    csv_columns AS (
        SELECT upload_id, column_no, column_name,
            CASE
                WHEN bool_and(whole AND try_cast(cell AS INT) IS NOT NULL) FILTER (filled) THEN 'int'
                WHEN bool_and(whole AND try_cast(cell AS BIGINT) IS NOT NULL) FILTER (filled) THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'double'
                WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
                WHEN bool_and(moment AND length(cell) = 10) FILTER (filled) THEN 'date'
                WHEN bool_and(moment) FILTER (filled) THEN 'timestamp'
                ELSE 'string' END AS data_type,
            count(cell) AS n_values, max(length(cell))::INT AS max_length
        FROM (SELECT *, cell IS NOT NULL AS filled, regexp_full_match(cell, '-?\d+') AS whole,
                  regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
                      AND try_cast(cell[:10] AS DATE) IS NOT NULL AS moment
              FROM csv_header LEFT JOIN csv_cells USING (upload_id, column_no, column_name))
        GROUP BY upload_id, column_no, column_name)"""

_JSON = """
    json_files AS (
        SELECT upload_id,
            CASE json_type(document) WHEN 'OBJECT' THEN [document::JSON]
                WHEN 'ARRAY' THEN json_extract(document, '$[*]') END AS objects
        FROM (SELECT *, if(json_valid(content), content, NULL) AS document FROM files WHERE format = 'json')
        WHERE len([x FOR x IN objects IF json_type(x) = 'OBJECT']) = len(objects)),
    json_records AS (
        SELECT upload_id, generate_subscripts(objects, 1)::INT AS record_no, unnest(objects) AS object
        FROM json_files),
    json_cells AS (
        SELECT upload_id, record_no, column_name,
            CASE WHEN json_type(member) = 'VARCHAR' THEN 'string'
                 WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                 ELSE lower(json_type(member)) END AS json_type,
            if(json_type(member) = 'VARCHAR', json_extract_string(member, '$'), NULL) AS string_value
        FROM (SELECT upload_id, record_no, unnest(json_keys(object)) AS column_name,
                  unnest(json_extract(object, '$.*')) AS member,
                  generate_subscripts(json_keys(object), 1) AS place
              FROM json_records)
        QUALIFY place = max(place) OVER (PARTITION BY upload_id, record_no, column_name))"""

_COLUMNS = f"""{_FILES}, {_CSV}, {_JSON},
    well_formed AS (SELECT upload_id FROM csv_files UNION ALL SELECT upload_id FROM json_files),
    string_columns AS (
        SELECT upload_id, column_no, column_name, max_length FROM csv_columns WHERE data_type = 'string'
        UNION ALL
        SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY column_name)::INT,
            column_name, max(length(string_value))::INT AS max_length
        FROM json_cells GROUP BY upload_id, column_name QUALIFY max_length IS NOT NULL),
    text_columns AS (
        SELECT * FROM string_columns WHERE max_length > 0
        QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY max_length DESC, column_no) = 1)"""

_STORED = f"""{_COLUMNS}, {_LINES},
    raw_rows AS (
        SELECT upload_id, 1 AS n_values FROM lines
        UNION ALL SELECT upload_id, count(cell) FROM csv_cells GROUP BY upload_id, record_no
        UNION ALL SELECT upload_id, count(*) FILTER (json_type != 'null')
            FROM json_records LEFT JOIN json_cells USING (upload_id, record_no)
            GROUP BY upload_id, record_no),
    {sql.build_sentences_cte("lines", "upload_id, line_no", "value")},
    prepared_texts AS (
        SELECT upload_id,
            row_number() OVER (PARTITION BY upload_id ORDER BY line_no, sentence_no)::INT AS text_no, text
        FROM sentences
        UNION ALL SELECT upload_id, record_no, cell
            FROM csv_cells JOIN text_columns USING (upload_id, column_no)
        UNION ALL SELECT upload_id, record_no, string_value
            FROM json_records JOIN text_columns USING (upload_id)
            LEFT JOIN json_cells USING (upload_id, record_no, column_name))"""

JUDGED_UPLOADS = f"""{_STORED},
    matches AS (
        SELECT upload_id, text FROM prepared_texts JOIN uploads USING (upload_id)
        WHERE keyword != '' AND contains(text, keyword)),
    {sql.build_scores_cte("matches", "text")},
    outcomes AS (
        SELECT upload_id, {sql.POLARITY_COUNTS},
            round_even(100 * n_positive / count(*), 0)::INT AS positive_pct,
            round_even(100 * n_negative / count(*), 0)::INT AS negative_pct,
            round_even(100 * n_neutral / count(*), 0)::INT AS neutral_pct,
            first(text ORDER BY compound_score DESC, text) FILTER (compound_score > 0) AS most_positive,
            first(text ORDER BY compound_score, text) FILTER (compound_score < 0) AS most_negative
        FROM scored GROUP BY upload_id),
    judged AS (
        SELECT upload_id, file_name, keyword,
            CASE
                WHEN format = 'unsupported' THEN 'unsupported'
                WHEN keyword = '' THEN 'empty_keyword'
                WHEN format != 'txt' AND upload_id NOT IN (FROM well_formed) THEN 'malformed'
                WHEN format != 'txt' AND upload_id NOT IN (SELECT upload_id FROM text_columns)
                    THEN 'no_text_column'
                WHEN n_neutral IS NULL THEN 'no_match'
                ELSE 'ok' END AS status,
            outcomes.* EXCLUDE (upload_id)
        FROM files LEFT JOIN outcomes USING (upload_id))"""


def _parsed(landing: LandingZone, *formats: str) -> DataFrame:
    return parse_uploads(landing.texts("uploads")).filter(
        F.col("format").isin(*formats)
    )


def _read_cells(landing: LandingZone, data_format: str) -> DataFrame:
    """Return the cells of all uploads in the given format, and record malformed files in the store."""
    parsed = materialize(_parsed(landing, data_format))
    landing.store.malformed_files.append_missing(malformed_uploads(parsed))
    return text_column.explode_cells(explode_records(parsed)).filter(
        "column_name IS NOT NULL"
    )


def _read_tabular_records(landing: LandingZone, *formats: str) -> DataFrame:
    return explode_records(_parsed(landing, *formats), keep_empty_files=True)


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each upload's format from its file extension."""
    return add_file_format(LandingZone(spark, folder).table("uploads")).select(
        "upload_id", "file_name", "format"
    )


ROUTE_FILES_SQL = f"WITH {_FILES} SELECT upload_id, file_name, format FROM files"


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines of every text upload with their line numbers."""
    lines = explode_records(_parsed(LandingZone(spark, folder), "txt"))
    return lines.selectExpr("upload_id", "record_no AS line_no", "cells[0] AS value")


SCAN_TEXT_SQL = f"WITH {_FILES}, {_LINES} SELECT * FROM lines"


def scan_csv_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cell of the well-formed CSV uploads as a string, with its column name from the header."""
    cells = _read_cells(LandingZone(spark, folder), "csv")
    return cells.selectExpr(
        "upload_id", "record_no", "place AS column_no", "column_name", "cell"
    )


SCAN_CSV_RAW_SQL = f"WITH {_FILES}, {_CSV} SELECT * FROM csv_cells"


def scan_csv_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of every well-formed CSV upload."""
    profiles = text_column.profile_columns(
        _read_tabular_records(LandingZone(spark, folder), "csv")
    )
    return profiles.filter("column_name IS NOT NULL").drop("max_length")


SCAN_CSV_TYPED_SQL = (
    f"WITH {_FILES}, {_CSV} SELECT * EXCLUDE (max_length) FROM csv_columns"
)


def scan_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per top-level field of each record in the well-formed JSON uploads."""
    return _read_cells(LandingZone(spark, folder), "json").selectExpr(
        "upload_id",
        "record_no",
        "column_name",
        "json_type",
        "IF(json_type = 'string', cell, NULL) AS string_value",
    )


SCAN_JSON_SQL = f"WITH {_FILES}, {_JSON} SELECT * FROM json_cells"


def malformed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CSV and JSON uploads that fail to parse."""
    malformed = malformed_uploads(_parsed(LandingZone(spark, folder), "csv", "json"))
    return malformed.select("upload_id", "file_name", "format")


MALFORMED_FILES_SQL = f"""
    WITH {_COLUMNS}
    SELECT upload_id, file_name, format FROM files
    WHERE format IN ('csv', 'json') AND upload_id NOT IN (FROM well_formed)"""


def string_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum value length of every string column in each CSV and JSON upload."""
    profiles = text_column.profile_columns(
        _read_tabular_records(LandingZone(spark, folder), "csv", "json")
    )
    return profiles.filter("data_type = 'string'").drop("data_type", "n_values")


STRING_COLUMN_PROFILE_SQL = f"WITH {_COLUMNS} SELECT * FROM string_columns"


def detect_text_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text column of each well-formed CSV and JSON upload, or nulls if it has none."""
    return text_column.detect_text_columns(
        _read_tabular_records(LandingZone(spark, folder), "csv", "json")
    )


DETECT_TEXT_COLUMN_SQL = f"""
    WITH {_COLUMNS} SELECT * FROM well_formed LEFT JOIN text_columns USING (upload_id)"""


def project_text(spark: SparkSession, folder: str) -> DataFrame:
    """Select the detected text column from every record of the CSV and JSON uploads."""
    records = explode_records(
        materialize(_parsed(LandingZone(spark, folder), "csv", "json"))
    )
    texts = text_column.project_text(records, text_column.detect_text_columns(records))
    return texts.select("upload_id", "record_no", "text")


PROJECT_TEXT_SQL = f"""
    WITH {_STORED}
    SELECT upload_id, text_no AS record_no, text FROM prepared_texts JOIN well_formed USING (upload_id)"""


def append_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Append every readable upload to the raw archive and summarize it by format and file name."""
    landing = LandingZone(spark, folder)
    landing.store.raw_files.append(explode_records(_parsed(landing, *FORMATS)))
    return jobs.summarize_archive(landing.store)


APPEND_RAW_SQL = f"""
    WITH {_STORED}
    SELECT format, file_name, count(DISTINCT upload_id) AS n_uploads, count(*) AS n_rows,
        sum(n_values)::BIGINT AS n_values
    FROM raw_rows JOIN files USING (upload_id) GROUP BY format, file_name"""


def _fill_prepared_store(landing: LandingZone) -> None:
    texts = jobs.prepare_texts(
        materialize(_parsed(landing, *FORMATS)), landing.rule_words
    )
    landing.store.prepared_texts.append(texts)


def append_prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Append the texts of every readable upload to the prepared store and return its contents."""
    landing = LandingZone(spark, folder)
    _fill_prepared_store(landing)
    return landing.store.prepared_texts.read().select(
        "upload_id", "text_no", "format", "file_name", "text"
    )


APPEND_PREPARED_SQL = f"""
    WITH {_STORED}
    SELECT upload_id, text_no, format, file_name, text FROM prepared_texts JOIN files USING (upload_id)"""


def backfill_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill sentiment per watchlist keyword and file name from texts prepared for other keywords."""
    landing = LandingZone(spark, folder)
    _fill_prepared_store(landing)
    return stored.backfill_keywords(
        spark, landing.table("topics"), landing.store.root, landing.scorer
    ).by_file


BACKFILL_KEYWORDS_SQL = f"""
    WITH {_STORED}, {sql.WATCHED_TOPICS},
    matches AS (
        SELECT topic, file_name, upload_id, text
        FROM prepared_texts JOIN files USING (upload_id) JOIN watched ON contains(text, topic)),
    {sql.build_scores_cte("matches", "text")}
    SELECT topic, file_name, count(DISTINCT upload_id) AS n_uploads, {sql.POLARITY_COUNTS},
        first(text ORDER BY compound_score DESC, text) FILTER (compound_score > 0) AS most_positive,
        first(text ORDER BY compound_score, text) FILTER (compound_score < 0) AS most_negative
    FROM scored GROUP BY topic, file_name"""


def _run_upload_job(landing: LandingZone) -> jobs.UploadReport:
    uploads = landing.texts("uploads")
    return jobs.run_upload_job(
        uploads, landing.store.root, landing.scorer, landing.rule_words
    )


def upload_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the upload job and return each upload's status, with polarity counts and top texts if ``ok``."""
    return _run_upload_job(LandingZone(spark, folder)).verdicts.drop(
        "file_name", "keyword"
    )


UPLOAD_REPORT_SQL = (
    f"WITH {JUDGED_UPLOADS} SELECT * EXCLUDE (file_name, keyword) FROM judged"
)


def upload_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most positive and five most negative texts shown in each upload's report."""
    examples = _run_upload_job(LandingZone(spark, folder)).examples
    return examples.select("upload_id", "polarity", "rank", "text", "compound_score")


UPLOAD_EXAMPLES_SQL = f"""
    WITH {JUDGED_UPLOADS}
    SELECT upload_id, polarity, row_number() OVER (
            PARTITION BY upload_id, polarity ORDER BY abs(compound_score) DESC, text)::INT AS rank,
        text, compound_score
    FROM scored WHERE compound_score != 0 QUALIFY rank <= 5"""


def resume_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a restart with half the backlog archived but unscored, then summarize the stores."""
    landing = LandingZone(spark, folder)
    first_half = split_ordered_batches(landing.texts("uploads"), "upload_id", 2)[0]
    jobs.archive_uploads(first_half, landing.store.root, landing.rule_words)
    _run_upload_job(landing)
    return jobs.summarize_store(landing.store)


RESUME_UPLOADS_SQL = f"""
    WITH {JUDGED_UPLOADS},
    accepted AS (SELECT * FROM judged WHERE status NOT IN ('unsupported', 'empty_keyword', 'malformed')),
    standing AS (SELECT keyword, max(upload_id) AS upload_id FROM judged WHERE status = 'ok' GROUP BY keyword)
    SELECT store, name, count(*) AS n_rows, count(DISTINCT upload_id) AS n_uploads,
        max(upload_id) AS last_upload_id
    FROM (
        SELECT 'raw' AS store, file_name AS name, upload_id FROM raw_rows JOIN accepted USING (upload_id)
        UNION ALL SELECT 'prepared', file_name, upload_id FROM prepared_texts JOIN accepted USING (upload_id)
        UNION ALL SELECT 'scored', keyword, upload_id FROM matches JOIN standing USING (upload_id))
    GROUP BY store, name"""
