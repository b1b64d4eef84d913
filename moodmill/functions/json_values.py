"""Strict parsing of JSON with an unknown schema, using Spark's variant type."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructType

# The source variant type required for each target Spark type.
_VARIANT_KINDS = {
    "string": "STRING",
    "timestamp_ntz": "STRING",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "array<string>": "ARRAY<STRING>",
}

# Spark's parser limits on nesting depth, key length and variant size.
MAX_DEPTH = 1200
MAX_KEY_CHARS = 50_000
MAX_BYTES = 128 * 2**20

_PART_BYTES = 2**20
_SPLITTABLE_DEPTH = 32
_PARSER_OPTIONS = f"""map(
    'maxStringLen', '{MAX_BYTES}', 'maxNumLen', '{MAX_BYTES}', 'maxNestingDepth', '{MAX_DEPTH + 1}',
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Variants store numbers that don't match this pattern as doubles, so those are wrapped under _NUMBER_KEY.
_SHORT_NUMBER = r"-?\d{1,19}+(?:\.\d{1,19}+)?+(?![\d.eE])"
_ANY_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_NUMBER_KEY = '"moodmill:number as written"'


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, which by default make Spark reject the whole document.

    The setting is read at execution time, so it must stay enabled for the rest of the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def document_steps(text: str) -> dict[str, str]:
    """Return SQL steps that parse ``text`` into the variant ``_document``, at path ``$[0]``.

    The result is null unless the text is exactly one JSON value. Spark's parser ignores anything
    after the first value, so a sentinel is appended to detect trailing content.
    """
    return {
        "_check": f"string(xxhash64({text}))",
        "_parsed": f"from_json('[' || {text} || ',' || _check || ']', 'variant', {_PARSER_OPTIONS})",
        "_document": "IF(try_variant_get(_parsed, '$[1]', 'string') = _check, _parsed, NULL)",
    }


def parse_failure_reason(text: str) -> str:
    """Return SQL classifying a parse failure: ``over_limit`` if a parser limit is exceeded, else ``malformed``."""
    brackets = rf"regexp_extract_all(regexp_replace({text}, r'{_STRING}', ''), r'[\[\]{{}}]', 0)"
    depth = f"""aggregate({brackets}, 0, (depth, bracket) ->
        IF(depth > {MAX_DEPTH}, depth, depth + IF(bracket IN ('[', '{{'), 1, -1)))"""
    keys = rf"filter(regexp_extract_all({text}, r'{_STRING}\s*+:?', 0), found -> endswith(found, ':'))"
    # Use half the size limit because a variant can be larger than its source text.
    exceeds_limits = f"""octet_length({text}) > {MAX_BYTES // 2} OR {depth} > {MAX_DEPTH}
        OR exists({keys}, key -> octet_length(key) > {MAX_KEY_CHARS})"""
    return f"IF({exceeds_limits}, 'over_limit', 'malformed')"


def preserve_number_literals(text: str) -> str:
    """Return SQL wrapping JSON numbers that could lose precision or overflow. Unwrap with :func:`to_json_text`."""
    prefix_pattern = rf'(?:[^"\d-]++|{_STRING}|{_SHORT_NUMBER})*+'
    return rf"""IF({text} RLIKE r'\d(?:[eE]|\d{{19}})',
        regexp_replace({text}, r'\G({prefix_pattern})({_ANY_NUMBER})', '$1{{{_NUMBER_KEY}:"$2"}}'), {text})"""


def to_json_text(value: str) -> str:
    """Return SQL serializing a variant to JSON, restoring numbers wrapped by :func:`preserve_number_literals`."""
    return rf"""regexp_replace(to_json({value}), r'\{{{_NUMBER_KEY}:"([^"]++)"\}}', '$1')"""


def split_json_array(text: str) -> str:
    """Return SQL splitting a large JSON array of objects into smaller arrays; other text stays in one chunk.

    Only brackets and strings are matched here, so each chunk still needs to be parsed.
    """
    content_pattern = rf'(?:[^"\[\]{{}}]++|{_STRING})*+'
    for _ in range(_SPLITTABLE_DEPTH):
        content_pattern = (
            rf'(?:[^"\[\]{{}}]++|{_STRING}|[\[{{]{content_pattern}[\]}}])*+'
        )
    ws = r"[ \t\r\n]*+"
    obj = rf"\{{{content_pattern}\}}"
    next_obj = f"(?:{ws},{ws}{obj})"
    return rf"""IF(
        octet_length({text}) > {_PART_BYTES} AND {text} RLIKE r'\A{ws}\[{ws}{obj}{next_obj}*+{ws}\]{ws}\z',
        transform(regexp_extract_all({text}, r'{obj}{next_obj}{{0,99}}+', 0), part -> '[' || part || ']'),
        array({text}))"""


def is_json_object(text: str) -> str:
    """Return a SQL predicate testing whether JSON text is an object. Assumes well-formed JSON."""
    return rf"{text} RLIKE r'\A[ \t\r\n]*\{{'"


def json_type(value: str) -> str:
    """Return SQL for the JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    return f"""CASE substring_index(schema_of_variant({value}), '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'OBJECT' THEN IF(try_variant_get({value}, '$[{_NUMBER_KEY}]') IS NULL, 'object', 'number')
        WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""


def typed_value(
    data_type: DataType, path: str = "$[0]", document: str = "_document"
) -> str:
    """Return SQL extracting ``path`` from ``document`` as ``data_type``, recursing into structs.

    Values are never coerced from another JSON type. A field that is missing, out of range or of
    the wrong type becomes null without affecting the other fields.
    """
    if isinstance(data_type, StructType):
        fields = (
            f"'{f.name}', {typed_value(f.dataType, f'{path}.{f.name}', document)}"
            for f in data_type
        )
        return f"named_struct({', '.join(fields)})"
    value = f"try_variant_get({document}, '{path}')"
    type_name = data_type.simpleString()
    return f"IF(schema_of_variant({value}) = '{_VARIANT_KINDS[type_name]}', try_cast({value} AS {type_name}), NULL)"
