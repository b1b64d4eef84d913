"""Type inference for string columns.

Each cell maps to a bitmask of compatible types, and a column takes the first type compatible with
all its cells. Masks are combined with a bitwise AND, allowing partial aggregation before the shuffle.
"""

from __future__ import annotations

CELL_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp")

# Valid first characters of a non-string value. Checking these first skips the regexes for most text.
_FIRST_CHARACTERS = "-0123456789tTfF"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _type_bitmask(*type_names: str) -> int:
    return sum(1 << CELL_TYPES.index(name) for name in type_names)


def compatible_types(cell: str) -> str:
    """Return SQL for the bitmask of types compatible with the untrimmed cell, or null for a null cell."""
    return rf"""CASE
        WHEN NOT contains('{_FIRST_CHARACTERS}', left({cell}, 1)) THEN 0
        WHEN {cell} RLIKE r'\A-?[0-9]+\z' THEN CASE
            WHEN try_cast({cell} AS INT) IS NOT NULL THEN {_type_bitmask("int", "bigint", "double")}
            WHEN try_cast({cell} AS BIGINT) IS NOT NULL THEN {_type_bitmask("bigint", "double")}
            ELSE {_type_bitmask("double")} END
        WHEN {cell} RLIKE r'\A-?[0-9]+\.[0-9]+\z' THEN {_type_bitmask("double")}
        WHEN {cell} RLIKE r'\A(?i:true|false)\z' THEN {_type_bitmask("boolean")}
        WHEN {cell} RLIKE r'\A{_DATE}( {_TIME})?\z' AND try_cast(left({cell}, 10) AS DATE) IS NOT NULL
            THEN IF(length({cell}) = 10, {_type_bitmask("date", "timestamp")}, {_type_bitmask("timestamp")})
        WHEN {cell} IS NOT NULL THEN 0 END"""


def first_type(bitmask: str) -> str:
    """Return SQL for the first type name in a bitmask, or ``string`` if the mask is zero or null."""
    when_clauses = " ".join(
        f"WHEN {bitmask} & {_type_bitmask(name)} > 0 THEN '{name}'"
        for name in CELL_TYPES
    )
    return f"CASE {when_clauses} ELSE 'string' END"
