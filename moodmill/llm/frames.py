"""DataFrame helpers that avoid name collisions between an operator's internal columns and the caller's."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.sql import quote_identifier

WHITE_SPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE_SPACE}]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quote_identifier(name))


def valid_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def pack_row(rows: DataFrame, **keys: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``keys`` as top-level columns."""
    row_struct = F.struct(*map(column, rows.columns))
    return rows.select(
        row_struct.alias("row"), *(value.alias(name) for name, value in keys.items())
    )


def unpack_row(
    packed: DataFrame, updates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct. Columns in ``updates`` replace those of the same name or are appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed.select("row.*").columns
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (updates or {}).items()
    }
    return packed.select(*columns.values())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` columns using null-safe equality."""
    aliases = {key: f"other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
