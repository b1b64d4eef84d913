"""Helpers for composing SQL expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def typed_literal(value: object, data_type: str) -> str:
    """Encode a JSON-compatible value as a single SQL literal of ``data_type``, regardless of size or nesting."""
    json_text = json.dumps(value, separators=(",", ":"))
    # JSON-escape these so they cannot terminate the SQL string or trigger variable substitution.
    for char in "'$":
        json_text = json_text.replace(char, rf"\u{ord(char):04x}")
    return f"from_json(r'{json_text}', '{data_type}')"


def let(bindings: Mapping[str, str], body: str) -> str:
    """Wrap ``body`` in named bindings, each evaluated once and visible to later bindings and ``body``.

    Spark SQL has no local variables. The finish lambda of ``aggregate`` over an empty array is
    the cheapest way to bind a value to a name.
    """
    for name, value in reversed(list(bindings.items())):
        body = f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"
    return body
