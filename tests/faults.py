"""Fault injection for simulating interrupted jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter


def inject_write_failure(
    monkeypatch: pytest.MonkeyPatch, table: str, after: bool = False
) -> None:
    """Raise before any Parquet write to a path ending in ``table``, or after it if ``after`` is set."""
    original_write = DataFrameWriter.parquet

    def failing_write(writer: DataFrameWriter, path: str, **options: str) -> None:
        if after or not path.endswith(table):
            original_write(writer, path, **options)
        if path.endswith(table):
            raise InterruptedError(f"stopped at {table}")

    monkeypatch.setattr(DataFrameWriter, "parquet", failing_write)
