"""Derive columns from named intermediate expressions, each evaluated once per row."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from moodmill.functions.sql import let
from moodmill.operators.lookup import LookupTable


@dataclass(frozen=True)
class RowSteps:
    """A DataFrame plus named intermediate SQL expressions that are excluded from the output.

    The optimiser inlines ordinary projections into downstream filters and lambdas, where a regular
    expression would be re-evaluated for every reference or array element. It does not inline across
    a generator, so the steps are combined into a single expression emitted by a generator.
    """

    rows: DataFrame
    pending: Mapping[str, str] = field(default_factory=dict)
    helper_columns: tuple[str, ...] = ()

    def let(self, **steps: str) -> RowSteps:
        """Bind names to SQL expressions, which may reference input columns and earlier bindings."""
        return replace(self, pending={**self.pending, **steps})

    def look_up(self, lookup: LookupTable, keys: str, into: str) -> RowSteps:
        """Look up each element of the step ``keys`` and bind the entries (null if missing) to ``into``."""
        if lookup.is_inline:
            return self.let(**{into: lookup.entries(keys)})
        steps_df = RowSteps(self.rows, self.pending).add(
            **{name: name for name in self.pending}
        )
        helper_columns = (*self.helper_columns, *self.pending, into)
        return RowSteps(
            lookup.join(steps_df, keys, into), helper_columns=helper_columns
        )

    def add(self, **columns: str) -> DataFrame:
        """Return the DataFrame with the given SQL expressions added as columns."""
        fields = ", ".join(f"'{name}', {sql}" for name, sql in columns.items())
        return self._generate(f"array({let(self.pending, f'named_struct({fields})')})")

    def explode(self, structs: str) -> DataFrame:
        """Explode an array of structs into one row per element, adding its fields as columns."""
        return self._generate(let(self.pending, structs))

    def _generate(self, structs: str) -> DataFrame:
        df = self.rows.selectExpr("*", f"inline({structs})")
        return df.drop(*self.helper_columns) if self.helper_columns else df
