"""Key-value lookups for the elements of an array column."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.sql import typed_literal
from moodmill.storage.scratch import materialize

MAX_INLINE_ENTRIES = 50_000
MAX_INLINE_BYTES = 8 * 2**20
ENTRIES_PER_MAP = 3


class LookupTable:
    """A table that maps each unique string ``key`` to an ``entry`` struct or array.

    By default the table is inlined in the query plan as a literal, so lookups are lazy, need no
    shuffle and support streaming. A table too large to inline raises ``ValueError``. With ``joined``,
    any size works and the result is the same, but the input is written to scratch space and shuffled.
    """

    def __init__(self, table: DataFrame, joined: bool = False) -> None:
        self._maps = None if joined else _to_map_literal(table)
        self._table = materialize(table) if joined else table

    @property
    def is_inline(self) -> bool:
        return self._maps is not None

    def entries(self, keys: str) -> str:
        """Return SQL mapping each element of the array ``keys`` to its entry or null. Inline tables only."""
        buckets, num_buckets = self._maps
        return (
            f"transform({keys}, key -> {buckets}[pmod(hash(key), {num_buckets})][key])"
        )

    def join(self, df: DataFrame, keys: str, into: str) -> DataFrame:
        """Add the entries for the array column ``keys`` as ``into``. Works for tables of any size."""
        # Materialize the row IDs first: they are nondeterministic and could change on recomputation.
        indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        sorted_entries = F.sort_array(F.collect_list(F.struct("place", "entry")))
        entries_df = (
            indexed_df.select("_row", F.posexplode(keys).alias("place", "key"))
            .join(self._table, "key", "left")
            .groupBy("_row")
            .agg(sorted_entries["entry"].alias(into))
        )
        entries = F.when(F.size(keys) == 0, F.array()).otherwise(F.col(into))
        joined_df = indexed_df.join(entries_df, "_row", "left")
        return joined_df.withColumn(into, entries).drop("_row")


def _to_map_literal(table: DataFrame) -> tuple[str, int]:
    """Return the table as an array-of-maps SQL literal, along with the number of maps.

    The size is checked before the table is collected to the driver. Spark map lookups are linear
    scans, so the keys are hash-bucketed into many small maps.
    """
    json_df = table.limit(MAX_INLINE_ENTRIES + 1).selectExpr(
        "hash(key) AS code", "key", "to_json(entry) AS entry"
    )
    size_bytes = "zeroifnull(sum(octet_length(key || entry)))"
    can_inline = (
        f"count(*) <= {MAX_INLINE_ENTRIES} AND {size_bytes} <= {MAX_INLINE_BYTES}"
    )
    (payload,) = json_df.selectExpr(
        f"IF({can_inline}, to_json(sort_array(collect_list(struct(*)))), NULL)"
    ).collect()[0]
    if payload is None:
        raise ValueError(
            f"A table of over {MAX_INLINE_ENTRIES} entries or {MAX_INLINE_BYTES} bytes cannot travel with the plan."
            " Pass joined=True, and on a stream work inside foreachBatch."
        )
    records = json.loads(payload)
    buckets: list[dict] = [{} for _ in range(len(records) // ENTRIES_PER_MAP + 1)]
    for record in records:
        buckets[record["code"] % len(buckets)][record["key"]] = json.loads(
            record["entry"]
        )
    return typed_literal(
        buckets, f"array<map<string,{table.schema['entry'].dataType.simpleString()}>>"
    ), len(buckets)
