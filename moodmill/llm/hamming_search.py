"""Exact k-nearest-neighbor search over binary codes using incremental multi-index hashing.

Each code is split into ``m`` segments, and each segment is the key of one index. Two codes with a
Hamming distance below ``m * (r + 1)`` must have a segment that differs in at most ``r`` bits, so
probing all indexes up to radius ``r`` finds every such pair (Norouzi, Punjani and Fleet, CVPR 2012).
The radius grows by one per Spark job, and a query is done once its k-th distance is below that bound.

Each index is partitioned into cells by key prefix. A query is replicated only to the cells within
the search radius, and probe keys are generated locally in each cell, so they are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.functions.sql import typed_literal
from moodmill.llm.arrays import concat_ranges, to_matrix
from moodmill.llm.cluster import distribute_library
from moodmill.llm.frames import column
from moodmill.llm.grouping import TILE_KEYS, tiles
from moodmill.operators.ranking import top_k
from moodmill.storage.scratch import (
    materialize,
    materialize_result,
    materialize_with_metrics,
)

MAX_CELL_BITS = 14
PAIR_BATCH_SIZE = 2**19


def sign_code(vector: Column, bits: int) -> Column:
    """Binarize a vector by sign and pack it into 64-bit words, least significant bit first.

    Positive components map to 1. Null, NaN and missing components map to 0, and a null vector returns null.
    """

    def pack_word(offset: int) -> Column:
        components = F.slice(vector, offset + 1, min(64, bits - offset))
        bit_values = F.transform(
            components,
            lambda x, i: F.call_function(
                "shiftleft", ((x > 0) & ~F.isnan(x)).cast("long"), i
            ),
        )
        return F.aggregate(
            F.array_compact(bit_values),
            F.lit(0).cast("long"),
            lambda acc, x: acc.bitwiseOR(x),
        )

    return F.when(vector.isNotNull(), F.array(*map(pack_word, range(0, bits, 64))))


def nearest_codes(
    corpus_df: DataFrame,
    query_df: DataFrame,
    bits: int,
    k: int = 10,
    *,
    id_column: str = "id",
    code_column: str = "code",
    exclude_self: bool = False,
    tile_rows: int = 2**19,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbors as ``query_id``, ``rank``, ``neighbor_id``, ``distance``.

    A code is an array of 64-bit words, of which only the lowest ``bits`` bits are compared. Missing and
    null words are treated as 0. Ties are broken by the smaller id, and ``exclude_self`` skips neighbors
    with the query's own id. Both inputs are deduplicated, rows with a null id or code are dropped, and
    other columns are ignored. A query has fewer than ``k`` results only if the corpus has too few rows.
    """
    if bits < 1 or k < 1:
        raise ValueError("bits and k must be at least 1.")
    distribute_library(corpus_df.sparkSession)
    corpus_df, query_df = (
        df.select(
            column(id_column).cast("long").alias("id"),
            column(code_column).alias("code"),
        ).dropna()
        for df in (corpus_df, query_df)
    )

    def run_search() -> DataFrame:
        # Among rows with the same code, only the k + 1 smallest ids can appear in any result.
        deduped_df, metrics = materialize_with_metrics(
            top_k(corpus_df.distinct(), ["code"], ["id"], k + 1), size="count(*)"
        )
        parallelism = corpus_df.sparkSession.sparkContext.defaultParallelism
        index = _HammingIndex.sized_for(
            metrics["size"], bits, parallelism, tile_rows, k, exclude_self
        )
        return index.search(
            index.segmented(deduped_df), index.segmented(query_df.distinct())
        )

    return materialize_result(corpus_df.sparkSession, run_search)


@dataclass(frozen=True)
class _HammingIndex:
    widths: tuple[int, ...]
    cell_bits: int
    tile_rows: int
    k: int
    exclude_self: bool

    @classmethod
    def sized_for(
        cls,
        num_rows: int,
        bits: int,
        parallelism: int,
        tile_rows: int,
        k: int,
        exclude_self: bool,
    ) -> _HammingIndex:
        """Create an index with segments of about log2(num_rows) bits, giving roughly one row per key."""
        num_segments = max(
            math.ceil(bits / 32), round(bits / math.log2(max(num_rows, 16)))
        )
        widths = tuple((bits + i) // num_segments for i in range(num_segments))
        target_cells = max(num_rows / tile_rows, parallelism / num_segments, 1)
        cell_bits = min(math.ceil(math.log2(target_cells)), MAX_CELL_BITS, min(widths))
        return cls(widths, cell_bits, tile_rows, k, exclude_self)

    def segmented(self, df: DataFrame) -> DataFrame:
        """Split each code into ``segments`` and initialize ``worst``, the upper bound on a query's distances."""
        key_exprs = []
        for i, width in enumerate(self.widths):
            word_idx, shift = divmod(sum(self.widths[:i]), 64)
            key_expr = (
                f"shiftrightunsigned(coalesce(get(code, {word_idx}), 0L), {shift})"
            )
            if shift + width > 64:
                key_expr += f" | shiftleft(coalesce(get(code, {word_idx + 1}), 0L), {64 - shift})"
            key_exprs.append(f"({key_expr}) & {2**width - 1}L")
        return df.selectExpr(
            "id",
            f"array({', '.join(key_exprs)}) AS segments",
            f"{sum(self.widths)} AS worst",
        )

    def search(self, corpus_df: DataFrame, query_df: DataFrame) -> DataFrame:
        cell_keys = ["segment", "cell"]
        indexed_df = self._cells_near(corpus_df, 0)
        pending_df = materialize(query_df)
        top_k_df = None
        completed_dfs = []
        for radius in range(max(self.widths) + 1):
            matches_df = (
                tiles(
                    self._cells_near(pending_df, radius),
                    indexed_df,
                    cell_keys,
                    self.tile_rows,
                    few_groups=True,
                )
                .groupBy(*cell_keys, *TILE_KEYS)
                .applyInArrow(
                    self._prober(radius),
                    "query_id long, neighbor_id long, distance int",
                )
            )
            candidates_df = (
                matches_df
                if top_k_df is None
                else matches_df.unionByName(top_k_df.drop("rank"))
            )
            top_k_df = materialize(
                top_k(candidates_df, ["query_id"], ["distance", "neighbor_id"], self.k)
            )
            kth_distance_df = top_k_df.filter(f"rank = {self.k}").selectExpr(
                "query_id AS id", "distance AS worst"
            )
            bounded_df = (
                pending_df.drop("worst")
                .join(kth_distance_df, "id", "left")
                .fillna({"worst": sum(self.widths)})
            )
            pending_df, pending_metrics = materialize_with_metrics(
                bounded_df.filter(f"worst >= {len(self.widths) * (radius + 1)}"),
                queries="count(*)",
            )
            if not pending_metrics["queries"]:
                break
            pending_ids_df = pending_df.selectExpr("id AS query_id")
            completed_dfs.append(top_k_df.join(pending_ids_df, "query_id", "left_anti"))
            top_k_df = top_k_df.join(pending_ids_df, "query_id", "left_semi")
        result_df = reduce(DataFrame.unionByName, completed_dfs, top_k_df)
        return result_df.select("query_id", "rank", "neighbor_id", "distance")

    def _cells_near(self, df: DataFrame, radius: int) -> DataFrame:
        """Replicate each row to every cell, in every index, that could contain a key within ``radius``."""
        flip_masks = [
            int(mask)
            for ones in range(radius + 1)
            for mask in _masks_with_popcount(self.cell_bits, ones)
        ]
        shifts = typed_literal(
            [width - self.cell_bits for width in self.widths], "array<int>"
        )
        return (
            df.selectExpr("*", "posexplode(segments) AS (segment, key)")
            .selectExpr(
                "*", f"explode({typed_literal(flip_masks, 'array<int>')}) AS flip"
            )
            .selectExpr(
                *df.columns,
                "segment",
                f"shiftright(key, {shifts}[segment]) ^ flip AS cell",
                "1 AS weight",
            )
        )

    def _prober(self, radius: int) -> Callable[[pa.Table], pa.Table]:
        return lambda tile: pa.concat_tables(self._probe(tile, radius))

    def _probe(self, tile: pa.Table, radius: int) -> Iterator[pa.Table]:
        """Yield each query's top-k matches among rows whose segment key differs in exactly ``radius`` bits."""
        segment = tile["segment"][0].as_py()
        cell = tile["cell"][0].as_py()
        ids = tile["id"].to_numpy()
        codes = to_matrix(tile["segments"])
        is_query = tile["is_left"].to_numpy()
        query_idx = np.flatnonzero(is_query)
        corpus_idx = np.flatnonzero(~is_query)
        corpus_idx = corpus_idx[np.argsort(codes[corpus_idx, segment])]
        keys, offsets, counts = np.unique(
            codes[corpus_idx, segment], return_index=True, return_counts=True
        )
        verify = partial(self._verify, ids, codes, tile["worst"].to_numpy(), segment)
        yield verify(query_idx[:0], corpus_idx[:0])

        suffix_bits = self.widths[segment] - self.cell_bits
        prefix_dists = np.bitwise_count(codes[query_idx, segment] >> suffix_bits ^ cell)
        for prefix_dist in np.unique(prefix_dists).tolist():
            group = query_idx[prefix_dists == prefix_dist]
            num_probes = math.comb(suffix_bits, radius - prefix_dist)
            batch_size = max(
                1,
                PAIR_BATCH_SIZE
                // max(1, min(num_probes * int(counts.max()), len(corpus_idx))),
            )
            for batch in np.split(group, range(batch_size, len(group), batch_size)):
                query_keys = codes[batch, segment, None]
                if num_probes < len(keys):
                    probe_keys = (
                        cell << suffix_bits | query_keys % 2**suffix_bits
                    ) ^ _masks_with_popcount(suffix_bits, radius - prefix_dist)
                    key_pos = np.searchsorted(keys, probe_keys) % len(keys)
                    batch_pos, probe_pos = np.nonzero(keys[key_pos] == probe_keys)
                    hits = key_pos[batch_pos, probe_pos]
                else:
                    batch_pos, hits = np.nonzero(
                        np.bitwise_count(query_keys ^ keys) == radius
                    )
                yield verify(
                    np.repeat(batch[batch_pos], counts[hits]),
                    corpus_idx[concat_ranges(offsets[hits], counts[hits])],
                )

    def _verify(
        self,
        ids: np.ndarray,
        codes: np.ndarray,
        max_distances: np.ndarray,
        segment: int,
        query_idx: np.ndarray,
        corpus_idx: np.ndarray,
    ) -> pa.Table:
        """Return each query's top k by full Hamming distance. To deduplicate, only a pair's first closest segment emits it."""
        segment_distances = np.bitwise_count(codes[query_idx] ^ codes[corpus_idx])
        distances = segment_distances.sum(axis=1, dtype=np.int32)
        is_valid = (segment_distances.argmin(axis=1) == segment) & (
            distances <= max_distances[query_idx]
        )
        if self.exclude_self:
            is_valid &= ids[query_idx] != ids[corpus_idx]
        query_ids = ids[query_idx[is_valid]]
        neighbor_ids = ids[corpus_idx[is_valid]]
        distances = distances[is_valid]
        order = np.lexsort((neighbor_ids, distances, query_ids))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < self.k
        ]
        return pa.table(
            {
                "query_id": query_ids[top_idx],
                "neighbor_id": neighbor_ids[top_idx],
                "distance": distances[top_idx],
            }
        )


@lru_cache(maxsize=16)
def _masks_with_popcount(bits: int, ones: int) -> np.ndarray:
    """Return all bitmasks of width ``bits`` with exactly ``ones`` bits set."""
    return np.fromiter(
        map(sum, combinations([1 << i for i in range(bits)], ones)), np.int64
    )
