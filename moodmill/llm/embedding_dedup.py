"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products with error bounds.

Identical vectors form one equivalence class. Classes are hash-partitioned into blocks, and each pair
of blocks is a tile processed by one task. Within a tile, each unit vector ``u`` is quantized to
``scale * codes`` with int8 codes and L2 quantization ``error``. By the Cauchy-Schwarz inequality, the
dot product of two quantized vectors is within ``error_u + error_v + error_u * error_v`` of their cosine
similarity, so only pairs not pruned by this bound are verified in double precision. Each tile returns
link counts and a spanning forest.

There are no false negatives, but compute cost is quadratic in the number of distinct vectors. Shuffle
disk usage is not: blocks are paired in rounds (``turns``), and each job replicates the vectors for
only a few rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import to_matrix
from moodmill.llm.cluster import shuffle_cleanup, distribute_library
from moodmill.llm.frames import column
from moodmill.llm.grouping import UnionFind
from moodmill.operators.graphs import connected_components
from moodmill.storage.scratch import (
    materialize,
    materialize_result,
    materialize_with_metrics,
    create_scratch_folder,
)

STRIP_ROWS = 1024
VALUES_AT_ONCE = 2**20
# Safety margin that exceeds the total float32 rounding error in computing a bound.
ROUNDING_SLACK = 1e-5

_LINKED = "first long, variant long, links long, root long"
_HAS_DIRECTION = """id IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def embedding_components(
    rows: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 2**22,
    copies_per_job: int = 3,
) -> DataFrame:
    """Group near-duplicate embeddings and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same dimension are linked if their cosine similarity is at least ``threshold``. Each
    connected component is identified by its minimum id, which is marked ``kept``. Vectors that are null,
    empty, all zeros or contain null or non-finite values have no links. Rows with a null id also have no
    links, get a null component and are kept. Duplicate rows are counted once but each appears in the
    output. Rows with the same id share a component. Other columns are ignored.

    Each block holds at most roughly ``block_values`` vector elements. Each job shuffles
    ``copies_per_job`` copies of the vectors, or more if needed to keep all cores busy.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine.")
    distribute_library(rows.sparkSession)
    vector = column(vector_column)
    if dict(rows.dtypes)[vector_column] != "array<float>":
        vector = vector.cast("array<double>")
    vectors = rows.select(
        column(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    labelled = materialize_result(
        rows.sparkSession,
        lambda: _label(vectors, threshold, block_values, copies_per_job),
    )
    is_representative = F.col("id").eqNullSafe(F.col("component"))
    return labelled.select("*", is_representative).toDF(
        id_column, "n_links", "component_id", "kept"
    )


def _label(
    vectors: DataFrame, threshold: float, block_values: int, copies_per_job: int
) -> DataFrame:
    is_valid = F.expr(_HAS_DIRECTION).eqNullSafe(True)
    valid_vectors = vectors.filter(is_valid)
    classes, metrics = materialize_with_metrics(
        valid_vectors.distinct()
        .groupBy("vector")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .withColumn("variant", F.xxhash64("vector")),
        values="sum(size(vector))",
    )
    # Use enough blocks for at least two tiles per core, even on small inputs.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(
        math.ceil((metrics["values"] or 0) / block_values), math.isqrt(4 * cores) + 1
    )
    tile_links = _link_blocks(
        classes,
        blocks,
        max(copies_per_job, math.ceil(4 * cores / blocks) + 1),
        threshold,
    )

    link_counts = tile_links.groupBy("first", "variant").agg(
        F.sum("links").alias("links")
    )
    classes_with_counts = classes.join(
        link_counts, ["first", "variant"], "left"
    ).selectExpr("vector", "first", "zeroifnull(links) + copies - 1 AS n_links")
    members = materialize(
        valid_vectors.join(classes_with_counts, "vector").drop("vector")
    )
    edges = (
        tile_links.select("first", "root")
        .union(members.select("id", "first"))
        .toDF("a", "b")
        .filter("a != b")
    )
    invalid_rows = vectors.filter(~is_valid).selectExpr("id", "0L AS n_links")
    return (
        members.drop("first")
        .union(invalid_rows)
        .join(connected_components(edges).toDF("id", "component"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )


def _link_blocks(
    classes: DataFrame, blocks: int, turns_per_job: int, threshold: float
) -> DataFrame:
    """Return each class's link count and minimum reachable id for every tile in which it has links."""
    spark = classes.sparkSession
    path = f"{create_scratch_folder(spark, 'links')}/rows"
    with shuffle_cleanup(spark):
        for turns in batched(range(blocks), turns_per_job):
            _link_tiles(classes, blocks, turns, threshold).write.parquet(
                path, mode="append", compression="zstd"
            )
    return spark.read.schema(_LINKED).parquet(path)


def _link_tiles(
    classes: DataFrame, blocks: int, turns: Sequence[int], threshold: float
) -> DataFrame:
    """Find links for the consecutive rounds in ``turns``. Round ``t`` pairs block ``i`` with ``(t - i) % blocks``."""
    tile_keys = ["dimensions", "low", "high"]
    return (
        classes.withColumn("own", F.pmod("variant", F.lit(blocks)))
        .withColumn("turn", F.expr(f"explode(sequence({turns[0]}, {turns[-1]}))"))
        .withColumn("other", F.expr(f"pmod(turn - own, {blocks})"))
        .selectExpr(
            "*",
            "size(vector) AS dimensions",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
        )
        .drop("turn", "other")
        .repartition(min(blocks * len(turns), 2**16), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda rows: _link_tile(rows, threshold), _LINKED)
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("first")
    vectors = to_matrix(tile["vector"])
    copies = tile["copies"].to_numpy()
    block_ids = tile["own"].to_numpy()
    block_strips = [
        [
            Strip.of(vectors, rows)
            for rows in np.split(
                block_rows, range(STRIP_ROWS, len(block_rows), STRIP_ROWS)
            )
        ]
        for block_rows in (
            np.flatnonzero(block_ids == block_id) for block_id in np.unique(block_ids)
        )
    ]
    link_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    for left, right in (
        product(*block_strips)
        if len(block_strips) == 2
        else _diagonal_strip_pairs(tile, block_strips[0])
    ):
        for a, b in left.links(right, threshold):
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            union_find.unite(a, b)
    link_columns = {"links": link_counts, "root": tile["first"].take(union_find.roots)}
    return pa.table(
        {"first": tile["first"], "variant": tile["variant"], **link_columns}
    ).filter(link_counts > 0)


def _diagonal_strip_pairs(
    tile: pa.Table, strips: list[Strip]
) -> Iterator[tuple[Strip, Strip]]:
    """Return within-block strip pairs for a diagonal tile, and none for an off-diagonal tile with an empty block."""
    return combinations_with_replacement(
        strips if tile["low"][0] == tile["high"][0] else [], 2
    )


@dataclass(frozen=True)
class Strip:
    """A subset of a tile's ``rows``, stored both in double precision and as int8-quantized unit vectors."""

    rows: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, tile_vectors: np.ndarray, rows: np.ndarray) -> Strip:
        vectors = tile_vectors[rows].astype(np.float64)
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        scales = (np.abs(unit_vectors).max(axis=1, keepdims=True) / 127).astype(
            np.float32
        )
        codes = np.rint(unit_vectors / scales)
        errors = np.linalg.norm(unit_vectors - codes * scales, axis=1) + ROUNDING_SLACK
        return cls(
            rows,
            vectors,
            norms,
            codes.astype(np.int8),
            scales.ravel(),
            errors.astype(np.float32),
        )

    def upper_bounds(self, other: Strip) -> np.ndarray:
        """Return an upper bound on the cosine similarity of every pair."""
        # BLAS has no integer matrix multiply, so use a float type that represents these sums exactly.
        exact_dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        bounds = self.codes.astype(exact_dtype) @ other.codes.astype(exact_dtype).T
        bounds *= self.scales[:, None]
        bounds *= other.scales
        bounds += self.errors[:, None] * (1 + other.errors.max())
        bounds += other.errors
        return bounds

    def links(
        self, other: Strip, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the tile row indices of pairs that meet ``threshold``, once per pair, in bounded batches."""
        a, b = np.divmod(
            np.flatnonzero(self.upper_bounds(other) >= threshold), len(other.rows)
        )
        if other is self:
            a, b = a[a < b], b[a < b]
        batch_size = max(1, VALUES_AT_ONCE // self.vectors.shape[1])
        for start in range(0, len(a), batch_size):
            left = a[start : start + batch_size]
            right = b[start : start + batch_size]
            dot_products = np.einsum(
                "ij,ij->i", self.vectors[left], other.vectors[right]
            )
            is_match = (
                dot_products / (self.norms[left] * other.norms[right]) >= threshold
            )
            yield self.rows[left[is_match]], other.rows[right[is_match]]
