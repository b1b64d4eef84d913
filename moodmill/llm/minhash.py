"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. A single pass computes each document's shingle set digest and the band keys of its signature.
   Documents with identical sets collapse to one representative, so exact duplicates add no work.
2. Each LSH bucket is identified by its minimum document id, the pivot. Buckets with the same pivot
   form a candidate group, so two documents that share a bucket always share a group.
3. Each group is verified in small blocks that all include the pivot. A task compares the full
   shingle sets in its block and returns a spanning forest rather than all matching pairs. A group
   of near-duplicates of any size needs only this linear pass.
4. If a multi-block group still has several components, the members outside its largest component
   are compared with all members in size-bounded tiles. If they would exceed one tile (e.g. pages
   that share only a template), members that provably have no match are pruned first by counting
   the shingles exclusive to each document. Pruning never drops a possible match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBatch,
    lengths_to_offsets,
    hash_spans,
    mix,
    parent_indices,
    concat_ranges,
    to_lists,
)
from moodmill.llm.cluster import distribute_library
from moodmill.llm.frames import column, pack_row, unpack_row
from moodmill.llm.grouping import TILE_KEYS, UnionFind, tiles
from moodmill.operators.graphs import connected_components
from moodmill.operators.ranking import top_k
from moodmill.storage.scratch import (
    materialize,
    materialize_result,
    materialize_with_metrics,
)

# For block sizing, a document has a weight of 1, plus 1 per this many bytes.
BYTES_PER_WEIGHT = 8192
SKETCHED_BYTES_AT_ONCE = 2**21
SHINGLES_AT_ONCE = 2048
FEW_HOLDERS = 16

_SKETCH = "id long, n_shingles long, weight int, digest binary, bands array<long>"


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Every match is verified exactly; with the default
    bands, the false negative rate for a pair with similarity 0.8 is about 5 in 100 million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 4
    block_documents: int = 128
    tile_documents: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and shingles and bands cannot be empty."
            )

    @property
    def _least(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def components(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for every input row.

        Each component is identified by its minimum id, and that document is kept. Texts that are
        null or have no words never match. Rows with the same id count as one document, but each
        gets an output row. Rows with a null id never match, have a null component and are kept.
        Other columns are ignored, and empty input produces empty output.
        """
        distribute_library(docs.sparkSession)
        texts = docs.select(
            column(id_column).cast("long").alias("id"),
            column(text_column).alias("text"),
        )
        labelled = materialize_result(docs.sparkSession, lambda: self._label(texts))
        is_representative = F.col("id").eqNullSafe(F.col("component"))
        return labelled.select("id", "n_shingles", "component", is_representative).toDF(
            id_column, "n_shingles", "component_id", "kept"
        )

    def drop(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the documents that :meth:`components` keeps, unchanged. Duplicate rows are kept once."""
        components = self.components(docs, id_column, text_column).toDF(
            "id", "size", "component", "kept"
        )
        rows = pack_row(
            docs,
            id=column(id_column).cast("long"),
            hash=F.xxhash64(column(text_column)),
        )
        # Partition rows with a null id by text hash, or they would all land in one task.
        rows = rows.withColumn("place", F.coalesce("id", "hash"))
        is_duplicate = (F.col("place") == F.col("loser")) & F.col("id").isNotNull()
        deduplicated = rows.join(
            components.filter("NOT kept").selectExpr("id AS loser").hint("merge"),
            is_duplicate,
            "left_anti",
        )
        return unpack_row(top_k(deduplicated, ["place", "hash"], ["id"], 1))

    def _label(self, texts: DataFrame) -> DataFrame:
        sketches = materialize(texts.mapInArrow(self._sketch, _SKETCH))
        valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
        exact_duplicates = materialize(
            _with_pivots(valid_sketches.select("id", "digest"), "digest").filter(
                "id != pivot"
            )
        )
        representatives = _shuffle_join(
            valid_sketches, exact_duplicates, ["id", "digest"], "left_anti"
        )

        members = materialize(self._groups(representatives))
        candidates = materialize(
            _shuffle_join(texts, members.select("id"), ["id"], "left_semi")
        )
        blocks = members.withColumn(
            "block",
            F.expr(
                "explode(IF(id = pivot, sequence(0, blocks - 1), array(pmod(hash(id), blocks))))"
            ),
        )
        edges = self._verify(
            blocks.withColumn("component", F.col("id")), candidates, ["pivot", "block"]
        )
        labels = materialize(
            connected_components(edges.union(exact_duplicates.drop("digest"))).toDF(
                "id", "component"
            )
        )

        labelled = _with_components(sketches.select("id", "n_shingles"), labels)
        split_groups = materialize(
            _with_components(members.filter("blocks > 1").drop("blocks"), labels)
        )
        unresolved, metrics = materialize_with_metrics(
            _exclude_largest_component(split_groups), weight="sum(weight)"
        )
        if not metrics["weight"]:
            return labelled
        if metrics["weight"] > self.tile_documents:
            unmatchable = materialize(
                self._loners(
                    self._crowded(split_groups, unresolved), valid_sketches, candidates
                )
            )
            unresolved, split_groups = (
                _shuffle_join(df, unmatchable, ["pivot", "id"], "left_anti")
                for df in (unresolved, split_groups)
            )
        tiled_members = materialize(
            tiles(unresolved, split_groups, ["pivot"], self.tile_documents)
        )
        merges = connected_components(
            self._verify(tiled_members, candidates, ["pivot", *TILE_KEYS])
        )
        return labelled.join(
            merges.toDF("component", "merged"), "component", "left"
        ).selectExpr("id", "n_shingles", "coalesce(merged, component) AS component")

    def _groups(self, representatives: DataFrame) -> DataFrame:
        """Return the members of each ``pivot``'s candidate group and the number of ``blocks`` it needs."""
        bucket_entries = representatives.select(
            "id", "weight", F.explode("bands").alias("bucket")
        )
        members = materialize(
            _with_pivots(bucket_entries, "bucket")
            .select("pivot", "id", "weight")
            .distinct()
        )
        n_blocks = F.ceil(F.sum("weight") / self.block_documents).cast("int")
        # A group of a few long texts needs at most one block per non-pivot member.
        block_counts = members.groupBy("pivot").agg(
            F.least(n_blocks, F.count("*") - 1).cast("int").alias("blocks")
        )
        return members.join(materialize(block_counts), "pivot")

    def _crowded(self, members: DataFrame, unresolved: DataFrame) -> DataFrame:
        """Return all members of the groups whose ``unresolved`` members exceed one tile."""
        overflow_flags = unresolved.groupBy("pivot").agg(
            (F.sum("weight") > self.tile_documents).alias("overflows")
        )
        return materialize(
            members.join(
                materialize(overflow_flags.filter("overflows")), "pivot", "left_semi"
            )
        )

    def _loners(
        self, members: DataFrame, sketches: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return the members that cannot match any other document in their group.

        ``own`` counts the shingles exclusive to a document, which add to every union but to no
        intersection. Its similarity is therefore at most ``(size - own) / (size + least_own)``,
        where ``least_own`` is the minimum ``own`` in the group.
        """
        sketches, texts = (
            _shuffle_join(df, members.select("id"), ["id"], "left_semi")
            for df in (sketches, texts)
        )
        exclusive_counts = (
            texts.mapInArrow(self._holders, "shingle long, id long")
            .groupBy("shingle")
            .agg(F.expr("IF(count(*) = 1, min(id), NULL) AS id"))
            .dropna()
            .groupBy("id")
            .count()
        )
        # If an id has several texts, its count cannot be attributed to any one of them.
        doc_stats = (
            _shuffle_join(sketches, exclusive_counts, ["id"], "left")
            .groupBy("id")
            .agg(
                F.max("n_shingles").alias("size"),
                F.expr("IF(count(*) = 1, zeroifnull(max(count)), 0) AS own"),
            )
        )
        doc_stats = materialize(
            _shuffle_join(members.select("pivot", "id"), doc_stats, ["id"])
        )
        group_minimums = materialize(
            doc_stats.groupBy("pivot").agg(F.min("own").alias("least_own"))
        )
        below_threshold = f"{self._least.denominator} * (size - own) < {self._least.numerator} * (size + least_own)"
        return (
            doc_stats.join(group_minimums, "pivot")
            .filter(below_threshold)
            .select("pivot", "id")
        )

    def _holders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each sub-batch's distinct shingles with their document id, or null if shared by several texts."""
        for batch in batches:
            for row_slice, sub_batch in TextBatch.of(batch["text"]).split(
                SKETCHED_BYTES_AT_ONCE
            ):
                shingle_sets = self._hashed_sets(sub_batch)
                ids = np.repeat(
                    batch["id"][row_slice].to_numpy(),
                    [len(hashes) for hashes in shingle_sets],
                )
                shingles, first_indices, doc_freqs = np.unique(
                    np.concatenate(shingle_sets), return_index=True, return_counts=True
                )
                exclusive_ids = pa.array(ids[first_indices], mask=doc_freqs > 1)
                yield pa.record_batch(
                    {"shingle": shingles.view(np.int64), "id": exclusive_ids}
                )

    def _verify(
        self, assignments: DataFrame, texts: DataFrame, block_keys: list[str]
    ) -> DataFrame:
        rows = _shuffle_join(assignments, texts, ["id"]).select(
            *block_keys, "component", "text"
        )
        return rows.groupBy(*block_keys).applyInArrow(
            lambda rows: self._forest(rows), "a long, b long"
        )

    def _sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, sub_batch in TextBatch.of(batch["text"]).split(
                SKETCHED_BYTES_AT_ONCE
            ):
                shingle_sets = self._hashed_sets(sub_batch)
                sizes = np.array([len(hashes) for hashes in shingle_sets])
                signatures = super_min_hash(
                    np.concatenate(shingle_sets), sizes, self.bands * self.rows_per_band
                )
                band_keys = np.arange(self.bands, dtype=np.uint64)
                for values in np.hsplit(signatures, self.rows_per_band):
                    band_keys = mix(band_keys * GOLDEN_RATIO_64 + values)
                yield pa.record_batch(
                    {
                        "id": batch["id"][row_slice],
                        "n_shingles": sizes,
                        "weight": (
                            1 + np.diff(sub_batch.bounds) // BYTES_PER_WEIGHT
                        ).astype(np.int32),
                        "digest": [
                            xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                        ],
                        "bands": to_lists(
                            band_keys.view(np.int64).ravel(),
                            np.arange(len(shingle_sets) + 1) * self.bands,
                        ),
                    }
                )

    def _hashed_sets(self, texts: TextBatch) -> list[np.ndarray]:
        starts, ends, word_bounds = texts.runs(texts.in_words())
        words, bounds = self._shingles(
            hash_spans(_ascii_lowercase(texts.data), starts, ends), word_bounds
        )
        hashes = np.zeros(bounds[-1], np.uint64)
        for word in words:
            hashes = mix(hashes + word)
        return [
            _sorted_unique(doc_hashes) for doc_hashes in np.split(hashes, bounds[1:-1])
        ]

    def _shingles(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return one word array per shingle position (0 past a text's end) and each text's shingle offsets."""
        lengths = np.diff(bounds)
        padding = self.shingle_words - 1
        padded = np.insert(words, np.repeat(bounds[1:], padding), 0)
        counts = np.maximum(lengths - padding, lengths > 0)
        starts = concat_ranges(bounds[:-1] + padding * np.arange(len(lengths)), counts)
        return [
            padded[position:][starts] for position in range(self.shingle_words)
        ], lengths_to_offsets(counts)

    def _forest(self, block: pa.Table) -> pa.Table:
        """Return a spanning forest linking each matched component in the block to the smallest reachable one."""
        sizes, intersections = self._overlaps(TextBatch.of(block["text"]))
        threshold = self._least
        components, nodes = np.unique(
            block["component"].to_numpy(), return_inverse=True
        )
        unions = sizes[:, None] + sizes - intersections
        a, b = np.nonzero(
            np.triu(
                (intersections > 0)
                & (
                    threshold.denominator * intersections
                    >= threshold.numerator * unions
                ),
                1,
            )
        )
        union_find = UnionFind(len(components))
        union_find.unite(nodes[a], nodes[b])
        roots = components[union_find.roots]
        return pa.table(
            {"a": components[roots != components], "b": roots[roots != components]}
        )

    def _overlaps(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle set sizes and intersection sizes (upper triangle), comparing words rather than hashes."""
        in_words = texts.in_words()
        starts, ends, word_bounds = texts.runs(in_words)
        word_ids = (
            _factorize(
                TextBatch(
                    _ascii_lowercase(texts.data[in_words]),
                    lengths_to_offsets(ends - starts),
                )
            )
            + 1
        )
        words, bounds = self._shingles(word_ids, word_bounds)
        shingle_bytes = np.stack(words, axis=1).ravel().view(np.uint8)
        shingles = _factorize(
            TextBatch(
                shingle_bytes,
                np.arange(bounds[-1] + 1) * word_ids.itemsize * len(words),
            )
        )
        shingles, rows = np.divmod(
            _sorted_unique(shingles * np.int64(len(texts)) + parent_indices(bounds)),
            len(texts),
        )
        is_frequent = np.bincount(shingles)[shingles] > FEW_HOLDERS
        intersections = np.zeros((len(texts), len(texts)), np.int64)
        _count_rare_shingles(intersections, shingles[~is_frequent], rows[~is_frequent])
        _count_frequent_shingles(
            intersections, shingles[is_frequent], rows[is_frequent]
        )
        return np.bincount(rows, minlength=len(texts)), intersections


def super_min_hash(elements: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Compute one SuperMinHash signature row per set (Ertl, 2017).

    ``elements`` holds the concatenated sets of 64-bit values, and ``sizes`` holds their lengths.

    Each element permutes the slots with its own Fisher-Yates shuffle. Its candidate value for the
    slot of rank ``j`` is ``j`` plus a random fraction, stored in 32.32 fixed point. No element gives
    two slots the same rank, so estimates have lower variance than MinHash. Step ``j`` is vectorized
    over all elements, and a set stops once its slots are full, as later ranks cannot lower a minimum.
    """
    empty_value = np.iinfo(np.uint64).max
    signatures = np.full((len(sizes), length), empty_value)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    permutations = offsets = None
    for rank in range(length):
        elements = elements + GOLDEN_RATIO_64
        random_bits = mix(elements)
        swap_indices = rank + ((random_bits >> 32) * (length - rank) >> 32).view(
            np.int64
        )
        slots = swap_indices
        if rank:
            slots = permutations[offsets + swap_indices]
            permutations[offsets + swap_indices] = permutations[offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            rows * length + slots,
            random_bits & 0xFFFFFFFF | rank << 32,
        )
        is_active = (signatures.max(axis=1) == empty_value)[rows]
        if not is_active.any():
            break
        if rank:
            offsets = offsets[is_active]
        else:
            # Large sets have already filled their slots, so only the remaining elements need permutation state.
            offsets = np.arange(np.count_nonzero(is_active)) * length
            permutations = np.tile(
                np.arange(length, dtype=np.min_scalar_type(length - 1)), len(offsets)
            )
            permutations[offsets + swap_indices[is_active]] = 0
        elements = elements[is_active]
        rows = rows[is_active]
    return signatures


def _count_rare_shingles(
    intersections: np.ndarray, shingles: np.ndarray, rows: np.ndarray
) -> None:
    """Add rare ``shingles`` to ``intersections``. They must be sorted, so ``rows`` sharing one are adjacent."""
    for lag in range(1, FEW_HOLDERS):
        matches = np.flatnonzero(shingles[lag:] == shingles[:-lag])
        if not len(matches):
            return
        np.add.at(
            intersections.ravel(),
            rows[matches] * len(intersections) + rows[matches + lag],
            1,
        )


def _count_frequent_shingles(
    intersections: np.ndarray, shingles: np.ndarray, rows: np.ndarray
) -> None:
    """Add sorted, frequent ``shingles`` to ``intersections`` using incidence matrix products."""
    columns = np.cumsum(np.diff(shingles, prepend=-1) > 0) - 1
    for start in range(0, columns.max(initial=-1) + 1, SHINGLES_AT_ONCE):
        chunk = slice(*np.searchsorted(columns, [start, start + SHINGLES_AT_ONCE]))
        incidence = np.zeros(
            (len(intersections), columns[chunk][-1] - start + 1), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)


def _shuffle_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Use a sort-merge join: both sides grow with the corpus, so broadcast is unsafe even if they compress well."""
    return left.join(right.hint("merge"), keys, how)


def _with_pivots(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is shared by several ids, with the key's minimum id as ``pivot``.

    The pivots are materialized first so that adaptive query execution can split a hot key in the join.
    """
    id_ranges = rows.groupBy(key).agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    return _shuffle_join(
        rows, materialize(id_ranges.filter("pivot < last").drop("last")), [key]
    )


def _exclude_largest_component(members: DataFrame) -> DataFrame:
    largest = (
        members.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(F.max(F.struct("count", "component"))["component"].alias("component"))
    )
    return members.join(materialize(largest), ["pivot", "component"], "left_anti")


def _with_components(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _ascii_lowercase(data: np.ndarray) -> np.ndarray:
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _factorize(strings: TextBatch) -> np.ndarray:
    """Dictionary-encode strings as zero-based integer codes, one per distinct value."""
    return strings.to_arrow().dictionary_encode().indices.to_numpy()
