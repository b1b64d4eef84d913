"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, with whitespace runs collapsed to a single space. A
chunk ends after each word with the minimum hash in a window of ``chunk_words`` words. Boundaries
thus depend only on local content: an insertion does not shift boundaries elsewhere, and no chunk is
longer than ``chunk_words`` words.

Short chunks repeat by chance in a large corpus, so each chunk's digest also covers enough following
chunks to reach the minimum match length. If a digest has occurred before, all the chunks it covers
are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodmill.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBatch,
    lengths_to_offsets,
    mix,
    parent_indices,
)
from moodmill.llm.cluster import shuffle_cleanup, distribute_library
from moodmill.llm.frames import column, pack_row, unpack_row
from moodmill.storage.scratch import materialize

GEAR_BITS = 16
# Maximum number of words before a gear hash no longer depends on the preceding text.
WARM_UP_WORDS = GEAR_BITS // 2

_GEAR_TABLE = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint16
)
_DIGEST_DTYPE = np.dtype([("high", "<i8"), ("low", "<i4"), ("unused", "<i4")])
_CHUNK_SCHEMA = (
    "high long, low int, id long, variant int, start int, end int, repeats boolean"
)

# Spans sorted by start are also sorted by end, so gaps can only occur between adjacent spans.
_MERGED_SPANS = """zip_with(
    filter(spans, (span, i) -> i = 0 OR span.start > spans[i - 1].end),
    filter(spans, (span, i) -> i = size(spans) - 1 OR span.end < spans[i + 1].start),
    (opening, closing) -> named_struct('start', opening.start, 'end', closing.end))"""
_TEXT_BETWEEN_SPANS = """array_join(zip_with(
    array_prepend(spans.end, 0), array_append(spans.start, length(bytes)),
    (start, end) -> string(substring(bytes, start + 1, end - start))), '')"""


@dataclass(frozen=True)
class RepeatedPassageDetector:
    """Finds every passage of ``passage_words`` words that duplicates an earlier one.

    Occurrences are ordered by document id, then by position, and the first is kept. Only whole chunks
    are removed, so a few words remain at each end of a duplicate. Text is only ever removed from
    within a word-for-word duplicate of at least :attr:`match_words` words.
    """

    passage_words: int = 50
    chunk_words: int = 10

    def __post_init__(self) -> None:
        if min(self.chunk_words, self.match_words) < 1:
            raise ValueError("Chunks are too long to find passages of this length.")

    @property
    def match_words(self) -> int:
        """Minimum word count between the first and last chunk boundaries that two occurrences must share."""
        return self.passage_words - WARM_UP_WORDS - 2 * (self.chunk_words - 1)

    def remove(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        spans_column: str | None = "removed_spans",
    ) -> DataFrame:
        """Remove duplicate passages from every row and record the removed UTF-8 byte ranges in ``spans_column``.

        Null, empty and short texts are unchanged, as are rows with a null id. Rows with the same id
        and text count as one document, but each gets an output row; different texts with the same id
        are ordered by hash. An existing ``spans_column`` is overwritten, and other columns pass through.
        """
        distribute_library(docs.sparkSession)
        text = column(text_column).cast("string")
        keys = {"id": column(id_column).cast("long"), "variant": F.hash(text)}
        texts = docs.select(
            *(value.alias(name) for name, value in keys.items()), text.alias("text")
        ).dropna()

        digest_window = Window.partitionBy("high", "low").orderBy(
            "id", "variant", "start"
        )
        spans = (
            texts.mapInArrow(self._chunk_batches, _CHUNK_SCHEMA)
            .withColumn("later", F.rank().over(digest_window) > 1)
            .filter("repeats OR later")
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
            .withColumn("spans", F.expr(_MERGED_SPANS))
        )
        with shuffle_cleanup(docs.sparkSession):
            spans = materialize(spans)

        original_text = F.col("row")[text_column].cast("string")
        # The spans grow with the corpus, so never broadcast them, even if they compress well.
        with_spans = pack_row(docs, **keys).join(
            spans.hint("merge"), list(keys), "left"
        )
        with_spans = with_spans.withColumn("bytes", original_text.cast("binary"))
        deduplicated_text = F.when(F.col("spans").isNull(), original_text).otherwise(
            F.expr(_TEXT_BETWEEN_SPANS)
        )
        extra_columns = (
            {spans_column: F.coalesce("spans", F.array())} if spans_column else {}
        )
        return unpack_row(with_spans, {text_column: deduplicated_text, **extra_columns})

    def chunks(
        self, texts: TextBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, covered byte range and digest of each chunk followed by enough words to match."""
        in_words = texts.in_words()
        starts, ends, word_bounds = texts.runs(in_words)
        rows = parent_indices(word_bounds)
        normalized = TextBatch(
            np.insert(texts.data[in_words], np.cumsum(ends - starts), ord(" ")),
            lengths_to_offsets(ends - starts + 1),
        )
        hashes = gear_hashes(normalized.data)[normalized.bounds[1:] - 1]
        # At the start of a text, the hash still depends on bytes from the previous text in the batch.
        hashes[
            normalized.bounds[1:] - normalized.bounds[word_bounds][rows] < GEAR_BITS
        ] = np.iinfo(hashes.dtype).max

        is_boundary = np.zeros(len(starts) + 1, bool)
        is_boundary[word_bounds] = is_boundary[
            _sliding_window_argmin(hashes, rows, self.chunk_words) + 1
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        start_words = boundaries[:-1][
            boundaries[:-1] + self.match_words <= word_bounds[rows[boundaries[:-1]] + 1]
        ]
        end_words = boundaries[
            np.searchsorted(boundaries, start_words + self.match_words)
        ]
        rows = rows[start_words]

        content = normalized.data.tobytes()
        spans = map(
            slice,
            normalized.bounds[start_words].tolist(),
            normalized.bounds[end_words].tolist(),
        )
        digests = np.frombuffer(
            b"".join([xxhash.xxh3_128_digest(content[span]) for span in spans]),
            _DIGEST_DTYPE,
        )
        end_offsets = np.minimum(
            np.append(starts, len(texts.data))[end_words], texts.bounds[rows + 1]
        )
        return (
            rows,
            starts[start_words] - texts.bounds[rows],
            end_offsets - texts.bounds[rows],
            digests,
        )

    def _chunk_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield chunk records, using each digest as a shuffle key only once per batch to avoid hot keys.

        Later occurrences in the batch are known duplicates, so they are flagged as ``repeats`` and salted.
        """
        for batch in batches:
            keys = np.stack(
                [batch["id"].to_numpy(), batch["variant"].to_numpy()], axis=1
            )
            keys, unique_indices = np.unique(keys, axis=0, return_index=True)
            results = []
            for row_slice, sub_batch in TextBatch.of(
                batch["text"].take(unique_indices)
            ).split():
                rows, *chunks = self.chunks(sub_batch)
                results.append((rows + row_slice.start, *chunks))
            rows, starts, ends, digests = map(np.concatenate, zip(*results))

            digest_bytes = TextBatch(
                digests.view(np.uint8),
                np.arange(len(digests) + 1) * _DIGEST_DTYPE.itemsize,
            )
            max_code_seen = np.maximum.accumulate(
                digest_bytes.to_arrow().dictionary_encode().indices.to_numpy()
            )
            is_duplicate = np.diff(max_code_seen, prepend=-1) == 0
            salted_keys = mix(
                mix(keys[rows, 0].view(np.uint64) + GOLDEN_RATIO_64)
                + starts.view(np.uint64)
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "high": np.where(is_duplicate, salted_keys, digests["high"]),
                    "low": digests["low"].copy(),
                    "id": keys[rows, 0],
                    "variant": keys[rows, 1].astype(np.int32),
                    "start": starts.astype(np.int32),
                    "end": ends.astype(np.int32),
                    "repeats": is_duplicate,
                }
            )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, vectorized by doubling the window size."""
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def _sliding_window_argmin(
    values: np.ndarray, rows: np.ndarray, width: int
) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` values that lies within one row."""
    minimums = values.astype(np.int64) << 32 | np.arange(len(values))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minimums = np.minimum(minimums[:-step], minimums[step:])
        current_width = current_width + step
    return minimums[rows[: len(minimums)] == rows[width - 1 :]] & 0xFFFFFFFF
