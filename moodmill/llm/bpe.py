"""Byte-level BPE encoding using a precompiled lexicon of the corpus's frequent words.

Spark counts words across the corpus. The most frequent are compiled with their token ids into a
finite-state transducer, which every executor memory-maps. Other words fall back to merging by rank,
so the token ids match the tokenizers library regardless of the lexicon's contents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.arrays import TextBatch, lengths_to_offsets, concat_ranges, to_lists
from moodmill.llm.byte_level import Vocabulary
from moodmill.llm.cluster import distribute_file, distribute_library
from moodmill.llm.frames import column, valid_text
from moodmill.llm.transducer import MAX_WORD_BYTES, Transducer
from moodmill.storage.scratch import materialize, scratch_scope

ENCODE_BATCH_BYTES = 2**20
COUNT_BATCH_BYTES = 2**24


@dataclass(frozen=True)
class BpeCodec:
    """Encodes and decodes columns without a shuffle. Only valid in the Spark application that compiled it."""

    merger: BpeMerger
    lexicon_file: str

    @classmethod
    def compile(
        cls,
        corpus: DataFrame,
        tokenizer_file: str,
        text_column: str = "text",
        lexicon_words: int = 2**16,
    ) -> BpeCodec:
        """Compile the ``lexicon_words`` most frequent short words, breaking ties by ascending byte order."""
        spark = corpus.sparkSession
        distribute_library(spark)
        merger = BpeMerger(Vocabulary.load(tokenizer_file))
        counts = count_words(
            corpus.select(valid_text(text_column).alias("text")), merger.vocabulary
        )
        top_words = _get_most_frequent_words(
            counts.where(F.length("word") <= MAX_WORD_BYTES), lexicon_words
        )
        ids = to_lists(*merger.encode(TextBatch.of(top_words), Transducer.compile({})))
        lexicon = Transducer.compile(
            dict(zip(top_words.to_pylist(), map(tuple, ids.to_pylist())))
        )
        return cls(merger, distribute_file(spark, "lexicon.fst", lexicon.to_bytes()))

    def encode(
        self, df: DataFrame, text_column: str = "text", into: str = "ids"
    ) -> DataFrame:
        """Add or replace column ``into`` with each text's untruncated token ids (empty for null or empty text).

        Special tokens are not added, but any that appear in the text are encoded as their ids.
        """
        broadcast_codec = df.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for _, chunk in TextBatch.of(texts).split(ENCODE_BATCH_BYTES):
                    yield broadcast_codec.value._encode(chunk)

        # Mark the UDF nondeterministic, or Spark would inline it at every reference and encode repeatedly.
        return df.withColumn(
            into, bpe_encode.asNondeterministic()(valid_text(text_column))
        )

    def decode(
        self, df: DataFrame, ids_column: str = "ids", into: str = "text"
    ) -> DataFrame:
        """Add or replace column ``into`` with the decoded text, including special tokens.

        Null lists decode to empty strings, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        broadcast_tokens = df.sparkSession.sparkContext.broadcast(
            self.merger.vocabulary.tokens
        )

        @F.arrow_udf("string")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                (_decode_ids(broadcast_tokens.value, ids.values) for ids in id_lists),
                pa.string(),
            )

        return df.withColumn(into, bpe_decode(column(ids_column)))

    @cached_property
    def _lexicon(self) -> Transducer:
        return Transducer.memory_map(SparkFiles.get(self.lexicon_file))

    def _encode(self, texts: TextBatch) -> pa.Array:
        words, word_offsets = self.merger.vocabulary.split(texts)
        ids, id_offsets = self.merger.encode(words, self._lexicon)
        return to_lists(ids, id_offsets[word_offsets])


def count_words(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``count`` of each ``word`` in column ``text``, pre-aggregating batches before the shuffle."""
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)

    def count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in TextBatch.of(batch["text"]).split(COUNT_BATCH_BYTES):
                words = pa.chunked_array(
                    [
                        vocab_bc.value.split(chunk)[0].to_arrow()
                        for _, chunk in texts.split()
                    ]
                )
                distinct_words, counts = words.value_counts().flatten()
                yield pa.record_batch(
                    {"word": distinct_words.cast(pa.binary()), "count": counts}
                )

    partial_counts = df.mapInArrow(count_in_batches, "word binary, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.ChunkedArray:
    """Return the top ``limit`` words, prefiltering by a histogram cutoff to avoid collecting each task's top-k."""
    with scratch_scope():
        counts = materialize(counts)
        histogram = (
            counts.groupBy("count")
            .agg(F.count("*").alias("words"))
            .orderBy(F.desc("count"))
        )
        frequencies, n_words = (
            values.to_numpy() for values in histogram.limit(limit).toArrow().columns
        )
        min_count = frequencies[np.cumsum(n_words) >= limit].max(initial=0)
        return (
            counts.where(f"count >= {min_count}")
            .orderBy(F.desc("count"), "word")
            .limit(limit)
            .toArrow()["word"]
        )


class BpeMerger:
    """Exact BPE: merges the lowest-ranked adjacent pair first, taking the leftmost on ties."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        left, right, self._merged = vocabulary.merges.T
        self._pairs = pd.Index(left.astype(np.int64) << 32 | right)

    def encode(
        self, words: TextBatch, lexicon: Transducer
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all words and their per-word offsets."""
        ids = np.empty(len(words.data), np.int32)
        counts = lexicon.transduce(words, ids)
        starts = words.bounds[:-1]
        lengths = np.diff(words.bounds)
        for token, token_id in self.vocabulary.added.items():
            matches = pc.indices_nonzero(pc.equal(words.to_arrow(), token)).to_numpy()
            ids[starts[matches]], counts[matches] = token_id, 1
        for word in np.flatnonzero((counts == 0) & (lengths > MAX_WORD_BYTES)):
            merged = self._merge_long(
                words.data[starts[word] : starts[word] + lengths[word]]
            )
            ids[starts[word] : starts[word] + len(merged)], counts[word] = merged, len(
                merged
            )
        for finished, symbols in self._merge_short(words, np.flatnonzero(counts == 0)):
            (
                ids[starts[finished, None] + np.arange(symbols.shape[1])],
                counts[finished],
            ) = (symbols, symbols.shape[1])
        return ids.take(concat_ranges(starts, counts)), lengths_to_offsets(counts)

    def _merge_short(
        self, words: TextBatch, pending: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words in matrices grouped by symbol count. Each merge moves a word to the next narrower matrix."""
        lengths = words.bounds[pending + 1] - words.bounds[pending]
        max_len = lengths.max(initial=1)
        active = pending[:0]
        symbols = np.empty((0, max_len), np.int32)
        ranks = np.empty((0, max_len - 1), np.uint32)
        for width in range(max_len, 0, -1):
            new_words = pending[lengths == width]
            new_symbols = self.vocabulary.byte_ids[
                words.data[words.bounds[new_words, None] + np.arange(width)]
            ]
            active = np.concatenate([active, new_words])
            symbols = np.vstack([symbols, new_symbols])
            if width == 1:
                break
            ranks = np.vstack(
                [ranks, self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])]
            )
            pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(pos)), pos] < len(self._merged)
            yield active[~can_merge], symbols[~can_merge]

            active = active[can_merge]
            symbols = symbols[can_merge]
            ranks = ranks[can_merge]
            pos = pos[can_merge]
            rows = np.arange(len(pos))
            keep_mask = np.arange(width) != pos[:, None]
            symbols[rows, pos + 1] = self._merged[ranks[rows, pos]]
            symbols = symbols[keep_mask].reshape(len(pos), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(pos), width - 2)
            for pair in (pos - 1, pos):
                rows = np.flatnonzero((pair >= 0) & (pair < width - 2))
                ranks[rows, pair[rows]] = self._ranks(
                    symbols[rows, pair[rows]], symbols[rows, pair[rows] + 1]
                )
        yield active, symbols

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Pairs with no merge rule get -1, which wraps to the maximum uint32."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {
            (left, right): rank
            for rank, (left, right, _) in enumerate(self.vocabulary.merges.tolist())
        }

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Merge a word of any length in O(n log n) using a linked list and a heap of candidate pairs."""
        symbols = [*self.vocabulary.byte_ids[word].tolist(), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap: list[tuple[int, int]] = []

        def get_rank(pos: int) -> int | None:
            return (
                None
                if pos < 0
                else self._rank_of.get((symbols[pos], symbols[next_pos[pos]]))
            )

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(*range(len(word)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos] = int(self._merged[rank]), None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidates(prev_pos[pos], pos)
        return [symbol for symbol in symbols if symbol is not None]


def _decode_ids(tokens: pa.Array, ids: pa.Array | None) -> str:
    if ids is None:
        return ""
    non_null_ids = ids.drop_null().to_numpy()
    valid_ids = non_null_ids[(non_null_ids >= 0) & (non_null_ids < len(tokens))]
    return TextBatch.of(tokens.take(valid_ids)).data.tobytes().decode(errors="replace")
