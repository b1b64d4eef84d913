"""Store a corpus as a single sequence of token ids in entropy-coded blocks.

``<path>/frequencies`` holds the global frequency table, computed over all documents.
``<path>/blocks/shard=<number>`` holds a range of documents; shards are ordered by document id.
A block stores complete, consecutive documents: their ids and lengths, the block's global ``start``
offset, a rANS stream, checkpoints and checksums. Decoding a block requires only the frequency table.
Both folders are Parquet, so Spark's commit protocol covers them and block statistics serve as the index.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from moodmill.llm.arrays import TextBatch, lengths_to_offsets, to_lists
from moodmill.llm.byte_level import Vocabulary
from moodmill.llm.cluster import shuffle_cleanup, distribute_library
from moodmill.llm.frames import column, valid_text
from moodmill.llm.rans import Checkpoint, CorruptBlock, FrequencyTable
from moodmill.storage.scratch import materialize, scratch_scope

WORD_CACHE_SIZE = 500_000

_FREQUENCY_SCHEMA = "token long, frequency long"
_BLOCK_SCHEMA = """shard string, start long, first_id long, last_id long, ids array<long>, lengths array<int>,
    index_crc32 long, stream binary,
    checkpoints array<struct<token int, n_tokens int, word int, states binary, crc32 long>>"""


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the token files under ``path``, on any file system that Spark supports."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_tokens: int = 2**20,
    ) -> None:
        """Tokenise each text without truncation, append ``end_id``, and write the tokens in document id order.

        Null text is treated as empty. Rows with duplicate ids are all written, ordered by text hash,
        and null ids sort last. Other columns are ignored, empty input produces empty files, and
        existing files are never overwritten.
        """
        distribute_library(self.spark)
        encoder = _CachingEncoder(tokenizer_file, end_id)
        texts = docs.select(
            column(id_column).cast("long").alias("id"),
            valid_text(text_column).alias("text"),
        )
        with scratch_scope():
            with shuffle_cleanup(self.spark):
                tokens = materialize(_sort_and_tokenize(texts, encoder))
            table = FrequencyTable.from_counts(
                _count_tokens(tokens, encoder.size, encoder.dtype)
            )
            used_ids = np.flatnonzero(table.frequencies)
            frequency_rows = pa.table(
                {
                    "token": used_ids,
                    "frequency": table.frequencies[used_ids].astype(np.int64),
                }
            )
            self.spark.createDataFrame(frequency_rows).coalesce(1).write.parquet(
                f"{self.path}/frequencies"
            )
            blocks = _encode_blocks(
                _with_global_offsets(tokens), table, encoder.dtype, block_tokens
            )
            writer = blocks.sortWithinPartitions("shard", "start").write.partitionBy(
                "shard"
            )
            writer.parquet(f"{self.path}/blocks", compression="none")

    def read(
        self, id_range: tuple[int, int] | None = None, packed: bool = False
    ) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` and ``ids``. Corrupt blocks fail the job.

        With an inclusive ``id_range``, only the segments containing those documents are decoded.
        ``packed`` returns the ids as bytes (little-endian unsigned 32-bit integers) instead of an array.
        """
        distribute_library(self.spark)
        frequency_rows = (
            self.spark.read.schema(_FREQUENCY_SCHEMA)
            .parquet(f"{self.path}/frequencies")
            .toArrow()
        )
        frequencies = np.bincount(
            frequency_rows["token"].to_numpy(), frequency_rows["frequency"].to_numpy()
        )
        broadcast_table = self.spark.sparkContext.broadcast(FrequencyTable(frequencies))
        blocks = self.spark.read.schema(_BLOCK_SCHEMA).parquet(f"{self.path}/blocks")
        if id_range:
            blocks = blocks.where(
                (F.col("last_id") >= id_range[0]) & (F.col("first_id") <= id_range[1])
            )

        def decode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_struct_array():
                    yield from _decode(
                        block.as_py(), broadcast_table.value, id_range, packed
                    )

        return blocks.mapInArrow(
            decode_blocks,
            f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
        )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids by word on each worker and tokenises only cache misses."""

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        self._vocabulary = Vocabulary.load(tokenizer_file)
        self._tokenizer = Tokenizer.from_file(str(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self.end_id = end_id
        self.size = max(len(self._vocabulary.tokens), end_id + 1)
        self.dtype = np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def encode(self, texts: TextBatch) -> TextBatch:
        """Return the packed token ids of each text, with ``end_id`` appended."""
        words, word_bounds = self._vocabulary.split(texts)
        encoded = words.to_arrow().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        # Frequent words tend to be cached early, so evict the newest entries first.
        while len(self._known) > WORD_CACHE_SIZE:
            self._known.popitem()
        for cache_misses in batched(
            [word for word in distinct if word not in self._known], 256
        ):
            self._learn(cache_misses)
        packed = TextBatch.of(
            pa.array([self._known[word] for word in distinct], pa.binary()).take(
                encoded.indices
            )
        )
        bounds = packed.bounds[word_bounds] // self.dtype.itemsize
        ids = np.insert(packed.data.view(self.dtype), bounds[1:], self.end_id)
        return TextBatch(
            ids.view(np.uint8), (bounds + np.arange(len(bounds))) * self.dtype.itemsize
        )

    def _learn(self, words: tuple[bytes, ...]) -> None:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [[word.decode() for word in words]],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, self.dtype)
        token_bytes = TextBatch.of(self._vocabulary.tokens.take(ids))
        bounds = (
            np.searchsorted(token_bytes.bounds, np.cumsum([0, *map(len, words)]))
            * self.dtype.itemsize
        )
        packed, bounds = ids.tobytes(), bounds.tolist()
        self._known.update(
            zip(words, (packed[start:end] for start, end in zip(bounds, bounds[1:])))
        )


def _sort_and_tokenize(texts: DataFrame, encoder: _CachingEncoder) -> DataFrame:
    """Range-partition and sort documents, and return each one's ``tokens`` and ``offset`` within its ``shard``."""
    broadcast_encoder = texts.sparkSession.sparkContext.broadcast(encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for rows, chunk in TextBatch.of(batch["text"]).split(2**22):
                tokens = broadcast_encoder.value.encode(chunk)
                bounds = (
                    offset + tokens.bounds // broadcast_encoder.value.dtype.itemsize
                )
                offset = bounds[-1]
                columns = {
                    "id": batch["id"][rows],
                    "shard": batch["shard"][rows],
                    "offset": bounds[:-1],
                }
                yield pa.record_batch(
                    {**columns, "length": np.diff(bounds), "tokens": tokens.to_binary()}
                )

    sort_keys = [F.asc_nulls_last("id"), F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_texts.withColumn("shard", F.spark_partition_id()).mapInArrow(
        tokenize, "id long, shard int, offset long, length long, tokens binary"
    )


def _count_tokens(tokens: DataFrame, vocab_size: int, dtype: np.dtype) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for _, chunk in TextBatch.of(batch["tokens"]).split():
                counts += np.bincount(chunk.data.view(dtype), minlength=vocab_size)
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    counts = tokens.select("tokens").mapInArrow(
        count_partition, "token long, count long"
    )
    ids, totals = (
        values.to_numpy()
        for values in counts.groupBy("token").sum("count").toArrow().columns
    )
    return np.bincount(ids, totals, vocab_size).astype(np.int64)


def _with_global_offsets(tokens: DataFrame) -> DataFrame:
    """Convert shard-local offsets to global offsets by adding one base offset per shuffle partition."""
    sizes = (
        tokens.groupBy("shard")
        .agg(F.sum("length").alias("size"))
        .toArrow()
        .sort_by("shard")
    )
    base_offsets = pa.table(
        {
            "shard": sizes["shard"],
            "before": lengths_to_offsets(sizes["size"].to_numpy())[:-1],
        }
    )
    joined = tokens.join(
        F.broadcast(tokens.sparkSession.createDataFrame(base_offsets)), "shard"
    )
    return joined.selectExpr(
        "id", "shard", "before + offset AS start", "length", "tokens"
    )


def _encode_blocks(
    tokens: DataFrame, table: FrequencyTable, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    broadcast_table = tokens.sparkSession.sparkContext.broadcast(table)
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

    def build_block(docs: list[dict]) -> pa.RecordBatch:
        stream, checkpoints = broadcast_table.value.encode(
            np.frombuffer(b"".join(d["tokens"] for d in docs), dtype)
        )
        ids = [doc["id"] for doc in docs]
        block = {
            "shard": f"{docs[0]['shard']:08d}",
            "start": docs[0]["start"],
            "first_id": ids[0],
            "last_id": max(
                (doc_id for doc_id in ids if doc_id is not None), default=None
            ),
            "ids": ids,
            "lengths": [doc["length"] for doc in docs],
            "stream": stream,
            "checkpoints": checkpoints,
        }
        return pa.RecordBatch.from_pylist(
            [{**block, "index_crc32": _index_checksum(block)}], schema
        )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, expected_position = [], None
        for doc in (doc for batch in batches for doc in batch.to_pylist()):
            end = doc["start"] + doc["length"]
            if docs and (
                (doc["shard"], doc["start"]) != expected_position
                or end - docs[0]["start"] > block_tokens
            ):
                yield build_block(docs)
                docs = []
            docs.append(doc)
            expected_position = (doc["shard"], end)
        if docs:
            yield build_block(docs)

    return tokens.mapInArrow(encode_blocks, _BLOCK_SCHEMA)


def _index_checksum(block: dict) -> int:
    return zlib.crc32(
        json.dumps([block["start"], block["ids"], block["lengths"]]).encode()
    )


def _decode(
    block: dict, table: FrequencyTable, id_range: tuple[int, int] | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    if _index_checksum(block) != block["index_crc32"]:
        raise CorruptBlock(
            f"The index of the block at token {block['start']} fails its checksum."
        )
    doc_indices = [
        i
        for i, doc_id in enumerate(block["ids"])
        if not id_range or (doc_id is not None and id_range[0] <= doc_id <= id_range[1])
    ]
    if not doc_indices:
        return
    bounds = lengths_to_offsets(block["lengths"])[doc_indices[0] : doc_indices[-1] + 2]
    checkpoints = [Checkpoint(**cp) for cp in block["checkpoints"]]
    checkpoints = [
        cp
        for cp in checkpoints
        if cp.token < bounds[-1] and cp.token + cp.n_tokens > bounds[0]
    ]
    tokens = np.concatenate([table.decode(block["stream"], cp) for cp in checkpoints])
    offsets = bounds - checkpoints[0].token
    yield pa.record_batch(
        {
            "doc_id": pa.array([block["ids"][i] for i in doc_indices], pa.int64()),
            "start": block["start"] + bounds[:-1],
            "ids": (
                TextBatch(tokens.view(np.uint8), 4 * offsets).to_binary()
                if packed
                else to_lists(tokens, offsets)
            ),
        }
    )
