from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill.llm.queries import tokenizer_file
from moodmill.llm.rans import PRECISION_BITS, CorruptBlock, FrequencyTable
from moodmill.llm.token_files import TokenFiles
from tests.llm import corpus

EOS_TOKEN_ID = 2
TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    corpus.random_text(200_000, "long"),
    *(corpus.random_text(50, seed) for seed in range(60)),
]


class TestRans:
    @pytest.mark.parametrize("size", [1, 255, 257, 1_100_001])
    def test_segments_decode_independently_in_any_order(self, size):
        tokens = np.random.default_rng(size).zipf(1.3, size) % 70_000
        table = FrequencyTable.from_counts(np.bincount(tokens))
        stream, checkpoints = table.encode(tokens)
        assert (
            table.frequencies.sum() == 2**PRECISION_BITS
            and len(checkpoints) == size // 2**19 + 1
        )
        assert sum(checkpoint.n_tokens for checkpoint in checkpoints) == size
        for checkpoint in reversed(checkpoints):
            assert np.array_equal(
                table.decode(stream, checkpoint),
                tokens[checkpoint.token :][: checkpoint.n_tokens],
            )

    def test_encoded_size_is_within_entropy_bound(self):
        tokens = np.random.default_rng(0).geometric(0.05, 100_000)
        counts = np.bincount(tokens)
        stream, _ = FrequencyTable.from_counts(counts).encode(tokens)
        assert 8 * len(stream) <= -np.log2(counts[tokens] / len(tokens)).sum()

    def test_raises_on_corrupt_stream_and_unknown_token_ids(self):
        tokens = np.arange(5000) % 97
        table = FrequencyTable.from_counts(np.bincount(tokens, minlength=100))
        stream, (checkpoint,) = table.encode(tokens)
        for corrupt_stream in (
            stream[:100],
            stream[:50] + bytes([stream[50] ^ 1]) + stream[51:],
        ):
            with pytest.raises(CorruptBlock):
                table.decode(corrupt_stream, checkpoint)
        with pytest.raises(ValueError, match="missing"):
            table.encode(np.array([99]))


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory) -> TokenFiles:
    token_files = TokenFiles(spark, str(tmp_path_factory.mktemp("tokens")))
    docs_df = corpus.make_docs_with_ids(
        [(None, "no id"), *reversed(list(enumerate(TEXTS))), (3, TEXTS[3])]
    )
    token_files.write(
        corpus.with_conflicting_columns(docs_df),
        tokenizer_file(),
        EOS_TOKEN_ID,
        block_tokens=1000,
    )
    return token_files


@pytest.fixture(scope="module")
def expected(tokenizer) -> list[tuple]:
    rows, token_offset = [], 0
    for doc_id in [*sorted([3, *range(len(TEXTS))]), None]:
        text = "no id" if doc_id is None else TEXTS[doc_id] or ""
        rows.append(
            (
                doc_id,
                token_offset,
                [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID],
            )
        )
        token_offset += len(rows[-1][2])
    return rows


def test_round_trip_matches_reference_tokenizer_in_doc_id_order(files, expected):
    assert (
        sorted(map(tuple, files.read().collect()), key=lambda row: row[1]) == expected
    )


def test_read_filters_by_doc_id_range(files, expected):
    assert sorted(map(tuple, files.read((20, 31)).collect())) == expected[21:33]
    assert (
        files.read((20, 20), packed=True).first().ids
        == np.array(expected[21][2], "<u4").tobytes()
    )


def test_blocks_are_sorted_and_smaller_than_raw_token_ids(spark, files, expected):
    blocks_df = spark.read.parquet(f"{files.path}/blocks")
    layout_df = blocks_df.selectExpr(
        "_metadata.file_path", "_metadata.row_index", "start", "length(stream)"
    )
    _, _, start_offsets, stream_sizes = zip(*sorted(layout_df.collect()))
    assert list(start_offsets) == sorted(start_offsets) and len(start_offsets) > 10
    assert sum(stream_sizes) < 1.5 * expected[-1][1]


@pytest.mark.parametrize(
    ("name", "damage"), [("stream", "substr(stream, 5)"), ("start", "start + 1")]
)
def test_read_raises_on_corrupt_block(spark, files, tmp_path, name, damage):
    spark.read.parquet(f"{files.path}/frequencies").write.parquet(
        f"{tmp_path}/frequencies"
    )
    spark.read.parquet(f"{files.path}/blocks").drop("shard").withColumn(
        name, F.expr(damage)
    ).write.parquet(f"{tmp_path}/blocks")
    with pytest.raises(Exception, match="CorruptBlock"):
        TokenFiles(spark, str(tmp_path)).read().collect()


def test_empty_input_writes_empty_files_that_cannot_be_overwritten(spark, tmp_path):
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(corpus.make_docs([]), tokenizer_file(), EOS_TOKEN_ID)
    assert token_files.read().isEmpty() and Path(token_files.path, "blocks").exists()
    with pytest.raises(Exception, match="already exists"):
        token_files.write(corpus.make_docs(["a"]), tokenizer_file(), EOS_TOKEN_ID)
