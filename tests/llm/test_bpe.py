from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm.arrays import TextBatch, to_lists
from moodmill.llm.bpe import BpeCodec, BpeMerger, count_words
from moodmill.llm.byte_level import Vocabulary
from moodmill.llm.queries import tokenizer_file
from moodmill.llm.transducer import Transducer
from tests.llm import corpus
from tests.samples import make_df, collect_sorted

PIECES = [
    *" '\n\t\xa0!1é",
    "'s",
    "'ll",
    "re",
    "the",
    " the",
    " ther",
    "thereupon",
    "aaaa",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(PIECES) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def make_slab(strings: list) -> TextBatch:
    return TextBatch.of(pa.array(strings, pa.binary()))


@pytest.fixture(scope="module")
def merger() -> BpeMerger:
    return BpeMerger(Vocabulary.load(tokenizer_file()))


@pytest.fixture(scope="module")
def lexicon(tokenizer) -> Transducer:
    words = ["the", " the", " thxqzjvk", "thereupon", "aaaa", "1"]
    return Transducer.compile(
        {word.encode(): tuple(tokenizer.encode(word).ids) for word in words}
    )


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_token_ids_match_reference_tokenizer(tokenizer, merger, lexicon, texts):
    words, word_offsets = merger.vocabulary.split(make_slab(texts))
    ids, token_offsets = merger.encode(words, lexicon)
    assert to_lists(ids, token_offsets[word_offsets]).to_pylist() == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_transducer_shares_suffixes_and_rejects_unknown_words(tmp_path):
    transducer = Transducer.compile(
        {b"walking": (1, 9), b"walked": (1, 8), b"talking": (2, 9), b"talked": (2, 8)}
    )
    # The dead state, the start state, and one state after each of w|t, a, l, k, i, n, e and g|d.
    assert len(transducer.final_outputs) == 10
    (tmp_path / "lexicon").write_bytes(transducer.to_bytes())
    words = make_slab([b"talked", b"walk", b"walking", b"talkings", b"x" * 100])
    ids = np.zeros(len(words.data), np.int32)
    assert Transducer.memory_map(str(tmp_path / "lexicon")).transduce(
        words, ids
    ).tolist() == [2, 0, 2, 0, 0]
    assert (ids[:2].tolist(), ids[10:12].tolist()) == ([2, 8], [1, 9])


def test_codec_round_trip_matches_reference_tokenizer(tokenizer):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *corpus.EDGE_CASE_TEXTS,
        corpus.random_text(50_000, "long"),
    ]
    df = corpus.with_conflicting_columns(corpus.make_docs(texts)).selectExpr(
        "*", "'old' AS ids"
    )
    codec = BpeCodec.compile(df, tokenizer_file(), lexicon_words=500)
    result = sorted(codec.decode(codec.encode(df), into="decoded").collect())
    assert [row.ids for row in result] == [
        tokenizer.encode(text or "").ids for text in texts
    ]
    assert [row.decoded for row in result] == [text or "" for text in texts]
    corpus.assert_conflicting_columns_unchanged(result)


def test_codec_from_empty_corpus_handles_null_invalid_and_truncated_ids(tokenizer):
    codec = BpeCodec.compile(corpus.make_docs([]), tokenizer_file())
    assert codec.encode(corpus.make_docs([])).isEmpty()
    truncated_utf8_ids = tokenizer.encode("a\N{PARTY POPPER}").ids[:-1]
    df = make_df(
        "n int, ids array<int>",
        enumerate([None, [], [None, -1, 10**6, 64], truncated_utf8_ids]),
    )
    expected = ["", "", "a", tokenizer.decode(truncated_utf8_ids)]
    assert collect_sorted(codec.decode(df), "n", "text") == list(enumerate(expected))


def test_counts_words_across_documents(merger):
    counts = count_words(
        corpus.make_docs(["a b b", "a", "c b!"]).select("text"), merger.vocabulary
    )
    assert collect_sorted(counts) == [(b" b", 3), (b"!", 1), (b"a", 2), (b"c", 1)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(tokenizer_file()).with_name("word_bpe_49k.json"))
