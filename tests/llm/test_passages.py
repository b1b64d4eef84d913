import random

import numpy as np
import pyarrow as pa

from moodmill.llm.arrays import TextBatch
from moodmill.llm.passages import RepeatedPassageDetector, gear_hashes
from tests.llm import corpus
from tests.samples import collect_sorted

PASSAGES = RepeatedPassageDetector()


def chunk_digests(text: str) -> list[bytes]:
    return [
        digest.tobytes()
        for digest in PASSAGES.chunks(TextBatch.of(pa.array([text])))[-1]
    ]


def windows(text: str, size: int) -> set[tuple]:
    words = text.split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_gear_hash_matches_rolling_recurrence():
    data = np.random.default_rng(0).integers(0, 256, 200, dtype=np.uint8)
    rolling_hash = 0
    for offset, actual_hash in enumerate(gear_hashes(data)):
        rolling_hash = (
            2 * rolling_hash + int(gear_hashes(data[offset : offset + 1])[0])
        ) % 2**16
        assert actual_hash == rolling_hash


def test_insertion_changes_only_nearby_chunks():
    words = corpus.random_words(2000, 1)
    before = chunk_digests(" ".join(words))
    after = chunk_digests(" ".join([*words[:700], "inserted", *words[700:]]))
    assert len(before) > 300 and len(set(before) - set(after)) <= 10


def test_shared_fifty_word_passage_yields_common_digest_in_any_context():
    rng = random.Random(2)
    for trial in range(500):
        passage = (
            rng.choices("abcdefgh", k=50)
            if trial % 2
            else corpus.random_words(50, trial)
        )
        words_a = [
            *corpus.random_words(trial % 7, "a"),
            *passage,
            *corpus.random_words(trial % 5, "b"),
        ]
        words_b = [
            *corpus.random_words(20, f"c{trial}"),
            *passage,
            *corpus.random_words(20, f"d{trial}"),
        ]
        assert set(chunk_digests(" ".join(words_a))) & set(
            chunk_digests(" \n".join(words_b))
        )


def test_removes_only_duplicate_passages_and_keeps_first_occurrence():
    long_passage = corpus.random_text(80, "shared")
    short_passage = corpus.random_text(PASSAGES.match_words - 1, "short")
    unique_contexts = [
        (
            f"{corpus.random_text(40, i)} {i}",
            f"{i} {corpus.random_text(40, f'tail{i}')}",
        )
        for i in range(40)
    ]
    texts = [
        f"{prefix}\n{long_passage if i % 2 else short_passage} {suffix}"
        for i, (prefix, suffix) in enumerate(unique_contexts)
    ]
    docs_df = corpus.with_conflicting_columns(corpus.make_docs(texts))
    result_rows = sorted(PASSAGES.remove(docs_df).collect())
    for row, text, (prefix, suffix) in zip(result_rows, texts, unique_contexts):
        if row.doc_id % 2 and row.doc_id > 1:
            ((start, end),) = row.removed_spans
            assert row.text.encode() == text.encode()[:start] + text.encode()[end:]
            assert row.text.startswith(prefix) and row.text.endswith(suffix)
            assert not windows(row.text, 30) & windows(long_passage, 30)
        else:
            assert (row.text, row.removed_spans) == (text, [])
    corpus.assert_conflicting_columns_unchanged(result_rows)
    assert sorted(PASSAGES.remove(docs_df.repartition(7)).collect()) == result_rows


def test_empties_exact_duplicates_and_removes_repeats_within_a_document():
    long_text = corpus.random_text(150_000, "long")
    repeated_passage = corpus.random_text(100, "refrain")
    result_rows = collect_sorted(
        PASSAGES.remove(
            corpus.make_docs([long_text, long_text, f"{repeated_passage} " * 5])
        ),
        "doc_id",
        "text",
    )
    assert result_rows[:2] == [(0, long_text), (1, "")]
    assert (
        result_rows[2][1].startswith(repeated_passage)
        and len(result_rows[2][1].split()) < 150
    )


def test_edge_case_texts_null_ids_and_duplicate_rows_are_unchanged():
    text = corpus.random_text(100, "twice")
    input_rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS * 2),
        *[(50, text)] * 9,
        (None, text),
    ]
    result_rows = PASSAGES.remove(
        corpus.make_docs_with_ids(input_rows), spans_column=None
    ).collect()
    assert sorted(map(tuple, result_rows), key=repr) == sorted(input_rows, key=repr)
    assert PASSAGES.remove(corpus.make_docs([])).isEmpty()
