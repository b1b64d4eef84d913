import random
from itertools import combinations

import numpy as np
import pytest

from moodmill.llm import minhash
from moodmill.llm.arrays import GOLDEN_RATIO_64, mix
from moodmill.llm.grouping import tiles
from moodmill.llm.minhash import NearDuplicateDetector, super_min_hash
from tests.llm import corpus
from tests.samples import collect_sorted


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_dedup(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, x), (j, y) in pairs if x and 100 * len(x & y) >= 80 * len(x | y)
    ]
    labels = corpus.components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def replace_random_words(words: list[str], num_edits: int, rng: random.Random) -> str:
    positions = rng.sample(range(len(words)), num_edits)
    return " ".join(
        f"x{rng.random()}" if i in positions else word for i, word in enumerate(words)
    )


@pytest.mark.parametrize(
    "limits", [{}, {"block_documents": 4, "tile_documents": 16}], ids=["whole", "tiled"]
)
def test_components_match_brute_force(limits):
    rng = random.Random(3)
    base_words = corpus.random_words(120, "base")
    long_doc_words = corpus.random_words(30_000, "long")
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        *(replace_random_words(base_words, rng.randrange(6), rng) for _ in range(70)),
        *(" ".join(long_doc_words[8 * i : 8 * i + 100]) for i in range(20)),
        *(
            f"{corpus.random_text(30, 'footer')} {corpus.random_text(8, i)}"
            for i in range(30)
        ),
        *(
            replace_random_words(long_doc_words, num_edits, rng)
            for num_edits in (0, 200)
        ),
        *("One TWO", "one\ttwo\n", "É b", "é b", "one two three"),
    ]
    rng.shuffle(texts)
    components_df = NearDuplicateDetector(shingle_words=4, **limits).components(
        corpus.make_docs(texts)
    )
    assert collect_sorted(components_df) == brute_force_dedup(texts, 4)


def test_template_only_matches_are_pruned_before_tiling_without_missing_duplicates(
    monkeypatch,
):
    template = corpus.random_text(100, "template")
    pages = [f"{template} {corpus.random_text(40, i)}" for i in range(300)]
    # Each variant shares 125 or 121 of its 137 shingles with its source page; a match requires 122.
    suffix_edits = enumerate([12, 16] * 5, 200)
    variants = [
        " ".join(
            [*pages[i].split()[:-length], *corpus.random_words(length, f"twin{i}")]
        )
        for i, length in suffix_edits
    ]
    tiled_ids = set()

    def tiles_spy(*args):
        tiles_df = tiles(*args)
        tiled_ids.update(row.id for row in tiles_df.select("id").distinct().collect())
        return tiles_df

    monkeypatch.setattr(minhash, "tiles", tiles_spy)
    components_df = NearDuplicateDetector(
        shingle_words=4, block_documents=8, tile_documents=8
    ).components(corpus.make_docs(pages + variants))
    assert (
        collect_sorted(components_df) == brute_force_dedup(pages + variants, 4)
        and components_df.filter("NOT kept").count() == 5
    )
    assert len(tiled_ids) < 40


def test_jaccard_threshold_is_inclusive_and_exact():
    at_threshold = corpus.random_words(104, "at")
    below_threshold = corpus.random_words(104, "below")
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    assert collect_sorted(
        NearDuplicateDetector().components(corpus.make_docs(texts)), "component_id"
    ) == [(0,), (0,), (2,), (3,)]


def test_handles_null_ids_duplicate_rows_and_extra_columns():
    input_rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (None, "a b"),
        (3, None),
        (4, None),
        (5, "c"),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.make_docs_with_ids(input_rows))
    component_rows = NearDuplicateDetector().components(docs_df).collect()
    assert len(component_rows) == len(input_rows)
    assert {
        (row.doc_id, row.component_id) for row in component_rows if row.n_shingles
    } == {(1, 1), (2, 1), (None, None), (5, 5)}
    deduplicated_rows = NearDuplicateDetector().drop(docs_df).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated_rows) == [0, 1, 3, 4, 5]
    corpus.assert_conflicting_columns_unchanged(deduplicated_rows)


def test_empty_input_returns_no_rows():
    assert NearDuplicateDetector().components(corpus.make_docs([])).isEmpty()


def test_early_stopping_signature_matches_full_permutations():
    signature_length = 16
    set_sizes = np.array([1, 0, 5, 200])
    elements = np.random.default_rng(1).integers(
        0, 2**64, set_sizes.sum(), dtype=np.uint64
    )
    expected = [[2**64 - 1] * signature_length for _ in set_sizes]
    for row, element in zip(np.repeat(range(len(set_sizes)), set_sizes), elements):
        permutation = list(range(signature_length))
        for rank, random_bits in enumerate(
            mix(
                element
                + np.arange(1, signature_length + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).tolist()
        ):
            swap_index = rank + ((random_bits >> 32) * (signature_length - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[row][permutation[rank]] = min(
                expected[row][permutation[rank]], rank << 32 | random_bits % 2**32
            )
    assert super_min_hash(elements, set_sizes, signature_length).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    signature_length, num_trials = 128, 1000
    unions = np.random.default_rng(2).integers(
        0, 2**64, (num_trials, 60), dtype=np.uint64
    )
    signatures_a, signatures_b = (
        super_min_hash(subsets.ravel(), np.full(num_trials, 45), signature_length)
        for subsets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (signatures_a == signatures_b).mean(axis=1)
    assert (
        abs(estimates.mean() - 0.5) < 0.005
        and estimates.var() < 0.7 * 0.25 / signature_length
    )
