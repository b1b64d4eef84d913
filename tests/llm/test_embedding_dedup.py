import numpy as np
import pytest

from moodmill.llm import embedding_dedup
from moodmill.llm.embedding_dedup import Strip, embedding_components
from tests.llm.corpus import components, with_conflicting_columns
from tests.samples import make_df, collect_sorted

SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


@pytest.mark.parametrize(
    "block_values", [2**22, 450, 500], ids=["one job", "eleven blocks", "ten blocks"]
)
def test_degrees_and_components_match_brute_force_near_threshold(block_values):
    rng = np.random.default_rng(10)
    centroids = rng.normal(size=(6, 16))
    clustered = centroids[rng.integers(0, 6, 300)] + 0.42 * rng.normal(size=(300, 16))
    angles = np.cumsum(
        [0, *np.arccos([0.9 + 1e-9, 0.9 + 1e-9, 0.9 - 1e-9, 0.9 + 1e-9])]
    )
    near_threshold = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 14)]
    )
    vectors = rng.permutation(
        np.vstack(
            [
                clustered,
                near_threshold,
                1000 * clustered[:5],
                np.tile(clustered[7], (150, 1)),
            ]
        )
    )
    adjacency = (cosine_similarity_matrix(vectors) >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    labels = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    result = embedding_components(
        make_df(SCHEMA, enumerate(vectors.tolist())), block_values=block_values
    )
    assert collect_sorted(result) == [
        (n, adjacency[n].sum(), label, n == label) for n, label in labels.items()
    ]


def test_block_comparisons_are_split_into_jobs_with_bounded_replication(monkeypatch):
    jobs = []
    original_link_tiles = embedding_dedup._link_tiles

    def spy_link_tiles(unique_vectors, num_blocks, rounds, threshold):
        jobs.append(rounds)
        return original_link_tiles(unique_vectors, num_blocks, rounds, threshold).limit(
            0
        )

    monkeypatch.setattr(embedding_dedup, "_link_tiles", spy_link_tiles)
    embedding_components(
        make_df(SCHEMA, [(n, [1.0, float(n)]) for n in range(20)]), block_values=2
    )
    assert max(map(len, jobs)) == 3 and [
        round_id for rounds in jobs for round_id in rounds
    ] == list(range(20))


@pytest.mark.parametrize("dimensions", [1, 3, 64, 2000])
def test_cosine_upper_bound_is_valid_and_tight(dimensions):
    vectors = np.random.default_rng(dimensions).standard_t(5, size=(200, dimensions))
    strip = Strip.of(vectors, np.arange(200))
    slack = strip.upper_bounds(strip) - cosine_similarity_matrix(vectors)
    assert strip.codes.dtype == np.int8 and 0 <= slack.min() and np.median(slack) < 0.1


def test_handles_edge_case_vectors_and_ids():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (23, [1.0, 1.0, 0.0]),
    ]
    df = make_df(SCHEMA, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])])
    result = embedding_components(with_conflicting_columns(df))
    assert collect_sorted(result.filter("vec_id IS NULL")) == [(None, 0, None, True)]
    assert collect_sorted(result.dropna()) == [
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *((n, 2, 20, n == 20) for n in (20, 20, 21, 22)),
        (23, 0, 23, True),
    ]


def test_empty_input_returns_no_rows():
    assert embedding_components(make_df(SCHEMA, [])).isEmpty()
