import random

import pytest
from pyspark.sql import functions as F

from moodmill.llm.hamming_search import nearest_codes, sign_code
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df, collect_sorted

SCHEMA = "id bigint, code array<bigint>"


def to_int64_words(code: int, bits: int) -> list[int]:
    return [((code >> offset) + 2**63) % 2**64 - 2**63 for offset in range(0, bits, 64)]


@pytest.mark.parametrize(("bits", "tile_rows"), [(24, 40), (100, 2**19)])
def test_neighbours_match_brute_force_with_ties_duplicates_and_skew(bits, tile_rows):
    rng = random.Random(bits)
    centroid = rng.getrandbits(bits)
    codes = [rng.getrandbits(bits) for _ in range(400)] + [centroid] * 100
    codes += [
        centroid ^ 1 << rng.randrange(bits) ^ 1 << rng.randrange(bits)
        for _ in range(150)
    ]
    rng.shuffle(codes)
    df = make_df(
        SCHEMA, [(n, to_int64_words(code, bits)) for n, code in enumerate(codes)]
    )
    expected = []
    for query_id in range(0, len(codes), 10):
        neighbours = sorted(
            ((code ^ codes[query_id]).bit_count(), n)
            for n, code in enumerate(codes)
            if n != query_id
        )
        expected += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(neighbours[:4], 1)
        ]
    result = nearest_codes(
        df, df.filter("id % 10 = 0"), bits, k=4, exclude_self=True, tile_rows=tile_rows
    )
    assert collect_sorted(result) == expected


def test_skips_nulls_deduplicates_and_returns_all_rows_when_fewer_than_k():
    df = make_df(
        SCHEMA,
        [(1, [1]), (1, [1]), (2, [2]), (3, None), (None, [1]), (4, [None]), (5, [])],
    )
    result = nearest_codes(
        with_conflicting_columns(df), df.filter("id IS NULL OR id IN (1, 3)"), bits=2
    )
    assert collect_sorted(result) == [
        (1, 1, 1, 0),
        (1, 2, 4, 1),
        (1, 3, 5, 1),
        (1, 4, 2, 2),
    ]


def test_empty_corpus_or_queries_return_no_neighbours():
    single_row_df = make_df(SCHEMA, [(1, [1])])
    empty_df = make_df(SCHEMA, [])
    assert (
        nearest_codes(empty_df, single_row_df, bits=1).isEmpty()
        and nearest_codes(single_row_df, empty_df, bits=1).isEmpty()
    )


def test_sign_codes_set_a_bit_for_each_positive_component():
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), 2.0],
        [-1.0] * 63 + [1.0, 1.0],
        None,
    ]
    df = make_df("id int, v array<double>", enumerate(vectors))
    assert collect_sorted(df.select("id", sign_code(F.col("v"), 65))) == [
        (0, [33, 0]),
        (1, [-(2**63), 1]),
        (2, None),
    ]
