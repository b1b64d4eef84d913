"""Compare estimates with exact counts on inputs large enough to make every sketch lossy."""

import math
from collections import Counter

import pytest

from moodmill.analytics import estimates
from moodmill.queries.catalog import QUERIES
from moodmill.queries.shared_sql import IS_TERM, SCORED_POSTS, scored_posts_per
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.odd_tables import generate_edge_case_rows, write_tables
from tests.samples import make_df, post, make_posts, collect_sorted

EXACT_QUERIES = {
    "approx_distinct_authors": f"""
        WITH {SCORED_POSTS}
        SELECT topic, polarity, count(*), count(DISTINCT screen_name)
        FROM dated WHERE screen_name IS NOT NULL GROUP BY ALL""",
    "approx_score_quantiles": f"""
        WITH {SCORED_POSTS},
        sorted AS (
            SELECT topic, list(compound_score ORDER BY compound_score) AS scores, count(*) AS n
            FROM scored WHERE full_text IS NOT NULL GROUP BY topic)
        SELECT topic, pct, n, scores[(pct * n + 99) // 100]
        FROM (SELECT *, unnest([5, 25, 50, 75, 95]) AS pct FROM sorted)""",
    "approx_frequent_terms": f"""
        WITH {scored_posts_per("id")}
        SELECT polarity, word, count(*) AS n, (sum(n) OVER (PARTITION BY polarity))::BIGINT
        FROM scored JOIN tokens USING (scored_text) WHERE {IS_TERM} GROUP BY polarity, word""",
    "approx_audience_overlap": """
        WITH audiences AS (
            SELECT topic, sector, list(DISTINCT author.screen_name) AS handles
            FROM posts JOIN topics USING (topic) WHERE author.screen_name IS NOT NULL GROUP BY ALL)
        SELECT a.topic, b.topic, sector,
            len(list_distinct(a.handles || b.handles)), len(list_intersect(a.handles, b.handles))
        FROM audiences a JOIN audiences b USING (sector) WHERE a.topic < b.topic""",
    "sampled_polarity_shares": f"""
        WITH {SCORED_POSTS}
        SELECT topic, count(*), count(*), avg((polarity = 'positive')::INT),
            avg((polarity = 'negative')::INT), avg((polarity = 'neutral')::INT)
        FROM scored WHERE full_text IS NOT NULL GROUP BY topic""",
}


def test_distinct_authors_are_deduplicated_across_days(spark, store):
    scored_df = spark.range(300_000).selectExpr(
        "IF(id < 9, 'small', 'large') AS topic",
        "IF(id = 0, NULL, 'text') AS full_text",
        "'positive' AS polarity",
        "timestampadd(DAY, int(id % 11), TIMESTAMP_NTZ'2024-01-01') AS created_at",
        "CASE WHEN id = 1 THEN NULL WHEN id < 9 THEN '' ELSE string(id % 100000) END AS screen_name",
    )
    table = estimates.author_sketch_table(store)
    table.replace(estimates.daily_author_sketches(scored_df))
    large, small = collect_sorted(
        estimates.distinct_authors(table.read()), "topic", "n_posts", "n_authors"
    )
    assert small == ("small", 7, 1)
    assert large[1] == 299_991 and abs(large[2] - 100_000) < 3_000
    assert max(len(row.authors) for row in table.read().collect()) < 17_000


def test_quantiles_match_nearest_rank_values():
    scores = {
        "one": [0.25],
        "many": sorted([0.0] * 40 + [n / 100 for n in range(-37, 60)]),
    }
    rows = [
        (topic, score) for topic, values in scores.items() for score in [*values, None]
    ]
    result_df = estimates.score_quantiles(
        make_df("topic string, compound_score double", rows)
    )
    assert collect_sorted(result_df) == sorted(
        (topic, pct, len(values), values[math.ceil(pct * len(values) / 100) - 1])
        for topic, values in scores.items()
        for pct in (5, 25, 50, 75, 95)
    )


def test_frequent_terms_finds_heavy_hitters_in_long_tailed_data(scorer):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    words = [
        f"w{n}".translate(digits_to_letters)
        for n in range(1, 60_000)
        for _ in range(max(1, 6_000 // n))
    ]
    words += ["okay"] * 900
    lines = [(" ".join(["The", "42", *words[n::2000]]),) for n in range(2000)] + [
        (None,)
    ]
    actual = estimates.frequent_terms(
        make_df("full_text string", lines), scorer
    ).collect()

    exact_counts, total = Counter(words), len(words)
    assert {word for word, n in exact_counts.items() if n >= total / 200} <= {
        row.term for row in actual
    }
    for row in actual:
        assert row.n_total == total and exact_counts[row.term] >= total / 400
        assert abs(row.n_estimate - exact_counts[row.term]) <= total / 400


def test_overlap_of_large_small_and_disjoint_audiences(spark):
    author_ranges = [
        ("a", 0, 120_000),
        ("b", 80_000, 200_000),
        ("c", 0, 3),
        ("d", 0, 3),
        ("e", 0, 3),
    ]
    authors_df = make_df(
        "topic string, low int, high int", author_ranges * 2
    ).selectExpr(
        "topic",
        "explode(transform(sequence(low, high), n -> string(nullif(n, high)))) AS screen_name",
    )
    sectors = [
        ("a", "s"),
        ("b", "s"),
        ("c", "s"),
        ("silent", "s"),
        ("d", None),
        ("e", None),
    ]
    result_df = estimates.audience_overlap(
        authors_df, make_df("topic string, sector string", sectors)
    )
    exact_counts = {
        ("a", "b"): (200_000, 40_000),
        ("a", "c"): (120_000, 3),
        ("b", "c"): (120_003, 0),
    }
    rows = collect_sorted(result_df)
    assert [row[:2] for row in rows] == list(exact_counts)
    for (*_, approx_union, approx_overlap), (exact_union, exact_overlap) in zip(
        rows, exact_counts.values()
    ):
        assert (
            max(abs(approx_union - exact_union), abs(approx_overlap - exact_overlap))
            < 0.03 * exact_union
        )


def test_sampled_shares_are_within_tolerance_and_ignore_older_versions_and_duplicates(
    scorer,
):
    rows = [post(n, n, "good" if n < 4_200 else "bad") for n in range(6_000)]
    rows += [
        post(-2, 1, topic="small"),
        post(-1, 1, None, "small"),
        *[post(-3, 2, "x", "small")] * 3,
    ]
    small, large = collect_sorted(estimates.sampled_shares(make_posts(*rows), scorer))
    assert small == ("small", 1, 1, 0, 0, 1)
    assert large[:3] == ("t", 6_000, 2_000) and abs(large[3] - 0.7) < 0.04


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_estimates_are_exact_on_small_edge_case_tables(spark, tmp_path, name):
    tables_dir = write_tables(tmp_path, generate_edge_case_rows())
    expected = run_duckdb_query(tables_dir, EXACT_QUERIES[name])
    assert expected
    assert_same_rows(QUERIES[name](spark, tables_dir).collect(), expected)
