"""Test operators that parallelize large groups against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from moodmill.operators.graphs import connected_components, find_roots, page_rank
from moodmill.operators.sampling import sample_per_group
from moodmill.operators.sequences import Sequences
from moodmill.operators.skew import split_hot_keys
from moodmill.plans.posts import score_archive
from tests.comparison import assert_same_rows
from tests.samples import make_df, post, make_posts, collect_sorted


def test_lag_and_running_sum_span_slices_of_skewed_group():
    rng = random.Random(2)
    group_sizes = {"a": 3, "hot": 600, "m": 1, "z": 40}
    values = {
        key: [rng.randrange(5) for _ in range(size)]
        for key, size in group_sizes.items()
    }
    expected = [
        (key, position, *row)
        for key, series in values.items()
        for position, row in enumerate(zip(series, [None, *series], accumulate(series)))
    ]
    df = make_df(
        "key string, place int, value int", rng.sample(expected, len(expected))
    )
    sequences = Sequences.of(df, ["key"], ["place"], slices=12)
    assert max(Counter(collect_sorted(sequences.sliced, "_slice")).values()) < 150
    result = sequences.with_previous("value", "before").with_running_sum(
        F.col("value"), "so_far"
    )
    assert (
        collect_sorted(result.rows, "key", "place", "value", "before", "so_far")
        == expected
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_fully_isolated_without_losing_rows(spark, hot_key):
    df = spark.range(20_000).selectExpr(
        f"IF(id % 5 = 0, {hot_key}, id div 2) AS key", "id"
    )
    split = split_hot_keys(df, ["key"], tasks=20)
    assert (
        split.usual.filter(f"key <=> {hot_key}").isEmpty() and split.hot.count() < 4100
    )
    assert split.usual.select("key").intersect(split.hot.select("key")).isEmpty()
    assert collect_sorted(split.usual.union(split.hot)) == collect_sorted(df)


@pytest.mark.parametrize(
    ("size", "key", "n_hot"),
    [(0, "id", 0), (2_000_000, "id div 3", 0), (2000, "1", 2000)],
)
def test_only_skewed_keys_are_classified_as_hot(spark, size, key, n_hot):
    split = split_hot_keys(
        spark.range(size).selectExpr(f"{key} AS key"), ["key"], tasks=5000
    )
    assert (split.usual.count(), split.hot.count()) == (size - n_hot, n_hot)


@pytest.mark.parametrize(
    ("key", "expected"),
    [("id div 4", 4), ("id % 10000", 1), ("IF(id % 2 = 0, -1, id)", 1)],
)
def test_rows_per_key_counts_only_non_hot_key_duplicates_within_a_partition(
    spark, key, expected
):
    df = spark.range(40_000, numPartitions=4).selectExpr(f"{key} AS key")
    assert split_hot_keys(df, ["key"], tasks=20).rows_per_key == pytest.approx(
        expected, rel=0.1
    )


def test_score_archive_splits_hot_topic_across_files_and_keeps_small_topics_compact(
    store, scorer
):
    topics = ["hot" if n % 2 else f"small {n % 40}" for n in range(4000)]
    score_archive(
        make_posts(*(post(n, n, topic=topic) for n, topic in enumerate(topics))),
        store.root,
        scorer,
    )
    file_counts = {
        topic: len(store.scored_posts.read_where(topic=topic).inputFiles())
        for topic in set(topics)
    }
    assert file_counts.pop("hot") > 3 and max(file_counts.values()) <= 2
    assert collect_sorted(store.scored_posts.read(), "id", "topic") == list(
        enumerate(topics)
    )


def test_samples_have_exact_size_and_are_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr("IF(id < 70, 'small', 'large') AS topic", "id")
    sample = collect_sorted(
        sample_per_group(df, ["topic"], "id", 1000), "topic", "n", "id"
    )
    assert Counter(row[:2] for row in sample) == {
        ("small", 70): 70,
        ("large", 29_930): 1000,
    }
    assert len(set(sample)) == len(sample)
    bucket_counts = Counter(row[2] // 10_000 for row in sample if row[0] == "large")
    assert all(280 < count < 390 for count in bucket_counts.values())
    resampled_df = sample_per_group(df.repartition(3), ["topic"], "id", 1000)
    assert collect_sorted(resampled_df, "topic", "n", "id") == sample


def test_find_roots_handles_deep_and_wide_trees():
    rng = random.Random(4)
    parents = {0: None, **{n: n - 1 for n in range(1, 300)}, 300: None, 301: None}
    parents |= {n: rng.choice([300, rng.randrange(n)]) for n in range(302, 900)}
    expected = {}
    for node, parent in parents.items():
        expected[node] = (
            (node, 0)
            if parent is None
            else (expected[parent][0], expected[parent][1] + 1)
        )
    result_df = find_roots(make_df("node int, parent int", parents.items()))
    assert collect_sorted(result_df) == [
        (node, *root_and_depth) for node, root_and_depth in expected.items()
    ]


def test_find_roots_raises_on_cycle():
    with pytest.raises(ValueError, match="cycle"):
        find_roots(make_df("node int, parent int", [(1, 2), (2, 1)]))


def test_connected_components_of_shuffled_chain_star_and_pair():
    chain = random.Random(6).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 199)),
        (201, 200),
        (200, 201),
    ]
    result_df = connected_components(make_df("a int, b int", edges))
    assert collect_sorted(result_df) == [
        (node, node // 100 * 100) for node in range(202)
    ]


def test_page_rank_matches_power_iteration_with_dangling_nodes():
    rng = random.Random(8)
    edges = {(rng.randrange(25), rng.randrange(5, 40)) for _ in range(90)} | {
        (7, n) for n in range(600)
    }
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    nodes = {node for edge in edges for node in edge}
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(5):
        previous_ranks = ranks
        ranks = dict.fromkeys(nodes, 0.15 / len(nodes))
        for node in nodes:
            destinations = adjacency[node] or nodes
            for destination in destinations:
                ranks[destination] += 0.85 * previous_ranks[node] / len(destinations)
    assert_same_rows(
        page_rank(make_df("source int, target int", edges), 5).collect(), ranks.items()
    )


def test_page_rank_is_unchanged_by_hub_skew_handling(monkeypatch):
    # Nodes 0 and 1 are both hubs, but only node 0 has incoming edges.
    edges = (
        [(hub, n) for hub in (0, 1) for n in range(2, 600)]
        + [(n, 0) for n in range(2, 30)]
        + [(2, 3)]
    )
    edges_df = make_df("source int, target int", edges)
    expected = page_rank(edges_df, 3).collect()
    monkeypatch.setattr("moodmill.operators.graphs.HUB_DEGREE", 100)
    assert_same_rows(page_rank(edges_df, 3).collect(), expected)
