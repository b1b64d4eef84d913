import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moodmill.llm import mixing
from moodmill.llm.mixing import Corpus, Mix, Mixer, permute_index, word_count
from moodmill.session import override_settings
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    with_conflicting_columns,
)
from tests.samples import make_df, collect_sorted

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"hot": 1.0, "mid": 2.0, "tiny": 5.0, None: 1.0, "blank": 1.0, "absent": 4.0}
MIXER = Mixer(block_tokens=16, shard_blocks=32)


def mix_docs(docs, mixer: Mixer = MIXER) -> Mix:
    weights_df = make_df("source string, weight double", WEIGHTS.items())
    return mixer.mix(Corpus.measure(docs, word_count(F.col("text"))), weights_df)


def expected_capped_targets(source_sizes: dict) -> dict:
    """Compute per-source token targets, redistributing the excess until no source exceeds three epochs."""
    targets, uncapped_sources = (
        dict.fromkeys(source_sizes, 0.0),
        source_sizes.keys() & WEIGHTS.keys(),
    )
    while True:
        tokens_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            map(WEIGHTS.get, uncapped_sources)
        )
        over_cap = {
            source
            for source in uncapped_sources
            if tokens_per_weight * WEIGHTS[source] > 3 * source_sizes[source]
        }
        if not over_cap:
            return targets | {
                source: tokens_per_weight * WEIGHTS[source]
                for source in uncapped_sources
            }
        targets |= {source: 3.0 * source_sizes[source] for source in over_cap}
        uncapped_sources -= over_cap


@pytest.fixture(scope="module")
def listed() -> list[tuple]:
    """Return document rows whose words encode their document ID and position, plus edge cases."""
    rng = random.Random(8)
    sources = (
        ["hot"] * 200 + ["mid"] * 90 + ["tiny"] * 3 + [None] * 25 + ["unweighted"] * 5
    )
    doc_sizes = [3000, *(rng.randrange(60) for _ in sources[1:])]
    rows = [
        (doc_id, " ".join(f"{doc_id}:{i}" for i in range(doc_sizes[doc_id])), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (900, None, "blank"),
        (901, " \n", "hot"),
        (None, " no:0\tno:1 ", "tiny"),
        *[(902, "x:0", "tiny")] * 2,
    ]
    return rows + edge_case_rows


@pytest.fixture(scope="module")
def docs(listed):
    return with_conflicting_columns(make_df(SCHEMA, listed))


@pytest.fixture(scope="module")
def mix(docs) -> Mix:
    return mix_docs(docs)


@pytest.fixture(scope="module")
def usage(mix) -> list:
    return mix.usage().collect()


def test_sources_meet_token_targets_with_at_most_three_epochs_per_document(
    listed, usage
):
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, text, source in listed:
        source_sizes[source] += len((text or "").split())
    targets = expected_capped_targets(source_sizes)
    assert len(usage) == len(listed) and targets["tiny"] == 3 * source_sizes["tiny"]
    for row in usage:
        sampled_counts[row.source] += row.taken
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert sampled_counts == {
        source: round(target) for source, target in targets.items()
    }


def test_blocks_and_texts_contain_exactly_the_sampled_tokens(docs, mix, usage):
    blocks = mix.blocks(docs, F.regexp_extract_all("text", F.lit(r"\S+"), 0)).collect()
    token_counts = Counter(word for block in blocks for word in block.tokens)
    tokens_per_doc = Counter(word.partition(":")[0] for word in token_counts.elements())
    assert all(
        tokens_per_doc[str(row.id)] == row.taken
        for row in usage
        if row.id not in (None, 902)
    )
    assert token_counts["x:0"] == 6 and token_counts["no:1"] == 3
    assert sum(len(block.tokens) != MIXER.block_tokens for block in blocks) <= 3 * len(
        WEIGHTS
    )
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert all(
        len({block.source for block in blocks if block.shard == shard}) > 1
        for shard in range(10)
    )

    text_rows = mix.texts(docs).collect()
    assert (
        Counter(word for row in text_rows for word in row.text.split()) == token_counts
    )
    assert [row.text for row in text_rows if row.doc_id is None] == [" no:0\tno:1 "] * 3
    assert_conflicting_columns_unchanged(text_rows)


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    docs, usage, capsys
):
    rerun_usage_df = mix_docs(docs.repartition(5)).usage()
    assert Counter(rerun_usage_df.collect()) == Counter(usage)
    rerun_usage_df.explain()
    assert not any(
        node in capsys.readouterr().out
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_usage_and_source_numbering_are_stable_across_many_tasks(
    spark, docs, usage, monkeypatch
):
    monkeypatch.setattr(mixing, "PAGES_PER_BOOK", 2)
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rerun_mix = mix_docs(docs)
    assert Counter(rerun_mix.usage().collect()) == Counter(usage)
    numbered_sources = collect_sorted(
        rerun_mix.documents.select("source_no", "source").distinct()
    )
    assert numbered_sources == list(
        enumerate(["blank", "hot", "mid", "tiny", "unweighted", None], 1)
    )


def test_empty_input_returns_empty_mix():
    empty_df = make_df(SCHEMA, [])
    mix = mix_docs(empty_df)
    assert mix.usage().isEmpty() and mix.texts(empty_df).isEmpty()


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_different_keys_produce_different_permutations(spark, size):
    permuted_cols = (
        permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)
    )
    indices, permutation_a, permutation_b = zip(
        *collect_sorted(
            spark.range(size).select("id", *permuted_cols).toDF("id", "a", "b")
        )
    )
    assert sorted(permutation_a) == sorted(permutation_b) == list(indices)
    assert size < 3 or len({indices, permutation_a, permutation_b}) == 3
