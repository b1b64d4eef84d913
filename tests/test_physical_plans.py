"""Tests for the physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from moodmill.analytics.engagement import engagement_growth
from moodmill.analytics.network import author_influence
from moodmill.operators.matching import filter_by_keyword
from moodmill.plans.posts import score_archive
from moodmill.queries.catalog import QUERIES
from moodmill.session import override_settings
from moodmill.sources.tables import read_table, rebalance_scan
from moodmill.sources.uploads import parse_uploads
from moodmill.storage import scratch
from tests.samples import timestamp_at, make_df, post, make_posts, collect_sorted


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def test_scoring_is_map_only_and_tokenises_once_even_below_a_filter(
    spark, folder, scorer, plan_of
):
    scored_df = scorer.score(read_table(spark, folder, "posts"), "full_text")
    plan = plan_of(
        scored_df.filter("polarity = 'negative' AND lang = 'en'").select(
            "positive_score"
        )
    )
    assert plan.count("regexp_extract_all") == 1
    assert (
        "EqualTo(lang,en)" in plan
        and "ReadSchema: struct<full_text:string,lang:string>" in plan
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_parsing_uploads_is_map_only(spark, folder, plan_of):
    plan = plan_of(parse_uploads(read_table(spark, folder, "uploads")))
    assert "Exchange" not in plan and "Python" not in plan


def test_keyword_filter_is_pushed_down_to_scan(spark, folder, plan_of):
    lines_df = filter_by_keyword(
        read_table(spark, folder, "text_lines"), "tea", "line_text"
    )
    assert "StringContains(line_text,tea)" in plan_of(lines_df)


def test_top_examples_applies_partial_window_limits_before_shuffles(
    spark, folder, plan_of
):
    plan = plan_of(QUERIES["top_examples"](spark, folder))
    assert "row_number(), 1, Partial" in plan and "row_number(), 5, Partial" in plan
    assert plan.count("hashpartitioning") == 2


def test_report_prunes_unused_columns(spark, folder, plan_of):
    plan = plan_of(QUERIES["advocates_and_critics"](spark, folder))
    columns = "seq:bigint,topic:string,id:bigint,full_text:string,author:struct<screen_name:string>"
    assert f"ReadSchema: struct<{columns}>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "search_posts",
        "keyword_filter",
        "has_matches",
        "source_comparison",
        "approx_audience_overlap",
    ],
)
def test_keyword_and_pairwise_queries_avoid_cross_joins(spark, folder, plan_of, name):
    plan = plan_of(QUERIES[name](spark, folder))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_only_scans_with_few_row_groups_are_repartitioned(
    spark, folder, plan_of, monkeypatch
):
    df = read_table(spark, folder, "text_lines")
    assert "RoundRobinPartitioning" in plan_of(rebalance_scan(df))
    monkeypatch.setattr("moodmill.sources.tables.USUAL_ROW_GROUP_BYTES", 10)
    assert rebalance_scan(df) is df


@pytest.fixture
def large_scan(spark, tmp_path, monkeypatch):
    """Return a factory for scans of single-row-group files, with the large-task threshold lowered to 1 KB."""
    monkeypatch.setattr("moodmill.sources.tables.USUAL_ROW_GROUP_BYTES", 500)
    monkeypatch.setattr("moodmill.sources.tables.LARGE_TASK_BYTES", 1000)

    def make_scan(*rows_per_file: int):
        for row_count in rows_per_file:
            df = spark.range(row_count, numPartitions=1).selectExpr(
                "id", "md5(string(id)) AS text"
            )
            df.write.parquet(str(tmp_path / "rows"), mode="append")
        return spark.read.parquet(str(tmp_path / "rows"))

    return make_scan


@pytest.mark.parametrize("rows_per_file", [[4000], [2000, 2000], [3992, *[1] * 8]])
def test_oversized_row_groups_are_repartitioned_across_all_cores(
    large_scan, rows_per_file
):
    df = large_scan(*rows_per_file)
    rebalanced_df = rebalance_scan(df)
    partition_sizes = [
        n
        for _, n in collect_sorted(
            rebalanced_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 520
    assert collect_sorted(rebalanced_df) == collect_sorted(df)


def test_large_scan_is_not_shuffled_when_balanced_or_empty(spark, large_scan):
    df = large_scan(*[500] * 8)
    empty_df = df.filter("id < 0")
    with override_settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        assert rebalance_scan(df) is df and rebalance_scan(empty_df) is empty_df


def test_author_influence_does_not_broadcast_account_tables(plan_of, monkeypatch):
    plans, original_write = [], scratch._write_table

    def explain_and_write(df, folder):
        plans.append(plan_of(df))
        return original_write(df, folder)

    monkeypatch.setattr(scratch, "_write_table", explain_and_write)
    ring_graph = [(f"a{n}", [f"a{(n + 1) % 50}"], 0.5) for n in range(50)]
    influence_df = author_influence(
        make_df(
            "screen_name string, mentions array<string>, compound_score double",
            ring_graph,
        ),
        3,
    )
    plans.append(plan_of(influence_df))
    assert sum("Join" in plan for plan in plans) >= 5
    assert not any("Broadcast" in plan for plan in plans)
    assert (
        collect_sorted(influence_df, "influence", "mean_compound")
        == [(pytest.approx(1 / 50), 0.5)] * 50
    )


def get_shuffle_partitionings(plan: str) -> list[str]:
    """Return the partitioning scheme of each shuffle in the plan, in execution order."""
    return re.findall(r"\) Exchange\n.*\nArguments: (\w+)", plan)


@pytest.fixture
def written_plans(plan_of, monkeypatch) -> list[str]:
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        plans.append(plan_of(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def test_archive_is_scored_and_written_with_one_shuffle(
    spark, folder, store, scorer, written_plans
):
    score_archive(read_table(spark, folder, "posts"), store.root, scorer)
    (plan,) = written_plans
    assert get_shuffle_partitionings(plan) == ["rangepartitioning"]
    assert plan.count("ReadSchema") == 1 and "Broadcast" not in plan


def test_archive_with_hot_key_is_partially_deduplicated_before_shuffle(
    store, scorer, written_plans
):
    posts_df = make_posts(
        *(post(seq, 7) for seq in range(1500)), post(1500, 7, "bad"), post(1501, 8)
    )
    score_archive(posts_df, store.root, scorer)
    (plan,) = written_plans
    assert get_shuffle_partitionings(plan) == ["hashpartitioning", "rangepartitioning"]
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")
    assert collect_sorted(store.scored_posts.read(), "id", "polarity") == [
        (7, "negative"),
        (8, "positive"),
    ]


def test_archive_of_mostly_superseded_rows_is_partially_deduplicated_before_shuffle(
    store, scorer, written_plans
):
    score_archive(
        make_posts(*(post(seq, seq // 10) for seq in range(300))), store.root, scorer
    )
    (plan,) = written_plans
    assert "rangepartitioning" not in plan
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")
    assert collect_sorted(store.scored_posts.read(), "id", "seq") == [
        (n, 10 * n + 9) for n in range(30)
    ]


def test_engagement_growth_uses_one_shuffle(spark, folder, plan_of):
    plan = plan_of(QUERIES["engagement_growth"](spark, folder))
    assert get_shuffle_partitionings(plan) == ["hashpartitioning"]
    assert plan.count("ReadSchema") == 1 and "Broadcast" not in plan


def test_engagement_growth_distributes_hot_key_across_partitions(scorer, plan_of):
    hot_key_rows = (
        post(n, 7, fetched_at=timestamp_at(hours=n), favorite_count=2 * n)
        for n in range(1500)
    )
    growth_df = engagement_growth(
        make_posts(
            *hot_key_rows,
            post(1500, 8),
            post(1501, 8, fetched_at=timestamp_at(hours=1)),
        ),
        scorer,
    )
    assert re.search(r"hashpartitioning\([^)]*seq#", plan_of(growth_df))
    assert collect_sorted(growth_df, "id", "n_fetches", "favorites_per_hour") == [
        (7, 1500, 2.0),
        (8, 2, None),
    ]
