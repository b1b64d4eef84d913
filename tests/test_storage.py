from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from moodmill.session import default_settings
from moodmill.storage.scratch import (
    IterationMaterializer,
    materialize,
    materialize_result,
    scratch_scope,
    get_checkpoint_folder,
)
from moodmill.storage.store import Buckets, Store
from moodmill.storage.table import BY_TOPIC, SINGLE_PARTITION, Table, by_id_range
from tests.faults import inject_write_failure
from tests.samples import make_df, post, make_posts, collect_sorted

SCHEMA = "topic string, id bigint, seq bigint, text string"
EDGE_CASE_TOPICS = [
    "007",
    "7",
    "a/b #c",
    "a b c",
    "tea",
    "Tea",
    "",
    " ",
    "ミラゾネ",
    "_x",
    "..",
    "x" * 400,
]


@pytest.fixture
def table(store):
    return store.table("rows", SCHEMA, BY_TOPIC, key=("id", "topic"))


def test_unwritten_table_reads_as_empty_with_declared_schema(table):
    assert table.read().dtypes == make_df(SCHEMA, []).dtypes
    assert table.read().isEmpty() and table.read_where(topic="t").isEmpty()


def test_edge_case_topics_round_trip_through_separate_partitions(table):
    table.replace(make_df(SCHEMA, [(topic, 1, 1, "x") for topic in EDGE_CASE_TOPICS]))
    for topic in EDGE_CASE_TOPICS:
        topic_df = table.read_where(topic=topic)
        assert collect_sorted(topic_df) == [(topic, 1, 1, "x")]
        assert len(topic_df.inputFiles()) == 1
    partition_dirs = {
        path.name.lower() for path in Path(table.path).glob("topic_key=*")
    }
    assert len(partition_dirs) == len(EDGE_CASE_TOPICS)


def test_replace_preserves_other_partitions_and_ignores_empty_input(table):
    table.replace(
        make_df(SCHEMA, [("a", 1, 1, "old"), ("a", 2, 2, "old"), ("b", 1, 3, "kept")])
    )
    files_before = table.read_where(topic="b").inputFiles()
    table.replace(make_df(SCHEMA, [("a", 3, 4, "new")]))
    table.replace(make_df(SCHEMA, []))
    assert collect_sorted(table.read(), "topic", "text") == [
        ("a", "new"),
        ("b", "kept"),
    ]
    assert table.read_where(topic="b").inputFiles() == files_before


class TestUpserts:
    FIRST = (("a", 1, 1, "old"), ("a", 2, 9, "newest"), ("b", 1, 2, "other topic"))
    SECOND = (
        ("a", 1, 4, None),
        ("a", 1, 3, "lost"),
        ("a", 2, 5, "late"),
        ("a", 3, 6, "x"),
    )
    MERGED = (
        ("a", 1, 4, None),
        ("a", 2, 9, "newest"),
        ("a", 3, 6, "x"),
        ("b", 1, 2, "other topic"),
    )

    @pytest.fixture
    def table(self, store):
        table = store.upserted(
            "rows", SCHEMA, by_id_range(2, BY_TOPIC), ("id", "topic")
        )
        for batch in (self.FIRST * 2, self.SECOND):
            table.upsert(make_df(SCHEMA, batch))
        return table

    def test_keeps_highest_seq_regardless_of_order_or_replays(self, table):
        for batch in (self.SECOND, ()):
            table.upsert(make_df(SCHEMA, batch))
        assert collect_sorted(table.read()) == list(self.MERGED)
        assert collect_sorted(table.read_where(topic="a")) == list(self.MERGED[:3])
        assert collect_sorted(
            table.read_folders_of(make_df(SCHEMA, self.MERGED[3:]))
        ) == list(self.MERGED[3:])

    def test_update_with_tied_seq_rewrites_one_bucket_and_is_visible_in_plain_parquet(
        self, spark, table
    ):
        files_before = set(table.read().inputFiles())
        table.upsert(make_df(SCHEMA, [("a", 1, 4, "tie")]))
        (rewritten_file,) = files_before - set(table.read().inputFiles())
        assert (
            len(files_before) == 3
            and "topic_key=a-" in rewritten_file
            and "id_range=0" in rewritten_file
        )
        assert collect_sorted(spark.read.parquet(table.path), *table.columns) == [
            ("a", 1, 4, "tie"),
            *self.MERGED[1:],
        ]
        assert not any(Path(f"{table.path}.staged").iterdir())

    def test_interrupted_partition_swap_loses_no_data(self, spark, table, monkeypatch):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_write_failure(patch, "store/rows")
            table.upsert(make_df(SCHEMA, [("b", 0, 7, "new")]))
        # Simulate a crash after the bucket's old files are deleted but before the new ones are in place.
        for file in Path(table.path).glob("topic_key=b-*/*/*.parquet"):
            file.unlink()
        expected = [*self.MERGED[:3], ("b", 0, 7, "new"), self.MERGED[3]]
        assert (
            collect_sorted(table.read()) == expected
            and collect_sorted(table.read_where(topic="b")) == expected[3:]
        )
        table.upsert(make_df(SCHEMA, []))
        assert (
            collect_sorted(spark.read.parquet(table.path), *table.columns) == expected
        )

    def test_store_persists_initial_bucket_config(self, spark, store):
        Store.create(spark, store.root, Buckets(post_ids_per_bucket=10))
        reopened_table = Store(spark, store.root).raw_posts
        reopened_table.upsert(make_posts(post(1, 9), post(2, 10)))
        assert len(reopened_table.read().inputFiles()) == 2
        with pytest.raises(FileExistsError):
            Store.create(spark, store.root, Buckets())


def test_high_cardinality_keywords_are_bucketed_and_replaced_individually(spark, store):
    def make_scored_df(num_keywords: int, text: str):
        df = spark.range(num_keywords).selectExpr(
            "string(id) AS topic", f"'{text}' AS text"
        )
        return store.scored_texts.empty().unionByName(df, allowMissingColumns=True)

    store.scored_texts.replace(
        make_scored_df(10_000, "old").union(make_scored_df(5, "also old"))
    )
    store.scored_texts.replace(make_scored_df(2, "new"))
    assert len(list(Path(store.scored_texts.path).glob("topic_bucket=*"))) == 64
    assert dict(collect_sorted(store.scored_texts.read().groupBy("text").count())) == {
        "old": 9998,
        "also old": 3,
        "new": 2,
    }


def test_append_allows_duplicates_and_append_missing_skips_existing_keys(table):
    df = make_df(SCHEMA, [("a", 1, 1, "x")])
    table.append(df)
    table.append(df)
    table.append_missing(make_df(SCHEMA, [("a", 1, 1, "x"), ("a", 2, 2, "y")]))
    assert collect_sorted(table.read(), "text") == [("x",), ("x",), ("y",)]


def test_newer_than_stored_drops_stale_topic_versions(table):
    table.replace(make_df(SCHEMA, [("a", 1, 5, "stored"), ("b", 1, 5, "stored")]))
    incoming_df = make_df(
        SCHEMA,
        [("a", 1, 4, "no"), ("b", 1, 6, "no"), ("b", 2, 7, "yes"), ("c", 1, 1, "yes")],
    )
    assert collect_sorted(
        table.newer_than_stored(incoming_df, F.col("seq")), "topic", "text"
    ) == [
        ("b", "yes"),
        ("c", "yes"),
    ]


def test_failed_write_preserves_existing_rows(table):
    table.replace(make_df(SCHEMA, [("a", 1, 1, "kept")]))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            table.read().withColumn("text", F.raise_error("broken").cast("string"))
        )
    assert collect_sorted(table.read(), "text") == [("kept",)]


def test_overwrite_with_empty_input_truncates_table(store):
    table = store.table("rows", SCHEMA, SINGLE_PARTITION)
    table.overwrite(make_df(SCHEMA, [("a", 1, 1, "x")]))
    table.overwrite(make_df(SCHEMA, []))
    assert table.read().isEmpty()


def test_skewed_topic_is_written_by_multiple_tasks(spark, table):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 100 = 0, 'cold', 'hot') AS topic",
        "id",
        "id AS seq",
        "sha2(string(id), 256) AS text",
    )
    table.replace(materialize(df))
    assert len(table.read_where(topic="hot").inputFiles()) > 2
    assert len(table.read_where(topic="cold").inputFiles()) == 1
    assert table.read().count() == 60_000


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            inner_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_file.exists()
        )
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_iteration_and_result_materialization_clean_up_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before, materializer, df = (
        set(checkpoint_dir.iterdir()),
        IterationMaterializer(),
        spark.range(3),
    )
    for _ in range(3):
        df, metrics = materializer.write(df.selectExpr("id + 1 AS id"), total="sum(id)")
    result_df = materialize_result(spark, lambda: materialize(df).filter("id > 3"))
    assert (
        metrics["total"],
        result_df.count(),
        len(set(checkpoint_dir.iterdir()) - paths_before),
    ) == (12, 2, 2)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_settings_respect_user_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_default_settings_persist_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first_stack, ExitStack() as second_stack:
        for stack in (first_stack, second_stack):
            stack.enter_context(default_settings(spark, {key: "5"}))
        first_stack.close()
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None


def test_key_lookup_pushes_range_filter_down_to_scan(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "log"),
        "id bigint, note string",
        SINGLE_PARTITION,
        key=("id",),
    )
    keys_df = make_df("id bigint", [(205,), (205,), (230,), (400,)])
    assert table.read_keys_of(keys_df).isEmpty()
    table.append(spark.range(300).selectExpr("id", "string(id) AS note"))
    matched_df = table.read_keys_of(keys_df)
    assert collect_sorted(matched_df) == [(205, "205"), (230, "230")]
    assert (
        "GreaterThanOrEqual(id,205), LessThanOrEqual(id,400)"
        in matched_df._jdf.queryExecution().toString()
    )
    assert table.read_keys_of(keys_df.filter("false")).isEmpty()
