import json
from pathlib import Path

import pytest

from moodmill import (
    Scorer,
    backfill_keywords,
    ingest_documents,
    ingest_video_documents,
    report_from_store,
    run_dataset_job,
    run_post_job,
    run_upload_job,
    run_video_job,
)
from moodmill.learning.splitter import trained_splitter
from moodmill.plans.posts import score_archive, score_latest_batches
from moodmill.plans.uploads import summarize_store
from moodmill.sources import schemas
from moodmill.sources.datasets import read_dataset
from tests.faults import inject_write_failure
from tests.samples import (
    timestamp_at,
    documents,
    make_df,
    item,
    post,
    make_posts,
    response,
    make_responses,
    collect_sorted,
    uploads,
)


class TestPosts:
    def test_job_archives_scores_and_reports_idempotently(self, store, scorer):
        posts_df = make_posts(
            post(1, 1, "Tea is good"),
            post(2, 2, "tea and cake"),
            post(3, 3, "bad cake"),
        )
        for _ in range(2):
            report = run_post_job(
                ["tea", "cake", "soup", ""], posts_df, store.root, scorer
            )
            expected = [("cake", 2), ("cake", 3), ("tea", 1), ("tea", 2)]
            assert collect_sorted(store.raw_posts.read(), "topic", "id") == expected
            assert collect_sorted(store.scored_posts.read(), "topic", "id") == expected
        assert dict(collect_sorted(report.keywords)) == {
            "tea": "ok",
            "cake": "ok",
            "soup": "no_match",
            "": "empty_keyword",
        }
        assert collect_sorted(
            report.shares.filter("topic = 'tea'"), "label", "share_pct"
        ) == [
            ("Neutral Tweets", 50),
            ("Positive Tweets", 50),
        ]
        assert collect_sorted(report.examples, "topic", "tweet_id", "user") == [
            ("cake", "3", "Ann"),
            ("tea", "1", "Ann"),
        ]
        assert collect_sorted(report.points.filter("topic = 'tea'")) == [
            ("tea", 0, 0, 1),
            ("tea", 0.6, 0, 1),
        ]

    def test_unmatched_keyword_retains_but_does_not_report_old_scores(
        self, store, scorer
    ):
        keywords = ["tea", "cake"]
        run_post_job(keywords, make_posts(post(1, 1, "tea cake")), store.root, scorer)
        report = run_post_job(
            keywords, make_posts(post(2, 2, "cake")), store.root, scorer
        )
        assert collect_sorted(report.summary, "topic", "n") == [("cake", 1)]
        assert collect_sorted(store.scored_posts.read(), "topic", "id") == [
            ("cake", 2),
            ("tea", 1),
        ]
        assert store.raw_posts.read().count() == 3

    def test_limit_keeps_most_popular_posts(self, store, scorer):
        posts_df = make_posts(post(1, 1, "tea"), post(2, 2, "tea", favorite_count=1))
        assert collect_sorted(
            run_post_job("tea", posts_df, store.root, scorer, limit=1).scored, "id"
        ) == [(2,)]

    def test_late_arriving_batch_does_not_overwrite_newer_scores(self, store, scorer):
        score_latest_batches(
            make_posts(post(1, 1), post(2, 2, fetched_at=timestamp_at(days=2))),
            store.root,
            scorer,
        )
        score_latest_batches(
            make_posts(post(3, 3, fetched_at=timestamp_at(days=1))), store.root, scorer
        )
        assert collect_sorted(store.scored_posts.read(), "id") == [(2,)]

    @pytest.mark.parametrize("copies", [1, 2, 1200])
    def test_score_archive_keeps_latest_version_of_edge_case_and_duplicate_rows(
        self, store, scorer, copies
    ):
        rows = [
            *(post(2, 1, None), post(1, 1), post(3, 1, "", topic="")),
            *(post(4, None), post(5, None, "bad")),
            *(
                post(7, 1, topic=None, by=None),
                post(6, 1, "bad", topic=None),
                post(None, 1, "bad", topic=None),
            ),
        ]
        score_archive(make_posts(*rows * copies), store.root, scorer)
        assert collect_sorted(
            store.scored_posts.read(), "seq", "topic", "tweet_id", "user", "polarity"
        ) == [
            (2, "t", "1", "Ann", None),
            (3, "", "1", "Ann", "neutral"),
            (5, "t", None, "Ann", "negative"),
            (7, None, "1", None, "positive"),
        ]

    def test_score_archive_overwrites_only_input_topics_and_empty_input_is_noop(
        self, store, scorer
    ):
        for posts_df in (
            make_posts(post(1, 1), post(2, 2, topic="kept")),
            make_posts(post(3, 3)),
            make_posts(),
        ):
            score_archive(posts_df, store.root, scorer)
        assert collect_sorted(store.scored_posts.read(), "topic", "id") == [
            ("kept", 2),
            ("t", 3),
        ]

    def test_documents_are_archived_unchanged_or_quarantined_once(self, store, scorer):
        # The invalid payloads are synthetic.
        full_payload = '{ "extra": [1.50], "id": 7, "full_text": "bad" }'
        rows = [
            (1, "t", '{"id": 7}'),
            (2, "t", full_payload),
            (3, "t", '{"id": 7'),
            (4, "t", "{}"),
        ]
        for _ in range(2):
            outcomes_df = ingest_documents(documents(*rows, *rows), store.root, scorer)
            assert collect_sorted(
                outcomes_df, "seq", "outcome", "id", "payload", "compound_score"
            ) == [
                (1, "replaced", 7, None, None),
                (2, "stored", 7, full_payload, -0.5423),
                (3, "malformed", None, None, None),
                (4, "bad_id", None, None, None),
            ]
        assert collect_sorted(store.bad_documents.read(), "seq", "defect") == [
            (3, "malformed"),
            (4, "bad_id"),
        ]

    def test_rerun_with_different_lexicon_updates_stored_scores(self, store):
        for valence, expected_score in ((2.0, 0.4588), (-2.0, -0.4588)):
            scorer = Scorer(make_df(schemas.LEXICON, [("wicked", valence)]))
            outcomes_df = ingest_documents(
                documents((1, "t", '{"id": 1, "full_text": "wicked"}')),
                store.root,
                scorer,
            )
            assert collect_sorted(outcomes_df, "compound_score") == [(expected_score,)]

    def test_post_matching_multiple_keywords_is_scored_once(
        self, store, scorer, monkeypatch
    ):
        row_counts, original_score = [], scorer.score
        monkeypatch.setattr(
            scorer,
            "score",
            lambda df, text: row_counts.append(df.count()) or original_score(df, text),
        )
        report = run_post_job(
            ["a", "b", "c"],
            make_posts(post(1, 1, "abc"), post(2, 2, "x")),
            store.root,
            scorer,
        )
        assert (row_counts, report.scored.count()) == ([1], 3)


class TestExistingStores:
    def test_report_from_store_matches_job_report_prunes_partitions_and_is_read_only(
        self, spark, store, scorer
    ):
        posts_df = make_posts(
            post(1, 1, "good tea"), post(2, 2, "bad tea cake"), post(3, 3, "cake")
        )
        expected = collect_sorted(
            run_post_job(["tea", "cake"], posts_df, store.root, scorer).summary.filter(
                "topic = 'tea'"
            )
        )
        files_before = set(Path(store.root).rglob("*"))
        report = report_from_store(spark, store.root, "posts", ["tea", "Tea"])
        assert collect_sorted(report.summary) == expected and report.points.count() == 2
        assert collect_sorted(report.keywords) == [("Tea", "no_match"), ("tea", "ok")]
        assert [
            "scored/posts/topic_key=tea-" in path
            for path in report.summary.inputFiles()
        ] == [True]
        assert report_from_store(spark, store.root, "videos", "tea").summary.isEmpty()
        assert set(Path(store.root).rglob("*")) == files_before

    def test_backfill_matches_new_keywords_against_prepared_texts(
        self, spark, store, scorer, rule_words
    ):
        files = [
            ("a.txt", "soup", "Good tea. Bad tea. Hot soup."),
            *[("b.csv", "x", "t\nsad tea")] * 2,
        ]
        run_upload_job(uploads(*files), store.root, scorer, rule_words)
        for _ in range(2):
            report = backfill_keywords(spark, ["tea", "jam", ""], store.root, scorer)
            assert dict(
                collect_sorted(store.scored_texts.read().groupBy("topic").count())
            ) == {"soup": 1, "tea": 4}
        assert collect_sorted(report.by_file) == [
            ("tea", "a.txt", 1, 1, 1, 0, "Good tea.", "Bad tea."),
            ("tea", "b.csv", 2, 0, 2, 0, None, "sad tea"),
        ]
        assert collect_sorted(report.keywords) == [
            ("", "empty_keyword"),
            ("jam", "no_match"),
            ("tea", "ok"),
        ]


class TestVideos:
    def test_ingest_preserves_unknown_fields_and_quarantines_invalid_responses(
        self, store, scorer
    ):
        full_item = {
            "etag": "e",
            "id": {"videoId": "v"},
            "snippet": {"title": "good", "channelTitle": 5},
            "new": [1],
        }
        # The invalid responses are synthetic.
        payloads = [
            json.dumps({"items": [{"etag": "e"}, full_item, None, {"etag": 5}]}),
            '{"items": []}',
        ]
        payloads += ['{"items": "[]"}', "[]", '{"items": [', None]
        documents_df = make_df(
            schemas.VIDEO_DOCUMENTS,
            [(n, "t", payload) for n, payload in enumerate(payloads)] * 2,
        )
        for _ in range(2):
            outcomes = sorted(
                ingest_video_documents(documents_df, store.root, scorer).collect()
            )
        expected = [
            "replaced",
            "stored",
            "no_etag",
            "no_etag",
            "empty",
            *["malformed"] * 4,
        ]
        assert [row.outcome for row in outcomes] == expected
        assert json.loads(outcomes[1].item) == full_item and outcomes[1][5:] == (
            "e",
            "v",
            "good",
            None,
            None,
            0.4588,
            1,
            0,
        )
        assert [
            defect
            for _, defect in collect_sorted(store.bad_responses.read(), "seq", "defect")
        ] == [*("no_items_array", "not_an_object", "malformed", "malformed")]
        assert collect_sorted(store.unkeyed_video_items.read(), "item_no", "item") == [
            (3, "null"),
            (4, '{"etag":5}'),
        ]

    def test_scores_only_titles_and_archives_one_version_per_etag(self, store, scorer):
        initial_items = [
            item("a", "tea", "e1", description="awful"),
            item("b", None, None, description="tea"),
        ]
        report = run_video_job(
            "tea", make_responses(response(1, initial_items)), store.root, scorer
        )
        assert collect_sorted(report.summary, "label", "n", "share_pct") == [
            ("Neutral Videos", 1, 100)
        ]
        assert collect_sorted(report.scored, "video_id", "compound_score") == [
            ("a", 0),
            ("b", None),
        ]

        run_video_job(
            "tea",
            make_responses(response(2, [item("a", "good tea", "e2")])),
            store.root,
            scorer,
        )
        archived = collect_sorted(store.raw_videos.read(), "etag", "snippet.title")
        assert archived == [("e1", "tea"), ("e2", "good tea")]
        assert collect_sorted(store.unkeyed_videos.read(), "id.video_id") == [("b",)]

    def test_empty_response_returns_empty_report_and_preserves_scores(
        self, store, scorer
    ):
        run_video_job(
            "good", make_responses(response(1, [item("a")])), store.root, scorer
        )
        assert run_video_job(
            "good", make_responses(response(2, [])), store.root, scorer
        ).summary.isEmpty()
        assert store.scored_videos.read().count() == 1


class TestDatasets:
    @pytest.fixture
    def run(self, tmp_path, store, scorer, rule_words):
        def write_and_run(files: dict[str, str], **options):
            dataset_dir = tmp_path / "my data"
            dataset_dir.mkdir(exist_ok=True)
            for name, content in files.items():
                (dataset_dir / name).write_bytes(content.encode())
            return run_dataset_job(
                str(dataset_dir), ["tea", ""], store.root, scorer, rule_words, **options
            )

        return write_and_run

    def test_text_files_are_split_into_sentences_and_each_run_appends(self, run, store):
        files = {"a.txt": "Good tea. Dr. Lee left\r\n\r\n", "b.TXT": "bad tea. Tea"}
        run(files)
        scored_df = run(files).scored
        assert collect_sorted(scored_df, "text", "polarity") == [
            ("Good tea.", "positive"),
            ("bad tea.", "negative"),
        ]
        dataset_filter = {"format": "txt", "file_name": "my data"}
        assert store.raw_files.read_where(**dataset_filter).count() == 2 * 3
        assert store.prepared_texts.read_where(**dataset_filter).count() == 2 * 4
        assert not store.scored_posts.exists()

    def test_csv_cells_are_preserved_and_long_numbers_are_not_inferred_as_text(
        self, run, store
    ):
        files = {
            "a.csv": f'n,the.text,other\n{"1" * 50}," good, ""tea""\nyes. ",tea\n',
            "b.csv": "n,the.text,other\r\n007,,x\r\n",
        }
        assert collect_sorted(run(files).scored, "text") == [(' good, "tea"\nyes. ',)]
        assert collect_sorted(store.raw_files.read(), "cells")[0] == (
            ["007", None, "x"],
        )
        assert collect_sorted(run(files, text_column="other").scored, "text") == [
            ("tea",)
        ]

    def test_csv_headers_allow_duplicate_names_but_must_match_across_files(self, run):
        assert collect_sorted(run({"a.csv": "x,x,\n1,tea,\n"}).scored, "text") == [
            ("tea",)
        ]
        with pytest.raises(Exception, match="header does not conform"):
            run({"a.csv": "n,t\n1,tea\n", "b.csv": "t,n\ntea,2\n"})

    def test_later_upload_overwrites_dataset_scores(
        self, run, store, scorer, rule_words
    ):
        run({"a.txt": "good tea"})
        run_upload_job(
            uploads(("b.txt", "tea", "bad tea")), store.root, scorer, rule_words
        )
        assert collect_sorted(store.scored_texts.read(), "text") == [("bad tea",)]

    @pytest.mark.parametrize("name", ["a.txt", "a.csv", "a.json"])
    def test_byte_order_mark_is_stripped(self, run, name):
        content = {"a.txt": "tea", "a.csv": "t\ntea", "a.json": '{"t": "tea"}'}[name]
        report = run({name: "\N{ZERO WIDTH NO-BREAK SPACE}" + content}, text_column="t")
        assert collect_sorted(report.scored, "text") == [("tea",)]

    def test_json_files_can_have_different_schemas(self, run, store):
        nested = {"note": "a very long nested text about tea"}
        files = {
            "a.json": json.dumps(
                [{"body": "Good. TEA", "meta": nested}, {"id": 1}], indent=2
            ),
            "b.json": json.dumps({"body": "tea"}),
        }
        assert collect_sorted(run(files, ignore_case=True).scored, "text") == [
            ("Good. TEA",),
            ("tea",),
        ]
        archived = (
            store.raw_files.read()
            .filter("array_contains(json_types, 'object')")
            .first()
        )
        assert json.loads(archived.cells[archived.column_names.index("meta")]) == nested

    def test_json_lines_preserve_per_record_types(self, run, store):
        records = [
            {"id": 9007199254740993, "meta": "x", "body": "good tea"},
            {"id": 1.5, "meta": {"note": "a very long nested text"}, "body": "bad tea"},
            {"body": 1234567890123},
        ]
        report = run(
            {
                "a.json": "\n".join(map(json.dumps, records)) + "\n\n",
                "b.json": '[\n{"body": "tea"}\n]',
            }
        )
        assert collect_sorted(report.scored, "text") == [
            ("bad tea",),
            ("good tea",),
            ("tea",),
        ]
        archived = [row.cells for row in store.raw_files.read().collect()]
        assert len(archived) == 4 and ["good tea", "9007199254740993", "x"] in archived

    @pytest.mark.parametrize("indent", [None, 1])
    def test_large_json_array_is_parsed_in_chunks(self, spark, tmp_path, indent):
        records = [
            {"n": n, "t": '},{"' * 30, "deep": [{"a": [{}]}]} for n in range(7001)
        ]
        (tmp_path / "a.json").write_text(json.dumps(records, indent=indent))
        result_df = read_dataset(spark, str(tmp_path), "json").selectExpr(
            "int(cells[1])", "cells[2]"
        )
        assert collect_sorted(result_df) == [
            (record["n"], record["t"]) for record in records
        ]

    def test_retry_with_same_run_id_is_idempotent(self, run, store, monkeypatch):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_write_failure(patch, "prepared/texts")
            run({"a.txt": "Good tea. Soup"}, run_id=7)
        assert run({}, run_id=7).scored.count() == 1
        assert (
            store.raw_files.read().count(),
            store.prepared_texts.read().count(),
        ) == (1, 2)

    def test_reader_options_set_csv_dialect(self, run):
        assert collect_sorted(
            run({"a.csv": "n;t\n1;tea, please"}, options={"sep": ";"}).scored, "text"
        ) == [("tea, please",)]

    def test_job_runs_with_trained_splitter_and_default_scorer(self, tmp_path, store):
        (tmp_path / "a.txt").write_text("Sgt. Lind likes tea. Soup.")
        model_df = make_df(
            "word string, is_abbreviation boolean, is_starter boolean",
            [("sgt", True, False)],
        )
        report = run_dataset_job(
            str(tmp_path / "a.txt"),
            "tea",
            store.root,
            splitter=trained_splitter(model_df),
        )
        assert collect_sorted(report.scored, "text", "polarity") == [
            ("Sgt. Lind likes tea.", "positive")
        ]

    @pytest.mark.parametrize(
        ("files", "complaint"),
        [
            ({"a.csv": "n,empty\n1,\n"}, "no text column"),
            ({"a.json": "[]"}, "no text column"),
            ({"a.json": '{"t": "tea"}\n{"t": '}, "a.json is malformed"),
            ({"a.csv": 't\n"tea\nmore tea\n'}, "a.csv has a quote that is not closed"),
            ({"a.pdf": "tea"}, "found: unsupported"),
            ({"a.txt": "tea", "b.csv": "tea"}, "found: csv, txt"),
        ],
    )
    def test_invalid_datasets_raise_descriptive_errors(self, run, files, complaint):
        with pytest.raises(ValueError, match=complaint):
            run(files)


class TestUploads:
    BACKLOG = (
        ("a.txt", "tea", "good tea. bad tea. sad tea. soup"),
        ("a.txt", "tea", "great tea"),
        ("b.csv", "tea", "t\nTea"),
        ("b.csv", "tea", "n\n1"),
        ("c.json", "tea", "{"),
        ("c.json", "", "{"),
        ("d.pdf", "", "tea"),
        ("e.txt", "tea", ""),
    )
    INVENTORY = (
        ("prepared", "a.txt", 5, 2, 2),
        ("prepared", "b.csv", 1, 1, 3),
        ("raw", "a.txt", 2, 2, 2),
        ("raw", "b.csv", 2, 2, 4),
        ("scored", "tea", 1, 1, 2),
    )

    def test_each_upload_is_evaluated_independently(self, store, scorer, rule_words):
        report = run_upload_job(uploads(*self.BACKLOG), store.root, scorer, rule_words)
        results = collect_sorted(report.verdicts.drop("file_name", "keyword"))
        assert results[0] == (1, "ok", 1, 2, 0, 33, 67, 0, "good tea.", "bad tea.")
        assert results[1] == (2, "ok", 1, 0, 0, 100, 0, 0, "great tea", None)
        failure_statuses = [
            "no_match",
            "no_text_column",
            "malformed",
            "empty_keyword",
            "unsupported",
            "no_match",
        ]
        assert [row[1:] for row in results[2:]] == [
            (status, *[None] * 8) for status in failure_statuses
        ]
        assert report.examples.count() == 4 and report.points.count() == 3
        assert collect_sorted(summarize_store(store)) == list(self.INVENTORY)

    @pytest.mark.parametrize(
        "lost_table", ["prepared/texts", "scored/texts", "uploads/verdicts"]
    )
    def test_restart_after_write_failure_does_not_lose_or_duplicate_rows(
        self, store, scorer, rule_words, monkeypatch, lost_table
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_write_failure(patch, lost_table)
            run_upload_job(uploads(*self.BACKLOG[:3]), store.root, scorer, rule_words)
        run_upload_job(uploads(*self.BACKLOG), store.root, scorer, rule_words)
        assert collect_sorted(summarize_store(store)) == list(self.INVENTORY)

    def test_processed_uploads_are_skipped_and_late_upload_does_not_overwrite_scores(
        self, store, scorer, rule_words
    ):
        run_upload_job(
            uploads(*self.BACKLOG[1:], first_id=2), store.root, scorer, rule_words
        )
        for expected_matches in (3, 0):
            report = run_upload_job(
                uploads(*self.BACKLOG), store.root, scorer, rule_words
            )
            assert (report.matches.count(), report.verdicts.count()) == (
                expected_matches,
                len(self.BACKLOG),
            )
        assert collect_sorted(summarize_store(store)) == list(self.INVENTORY)
