"""Run each streaming job on two batches. The second batch fails after its last write and is retried."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from moodmill.storage.table import Table
from moodmill.streaming.first_seen import (
    ComplaintReplies,
    HourlySentiment,
    NegativeAlerts,
    TopExamples,
)
from moodmill.streaming.last_seen import PolarityCounts, PostScores, VideoReports
from moodmill.streaming.uploads import UploadIntake
from tests.faults import inject_write_failure
from tests.samples import (
    timestamp_at,
    documents,
    item,
    post,
    make_posts,
    response,
    make_responses,
    collect_sorted,
    uploads,
)


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    landing_dir = str(tmp_path / "landing")

    def run_batch(job, batch_df, fail_after: str | None = None):
        batch_df.write.mode("append").parquet(landing_dir)
        if fail_after:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                inject_write_failure(patch, fail_after, after=True)
                job.start(job.read_landing(landing_dir)).awaitTermination()
        job.start(job.read_landing(landing_dir)).awaitTermination()
        return job.result()

    return run_batch


def test_post_scores_keep_latest_valid_document(store, scorer, deliver):
    job = PostScores(store, scorer)
    deliver(
        job,
        documents(
            (5, "t", '{"id": 1, "full_text": "good"}'),
            (6, "t", '{"id": 2, "lang": "en"}'),
        ),
    )
    # The truncated payload is synthetic test data.
    second_batch = documents(
        (1, "t", '{"id": 1}'), (7, "t", '{"id": 2}'), (8, "t", '{"id": 1')
    )
    result_df = deliver(job, second_batch, fail_after="scored/documents")
    assert collect_sorted(result_df, "tweet_id", "seq", "lang", "polarity") == [
        ("1", 5, None, "positive"),
        ("2", 7, None, None),
    ]
    assert collect_sorted(store.bad_documents.read(), "seq") == [(8,)]


def test_polarity_counts_apply_edits_and_ignore_stale_versions(store, scorer, deliver):
    job = PolarityCounts(store, scorer)
    initial_posts = [
        post(10, 1),
        post(11, 2),
        post(12, 3, None),
        post(13, 1, topic="u"),
    ]
    assert collect_sorted(deliver(job, make_posts(*initial_posts))) == [
        ("t", 2, 0, 0, 1),
        ("u", 1, 0, 0, 0),
    ]
    second_batch = make_posts(
        *initial_posts,
        post(20, 1, "bad"),
        post(1, 2, "bad"),
        post(21, 3, "x"),
        post(2, 4, None),
    )
    assert collect_sorted(deliver(job, second_batch, fail_after="counts")) == [
        ("t", 1, 1, 1, 1),
        ("u", 1, 0, 0, 0),
    ]


def test_hourly_sentiment_counts_first_seen_versions_including_late_arrivals(
    store, scorer, deliver
):
    job = HourlySentiment(store, scorer)
    dst_gap_hour = timestamp_at(days=6, hours=2)
    versions = [post(n, 1, "bad") for n in range(30, 1, -1)] + [post(1, 1, "good")]
    deliver(
        job,
        make_posts(
            *versions,
            post(31, 2, None),
            post(32, 3, created_at=timestamp_at(days=6, minutes=179)),
        ),
    )
    second_batch = make_posts(
        post(40, 1, "bad"), post(41, 2), post(42, 4, "x"), post(43, 5, created_at=None)
    )
    assert collect_sorted(deliver(job, second_batch, fail_after="hours")) == [
        ("t", timestamp_at(), 1, 0, 1, 0.2294),
        ("t", dst_gap_hour, 1, 0, 0, 0.4588),
    ]


def test_late_posts_retract_alert(store, scorer, deliver):
    job = NegativeAlerts(store, scorer)
    complaints = [
        post(n, n, "bad", created_at=timestamp_at(hours=hour))
        for n, hour in enumerate((0, 2, 5.99))
    ]
    assert collect_sorted(deliver(job, make_posts(*complaints, post(3, 3)))) == [
        ("t", timestamp_at(), 4, 3)
    ]
    assert deliver(job, make_posts(post(4, 4)), fail_after="windows").isEmpty()
    assert collect_sorted(job.windows.read().filter("n_negative = 3"), "n") == [(5,)]


def test_top_examples_ranks_first_seen_versions(store, scorer, deliver):
    job = TopExamples(store, scorer)
    deliver(job, make_posts(*(post(n, 10 + n) for n in range(6))))
    second_batch = make_posts(
        post(7, 10, "awful"), post(8, 99, "great"), post(9, 1), post(10, 2, "bad")
    )
    assert collect_sorted(
        deliver(job, second_batch, fail_after="board"), "polarity", "rank", "id"
    ) == [
        ("negative", 1, 2),
        *(
            ("positive", rank, post_id)
            for rank, post_id in enumerate((99, 1, 10, 11, 12), 1)
        ),
    ]


def test_complaint_replies_are_counted_regardless_of_arrival_order(
    store, scorer, deliver
):
    def make_reply(seq: int, parent_id: int, **delay: float) -> dict:
        return post(
            seq,
            100 + seq,
            None,
            in_reply_to_id=parent_id,
            created_at=timestamp_at(**delay),
        )

    job = ComplaintReplies(store, scorer)
    first_batch = make_posts(
        post(1, 1, "bad"),
        make_reply(2, 1, hours=24),
        make_reply(3, 2, seconds=1.9),
        make_reply(4, 2, seconds=-1),
    )
    assert collect_sorted(deliver(job, first_batch)) == [(1, "t", 1, 102, 86_400)]
    second_batch = make_posts(
        post(5, 2, "bad"),
        post(6, 3, "bad", in_reply_to_id=3),
        make_reply(7, 1, hours=0),
        make_reply(8, 1, hours=24, microseconds=1),
    )
    assert collect_sorted(deliver(job, second_batch, fail_after="complaints")) == [
        (1, "t", 2, 107, 0),
        (2, "t", 1, 103, 1),
        (3, "t", 0, None, None),
    ]


def test_only_newer_response_with_videos_replaces_topic(store, scorer, deliver):
    job = VideoReports(store, scorer)
    deliver(
        job,
        make_responses(
            *(response(5 + n, [item("v")], topic) for n, topic in enumerate("abc"))
        ),
    )
    newer = response(
        9, [item("w", "bad", "e2"), item("w", "bad", "e2"), item("x", None)], "c"
    )
    second_batch = make_responses(
        response(1, [item("v", "bad")], "a"),
        response(8, [item(None)], "b"),
        newer,
        newer,
    )
    assert collect_sorted(deliver(job, second_batch, fail_after="scored/videos")) == [
        ("a", 5, 1, 0, 0, 0),
        ("b", 6, 1, 0, 0, 0),
        ("c", 9, 0, 2, 0, 1),
    ]
    assert store.raw_videos.read().count() == 4


def test_uploads_are_archived_and_counted_exactly_once(
    store, scorer, rule_words, deliver
):
    job = UploadIntake(store, scorer, rule_words)
    files = [("a.txt", "tea", "good tea"), ("b.json", "tea", "{"), ("a.txt", "", "x")]
    deliver(job, uploads(*files))
    second_batch = uploads(files[0], ("c.txt", "tea", "soup"), first_id=4)
    assert collect_sorted(
        deliver(job, second_batch, fail_after="uploads/verdicts")
    ) == [
        ("", 0, 0, 1, 0, 0, 0),
        ("tea", 2, 1, 1, 2, 0, 0),
    ]
    assert collect_sorted(job.failures(), "upload_id", "status") == [
        (2, "malformed"),
        (3, "empty_keyword"),
    ]
    assert collect_sorted(store.raw_files.read(), "upload_id") == [(1,), (4,), (5,)]


@pytest.mark.parametrize("kind", [PolarityCounts, NegativeAlerts, ComplaintReplies])
def test_small_batch_reads_and_rewrites_few_existing_files(
    store, scorer, deliver, monkeypatch, kind
):
    def make_complaint(seq: int, week: int) -> dict:
        return post(
            seq,
            week * store.buckets.post_ids_per_bucket + seq,
            "bad",
            created_at=timestamp_at(weeks=week, hours=12),
        )

    def list_files() -> set[Path]:
        return set(Path(store.root).rglob("*.parquet"))

    def read_and_track_files(table: Table, folders):
        df = original_read(table, folders)
        scanned_files.update(
            Path(path.removeprefix("file://")) for path in df.inputFiles()
        )
        return df

    job = kind(store, scorer)
    scanned_files = set()
    original_read = Table._read
    deliver(job, make_posts(*(make_complaint(seq, seq // 3) for seq in range(60))))
    files_before = list_files()
    monkeypatch.setattr(Table, "_read", read_and_track_files)
    monkeypatch.setattr(job, "result", lambda: None)
    deliver(job, make_posts(make_complaint(60, 0), make_complaint(61, 19)))
    assert (
        len(files_before) > 20
        and len(files_before - list_files()) <= 4
        and 0 < len(files_before & scanned_files) <= 4
    )
