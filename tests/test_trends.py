import pytest

from moodmill.analytics import trends
from moodmill.plans.posts import score_posts
from tests.samples import timestamp_at, post, make_posts, collect_sorted


def test_spike_must_be_strictly_above_threshold_and_after_first_week(scorer):
    daily_negative_counts = {
        "level": [3] * 8,
        "above": [3] * 7 + [4],
        "too_early": [1, 0, 0, 0, 0, 0, 9],
        "after_silence": [1] + [0] * 20 + [3],
        "too_few": [1] + [0] * 20 + [2],
    }
    topic_days = [
        (topic, day)
        for topic, counts in daily_negative_counts.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    rows = [
        post(n, n, "bad", topic, created_at=timestamp_at(days=day))
        for n, (topic, day) in enumerate(topic_days)
    ]
    spikes_df = trends.negative_spikes(score_posts(make_posts(*rows), scorer))
    assert collect_sorted(
        spikes_df, "topic", "n_negative", "baseline_mean", "baseline_sd"
    ) == [
        ("above", 4, 3, 0),
        ("after_silence", 3, 0, 0),
    ]


def test_trend_fit_requires_two_distinct_timestamps_and_keeps_microsecond_precision(
    scorer,
):
    posts_df = make_posts(
        post(1, 1, "good", "once"),
        post(2, 2, "bad", "once"),
        post(3, 3, "x", "twice"),
        post(4, 4, "good", "twice", created_at=timestamp_at(microseconds=1)),
    )
    one_timestamp_fit, two_timestamp_fit = collect_sorted(
        trends.trend_fit(score_posts(posts_df, scorer))
    )
    assert one_timestamp_fit == ("once", 2, None, None, None)
    assert two_timestamp_fit[2:4] == pytest.approx(
        (0.4588 * 86_400e6, 0.4588), rel=1e-12
    )


def test_daily_trend_is_unchanged_by_storage_round_trip(scorer, store):
    scored_df = score_posts(
        make_posts(post(1, 1), post(2, 2, "bad", created_at=timestamp_at(days=8))),
        scorer,
    )
    store.scored_posts.replace(scored_df)
    daily_rows = collect_sorted(trends.daily_trend(store.scored_posts.read()))
    assert daily_rows == collect_sorted(trends.daily_trend(scored_df))
    assert [row[-1] for row in daily_rows] == [0.4588] * 7 + [None, -0.5423]
