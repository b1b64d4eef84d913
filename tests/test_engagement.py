"""Edge-case tests for engagement growth between fetches, using synthetic posts."""

import pytest

from moodmill.analytics.engagement import engagement_growth
from tests.samples import timestamp_at, post, make_posts, collect_sorted


@pytest.mark.parametrize("copies", [1, 2, 400])
def test_growth_ignores_duplicates_and_keeps_null_keys_and_texts(scorer, copies):
    refetched_at = timestamp_at(hours=2)
    rows = [
        post(1, 1, None, fetched_at=refetched_at, favorite_count=9, retweet_count=1),
        post(2, 1, favorite_count=3),
        post(3, 1, "bad", favorite_count=5),
        *(
            post(4, 1, "", topic=None),
            post(5, 1, "bad", topic=None, fetched_at=refetched_at),
        ),
        *(
            post(6, None, retweet_count=4),
            post(7, None, fetched_at=refetched_at, retweet_count=1),
        ),
        *(post(8, 2), post(9, 2), post(10, 2, topic="other", fetched_at=refetched_at)),
        *(post(11, 3, fetched_at=None), post(12, 3)),
    ]
    assert collect_sorted(engagement_growth(make_posts(*rows * copies), scorer)) == [
        (None, 1, 2, None, None, None, "neutral", "negative"),
        ("t", None, 2, -3, None, None, "positive", "positive"),
        ("t", 1, 3, None, 6, 3.0, "positive", None),
    ]


def test_growth_is_empty_for_empty_input(scorer):
    assert engagement_growth(make_posts(), scorer).isEmpty()
