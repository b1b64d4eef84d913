"""Test queries on small synthetic tables against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from moodmill.queries.catalog import QUERIES
from tests.comparison import assert_same_rows
from tests.odd_tables import write_tables
from tests.samples import LEXICON, RULE_WORDS, timestamp_at, item, post, response

GOOD, GREAT, BAD = 0.4588, 0.6124, -0.5423
MARCH = date(2024, 3, 1)
CLASSES = ("positive", "negative", "neutral")
INT_MAX = 2**31 - 1


def date_at(offset: int) -> date:
    return timestamp_at(days=offset).date()


def make_post_row(text: str | None = "good", topic: str = "t", **columns) -> dict:
    return {"text": text, "topic": topic, **columns}


def feed(*rows: dict) -> dict[str, list]:
    """Build the posts table in ingestion order. ``post_id`` defaults to 100 plus the row index."""
    rows_with_ids = [{"post_id": 100 + seq, **row} for seq, row in enumerate(rows)]
    return {"posts": [post(seq, **row) for seq, row in enumerate(rows_with_ids)]}


def make_topics_table(*topics: str) -> dict[str, list]:
    return {"topics": [(topic, None) for topic in topics]}


def make_airline_messages_table(
    *rows: tuple[str | None, str | None]
) -> dict[str, list]:
    return {
        "airline_messages": [
            {"record_id": i, "message": text, "rating": rating}
            for i, (text, rating) in enumerate(rows)
        ]
    }


def make_forum_posts_table(*bodies: str | None) -> dict[str, list]:
    return {
        "forum_posts": [{"record_id": i, "body": body} for i, body in enumerate(bodies)]
    }


def compute_pagerank(edges: dict[str, list[str]]) -> dict[str, float]:
    ranks = dict.fromkeys(edges, 1 / len(edges))
    for _ in range(20):
        contribs = [
            (ranks[node] / len(targets or edges), targets or edges)
            for node, targets in edges.items()
        ]
        ranks = {
            node: 0.15 / len(edges)
            + 0.85 * sum(contrib for contrib, targets in contribs if node in targets)
            for node in edges
        }
    return ranks


EDITS = [
    (2, "good", 3.0),
    (1, "good", None),
    (3, "bad", None),
    (4, "new", 2.0),
    (5, "GREAT", -1.0),
]
UNRATED = [("x", "Neutral"), (None, "neutral")]
RANKS = compute_pagerank({"a": ["b", "A"], "b": ["A"], "A": []})
DUPLICATE_VIDEO_RESPONSE = response(
    1, [item("v", "good", "e1"), item("v", "good", "e2"), item("v", None)]
)

EXAMPLES = {
    "has_matches": (
        make_topics_table("tea", "Tea", "jam", "")
        | {"text_lines": [(1, "steam")]}
        | make_airline_messages_table(("Tea", None))
        | make_forum_posts_table(None),
        [
            ("tea", True, False, False),
            ("Tea", False, True, False),
            ("jam", False, False, False),
        ],
    ),
    "rescore_archive": (
        feed(
            make_post_row("good"),
            make_post_row("great"),
            make_post_row("bad"),
            make_post_row("new"),
            make_post_row(None),
        )
        | {"lexicon_edits": EDITS},
        [
            ("t", "positive", "positive", 2, 1, (GREAT - GOOD) / 2),
            ("t", "negative", "neutral", 1, 1, -BAD),
            ("t", "neutral", "positive", 1, 1, GOOD),
        ],
    ),
    "sentiment_rollup": (
        feed(
            make_post_row(post_id=1, lang=None),
            make_post_row("bad", "u", post_id=1, lang="und"),
            make_post_row(None),
            make_post_row(created_at=None),
        ),
        [
            (topic, lang, month, *metrics)
            for topic, metrics in {
                "t": (1, 0, 0, 1, GOOD),
                "u": (0, 1, 0, 1, BAD),
                None: (1, 1, 0, 1, (GOOD + BAD) / 2),
            }.items()
            for lang in ("und", None)
            for month in (MARCH, None)
        ],
    ),
    "share_of_voice": (
        feed(
            make_post_row(),
            make_post_row("x"),
            make_post_row("x"),
            make_post_row("x", "u"),
            make_post_row("bad", "v"),
            make_post_row(None, "u"),
            make_post_row("bad", "T"),
        )
        | {"topics": [("t", "s"), ("u", "s"), ("v", None)]},
        [("t", MARCH, "s", 3, 0.75, 1.0, None), ("u", MARCH, "s", 1, 0.25, 0.0, None)],
    ),
    "source_comparison": (
        feed(
            make_post_row("good", "tea"),
            make_post_row(None, "tea"),
            make_post_row("bad tea", "other"),
        )
        | {"text_lines": [(1, "bad tea. good soup. great tea")]}
        | make_airline_messages_table(("tea. good", None), ("tea. good", None))
        | make_forum_posts_table("bad Tea")
        | make_topics_table("tea", ""),
        [
            ("tea", "posts", 1, 0, 0, GOOD),
            ("tea", "videos", 0, 0, 0, None),
            ("tea", "txt", 1, 1, 0, (GREAT + BAD) / 2),
            ("tea", "csv", 2, 0, 0, GOOD),
            ("tea", "json", 0, 0, 0, None),
        ],
    ),
    "lexicon_coverage": (
        feed(
            make_post_row(post_id=1),
            make_post_row("OKAY okay x", "u", post_id=1),
            make_post_row("very x"),
            make_post_row("", lang=None),
            make_post_row(None),
        ),
        [("en", 2, 5, 2, 1), ("und", 1, 0, 0, 1)],
    ),
    "engagement_weighted_sentiment": (
        feed(
            make_post_row(post_id=1, retweet_count=99),
            make_post_row(post_id=1, retweet_count=-5),
            make_post_row("bad", retweet_count=INT_MAX, favorite_count=INT_MAX),
            make_post_row(None, retweet_count=3),
        ),
        [
            (
                "t",
                2,
                2**32,
                (GOOD + BAD) / 2,
                (GOOD + (2**32 - 1) * BAD) / 2**32,
                1 - 2**-32,
            )
        ],
    ),
    "engagement_growth": (
        feed(
            make_post_row(
                "bad",
                post_id=1,
                fetched_at=timestamp_at(hours=1.5),
                favorite_count=50,
                retweet_count=1,
            ),
            make_post_row(
                None,
                post_id=1,
                fetched_at=timestamp_at(hours=1.5),
                favorite_count=4,
                retweet_count=1,
            ),
            make_post_row("good", post_id=1, favorite_count=10),
            *[make_post_row(post_id=2)] * 2,
        ),
        [("t", 1, 3, None, -6, -4.0, "positive", None)],
    ),
    "weekly_topic_ranking": (
        feed(
            make_post_row("good", "a"),
            make_post_row(
                "great", "b", created_at=timestamp_at(days=7, microseconds=-1)
            ),
            *(make_post_row(text, "c") for text in ("bad", "x")),
            make_post_row("x", "c", created_at=timestamp_at(days=7)),
            make_post_row("x", "a", created_at=timestamp_at(days=14)),
        ),
        [
            (date_at(0), "a", 1, 1.0, 1, None),
            (date_at(0), "b", 1, 1.0, 1, None),
            (date_at(0), "c", 2, -0.5, 3, None),
            (date_at(7), "c", 1, 0.0, 1, 2),
            (date_at(14), "a", 1, 0.0, 1, None),
        ],
    ),
    "advocates_and_critics": (
        feed(
            *(make_post_row(by=handle) for handle in "ffedcbZ"),
            *(make_post_row(text, by="torn") for text in ("great", "awful")),
            make_post_row("bad", by="F"),
            make_post_row("awful", by=None),
        ),
        [
            ("t", "advocate", 1, "f", 2, 2 * GOOD),
            *(
                ("t", "advocate", rank, handle, 1, GOOD)
                for rank, handle in enumerate("Zbcd", 2)
            ),
            ("t", "critic", 1, "F", 1, BAD),
        ],
    ),
    "opinion_shifts": (
        feed(
            make_post_row("bad", created_at=timestamp_at(days=60)),
            *[make_post_row(), make_post_row(None), make_post_row(), make_post_row()],
            *[
                make_post_row("bad", post_id=2, by="Ann"),
                make_post_row(post_id=1, by="Ann"),
            ],
            *[make_post_row(by=None)] * 2,
        ),
        [
            ("t", "positive", "positive", 2, 1, 0.5),
            ("t", "positive", "negative", 2, 2, 0.5),
        ],
    ),
    "reply_thread_sentiment": (
        feed(
            make_post_row("bad", post_id=1, in_reply_to_id=3),
            make_post_row(None, post_id=2, in_reply_to_id=1),
            make_post_row(post_id=3, in_reply_to_id=2),
            make_post_row("x", post_id=4, in_reply_to_id=1),
            make_post_row(None, post_id=6, in_reply_to_id=5),
            make_post_row("bad", post_id=7, in_reply_to_id=6),
            make_post_row(post_id=8, in_reply_to_id=8),
        ),
        [(1, "negative", 3, 2, 1, 0, 1), (6, None, 1, 1, 0, 1, 0)],
    ),
    "author_influence": (
        feed(
            make_post_row(by="a", mentions=["b", "b", "A", "a", None]),
            make_post_row("bad", by="a", mentions=["b"]),
            make_post_row(None, by="b", mentions=["A"]),
            make_post_row(by="alone", mentions=["alone"]),
        ),
        [
            ("a", RANKS["a"], (GOOD + BAD) / 2),
            ("b", RANKS["b"], None),
            ("A", RANKS["A"], None),
        ],
    ),
    "mention_circles": (
        feed(
            make_post_row(by="b", mentions=["c", "one way"]),
            make_post_row(None, by="c", mentions=["b", "Z"]),
            *[make_post_row("bad", by="Z", mentions=["c"])] * 2,
            *(make_post_row(None, by=handle, mentions=["x", "y"]) for handle in "xy"),
        ),
        [
            *((handle, "Z", 3, (GOOD + 2 * BAD) / 3) for handle in "bcZ"),
            ("x", "x", 2, None),
            ("y", "x", 2, None),
        ],
    ),
    "sentiment_drivers": (
        feed(
            make_post_row("Good good"),
            make_post_row("not good"),
            make_post_row("sad"),
            make_post_row("bad"),
            make_post_row("okay"),
            make_post_row(None),
        ),
        [
            ("t", "up", 1, "good", 3, 2.52),
            ("t", "down", 1, "bad", 1, -2.5),
            ("t", "down", 2, "sad", 1, -2.5),
        ],
    ),
    "complaint_terms": (
        feed(
            *[make_post_row("the bad Gate gate desk bag 42")] * 3,
            *[make_post_row("bad rare")] * 2,
            make_post_row("bag"),
        ),
        [
            ("t", 1, "desk", 3, 0, 4.0),
            ("t", 2, "gate", 3, 0, 4.0),
            ("t", 3, "bag", 3, 1, 2.0),
        ],
    ),
    "hashtag_sentiment": (
        feed(
            make_post_row(tags=["Tea", "tea", "", None]),
            make_post_row("bad #jam", tags=["TEA"]),
            make_post_row(None, tags=["tea"]),
        ),
        [("t", "tea", 1, 1, 0, (GOOD + BAD) / 2)],
    ),
    "trending_hashtags": (
        feed(
            make_post_row(tags=list("abcdefghijk")),
            make_post_row(tags=["A"], created_at=timestamp_at(days=1)),
            make_post_row(tags=["a", "b"], created_at=timestamp_at(days=8)),
            make_post_row("bad", tags=["a"], created_at=timestamp_at(days=8)),
        ),
        [
            *(
                (date_at(0), rank, tag, 1, 0, 1.0, GOOD)
                for rank, tag in enumerate("abcdefghij", 1)
            ),
            (date_at(1), 1, "a", 1, 1, 0.5, GOOD),
            (date_at(8), 1, "a", 2, 1, 1.0, (GOOD + BAD) / 2),
            (date_at(8), 2, "b", 1, 0, 1.0, GOOD),
        ],
    ),
    # Each iteration sets x, y = (2 * 2 + y) / 3, x, so their distance from 2 shrinks by 2/3 every two iterations.
    "hashtag_valence_spread": (
        feed(
            *(
                make_post_row(None, tags=tags.split())
                for tags in ("Good x x", "good x", "x y", "p q", "bad")
            )
        ),
        [
            ("good", True, 2.0),
            *((tag, False, 2 - 2 / 3**5) for tag in "xy"),
            ("p", False, 0.0),
            ("q", False, 0.0),
        ],
    ),
    "topic_co_mentions": (
        make_topics_table("tea", "steam", "Tea", "")
        | make_forum_posts_table(
            "good steam", "good steam", "bad steam tea", "tea", "Tea", None
        ),
        [("steam", "tea", 3, 3 * 5 / (3 * 4), (2 * GOOD + BAD) / 3)],
    ),
    "keyword_sentence_sentiment": (
        make_topics_table("tea", "")
        | make_forum_posts_table("good tea. good tea. tea. awful Tea.", "soup", None),
        [("tea", 0, 3, 2 * GOOD / 3, 0.25)],
    ),
    "channel_sentiment": (
        {
            "video_responses": [
                response(
                    1,
                    [
                        item(video, "bad", channel_id=channel, channel_title="One")
                        for video, channel in ("ac", "bc", "dC")
                    ],
                ),
                response(
                    2,
                    [
                        item("a", channel_id="c"),
                        item("e", None, channel_id="c", channel_title="No"),
                    ],
                ),
                response(3, [item("f")]),
            ]
        },
        [("t", "c", None, 1, 1, 0, (GOOD + BAD) / 2), ("t", "C", "One", 0, 1, 0, BAD)],
    ),
    "title_description_gap": (
        {
            "video_responses": [
                response(
                    1,
                    [
                        item("a", description="bad"),
                        item("b", "great", description=""),
                        item("c"),
                    ],
                ),
                response(
                    2, [item("a", description=""), item("d", "", description="bad")]
                ),
            ]
        },
        [
            ("t", "positive", "neutral", 2, (GOOD + GREAT) / 2),
            ("t", "neutral", "negative", 1, -BAD),
        ],
    ),
    "video_title_history": (
        {
            "video_responses": [
                *[DUPLICATE_VIDEO_RESPONSE] * 2,
                response(2, [item("v", "good")], fetched_at=timestamp_at(hours=2)),
                response(3, [item("v", "bad")], "u", timestamp_at(hours=1)),
            ]
        },
        [
            ("v", 1, "good", timestamp_at(), timestamp_at(hours=1), 2, GOOD),
            ("v", 2, "bad", timestamp_at(hours=1), timestamp_at(hours=2), 1, BAD),
            ("v", 3, "good", timestamp_at(hours=2), None, 1, GOOD),
        ],
    ),
    "rating_agreement": (
        make_airline_messages_table(
            *[("good", "positive")] * 3,
            ("good", "negative"),
            ("bad", "negative"),
            *UNRATED,
        ),
        [
            (rating, polarity, *metrics)
            for rating, row in {
                "positive": [(3, 1.0, 0.75), (0, 0.0, 0.0), (0, 0.0, None)],
                "negative": [(1, 0.5, 0.25), (1, 0.5, 1.0), (0, 0.0, None)],
                "neutral": [(0, None, 0.0), (0, None, 0.0), (0, None, None)],
            }.items()
            for polarity, metrics in zip(CLASSES, row)
        ],
    ),
    # The first two messages score -0.0258 and exactly 0.25.
    "neutral_band_calibration": (
        make_airline_messages_table(
            ("meh", "neutral"), ("good good awful", "positive"), ("bad", "unsure")
        ),
        [
            (band, *((2, 1.0) if 3 <= band < 25 else (1, 0.5)), band == 3)
            for band in range(100)
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_query(name: str, data_dir) -> list:
        tables = {
            "lexicon": list(LEXICON.items()),
            "rule_words": list(RULE_WORDS.items()),
            **EXAMPLES[name][0],
        }
        return QUERIES[name](
            spark.newSession(), write_tables(data_dir, tables)
        ).collect()

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_result(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
