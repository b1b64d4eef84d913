"""Tests for the post, video and lexicon sources. The malformed documents are synthetic."""

from moodmill.operators.matching import Watchlist
from moodmill.sources.lexicons import apply_edits, english_rule_words, read_word_list
from moodmill.sources.posts import (
    POST_COLUMNS,
    flatten_posts,
    parse_documents,
    search_posts,
)
from moodmill.sources.schemas import BY_TABLE_NAME, LEXICON
from moodmill.sources.videos import (
    VIDEO_COLUMNS,
    explode_items,
    flatten_items,
    search_videos,
)
from tests.samples import (
    documents,
    make_df,
    item,
    post,
    make_posts,
    response,
    make_responses,
    collect_sorted,
)


def parse_payloads(*payloads: str | None):
    return parse_documents(
        documents(*((n, "t", payload) for n, payload in enumerate(payloads)))
    )


def test_document_must_be_single_object_with_integer_id():
    malformed = [
        None,
        "",
        "null",
        "5",
        '[{"id": 1}]',
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
    ]
    invalid_ids = ['"1"', "1.0", "1e3", "null", "true", "[1]", "9223372036854775808"]
    expected = {
        **dict.fromkeys([*malformed, '{"id": 1}]', '{"id": 1}, 2'], "malformed"),
        **dict.fromkeys((f'{{"id": {value}}}' for value in invalid_ids), "bad_id"),
        '{"ID": 1, "quoted_status": {"id": 2}}': "bad_id",
        ' \n{"id": -9223372036854775808}\t': None,
        '{"id": "x", "id": 0}': None,
    }
    assert (
        dict(collect_sorted(parse_payloads(*expected), "payload", "defect")) == expected
    )


def test_type_mismatch_nulls_only_the_affected_field():
    flattened_df = flatten_posts(
        parse_payloads(
            '{"retweeted": false, "lang": "en", "favorite_count": -2, "retweet_count": 1,'
            ' "user": {"name": "A \\"B\\""}, "full_text": " x\\n", "id": 9007199254740993}',
            '{"id": 2, "full_text": 5, "user": "x", "retweet_count": 2147483648,'
            ' "favorite_count": "3", "lang": "de", "retweeted": "true"}',
            '{"id": 3, "retweet_count": 1.0, "quoted_status": {"full_text": "x", "lang": "en"}}',
        )
    )
    assert collect_sorted(flattened_df, *POST_COLUMNS) == [
        ("2", None, None, None, None, "de", None),
        ("3", None, None, None, None, None, None),
        ("9007199254740993", " x\n", 'A "B"', 1, -2, "en", "false"),
    ]


def test_post_search_uses_only_latest_version_and_does_not_overflow(spark):
    max_int = 2**31 - 1
    posts_df = make_posts(
        post(1, 1, "Tea", retweet_count=9),
        post(2, 1, "coffee", topic="other"),
        post(3, 2, "TEA", retweet_count=max_int, favorite_count=max_int),
        post(4, 3, "tea", lang="de"),
        post(5, 5, "steam"),
        post(6, 4, "tea"),
        post(7, 6, None),
    )
    result_df = search_posts(posts_df, Watchlist(spark, ["Tea"]), limit=2)
    assert collect_sorted(result_df, "topic", "rank", "id", "popularity") == [
        ("Tea", 1, 2, 2 * max_int),
        ("Tea", 2, 4, 0),
    ]


def test_items_with_missing_fields_are_preserved():
    responses_df = make_responses(
        response(1, [None, {"etag": "e"}, item("v")]),
        response(2, []),
        response(3, None),
    )
    assert collect_sorted(
        flatten_items(explode_items(responses_df)),
        "item_no",
        "etag",
        *VIDEO_COLUMNS[:2],
    ) == [
        (1, None, None, None),
        (2, "e", None, None),
        (3, "e", "v", "good"),
    ]


def test_video_search_ranks_title_matches_first(spark):
    items = [
        item("a", None, description="TEA"),
        item("b", "tea"),
        item("c", "tea"),
        item("c", "x"),
    ]
    result_df = search_videos(
        make_responses(response(1, [*items, item(None, "tea")])),
        Watchlist(spark, ["tea"]),
    )
    assert collect_sorted(result_df, "rank", "video_id", "title_hit") == [
        (1, "b", True),
        (2, "a", False),
    ]


def test_latest_edit_per_token_takes_precedence():
    edits = [
        (3, "a", 3.0),
        (1, "a", None),
        (2, "b", 1.0),
        (4, "b", None),
        (5, "C", 1.0),
        (6, "z", None),
    ]
    lexicon_df = make_df(LEXICON, [("a", 1.0), ("b", 2.0), ("c", 3.0)])
    edited_df = apply_edits(lexicon_df, make_df(BY_TABLE_NAME["lexicon_edits"], edits))
    assert collect_sorted(edited_df) == [("C", 1.0), ("a", 3.0), ("c", 3.0)]


def test_word_list_ratings_are_scaled_to_valences(spark, tmp_path):
    path = tmp_path / "words.txt"
    path.write_text('good\t5\t0.9\t[1, 2]\n"-"\t-2\nok\t1\nok\t2\nbroken line\n')
    assert collect_sorted(read_word_list(spark, str(path), max_rating=5)) == [
        ('"-"', -1.6),
        ("good", 4.0),
        ("ok", 1.2),
    ]


def test_built_in_rule_words_are_unique(spark):
    words = collect_sorted(english_rule_words(spark), "word")
    assert len(words) == len(set(words)) > 100
