import random

import pytest

from moodmill.operators.matching import Watchlist, filter_by_keyword
from tests.samples import make_df, collect_sorted, texts

KEYWORDS = [
    "a",
    "ab",
    "AB",
    "abab ab",
    "v2.0",
    "q++",
    "5% o",
    "b_a",
    "it's",
    "${x}",
    "\\",
    "É",
    "ミラ",
    "",
]


def test_filter_by_keyword_matches_case_sensitive_substring_by_default():
    df = texts("Apple", "pineapple", None)
    assert collect_sorted(filter_by_keyword(df, "apple"), "text") == [("pineapple",)]
    assert filter_by_keyword(df, "APPLE", ignore_case=True).count() == 2


@pytest.mark.parametrize("ignore_case", [False, True])
@pytest.mark.parametrize(("further", "max_inline"), [(0, 1000), (60, 1000), (60, 2)])
def test_matches_equal_brute_force_across_watchlist_sizes(
    spark, further, max_inline, ignore_case
):
    rng = random.Random(5)
    keywords = sorted(
        {
            *KEYWORDS,
            *("".join(rng.choices("abcDé ", k=4 + n % 9)) for n in range(further)),
        }
    )
    fragments = [*keywords, "b", " ", "\n", "v2x0", "é", "\N{PARTY POPPER}"]
    values = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(300)),
    ]
    rows = [(n, rng.choice(values), rng.choice(values)) for n in range(400)] + [
        (400, None, None)
    ]
    normalize = str.lower if ignore_case else str
    expected = sorted(
        (n, keyword)
        for n, *text_fields in rows
        for keyword in keywords
        if keyword
        and any(normalize(keyword) in normalize(text) for text in text_fields if text)
    )
    watchlist = Watchlist(spark, keywords + keywords, max_inline)
    df = make_df("id int, title string, body string", rows)
    matches_df = watchlist.match(df, "title", "body", ignore_case=ignore_case)
    assert collect_sorted(matches_df, "id", "topic") == expected


def test_tags_are_in_code_point_order(spark):
    tagged_df = Watchlist(spark, ["b", "a", "B"]).tag(texts("abB", "c", None), "text")
    assert collect_sorted(tagged_df, "id", "topics") == [
        (0, ["B", "a", "b"]),
        (1, []),
        (2, []),
    ]


def test_statuses_flag_empty_and_unmatched_keywords(spark):
    watchlist = Watchlist(spark, ["a", "z", ""])
    statuses_df = watchlist.statuses(watchlist.match(texts("a"), "text"))
    assert collect_sorted(statuses_df) == [
        ("", "empty_keyword"),
        ("a", "ok"),
        ("z", "no_match"),
    ]


def test_string_is_treated_as_one_keyword_and_empty_watchlist_matches_nothing(spark):
    assert collect_sorted(
        Watchlist(spark, "ab").match(texts("a", "ab"), "text"), "id"
    ) == [(1,)]
    assert Watchlist(spark, []).match(texts("a"), "text").isEmpty()


def test_lookup_of_many_short_keywords_equals_brute_force(spark):
    rng = random.Random(6)
    keywords = {chr(code) for code in range(1, 128)}
    keywords |= {
        "".join(rng.choices("abcdefghijklmé", k=2 + n % 4)) for n in range(2000)
    }
    values = [
        "".join(rng.choices("abcdefghijklmé", k=rng.randrange(30))) for _ in range(300)
    ]
    matches_df = Watchlist(spark, keywords).match(texts(*values), "text")
    assert collect_sorted(matches_df, "id", "topic") == sorted(
        (n, keyword)
        for n, text in enumerate(values)
        for keyword in keywords
        if keyword in text
    )
