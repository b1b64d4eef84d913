import random

import pytest

from moodmill.operators.sentences import split_sentences
from moodmill.sources import schemas
from tests import brute_force
from tests.samples import make_df, collect_sorted, texts

PARTS = [
    *'one Two 3.14 end. what?! (so.) "no!" .\' ) ... Dr. dr. DR. xdr. (dr. dr.) e.g. e.gX'.split(),
    *[" "] * 12,
    *["  ", "\t", "\n", "\r", "\r\n", "\N{NO-BREAK SPACE}", "\N{LINE SEPARATOR}"],
]


def test_preserves_punctuation_case_and_emoticons(rule_words):
    lines_df = texts(
        'Dr. Lee is GREAT!!! Not  bad :) "Pi is 3.14." so\nnext', "  ", "", None
    )
    assert collect_sorted(split_sentences(lines_df, "text", rule_words)) == [
        (0, 1, "Dr. Lee is GREAT!!!"),
        (0, 2, 'Not  bad :) "Pi is 3.14."'),
        (0, 3, "so"),
        (0, 4, "next"),
    ]


def test_sentences_match_brute_force(rule_words):
    rng = random.Random(3)
    lines = ["".join(rng.choices(PARTS, k=rng.randrange(25))) for _ in range(3000)]
    lines += ["word " * 50_000, "a." * 50_000, "Go. " * 20_000, "a" + " " * 50_000]
    expected = [
        (line_id, sentence_no, sentence)
        for line_id, line in enumerate(lines)
        for sentence_no, sentence in enumerate(brute_force.sentences(line), 1)
    ]
    sentences_df = split_sentences(texts(*lines), "text", rule_words)
    assert collect_sorted(sentences_df) == expected


def test_without_abbreviations_every_full_stop_ends_a_sentence():
    sentences_df = split_sentences(
        texts("Dr. Lee"), "text", make_df(schemas.RULE_WORDS, [])
    )
    assert collect_sorted(sentences_df, "text") == [("Dr.",), ("Lee",)]


def test_abbreviations_match_lowercased_tokens_literally():
    abbreviations = [
        (word, "abbreviation") for word in ("é.", "ms.", "a^&]'$.", "Mr.", "straße.")
    ]
    words = [
        "É.",
        "A^&]'$.",
        "STRAßE.",
        "m\N{LATIN SMALL LETTER LONG S}.",
        "Mr.",
        "end",
    ]
    sentences_df = split_sentences(
        texts(" ".join(words)), "text", make_df(schemas.RULE_WORDS, abbreviations)
    )
    assert [row[-1] for row in collect_sorted(sentences_df)] == [
        " ".join(words[:4]),
        "Mr.",
        "end",
    ]


@pytest.mark.parametrize("unrelated", [0, 400])
def test_case_folding_is_consistent_for_short_and_long_abbreviation_lists(unrelated):
    abbreviations_df = make_df(
        schemas.RULE_WORDS,
        [(f"{word}.", "abbreviation") for word in ["uk", *range(unrelated)]],
    )
    assert (
        split_sentences(
            texts("Ask the U\N{KELVIN SIGN}. office now."), "text", abbreviations_df
        ).count()
        == 1
    )
