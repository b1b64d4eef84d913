import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.functions.polarity import SCORE_COLUMNS
from moodmill.operators.idioms import IdiomScorer
from moodmill.operators.scoring import Scorer, score_english
from moodmill.sources import schemas
from moodmill.sources.tables import read_table
from tests import brute_force
from tests.samples import LEXICON, RULE_WORDS, make_df, collect_sorted, texts

WORDS = [
    *LEXICON,
    *RULE_WORDS,
    *"food isn't DON'T n't GOOD BAD CAFÉ VERY BUT I 42 (good) ...bad?! good!! \"ok\" ?? a.b xd".split(),
    "isn\N{RIGHT SINGLE QUOTATION MARK}t",
    "go\N{ZERO WIDTH SPACE}od",
    "!\N{BROKEN HEART}\N{BROKEN HEART}!",
]
SEPARATORS = [
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\r\n",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x1f",
    "",
]


def random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(
            rng.choice(WORDS) + rng.choice(SEPARATORS) for _ in range(rng.randrange(12))
        )
        for _ in range(count)
    ]


def collect_scores(scorer: Scorer, input_texts: list[str | None]) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted(
            scorer.score(texts(*input_texts)), "id", *SCORE_COLUMNS
        )
    ]


def test_scores_match_hand_computed_values(scorer):
    expected = {
        "the food is good": (0.4588, 0.5, 0),
        "the food is very good": (0.5095, 0.452, 0),
        "the food is slightly good": (0.4033, 0.404, 0),
        "the food is GOOD": (0.5766, 0.554, 0),
        "THE FOOD IS GOOD": (0.4588, 0.5, 0),
        "the food is good!!": (0.555, 0.544, 0),
        "is the food bad??": (-0.594, 0, 0.563),
        "the food is not good": (-0.357, 0, 0.383),
        "not very good": (-0.4013, 0, 0.574),
        "good food but awful service": (-0.6705, 0.19, 0.524),
        "lunch :)": (0.4588, 0.75, 0),
        "good bad sad great": (0, 0.5, 0.5),
        "the plane landed!!!": (0, 0, 0),
        "": (0, 0, 0),
        " \t": (0, 0, 0),
        None: (None, None, None),
    }
    assert dict(zip(expected, collect_scores(scorer, list(expected)))) == expected


def test_only_zero_score_is_neutral_and_null_text_has_null_polarity(scorer):
    scored_df = scorer.score(texts("meh", "not meh", "okay", None))
    assert collect_sorted(scored_df, "id", "polarity") == [
        (0, "negative"),
        (1, "positive"),
        (2, "neutral"),
        (3, None),
    ]


def test_zero_sum_valences_ignore_emphasis_and_avoid_negative_zero():
    fractional_scorer = Scorer(
        make_df(schemas.LEXICON, [("aaa", 0.1), ("bbb", 0.2), ("ccc", -0.3)])
    )
    [(compound, _, _)] = collect_scores(fractional_scorer, ["ccc aaa bbb!!!"])
    assert compound == 0 and math.copysign(1, compound) == 1


def test_scores_match_exact_decimal_arithmetic(scorer):
    input_texts = random_texts(4000)
    assert collect_scores(scorer, input_texts) == [
        brute_force.scores(text) for text in input_texts
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(WORDS + SEPARATORS) | st.text(max_size=3)), min_size=20
    )
)
def test_scoring_arbitrary_text_stays_in_bounds_and_preserves_row_count(
    scorer, word_lists
):
    results = collect_scores(scorer, [" ".join(words) for words in word_lists])
    assert len(results) == len(word_lists)
    assert all(
        -1 <= compound <= 1 and 0 <= positive + negative <= 1.001
        for compound, positive, negative in results
    )


def test_explain_returns_exact_valence_per_token(scorer):
    input_texts = random_texts(500)
    expected = [
        (text_id, token_no, token, valence)
        for text_id, text in enumerate(input_texts)
        for token_no, (token, valence) in enumerate(
            zip(brute_force.tokens(text), brute_force.valences(text)), 1
        )
        if valence
    ]
    assert (
        collect_sorted(
            scorer.explain(texts(*input_texts)), "id", "token_no", "token", "valence"
        )
        == expected
    )


def test_long_texts_and_tokens_are_not_truncated(scorer):
    input_texts = [
        "not good, GREAT. " * 30_000 + "but awful " * 9_000,
        "!" * 200_000 + "good",
    ]
    assert collect_scores(scorer, input_texts) == [
        brute_force.scores(text) for text in input_texts
    ]


def test_joined_lexicon_matches_default_scorer(scorer, lexicon, rule_words):
    input_texts = [*random_texts(300), "good", "good", "", None]
    join_scorer = Scorer(lexicon, rule_words, joined=True)
    assert collect_scores(join_scorer, input_texts) == collect_scores(
        scorer, input_texts
    )
    assert (
        join_scorer.score(texts("good")).columns == scorer.score(texts("good")).columns
    )


def test_oversized_lexicon_is_rejected_unless_joined(spark):
    oversized_lexicon_df = spark.range(50_001).selectExpr(
        "'word' || id AS token", "2D AS valence"
    )
    with pytest.raises(ValueError, match="joined=True"):
        Scorer(oversized_lexicon_df)
    assert collect_scores(Scorer(oversized_lexicon_df, joined=True), ["word50000"]) == [
        (0.4588, 1, 0)
    ]


def test_score_english_uses_default_word_lists():
    df = texts("very good", "good", "", "not good", "bad", None)
    *scores, null_score = (
        score for _, score in collect_sorted(score_english(df), "id", "compound_score")
    )
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[2] == 0
        and null_score is None
    )


def test_english_defaults_reach_minimum_recall_per_class(spark, data_dir):
    messages_df = read_table(spark, f"{data_dir}/sf0.1", "airline_messages").dropna(
        subset=["message", "rating"]
    )
    scored_df = score_english(messages_df.filter("rating != 'unsure'"), "message")
    recall_df = (
        scored_df.selectExpr("rating", "int(polarity = rating) AS agrees")
        .groupBy("rating")
        .avg()
    )
    assert min(recall for _, recall in recall_df.collect()) >= 0.5


def test_empty_lexicon_scores_text_as_neutral():
    assert collect_scores(Scorer(make_df(schemas.LEXICON, [])), ["good!"]) == [
        (0, 0, 0)
    ]


def test_other_columns_pass_through_regardless_of_name(scorer):
    df = make_df(
        "`review.text` string, i int, v int, key string", [("not good", 1, 2, "k")]
    )
    rescored_df = scorer.score(scorer.score(df, "review.text"), "review.text")
    assert collect_sorted(rescored_df) == [
        ("not good", 1, 2, "k", -0.357, 0, 0.713, "negative")
    ]


def test_terms_and_coverage(scorer):
    df = texts("The Gate is awfully bad, gate 42 isn't okay", None)
    assert collect_sorted(scorer.terms(df, "text"), "id", "terms") == [
        (0, ["gate", "gate"]),
        (1, None),
    ]
    assert collect_sorted(scorer.coverage(df, "text"), "n_tokens", "n_known") == [
        (None, None),
        (9, 3),
    ]


class TestIdioms:
    CASES = {
        "kind of good": [1.707],
        "it is VERY good": [3.026],
        "no good": [-1.48],
        "no thanks": [-1.2],
        "no food or good": [-1.2, -1.48],
        "no food and good": [-1.2, 2.0],
        "the least good": [-1.48],
        "at least good": [2.0],
        "never so good": [2.293],
        "Top Notch food": [2.7],
        "not top notch": [-1.998],
        "a bad ass cake to die for": [1.5, 3.0],
        "food\N{BROKEN HEART}": [-2.9],
        "so\N{ANGRY FACE}\N{ANGRY FACE}": [-2.3, -2.3],
        "\N{HEAVY BLACK HEART}\N{VARIATION SELECTOR-16}it": [3.5],
    }

    @pytest.mark.parametrize("joined", [False, True])
    def test_special_cases_have_expected_valences(self, rule_words, joined):
        extended_lexicon = {
            **LEXICON,
            "no": -1.2,
            "angry": -2.3,
            "\N{HEAVY BLACK HEART}": 3.5,
        }
        scorer = IdiomScorer(
            make_df(schemas.LEXICON, extended_lexicon.items()), rule_words, joined
        )
        actual = {text: [] for text in self.CASES}
        for text, _, valence in collect_sorted(
            scorer.explain(texts(*actual)), "text", "token_no", "valence"
        ):
            actual[text].append(float(valence))
        assert actual == self.CASES

    def test_lexicon_and_named_emoji_are_scored_regardless_of_modifiers(
        self, rule_words
    ):
        heart = "\N{HEAVY BLACK HEART}"
        selector = "\N{VARIATION SELECTOR-16}"
        joiner = "\N{ZERO WIDTH JOINER}"
        mending_heart = f"{heart}{selector}{joiner}\N{ADHESIVE BANDAGE}"
        thumbs_up = "\N{THUMBS UP SIGN}"
        scorer = IdiomScorer(
            make_df(
                schemas.LEXICON,
                {**LEXICON, heart + selector: 3.0, thumbs_up: 1.5}.items(),
            ),
            rule_words,
            idioms=make_df(
                "phrase string, valence double", [("a dud", -2.0), ("top notch", 0.5)]
            ),
            emoji_names=make_df(
                "emoji string, emoji_name string",
                [(mending_heart, "sad, patched"), (heart, "bad")],
            ),
        )
        text = f"{heart}{selector} it{heart} {mending_heart}{thumbs_up}\N{EMOJI MODIFIER FITZPATRICK TYPE-4} a dud, top notch"
        valences = collect_sorted(scorer.explain(texts(text)), "token_no", "valence")
        assert [float(valence) for _, valence in valences] == [
            3.0,
            3.0,
            -2.5,
            1.5,
            -2.0,
            2.7,
        ]

    def test_texts_without_special_cases_match_base_scorer(
        self, scorer, lexicon, rule_words
    ):
        special_cases = ("VERY", "top notch", "\N{BROKEN HEART}")
        plain_texts = [
            text
            for text in random_texts(1000)
            if not any(case in text for case in special_cases)
        ]
        idiom_scorer = IdiomScorer(lexicon, rule_words)
        assert collect_scores(idiom_scorer, [*plain_texts, None]) == collect_scores(
            scorer, [*plain_texts, None]
        )
