"""Sentiment scoring with support for emoji, idioms and a few special-case words."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.sentiment import (
    CAPITALS_BOOST,
    DEGREE_SHIFT,
    ContextRules,
    has_caps_emphasis,
    units,
)
from moodmill.functions.sql import typed_literal, let
from moodmill.functions.tokens import tokens
from moodmill.operators.lookup import LookupTable
from moodmill.operators.rowwise import RowSteps
from moodmill.operators.scoring import Scorer

# English idioms whose valence differs from that of their words. Lexicon entries take precedence.
IDIOMS = {
    "bad ass": 1.5,
    "beating heart": 3.1,
    "broken heart": -2.9,
    "bus stop": 0.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}

# Phrases treated as a single rule word. Marking a phrase as a stop word disables the negator in it.
RULE_PHRASES = {
    "kind of": "dampener",
    "sort of": "dampener",
    "just enough": "dampener",
    "never so": "booster",
    "never this": "booster",
    "at least": "stop",
    "very least": "stop",
    "no doubt": "stop",
    "without doubt": "stop",
    "without a doubt": "stop",
}

# Unicode blocks for symbols and pictographs, and the code points that only modify or join emoji.
EMOJI_BLOCKS = ((0x2600, 0x27BF), (0x2B00, 0x2BFF), (0x1F100, 0x1FAFF))
_SELECTOR = r"\x{FE0F}"
_SKIN_TONE = r"[\x{1F3FB}-\x{1F3FF}]"
_JOINER = r"\x{200D}"
_SYMBOL = (
    "["
    + "".join(rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in EMOJI_BLOCKS)
    + "]"
)
_STYLED = f"{_SYMBOL}(?:{_SELECTOR}|{_SKIN_TONE})*+"
_EMOJI = rf"{_STYLED}(?:{_JOINER}{_STYLED})*+|[#*0-9]{_SELECTOR}?\x{{20E3}}"


class IdiomScorer(Scorer):
    """A :class:`Scorer` with the extra rules below. Text that triggers none of them scores the same.

    * Each emoji is a separate token, with or without a variation selector. If it is not in the
      lexicon, it is replaced by its ``emoji_names`` entry, falling back to the Unicode name of its
      first symbol.
    * Idioms, rule phrases such as "kind of", and multi-word lexicon entries are single tokens.
    * An all-caps degree word has a stronger effect.
    * "no" negates the next two words, and a third after "or". Directly before a lexicon
      word it has no valence of its own.
    * "least" negates the next word, except in "at least" and "very least".

    ``idioms`` has columns ``phrase`` and ``valence``; ``emoji_names`` has ``emoji`` and ``emoji_name``.
    """

    rules = ContextRules(
        carries_opinion=f"""{ContextRules.carries_opinion}
            AND NOT (_words[i] = 'no' AND get(_entries, i + 1).valence IS NOT NULL)""",
        modifies=f"""{ContextRules.modifies}
            OR _words[i - back] = 'no'
            OR _words[i - back] = 'least' AND _entries[i - back].valence IS NULL""",
        degree_shift=f"""coalesce(_entries[i - back].degree
            * ({units(DEGREE_SHIFT)} + IF({has_caps_emphasis("i - back")}, {units(CAPITALS_BOOST)}, 0)), 0)""",
        negates=f"""{ContextRules.negates}
            OR _words[i - back] = 'no' AND (back <= 2 OR _words[i - 1] = 'or')
            OR _words[i - back] = 'least' AND back = 1""",
    )

    def __init__(
        self,
        lexicon: DataFrame,
        rule_words: DataFrame,
        joined: bool = False,
        idioms: DataFrame | None = None,
        emoji_names: DataFrame | None = None,
    ) -> None:
        lexicon = lexicon.select("token", "valence")
        if idioms is not None:
            lexicon = lexicon.union(
                idioms.selectExpr("phrase AS token", "valence").join(
                    lexicon, "token", "left_anti"
                )
            )
        lexicon = _with_defaults(lexicon, IDIOMS)
        rule_words = _with_defaults(rule_words.select("word", "kind"), RULE_PHRASES)
        super().__init__(lexicon, rule_words, joined)

        vocab_keys = lexicon.selectExpr("token AS key").union(rule_words.select("word"))
        phrases = vocab_keys.filter("contains(key, ' ')").selectExpr(
            "split(key, ' ') AS words"
        )
        by_first_word = phrases.groupBy(F.expr("words[0] AS key")).agg(
            F.collect_set("words").alias("entry")
        )
        self._phrases = LookupTable(by_first_word, joined)
        self._emoji = LookupTable(_map_emoji_to_tokens(vocab_keys, emoji_names), joined)

    def _tokenize(self, steps: RowSteps) -> RowSteps:
        first_symbol = f"IF(piece RLIKE r'\\A{_SYMBOL}', left(piece, 1), '')"
        variants = f"transform(_pieces, piece -> array(piece, {_strip_variation_selector('piece')}, {first_symbol}))"
        replacement = "coalesce(_names[3 * i], _names[3 * i + 1], _names[3 * i + 2], array(piece))"
        steps = (
            steps.let(_pieces=tokens(f"regexp_replace(_text, r'{_EMOJI}', ' $0 ')"))
            .let(_spellings=f"flatten({variants})")
            .look_up(self._emoji, "_spellings", into="_names")
            .let(_read=f"flatten(transform(_pieces, (piece, i) -> {replacement}))")
        )
        return self._join_phrases(steps)

    def _join_phrases(self, steps: RowSteps) -> RowSteps:
        """Merge each phrase into one token, preferring the longest match and, on overlap, the leftmost."""
        matches = (
            "filter(phrases, phrase -> slice(_lowered, i + 1, size(phrase)) = phrase)"
        )
        max_match_length = (
            f"coalesce(array_max(transform({matches}, phrase -> size(phrase))), 1)"
        )

        def is_in_earlier_span(spans: str) -> str:
            return f"exists(sequence(1, _longest - 1), back -> back <= i AND {spans}[i - back] > back)"

        spans = f"transform(_offered, (n, i) -> IF(n > 1 AND {is_in_earlier_span('_offered')}, 1, n))"
        merged = f"""filter(
            transform(_spans, (n, i) -> array_join(slice(_read, i + 1, n), ' ')),
            (token, i) -> NOT {is_in_earlier_span("_spans")})"""
        return (
            steps.let(_lowered="transform(_read, word -> lower(word))")
            .look_up(self._phrases, "_lowered", into="_phrases")
            .let(
                _offered=f"transform(_phrases, (phrases, i) -> {max_match_length})",
                _longest="array_max(_offered)",
                _tokens=f"IF(_longest > 1, {let({'_spans': spans}, merged)}, _read)",
            )
        )


def _strip_variation_selector(emoji: str) -> str:
    return f"replace({emoji}, '\N{VARIATION SELECTOR-16}')"


def _map_emoji_to_tokens(
    vocab_keys: DataFrame, emoji_names: DataFrame | None
) -> DataFrame:
    """Map each emoji variant to tokens: itself if in the vocabulary, else its custom or Unicode name."""
    unicode_names = typed_literal(_emoji_names(), "map<string,array<string>>")
    entries = vocab_keys.filter(f"key RLIKE r'\\A(?:{_EMOJI})\\z'").selectExpr(
        "key", "array(key) AS entry", "0 AS choice"
    )
    entries = entries.union(
        vocab_keys.sparkSession.sql(f"SELECT explode({unicode_names}), 2")
    )
    if emoji_names is not None:
        entries = entries.union(
            emoji_names.selectExpr("emoji", tokens("emoji_name"), "1")
        )
    variants = entries.selectExpr(
        "*", f"explode(array(key, {_strip_variation_selector('key')})) AS spelling"
    )
    preferred_entry = F.expr(
        "min(struct(choice, spelling != key, entry)).entry AS entry"
    )
    return variants.groupBy(F.col("spelling").alias("key")).agg(preferred_entry)


def _emoji_names() -> dict[str, list[str]]:
    characters = (
        chr(code) for first, last in EMOJI_BLOCKS for code in range(first, last + 1)
    )
    names = {
        character: unicodedata.name(character, "").lower().split()
        for character in characters
    }
    return {character: words for character, words in names.items() if words}


def _with_defaults(table: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Append default entries for keys that are missing from a key-value table."""
    (key_col, _), (value_col, value_type) = table.dtypes
    defaults_map = typed_literal(defaults, f"map<string,{value_type}>")
    defaults_df = table.sparkSession.sql(
        f"SELECT explode({defaults_map}) AS ({key_col}, {value_col})"
    )
    return table.union(defaults_df.join(table, key_col, "left_anti"))
