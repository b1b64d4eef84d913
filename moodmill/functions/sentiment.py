"""Sentiment scoring rules, expressed as named SQL steps applied to each text.

The rules follow the five heuristics of Hutto and Gilbert, "A Parsimonious Rule-based Model for
Sentiment Analysis of Social Media Text" (ICWSM 2014). The steps require these inputs:

* ``_text``: the text to score
* ``_tokens`` and ``_words``: its original and lowercased tokens
* ``_entries``: each word's vocabulary entry, null for an out-of-vocabulary word

Valences are fixed-point integers in units of ``1 / UNIT``, which is exact for lexicons with up to
three decimals. Valences that cancel therefore sum to exactly zero, in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

from moodmill.functions.tokens import ALL_CAPITALS

UNIT = 10**10

# The model's published weights.
CAPITALS_BOOST = 0.733
DEGREE_SHIFT = 0.293
DEGREE_PERCENT_BY_DISTANCE = (100, 95, 90)
NEGATION_PERCENT = -74
CONTRAST_WORD = "but"
BEFORE_CONTRAST_PERCENT = 50
AFTER_CONTRAST_PERCENT = 150
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
BOOST_BY_QUESTION_MARKS = (0, 0, 0.36, 0.54, 0.96)
NORMALISATION = 15

NEGATED_VERB = r"'n\'t'"


def units(weight: float) -> str:
    """Convert a weight to a SQL literal in fixed-point valence units."""
    return f"{round(weight * UNIT)}L"


def has_caps_emphasis(index: str) -> str:
    """Return a SQL predicate testing for an all-caps token in a text that is not all caps.

    Most tokens start with a to z, so a much cheaper range check runs before the regex.
    """
    token = f"_tokens[{index}]"
    return f"(({token} < 'a' OR {token} > 'z') AND _mixed_case AND {token} RLIKE r'{ALL_CAPITALS}')"


@dataclass(frozen=True)
class ContextRules:
    """SQL fragments over the token at index ``i``, its vocabulary ``entry``, and the token at ``i - back``."""

    carries_opinion: str = "entry.valence != 0"
    modifies: str = f"""IF(_entries[i - back] IS NULL,
        contains(_words[i - back], {NEGATED_VERB}), _entries[i - back].modifies)"""
    degree_shift: str = (
        f"coalesce(_entries[i - back].degree, 0) * {units(DEGREE_SHIFT)}"
    )
    negates: str = (
        f"_entries[i - back].kind = 'negator' OR contains(_words[i - back], {NEGATED_VERB})"
    )

    def steps(self) -> dict[str, str]:
        """Return SQL steps that compute ``_valences``, the adjusted valence of each token (usually zero)."""
        distances = tuple(range(1, len(DEGREE_PERCENT_BY_DISTANCE) + 1))
        decay = f"element_at(array{DEGREE_PERCENT_BY_DISTANCE}, back)"
        caps_adjusted = f"""IF({has_caps_emphasis("i")},
            entry.valence + bigint(sign(entry.valence)) * {units(CAPITALS_BOOST)},
            entry.valence)"""
        modifier_adjusted = f"""IF(back <= i AND ({self.modifies}),
            (v + bigint(sign(v)) * ({self.degree_shift}) * {decay} div 100)
                * IF({self.negates}, {NEGATION_PERCENT}, 100) div 100,
            v)"""
        contrast_adjusted = f"""CASE
            WHEN _pivot < 0 OR _pivot = i THEN v
            WHEN i < _pivot THEN v * {BEFORE_CONTRAST_PERCENT} div 100
            ELSE v * {AFTER_CONTRAST_PERCENT} div 100 END"""
        valence = f"""aggregate(
            array{distances}, {caps_adjusted}, (v, back) -> {modifier_adjusted}, v -> {contrast_adjusted})"""
        return {
            "_pivot": f"array_position(_words, '{CONTRAST_WORD}') - 1",
            "_mixed_case": f"exists(_tokens, token -> token NOT RLIKE r'{ALL_CAPITALS}')",
            "_valences": f"transform(_entries, (entry, i) -> IF({self.carries_opinion}, {valence}, 0L))",
        }


def _count_occurrences(char: str, max_count: int) -> str:
    return f"least(octet_length(_text) - octet_length(replace(_text, '{char}')), {max_count})"


_BY_QUESTION_MARKS = f"array({', '.join(map(units, BOOST_BY_QUESTION_MARKS))})"

# Steps that sum ``_valences`` into the text's net valence, including punctuation emphasis.
STRENGTH = {
    "_hits": "filter(_valences, v -> v != 0)",
    "_emphasis": f"""IF(size(_hits) = 0, 0,
        {_count_occurrences("!", MAX_EXCLAMATIONS)} * {units(EXCLAMATION_BOOST)}
        + {_BY_QUESTION_MARKS}[{_count_occurrences("?", len(BOOST_BY_QUESTION_MARKS) - 1)}])""",
    "_strength": f"""aggregate(_hits, 0L, (net, v) -> net + v,
        net -> (net + bigint(sign(net)) * _emphasis) / {UNIT})""",
}
COMPOUND_SCORE = f"round(_strength / sqrt(_strength * _strength + {NORMALISATION}), 4)"

# Steps that compute the positive, negative and total sentiment weights. These depend on STRENGTH.
MASSES = {
    "_up": f"aggregate(_hits, 0L, (mass, v) -> IF(v > 0, mass + {UNIT} + v, mass))",
    "_down": f"aggregate(_hits, 0L, (mass, v) -> IF(v < 0, mass + {UNIT} - v, mass))",
    "_whole": f"_up + _down + IF(_up = _down, 0, _emphasis) + (size(_tokens) - size(_hits)) * {UNIT}",
}


def _proportion(weight: str, opposite_weight: str) -> str:
    """Return SQL for ``weight`` over the total, rounded half up to three decimals using exact arithmetic."""
    numerator = f"CAST({weight} + IF({weight} > {opposite_weight}, _emphasis, 0) AS DECIMAL(20))"
    return f"IF({weight} = 0, 0D, ((2000 * {numerator}) div _whole + 1) div 2 / 1000)"


SCORES = {
    "compound_score": COMPOUND_SCORE,
    "positive_score": _proportion("_up", "_down"),
    "negative_score": _proportion("_down", "_up"),
}
