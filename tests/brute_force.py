"""Slow, pure-Python reference implementations of the text rules, used to verify the Spark expressions."""

from __future__ import annotations

import json
import string
import unicodedata
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

from tests.samples import LEXICON, RULE_WORDS


def is_space(character: str) -> bool:
    return character in "\t\n\v\f\r\x85" or unicodedata.category(character) in (
        "Zs",
        "Zl",
        "Zp",
    )


def runs(text: str) -> list[str]:
    """Split text into alternating runs of whitespace and non-whitespace characters."""
    return ["".join(run) for _, run in groupby(text, is_space)]


def tokens(text: str) -> list[str]:
    words = [run for run in runs(text) if not is_space(run[0])]
    return [
        stripped if len(stripped := word.strip(string.punctuation)) > 2 else word
        for word in words
    ]


def sign(value: Decimal) -> int:
    return (value > 0) - (value < 0)


def in_capitals(token: str) -> bool:
    categories = set(map(unicodedata.category, token))
    return "Lu" in categories and "Ll" not in categories


def valences(text: str) -> list[Decimal]:
    cased_tokens = tokens(text)
    words = [token.lower() for token in cased_tokens]
    not_all_caps = not all(map(in_capitals, cased_tokens))
    but_index = words.index("but") if "but" in words else None
    result = []
    for index, word in enumerate(words):
        is_degree_modifier = RULE_WORDS.get(word) in ("booster", "dampener")
        valence = (
            Decimal(0) if is_degree_modifier else Decimal(str(LEXICON.get(word, 0)))
        )
        if not_all_caps and in_capitals(cased_tokens[index]):
            valence += Decimal("0.733") * sign(valence)
        previous_words = reversed(words[max(index - 3, 0) : index])
        for previous_word, decay in zip(previous_words, ("1", "0.95", "0.9")):
            if previous_word in LEXICON:
                continue
            direction = {"booster": 1, "dampener": -1}.get(
                RULE_WORDS.get(previous_word), 0
            )
            valence += direction * Decimal("0.293") * Decimal(decay) * sign(valence)
            if RULE_WORDS.get(previous_word) == "negator" or "n't" in previous_word:
                valence *= Decimal("-0.74")
        if but_index is not None and index != but_index:
            valence *= Decimal("0.5" if index < but_index else "1.5")
        result.append(valence)
    return result


def scores(text: str) -> tuple[float, float, float]:
    values = valences(text)
    if not values:
        return 0.0, 0.0, 0.0
    question_marks = text.count("?")
    emphasis = Decimal("0.292") * min(text.count("!"), 4)
    if question_marks > 1:
        emphasis += (
            Decimal("0.96") if question_marks > 3 else Decimal("0.18") * question_marks
        )
    raw_score = sum(values) + sign(sum(values)) * emphasis
    pos_sum = sum((v + 1 for v in values if v > 0), Decimal(0))
    neg_sum = sum((1 - v for v in values if v < 0), Decimal(0))
    pos_sum, neg_sum = pos_sum + emphasis * (pos_sum > neg_sum), neg_sum + emphasis * (
        neg_sum > pos_sum
    )
    total = pos_sum + neg_sum + values.count(0)

    def round_half_up(value: Decimal, digits: int) -> float:
        return float(value.quantize(Decimal(10) ** -digits, ROUND_HALF_UP))

    compound = raw_score / (raw_score * raw_score + 15).sqrt()
    return (
        round_half_up(compound, 4),
        round_half_up(pos_sum / total, 3),
        round_half_up(neg_sum / total, 3),
    )


def sentences(text: str) -> list[str]:
    result = []
    current = ""
    whitespace = ""
    sentence_ended = False
    for run in runs(text):
        if is_space(run[0]):
            whitespace = run
            continue
        if current and (sentence_ended or "\r" in whitespace or "\n" in whitespace):
            result.append(current)
            current = ""
        current += (whitespace if current else "") + run
        has_terminator = run.rstrip("\"')").endswith((".", "!", "?"))
        sentence_ended = (
            has_terminator and RULE_WORDS.get(run.lower()) != "abbreviation"
        )
    return result + [current] if current else result


def csv_rows(body: str) -> list[list[str]] | None:
    """Parse CSV text into its header and records, or return None if it is malformed."""
    rows, row, cell, state = [], [], "", "start"
    for character in body + "\n":
        if state == "quoted":
            state, cell = (
                ("closed", cell) if character == '"' else (state, cell + character)
            )
        elif character in ",\r\n":
            if character == "," or row or state != "start":
                row.append(cell)
            if character != "," and row:
                rows.append(row)
                row = []
            cell, state = "", "start"
        elif character == '"' and state != "bare":
            cell += '"' * (state == "closed")
            state = "quoted"
        elif state == "closed":
            return None
        else:
            cell, state = cell + character, "bare"
    return None if state == "quoted" else rows


def json_records(body: str) -> list[dict] | None:
    """Parse JSON text into a list of objects, or return None if it is malformed."""

    def reject_constant(name: str) -> None:
        raise ValueError(name)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None
    records = [value] if isinstance(value, dict) else value
    well_formed = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return records if well_formed else None
