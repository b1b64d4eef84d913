"""Sentence splitting that preserves punctuation, capitalisation and emoticons.

Any word ending in ``.``, ``!`` or ``?``, optionally followed by closing quotes and brackets, is a
candidate sentence boundary. A splitter decides which candidates are real boundaries. A line
break always ends a sentence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from moodmill.functions.sql import quote_identifier
from moodmill.functions.tokens import NON_SPACE, SPACE
from moodmill.operators.lookup import LookupTable
from moodmill.operators.rowwise import RowSteps
from moodmill.sources.lexicons import english_rule_words

# Takes a DataFrame and its text column name, and returns the same schema as :func:`split_sentences`.
Splitter = Callable[[DataFrame, str], DataFrame]

CLOSERS = r"[\x22\x27)]*+"
ENDING = rf"[.!?]{CLOSERS}"

# Matches text up to the next candidate boundary, including trailing whitespace.
_PIECE = rf"(?s)(?=.)(?:[^.!?]++|[.!?](?!{CLOSERS}{SPACE}))*+(?:{ENDING}{SPACE}++)?"
_LAST_WORD = rf"(?s)\A.*(?<!{NON_SPACE})({NON_SPACE}++){SPACE}*+\z"
_TRIMMED_LINE = rf"{NON_SPACE}(?:[^\r\n]*{NON_SPACE})?"


def split_sentences(df: DataFrame, text_col: str, rule_words: DataFrame) -> DataFrame:
    """Explode ``text_col`` into one row per sentence, replacing it with ``sentence_no`` and ``text``.

    Splits at every candidate boundary, except after a word whose lower-case form is an
    ``abbreviation`` in ``rule_words``. Null or blank text produces no rows.
    """
    abbreviations = rule_words.filter("kind = 'abbreviation'").selectExpr(
        "word AS key", "array(true) AS entry"
    )
    steps = (
        split_at_candidate_boundaries(df, text_col)
        .let(_keys="transform(_last_words, word -> lower(word))")
        .look_up(LookupTable(abbreviations), "_keys", into="_abbreviated")
    )
    return assemble_sentences(steps, text_col, ends_sentence="_abbreviated[i] IS NULL")


def as_splitter(splitter_or_rules: Splitter | DataFrame | None) -> Splitter:
    """Return the given splitter, or build one from the given rule words (English by default)."""
    if callable(splitter_or_rules):
        return splitter_or_rules
    return lambda df, text_col: split_sentences(
        df, text_col, splitter_or_rules or english_rule_words(df.sparkSession)
    )


def split_at_candidate_boundaries(df: DataFrame, text_col: str) -> RowSteps:
    """Split the text at every candidate boundary, binding ``_pieces`` and their ``_last_words``."""
    return RowSteps(df).let(
        _pieces=f"regexp_extract_all({quote_identifier(text_col)}, r'{_PIECE}', 0)",
        _last_words=f"transform(_pieces, piece -> regexp_extract(piece, r'{_LAST_WORD}'))",
    )


def assemble_sentences(steps: RowSteps, text_col: str, ends_sentence: str) -> DataFrame:
    """Merge ``_pieces`` into sentences, breaking after piece ``i`` if the SQL predicate ``ends_sentence`` holds."""
    delimited_pieces = (
        rf"transform(_pieces, (piece, i) -> IF({ends_sentence}, piece || '\n', piece))"
    )
    return _split_lines(steps, text_col, f"array_join({delimited_pieces}, '')")


def _split_lines(steps: RowSteps, text_col: str, delimited_text: str) -> DataFrame:
    sentences = steps.explode(
        f"""transform(
            regexp_extract_all({delimited_text}, r'{_TRIMMED_LINE}', 0),
            (sentence, i) -> named_struct('sentence_no', i + 1, '_sentence', sentence))"""
    )
    return sentences.drop(text_col).withColumnRenamed("_sentence", "text")
