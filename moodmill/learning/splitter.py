"""A sentence splitter that learns abbreviations from unlabelled text.

Based on the Punkt algorithm of Kiss and Strunk, "Unsupervised Multilingual Sentence Boundary
Detection" (Computational Linguistics 32, 2006). An abbreviation is a short word that is almost
always followed by a period. After an abbreviation or initial, a sentence ends only if the next
word is a capitalised sentence starter. Training scans the text once to build a word count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.functions.sql import quote_identifier
from moodmill.functions.tokens import NON_SPACE
from moodmill.operators.lookup import LookupTable
from moodmill.operators.rowwise import RowSteps
from moodmill.operators.sentences import (
    ENDING,
    Splitter,
    split_at_candidate_boundaries,
    assemble_sentences,
)
from moodmill.storage.scratch import materialize, materialize_with_metrics

# Constants from the paper: the probability of a period after an abbreviation, and two score thresholds.
ABBREVIATION_STOP_RATE = 0.99
MIN_ABBREVIATION_SCORE = 0.3
MIN_STARTER_SCORE = 30

# Words capitalised mid-sentence at no more than this rate are treated as never capitalised there.
MAX_MID_SENTENCE_CAPITAL_RATE = 0.01

ELLIPSIS = "..."


def learn_boundary_words(df: DataFrame, text_col: str) -> DataFrame:
    """Learn abbreviations and sentence starters, flagged by ``is_abbreviation`` and ``is_starter``.

    A starter begins sentences far more often than expected by chance, or is a lowercase word that
    is capitalised only at the start of a sentence. The ellipsis is listed as an abbreviation if
    sentences usually continue after it.
    """
    word_counts, corpus_stats = materialize_with_metrics(
        _count_word_occurrences(df, text_col),
        stop_rate=_rate("has_stop", "true"),
        capitals_at_opening=_rate("letter_case = 'title'", "position = 'opening'"),
        capitals_inside=_rate("letter_case = 'title'", "position = 'inside'"),
        capitals_after_ellipsis=_rate(
            "letter_case = 'title'", "position = 'after_ellipsis'"
        ),
    )
    abbreviations = materialize(
        _detect_abbreviations(word_counts, corpus_stats["stop_rate"])
    )
    starters = _detect_sentence_starters(word_counts, abbreviations)

    caps_threshold = (
        corpus_stats["capitals_at_opening"] + corpus_stats["capitals_inside"]
    ) / 2
    if corpus_stats["capitals_after_ellipsis"] < caps_threshold:
        abbreviations = abbreviations.union(
            df.sparkSession.sql(f"SELECT '{ELLIPSIS}', true")
        )
    return abbreviations.join(starters, "word", "full").fillna(False)


def split_learned(df: DataFrame, text_col: str, boundary_words: DataFrame) -> DataFrame:
    """Explode ``text_col`` into one row per sentence, replacing it with ``sentence_no`` and ``text``."""
    entries = boundary_words.selectExpr(
        "word AS key", "struct(is_abbreviation, is_starter) AS entry"
    )
    last_word_key = f"IF(endswith(word, '..'), '{ELLIPSIS}', {_normalize_word('word')})"
    steps = (
        split_at_candidate_boundaries(df, text_col)
        .let(
            _first_words=f"transform(_pieces, piece -> regexp_extract(piece, r'{NON_SPACE}+', 0))",
            _stems=f"""concat(
                transform(_last_words, word -> {last_word_key}),
                transform(_first_words, word -> {_normalize_word("word")}))""",
        )
        .look_up(LookupTable(entries, joined=True), "_stems", into="_learned")
    )
    is_ambiguous = r"""endswith(_last_words[i], '.') AND _learned[i].is_abbreviation
        OR _last_words[i] RLIKE r'\A\p{Lu}\.\z'"""
    next_is_starter = r"""get(_first_words, i + 1) RLIKE r'\A\p{Punct}*\p{Lu}'
        AND get(_learned, size(_pieces) + i + 1).is_starter"""
    return assemble_sentences(
        steps,
        text_col,
        ends_sentence=f"({is_ambiguous}) IS NOT TRUE OR ({next_is_starter})",
    )


def trained_splitter(boundary_words: DataFrame | None = None) -> Splitter:
    """Return a splitter for the file jobs. If ``boundary_words`` is omitted, it trains on its input."""
    return lambda rows, text: split_learned(
        rows, text, boundary_words or learn_boundary_words(rows, text)
    )


def _normalize_word(word: str) -> str:
    """Return SQL that lowercases a word and strips leading and trailing non-alphanumeric characters."""
    return rf"lower(regexp_extract({word}, r'[\pL\pN](?:.*[\pL\pM\pN])?', 0))"


def _rate(event: str, condition: str) -> str:
    """Return a SQL aggregate for the rate of ``event`` given ``condition``, Laplace-smoothed to avoid 0 and 1."""
    event_count = f"coalesce(sum(IF(({condition}) AND {event}, n, 0)), 0)"
    return f"({event_count} + 1) / (coalesce(sum(IF({condition}, n, 0)), 0) + 2)"


def _count_word_occurrences(df: DataFrame, text_col: str) -> DataFrame:
    """Count each word by trailing period, letter case, position and preceding period-terminated word."""
    occurrence = rf"""named_struct(
        'word', _stems[i],
        'has_stop', _stopped[i],
        'letter_case', CASE
            WHEN word RLIKE r'\A\p{{Ll}}' THEN 'lower'
            WHEN word RLIKE r'\A\p{{Lu}}(?!\p{{Lu}})' THEN 'title' END,
        'position', CASE
            WHEN i = 0 THEN 'opening'
            WHEN _stopped[i - 1] THEN 'after_stop'
            WHEN endswith(_words[i - 1], '..') THEN 'after_ellipsis'
            WHEN _words[i - 1] RLIKE r'{ENDING}\z' THEN 'opening'
            ELSE 'inside' END,
        'previous', IF(get(_stopped, i - 1), _stems[i - 1], NULL))"""
    ends_with_period = r"endswith(word, '.') AND word RLIKE r'[\pL\pM\pN]\.\z'"
    steps = RowSteps(df.selectExpr(f"{quote_identifier(text_col)} AS line")).let(
        _words=f"regexp_extract_all(line, r'{NON_SPACE}+', 0)",
        _stems=f"transform(_words, word -> {_normalize_word('word')})",
        _stopped=f"transform(_words, word -> {ends_with_period})",
    )
    occurrences = steps.explode(f"transform(_words, (word, i) -> {occurrence})")
    group_cols = ["word", "has_stop", "letter_case", "position", "previous"]
    return occurrences.groupBy(*group_cols).agg(F.count("*").alias("n"))


def _detect_abbreviations(word_counts: DataFrame, period_rate: float) -> DataFrame:
    """Detect abbreviations using the paper's score, which favours short words with internal periods.

    The paper penalises every occurrence without a period, so in a large corpus even a one-in-a-million
    typo would rule out an abbreviation. Here only omissions above the expected rate are penalised.
    """
    counts = (
        word_counts.filter(r"word RLIKE r'\A[\pL\pM.]+\z'")
        .groupBy("word")
        .agg(F.expr("sum(n) AS seen"), F.expr("sum(IF(has_stop, n, 0)) AS stopped"))
    )
    letter_count = "length(replace(word, '.'))"
    log_ratio = _likelihood_ratio(
        "stopped", "seen", f"{ABBREVIATION_STOP_RATE}D", period_rate
    )
    score = f"""{log_ratio} * exp(-{letter_count}) * (length(word) - {letter_count} + 1)
        * power({letter_count}, least(stopped - {ABBREVIATION_STOP_RATE}D * seen, 0))"""
    abbreviations = counts.filter(f"{score} >= {MIN_ABBREVIATION_SCORE}")
    return abbreviations.selectExpr("word", "true AS is_abbreviation")


def _detect_sentence_starters(
    word_counts: DataFrame, abbreviations: DataFrame
) -> DataFrame:
    starts_sentence = (
        "position = 'opening' OR position = 'after_stop' AND is_abbreviation IS NULL"
    )
    counts = (
        word_counts.filter("word != ''")
        .join(abbreviations.toDF("previous", "is_abbreviation"), "previous", "left")
        .groupBy("word")
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"sum(IF({starts_sentence}, n, 0)) AS openings"),
            F.expr(
                "sum(IF(position = 'inside' AND letter_case = 'lower', n, 0)) AS lower_inside"
            ),
            F.expr(
                "sum(IF(position = 'inside' AND letter_case = 'title', n, 0)) AS title_inside"
            ),
        )
    )
    counts, corpus_stats = materialize_with_metrics(
        counts, chance="coalesce((sum(openings) + 1) / (sum(n) + 2), 0.5D)"
    )
    log_ratio = _likelihood_ratio(
        "openings", "n", "openings / n", corpus_stats["chance"]
    )
    is_frequent_starter = f"openings / n > {corpus_stats['chance']!r}D AND {log_ratio} >= {MIN_STARTER_SCORE}"
    is_usually_lowercase = f"lower_inside > 0 AND title_inside <= {MAX_MID_SENTENCE_CAPITAL_RATE} * lower_inside"
    return counts.filter(f"{is_frequent_starter} OR {is_usually_lowercase}").selectExpr(
        "word", "true AS is_starter"
    )


def _likelihood_ratio(successes: str, trials: str, rate: str, base_rate: float) -> str:
    """Return SQL for twice the binomial log-likelihood ratio of ``rate`` against ``base_rate``."""
    failures = f"({trials} - {successes})"
    return f"""2 * (IF({successes} > 0, {successes} * ln(({rate}) / {base_rate!r}D), 0)
        + IF({failures} > 0, {failures} * ln((1 - {rate}) / {1 - base_rate!r}D), 0))"""
