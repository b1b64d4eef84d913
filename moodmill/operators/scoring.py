"""Sentiment scoring with a lexicon and context rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.polarity import SCORE_COLUMNS, polarity
from moodmill.functions.sentiment import (
    COMPOUND_SCORE,
    MASSES,
    NEGATED_VERB,
    SCORES,
    STRENGTH,
    UNIT,
    ContextRules,
)
from moodmill.functions.sql import quote_identifier
from moodmill.functions.tokens import ONLY_LETTERS, tokens
from moodmill.operators.lookup import LookupTable
from moodmill.operators.rowwise import RowSteps
from moodmill.sources.lexicons import english_lexicon, english_rule_words


def vocabulary(lexicon: DataFrame, rule_words: DataFrame | None) -> DataFrame:
    """Merge the lexicon and rule words into one lookup entry per word.

    ``valence`` is null for words missing from the lexicon, and zero for degree words that are in it.
    ``modifies``, which marks a word as affecting the words after it, is never set for lexicon words.
    """
    words = lexicon.selectExpr(
        "token AS key", "double(valence) AS valence", "string(NULL) AS kind"
    )
    if rule_words is not None:
        words = words.union(rule_words.selectExpr("word", "NULL", "kind"))
    merged_df = words.groupBy("key").agg(
        F.expr("max(valence) AS valence"), F.expr("max(kind) AS kind")
    )
    is_modifier = (
        f"kind IN ('booster', 'dampener', 'negator') OR contains(key, {NEGATED_VERB})"
    )
    return merged_df.selectExpr(
        "key",
        f"""struct(
            bigint(rint(valence * IF(kind IN ('booster', 'dampener'), 0, {UNIT}))) AS valence,
            CASE kind WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 END AS degree,
            IF(valence IS NULL AND ({is_modifier}), true, NULL) AS modifies,
            kind
        ) AS entry""",
    )


class Scorer:
    """Computes sentiment scores for a text column of any DataFrame.

    ``lexicon`` has the columns ``token`` and ``valence`` (-4 to 4). ``rule_words`` has ``word``
    and ``kind``; the kinds ``booster``, ``dampener`` and ``negator`` affect scores. Scoring is a
    map-only step, unless ``joined`` is set for word lists too large to inline in the query plan.
    """

    rules = ContextRules()

    def __init__(
        self,
        lexicon: DataFrame,
        rule_words: DataFrame | None = None,
        joined: bool = False,
    ) -> None:
        self._vocabulary = LookupTable(vocabulary(lexicon, rule_words), joined)

    @classmethod
    def english(cls, spark: SparkSession) -> Scorer:
        """Create a general-purpose English scorer from the bundled word lists."""
        return cls(english_lexicon(spark), english_rule_words(spark))

    def score(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the three score columns and ``polarity``. All four are null for null text."""
        return self._add_scores(df, text_col)

    def compound(self, df: DataFrame, text_col: str, into: str) -> DataFrame:
        """Add only the compound score, as ``into``. Useful when scoring several text columns."""
        return self._weighed(df, text_col).let(**STRENGTH).add(**{into: COMPOUND_SCORE})

    def terms(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``terms``: the lower-cased alphabetic words in neither the lexicon nor the rule words."""
        return self._looked_up(df, text_col).add(
            terms=_terms_expr(keep_opinion_words=False)
        )

    def score_with_terms(
        self, df: DataFrame, text_col: str, keep_opinion_words: bool = False
    ) -> DataFrame:
        """Compute :meth:`score` and :meth:`terms` in a single pass over each text."""
        return self._add_scores(df, text_col, terms=_terms_expr(keep_opinion_words))

    def coverage(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the token count ``n_tokens`` and the number of tokens in the lexicon, ``n_known``."""
        return self._looked_up(df, text_col).add(
            n_tokens="array_size(_entries)",
            n_known="array_size(filter(_entries, entry -> entry.valence IS NOT NULL))",
        )

    def explain(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Return one row per token that affects the score: ``token_no``, ``token`` and exact ``valence``."""
        nonzero_indices = (
            "array_compact(transform(_valences, (v, i) -> IF(v != 0, i, NULL)))"
        )
        return self._weighed(df, text_col).explode(
            f"""transform({nonzero_indices}, i -> named_struct(
                'token_no', i + 1,
                'token', _tokens[i],
                'valence', CAST(_valences[i] AS DECIMAL(16)) * {1 / UNIT}BD))"""
        )

    def _tokenize(self, steps: RowSteps) -> RowSteps:
        return steps.let(_tokens=tokens("_text"))

    def _looked_up(self, df: DataFrame, text_col: str) -> RowSteps:
        return (
            self._tokenize(RowSteps(df).let(_text=quote_identifier(text_col)))
            .let(_words="transform(_tokens, token -> lower(token))")
            .look_up(self._vocabulary, "_words", into="_entries")
        )

    def _weighed(self, df: DataFrame, text_col: str) -> RowSteps:
        return self._looked_up(df, text_col).let(**self.rules.steps())

    def _add_scores(self, df: DataFrame, text_col: str, **extra_cols: str) -> DataFrame:
        steps = self._weighed(df.drop(*SCORE_COLUMNS, "polarity"), text_col).let(
            **STRENGTH, **MASSES
        )
        return steps.add(**SCORES, **extra_cols).withColumn("polarity", polarity())


def score_english(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Run :meth:`Scorer.score` with the bundled English word lists."""
    return Scorer.english(df.sparkSession).score(df, text_col)


def _terms_expr(keep_opinion_words: bool) -> str:
    vocab_match = "_entries[i].kind" if keep_opinion_words else "_entries[i]"
    return f"filter(_words, (word, i) -> {vocab_match} IS NULL AND word RLIKE r'{ONLY_LETTERS}')"
