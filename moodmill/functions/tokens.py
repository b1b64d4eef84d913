"""Text tokenization for sentiment scoring."""

from __future__ import annotations

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"

_PUNCTUATION = r"\p{Punct}"
_EDGE = rf"[^{SPACE}{_PUNCTUATION}]"
# Three or more code points that neither begin nor end with ASCII punctuation.
_CORE = rf"{_EDGE}{NON_SPACE}+{_EDGE}"
# Consuming the trailing space avoids one failed match attempt per token.
_TOKEN = rf"(?:{_PUNCTUATION}++(?={_CORE}))?({_CORE}|{NON_SPACE}+){_PUNCTUATION}* ?"

# At least one uppercase letter and no lowercase letters.
ALL_CAPITALS = r"\A[^\p{Lu}\p{Ll}]*+\p{Lu}\P{Ll}*+\z"
ONLY_LETTERS = r"\A\p{L}+\z"


def tokens(text: str) -> str:
    """Return SQL that splits text on whitespace and strips surrounding punctuation from each token.

    Tokens that would be left with fewer than three code points are not stripped, which preserves emoticons.
    """
    return f"regexp_extract_all({text}, r'{_TOKEN}', 1)"
