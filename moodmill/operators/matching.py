"""Keyword matching on text columns.

Keywords match as literal substrings, with no wildcards, word boundaries or trimming.
Null text never matches.

Testing every keyword against every text would effectively be a cross join. Instead, n-grams of the
text are looked up in a keyword index, and only the few resulting candidates are verified.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.sql import typed_literal, quote_identifier
from moodmill.operators.lookup import MAX_INLINE_BYTES, LookupTable
from moodmill.operators.rowwise import RowSteps

MAX_INLINE_KEYWORDS = 10_000

# Probing ``gram_size`` bytes of text every ``stride`` bytes cannot miss a keyword of at least
# gram_size + stride - 1 bytes. Each keyword uses the first (gram_size, stride) it is long enough for.
PROBES = ((3, 4), (3, 2), (3, 1), (2, 1), (1, 1))
# Probing at every byte costs as much as checking this many keywords, so fewer are checked directly.
KEYWORDS_PER_FULL_PROBE = 96
SLOTS_PER_GRAM = 8

ANCHOR_LENGTHS = (1, 2, 4, 8, 16, 32)

Keywords = DataFrame | Iterable[str] | str


def filter_by_keyword(
    df: DataFrame, keyword: str, text_col: str = "text", ignore_case: bool = False
) -> DataFrame:
    """Return the rows containing ``keyword``. The case-sensitive filter is pushed down to Parquet scans."""
    haystack = F.col(quote_identifier(text_col))
    needle = F.lit(keyword)
    if ignore_case:
        haystack = F.lower(haystack)
        needle = F.lower(needle)
    return df.filter(haystack.contains(needle))


def explode_topics(tagged_df: DataFrame) -> DataFrame:
    """Explode the ``topics`` array added by :meth:`Watchlist.tag` into one row per ``topic``."""
    return tagged_df.withColumn("topic", F.explode("topics")).drop("topics")


class Watchlist:
    """A set of keywords matched in a single pass over the data.

    ``keywords`` is a DataFrame with a ``topic`` column, or plain strings. The empty keyword is
    skipped because it would match everything. Up to ``max_inline`` keywords are inlined in the
    query plan; longer lists are indexed by Spark, with the same result. Set ``joined`` if the
    index is also too large to inline.
    """

    def __init__(
        self,
        spark: SparkSession,
        keywords: Keywords,
        max_inline: int = MAX_INLINE_KEYWORDS,
        joined: bool = False,
    ) -> None:
        if not isinstance(keywords, DataFrame):
            keyword_list = [keywords] if isinstance(keywords, str) else list(keywords)
            keywords = spark.sql(
                f"SELECT explode({typed_literal(keyword_list, 'array<string>')}) AS topic"
            )
        self._keywords = keywords.select("topic")
        self._max_inline = max_inline
        self._joined = joined

    @classmethod
    def of(cls, spark: SparkSession, keywords: Keywords | Watchlist) -> Watchlist:
        """Return ``keywords`` if it is already a watchlist, otherwise build one from it."""
        return keywords if isinstance(keywords, Watchlist) else cls(spark, keywords)

    @property
    def topics(self) -> DataFrame:
        """The distinct non-empty keywords."""
        return self._keywords.filter("topic != ''").distinct()

    def tag(
        self, df: DataFrame, *text_cols: str, ignore_case: bool = False
    ) -> DataFrame:
        """Add ``topics``: the keywords found in any of ``text_cols``, in code point order."""
        return self._search(df, text_cols, ignore_case).add(topics="_found.topic")

    def match(
        self, df: DataFrame, *text_cols: str, ignore_case: bool = False
    ) -> DataFrame:
        """Return each row once per matching keyword, with the keyword in ``topic``."""
        steps = self._search(df.drop("topic"), text_cols, ignore_case)
        return steps.explode(
            "transform(_found, keyword -> named_struct('topic', keyword.topic))"
        )

    def statuses(self, matches: DataFrame) -> DataFrame:
        """Return each keyword's ``status``: ``ok``, ``no_match`` or ``empty_keyword``."""
        matched_topics = (
            matches.select("topic").distinct().withColumn("matched", F.lit(True))
        )
        return (
            self._keywords.distinct()
            .join(matched_topics, "topic", "left")
            .selectExpr(
                "topic",
                "CASE WHEN matched THEN 'ok' WHEN topic != '' THEN 'no_match'"
                " ELSE 'empty_keyword' END AS status",
            )
        )

    def _search(
        self, df: DataFrame, text_cols: tuple[str, ...], ignore_case: bool
    ) -> RowSteps:
        case_template = "lower({})" if ignore_case else "{}"
        needles = self._keywords.filter("topic != ''").selectExpr(
            "topic", f"{case_template.format('topic')} AS needle"
        )
        haystacks = {
            f"_haystack{i}": case_template.format(quote_identifier(name))
            for i, name in enumerate(text_cols)
        }
        steps = RowSteps(df).let(**haystacks)

        keyword_rows = needles.limit(self._max_inline + 1).collect()
        total_length = sum(
            len(keyword.topic) + len(keyword.needle) for keyword in keyword_rows
        )
        if len(keyword_rows) <= self._max_inline and total_length <= MAX_INLINE_BYTES:
            steps = _probed_candidates(steps, haystacks, sorted(set(keyword_rows)))
        else:
            steps = _anchored_candidates(
                steps, haystacks, needles.distinct(), self._joined
            )

        is_match = " OR ".join(
            f"contains({name}, keyword.needle)" for name in haystacks
        )
        return steps.let(_found=f"filter(_candidates, keyword -> {is_match})")


def _probed_candidates(
    steps: RowSteps, haystacks: Collection[str], keywords: Sequence[Row]
) -> RowSteps:
    """Select candidate keywords by n-gram probing, always including those cheaper to check directly."""
    needles_by_probe: dict[tuple[int, int], dict[int, bytes]] = {
        probe: {} for probe in PROBES
    }
    for keyword_id, keyword in enumerate(keywords):
        needle = keyword.needle.encode()
        needles_by_probe[
            next(probe for probe in PROBES if sum(probe) - 1 <= len(needle))
        ][keyword_id] = needle
    direct_ids, probe_exprs = [], []
    for (gram_size, stride), needles in needles_by_probe.items():
        if len(needles) * stride < KEYWORDS_PER_FULL_PROBE:
            direct_ids += needles
        else:
            probe_exprs.append(_probe(needles, gram_size, stride))

    literal = typed_literal(
        [keyword.asDict() for keyword in keywords],
        "array<struct<topic:string,needle:string>>",
    )
    if not probe_exprs:
        return steps.let(_candidates=literal)
    return steps.let(
        _bytes=f"binary(concat_ws('', {', '.join(haystacks)}))",
        _numbers=f"sort_array(array_union({typed_literal(direct_ids, 'array<int>')}, concat({', '.join(probe_exprs)})))",
        _candidates=f"transform(_numbers, number -> {literal}[number])",
    )


def _probe(needles: Mapping[int, bytes], gram_size: int, stride: int) -> str:
    """Return SQL for the IDs of the ``needles`` that may occur in ``_bytes``."""
    slots: list[list[int]] = [[] for _ in range(SLOTS_PER_GRAM * stride * len(needles))]
    for keyword_id, needle in needles.items():
        for start in range(stride):
            slots[zlib.crc32(needle[start : start + gram_size]) % len(slots)].append(
                keyword_id
            )
    slot = f"int(crc32(substr(_bytes, start, {gram_size})) % {len(slots)})"
    return f"""flatten(transform(
        sequence(1, length(_bytes) + 1, {stride}), start -> {typed_literal(slots, "array<array<int>>")}[{slot}]))"""


def _anchored_candidates(
    steps: RowSteps, haystacks: Collection[str], needles: DataFrame, joined: bool
) -> RowSteps:
    """Select keywords whose anchor (the longest prefix with a length in ``ANCHOR_LENGTHS``) is in the text."""
    anchor_length = F.expr(
        f"array_max(filter(array{ANCHOR_LENGTHS}, n -> n <= length(needle)))"
    )
    needles = needles.withColumn("anchor_length", anchor_length)
    lengths = [row[0] for row in needles.select("anchor_length").distinct().collect()]
    anchors = needles.groupBy(F.left("needle", "anchor_length").alias("key")).agg(
        F.collect_list(F.struct("topic", "needle")).alias("entry")
    )
    ngrams = ", ".join(
        f"regexp_extract_all(coalesce({name}, ''), '(?s)(?=(.{{{length}}})).', 1)"
        for name in haystacks
        for length in sorted(lengths)
    )
    return (
        steps.let(_fragments=f"array_distinct(concat({ngrams}))")
        .look_up(LookupTable(anchors, joined), "_fragments", into="_anchored")
        .let(
            _candidates="sort_array(flatten(filter(_anchored, entry -> entry IS NOT NULL)))"
        )
    )
