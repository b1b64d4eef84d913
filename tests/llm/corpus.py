"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.samples import make_df

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "hash",
    "size",
    "rank",
    "spans",
    "offset",
    "pieces",
    "verdict",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "a",
    " \t\r\n\n ",
    "He's   here,\n\n they'll 'd ''s 's'S we'",
    "re x\N{NO-BREAK SPACE}  y\N{IDEOGRAPHIC SPACE}z \x1c\x85\x00 ",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>'s <|endof",
    "text|> 12,5 ½ ٣ ミラゾネ ÉCOLE e\N{COMBINING ACUTE ACCENT} \N{PARTY POPPER}\N{PARTY POPPER}",
    "ab" * 3000 + " " + "=" * 777 + " " * 200,
)


def random_words(count: int, seed: object) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(1, 9)))
        for _ in range(count)
    ]


def random_text(count: int, seed: object) -> str:
    return " ".join(random_words(count, seed))


def make_docs(texts: Iterable[str | None]) -> DataFrame:
    return make_docs_with_ids(enumerate(texts))


def make_docs_with_ids(rows: Iterable[tuple]) -> DataFrame:
    return make_df("doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("theirs").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def assert_conflicting_columns_unchanged(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"theirs"}


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Label each node with the smallest node id in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
