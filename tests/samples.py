"""Builders for small inputs. Every post, account and valence here is made up for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.sources import schemas

LEXICON = {
    "good": 2.0,
    "great": 3.0,
    ":)": 2.0,
    "bad": -2.5,
    "sad": -2.5,
    "awful": -3.0,
    "meh": -0.1,
    "fine": 0.293,
    "okay": 0.0,
    "awfully": -1.7,
    "nope": -1.2,
    "café": 0.37,
    "top notch": 2.7,
    "XD": 1.9,
    "${cash}": 1.0,
    ":'(": -3.0,
}
RULE_WORDS = {
    "very": "booster",
    "extremely": "booster",
    "awfully": "booster",
    "slightly": "dampener",
    "barely": "dampener",
    "not": "negator",
    "never": "negator",
    "nope": "negator",
    "dr.": "abbreviation",
    "e.g.": "abbreviation",
    "the": "stop",
    "is": "stop",
    "but": "stop",
}

MONDAY = datetime(2024, 3, 4)


def timestamp_at(**offset: float) -> datetime:
    """A time counted from the start of Monday, 4 March 2024."""
    return MONDAY + timedelta(**offset)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """A table of tuples, or of dicts in which missing columns are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def texts(*values: str | None) -> DataFrame:
    """The columns ``id``, counted from 0, and ``text``."""
    return make_df("id int, text string", enumerate(values))


def collect_sorted(result: DataFrame, *columns: str) -> list[tuple]:
    """The rows as sorted tuples, of all columns or of the given ones."""
    chosen = result.select(*columns) if columns else result
    return sorted(
        map(tuple, chosen.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def post(
    seq: int, post_id: int, text: str | None = "good", topic: str = "t", **columns
) -> dict:
    """One delivery of a post; ``by``, ``tags`` and ``mentions`` fill the nested columns."""
    handle = columns.pop("by", "ann")
    entities = {
        "hashtags": columns.pop("tags", []),
        "mentions": columns.pop("mentions", []),
    }
    return {
        "seq": seq,
        "topic": topic,
        "fetched_at": MONDAY,
        "id": post_id,
        "created_at": MONDAY,
        "full_text": text,
        "author": {"screen_name": handle, "name": handle and handle.title()},
        "lang": "en",
        "entities": entities,
        **columns,
    }


def make_posts(*rows: dict) -> DataFrame:
    return make_df(schemas.POSTS, rows)


def item(
    video_id: str | None, title: str | None = "good", etag: str | None = "e", **snippet
) -> dict:
    return {
        "etag": etag,
        "id": {"video_id": video_id},
        "snippet": {"title": title, **snippet},
    }


def response(
    seq: int, items: list | None, topic: str = "t", fetched_at: datetime = MONDAY
) -> dict:
    return {"seq": seq, "topic": topic, "fetched_at": fetched_at, "video_items": items}


def make_responses(*rows: dict) -> DataFrame:
    return make_df(schemas.VIDEO_RESPONSES, rows)


def documents(*rows: tuple[int, str, str | None]) -> DataFrame:
    """Raw post documents from ``(seq, topic, payload)``."""
    return make_df(
        schemas.POST_DOCUMENTS,
        ((seq, topic, MONDAY, body) for seq, topic, body in rows),
    )


def uploads(*rows: tuple[str, str, str], first_id: int = 1) -> DataFrame:
    """Uploads from ``(file_name, keyword, body)``, numbered in order."""
    numbered = enumerate(rows, first_id)
    return make_df(
        schemas.UPLOADS,
        ((n, name, key, MONDAY, body) for n, (name, key, body) in numbered),
    )
