"""Small synthetic landing tables covering nulls, ties, duplicates and boundary values."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from moodmill.sources.schemas import BY_TABLE_NAME
from tests.samples import (
    LEXICON,
    RULE_WORDS,
    make_arrow_table,
    timestamp_at,
    item,
    post,
    response,
)

TOPICS = {
    "tea": "drinks",
    "Tea": "drinks",
    "café": "drinks",
    "007": "films",
    "a/b #c": None,
    "": "drinks",
    "unused": "films",
}
WORDS = [
    *LEXICON,
    *RULE_WORDS,
    *"tea tea TEA Tea CAFÉ 007 station BAD!! so. isn't ?? #".split(),
    *['"x,y"', "\\", '\\"', "\n", "\r", "\r\n", "\0", ""],
]
HANDLES = [
    "ann",
    "Ann",
    "bob",
    "cy",
    "",
    "\N{FULLWIDTH LATIN SMALL LETTER A}",
    "\N{PARTY POPPER}",
]
TAGS = ["Good", "good", "BAD", "okay", "x", "y", "Z", ""]
IDS = [-(2**63), -1, *range(60), 2**53 + 1, 2**63 - 1]
COUNTS = [-(2**31), -1, 0, 1, 7, 2**31 - 1]


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write every landing table as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for table_name, schema in BY_TABLE_NAME.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list]:
    """Generate edge-case rows for every table, keyed by table name."""
    generator = _RowGenerator(seed)
    feeds = {
        "posts": [generator.post(seq) for seq in range(-5, 400)],
        "post_documents": [
            (seq, generator.topic(), generator.time(), generator.payload())
            for seq in range(80)
        ],
        "video_responses": [generator.response(seq) for seq in range(40)],
    }
    sentiment_labels = ["positive", "negative", "neutral", "Negative", "unsure", None]
    return {
        **{
            table_name: generator.sample(rows + rows[::3], len(rows + rows[::3]))
            for table_name, rows in feeds.items()
        },
        "uploads": [generator.upload(i) for i in range(-3, 60)],
        "text_lines": [(i * 3, generator.text()) for i in range(-3, 80)],
        "airline_messages": [
            (
                i,
                None,
                None,
                None,
                generator.maybe(generator.text()),
                generator.choice(sentiment_labels),
            )
            for i in range(-9, 90)
        ],
        "forum_posts": [
            (i, generator.maybe(generator.text()), None, 1, None) for i in range(60)
        ],
        "casual_lines": [
            (0, None),
            (1, ""),
            (2, "a dud \N{PARTY POPPER}\N{PARTY POPPER}"),
        ],
        "idioms": [("a dud", -2.0), ("top notch", 1.0)],
        "emoji_names": [
            ("\N{PARTY POPPER}", "very good, noisy"),
            ("\N{HOT BEVERAGE}", ""),
        ],
        "documents": [(i, generator.maybe(generator.text())) for i in range(40)],
        "topics": list(TOPICS.items()),
        "lexicon": list(LEXICON.items()),
        "rule_words": list(RULE_WORDS.items()),
        "lexicon_edits": [
            (2, "good", None),
            (1, "good", 1.0),
            (3, "not", 0.0),
            (4, "tea", -1.5),
        ],
    }


class _RowGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def some(self, values: list, max_size: int) -> list | None:
        return self.maybe(
            [
                self.maybe(self.choice(values))
                for _ in range(self.randrange(max_size + 1))
            ]
        )

    def text(self) -> str:
        return " ".join(self.choices(WORDS, k=self.randrange(9)))

    def topic(self) -> str:
        return self.choice(
            ["tea", "tea", "tea", "Tea", "café", "007", "a/b #c", "", "unwatched"]
        )

    def time(self):
        day_offset = self.choice([-70, -9, -4, -3, 5, 6, 6, 6, 7])
        return timestamp_at(days=day_offset, hours=self.randrange(4)) + timedelta(
            microseconds=self.choice([0, 0, -1, 1])
        )

    def post(self, seq: int) -> dict:
        row = post(
            seq,
            self.choice(IDS),
            self.maybe(self.text()),
            self.topic(),
            by=self.maybe(self.choice(HANDLES)),
            tags=self.some(TAGS, 4),
            mentions=self.some([*HANDLES, "silent"], 1),
            fetched_at=self.time(),
            created_at=self.maybe(self.time()),
            retweet_count=self.maybe(self.choice(COUNTS)),
            favorite_count=self.maybe(self.choice(COUNTS)),
            lang=self.choice(["en", "en", "en", "EN", "und", None]),
            retweeted=self.choice([True, False, None]),
            in_reply_to_id=self.maybe(self.choice([*IDS, 999])),
        )
        return {
            **row,
            "author": self.maybe(row["author"]),
            "entities": self.maybe(row["entities"]),
        }

    def payload(self) -> str | None:
        document = {
            "id": self.choice([1, 2, 3, 2**63 - 1, 2**63, "4", 1.5, None]),
            "full_text": self.choice([self.text(), self.text(), 5, None]),
            "user": self.choice([{"name": "Ann"}, {"name": 1}, "Ann", None]),
            "retweet_count": self.choice([*COUNTS, 2**31, "1"]),
            "retweeted": self.choice([True, False, "true"]),
            "created_at": self.choice(
                ["2024-03-10T02:30:00Z", "0001-01-01", "soon", 0]
            ),
        }
        valid_json = json.dumps(document)
        return self.choice(
            [
                *[valid_json] * 9,
                valid_json[:-1],
                valid_json + valid_json,
                f"[{valid_json}]",
                "",
                None,
            ]
        )

    def response(self, seq: int) -> dict:
        items = [
            item(
                self.maybe(self.choice(HANDLES)),
                self.choice(["good tea", "bad café", "", None]),
                self.maybe(self.choice("eEf")),
                description=self.maybe(self.text()),
                channel_id=self.maybe(self.choice("cC")),
                channel_title=self.choice(["One", "Two", None]),
            )
            for _ in range(5)
        ]
        return response(seq, self.some(items, 6), self.topic(), self.time())

    def upload(self, upload_id: int) -> tuple:
        cells = [self.text() for _ in range(self.randrange(5))]
        csv_rows = ('1,"' + cell.replace('"', '""') + '"' for cell in cells)
        body_by_extension = {
            "txt": "\r\n".join(cells),
            "csv": "\n".join(["n,n", *csv_rows, "2"]),
            "json": json.dumps(
                [{"t": self.maybe(cell), "n": [1]} for cell in cells] + [{}]
            ),
        }
        extension, body = self.choice(list(body_by_extension.items()))
        file_name = (
            self.choice(["a", "A", "é #=1"])
            + "."
            + self.choice([extension, extension, extension.upper(), "x"])
        )
        body = self.choice(
            [body, body, "\N{ZERO WIDTH NO-BREAK SPACE}" + body, body[:-4]]
        )
        return (
            upload_id,
            file_name,
            self.choice(["tea", "Tea", " ", "", "e"]),
            self.time(),
            body,
        )
