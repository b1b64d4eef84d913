"""Tests for upload parsing and text column detection. The malformed files are synthetic."""

import json
import os
import random

from moodmill.operators.text_column import (
    detect_text_columns,
    explode_cells,
    profile_columns,
)
from moodmill.plans.uploads import prepare_texts, run_upload_job
from moodmill.sources.uploads import (
    explode_records,
    malformed_uploads,
    parse_uploads,
    read_upload_folder,
    add_file_format,
)
from tests import brute_force
from tests.samples import collect_sorted, uploads

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def as_utf8(value: object) -> str | None:
    """Replace unpaired surrogates, which a table cannot store as UTF-8. Return None for non-strings."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def parse_sample_uploads(extension: str, *bodies: str):
    return parse_uploads(
        uploads(*((f"f.{extension}", "k", body) for body in bodies), first_id=0)
    )


def parse_sample_records(extension: str, *bodies: str):
    return explode_records(
        parse_sample_uploads(extension, *bodies), keep_empty_files=True
    )


def test_format_uses_last_extension_of_untrimmed_file_name():
    expected_formats = {
        "a.txt": "txt",
        "B.CsV": "csv",
        ".json": "json",
        "a.csv.txt": "txt",
        **dict.fromkeys(
            ["a.txt.bak", "a.jsonl", "a_csv", "", "a.txt ", "a.txt\n"], "unsupported"
        ),
    }
    formats_df = add_file_format(
        uploads(*((name, "k", "") for name in expected_formats))
    )
    assert dict(collect_sorted(formats_df, "file_name", "format")) == expected_formats


def test_lines_split_only_on_line_feeds_and_carriage_returns():
    expected = {
        "": [],
        BOM: [],
        "\n": [""],
        f"{BOM}{BOM}a": [f"{BOM}a"],
        "a\r\n\r\nb\rc\n": ["a", "", "b", "c"],
        "a\n\r b \n\n": ["a", "", " b ", ""],
        "a\x0cb\x85c\N{LINE SEPARATOR}": ["a\x0cb\x85c\N{LINE SEPARATOR}"],
    }
    rows = collect_sorted(
        parse_sample_uploads("txt", *expected).selectExpr(
            "upload_id", "flatten(records.cells)"
        )
    )
    assert [lines for _, lines in rows] == list(expected.values())


def test_csv_parsing_matches_reference_parser():
    rng = random.Random(11)
    fragments = ["a", "b ", ",", ",", '"', '""', '"x,\ny"', "\n", "\r\n", "\r", " "]
    bodies = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(4000)]
    bodies += ['h\n"' + 'x""' * 100_000 + '"', "h\n" + "v\n" * 20_000]
    expected_cells, malformed_ids = [], []
    for upload_id, body in enumerate(bodies):
        rows = brute_force.csv_rows(body)
        if rows is None:
            malformed_ids.append((upload_id,))
            continue
        for record_no, record in enumerate(rows[1:], 1):
            padded = record + [""] * len(rows[0])
            expected_cells += [
                (upload_id, record_no, i + 1, name, padded[i] or None)
                for i, name in enumerate(rows[0])
            ]

    parsed_df = parse_sample_uploads("csv", *bodies)
    assert collect_sorted(malformed_uploads(parsed_df), "upload_id") == malformed_ids
    assert (
        collect_sorted(
            explode_cells(explode_records(parsed_df)).drop("format", "json_type")
        )
        == expected_cells
    )


def test_json_parsing_matches_strict_reference_parser():
    rng = random.Random(13)
    valid_bodies = [
        '[{"a": " x\\n\\"", "A": 1.50, "b.c": {"d": 1, "d": 2}}, {}, {"a": null, "": [1]}]',
        ' {"a": 1, "a": "last", "t": true, "big": 123456789012345678901234567890, "e": 1e999}\n',
        json.dumps({"é": "\N{PARTY POPPER}", "n": "12", "null": "null"}),
    ]
    bodies = [
        *valid_bodies,
        "",
        " ",
        "[]",
        "null",
        '"a"',
        '["a"]',
        "[{}, null]",
        "[[{}]]",
        "{}\n{}",
    ]
    bodies += [
        "{},{}",
        "{}]",
        "[{}],",
        "[{},]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
    ]
    for body in valid_bodies * 300:
        pos = rng.randrange(len(body))
        bodies.append(
            body[:pos]
            + rng.choice(["", "", *'{}[],:"'])
            + body[pos + rng.randrange(3) :]
        )
    expected_cells, malformed_ids = [], []
    for upload_id, body in enumerate(bodies):
        records = brute_force.json_records(body)
        malformed_ids += [(upload_id,)] * (records is None)
        for record_no, record in enumerate(records or [], 1):
            expected_cells += [
                (upload_id, record_no, key, JSON_TYPES[type(value)], as_utf8(value))
                for key, value in sorted(record.items())
            ]

    parsed_df = parse_sample_uploads("json", *bodies)
    assert collect_sorted(malformed_uploads(parsed_df), "upload_id") == malformed_ids
    cells_df = explode_cells(explode_records(parsed_df)).filter(
        "column_name IS NOT NULL"
    )
    string_expr = "IF(json_type = 'string', cell, NULL)"
    assert (
        collect_sorted(
            cells_df.selectExpr(
                "upload_id", "record_no", "column_name", "json_type", string_expr
            )
        )
        == expected_cells
    )


def test_infers_first_type_matching_all_column_values():
    expected = {
        "007|-2147483648|": "int",
        "0000000000000000000000001": "int",
        "1|2147483648": "bigint",
        "9223372036854775808": "double",
        "1|-0.5": "double",
        "TRUE|false": "boolean",
        "2024-02-29": "date",
        "2024-02-29|2024-03-10 02:30:00": "timestamp",
        **dict.fromkeys(
            ["", "1|true", " 1", "+1", "1.", ".5", "1e3", "NaN", "-"], "string"
        ),
        **dict.fromkeys(
            ["2023-02-29", "2024-1-01", "2024-01-01 24:00:00", "2024|2024-01-01"],
            "string",
        ),
    }
    bodies = ["h\n" + cells.replace("|", "\n") for cells in expected]
    inferred_types = collect_sorted(
        profile_columns(parse_sample_records("csv", *bodies)), "upload_id", "data_type"
    )
    assert (
        dict(zip(expected, (data_type for _, data_type in inferred_types))) == expected
    )


def test_csv_text_column_is_detected_by_max_string_length():
    bodies = [
        "z,a\nxx,yy",
        "n,e,a.b\n123456,,x",
        "a,a\nx,yy",
        "a,b\nxxx,y\nxxx,yyyy",
        "n\n1",
        "h",
        "",
    ]
    assert collect_sorted(
        detect_text_columns(parse_sample_records("csv", *bodies, '"'))
    ) == [
        (0, 1, "z", 2),
        (1, 3, "a.b", 1),
        (2, 2, "a", 2),
        (3, 2, "b", 4),
        *((upload_id, None, None, None) for upload_id in (4, 5, 6)),
    ]


def test_json_text_detection_sorts_keys_by_code_point_and_uses_only_top_level_strings():
    bodies = [
        '{"z": "xx", "a": "yy", "B": 1}',
        '[{}, {"a": 123456789, "b": "xx"}, {"a": "x", "c": {"d": "nested text"}}]',
        '{"a": ""}',
        "[]",
    ]
    assert collect_sorted(
        detect_text_columns(parse_sample_records("json", *bodies))
    ) == [
        (0, 2, "a", 2),
        (1, 2, "b", 2),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_only_text_files_are_split_into_sentences(rule_words):
    uploads_df = uploads(
        ("a.txt", "", "One. Dr. Two\n\nThree"),
        ("b.csv", "", "n,t\n1, One. Two \n2,\n3"),
        ("c.json", "", '[{"t": "One. Two"}, {"t": 5}, {}, {"t": ""}]'),
        ("d.csv", "", "n\n1"),
        ("e.pdf", "", "One"),
    )
    assert collect_sorted(
        prepare_texts(parse_uploads(uploads_df), rule_words),
        "upload_id",
        "text_no",
        "text",
    ) == [
        *[(1, 1, "One."), (1, 2, "Dr. Two"), (1, 3, "Three")],
        *[(2, 1, " One. Two "), (2, 2, None), (2, 3, None)],
        *[(3, 1, "One. Two"), (3, 2, None), (3, 3, None), (3, 4, "")],
    ]


def test_read_upload_folder_returns_one_row_per_file(spark, tmp_path):
    (tmp_path / "week 1 #2.txt").write_bytes(b"caf\xc3\xa9 \xff")
    (tmp_path / "b.pdf").write_text("x")
    uploads_df = read_upload_folder(spark, str(tmp_path), "k")
    assert uploads_df.select("upload_id").distinct().count() == 2
    assert collect_sorted(uploads_df, "file_name", "keyword", "body") == [
        ("b.pdf", "k", "x"),
        ("week 1 #2.txt", "k", "café \N{REPLACEMENT CHARACTER}"),
    ]


def test_reports_status_for_hidden_empty_and_oversized_files_despite_id_collisions(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr("moodmill.sources.uploads._IDS_PER_SECOND", 12)
    monkeypatch.setattr("moodmill.sources.uploads.MAX_UPLOAD_BYTES", 10)
    bodies = {
        "a b#.txt": "tea",
        "_notes.txt": "tea",
        ".h.txt": "tea",
        "_old/c.txt": "tea",
        "empty.txt": "",
    }
    for name, body in {**bodies, "huge.txt": "tea " * 3}.items():
        path = tmp_path / "sent" / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(body)
        os.utime(path, (1000, 1000))
    report = run_upload_job(
        read_upload_folder(spark, str(tmp_path / "sent"), "tea"), store.root
    )
    ids, names, statuses = zip(
        *collect_sorted(report.verdicts, "upload_id", "file_name", "status")
    )
    assert len(set(ids)) == 6 and dict(zip(names, statuses)) == {
        **dict.fromkeys(["a b#.txt", "_notes.txt", ".h.txt", "c.txt"], "ok"),
        "empty.txt": "no_match",
        "huge.txt": "over_limit",
    }


def test_parses_large_json_values_and_flags_over_limit_files():
    def make_nested_json(depth: int) -> str:
        return '{"a":' + "[" * depth + "]" * depth + "}"

    within_limit = [
        json.dumps({"a": "x" * 20_100_000}),
        '{"a":' + "7" * 1001 + "}",
        make_nested_json(1001),
    ]
    over_limit = [make_nested_json(100_000), json.dumps({"k" * 50_001: 1})]
    defects = collect_sorted(
        parse_sample_uploads(
            "json", *within_limit, *over_limit, make_nested_json(5)[:-1]
        ),
        "upload_id",
        "defect",
    )
    assert [defect for _, defect in defects] == [None] * 3 + ["over_limit"] * 2 + [
        "malformed"
    ]


def test_extreme_json_numbers_are_preserved_verbatim():
    digits = "1234567890" * 4 + "123"
    body = (
        f'{{"a": 1e400, "b": -{digits}, "c": [0.{digits}, "1e5", 2], "d": "\\" 1e400"}}'
    )
    assert collect_sorted(
        explode_cells(parse_sample_records("json", body)),
        "column_name",
        "json_type",
        "cell",
    ) == [
        ("a", "number", "1e400"),
        ("b", "number", f"-{digits}"),
        ("c", "array", f'[0.{digits},"1e5",2]'),
        ("d", "string", '" 1e400'),
    ]
