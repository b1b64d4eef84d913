"""Tests for reading large CSV files, using synthetic data."""

import random

import pytest

from moodmill.session import override_settings
from moodmill.sources.csv_files import read_csv_records
from tests import brute_force

LINE_ENDINGS = ["\n", "\r\n", "\r", "\n\n"]
PLAIN_CELLS = ["a", " b ", "", '5" disk', '"x, ""y"""']
MULTILINE_CELLS = [
    '"one\r\ntwo"',
    '"\n\n"',
    '"a\n""b"",\nc"',
    '"' + "long\n" * 200 + '"',
]


@pytest.mark.parametrize(
    "cells", [PLAIN_CELLS, PLAIN_CELLS * 3 + MULTILINE_CELLS], ids=["lines", "spanning"]
)
def test_single_file_is_read_in_parallel_and_preserves_cells(spark, tmp_path, cells):
    rng = random.Random(4)
    records = (
        f"{n}," + ",".join(rng.choices(cells, k=2)) + rng.choice(LINE_ENDINGS)
        for n in range(300)
    )
    content = 'n,"a b",c\r\n' + "".join(records)
    (tmp_path / "big.csv").write_bytes(content.encode())
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(len(content) // 40),
        "spark.sql.adaptive.enabled": "false",
    }
    with override_settings(spark, split_conf):
        result_df = read_csv_records(spark, str(tmp_path))
    rows = sorted(result_df.collect(), key=lambda row: int(row.cells[0]))
    header, *expected = brute_force.csv_rows(content)
    assert [row.cells for row in rows] == [
        [cell or None for cell in record] for record in expected
    ]
    assert rows[0].column_names == header and len(result_df.inputFiles()) > 2
