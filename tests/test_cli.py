import pytest

from moodmill.cli import main
from moodmill.queries.catalog import QUERIES
from tests.samples import collect_sorted


@pytest.fixture
def job_options(tmp_path) -> list[str]:
    (tmp_path / "words.txt").write_text("good\t2\n")
    return [
        "--word-list",
        str(tmp_path / "words.txt"),
        "--store",
        str(tmp_path / "store"),
    ]


def test_dataset_command_writes_reports_for_single_file(spark, tmp_path, job_options):
    (tmp_path / "notes.txt").write_text("Mr. Lee's tea is not good. Soup.")
    output_dir = str(tmp_path / "out")
    main(
        [
            "dataset",
            str(tmp_path / "notes.txt"),
            "-k",
            "tea",
            "-k",
            "jam",
            "--output",
            output_dir,
            *job_options,
        ]
    )
    assert collect_sorted(spark.read.parquet(f"{output_dir}/keywords")) == [
        ("jam", "no_match"),
        ("tea", "ok"),
    ]
    summary_df = spark.read.parquet(f"{output_dir}/summary")
    assert collect_sorted(summary_df, "text", "compound_score") == [
        ("Mr. Lee's tea is not good.", -0.357)
    ]


def test_unsupported_file_type_exits_with_usage_error(tmp_path, job_options, capsys):
    (tmp_path / "notes.pdf").write_text("tea")
    with pytest.raises(SystemExit):
        main(["dataset", str(tmp_path / "notes.pdf"), "-k", "tea", *job_options])
    assert "only .txt, only .csv or only .json" in capsys.readouterr().err


def test_list_and_query_commands_print_results(data_dir, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    main(["query", "route_files", f"{data_dir}/sf0.001", "--rows", "2"])
    assert "only showing top 2 rows" in capsys.readouterr().out
