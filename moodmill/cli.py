"""Command-line interface for running a job or predefined query and showing or saving its results."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodmill.learning.splitter import trained_splitter
from moodmill.operators.idioms import IdiomScorer
from moodmill.operators.scoring import Scorer
from moodmill.operators.sentences import Splitter
from moodmill.plans.datasets import run_dataset_job
from moodmill.plans.documents import ingest_documents, ingest_video_documents
from moodmill.plans.posts import run_post_job
from moodmill.plans.report import Report
from moodmill.plans.stored import SOURCES, backfill_keywords, report_from_store
from moodmill.plans.uploads import run_upload_job
from moodmill.plans.videos import run_video_job
from moodmill.queries.catalog import QUERIES
from moodmill.session import build_session
from moodmill.sources import schemas
from moodmill.sources.lexicons import (
    MAX_VALENCE,
    english_lexicon,
    english_rule_words,
    read_word_list,
)
from moodmill.sources.uploads import FORMATS, read_upload_folder

Tables = dict[str, DataFrame]

_RAW_FEEDS = {
    "posts": (schemas.POST_DOCUMENTS, ingest_documents),
    "videos": (schemas.VIDEO_DOCUMENTS, ingest_video_documents),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        tables = args.run(SparkSession.getActiveSession() or build_session(), args)
    except ValueError as exc:
        parser.error(str(exc))
    for name, df in tables.items():
        if args.output:
            df.write.parquet(f"{args.output}/{name}")
        else:
            print(name)
            df.show(args.rows, truncate=60)


def _run_posts(spark: SparkSession, args: argparse.Namespace) -> Tables:
    posts = spark.read.schema(schemas.POSTS).parquet(args.input)
    return _get_report_tables(
        run_post_job(
            args.keyword, posts, args.store, _build_scorer(spark, args), args.limit
        )
    )


def _run_videos(spark: SparkSession, args: argparse.Namespace) -> Tables:
    responses = spark.read.schema(schemas.VIDEO_RESPONSES).parquet(args.input)
    return _get_report_tables(
        run_video_job(
            args.keyword, responses, args.store, _build_scorer(spark, args), args.limit
        )
    )


def _run_dataset(spark: SparkSession, args: argparse.Namespace) -> Tables:
    report = run_dataset_job(
        args.input,
        args.keyword,
        args.store,
        _build_scorer(spark, args),
        _build_splitter(spark, args),
        data_format=args.format,
        text_column=args.text_column,
        options=dict(args.option),
        ignore_case=args.ignore_case,
        run_id=args.run_id,
    )
    return _get_report_tables(report)


def _run_uploads(spark: SparkSession, args: argparse.Namespace) -> Tables:
    uploads = read_upload_folder(spark, args.input, args.keyword)
    report = run_upload_job(
        uploads, args.store, _build_scorer(spark, args), _build_splitter(spark, args)
    )
    return {
        "verdicts": report.verdicts,
        "examples": report.examples,
        "points": report.points,
    }


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> Tables:
    schema, ingest = _RAW_FEEDS[args.kind]
    return {
        "outcomes": ingest(
            spark.read.schema(schema).parquet(args.input),
            args.store,
            _build_scorer(spark, args),
        )
    }


def _run_report(spark: SparkSession, args: argparse.Namespace) -> Tables:
    return _get_report_tables(
        report_from_store(spark, args.store, args.source, args.keyword)
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> Tables:
    report = backfill_keywords(
        spark, args.keyword, args.store, _build_scorer(spark, args)
    )
    return {**_get_report_tables(report), "files": report.by_file}


def _run_query(spark: SparkSession, args: argparse.Namespace) -> Tables:
    return {args.name: QUERIES[args.name](spark, args.tables)}


def _get_report_tables(report: Report) -> Tables:
    summary = report.summary.orderBy("topic", "polarity", "rank")
    return {"keywords": report.keywords, "summary": summary, "points": report.points}


def _load_rule_words(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.rule_words:
        return spark.read.schema(schemas.RULE_WORDS).parquet(args.rule_words)
    return english_rule_words(spark)


def _build_splitter(
    spark: SparkSession, args: argparse.Namespace
) -> Splitter | DataFrame:
    return trained_splitter() if args.learn_sentences else _load_rule_words(spark, args)


def _build_scorer(spark: SparkSession, args: argparse.Namespace) -> Scorer:
    if args.lexicon:
        lexicon = spark.read.schema(schemas.LEXICON).parquet(args.lexicon)
    elif args.word_list:
        lexicon = read_word_list(spark, args.word_list, args.max_rating)
    else:
        lexicon = english_lexicon(spark)
    return (IdiomScorer if args.idioms else Scorer)(
        lexicon, _load_rule_words(spark, args)
    )


def _build_parser() -> argparse.ArgumentParser:
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="save each result as Parquet below this new folder"
    )
    output_options.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    store_options = argparse.ArgumentParser(add_help=False, parents=[output_options])
    store_options.add_argument(
        "--store", required=True, help="root folder of the archives and scores"
    )

    scoring_options = argparse.ArgumentParser(add_help=False, parents=[store_options])
    lexicon_group = scoring_options.add_mutually_exclusive_group()
    lexicon_group.add_argument(
        "--lexicon", help="Parquet table of token and valence (default: English)"
    )
    lexicon_group.add_argument(
        "--word-list", help="text file with a token, a tab and a rating per line"
    )
    scoring_options.add_argument(
        "--max-rating", type=float, default=MAX_VALENCE, help="of the word list"
    )
    scoring_options.add_argument(
        "--rule-words", help="Parquet table of word and kind (default: English)"
    )
    scoring_options.add_argument(
        "--idioms", action="store_true", help="also understand emoji and idioms"
    )

    job_options = argparse.ArgumentParser(add_help=False, parents=[scoring_options])
    job_options.add_argument("input", help="the file or folder to read")

    file_options = argparse.ArgumentParser(add_help=False, parents=[job_options])
    file_options.add_argument(
        "--learn-sentences",
        action="store_true",
        help="learn abbreviations from the texts",
    )

    keyword_options = argparse.ArgumentParser(add_help=False)
    keyword_options.add_argument(
        "-k", "--keyword", action="append", required=True, help="repeatable"
    )

    parser = argparse.ArgumentParser(
        prog="moodmill", description="Measure opinion about keywords."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    for name, handler in (("posts", _run_posts), ("videos", _run_videos)):
        feed = commands.add_parser(
            name,
            parents=[job_options, keyword_options],
            help=f"report on landed {name}",
        )
        feed.add_argument(
            "--limit", type=int, help="use only the best matches of each keyword"
        )
        feed.set_defaults(run=handler)

    dataset = commands.add_parser(
        "dataset", parents=[file_options, keyword_options], help="report on one dataset"
    )
    dataset.add_argument("--format", choices=FORMATS, help="default: by the file names")
    dataset.add_argument(
        "--text-column", help="default: the column with the longest string"
    )
    dataset.add_argument("--ignore-case", action="store_true")
    dataset.add_argument("--run-id", type=int, help="give the same number to a retry")
    dataset.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        help="name and value for Spark's CSV reader",
    )
    dataset.set_defaults(run=_run_dataset)

    uploads = commands.add_parser(
        "uploads", parents=[file_options], help="judge each file of a folder"
    )
    uploads.add_argument("-k", "--keyword", required=True)
    uploads.set_defaults(run=_run_uploads)

    ingest = commands.add_parser(
        "ingest", parents=[job_options], help="take in a Parquet table of raw JSON"
    )
    ingest.add_argument("--kind", choices=_RAW_FEEDS, required=True)
    ingest.set_defaults(run=_run_ingest)

    report = commands.add_parser(
        "report",
        parents=[store_options, keyword_options],
        help="report on stored scores",
    )
    report.add_argument("source", choices=SOURCES)
    report.set_defaults(run=_run_report)

    backfill = commands.add_parser(
        "backfill",
        parents=[scoring_options, keyword_options],
        help="search the prepared texts",
    )
    backfill.set_defaults(run=_run_backfill)

    query = commands.add_parser(
        "query", parents=[output_options], help="run a ready-made query"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("tables", help="the folder of landed Parquet tables")
    query.set_defaults(run=_run_query)

    commands.add_parser("list", help="list the ready-made queries")
    return parser
