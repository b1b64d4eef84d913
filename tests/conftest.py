"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from moodmill.operators.scoring import Scorer
from moodmill.session import build_session
from moodmill.sources import schemas
from moodmill.storage.store import Store
from tests.samples import LEXICON, RULE_WORDS, make_df


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.sql.leafNodeDefaultParallelism": "3",
        # Allow concurrent sessions to share generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone; this one has a DST gap on 10 March 2024.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def lexicon(spark: SparkSession) -> DataFrame:
    return make_df(schemas.LEXICON, LEXICON.items())


@pytest.fixture(scope="session")
def rule_words(spark: SparkSession) -> DataFrame:
    return make_df(schemas.RULE_WORDS, RULE_WORDS.items())


@pytest.fixture(scope="session")
def scorer(lexicon: DataFrame, rule_words: DataFrame) -> Scorer:
    return Scorer(lexicon, rule_words)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
