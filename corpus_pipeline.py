"""Corpus pipeline: filter, deduplicate, mix and encode raw documents into token ids.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and all but
the last return the columns of ``docs``. Extra columns pass through regardless of name. Null and
duplicate handling is documented per stage, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.bpe import BpeCodec
from moodmill.llm.minhash import NearDuplicateDetector
from moodmill.llm.passages import RepeatedPassageDetector
from moodmill.llm.quality import QualityModel
from moodmill.llm.queries import mix_by_words, read, tokenizer_file
from moodmill.sources.tables import rebalance_scan
from moodmill.storage.scratch import IterationMaterializer


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Keep all if there are no labels."""
    docs = rebalance_scan(docs)
    return QualityModel.fit(docs, read(spark, sf_dir, "labels")).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Texts without words are not clustered."""
    return NearDuplicateDetector().drop(rebalance_scan(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages after their first occurrence. All rows are kept, and null texts stay null."""
    return _update_char_count(
        RepeatedPassageDetector().remove(rebalance_scan(docs), spans_column=None)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to meet each source's word target. Drop texts without words."""
    docs = rebalance_scan(docs)
    return _update_char_count(mix_by_words(docs).texts(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each text, adding or replacing ``ids`` and ``n_tokens``. A null text has no ids."""
    docs = rebalance_scan(docs)
    encoded = BpeCodec.compile(docs, tokenizer_file()).encode(docs)
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result to shared storage for the next stage."""
    docs = read(spark, sf_dir, "documents")
    materializer = IterationMaterializer()
    for _, stage in STAGES:
        docs = materializer.advance(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
