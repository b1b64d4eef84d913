"""Queries that apply each operator to a full table, read from ``<name>.parquet`` in a data folder."""

from __future__ import annotations

import hashlib
import os
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.bpe import BpeCodec
from moodmill.llm.embedding_dedup import embedding_components
from moodmill.llm.frames import WORD
from moodmill.llm.hamming_search import nearest_codes, sign_code
from moodmill.llm.html_text import extract_main_text
from moodmill.llm.language import LanguageModel
from moodmill.llm.minhash import NearDuplicateDetector
from moodmill.llm.mixing import Corpus, Mix, Mixer, word_count
from moodmill.llm.passages import RepeatedPassageDetector
from moodmill.llm.quality import QualityModel
from moodmill.llm.token_files import TokenFiles
from moodmill.sources.tables import rebalance_scan
from moodmill.storage.scratch import create_scratch_folder

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

# The SQL in this module targets DuckDB and compares all pairs. This fragment finds the connected
# components of ``nodes``, given ``links`` in both directions.
_COMPONENTS = """
    reach(id, other) AS (
        SELECT id, id FROM nodes
        UNION SELECT links.a, other FROM reach JOIN links ON links.b = reach.id WHERE other < links.a),
    components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""


def tokenizer_file(folder: str | None = None) -> str:
    """Return the tokenizer path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}."
        )
    return os.path.join(folder, TOKENIZER_NAME)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_by_words(docs: DataFrame) -> Mix:
    """Build a weighted mix with the same word count as ``docs``.

    Sources get weights 1, 2, 3, 1, ... in code point order, with null last.
    """
    corpus = Corpus.measure(docs, word_count(F.col("text")))
    return Mixer().mix(
        corpus, corpus.sources.selectExpr("source", "(source_no - 1) % 3 + 1 AS weight")
    )


def hamming_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, find the ten nearest others by sign-bit Hamming distance."""
    vectors = read(spark, sf_dir, "embeddings")
    bits = vectors.select(F.max(F.array_size("embedding"))).first()[0] or 1
    codes = vectors.select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding"), bits).alias("code")
    )
    return nearest_codes(
        codes, codes.filter("id % 50 = 0"), bits, k=10, exclude_self=True
    )


HAMMING_NEIGHBORS_SQL = """
    WITH codes AS (
        SELECT vec_id, list_filter(
            range(1, len(embedding) + 1), lambda n: embedding[n] > 0 AND NOT isnan(embedding[n])) AS ones
        FROM embeddings WHERE embedding IS NOT NULL),
    pairs AS (
        SELECT a.vec_id AS query_id, b.vec_id AS neighbor_id,
            (len(a.ones) + len(b.ones) - 2 * len(list_intersect(a.ones, b.ones)))::INT AS distance
        FROM codes a JOIN codes b ON a.vec_id != b.vec_id WHERE a.vec_id % 50 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INT AS rank,
        neighbor_id, distance
    FROM pairs QUALIFY rank <= 10"""


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of them; ``rejected`` flags low-confidence predictions."""
    docs = rebalance_scan(read(spark, sf_dir, "documents"))
    held_out = _assign_fold(5) == 0
    model = LanguageModel.fit(docs.filter(~held_out))
    return model.identify(docs.select("doc_id", "text")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        F.col("language_rejected").alias("rejected"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.8."""
    return NearDuplicateDetector(shingle_words=4).components(
        rebalance_scan(read(spark, sf_dir, "documents"))
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id AS id,
            regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '{WORD}') AS words
        FROM documents),
    placed AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    shingles AS (
        SELECT DISTINCT id,
            concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward)
                AS shingle
        FROM placed WINDOW onward AS (PARTITION BY id ORDER BY place)
        QUALIFY row_number() OVER onward <= greatest(n - 3, 1)),
    nodes AS (SELECT id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (id) GROUP BY id),
    links AS (
        SELECT a, b
        FROM (SELECT x.id AS a, y.id AS b, count(*) AS common
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
        WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)),
    {_COMPONENTS}
    SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)"""


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on two thirds of the labels."""
    docs = rebalance_scan(read(spark, sf_dir, "documents"))
    held_out = _assign_fold(3) == 1
    model = QualityModel.fit(docs, read(spark, sf_dir, "labels").filter(~held_out))
    return model.score(docs, into="score").select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, length and checksum."""
    files = TokenFiles(spark, create_scratch_folder(spark, "tokens"))
    files.write(read(spark, sf_dir, "documents"), tokenizer_file(), END_OF_DOCUMENT)
    return files.read(packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = rebalance_scan(read(spark, sf_dir, "documents"))
    codec = BpeCodec.compile(docs, tokenizer_file())

    @F.arrow_udf("string")
    def ids_sha256(id_lists: pa.Array) -> pa.Array:
        digests = (
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in id_lists
        )
        return pa.array(digests, pa.string())

    return codec.decode(codec.encode(docs), into="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and return each document with its removed byte ranges."""
    docs = RepeatedPassageDetector().remove(
        rebalance_scan(read(spark, sf_dir, "documents").select("doc_id", "text"))
    )
    return docs.selectExpr(
        "*",
        "aggregate(removed_spans, 0L, (n, s) -> n + s.end - s.start) AS removed_bytes",
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of all sources."""
    usage = mix_by_words(rebalance_scan(read(spark, sf_dir, "documents"))).usage()
    return usage.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(rebalance_scan(read(spark, sf_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's degree and connected component at a cosine similarity threshold of 0.9."""
    return embedding_components(read(spark, sf_dir, "embeddings"), threshold=0.9)


NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
    directed AS MATERIALIZED (
        FROM nodes
        WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
            AND len(list_filter(vector, lambda x: x != 0)) > 0),
    links AS (
        SELECT x.id AS a, y.id AS b FROM directed x JOIN directed y ON x.id != y.id
        WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) END >= 0.9),
    {_COMPONENTS}
    SELECT id AS vec_id, count(b) AS n_links, component_id, id = component_id AS kept
    FROM components LEFT JOIN links ON a = id GROUP BY id, component_id"""


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
