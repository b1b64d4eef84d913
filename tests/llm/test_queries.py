"""Compare the exact queries with all-pairs reference SQL on sample tables and synthetic edge cases."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodmill.llm import queries
from tests.comparison import DUCKDB_TYPES, assert_same_rows
from tests.llm import corpus


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return f"{data_dir}/sf0.01"
    path = tmp_path_factory.mktemp("odd")
    words = corpus.random_words(300, "chain")
    rng = np.random.default_rng(4)
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        *(" ".join(words[9 * i : 9 * i + 100]) for i in range(20)),
        "A b",
        "a\tB",
    ]
    clustered_vectors = rng.normal(size=(4, 16))[
        rng.integers(0, 4, 150)
    ] + 0.4 * rng.normal(size=(150, 16))
    vectors = [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, np.nan],
        [np.inf],
        *clustered_vectors.tolist(),
        *[[1.0] * 70] * 50,
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        path / "documents.parquet",
    )
    embeddings = {
        "vec_id": range(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(embeddings), path / "embeddings.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.hamming_neighbors, queries.HAMMING_NEIGHBORS_SQL),
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.near_duplicate_embeddings, queries.NEAR_DUPLICATE_EMBEDDINGS_SQL),
    ],
    ids=["codes", "documents", "embeddings"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    actual_df = query(spark, folder)
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{folder}/{table_name}.parquet')"
            )
        expected = connection.sql(statement)
        assert actual_df.columns == expected.columns
        assert [DUCKDB_TYPES[dtype] for _, dtype in actual_df.dtypes] == list(
            map(str, expected.types)
        )
        assert_same_rows(actual_df.collect(), expected.fetchall())
