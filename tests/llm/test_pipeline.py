from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moodmill.llm import queries
from moodmill.storage.scratch import materialize
from tests.llm import corpus
from tests.samples import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def collect_pipeline_outputs(spark, docs_df, input_dir: str) -> list[list]:
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == input_dtypes or stage is corpus_pipeline.encode
        stage_outputs.append(docs_df.collect())
    return stage_outputs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer):
    clean_texts = {doc_id: corpus.random_text(150, doc_id) for doc_id in range(40)}
    # Synthetic low-quality texts, exact and near duplicates, and a shared passage.
    low_quality_texts = {
        doc_id: "### ".join(corpus.random_words(50, doc_id)) for doc_id in range(40, 60)
    }
    duplicate_texts = {
        60: clean_texts[0],
        61: clean_texts[1] + " more",
        62: f"{corpus.random_text(200, 62)} {clean_texts[2][:500]}",
    }
    texts = [
        *(clean_texts | low_quality_texts | duplicate_texts).items(),
        (3, clean_texts[3]),
        (63, None),
        (64, ""),
        (None, corpus.random_text(90, "x")),
    ]
    rows = [
        (doc_id, text, None, (None, "a", "b", "a")[(doc_id or 0) % 4], len(text or ""))
        for doc_id, text in texts
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(0, 60, 2)] + [(64, 1)]
    make_df("doc_id bigint, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    docs_df = corpus.with_conflicting_columns(make_df(SCHEMA, rows))
    filtered, doc_deduped, passage_deduped, mixed, encoded = collect_pipeline_outputs(
        spark, docs_df, str(tmp_path)
    )
    assert {row.doc_id for row in filtered} - {63, 64} == {
        *clean_texts,
        *duplicate_texts,
        None,
    }
    assert Counter(row.doc_id for row in doc_deduped if row.text) == Counter(
        [*clean_texts, 62, None]
    )
    assert [
        row.doc_id for row in passage_deduped if row.text != dict(texts)[row.doc_id]
    ] == [62]
    assert all(row.n_chars == len(row.text) for row in mixed)
    total_words = sum(len(row.text.split()) for row in passage_deduped if row.text)
    words_per_source = Counter(row.source for row in mixed for _ in row.text.split())
    assert dict(words_per_source) == pytest.approx(
        {"a": total_words / 6, "b": total_words / 3, None: total_words / 2}, abs=1
    )
    assert len(encoded) == len(mixed) and all(
        row.ids == tokenizer.encode(row.text).ids for row in encoded
    )
    corpus.assert_conflicting_columns_unchanged(encoded)


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_df(SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df("doc_id bigint, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("query", "table", "is_right"),
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.document_quality, "labels", "predicted = quality"),
    ],
)
def test_models_are_accurate_on_held_out_sample_documents(
    spark, data_dir, query, table, is_right
):
    input_dir = f"{data_dir}/sf0.01"
    held_out_df = (
        query(spark, input_dir)
        .filter("held_out")
        .join(queries.read(spark, input_dir, table), "doc_id")
    )
    assert held_out_df.select(F.avg(F.expr(is_right).cast("int"))).first()[0] > 0.97
