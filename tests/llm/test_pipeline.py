"""End-to-end tests for the corpus pipeline. The documents and the password are synthetic."""

import random

import pytest

import corpus_pipeline
from cardsieve.llm.frames import store
from cardsieve.llm.pieces import PieceTokenizer
from tests.llm.corpora import edge_case_rows, random_text, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, output_dir, rows, benchmark_items, lang="en"):
    documents = [
        (doc_id, text, lang, None, text and len(text) or None) for doc_id, text in rows
    ]
    table(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_pipeline_applies_each_stage_and_retains_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_text = random_text(rng, 200)
    benchmark_text = random_text(rng, 30)
    prefix = random_text(rng, 80)
    texts_by_id = {
        1: clean_text,
        2: "12345 ...",
        3: clean_text,
        4: f"{clean_text} more",
        5: f"{random_text(rng, 90)} {benchmark_text}",
        6: f"{prefix} password=madeUpForTheTest",
        7: None,
    }
    write_tables(spark, tmp_path, texts_by_id.items(), [(1, benchmark_text)])
    documents_df = input_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    doc_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = store(stage(spark, documents_df, str(tmp_path)))
        assert documents_df.dtypes == input_df.dtypes
        doc_ids_per_stage.append(sorted(row.doc_id for row in documents_df.collect()))
    assert doc_ids_per_stage == [[1, 3, 4, 5, 6], [1, 5, 6], [1, 6], [1, 6]]
    assert all(row.n_chars == len(row.text) for row in documents_df.collect())

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, str(tmp_path))
    decoded_df = PieceTokenizer(spark).decode(tokens_df).select("doc_id", "text")
    assert dict(decoded_df.collect()) == {
        1: clean_text,
        6: f"{prefix} password=[SECRET]",
    }


@pytest.mark.parametrize(
    "rows, n_left", [(edge_case_rows(), 11), ([], 0)], ids=["odd rows", "no rows"]
)
def test_pipeline_runs_without_language_labels_or_benchmark(
    spark, tmp_path, rows, n_left
):
    write_tables(spark, tmp_path, rows, [], lang=None)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens"]
        and result_df.count() == n_left
    )
