"""Test pipeline stages on a synthetic corpus with low-quality text, duplicates and shared passages."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, values

CLEAN_DOCS = {doc_id: generate_text(doc_id, 300) for doc_id in range(60)}
SHARED_PASSAGE = generate_text(1000, 60)
INJECTED_DOCS = {
    **{100 + n: generate_text(100 + n, 200).replace(" ", "!! ") for n in range(40)},
    200: generate_text(200, 12),
    201: CLEAN_DOCS[1],
    202: CLEAN_DOCS[2] + " more",
    203: f"{generate_text(203, 90)}\n{SHARED_PASSAGE}",
    204: f"{SHARED_PASSAGE}\n{generate_text(204, 90)}",
}


def _write_corpus(spark, output_dir, rows, labels):
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "'xx' AS lang", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    labels = [(doc_id, int(doc_id < 100)) for doc_id in (*CLEAN_DOCS, *range(100, 135))]
    return _write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        list((CLEAN_DOCS | INJECTED_DOCS).items()),
        labels,
    )


def test_each_stage_removes_expected_injected_content(spark, corpus_dir, tmp_path):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    texts = CLEAN_DOCS | INJECTED_DOCS
    removed_ids = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        previous_texts = texts
        texts = dict(values(docs_df, "doc_id", "text"))
        removed_ids[name] = previous_texts.keys() - texts.keys()
        assert docs_df.dtypes == input_dtypes

    assert list(removed_ids.values()) == [
        set(range(100, 140)),
        {200},
        {201, 202},
        set(),
    ]
    assert texts == CLEAN_DOCS | {203: INJECTED_DOCS[203], 204: generate_text(204, 90)}
    assert all(row["n_chars"] == len(row["text"]) for row in collect_rows(docs_df))
    packed_df = corpus_pipeline.run_pipeline(spark, corpus_dir)
    assert {doc_id for (doc_id,) in values(packed_df, "doc_id")} == texts.keys()


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, corpus_dir, name, stage
):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows(500))
    )
    expected_count = {"quality_rules": 8, "simhash_near_dedup": 10}.get(
        name, len(make_edge_case_rows(0))
    )

    result_df = stage(spark, docs_df, corpus_dir)

    if name == "packing":
        assert result_df.where("start = 0").count() == expected_count
    else:
        assert (len(collect_rows(result_df)), result_df.dtypes) == (
            expected_count,
            docs_df.dtypes,
        )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, _write_corpus(spark, tmp_path, [], [])
        ).collect()
        == []
    )
