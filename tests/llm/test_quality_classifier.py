"""Tests for the k-NN quality classifier: held-out accuracy, exactness and determinism."""

import numpy as np
import pyarrow as pa
import pytest

from dockledger.llm import quality_classifier as classifier
from dockledger.llm import queries
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    read_table_rows,
    values,
)


def _generate_document(doc_id):
    """Generate clean prose for even IDs and one of three kinds of low-quality text for odd IDs."""
    text = generate_text(doc_id, 40 + doc_id % 50)
    low_quality_texts = (
        text.upper(),
        text.replace(" ", "## "),
        " ".join(f"{w} " * 9 for w in text.split()[:8]),
    )
    return low_quality_texts[doc_id % 3] if doc_id % 2 else text


def _create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(spark, [(i, _generate_document(i)) for i in range(400)])


@pytest.fixture(scope="module")
def model(spark, docs):
    labels_df = _create_labels_df(spark, [(i, 1 - i % 2) for i in range(300)])
    return classifier.fit(
        docs, labels_df, classifier.ClassifierSettings(max_examples=200)
    )


def test_filter_keeps_only_high_quality_held_out_documents(docs, model):
    held_out_df = with_conflicting_columns(docs.where("doc_id >= 300"))

    filtered_df = classifier.filter_by_quality_score(held_out_df, model, 0.3)

    assert len(model.labels) == 200
    assert_rows_equal(filtered_df, held_out_df.where("doc_id % 2 = 0").toArrow())
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_vote_matches_brute_force_knn(model):
    texts = pa.chunked_array(
        [
            [
                f"{_generate_document(n)} {generate_text(n, 3 * n)}"
                for n in range(1, 80, 2)
            ]
        ]
    )
    expected = []
    for latent in (
        np.sqrt(classifier.count_hashed_terms(texts, len(model.projection)))
        @ model.projection
    ):
        cosines = [
            example @ latent / np.linalg.norm(latent) for example in model.examples
        ]
        nearest = sorted(zip(cosines, model.labels))[-model.neighbours :]
        similarities, labels = np.array(nearest).T
        expected.append(np.average(labels, weights=similarities**classifier.SHARPNESS))

    assert model.vote(texts) == pytest.approx(expected, abs=1e-8)
    assert any(0.1 < score < 0.9 for score in expected)


def test_score_depends_only_on_text(spark, model):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(create_documents_df(spark, rows))

    scored = collect_rows(classifier.with_quality_score(docs, model))

    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)
    text_score_pairs = {(row["text"] or "", row["score"]) for row in scored}
    assert len(text_score_pairs) == len({text or "" for _, text in rows})


def test_handles_invalid_and_duplicate_labels_and_tied_neighbours(spark):
    rows = [(i % 40, "alike") for i in range(50)] + make_edge_case_rows(50)
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    valid_labels = [(i, int(i < 10)) for i in range(40)] + [(0, 0), (39, 1)]
    labels_df = _create_labels_df(
        spark, [*valid_labels, (1, None), (2, 7), (None, 1), (777, 1)]
    )

    model = classifier.fit(docs, labels_df)

    assert len(model.labels) == 40
    assert model.vote(pa.chunked_array([["alike"]])) == pytest.approx([0.25])


def test_handles_empty_labels_or_documents(spark, docs):
    for model in (
        classifier.fit(docs, _create_labels_df(spark, [])),
        classifier.fit(
            create_documents_df(spark, []), _create_labels_df(spark, [(1, 1)])
        ),
    ):
        assert set(values(classifier.with_quality_score(docs, model), "score")) == {
            (0.5,)
        }
    assert (
        classifier.with_quality_score(create_documents_df(spark, []), model).collect()
        == []
    )


def test_held_out_accuracy_beats_majority_baseline(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }

    scored = collect_rows(queries.quality_scores(spark, medium_dir).where("held_out"))

    outcomes = [
        (r["predicted"], labels[r["doc_id"]]) for r in scored if r["doc_id"] in labels
    ]
    error_count = sum(predicted != label for predicted, label in outcomes)
    assert error_count < 0.3 * sum(label == 0 for _, label in outcomes)
