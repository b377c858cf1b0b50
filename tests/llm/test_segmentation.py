"""Tests for segmentation sampling against exhaustive enumeration, and for decoder round trips."""

import math
from collections import Counter, defaultdict
from unittest.mock import Mock

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from dockledger.llm import segmentation
from dockledger.llm.lattice import Vocabulary
from dockledger.llm.queries import SENTENCEPIECE_MODEL
from dockledger.llm.segmentation import decode_piece_ids, sample_segmentations
from dockledger.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows

ALPHA = 0.15


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL)


def _enumerate_segmentations(model_file, text):
    """Map every segmentation of a text to its probability, assuming in-vocabulary characters."""
    model = SentencePieceProcessor(model_file=model_file)
    log_probabilities = Vocabulary(model_file).log_probabilities

    def enumerate_paths(suffix):
        if not suffix:
            yield ()
        for end in range(1, len(suffix) + 1):
            if (piece_id := model.piece_to_id(suffix[:end])) != model.unk_id():
                yield from ((piece_id, *tail) for tail in enumerate_paths(suffix[end:]))

    normalized = f" {text}".replace(" ", "▁")
    weights = {
        path: math.exp(ALPHA * log_probabilities[list(path)].sum())
        for path in enumerate_paths(normalized)
    }
    total = sum(weights.values())
    return {path: weight / total for path, weight in weights.items()}


def test_samples_are_distinct_and_decode_to_original_text(spark, model_file):
    rows = make_edge_case_rows() + [(i, generate_text(i, 30 * i)) for i in range(1, 9)]

    sampled_df = sample_segmentations(
        with_conflicting_columns(create_documents_df(spark, rows)),
        model_file,
        samples=4,
    )

    actual = collect_rows(
        sampled_df.withColumn("text", decode_piece_ids(spark, "ids", model_file))
    )
    # The empty text has only one segmentation, and the whitespace-only text has two.
    sample_counts = defaultdict(lambda: 4, {"": 1, " \t\r\n\x0b\x0c": 2})
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = Counter(
        (doc_id, text) for doc_id, text in texts for _ in range(sample_counts[text])
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == expected
    reference_model = SentencePieceProcessor(model_file=model_file)
    paths_by_doc = defaultdict(set)
    for row in actual:
        assert row["round_trip"] and reference_model.decode(row["ids"]) == row["text"]
        assert (
            -math.inf
            < row["log_probability"]
            <= 0
            >= row["inclusion_score"]
            > -math.inf
        )
        paths_by_doc[row["doc_id"], row["text"]].add(tuple(row["ids"]))
    assert all(
        len(paths) == sample_counts[text] for (_, text), paths in paths_by_doc.items()
    )
    assert "Exchange" not in get_physical_plan(sampled_df)


def test_excess_sample_count_returns_all_segmentations_with_probabilities(
    spark, model_file
):
    expected = _enumerate_segmentations(model_file, "the cat")

    actual = collect_rows(
        sample_segmentations(
            create_documents_df(spark, [(1, "the cat")]), model_file, 500, ALPHA
        )
    )

    assert len(actual) == len(expected) > 30
    assert {
        tuple(r["ids"]): math.exp(r["log_probability"]) for r in actual
    } == pytest.approx(expected)
    assert {row["inclusion_score"] for row in actual} == {0.0}


def test_distribution_matches_sampling_without_replacement(spark, model_file):
    probabilities = _enumerate_segmentations(model_file, "to an")
    num_trials = 12_000
    docs = create_documents_df(spark, [(i, "to an") for i in range(num_trials)])

    actual = collect_rows(sample_segmentations(docs, model_file, 3, ALPHA))

    frequencies, weight_sums = Counter(), Counter()
    for row in actual:
        frequencies[row["sample"], tuple(row["ids"])] += 1 / num_trials
        weight_sums[tuple(row["ids"])] += math.exp(
            row["log_probability"] - row["inclusion_score"]
        )
    for path, probability in probabilities.items():
        second_draw_probability = sum(
            p * probability / (1 - p)
            for first_path, p in probabilities.items()
            if first_path != path
        )
        assert frequencies[0, path] == pytest.approx(probability, abs=0.015)
        assert frequencies[1, path] == pytest.approx(second_draw_probability, abs=0.015)
        assert weight_sums[path] / num_trials == pytest.approx(probability, abs=0.01)


def test_sampling_is_independent_of_row_order_and_partitioning(spark, model_file):
    rows = [(i, generate_text(i % 3, 200)) for i in range(12)]

    baseline = sample_segmentations(
        create_documents_df(spark, rows, 1), model_file
    ).toArrow()

    assert_rows_equal(
        sample_segmentations(create_documents_df(spark, rows[::-1], 5), model_file),
        baseline,
    )
    reseeded = sample_segmentations(
        create_documents_df(spark, rows), model_file, seed=1
    ).toArrow()
    assert (
        len({tuple(ids) for t in (baseline, reseeded) for ids in t["ids"].to_pylist()})
        == 72
    )


def test_search_batches_array_operations_across_texts(model_file, monkeypatch):
    texts = [generate_text(i, i) for i in range(150)]
    table = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "seed": range(len(texts))}
    )
    vocabulary = Vocabulary(model_file)

    def sample_rows(chunk):
        return segmentation._sample_chunk(chunk, vocabulary, 3, ALPHA).to_pylist()

    unbatched_rows = [
        row for i in range(len(texts)) for row in sample_rows(table.slice(i, 1))
    ]
    monkeypatch.setattr(
        segmentation, "ranges", ranges_spy := Mock(wraps=segmentation.ranges)
    )

    assert sample_rows(table) == unbatched_rows
    assert 0 < ranges_spy.call_count < len(texts) / 2


def test_decodes_edge_case_ids_and_samples_empty_input(spark, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    word_id = model.piece_to_id("▁the")
    lead_byte_id = model.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [model.bos_id(), word_id, None, -1, 10**6, word_id, model.eos_id()],
        [lead_byte_id],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")

    texts = [
        text
        for (text,) in ids_df.select(
            decode_piece_ids(spark, "ids", model_file)
        ).collect()
    ]

    assert texts == [None, "", "the the", "\ufffd"]
    assert (
        sample_segmentations(create_documents_df(spark, []), model_file).collect() == []
    )
