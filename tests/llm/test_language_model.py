"""Test n-gram automaton scores against a per-token implementation of the smoothing formula."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockledger.llm import queries
from dockledger.llm.exchange import DEFAULT_FAN_OUT, FAN_OUT_CONFIG_KEY
from dockledger.llm.language_model import SmoothingSettings, score_texts
from tests.llm.corpus import (
    create_documents_df,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, values

START, END = "start marker", "end marker"


def _is_held_out(doc_id):
    return doc_id is None or doc_id % 4 == 0


def _compute_reference_scores(rows, smoothing):
    counts = Counter()
    for doc_id, text in rows:
        tokens = (START, *split_lowercase_words(text), END)
        for size in range(1, smoothing.order + 1) if not _is_held_out(doc_id) else ():
            counts.update(
                tokens[start : start + size] for start in range(len(tokens) - size + 1)
            )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (START,)
    ]
    smoothed_total = sum(unigram_counts) + smoothing.added_count * (
        len(unigram_counts) + 1
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + smoothing.added_count) / smoothed_total
        backoff_prob = probability(ngram[1:])
        prior = smoothing.prior_count
        smoothed_prob = (counts[ngram] + prior * backoff_prob) / (
            counts[ngram[:-1]] + prior
        )
        return (
            1 - smoothing.backoff_share
        ) * smoothed_prob + smoothing.backoff_share * backoff_prob

    for doc_id, text in rows:
        tokens = (START, *split_lowercase_words(text), END)
        ngrams = [
            tokens[max(0, end - smoothing.order) : end]
            for end in range(2, len(tokens) + 1)
        ]
        yield {
            "doc_id": doc_id,
            "held_out": _is_held_out(doc_id),
            "n_tokens": len(ngrams),
            "n_known": sum(counts[ngram[-1:]] > 0 for ngram in ngrams),
            "train_tokens": sum(unigram_counts),
            "base_score": sum(math.log10(probability(ngram[-1:])) for ngram in ngrams),
            "score": sum(math.log10(probability(ngram)) for ngram in ngrams),
        }


@pytest.mark.parametrize(
    "order, fan_out",
    [(1, DEFAULT_FAN_OUT), (3, DEFAULT_FAN_OUT), (5, DEFAULT_FAN_OUT), (3, 6)],
)
def test_scores_match_reference_across_many_blocks(spark, settings, order, fan_out):
    settings({FAN_OUT_CONFIG_KEY: str(fan_out)})
    rows = [
        (doc_id, generate_text(doc_id % 70, 20 + 9 * doc_id, 40))
        for doc_id in range(90)
    ] + make_edge_case_rows()
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    smoothing = SmoothingSettings(order)

    scores_df = score_texts(
        docs_df, F.col("doc_id") % 4 == 0, smoothing, block_bytes=40_000
    )

    assert_rows_equal(
        scores_df.drop("n_backoffs"), _compute_reference_scores(rows, smoothing)
    )


def test_unknown_words_back_off_to_root_state(spark):
    rng = random.Random(1)
    training_rows = [(1, " ".join(rng.choices("abc", k=12))) for _ in range(20)]
    rows = [*training_rows, (12, "a b ? ? ?"), (13, "a b ?")]

    scores = collect_rows(
        score_texts(create_documents_df(spark, rows), F.col("doc_id") > 1)
    )

    def get_probability(doc_id):
        return sum(10 ** row["score"] for row in scores if row["doc_id"] == doc_id)

    assert get_probability(12) / get_probability(13) == pytest.approx(
        (0.1 / (20 * 13 + 0.5)) ** 2
    )
    assert {(row["doc_id"], row["n_backoffs"]) for row in scores} == {
        (1, 0),
        (12, 2),
        (13, 2),
    }


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores_df = score_texts(
        create_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(True)
    )

    assert values(
        untrained_scores_df, "n_tokens", "n_known", "train_tokens", "score"
    ) == [
        (1, 0, 0, 0.0),
        (3, 0, 0, 0.0),
    ]
    assert score_texts(create_documents_df(spark, []), F.lit(False)).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = queries.language_model_scores(spark, medium_dir).where("held_out")

    ngram_score, unigram_score = held_out_df.agg(
        F.sum("score"), F.sum("base_score")
    ).first()

    assert unigram_score < ngram_score < 0
