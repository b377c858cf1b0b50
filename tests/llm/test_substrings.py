"""Tests for anchor-based substring deduplication against a brute-force n-gram reference."""

import hashlib
import random
from itertools import groupby

import pytest

from dockledger.llm import queries
from dockledger.llm.exchange import DEFAULT_FAN_OUT, FAN_OUT_CONFIG_KEY
from dockledger.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows, read_table_rows, values


def _deduplicate_substrings_brute_force(rows, width):
    def extract_ngrams(doc_id, text):
        words = split_words(text) if doc_id is not None else []
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, ngrams = split_words(text), extract_ngrams(doc_id, text)
        duplicate_starts = [
            i for i, ngram in enumerate(ngrams) if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(width)
        }
        runs = groupby(range(len(words)), removed_positions.__contains__)
        spans = [list(span) for is_removed, span in runs if is_removed]
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(removed_positions),
            "kept": " ".join(
                word for i, word in enumerate(words) if i not in removed_positions
            ),
            "repeats": repr(
                [(span[0], len(span), min_doc_ids[ngrams[span[0]]]) for span in spans]
            ),
        }


@pytest.mark.parametrize(
    "width, fan_out",
    [(1, DEFAULT_FAN_OUT), (6, DEFAULT_FAN_OUT), (13, DEFAULT_FAN_OUT), (13, 6)],
)
def test_deduplication_matches_brute_force(spark, settings, width, fan_out):
    settings({FAN_OUT_CONFIG_KEY: str(fan_out)})
    rng = random.Random(width)
    shared_words = generate_text(0, 150).split()

    def generate_overlapping_text():
        starts = rng.choices(range(130), k=3)
        shared_passages = (
            " ".join(shared_words[i : i + rng.randrange(4, 22)]) for i in starts
        )
        return " ".join(
            f"{generate_text(rng.random(), rng.randrange(9))} {passage}"
            for passage in shared_passages
        )

    rows = [
        (rng.randrange(-50, 150), generate_overlapping_text()) for _ in range(120)
    ] + make_edge_case_rows()
    rows.append((9500, rows[-10][1][5000:]))

    deduplicated_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), width, block_bytes=30_000
    )

    actual = [
        {name: row[name] for name in ("doc_id", "n_words", "n_removed")}
        | {"kept": " ".join(split_words(row["text"]))}
        | {"repeats": repr([tuple(repeat.values()) for repeat in row["repeats"]])}
        for row in collect_rows(deduplicated_df)
    ]
    assert_rows_equal(actual, _deduplicate_substrings_brute_force(rows, width))


def test_thirteen_word_threshold_applies_at_every_offset(spark):
    rows, expected = [], []
    for length in (12, 13):
        for offset in range(8):
            passage = " ".join(f"{length}-{offset}-{i}" for i in range(length))
            rows += [
                (len(rows), "own " * offset + passage),
                (len(rows) + 1, f"a {passage} z"),
            ]
            expected += [0, 13 * (length == 13)]

    assert values(
        remove_duplicate_substrings(create_documents_df(spark, rows)),
        "doc_id",
        "n_removed",
    ) == [*enumerate(expected)]


def test_preserves_remaining_whitespace_and_other_columns(spark):
    texts = [
        "p q r",
        " a\n\np q\tr  b\n",
        "p q r\nc ",
        "d.\np q r\n",
        "\np q r ",
        " e  f ",
        None,
    ]
    docs = with_conflicting_columns(create_documents_df(spark, list(enumerate(texts))))

    deduplicated_df = remove_duplicate_substrings(docs, min_words=3)

    expected_texts = ["p q r", " a\n\nb\n", "c ", "d.", "", " e  f ", None]
    assert values(deduplicated_df, "doc_id", "text") == list(enumerate(expected_texts))
    modified_columns = ("text", "n_words", "n_removed", "repeats")
    assert_rows_equal(
        deduplicated_df.drop(*modified_columns), docs.drop(*modified_columns).toArrow()
    )


def test_handles_empty_input_and_null_text(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []
    assert values(
        remove_duplicate_substrings(create_documents_df(spark, [(1, None)])),
        "text",
        "n_words",
    ) == [(None, 0)]


def test_digest_matches_sha256_of_retained_words(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]

    result_df = queries.repeated_passages(spark, small_dir)

    assert values(result_df, "doc_id", "n_removed", "kept_sha256") == sorted(
        (
            row["doc_id"],
            row["n_removed"],
            hashlib.sha256(row["kept"].encode()).hexdigest(),
        )
        for row in _deduplicate_substrings_brute_force(rows, 13)
    )
