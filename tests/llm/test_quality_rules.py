"""Tests for quality metrics, failure bitmasks, filtering policies and rule ablations."""

import random
from collections import Counter

import pytest

from dockledger.llm import quality_rules as rules
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan, collect_rows, values

# Synthetic low-quality documents, keyed by the rule each should fail.
LOW_QUALITY_DOCS = {
    "few_words": generate_text(1, 19),
    "repeated_passages": " ".join([generate_text(2, 15)] * 3),
    "symbols": generate_text(3, 60).replace(" ", " | "),
    "capitals": generate_text(4, 60).upper(),
    "few_letters": " ".join(f"{number}.25" for number in range(60)),
    "short_words": " ".join(random.Random(5).choices("abcdefghij", k=60)),
    "long_words": " ".join(word * 4 for word in generate_text(6, 60).split()),
    "repeated_lines": "".join(
        f"{generate_text(line, 8)}\nRead more\n" for line in range(9)
    ),
    "bullet_lines": "".join(f" • {generate_text(line, 8)}\n" for line in range(9)),
    "ellipsis_lines": "".join(f"{generate_text(line, 8)}...\r\n" for line in range(9)),
    "many_words": generate_text(7, 100_001),
}


def _compute_reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@pytest.fixture(scope="module")
def junk_rows():
    return [
        *enumerate(LOW_QUALITY_DOCS.values()),
        (100, generate_text(8, 20)),
        (101, "# 1"),
        (102, None),
    ]


@pytest.fixture(scope="module")
def ledger(spark, junk_rows):
    return rules.write_quality_metrics(create_documents_df(spark, junk_rows))


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "b<", "\n", " \n", "\r\n", "😀"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + make_edge_case_rows()
    expected = [_compute_reference_metrics(*row) for row in rows]

    metrics_df = rules.write_quality_metrics(
        with_conflicting_columns(create_documents_df(spark, rows))
    )

    assert_rows_equal(metrics_df.select(*expected[0]), expected)


def test_each_low_quality_document_fails_only_its_target_rule(ledger):
    failure_bits = dict(values(ledger, "doc_id", "failure_bits"))

    assert [failure_bits[doc_id] for doc_id in range(len(LOW_QUALITY_DOCS))] == [
        rules.RULE_BITMASKS[name] for name in LOW_QUALITY_DOCS
    ]
    assert (failure_bits[100], failure_bits[102]) == (
        0,
        rules.RULE_BITMASKS["few_words"],
    )


def test_repeated_word_ratio_of_exactly_thirty_percent_passes(spark):
    passage = "one two three four five six seven eight nine"
    rows = [(n, f"{passage} {generate_text(n, n)} {passage}") for n in (41, 42)]

    assert values(
        rules.filter_by_policy(create_documents_df(spark, rows), rules.BASE_POLICY),
        "doc_id",
    ) == [(42,)]


def test_policies_require_only_stored_metrics(ledger):
    def get_passing_ids(policy):
        return {
            row["doc_id"]
            for row in collect_rows(rules.apply_policy(ledger, policy))
            if row["kept"]
        }

    assert get_passing_ids(rules.STRICT_POLICY) == {100}
    assert get_passing_ids(rules.STANDARD_POLICY) == {7, 8, 9, 10, 100}
    assert get_passing_ids(rules.BASE_POLICY) == {*range(2, 11), 100}


def test_ablations_match_toggling_each_rule(ledger):
    policy = rules.STANDARD_POLICY
    failure_bits = [bits for (bits,) in values(ledger, "failure_bits")]

    def count_passing(mask):
        return sum(doc_bits & mask == 0 for doc_bits in failure_bits)

    for row in collect_rows(rules.compute_rule_ablations(ledger, policy)):
        assert row["enforced"] == (row["rule"] in policy.rules)
        assert row["n_decided"] == abs(
            count_passing(policy.mask ^ row["bit"]) - count_passing(policy.mask)
        )
        assert row["n_failing"] == len(failure_bits) - count_passing(row["bit"])
        assert row["always_with"] == row["bit"] == row["ever_with"] & row["bit"]


def test_filter_keeps_rows_unchanged_without_shuffle_or_python_udfs(
    spark, junk_rows, work_dir
):
    with_conflicting_columns(
        create_documents_df(spark, junk_rows + junk_rows[-3:])
    ).write.parquet(work_dir)
    docs = spark.read.parquet(work_dir)

    filtered_df = rules.filter_by_policy(docs, rules.STRICT_POLICY)

    assert_rows_equal(filtered_df, docs.where("doc_id = 100").toArrow())
    assert not any(
        operator in get_physical_plan(filtered_df)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_empty_input_returns_no_verdicts_or_ablations(spark):
    metrics_df = rules.write_quality_metrics(create_documents_df(spark, []))

    assert (
        rules.apply_policy(metrics_df).collect()
        == rules.compute_rule_ablations(metrics_df).collect()
        == []
    )
