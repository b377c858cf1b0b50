"""Test tokenization, chunking and the exchange of aggregates between blocks."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockledger.llm.batches import TokenizedTexts, iter_chunks
from dockledger.llm.exchange import (
    DEFAULT_FAN_OUT,
    FAN_OUT_CONFIG_KEY,
    DocumentBlocks,
    ExchangeRequest,
    hashes_to_keys,
    key_ranges_by_tier,
    encode_varints,
    decode_varints,
)
from tests.llm.corpus import create_documents_df, generate_text, split_words
from tests.support import get_physical_plan

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)
ROWS = [(doc_id, generate_text(doc_id, 80) + " hot" * 40) for doc_id in range(200)]
WORD_COUNTS = set(
    Counter(word for _, text in ROWS for word in split_words(text)).items()
)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x08\x0eaé😀\u00a0", max_size=12))
)
def test_tokens_do_not_cross_text_boundaries(texts):
    tokenized = TokenizedTexts(pa.array(["left out", *texts], pa.string())[1:])

    words = [tokenized.vocabulary[code].decode() for code in tokenized.codes]

    assert words == [word for text in texts for word in split_words(text)]
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert tokenized.spaced()[0].decode() == "".join(f"{word} " for word in words)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=6), max_size=5))
def test_varint_encoding_round_trips(int_lists):
    values = np.array([value for int_list in int_lists for value in int_list], np.int64)
    offsets = np.cumsum([0, *map(len, int_lists)])

    decoded, decoded_offsets = decode_varints(encode_varints(values, offsets))

    assert (decoded.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


def test_long_lists_are_compressed_when_mixed_with_short_lists():
    values = np.arange(6000) % 3 * 200
    offsets = np.array([0, 5, 5, 3000, 6000])

    encoded = encode_varints(values, offsets)

    assert encoded.nbytes < 500
    assert [part.tolist() for part in decode_varints(encoded)] == [
        values.tolist(),
        offsets.tolist(),
    ]


def test_chunks_are_independent_of_batch_size():
    table = pa.table({"text": [None, "a" * 500, *("b" * size for size in range(90))]})

    small_batch_chunks, large_batch_chunks = (
        list(iter_chunks(table.to_batches(size), 300)) for size in (7, 1000)
    )

    assert (
        small_batch_chunks == large_batch_chunks
        and pa.concat_tables(small_batch_chunks) == table
    )
    assert all(
        sum(len(text or "") for text in chunk["text"].to_pylist()[:-1]) < 300
        for chunk in small_batch_chunks
    )


def _compute_global_word_counts(docs_df, block_bytes=9000, combine=np.add.reduceat):
    def count_block_words(block):
        tokenized = TokenizedTexts(block["text"])
        keys = hashes_to_keys(tokenized.vocabulary_hashes)
        return ExchangeRequest(
            np.sort(keys), np.bincount(tokenized.codes)[np.argsort(keys)], b"note"
        )

    def build_totals_table(block, response):
        tokenized = TokenizedTexts(block["text"])
        ordered_words = tokenized.distinct.take(
            np.argsort(hashes_to_keys(tokenized.vocabulary_hashes))
        )
        assert response.note == b"note"
        return pa.table(
            {"word": ordered_words.cast(pa.string()), "total": response.totals}
        )

    blocks = DocumentBlocks(docs_df, block_bytes)
    responses = blocks.ask(count_block_words, combine)
    return blocks.finish(responses, build_totals_table, "word string, total long")


def test_each_block_receives_global_totals_for_its_keys(spark):
    result_df = _compute_global_word_counts(create_documents_df(spark, ROWS))

    assert set(map(tuple, result_df.collect())) == WORD_COUNTS
    assert "ReusedExchange" in get_physical_plan(result_df)


def test_exchange_handles_single_shard_on_one_core(spark, monkeypatch):
    docs_df = create_documents_df(spark, ROWS)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)

    assert (
        set(map(tuple, _compute_global_word_counts(docs_df, 1 << 20).collect()))
        == WORD_COUNTS
    )


@pytest.mark.parametrize("fan_out", [6, 15])
def test_tree_aggregation_bounds_fan_in_for_hot_keys(spark, settings, fan_out):
    settings({FAN_OUT_CONFIG_KEY: str(fan_out), "spark.sql.shuffle.partitions": "1"})

    def sum_with_fan_in_check(values, group_starts):
        assert np.diff(group_starts, append=len(values)).max() <= 3 * fan_out
        return np.add.reduceat(values, group_starts)

    single_row_block_bytes = min(len(text) for _, text in ROWS)
    result_df = _compute_global_word_counts(
        create_documents_df(spark, ROWS), single_row_block_bytes, sum_with_fan_in_check
    )

    assert set(map(tuple, result_df.collect())) == WORD_COUNTS
    assert get_physical_plan(result_df).count("ReusedExchange") > 1


def test_tiers_are_added_only_when_shard_count_exceeds_fan_out():
    assert key_ranges_by_tier(1, DEFAULT_FAN_OUT) == [1]
    assert key_ranges_by_tier(DEFAULT_FAN_OUT, DEFAULT_FAN_OUT) == [DEFAULT_FAN_OUT]
    assert key_ranges_by_tier(25_000_000, DEFAULT_FAN_OUT) == [5000, 25_000_000]
    assert key_ranges_by_tier(1000, 10) == [10, 100, 1000]


@pytest.mark.parametrize("fan_out", [4, DEFAULT_FAN_OUT])
def test_blocks_are_recomputed_deterministically_after_executor_loss(
    spark, settings, fan_out
):
    settings({FAN_OUT_CONFIG_KEY: str(fan_out)})
    sc = spark.sparkContext
    partition_reads = spark.sparkContext.accumulator(0)

    def randomize_row_order(rows):
        partition_reads.add(1)
        return sorted(rows, key=lambda _: os.urandom(8))

    docs_df = (
        sc.parallelize(ROWS, 3)
        .mapPartitions(randomize_row_order)
        .toDF("doc_id long, text string")
    )
    result_df = _compute_global_word_counts(docs_df)
    block_shuffle_id = sc._jsc.sc().newShuffleId() + 1
    result_df.collect()
    reads_before = partition_reads.value

    sc._jsc.sc().env().mapOutputTracker().unregisterAllMapAndMergeOutput(
        block_shuffle_id
    )

    assert set(map(tuple, result_df.collect())) == WORD_COUNTS
    assert partition_reads.value == reads_before + 3
