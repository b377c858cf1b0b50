"""Tests for evenly sized shards that preserve the overall source distribution."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dockledger.llm import queries
from dockledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, read_table_rows, values


def _assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row["shard"] for row in rows)
    assignments = sorted((row["shard"], row["slot"]) for row in rows)
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


@pytest.fixture
def mixed_docs(spark):
    source_expr = "CASE WHEN id < 3000 THEN 'hot' WHEN id < 3500 THEN NULL ELSE string(id % 3) END"
    return spark.range(5003).selectExpr("id AS doc_id", f"{source_expr} AS source")


def test_shards_are_stratified_by_source(mixed_docs):
    rows = collect_rows(assign_shards(mixed_docs, 17))

    _assert_balanced_and_contiguous(rows, 17)
    row_counts = Counter((row["source"], row["shard"]) for row in rows)
    for source, total in Counter(row["source"] for row in rows).items():
        assert all(
            abs(row_counts[source, shard] - total / 17) < 3 for shard in range(17)
        )
    first_shard_ids = [
        row["doc_id"] for row in rows if row["shard"] == 0 and row["source"] == "hot"
    ]
    assert min(first_shard_ids) < 300 and max(first_shard_ids) > 2700


def test_assignment_depends_on_seed_but_not_partitioning(mixed_docs, settings):
    def get_assignments(docs, seed):
        return values(assign_shards(docs, 5, seed=seed), "doc_id", "shard", "slot")

    baseline = get_assignments(mixed_docs, 1)
    settings({"spark.sql.shuffle.partitions": "3"})

    assert (
        get_assignments(mixed_docs.orderBy(F.desc("doc_id")).repartition(5), 1)
        == baseline
    )
    assert get_assignments(mixed_docs, 2) != baseline


def test_single_row_sources_are_distributed_evenly(spark):
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id < 2000, -1, id) AS source"
    )

    singleton_counts_df = (
        assign_shards(docs, 4).where("source >= 0").groupBy("shard").count()
    )

    assert [450 < count < 550 for (count,) in values(singleton_counts_df, "count")] == [
        True
    ] * 4


@pytest.mark.parametrize("shards", [3, 40])
def test_assigns_all_edge_case_rows_and_preserves_columns(spark, shards):
    docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    ).withColumn("source", F.col("doc_id") % 2)

    assigned_df = assign_shards(docs, shards)

    _assert_balanced_and_contiguous(collect_rows(assigned_df), shards)
    assert_rows_equal(
        assigned_df.drop("shard", "slot"), docs.drop("shard", "slot").toArrow()
    )


def test_accepts_empty_input_and_rejects_zero_shards(mixed_docs):
    assert assign_shards(mixed_docs.where("doc_id < 0"), 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(mixed_docs, 0)


def test_written_shards_are_in_slot_order(spark, small_dir, work_dir):
    assigned_df = queries.mixture_shards(spark, small_dir, shards=4)

    write_shards(assigned_df, work_dir)

    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(small_dir, "documents")
    }
    for shard in range(4):
        files = sorted(Path(work_dir).glob(f"shard={shard}/*.parquet"))
        rows = [row for file in files for row in pq.read_table(file).to_pylist()]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        for row in rows:
            text = texts.pop(row["doc_id"])
            assert (row["size"], row["text_crc32"]) == (
                len(text) + 16,
                zlib.crc32(text),
            )
    assert not texts
