"""Tests for atomic multi-table commits and upserts in the versioned store."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dockledger.sources.store import ConcurrentWriteError, Store
from dockledger.sources.tables import Table
from tests.support import values

LEFT = Table(
    "left", {"key": "string", "value": "int"}, retired=Table("old", {"key": "string"})
)
RIGHT = Table("right", LEFT.types)


@pytest.fixture
def store(spark, work_dir):
    return Store(spark, work_dir)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, LEFT.schema).coalesce(1)


def test_upsert_replaces_only_rows_with_matching_keys(store, rows):
    first_snapshot = (
        store.draft()
        .upsert(LEFT, rows(("7", 1), ("7", 2), ("007", 3), (None, 4)))
        .publish()
    )
    store.draft().upsert(LEFT, rows(("7", 5), (None, 6), ("new", 7))).publish()
    store.draft().upsert(LEFT, rows(("7", 8))).publish()

    assert values(store.read(LEFT), "value") == [(3,), (6,), (7,), (8,)]
    assert values(
        store.snapshot().read(LEFT, after=first_snapshot.version), "value"
    ) == [(6,), (7,), (8,)]
    assert values(first_snapshot.read(LEFT), "value") == [(1,), (2,), (3,), (4,)]
    assert ("new",) not in values(store.read(LEFT.retired), "key")

    store.compact(LEFT)

    assert len(store.snapshot().folders(LEFT)) == 1
    assert values(store.read(LEFT), "value") == [(3,), (6,), (7,), (8,)]


def test_failed_write_commits_neither_table(store, rows, work_dir):
    failing_df = rows(("a", 1)).withColumn("value", F.raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        store.draft().append(LEFT, rows(("lost", 1))).append(
            RIGHT, failing_df
        ).publish()
    assert list(Path(work_dir).glob("left/*/*.parquet"))
    assert store.read(LEFT).isEmpty()

    store.draft().append(LEFT, rows(("kept", 2))).publish()

    assert values(store.read(LEFT), "key") == [("kept",)]


def test_overwrite_supersedes_earlier_files_without_deleting_them(
    store, rows, work_dir
):
    store.draft().append(RIGHT, rows(("a", 1))).publish()
    paths_before = set(Path(work_dir).rglob("*"))

    store.draft().overwrite(RIGHT, rows()).publish()

    assert store.read(RIGHT).isEmpty()
    assert paths_before <= set(Path(work_dir).rglob("*"))
    store.draft().append(RIGHT, rows(("under way", 1))).write()
    assert store.unused_folders() == [store.part_path(RIGHT, 1)]


def test_concurrent_write_is_rejected(store, rows):
    stale_transaction = store.draft().append(LEFT, rows(("slow", 1)))
    store.draft().append(LEFT, rows(("fast", 2))).publish()

    with pytest.raises(ConcurrentWriteError):
        stale_transaction.publish()
    assert values(store.read(LEFT), "key") == [("fast",)]
