"""Versioned table storage with atomic multi-table commits.

    <root>/<table>/version=7/      data files written for version 7
    <root>/_versions/<7>.json      manifest listing each table's directories; written last

Readers use the latest manifest, so a failed writer leaves only unreferenced directories. Files are
immutable. To upsert a key, a version appends the new rows and adds a tombstone to the table's
``retired`` table, which hides the older rows. Write cost therefore scales with the size of the
change rather than the full history. Only one writer is supported at a time.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.operators.joins import SALT_COLUMN, prepare_skew_join
from dockledger.session import TASK_BYTES, configure, tune_partitions_for_scan
from dockledger.sources.files import Folder, data_files
from dockledger.sources.formats import PARQUET
from dockledger.sources.tables import Table

VERSION_COLUMN = "version"
ADOPTED_VERSION = 0
# Each file is sorted by a single task and should fit in memory to avoid spilling.
COMPACTED_FILE_BYTES = TASK_BYTES


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed since this transaction began."""


def _version_file_path(version: int, suffix: str) -> str:
    return f"_versions/{version:012d}.{suffix}"


class Store:
    """A directory of tables committed together. ``on_publish`` is called with each new snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_publish: Callable[[Snapshot], None] | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.folder = Folder(spark, root)
        self.on_publish = on_publish
        self.own_parts: set[tuple[str, int]] = set()

    def table_path(self, table: Table) -> str:
        """Return the directory containing all versions of a table."""
        return f"{self.folder.path}/{table.name}"

    def part_path(self, table: Table, version: int) -> str:
        """Return the table's partition directory for the given version."""
        return f"{self.table_path(table)}/{VERSION_COLUMN}={version}"

    def last_claim(self) -> int:
        """Return the highest claimed version. Claims are contiguous, so no listing is needed."""

        def is_unclaimed(version: int) -> bool:
            return not self.folder.exists(_version_file_path(version, "claim"))

        upper_bound = 1
        while not is_unclaimed(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unclaimed
            )
            - 1
        )

    def last_version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        claimed_versions = range(self.last_claim(), 0, -1)
        return next(
            (
                v
                for v in claimed_versions
                if self.folder.exists(_version_file_path(v, "json"))
            ),
            0,
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at the given version, defaulting to the latest."""
        version = self.last_version() if version is None else version
        if version == 0:
            return Snapshot(self, version)
        manifest = json.loads(
            self.folder.read_text(_version_file_path(version, "json"))
        )
        return Snapshot(self, version, **manifest)

    def read(self, table: Table) -> DataFrame:
        """Read the table from the latest snapshot."""
        return self.snapshot().read(table)

    def draft(self) -> Transaction:
        """Begin a transaction based on the latest snapshot."""
        return Transaction(self.snapshot())

    def blank_draft(self) -> Transaction:
        """Begin a transaction from an empty snapshot, inheriting no tables or progress markers."""
        return Transaction(Snapshot(self, self.last_version()))

    def compact(self, *tables: Table) -> None:
        """Compact the tables' current rows into fewer, larger files after many small appends.

        Partitions are coalesced and sorted individually, so sorting requires no shuffle.
        Tables that share a ``retired`` table must be compacted together, since it is cleared.
        """
        txn = self.draft()
        for table in filter(txn.base.has, tables):
            file_count, total_bytes = txn.base.measure(table)
            target_file_count = math.ceil(total_bytes / COMPACTED_FILE_BYTES)
            # Never increase the managed file count. Adopted data may be a single file of any size.
            if table.name not in txn.base.adopted:
                append_count = len(txn.base.folders(table)) - 1
                target_file_count = min(target_file_count, file_count - append_count)
            txn.overwrite(
                table, txn.base.read(table).coalesce(max(target_file_count, 1))
            )
            if table.retired:
                txn.clear(table.retired)
        txn.publish()

    def remove_superseded(self) -> None:
        """Delete the ``unused_folders`` that were written by this store instance.

        Directories from earlier runs or other writers are left to the retention job.
        """
        snapshot = self.snapshot()
        for table_name, version in list(self.own_parts):
            if version < snapshot.version and version not in snapshot.parts.get(
                table_name, []
            ):
                self.folder.remove(f"{table_name}/{VERSION_COLUMN}={version}")
                self.own_parts.remove((table_name, version))

    def unused_folders(self) -> list[str]:
        """List older directories that the latest snapshot does not reference, for a retention job.

        They must be retained while any reader or consumer still depends on an earlier version.
        """
        snapshot = self.snapshot()
        unused_paths = []
        for path in self.folder.paths(f"*/{VERSION_COLUMN}=*"):
            table_name, partition_dir = path.split("/")[-2:]
            version = int(partition_dir.partition("=")[2])
            if version < snapshot.version and version not in snapshot.parts.get(
                table_name, []
            ):
                unused_paths.append(path)
        return unused_paths


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of one committed version, unaffected by later commits.

    ``parts`` maps each table to its version partitions, ``adopted`` maps tables to the external
    Parquet they were initialized from, and ``marks`` holds the writers' progress markers.
    """

    store: Store
    version: int
    parts: dict[str, list[int]] = field(default_factory=dict)
    adopted: dict[str, str] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        """Return whether this snapshot contains the table, either written or adopted."""
        return table.name in self.parts or table.name in self.adopted

    def folders(self, table: Table) -> dict[int, str]:
        """Return the table's data directories, keyed by the version that wrote them."""
        paths = (
            {ADOPTED_VERSION: self.adopted[table.name]}
            if table.name in self.adopted
            else {}
        )
        for version in self.parts.get(table.name, []):
            paths[version] = self.store.part_path(table, version)
        return paths

    def measure(self, table: Table) -> tuple[int, int]:
        """Return the table's file count and total size in bytes."""
        files_df = data_files(self.store.spark, list(self.folders(table).values()))
        file_count, total_bytes = files_df.agg(F.count("*"), F.sum("length")).first()
        return file_count, total_bytes or 0

    def read(
        self, table: Table, after: int = -1, keys: Column | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to rows written by versions later than ``after``.

        ``keys`` is a predicate on the key columns and is also pushed down to the tombstone scan.
        """
        paths = {
            version: path
            for version, path in self.folders(table).items()
            if version > after
        }
        if not paths:
            return table.empty(self.store.spark)
        rows = self._scan(table, paths, keys)
        tombstone_paths = self.folders(table.retired) if table.retired else {}
        tombstone_paths = {
            version: path
            for version, path in tombstone_paths.items()
            if version > min(paths)
        }
        if tombstone_paths:
            tombstones_df = self._scan(table.retired, tombstone_paths, keys)
            rows, tombstones_df, join_keys = prepare_skew_join(
                rows, tombstones_df, table.retired.columns, table.spread_by
            )
            key_conditions = [
                rows[key].eqNullSafe(tombstones_df[key]) for key in join_keys
            ]
            rows = rows.join(
                tombstones_df,
                [*key_conditions, rows[VERSION_COLUMN] < tombstones_df[VERSION_COLUMN]],
                "left_anti",
            )
        return rows.drop(VERSION_COLUMN, SALT_COLUMN)

    def _scan(
        self, table: Table, paths: dict[int, str], keys: Column | None
    ) -> DataFrame:
        spark = self.store.spark
        scans = []
        if ADOPTED_VERSION in paths:
            adopted_df = PARQUET.reader(spark, table.schema).load(
                paths[ADOPTED_VERSION]
            )
            scans.append(adopted_df.withColumn(VERSION_COLUMN, F.lit(ADOPTED_VERSION)))
        if managed_paths := [
            path for version, path in paths.items() if version != ADOPTED_VERSION
        ]:
            reader = table.file_format.reader(
                spark, f"{table.schema}, {VERSION_COLUMN} int"
            )
            scans.append(
                reader.option("basePath", self.store.table_path(table)).load(
                    managed_paths
                )
            )
        rows = reduce(
            DataFrame.union,
            (scan.select(*table.columns, VERSION_COLUMN) for scan in scans),
        )
        tune_partitions_for_scan(rows)
        return rows if keys is None else rows.where(keys)


class Transaction:
    """Pending changes for a store's next version, invisible to readers until ``publish``."""

    def __init__(self, base: Snapshot) -> None:
        self.base = base
        self._store = base.store
        self._parts = dict(base.parts)
        self._adopted = dict(base.adopted)
        self.marks = dict(base.marks)
        self._pending: list[tuple[Table, DataFrame]] = []
        # Version numbers are never reused, so a retry cannot collide with a failed attempt's files.
        self.version = self._store.last_claim() + 1
        self._store.folder.create_text(_version_file_path(self.version, "claim"), "")

    def adopt(self, table: Table, path: str) -> Transaction:
        """Initialize a table from external Parquet, which is read in place and never modified."""
        self._adopted[table.name] = Folder(self._store.spark, path).path
        return self

    def append(self, table: Table, rows: DataFrame) -> Transaction:
        """Append rows to a table. Each table can be written only once per version."""
        versions = self._parts.get(table.name, [])
        if self.version in versions:
            raise ValueError(f"this draft already writes {table.name}")
        self._parts[table.name] = [*versions, self.version]
        self._pending.append((table, rows))
        return self

    def clear(self, table: Table) -> Transaction:
        """Truncate the table."""
        self._parts.pop(table.name, None)
        self._adopted.pop(table.name, None)
        return self

    def overwrite(self, table: Table, rows: DataFrame) -> Transaction:
        """Replace the table's contents with ``rows``."""
        return self.clear(table).append(table, rows)

    def retire(
        self,
        keys: DataFrame,
        listed_in: list[Table],
        pruning_filter: Column | None = None,
    ) -> Transaction:
        """Tombstone these keys, hiding their earlier rows in tables that share a ``retired`` table.

        Only keys found in the ``listed_in`` tables are recorded, so the tombstone table that
        readers join grows with replays rather than history. Those tables must contain every stored
        key. ``pruning_filter`` must match all of ``keys`` and lets the lookup skip most files.
        """
        tombstone_table = listed_in[0].retired
        existing_key_dfs = [
            self.base.read(table, keys=pruning_filter).select(*tombstone_table.columns)
            for table in listed_in
            if self.base.has(table)
        ]
        if not existing_key_dfs:
            return self
        matched_keys_df = reduce(DataFrame.union, existing_key_dfs).intersect(
            keys.select(*tombstone_table.columns)
        )
        return self.append(tombstone_table, matched_keys_df)

    def upsert(self, table: Table, rows: DataFrame) -> Transaction:
        """Insert rows, replacing all existing rows with matching keys."""
        return self.retire(rows, [table]).append(table, rows)

    def mark(self, name: str, value: int) -> Transaction:
        """Set a progress marker, such as a batch ID, to be committed atomically with the data."""
        self.marks[name] = value
        return self

    def write(self) -> None:
        """Flush pending writes, running a concurrent Spark job for each table."""
        pending, self._pending = self._pending, []
        with ThreadPoolExecutor(max(len(pending), 1)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self._store.spark)(table.write),
                    rows,
                    self._store.part_path(table, self.version),
                )
                for table, rows in pending
            ]
        for (table, _), future in zip(pending, futures):
            future.result()
            self._store.own_parts.add((table.name, self.version))

    def read_back(self) -> Snapshot:
        """Flush pending writes and return an uncommitted snapshot visible only to this writer.

        The transaction continues under a new version number, so it can append to the same tables
        again and tombstone rows it just wrote. Other readers still see a single atomic commit.
        """
        self.write()
        snapshot = Snapshot(
            self._store, self.version, dict(self._parts), dict(self._adopted)
        )
        self.version = Transaction(snapshot).version
        return snapshot

    def publish(self) -> Snapshot:
        """Flush pending writes, then commit the transaction with a single manifest rename."""
        self.write()
        folder = self._store.folder
        if self._store.last_version() != self.base.version:
            raise ConcurrentWriteError(
                f"{folder.path} changed after version {self.base.version}"
            )
        manifest = {"parts": self._parts, "adopted": self._adopted, "marks": self.marks}
        folder.create_text(
            _version_file_path(self.version, "draft"), json.dumps(manifest)
        )
        folder.rename(
            _version_file_path(self.version, "draft"),
            _version_file_path(self.version, "json"),
        )
        snapshot = Snapshot(self._store, self.version, **manifest)
        if self._store.on_publish:
            self._store.on_publish(snapshot)
        return snapshot
