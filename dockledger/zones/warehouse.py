"""The warehouse: a station dimension, two fact tables and a load audit, updated atomically.

A load appends rows for its runs and overwrites the dimension without rewriting history. Replaying
a run replaces its facts and audit row instead of duplicating them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.health import (
    DEFAULT_THRESHOLDS,
    ThresholdOverrides,
    Thresholds,
)
from dockledger.operators import mart, merging, validation
from dockledger.operators.joins import fits_broadcast, build_key_range_filter
from dockledger.sources.data_folder import DataFolder
from dockledger.sources.store import Transaction, Snapshot, Store
from dockledger.sources.tables import HEALTH_CONFIG, StagedRuns, Table
from dockledger.zones.catalog import Catalog, keep_current
from dockledger.zones.warehouse_tables import (
    AUDIT,
    FACTS,
    HISTORY_TABLES,
    REJECTIONS,
    STATIONS,
    UNAUDITED_RUNS,
    WEATHER,
)


class Warehouse:
    """A warehouse that keeps all of its state in a single folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = Store(spark, root, on_publish=keep_current)

    def create(
        self,
        history: DataFolder | None = None,
        tables_to_adopt: Sequence[Table] = HISTORY_TABLES,
    ) -> Warehouse:
        """Seed the thresholds if absent and, if the warehouse is empty, adopt ``history``'s tables.

        Adopted tables are read in place and never modified, so apart from one scan of the run ids
        the cost is independent of history size. This method is idempotent.
        """
        snapshot = self.snapshot()
        is_empty = not any(snapshot.has(table) for table in HISTORY_TABLES)
        adopted = (
            list(filter(history.has, tables_to_adopt)) if history and is_empty else []
        )
        if snapshot.has(HEALTH_CONFIG) and not adopted:
            return self

        txn = Transaction(snapshot)
        if not snapshot.has(HEALTH_CONFIG):
            initial_thresholds = history.thresholds if history else DEFAULT_THRESHOLDS
            txn.append(
                HEALTH_CONFIG,
                mart.create_config_df(self.store.spark, initial_thresholds),
            )
        for table in adopted:
            txn.adopt(table, history.path(table))
        if run_ids := [
            history.read(t).select("run_id") for t in (FACTS, WEATHER) if t in adopted
        ]:
            audit = history.audit if AUDIT in adopted else AUDIT.empty(self.store.spark)
            runs_with_facts = reduce(DataFrame.union, run_ids).distinct()
            txn.append(
                UNAUDITED_RUNS, runs_with_facts.join(audit, "run_id", "left_anti")
            )
        txn.publish()
        return self

    def serve_sql(self, prefix: str | None = None) -> Catalog:
        """Register the tables and the mart as SQL views that refresh after every commit."""
        return Catalog.of(self.store, prefix).publish()

    @contextmanager
    def one_change_for_sql(self) -> Iterator[None]:
        """Defer refreshing the SQL views until the block exits, whether normally or with an error.

        A refresh may scan the facts, which is too expensive to do for intermediate states.
        """
        initial_version = self.store.last_version()
        on_publish, self.store.on_publish = self.store.on_publish, None
        try:
            yield
        finally:
            self.store.on_publish = on_publish
            if on_publish and self.store.last_version() != initial_version:
                on_publish(self.snapshot())

    def snapshot(self) -> Snapshot:
        """Return a point-in-time snapshot of all tables."""
        return self.store.snapshot()

    def station_health(self) -> DataFrame:
        """Build the station health mart from the stored tables and thresholds."""
        snapshot = self.snapshot()
        return mart.station_health(
            *map(snapshot.read, (FACTS, STATIONS, WEATHER, HEALTH_CONFIG))
        )

    def thresholds(self) -> Thresholds:
        """Return the stored thresholds, or the defaults if none are stored."""
        row = self.store.read(HEALTH_CONFIG).select(*mart.THRESHOLD_COLUMNS).first()
        return Thresholds(*row) if row else DEFAULT_THRESHOLDS

    def set_thresholds(self, overrides: Thresholds | ThresholdOverrides) -> None:
        """Store new thresholds. They apply retroactively to all runs without rewriting facts."""
        current = self.thresholds()
        if (thresholds := current.updated(overrides)) != current:
            config = mart.create_config_df(self.store.spark, thresholds)
            self.store.draft().overwrite(HEALTH_CONFIG, config).publish()

    def load(self, staged: StagedRuns, load_name: str | None = None) -> WarehouseLoad:
        """Atomically load all valid runs and record the rejected ones."""
        txn = self.store.draft()
        load = WarehouseLoad(txn, staged, load_name).add_all()
        txn.publish()
        return load

    def compact(self) -> None:
        """Compact the history into one folder per table, dropping rows superseded by replays."""
        self.store.compact(*HISTORY_TABLES, UNAUDITED_RUNS)

    def copy_in_history(self) -> None:
        """Copy any adopted history into the warehouse folder to make it self-contained."""
        if self.snapshot().adopted:
            self.compact()


class WarehouseLoad:
    """Validates staged runs and adds them to a warehouse transaction.

    Transactions with the same ``load_name`` count as one load when resolving conflicting records
    for a station; see ``merging.upsert_stations``.
    """

    def __init__(
        self, txn: Transaction, staged: StagedRuns, load_name: str | None = None
    ) -> None:
        self.draft = txn
        self.before = txn.base
        self.name = load_name or f"version {txn.version}"
        self.verdicts, self.accepted = validation.validate_and_conform(staged)

    def add_stations_and_status(self) -> WarehouseLoad:
        """Upsert the dimension, soft-delete earlier rows of replayed runs, and append the facts."""
        existing = self.before.read(STATIONS)
        merged = merging.upsert_stations(existing, self.accepted.stations, self.name)
        self.draft.overwrite(STATIONS, merged)
        can_broadcast = fits_broadcast(self.before.read(AUDIT).select("run_id"))
        key_filter = (
            None
            if can_broadcast
            else build_key_range_filter(self.accepted.runs, "run_id")
        )
        self.draft.retire(self.accepted.runs, [AUDIT, UNAUDITED_RUNS], key_filter)
        self.draft.append(FACTS, self.accepted.status)
        return self

    def add_weather_and_audit(self) -> WarehouseLoad:
        """Append weather facts, an audit row per accepted run, and violations of rejected runs."""
        self.draft.append(WEATHER, self.accepted.weather)
        self.draft.append(
            AUDIT, self.accepted.runs.withColumn("loaded_at", F.current_timestamp())
        )
        self.draft.retire(self.verdicts, listed_in=[REJECTIONS])
        self.draft.append(REJECTIONS, validation.violations(self.verdicts))
        return self

    def add_all(self) -> WarehouseLoad:
        """Run every load step. The caller commits the transaction."""
        return self.add_stations_and_status().add_weather_and_audit()
