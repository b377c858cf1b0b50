"""Register a warehouse in the Spark SQL catalog, under the namespaces core, audit and marts.

Each table is an external Parquet table, ``<name>_versions``, partitioned by the version that
wrote the rows, plus a ``<name>`` view of its current rows. All views filter on one small pointer
view of the published versions, so loads are atomic for SQL readers too. A warehouse records the
namespaces it is registered under and refreshes them on every commit.
"""

from __future__ import annotations

import json
import logging
import zlib
from collections.abc import Callable
from dataclasses import replace
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.health import FILL_RATIO_SQL, health_status_sql
from dockledger.operators.hot_keys import HotGroups, detect_hot_groups
from dockledger.operators.joins import fits_broadcast, fits_hash_join
from dockledger.operators.mart import STORED_COLUMNS, THRESHOLD_COLUMNS
from dockledger.operators.merging import STATION_LINEAGE
from dockledger.session import estimate_size_bytes
from dockledger.sources.store import ADOPTED_VERSION, VERSION_COLUMN, Snapshot, Store
from dockledger.sources.tables import (
    HEALTH_CONFIG,
    WEATHER_MEASURES,
    STATION_ATTRIBUTES,
    Table,
)
from dockledger.zones.warehouse_tables import (
    AUDIT,
    FACTS,
    REPLAYED_RUNS,
    STATIONS,
    WEATHER,
)

HotKeyLookup = Callable[[Table, str], HotGroups | None]

NAMESPACES = ("core", "audit", "marts")
MART = ("marts", "station_health")

_PUBLIC_TABLE_NAMESPACES = {
    STATIONS: "core",
    FACTS: "core",
    WEATHER: "core",
    HEALTH_CONFIG: "core",
    AUDIT: "audit",
}
_STORED_TABLE_NAMESPACES = {REPLAYED_RUNS: "audit", **_PUBLIC_TABLE_NAMESPACES}
_PREFIX_MARKER = "_namespaces/prefix="

_log = logging.getLogger(__name__)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_partition_specs(table: Table, snapshot: Snapshot) -> set[str]:
    return {
        f"PARTITION ({VERSION_COLUMN} = {version})"
        for version in snapshot.parts.get(table.name, [])
    }


def _build_join_clause(
    relation: str,
    alias: str,
    join_key: str,
    hot_groups: HotGroups | None,
    salt_col: str | None,
    *columns: str,
) -> str:
    """Build a JOIN clause for the given columns of ``relation``, salted if there are hot keys."""
    select_exprs = [f"{join_key} AS key", *columns]
    condition = f"{join_key} = {alias}.key"
    if hot_groups:
        select_exprs.append(f"explode(sequence(0, {hot_groups.salts} - 1)) AS salt")
        condition += (
            f" AND pmod(xxhash64({salt_col}), {hot_groups.salts}) = {alias}.salt"
        )
    return f"JOIN (SELECT {', '.join(select_exprs)} FROM {relation}) AS {alias} ON {condition}"


def _make_hot_key_lookup(snapshot: Snapshot) -> HotKeyLookup:
    """Return a memoized lookup that detects hot groups once per table and join key."""
    return cache(lambda table, key: detect_hot_groups(snapshot.read(table), [key]))


def _scan_fact_files(snapshot: Snapshot) -> DataFrame:
    """Read the facts for size estimation, skipping the replay anti-join, which may count them."""
    return snapshot.read(replace(FACTS, retired=None))


def _can_broadcast_stations(snapshot: Snapshot) -> bool:
    return fits_broadcast(
        snapshot.read(STATIONS).select("station_id", *STATION_ATTRIBUTES)
    )


def _get_registered_catalogs(store: Store) -> list[Catalog]:
    marker_paths = store.folder.paths(f"{_PREFIX_MARKER}*")
    return [Catalog(store, path.rpartition("=")[2]) for path in marker_paths]


def keep_current(published: Snapshot) -> None:
    """Refresh the warehouse's registered catalogs to its latest version."""
    for catalog in _get_registered_catalogs(published.store):
        if not catalog.is_taken():
            catalog.publish()


class Catalog:
    """A warehouse's objects in Spark's catalog. ``prefix`` avoids collisions between warehouses."""

    def __init__(self, store: Store, prefix: str = "") -> None:
        if prefix and not (prefix.isascii() and prefix.isidentifier()):
            raise ValueError(
                f"a namespace prefix must be a plain identifier, not {prefix!r}"
            )
        self.store = store
        self.spark = store.spark
        self.prefix = prefix
        self._pointer = self.name("audit", "published_versions")

    @classmethod
    def of(cls, store: Store, prefix: str | None = None) -> Catalog:
        """Return the catalog for ``prefix``, or choose an available prefix if none is given.

        Registered prefixes are tried first, then no prefix, then one derived from the store's path.
        """
        if prefix is not None:
            return cls(store, prefix)
        for catalog in (*_get_registered_catalogs(store), cls(store)):
            if not catalog.is_taken():
                return catalog
        fallback = cls(
            store, f"warehouse_{zlib.crc32(store.folder.path.encode()):08x}_"
        )
        _log.warning(
            "SQL's usual names are taken; %s is under %s*",
            store.folder.path,
            fallback.prefix,
        )
        return fallback

    def name(self, namespace: str, name: str) -> str:
        """Return an object's qualified SQL name."""
        return f"{self.prefix}{namespace}.{name}"

    def is_taken(self) -> bool:
        """Return whether any of the namespaces exists but is not owned by this warehouse."""
        catalog = self.spark.catalog
        namespaces = (self.prefix + name for name in NAMESPACES)
        existing = filter(catalog.databaseExists, namespaces)
        return any(
            catalog.getDatabase(n).description != self.store.folder.path
            for n in existing
        )

    def publish(self) -> Catalog:
        """Create any missing objects and expose the warehouse's latest version. Idempotent.

        Usually this only adds partitions and updates the pointer view. The views are recreated, and
        hot keys recounted, if the adopted history has changed, the facts have doubled in size since
        the views were created, or the station dimension has become too large to broadcast.
        """
        if self.is_taken():
            raise ValueError(
                f"a namespace with prefix {self.prefix!r} belongs to something else"
            )
        if not self.store.folder.exists(_PREFIX_MARKER + self.prefix):
            self.store.folder.create_text(_PREFIX_MARKER + self.prefix, "")

        version, baseline_bytes = self._last_published()
        previous = self.store.snapshot(version)
        current = self.store.snapshot()
        fact_bytes = estimate_size_bytes(_scan_fact_files(current))
        is_similar = (
            version
            and previous.adopted == current.adopted
            and fact_bytes <= 2 * baseline_bytes
        )
        if is_similar and (
            _can_broadcast_stations(current) or not _can_broadcast_stations(previous)
        ):
            self._add_partitions(previous, current)
        else:
            self._create_tables(current)
            self._add_partitions(previous, current)
            self._point_at(current, progress=(0, 0))
            get_hot_groups = _make_hot_key_lookup(current)
            for table in _PUBLIC_TABLE_NAMESPACES:
                self._create_view(
                    self._view(table),
                    self._current_rows(table, current, get_hot_groups),
                )
            self._create_view(self.name(*MART), self._mart(current, get_hot_groups))
            baseline_bytes = fact_bytes
        self._point_at(current, progress=(current.version, baseline_bytes))
        self._drop_partitions(previous, current)
        return self

    def describe(self) -> DataFrame:
        """Return the column and row counts of the five table views and the mart."""
        counts = []
        for namespace, name in [
            *((ns, table.name) for table, ns in _PUBLIC_TABLE_NAMESPACES.items()),
            MART,
        ]:
            df = self.spark.table(self.name(namespace, name))
            counts.append(
                df.agg(
                    F.lit(namespace).alias("schema_name"),
                    F.lit(name).alias("object_name"),
                    F.lit(len(df.columns)).alias("column_count"),
                    F.count("*").alias("row_count"),
                )
            )
        return reduce(DataFrame.union, counts)

    def _view(self, table: Table) -> str:
        return self.name(_STORED_TABLE_NAMESPACES[table], table.name)

    def _last_published(self) -> tuple[int, int]:
        """Return the last fully published version and the fact table's size at view creation."""
        if not self.spark.catalog.tableExists(self._pointer):
            return 0, 0
        return json.loads(self.spark.catalog.getTable(self._pointer).description)

    def _create_tables(self, current: Snapshot) -> None:
        folder = self.store.folder
        for namespace in NAMESPACES:
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}{namespace}"
                f" COMMENT {_quote_sql_string(folder.path)}"
                f" LOCATION {_quote_sql_string(f'{folder.path}/_namespaces/{namespace}')}"
            )
        for table in _STORED_TABLE_NAMESPACES:
            ddl_prefix = f"CREATE TABLE IF NOT EXISTS {self._view(table)}"
            folder.make_folder(table.name)
            self.spark.sql(
                f"{ddl_prefix}_versions ({table.schema}, {VERSION_COLUMN} int) USING parquet"
                f" PARTITIONED BY ({VERSION_COLUMN}) LOCATION {_quote_sql_string(self.store.table_path(table))}"
            )
            if path := current.adopted.get(table.name):
                self.spark.sql(
                    f"{ddl_prefix}_adopted ({table.schema}) USING parquet LOCATION {_quote_sql_string(path)}"
                )

    def _add_partitions(self, previous: Snapshot, current: Snapshot) -> None:
        for table in _STORED_TABLE_NAMESPACES:
            if new_specs := " ".join(
                _get_partition_specs(table, current)
                - _get_partition_specs(table, previous)
            ):
                name = f"{self._view(table)}_versions"
                self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {new_specs}")

    def _drop_partitions(self, previous: Snapshot, current: Snapshot) -> None:
        """Drop obsolete version partitions. The tables are external, so no files are deleted."""
        for table in _STORED_TABLE_NAMESPACES:
            if stale_specs := ", ".join(
                _get_partition_specs(table, previous)
                - _get_partition_specs(table, current)
            ):
                self.spark.sql(
                    f"ALTER TABLE {self._view(table)}_versions DROP IF EXISTS {stale_specs}"
                )

    def _create_view(self, name: str, query: str, comment: str = "") -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT {_quote_sql_string(comment)} AS {query}"
        )

    def _point_at(self, current: Snapshot, progress: tuple[int, int]) -> None:
        empty_sentinel = current.version + 1
        min_versions = [
            f"{min(current.folders(t), default=empty_sentinel)} AS {t.name}"
            for t in _STORED_TABLE_NAMESPACES
        ]
        query = f"SELECT {current.version} AS newest, {', '.join(min_versions)}"
        self._create_view(self._pointer, query, json.dumps(progress))

    def _published_rows(self, table: Table, current: Snapshot) -> str:
        query = f"SELECT * FROM {self._view(table)}_versions"
        if table.name in current.adopted:
            query += f" UNION ALL SELECT *, {ADOPTED_VERSION} FROM {self._view(table)}_adopted"
        return f"""(
            SELECT * FROM ({query})
            WHERE {VERSION_COLUMN} >= (SELECT {table.name} FROM {self._pointer})
              AND {VERSION_COLUMN} <= (SELECT newest FROM {self._pointer}))"""

    def _current_rows(
        self, table: Table, current: Snapshot, get_hot_groups: HotKeyLookup
    ) -> str:
        columns = ", ".join(
            column for column in table.columns if column not in STATION_LINEAGE
        )
        query = (
            f"SELECT {columns} FROM {self._published_rows(table, current)} AS stored"
        )
        if table.retired is None:
            return query
        # The replay table may grow to include every audited run before the view is next recreated.
        run_dfs = map(current.read, (table.retired, AUDIT))
        skip_salting = table.spread_by is None or all(map(fits_broadcast, run_dfs))
        hot_groups = None if skip_salting else get_hot_groups(table, "run_id")
        replays_sql = self._published_rows(table.retired, current)
        join_clause = _build_join_clause(
            replays_sql, "replay", "run_id", hot_groups, table.spread_by, VERSION_COLUMN
        )
        return f"{query} LEFT ANTI {join_clause} AND stored.{VERSION_COLUMN} < replay.{VERSION_COLUMN}"

    def _join(
        self,
        current: Snapshot,
        get_hot_groups: HotKeyLookup,
        table: Table,
        join_key: str,
        salt_col: str,
        *columns: str,
    ) -> tuple[str, str]:
        """Return the hint and clause that join a table to the facts, salting large skewed joins."""
        facts = _scan_fact_files(current)
        lookup_df = current.read(table).select(join_key, *columns)
        if fits_broadcast(lookup_df):
            # Weather grows by one row per run, so let Spark choose its join strategy per query.
            strategy = "BROADCAST" if table is STATIONS else None
            hot_groups = None
        else:
            strategy = "SHUFFLE_HASH" if fits_hash_join(facts, lookup_df) else "MERGE"
            hot_groups = get_hot_groups(FACTS, join_key)
        hint = f"/*+ {strategy}({table.name}) */" if strategy else ""
        return hint, _build_join_clause(
            self._view(table), table.name, join_key, hot_groups, salt_col, *columns
        )

    def _mart(self, current: Snapshot, get_hot_groups: HotKeyLookup) -> str:
        thresholds = (
            f"(SELECT {c} FROM {self._view(HEALTH_CONFIG)})" for c in THRESHOLD_COLUMNS
        )
        station_hint, station_join = self._join(
            current,
            get_hot_groups,
            STATIONS,
            "station_id",
            "run_id",
            *STATION_ATTRIBUTES,
        )
        weather_hint, weather_join = self._join(
            current, get_hot_groups, WEATHER, "run_id", "station_id", *WEATHER_MEASURES
        )
        # Classify health before joining, so a query on it shuffles one column, not its five inputs.
        return f"""
            SELECT {station_hint} {weather_hint} {", ".join(STORED_COLUMNS)},
                   health_status, {FILL_RATIO_SQL} AS bike_fill_ratio
            FROM (SELECT *, {health_status_sql(*thresholds)} AS health_status FROM {self._view(FACTS)})
            {station_join}
            LEFT {weather_join}"""
