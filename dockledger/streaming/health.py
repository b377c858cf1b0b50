"""Streaming health tables whose results do not depend on the arrival order of facts.

Late facts are always counted, so there is no watermark. The per-station table is a stateful
aggregation in Spark's state store. The other tables grow with history, so their state would be
unbounded without a watermark. Instead, they merge each micro-batch with the stored rows that
have matching keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.clock import epoch_hour, hour_start
from dockledger.functions.health import (
    DEFAULT_THRESHOLDS,
    STATUSES,
    Thresholds,
    disabled_assets,
    has_status,
    is_constrained,
)
from dockledger.operators.joins import join_back, build_key_range_filter
from dockledger.operators.mart import (
    classify_health,
    enrich_with_stations,
    with_stations,
)
from dockledger.session import materialize
from dockledger.sources.store import Transaction, Store
from dockledger.sources.tables import FACT_ORDER, WEATHER_MEASURES, Table
from dockledger.streaming.base import StreamingJob


def _define_keyed_table(
    name: str, lookup_column: str, key: dict[str, str], values: dict[str, str]
) -> Table:
    """Define a table that is upserted by key and looked up by the time-ordered ``lookup_column``."""
    tombstone_table = Table(f"{name}_updated", key, looked_up_by=lookup_column)
    return Table(
        name, key | values, retired=tombstone_table, looked_up_by=lookup_column
    )


CURRENT_HEALTH = Table(
    "current_health",
    {
        "station_id": "string",
        "station_name": "string",
        "run_id": "string",
        "snapshot_at": "timestamp",
        "bikes_available": "int",
        "docks_available": "int",
        "disabled_assets": "bigint",
        "health_status": "string",
        "facts_seen": "bigint",
    },
)
HOURLY_HEALTH = _define_keyed_table(
    "hourly_health",
    "window_start",
    {"window_start": "timestamp", "region_id": "string"},
    dict.fromkeys(("facts", *STATUSES, "bikes"), "bigint"),
)
STATION_REPORTS = _define_keyed_table(
    "station_reports",
    "last_reported_at",
    {"station_id": "string", "last_reported_at": "timestamp"},
    {
        "first_run_id": "string",
        "first_snapshot_at": "timestamp",
        "last_snapshot_at": "timestamp",
        "sightings": "bigint",
        "bikes_available": "int",
        "docks_available": "int",
    },
)
RUN_CONDITIONS = _define_keyed_table(
    "run_conditions",
    "run_id",
    {"run_id": "string"},
    {
        "snapshot_at": "timestamp",
        "stations": "bigint",
        "constrained": "bigint",
        "has_weather": "boolean",
        **dict.fromkeys(WEATHER_MEASURES, "double"),
    },
)


def _upsert_aggregates(
    txn: Transaction, table: Table, rows: DataFrame, agg_exprs: dict[str, Column]
) -> None:
    """Aggregate new rows with the stored rows that have matching keys, and upsert the results.

    Most keys are new, so the aggregated batch is appended directly. Only rows within the stored
    key ranges are looked up, and only those that match are written a second time.
    """
    key_columns = table.retired.columns

    def combined(df: DataFrame, **extra_aggs: Column) -> DataFrame:
        agg_columns = (
            expr.alias(name) for name, expr in (agg_exprs | extra_aggs).items()
        )
        return df.groupBy(*key_columns).agg(*agg_columns)

    txn.append(table, combined(table.conform(rows)))
    if txn.base.has(table):
        appended_df = txn.read_back().read(table, after=txn.base.version)
        stored_in_range_df = txn.base.read(
            table, keys=build_key_range_filter(appended_df, table.looked_up_by)
        )
        candidates_df = materialize(
            appended_df.where(
                build_key_range_filter(stored_in_range_df, table.looked_up_by)
            )
        )
        matched_df = materialize(
            join_back(
                stored_in_range_df,
                candidates_df.select(*key_columns),
                key_columns,
                "left_semi",
            )
        )
        merged_df = combined(
            candidates_df.unionByName(matched_df), is_in_both=F.count("*") > 1
        )
        txn.append(table.retired, matched_df).append(
            table, merged_df.where("is_in_both")
        )


class StationStreamingJob(StreamingJob):
    """Base class for jobs that classify facts and join them to a static station dimension."""

    def __init__(
        self,
        store: Store,
        stations: DataFrame,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
    ) -> None:
        super().__init__(store)
        self.stations = stations
        self.thresholds = thresholds


class CurrentHealth(StationStreamingJob):
    """Track each station's latest health. Late or replayed snapshots never overwrite newer ones.

    Nearly every micro-batch contains every station, so the upsert rewrites the whole table.
    """

    name = "current_health"
    output_mode = "update"

    def transform(self, facts: DataFrame) -> DataFrame:
        fact_struct = F.struct(
            *FACT_ORDER,
            "bikes_available",
            "docks_available",
            disabled_assets().alias("disabled_assets"),
            "health_status",
        )
        return (
            classify_health(facts, self.thresholds)
            .groupBy("station_id")
            .agg(F.max(fact_struct).alias("last"), F.count("*").alias("facts_seen"))
            .select("station_id", "last.*", "facts_seen")
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        updated_df = CURRENT_HEALTH.conform(
            with_stations(materialize(batch_df), self.stations)
        )
        unchanged_df = txn.base.read(CURRENT_HEALTH).join(
            updated_df, "station_id", "left_anti"
        )
        txn.overwrite(CURRENT_HEALTH, updated_df.unionByName(unchanged_df))

    def read(self) -> DataFrame:
        """Return one row for each station with at least one fact."""
        return self.store.read(CURRENT_HEALTH)


class HourlyHealth(StationStreamingJob):
    """Aggregate health counts by hour and region. Late facts update their hour regardless of age."""

    name = "hourly_health"

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        measures = {
            "facts": F.lit(1),
            **{status: has_status(status).cast("int") for status in STATUSES},
            "bikes": F.col("bikes_available"),
        }
        enriched_df = enrich_with_stations(
            classify_health(batch_df, self.thresholds), self.stations
        ).withColumns(
            {"window_start": hour_start(epoch_hour("snapshot_at")), **measures}
        )
        _upsert_aggregates(
            txn, HOURLY_HEALTH, enriched_df, {name: F.sum(name) for name in measures}
        )

    def read(self) -> DataFrame:
        """Return the running counts and average available bikes for each hour and region."""
        hourly_df = self.store.read(HOURLY_HEALTH)
        return hourly_df.withColumn("avg_bikes", F.col("bikes") / F.col("facts")).drop(
            "bikes"
        )


class DistinctReports(StreamingJob):
    """Deduplicate station reports, which the feed repeats until the station sends a new one."""

    name = "distinct_reports"

    def transform(self, facts: DataFrame) -> DataFrame:
        reports_df = facts.where(F.col("last_reported_at").isNotNull()).withColumns(
            {
                "first_run_id": F.col("run_id"),
                "first_snapshot_at": F.col("snapshot_at"),
                "last_snapshot_at": F.col("snapshot_at"),
                "sightings": F.lit(1),
            }
        )
        return STATION_REPORTS.conform(reports_df)

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        first_seen_columns = (
            "first_snapshot_at",
            "first_run_id",
            "bikes_available",
            "docks_available",
        )
        first_seen = F.min(F.struct(*first_seen_columns))
        agg_exprs = {
            **{name: first_seen[name] for name in first_seen_columns},
            "last_snapshot_at": F.max("last_snapshot_at"),
            "sightings": F.sum("sightings"),
        }
        _upsert_aggregates(txn, STATION_REPORTS, batch_df, agg_exprs)

    def read(self) -> DataFrame:
        """Return the distinct reports, each with its first occurrence and occurrence count."""
        return self.store.read(STATION_REPORTS)


class RunConditions(StationStreamingJob):
    """Build one summary per run from the fact and weather streams.

    Whichever side arrives first is stored in the table and merged with the other later. A
    stream-stream join would have to keep every fact in state indefinitely.
    """

    name = "run_conditions"

    def transform(self, facts: DataFrame, weather: DataFrame) -> DataFrame:
        facts = classify_health(facts, self.thresholds).select(
            "run_id",
            "station_id",
            "snapshot_at",
            is_constrained().cast("int").alias("constrained"),
        )
        return facts.unionByName(
            weather.select("run_id", *WEATHER_MEASURES), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        is_weather = F.col("station_id").isNull()
        enriched_df = (
            enrich_with_stations(batch_df, self.stations, keep_orphans=True)
            .where(is_weather | F.col("is_known"))
            .withColumns(
                {"stations": (~is_weather).cast("int"), "has_weather": is_weather}
            )
        )
        agg_exprs = {
            **{name: F.sum(name) for name in ("stations", "constrained")},
            **{
                name: F.max(name)
                for name in ("snapshot_at", "has_weather", *WEATHER_MEASURES)
            },
        }
        _upsert_aggregates(txn, RUN_CONDITIONS, enriched_df, agg_exprs)

    def read(self) -> DataFrame:
        """Return the summaries of runs with at least one fact."""
        return self.store.read(RUN_CONDITIONS).where(F.col("stations") > 0)
