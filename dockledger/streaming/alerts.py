"""Exactly-once alerts for persistently constrained stations and failed data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.clock import seconds_between
from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.functions.health import HEALTHY, is_constrained
from dockledger.operators import quality
from dockledger.operators.joins import filter_history_by_runs, filter_known_stations
from dockledger.operators.mart import classify_health, enrich_with_stations
from dockledger.operators.ordered import (
    OrderedGroups,
    lead_struct,
    last_non_null,
    lag_struct,
)
from dockledger.session import materialize
from dockledger.sources.store import Transaction, Store
from dockledger.sources.tables import FACT_ORDER, Table
from dockledger.streaming.base import StreamingJob
from dockledger.streaming.health import StationStreamingJob

ALERT_AFTER_SECONDS = 7200

_EPISODE_SCHEMA = {"station_id": "string", "constrained_since": "timestamp"}
_FACT_SCHEMA = {
    "snapshot_at": "timestamp",
    "run_id": "string",
    "health_status": "string",
}
OPEN_EPISODES = Table("open_spells", _EPISODE_SCHEMA | _FACT_SCHEMA)
RAISED_ALERTS = Table("raised_alerts", _EPISODE_SCHEMA | _FACT_SCHEMA)
CLEARED_ALERTS = Table("cleared_alerts", _EPISODE_SCHEMA | {"snapshot_at": "timestamp"})

QUALITY_ALERTS = Table(
    "quality_alerts",
    {
        "run_id": "string",
        "check_name": "string",
        "loaded_at": "timestamp",
        "source_mode": "string",
        "observed": "double",
        "expectation": "string",
    },
    retired=Table("rechecked_runs", {"run_id": "string"}),
)


class ConstraintAlerts(StationStreamingJob):
    """Raises an alert once a station has been constrained for two hours, and clears it on recovery.

    Batches must arrive in event-time order. The last fact of each open episode is stored and
    prepended to the next batch, which is then processed like any fact history. A stateful function
    keyed by station would have to process all of a hot station's facts in one task.
    """

    name = "constraint_alerts"

    def transform(self, facts: DataFrame) -> DataFrame:
        return classify_health(facts, self.thresholds).select(
            "station_id", *FACT_ORDER, "health_status"
        )

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        open_episodes = txn.base.read(OPEN_EPISODES).withColumnRenamed(
            "constrained_since", "open_since"
        )
        facts = open_episodes.unionByName(batch_df, allowMissingColumns=True)

        was_constrained = F.coalesce(
            F.col("before.health_status") != HEALTHY, F.lit(False)
        )
        episode_start = F.when(
            is_constrained() & ~was_constrained, F.coalesce("open_since", "snapshot_at")
        )
        is_alert_due, was_alert_due = (
            seconds_between("constrained_since", time_col) >= ALERT_AFTER_SECONDS
            for time_col in ("snapshot_at", "before.snapshot_at")
        )
        raises_alert = (
            is_constrained() & was_constrained & is_alert_due & ~was_alert_due
        )
        clears_alert = ~is_constrained() & was_constrained & was_alert_due
        stays_open = is_constrained() & F.col("after").isNull()
        episode_events = (
            OrderedGroups.of(facts, ["station_id"], FACT_ORDER)
            .annotate(
                before=lag_struct("snapshot_at", "health_status"),
                after=lead_struct("run_id"),
            )
            .annotate(constrained_since=last_non_null(episode_start))
            .rows()
            .where(raises_alert | clears_alert | stays_open)
        )
        events = materialize(filter_known_stations(episode_events, self.stations))
        txn.append(RAISED_ALERTS, events.where(raises_alert))
        txn.append(CLEARED_ALERTS, events.where(clears_alert))
        txn.overwrite(OPEN_EPISODES, events.where(stays_open))

    def read(self) -> DataFrame:
        """Return all raised alerts. ``cleared_at`` is null for those that are still active."""
        snapshot = self.store.snapshot()
        cleared_alerts = snapshot.read(CLEARED_ALERTS).withColumnRenamed(
            "snapshot_at", "cleared_at"
        )
        return (
            snapshot.read(RAISED_ALERTS)
            .join(cleared_alerts, list(_EPISODE_SCHEMA), "left")
            .select(
                "station_id",
                F.col("snapshot_at").alias("raised_at"),
                F.col("run_id").alias("raised_run_id"),
                "health_status",
                "constrained_since",
                "cleared_at",
            )
        )


class QualityAlertsJob(StreamingJob):
    """Checks each run when its audit row arrives, and stores an alert per failed check.

    A replay produces a new audit row, and its alerts replace those of the earlier load.
    """

    name = "quality_alerts"

    def __init__(
        self,
        store: Store,
        facts: DataFrame,
        stations: DataFrame,
        area: ServiceArea = DEFAULT_AREA,
    ) -> None:
        super().__init__(store)
        self.facts = facts
        self.stations = stations
        self.area = area

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        def flag_violations(facts: DataFrame) -> DataFrame:
            return quality.flag_fact_violations(
                enrich_with_stations(facts, self.stations, keep_orphans=True), self.area
            )

        flagged_facts = filter_history_by_runs(
            self.facts, batch_df, spread_by="station_id", prepare=flag_violations
        )
        check_results = quality.build_audited_check_results(flagged_facts, batch_df)
        txn.retire(batch_df, [QUALITY_ALERTS])
        txn.append(QUALITY_ALERTS, check_results.where(~F.col("passed")))
