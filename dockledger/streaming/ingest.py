"""Streaming ingestion jobs that land captures and load runs as they arrive.

A batch may contain any number of runs and is processed in one pass. Results are independent of
batch boundaries, as long as runs arrive in capture order.
"""

from pyspark.sql import DataFrame

from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.operators import quality
from dockledger.operators.joins import join_lookup, filter_history_by_runs
from dockledger.operators.mart import classify_health
from dockledger.operators.merging import enrich_with_stations_as_of_run
from dockledger.operators.validation import filter_staged_runs
from dockledger.session import materialize
from dockledger.sources.store import Transaction
from dockledger.sources.tables import StagedRuns
from dockledger.streaming.base import StreamingJob
from dockledger.zones import reports
from dockledger.zones.raw import RawZone
from dockledger.zones.warehouse import WarehouseLoad, Warehouse
from dockledger.zones.warehouse_tables import STATIONS
from dockledger.zones.workspace import Workspace, get_run_progress


class CaptureLandingJob(StreamingJob):
    """Lands a stream of captures in a raw zone. Duplicate captures are ignored."""

    name = "capture_landing"

    def __init__(self, raw_zone: RawZone) -> None:
        super().__init__(raw_zone.store)

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        RawZone.land_into(txn, batch_df)


class IncrementalLoadJob(StreamingJob):
    """Loads staged runs into a warehouse as their header rows arrive.

    All batches form one logical load, so the result is the same as loading the runs together.
    """

    name = "incremental_loads"

    def __init__(self, warehouse: Warehouse, staged: StagedRuns) -> None:
        super().__init__(warehouse.store)
        self.staged = staged

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        WarehouseLoad(
            txn, filter_staged_runs(self.staged, batch_df), load_name=self.name
        ).add_all()


class RunPipelineJob(StreamingJob):
    """Stages, loads, checks and exports each run of a workspace's raw zone as its manifest arrives.

    Each run is checked against the station dimension as of the end of that run's own load.
    """

    name = "landed_runs"
    _LOADED_ONTO = f"{name} loaded onto"

    def __init__(self, workspace: Workspace, area: ServiceArea = DEFAULT_AREA) -> None:
        super().__init__(workspace.reports)
        self.workspace = workspace
        self.area = area

    def apply(self, batch_df: DataFrame, txn: Transaction) -> None:
        warehouse = self.workspace.warehouse
        staged = self.workspace.staging.stage(
            filter_history_by_runs(self.workspace.raw.files, batch_df), batch_df
        )

        # The warehouse is committed before the reports. If the job stops in between, the batch is
        # replayed: the load is then skipped, and the checks start from the same dimension version.
        batch_id = txn.marks[self.name]
        load = WarehouseLoad(warehouse.store.draft(), staged)
        snapshot = load.before
        if not self.is_published(batch_id, snapshot):
            load.draft.mark(self.name, batch_id).mark(
                self._LOADED_ONTO, load.before.version
            )
            snapshot = load.add_all().draft.publish()
        previous_stations = warehouse.store.snapshot(
            snapshot.marks[self._LOADED_ONTO]
        ).read(STATIONS)

        accepted = load.accepted
        capture_times = accepted.runs.select("run_id", "captured_at")
        facts = join_lookup(
            accepted.status, capture_times, "run_id", spread_by="station_id"
        )
        enriched_facts = enrich_with_stations_as_of_run(
            facts, accepted.stations, previous_stations
        )
        flagged_facts = quality.flag_fact_violations(
            classify_health(enriched_facts, warehouse.thresholds()), self.area
        )
        progress = get_run_progress(not_staged=batch_df, rejected=load.verdicts)
        reports.report_runs(txn, progress, materialize(flagged_facts))
