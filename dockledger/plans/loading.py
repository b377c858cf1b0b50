"""Jobs that create, load and rebuild the warehouse.

The warehouse is stored in the job's workspace. If empty, it is seeded from the data folder's history.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.functions.health import ThresholdOverrides, Thresholds
from dockledger.operators import history, merging, validation
from dockledger.operators.joins import join_lookup
from dockledger.operators.sampling import DEFAULT_STATION_LIMIT
from dockledger.plans.commands import publish_run
from dockledger.session import materialize
from dockledger.sources.data_folder import DataFolder
from dockledger.sources.document_folder import read_captures
from dockledger.sources.exports import Export
from dockledger.sources.tables import Table
from dockledger.zones import samples
from dockledger.zones.reading import open_data
from dockledger.zones.totals import RunningTotals
from dockledger.zones.warehouse import Warehouse
from dockledger.zones.warehouse_tables import (
    AUDIT,
    FACTS,
    HISTORY_TABLES,
    STATION_OBSERVATIONS,
    STATION_VERSIONS,
    STATIONS,
    WEATHER,
)
from dockledger.zones.workspace import Workspace


def _open_warehouse(
    data: DataFolder,
    work_dir: str | None,
    required_tables: Sequence[Table] = HISTORY_TABLES,
) -> Warehouse:
    """Open the warehouse, seeding all history if persistent or ``required_tables`` if temporary."""
    return Workspace(data.spark, work_dir).warehouse.create(
        data, HISTORY_TABLES if work_dir else required_tables
    )


def snapshot_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: Thresholds | ThresholdOverrides | None = None,
    run_id: str | None = None,
    documents_dir: str | None = None,
    area: ServiceArea = DEFAULT_AREA,
    sample_dir: str | None = None,
    namespace_prefix: str | None = None,
    new_only: bool = False,
) -> DataFrame:
    """Run the full pipeline on the captured runs, from landing to publishing reports.

    Returns one row per run (or only ``run_id``, if set) with its outcome: ``not_landed``,
    ``not_staged``, ``rejected``, ``failed_checks`` or ``exported``. Any ``thresholds`` passed are
    persisted and apply to later calls. The job is safe to retry after an interruption at any point.
    Previously processed runs are replayed unless ``new_only`` is set. If ``run_id`` is set and that
    run passes, its reports also overwrite ``exports/latest_run``.

    Set ``documents_dir`` to read runs from ``<run>/<source>.json`` files under that folder, or
    ``sample_dir`` to read them from a stored sample. If ``work_dir`` is set, the warehouse is
    registered in the SQL namespaces ``core``, ``audit`` and ``marts``, with the optional
    ``namespace_prefix`` prepended.
    """
    data = open_data(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    workspace.raw.begin_with(data)
    workspace.warehouse.create(data)
    if thresholds:
        workspace.warehouse.set_thresholds(thresholds)
    if work_dir:
        workspace.warehouse.serve_sql(namespace_prefix)
    if sample_dir:
        captures = samples.read_captures(Export(spark, sample_dir))
    else:
        captures = (
            read_captures(spark, documents_dir) if documents_dir else data.captures
        )
    pending_captures = workspace.unprocessed(captures) if new_only else captures
    outcomes = workspace.process_captures(pending_captures, run_id, area)
    if run_id is not None and not outcomes.where("outcome = 'exported'").isEmpty():
        publish_run(spark, workspace.folder, workspace.folder, run_id, area=area)
    return outcomes


def offline_sample_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the sample and run the full pipeline with it as the only input.

    This demo needs no live feeds or warehouse history. Returns one row per sampled run with its
    outcome and, if it was loaded, the source mode and station row count from the audit table.
    """
    data = open_data(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    samples.refresh(
        workspace.sample, data.raw_files, data.manifests, DEFAULT_STATION_LIMIT
    )
    outcomes = workspace.process_captures(samples.read_captures(workspace.sample))
    leading_cols = ["run_id", "outcome", "failed_checks", "source_mode", "station_rows"]
    audit = workspace.warehouse.store.read(AUDIT).select(
        "run_id", "source_mode", "station_rows"
    )
    return outcomes.join(audit, "run_id", "left").select(
        *leading_cols, *outcomes.drop(*leading_cols).columns
    )


def initialize_warehouse(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    namespace_prefix: str = "",
) -> DataFrame:
    """Create the warehouse, copy in the existing history and register it in the SQL catalog.

    Creation is idempotent and runs both before and after the copy. Returns a summary of the columns
    and rows in the five tables and the health view, which reflect all later loads and threshold
    changes. Without a ``work_dir``, namespaces default to a unique prefix so that a trial run does
    not affect real ones.
    """
    warehouse = Workspace(spark, work_dir).warehouse
    prefix = namespace_prefix or ("" if work_dir else f"trial_{uuid.uuid4().hex[:12]}_")
    for seed_data in (None, open_data(spark, data_dir)):
        with warehouse.one_change_for_sql():
            warehouse.create(seed_data).copy_in_history()
        catalog = warehouse.serve_sql(prefix)
    return catalog.describe()


def load_staged_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    new_only: bool = False,
) -> DataFrame:
    """Atomically load the valid staged runs into all four warehouse tables.

    Returns one row per staged or audited run, marked ``inserted``, ``replaced``, ``rejected`` or
    ``untouched``, with its audit row and fact count after the load. A rejected replay leaves the
    run's existing rows intact. If ``new_only`` is set, previously loaded runs are skipped.
    """
    data = open_data(spark, data_dir)
    warehouse = _open_warehouse(data, work_dir)
    staged = data.staged
    if new_only:
        new_runs = staged.runs.join(warehouse.store.read(AUDIT), "run_id", "left_anti")
        staged = validation.filter_staged_runs(staged, materialize(new_runs))
    load_result = warehouse.load(staged)
    snapshot = warehouse.snapshot()
    return merging.build_load_report(
        load_result.verdicts,
        load_result.before.read(AUDIT),
        snapshot.read(AUDIT),
        snapshot.read(FACTS),
    )


def upsert_stations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the staged runs and report the changes to the station dimension.

    Each station is ``inserted``, ``updated``, ``refreshed`` (listed but unchanged) or ``retained``
    (not in any accepted run). The latest record takes precedence; first-seen values are preserved.
    """
    data = open_data(spark, data_dir)
    warehouse = _open_warehouse(data, work_dir, [STATIONS])
    load_result = warehouse.load(data.staged)
    return merging.classify_station_changes(
        load_result.before.read(STATIONS),
        warehouse.store.read(STATIONS),
        load_result.accepted.stations,
    )


def replace_run_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the staged runs and return the updated status fact table.

    Each accepted run is overwritten with its staged rows, so a station missing from a replay is
    deleted from that run. Other runs are unchanged.
    """
    data = open_data(spark, data_dir)
    warehouse = _open_warehouse(data, work_dir, [FACTS])
    warehouse.load(data.staged)
    return warehouse.store.read(FACTS)


def replace_run_weather(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the staged runs and return the updated weather table.

    Each accepted run's row is fully overwritten, even if the new values are null. No weather is
    loaded for a run rejected for any reason.
    """
    data = open_data(spark, data_dir)
    warehouse = _open_warehouse(data, work_dir, [WEATHER])
    warehouse.load(data.staged)
    return warehouse.store.read(WEATHER)


def rebuild_warehouse_from_raw(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Rebuild the warehouse from the raw files alone.

    Use this after the parsing rules change or if the warehouse may be corrupt. Only runs that pass
    checksum verification are loaded; the rest are recorded with a reason. Returns the rebuilt
    health mart.
    """
    data = open_data(spark, data_dir)
    warehouse = Workspace(spark, work_dir).rebuild(data.raw_files, data.manifests)
    warehouse.set_thresholds(thresholds or data.thresholds)
    return warehouse.station_health()


def restate_thresholds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: Thresholds | ThresholdOverrides = Thresholds(low_bikes=5, low_docks=2),
) -> DataFrame:
    """Persist new thresholds and report their impact on historical health statuses.

    Returns fact and station counts per day, old status and new status. Facts are not rewritten.
    """
    data = open_data(spark, data_dir)
    warehouse = _open_warehouse(data, work_dir, [STATIONS, FACTS])
    old_thresholds = warehouse.thresholds()
    warehouse.set_thresholds(thresholds)
    snapshot = warehouse.snapshot()
    return history.compute_health_restatement(
        snapshot.read(FACTS),
        snapshot.read(STATIONS),
        old_thresholds,
        warehouse.thresholds(),
    )


def station_attribute_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, location and capacity.

    The station dimension holds only current values. This job writes one row per station version,
    valid until the next version starts, from the valid staged runs of this and all earlier calls.
    Observations are also persisted, so a late or replayed run can still split or correct a version.
    """
    _, accepted = validation.validate_and_conform(open_data(spark, data_dir).staged)
    draft = Workspace(spark, work_dir).store("station_versions").draft()
    incoming_rows = materialize(STATION_OBSERVATIONS.conform(accepted.stations))
    existing_rows = draft.base.read(STATION_OBSERVATIONS)
    incoming_run_ids = accepted.runs.select("run_id")
    retained_rows = join_lookup(
        existing_rows, incoming_run_ids, "run_id", "left_anti", spread_by="station_id"
    )
    draft.upsert(STATION_OBSERVATIONS, incoming_rows)
    draft.overwrite(
        STATION_VERSIONS,
        merging.build_attribute_history(retained_rows.union(incoming_rows)),
    )
    return draft.publish().read(STATION_VERSIONS)


def incremental_constraint_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the staged runs and incrementally update the constraint history.

    The result matches running ``constraint_history`` after the load, but is computed from persisted
    running totals by adding new facts and subtracting replaced ones.
    """
    data = open_data(spark, data_dir)
    warehouse = _open_warehouse(data, work_dir, [STATIONS, FACTS])
    totals = RunningTotals(spark, Workspace(spark, work_dir).path("totals"))
    totals.refresh(warehouse)
    warehouse.load(data.staged)
    totals.refresh(warehouse)
    return history.constraint_history(totals.read(), warehouse.store.read(STATIONS))
