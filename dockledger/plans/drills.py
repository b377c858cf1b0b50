"""Drills that test an operational procedure on real data and report the state after each phase.

Run them to verify a new cluster, file system or release before running the procedure in production.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.health import STATUSES, ThresholdOverrides
from dockledger.operators import quality
from dockledger.operators.joins import union_by_name
from dockledger.operators.mart import THRESHOLD_COLUMNS, enrich_with_stations
from dockledger.operators.ordered import with_rank
from dockledger.operators.validation import filter_staged_runs
from dockledger.plans import commands, loading
from dockledger.session import materialize
from dockledger.sources.exports import Export
from dockledger.sources.files import data_files
from dockledger.sources.tables import StagedRuns
from dockledger.zones import reports
from dockledger.zones.catalog import MART, Catalog
from dockledger.zones.reading import open_data
from dockledger.zones.warehouse import WarehouseLoad, Warehouse
from dockledger.zones.warehouse_tables import (
    AUDIT,
    FACTS,
    HISTORY_TABLES,
    STATIONS,
    WEATHER,
)
from dockledger.zones.workspace import Workspace


def _compute_control_totals(phase: str, warehouse: Warehouse) -> DataFrame:
    total_exprs = {
        STATIONS: F.sum("capacity"),
        FACTS: F.sum("bikes_available"),
        WEATHER: F.count("temperature_c"),
        AUDIT: F.sum("status_rows"),
    }
    snapshot = warehouse.snapshot()
    table_totals = [
        snapshot.read(table).agg(
            F.lit(phase).alias("phase"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.coalesce(total_expr, F.lit(0)).alias("control_total"),
        )
        for table, total_expr in total_exprs.items()
    ]
    return union_by_name(*table_totals)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run a recovery drill: interrupt a load before it commits, retry it, then replay it.

    Returns each table's row count and control total after each phase. ``stopped`` must match the
    initial state, and ``replayed`` must match ``resumed``. Every attempt and every read reopens the
    warehouse from its directory, sharing no in-memory state.
    """
    data = open_data(spark, data_dir)
    root = Workspace(spark, work_dir).warehouse.create(data).store.folder.path

    uncommitted_draft = Warehouse(spark, root).store.draft()
    WarehouseLoad(uncommitted_draft, data.staged).add_stations_and_status()
    uncommitted_draft.write()
    totals = [_compute_control_totals("stopped", Warehouse(spark, root))]

    for phase in ("resumed", "replayed"):
        Warehouse(spark, root).load(data.staged)
        totals.append(_compute_control_totals(phase, Warehouse(spark, root)))
    return union_by_name(*totals)


def _split_into_batches(staged: StagedRuns, loads: int) -> list[StagedRuns]:
    ranked = materialize(with_rank(staged.runs, ["captured_at", "run_id"], "rank"))
    run_count = ranked.count()
    loads = min(loads, run_count)
    batches = (
        ranked.where(f"(rank - 1) * {loads} DIV {run_count} = {n}")
        for n in range(loads)
    )
    return [filter_staged_runs(staged, runs.drop("rank")) for runs in batches]


def _compute_compaction_stats(phase: str, warehouse: Warehouse) -> DataFrame:
    spark, storage_stats = warehouse.store.spark, []
    for table in HISTORY_TABLES:
        table_path = warehouse.store.table_path(table)
        df = spark.read.schema(table.schema).parquet(
            table_path, recursiveFileLookup=True
        )
        table_name = F.lit(table.name).alias("table_name")
        storage_stats.append(df.agg(table_name, F.count("*").alias("stored_rows")))
        storage_stats.append(
            data_files(spark, table_path).agg(
                table_name, F.count("*").alias("data_files")
            )
        )
    columns = ("phase", "row_count", "control_total", "data_files", "stored_rows")
    by_table = union_by_name(
        _compute_control_totals(phase, warehouse), *storage_stats
    ).groupBy("table_name")
    report = by_table.agg(*(F.max(column).alias(column) for column in columns))
    return materialize(report.select("phase", "table_name", *columns[1:]))


def compact_warehouse(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, loads: int = 8
) -> DataFrame:
    """Run a compaction drill: load staged runs in small batches, compact, replay the last batch.

    Returns each table's row count and control total after each phase, which must not change, along
    with its file count and physical row count, which compaction reduces.
    """
    data = open_data(spark, data_dir)
    warehouse = Workspace(spark, work_dir).warehouse.create(data)
    warehouse.copy_in_history()
    batches = _split_into_batches(data.staged, loads)
    load_name = f"drill {uuid.uuid4().hex}"

    for batch in batches:
        warehouse.load(batch, load_name)
    phase_stats = [_compute_compaction_stats("loaded", warehouse)]

    warehouse.compact()
    warehouse.store.remove_superseded()
    phase_stats.append(_compute_compaction_stats("compacted", warehouse))

    for batch in batches[-1:]:
        warehouse.load(batch, load_name)
    return union_by_name(*phase_stats, _compute_compaction_stats("replayed", warehouse))


def _query_catalog_state(phase: str, catalog: Catalog) -> DataFrame:
    config_table = catalog.name("core", "health_config")
    threshold_exprs = ", ".join(
        f"(SELECT {name} FROM {config_table}) AS {name}" for name in THRESHOLD_COLUMNS
    )
    # Compute the two distinct counts separately; together they would expand each fact to three rows.
    query = f"""
        SELECT :phase AS phase, health_status, facts, runs, stations, facts_with_temperature,
               {threshold_exprs},
               (SELECT count(*) FROM {catalog.name("core", FACTS.name)}) AS stored_facts,
               (SELECT count(*) FROM {catalog.name("audit", AUDIT.name)}) AS audit_rows
        FROM (SELECT explode(array{STATUSES}) AS health_status)
        LEFT JOIN (
            SELECT health_status, count(*) AS facts, count(DISTINCT run_id) AS runs,
                   count(temperature_c) AS facts_with_temperature
            FROM {catalog.name(*MART)} GROUP BY health_status
        ) USING (health_status)
        LEFT JOIN (
            SELECT health_status, count(station_id) AS stations
            FROM (SELECT DISTINCT health_status, station_id FROM {catalog.name(*MART)})
            GROUP BY health_status
        ) USING (health_status)"""
    return materialize(catalog.spark.sql(query, {"phase": phase}).fillna(0))


def query_warehouse_after_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run a drill showing that SQL users see every change immediately, without a manual refresh.

    Creates and loads the warehouse, reloads it with a dock threshold of 8, then sets the bike
    threshold to 5. After each phase, a SQL query counts mart rows by health status, stored facts
    and audit rows.
    """
    workspace = Workspace(spark, work_dir)
    prefix = f"trial_{uuid.uuid4().hex[:12]}_"
    catalog = Catalog(workspace.warehouse.store, prefix)
    dirs = (data_dir, workspace.folder)
    steps = {
        "created": lambda: loading.initialize_warehouse(spark, *dirs, prefix),
        "loaded": lambda: loading.snapshot_run_end_to_end(spark, *dirs),
        "replayed": lambda: loading.snapshot_run_end_to_end(
            spark, *dirs, ThresholdOverrides(low_docks=8)
        ),
        "restated": lambda: workspace.warehouse.set_thresholds(
            ThresholdOverrides(low_bikes=5)
        ),
    }
    results = []
    for phase, step in steps.items():
        step()
        results.append(_query_catalog_state(phase, catalog))
    return union_by_name(*results)


def _read_published_report(
    export: Export, number: int, run_id: str, failed_checks: str | None
) -> DataFrame:
    counts = [
        F.coalesce(F.col("health_breakdown")[s], F.lit(0)).alias(s) for s in STATUSES
    ]
    summary = export.read(reports.SUMMARIES).select("run_id", "station_count", *counts)
    summary_or_nulls = summary.agg(
        *(F.max(column).alias(column) for column in summary.columns)
    )
    attention_stations = export.read(reports.ATTENTION).fillna(
        "", ["run_id", "station_name"]
    )
    return (
        summary_or_nulls.join(attention_stations, "run_id", "left")
        .fillna(0, "queue_position")
        .select(
            F.lit(number).alias("call_number"),
            F.lit(run_id).alias("requested_run_id"),
            F.lit(failed_checks is None).alias("succeeded"),
            F.lit(failed_checks).cast("string").alias("failed_checks"),
            "*",
        )
        .withColumnRenamed("run_id", "published_run_id")
    )


def publish_named_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run a publishing drill with the two largest passing runs, then the largest failing run.

    Returns the contents of the export paths after each call, one row per listed station. The second
    run must overwrite the first, and the failed call must leave the reports unchanged.
    """
    data = open_data(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    flagged_facts = quality.flag_fact_violations(
        enrich_with_stations(data.facts, data.stations, keep_orphans=True)
    )
    gate_results = quality.evaluate_quality_gate(
        quality.compute_run_metrics(flagged_facts, data.audit)
    )
    runs = materialize(gate_results.select("run_id", "facts", "passed")).orderBy(
        F.desc("facts"), "run_id"
    )
    passing_runs = runs.where("passed").take(2)
    failing_runs = runs.where("NOT passed").take(1)

    export = workspace.export(reports.LATEST_RUN)
    results = [_read_published_report(export, 0, "", None).limit(0)]
    for call_number, run in [*enumerate(passing_runs, 1), *enumerate(failing_runs, 3)]:
        failed_checks = None
        try:
            commands.publish_run(spark, data_dir, workspace.folder, run.run_id)
        except quality.QualityError as error:
            failed_checks = error.failed_checks
        results.append(
            materialize(
                _read_published_report(export, call_number, run.run_id, failed_checks)
            )
        )
    return union_by_name(*results)
