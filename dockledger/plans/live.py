"""Structured Streaming jobs that incrementally update live tables.

Each call processes the source rows added since the last call with the same ``work_dir`` in several
micro-batches, then returns the table. The first call therefore backfills the table from history;
schedule further calls to keep it up to date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.functions.health import Thresholds
from dockledger.operators import landing
from dockledger.sources import tables
from dockledger.streaming import alerts, health, ingest
from dockledger.streaming.intake import process_new_rows
from dockledger.zones.reading import open_data
from dockledger.zones.reports import RUN_OUTCOMES
from dockledger.zones.warehouse_tables import FACTS, STATIONS
from dockledger.zones.workspace import Workspace


def stream_land_captures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest a stream of captures into the raw zone.

    Returns every file in the zone with its size, digest, source capture (if landed by this job)
    and number of conflicting captures.
    """
    data = open_data(spark, data_dir)
    raw_zone = Workspace(spark, work_dir).raw.begin_with(data)
    process_new_rows(ingest.CaptureLandingJob(raw_zone), data, tables.FEED_CAPTURES)
    return landing.build_file_inventory(raw_zone.files, raw_zone.refusals)


def stream_landed_runs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    area: ServiceArea = DEFAULT_AREA,
) -> DataFrame:
    """Stream the raw zone's manifests and process each new run through to reporting.

    The zone includes runs from the data folder and runs landed in the workspace. Returns one row
    per run with its outcome. Each run is checked against the station dimension as of its own load,
    so the result matches sequential processing.
    """
    data = open_data(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    workspace.raw.take_over(data)
    workspace.warehouse.create(data)
    job = ingest.RunPipelineJob(workspace, area)
    process_new_rows(job, open_data(spark, workspace.folder), tables.RAW_MANIFESTS)
    return workspace.reports.read(RUN_OUTCOMES).drop("status_rows")


def stream_incremental_loads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally load the warehouse from a stream of staged run headers.

    The final state matches a single batch load of all runs. Returns each station with its fact
    count, sum of available bikes and latest snapshot time.
    """
    data = open_data(spark, data_dir)
    warehouse = Workspace(spark, work_dir).warehouse.create(data)
    job = ingest.IncrementalLoadJob(warehouse, data.staged)
    process_new_rows(job, data, tables.STAGED_RUNS)

    snapshot = warehouse.snapshot()
    totals = (
        snapshot.read(FACTS)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("facts"),
            F.sum("bikes_available").alias("bikes_total"),
            F.max("snapshot_at").alias("latest_snapshot_at"),
        )
    )
    stations = tables.DIM_STATION.conform(snapshot.read(STATIONS))
    return stations.join(totals, "station_id", "left").fillna(
        0, ["facts", "bikes_total"]
    )


def stream_current_health(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Maintain each station's current health status from a stream of facts.

    Uses the latest snapshot regardless of arrival order. ``facts_seen`` counts all facts received.
    """
    data = open_data(spark, data_dir)
    store = Workspace(spark, work_dir).store(health.CurrentHealth.name)
    job = health.CurrentHealth(store, data.stations, thresholds or data.thresholds)
    process_new_rows(job, data, tables.FACT_STATUS)
    return job.read()


def stream_hourly_health(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Maintain hourly health counts per region from a stream of facts.

    There is no cutoff for late data: a fact arriving days late still counts in its event-time hour.
    """
    data = open_data(spark, data_dir)
    store = Workspace(spark, work_dir).store(health.HourlyHealth.name)
    job = health.HourlyHealth(store, data.stations, thresholds or data.thresholds)
    process_new_rows(job, data, tables.FACT_STATUS)
    return job.read()


def stream_distinct_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate a stream of facts to one row per station report.

    Feeds repeat the same report across snapshots. Each row has the values of the report's earliest
    occurrence, its occurrence count and the time it was last seen.
    """
    job = health.DistinctReports(
        Workspace(spark, work_dir).store(health.DistinctReports.name)
    )
    process_new_rows(job, open_data(spark, data_dir), tables.FACT_STATUS)
    return job.read()


def stream_status_with_weather(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Maintain a per-run summary from separate status and weather streams.

    Data from either stream may arrive first. A run appears once it has a status fact, and
    ``has_weather`` indicates whether its weather has arrived.
    """
    data = open_data(spark, data_dir)
    store = Workspace(spark, work_dir).store(health.RunConditions.name)
    job = health.RunConditions(store, data.stations, thresholds or data.thresholds)
    process_new_rows(job, data, tables.FACT_STATUS, tables.FACT_WEATHER)
    return job.read()


def stream_constraint_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Raise one alert per sustained unhealthy period from a time-ordered stream of facts.

    An alert is raised once a station has been unhealthy for two hours. The next healthy fact sets
    its ``cleared_at``.
    """
    data = open_data(spark, data_dir)
    store = Workspace(spark, work_dir).store(alerts.ConstraintAlerts.name)
    job = alerts.ConstraintAlerts(store, data.stations, thresholds or data.thresholds)
    process_new_rows(job, data, tables.FACT_STATUS)
    return job.read()


def stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    area: ServiceArea = DEFAULT_AREA,
) -> DataFrame:
    """Stream the load audit table and write an alert for each quality check a run fails.

    Each alert has the observed and expected values. Writes are idempotent, so a replayed
    micro-batch creates no duplicates.
    """
    data = open_data(spark, data_dir)
    store = Workspace(spark, work_dir).store(alerts.QualityAlertsJob.name)
    process_new_rows(
        alerts.QualityAlertsJob(store, data.facts, data.stations, area),
        data,
        tables.LOADED_RUNS,
    )
    return store.read(alerts.QUALITY_ALERTS)
