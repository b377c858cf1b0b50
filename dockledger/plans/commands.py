"""Scheduler commands. Unlike jobs, these require a persistent workspace."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.functions.health import Thresholds
from dockledger.zones import reports
from dockledger.zones.reading import open_data
from dockledger.zones.workspace import Workspace


def publish_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    run_id: str,
    thresholds: Thresholds | None = None,
    area: ServiceArea = DEFAULT_AREA,
) -> DataFrame:
    """Quality-check one run and publish its reports, overwriting ``exports/latest_run``.

    Writes the summary as JSON, the top of the attention queue as CSV, and the check results, health
    shares and full queue. Returns the summary. If the run is unknown or fails a check, raises
    ``QualityError`` and leaves the existing reports unchanged. Only this run's facts are used.
    """
    run_data = open_data(spark, data_dir, run_id)
    export = Workspace(spark, work_dir).export(reports.LATEST_RUN)
    reports.publish_run(export, run_data, thresholds or run_data.thresholds, area)
    return export.read(reports.SUMMARIES)


def compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files in a workspace's warehouse and drop rows superseded by replays.

    Compaction changes no values and is safe to interrupt or rerun. Returns the unused directories.
    Running queries may still be reading them, so deletion is left to a retention job.
    """
    warehouse = Workspace(spark, data_dir).warehouse
    if not warehouse.store.last_version():
        raise FileNotFoundError(f"there is no warehouse in {data_dir}")
    warehouse.compact()
    unused_folders = [(folder,) for folder in warehouse.store.unused_folders()]
    return spark.createDataFrame(unused_folders, "unused_folder string")
