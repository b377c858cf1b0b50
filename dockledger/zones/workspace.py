"""A workspace: all zones in one folder, and the pipeline that moves runs through them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.operators import landing, mart, quality
from dockledger.operators.feeds import STAGED
from dockledger.operators.joins import (
    build_key_range_filter,
    join_lookup,
    filter_by_runs,
    union_by_name,
)
from dockledger.operators.run_reports import filter_by_run_id
from dockledger.session import materialize, resolve_work_dir
from dockledger.sources.exports import Export
from dockledger.sources.store import Store
from dockledger.sources.tables import Table
from dockledger.zones import reports
from dockledger.zones.raw import RawZone
from dockledger.zones.staging import StagingArea
from dockledger.zones.warehouse import WarehouseLoad, Warehouse
from dockledger.zones.warehouse_tables import FACTS, STATIONS

SKIPPED_RUNS = Table("skipped_runs", {"run_id": "string", "reason": "string"})


def get_run_progress(**runs_by_step: DataFrame) -> DataFrame:
    """Return each run with ``stopped_at``, the failure outcome of the last step it reached.

    Pass steps in pipeline order, each as ``<failure outcome>=<runs that reached the step>``.
    """
    names = list(runs_by_step)
    steps = [
        runs_by_step[name].select("run_id", F.lit(i).alias("step"))
        for i, name in enumerate(names)
    ]
    return (
        union_by_name(*steps)
        .groupBy("run_id")
        .agg(F.lit(names)[F.max("step")].alias("stopped_at"))
    )


class Workspace:
    """The root folder for job output. A new folder is created if none is given.

    A job rerun with the same folder resumes from the state stored there.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = resolve_work_dir(spark, folder)
        self.raw = RawZone(spark, self.path("raw"))
        self.staging = StagingArea(spark, self.path("staging"))
        self.warehouse = Warehouse(spark, self.path("warehouse"))
        self.reports = self.store("reports")
        self.checks = self.store("checks")
        self.sample = Export(spark, self.path("sample"))

    def path(self, name: str) -> str:
        """Return the path of a workspace subfolder."""
        return f"{self.folder}/{name}"

    def store(self, name: str) -> Store:
        """Return the versioned table store in a workspace subfolder."""
        return Store(self.spark, self.path(name))

    def export(self, name: str) -> Export:
        """Return an export for external tools, at the fixed path ``exports/<name>``."""
        return Export(self.spark, self.path(f"exports/{name}"))

    def unprocessed(self, captures: DataFrame) -> DataFrame:
        """Return captures for runs that have no outcome yet, or failed to land and can be retried."""
        processed_runs = self.reports.read(reports.RUN_OUTCOMES).where(
            "outcome != 'not_landed'"
        )
        with_run_ids = landing.fill_missing_run_ids(captures)
        return join_lookup(
            with_run_ids,
            processed_runs.select("run_id"),
            "run_id",
            "left_anti",
            "capture_id",
        )

    def process_captures(
        self,
        captures: DataFrame,
        run_id: str | None = None,
        area: ServiceArea = DEFAULT_AREA,
    ) -> DataFrame:
        """Land, stage, load, check and export all runs, or only ``run_id``; return their outcomes.

        A run that fails a step is reported without blocking the others. Each step commits atomically
        and replaces its earlier output for these runs, so an interrupted call can simply be retried.
        """
        if run_id is not None:
            captures = filter_by_run_id(landing.fill_missing_run_ids(captures), run_id)
        outcomes = self.raw.land(captures)
        self.raw.write_manifests(outcomes)

        complete_runs = outcomes.where("is_complete").select("run_id")
        key_filter = build_key_range_filter(complete_runs, "run_id")
        manifests = materialize(
            filter_by_runs(
                self.raw.manifests.where(key_filter), complete_runs.distinct()
            )
        )
        staged = self.staging.stage(
            filter_by_runs(self.raw.files.where(key_filter), manifests), manifests
        )

        load = self.warehouse.create().load(staged)
        snapshot = self.warehouse.snapshot()
        facts = mart.classify_health(
            snapshot.read(FACTS, after=load.before.version), self.warehouse.thresholds()
        )
        enriched_facts = mart.enrich_with_stations(
            facts, snapshot.read(STATIONS), keep_orphans=True
        )

        progress = get_run_progress(
            not_landed=outcomes, not_staged=manifests, rejected=load.verdicts
        )
        txn = self.reports.draft()
        reports.report_runs(
            txn, progress, quality.flag_fact_violations(enriched_facts, area)
        )
        return txn.publish().read(reports.RUN_OUTCOMES, after=txn.base.version)

    def rebuild(self, files: DataFrame, manifests: DataFrame) -> Warehouse:
        """Build a second warehouse in ``rebuilt``, using only landed files.

        Runs that fail checksum verification, staging or validation are skipped and recorded in its
        ``SKIPPED_RUNS``. An earlier rebuild stays readable until this one atomically replaces it.
        """
        corrupt_runs = materialize(
            landing.verify_checksums(files, manifests)
            .where(F.col("verdict") != landing.VERIFIED)
            .groupBy("run_id")
            .agg(F.min("verdict").alias("reason"))
        )
        files, valid_manifests = (
            df.join(corrupt_runs, "run_id", "left_anti") for df in (files, manifests)
        )
        staging = StagingArea(self.spark, self.path("rebuilt_staging"))
        staged = staging.stage(files, valid_manifests)

        warehouse = Warehouse(self.spark, self.path("rebuilt"))
        txn = warehouse.store.blank_draft()
        load = WarehouseLoad(txn, staged).add_all()
        unstaged_runs = filter_by_runs(staging.outcomes, valid_manifests).where(
            F.col("outcome") != STAGED
        )
        rejected_runs = load.verdicts.where("NOT is_accepted").selectExpr(
            "run_id", "'rejected'"
        )
        skipped_runs = corrupt_runs.union(
            unstaged_runs.select("run_id", "outcome")
        ).union(rejected_runs)
        txn.append(SKIPPED_RUNS, skipped_runs).publish()
        return warehouse.create()
