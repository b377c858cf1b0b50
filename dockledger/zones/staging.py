"""The staging area: each run's three flat tables as CSV, readable with any tool."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.operators import feeds
from dockledger.operators.joins import build_key_range_filter, union_by_name
from dockledger.sources import tables
from dockledger.sources.formats import CSV
from dockledger.sources.store import Snapshot, Store
from dockledger.sources.tables import StagedRuns, Table

_RESTAGED_RUNS = Table("restaged_runs", {"run_id": "string"})
OUTCOMES = Table(
    "staging_outcomes",
    tables.STAGED_RUNS.types | {"outcome": "string"},
    retired=_RESTAGED_RUNS,
)
STATIONS = replace(tables.STAGED_STATIONS, file_format=CSV, retired=_RESTAGED_RUNS)
STATUS = replace(tables.STAGED_STATUS, file_format=CSV, retired=_RESTAGED_RUNS)
WEATHER = replace(tables.STAGED_WEATHER, file_format=CSV, retired=_RESTAGED_RUNS)


class RowCountMismatchError(RuntimeError):
    """Raised when the row count read back from CSV differs from the row count written."""


def _get_staged_tables(staged: StagedRuns) -> dict[Table, DataFrame]:
    return {STATIONS: staged.stations, STATUS: staged.status, WEATHER: staged.weather}


def read_staged(snapshot: Snapshot, after: int = -1) -> StagedRuns:
    """Read the staged runs in a snapshot, optionally only from versions later than ``after``."""
    runs = snapshot.read(OUTCOMES, after).where(F.col("outcome") == feeds.STAGED)
    # CSV cannot distinguish an empty string from null, but a run id is never null.
    dfs = [
        snapshot.read(t, after).fillna({"run_id": ""})
        for t in (STATIONS, STATUS, WEATHER)
    ]
    return StagedRuns(runs.drop("outcome"), *dfs)


class StagingArea:
    """Stores runs ready for loading, and the failure reason for runs that could not be staged."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = Store(spark, root)

    @property
    def outcomes(self) -> DataFrame:
        """One row per run processed by staging, with its latest ``outcome``."""
        return self.store.read(OUTCOMES)

    def stage(self, files: DataFrame, manifests: DataFrame) -> StagedRuns:
        """Stage the given runs, replacing any rows previously staged for them.

        The written rows are returned directly, so a load does not have to parse the CSV.
        """
        outcomes, staged = feeds.stage_runs(files, manifests)
        txn = self.store.draft()
        key_filter = (
            build_key_range_filter(outcomes, "run_id")
            if txn.base.has(OUTCOMES)
            else None
        )
        txn.retire(outcomes, [OUTCOMES], key_filter).append(OUTCOMES, outcomes)
        for table, df in _get_staged_tables(staged).items():
            txn.append(table, df)
        txn.publish()
        return staged

    def staged(self) -> StagedRuns:
        """Return all staged runs."""
        return read_staged(self.store.snapshot())

    def report(self) -> DataFrame:
        """Return each run's outcome, with per-table row counts for staged runs."""
        staged = self.staged()
        dfs_by_metric = {
            "station_rows": staged.stations,
            "status_rows": staged.status,
            "weather_rows": staged.weather,
        }
        indicators = [
            df.select("run_id", F.lit(1).alias(name))
            for name, df in dfs_by_metric.items()
        ]
        counts = (
            union_by_name(*indicators)
            .groupBy("run_id")
            .agg(*(F.count(n).alias(n) for n in dfs_by_metric))
        )
        is_staged = F.col("outcome") == feeds.STAGED
        return self.outcomes.join(counts, "run_id", "left").select(
            "run_id",
            "outcome",
            *(
                F.when(is_staged, F.coalesce(name, F.lit(0))).alias(name)
                for name in dfs_by_metric
            ),
        )


def publish_staged_csv(staged: StagedRuns, root: str) -> Snapshot:
    """Publish staged rows as three CSV tables, then read them back to reconcile row counts."""
    staged_tables = _get_staged_tables(staged)
    txn = Store(staged.stations.sparkSession, root).draft()
    for table, df in staged_tables.items():
        txn.overwrite(table, df)
    snapshot = txn.publish()

    signed_counts = [
        df.select(F.lit(table.name).alias("table"), F.lit(sign).alias("rows"))
        for table, source_df in staged_tables.items()
        for df, sign in ((source_df, -1), (snapshot.read(table), 1))
    ]
    count_diffs = (
        union_by_name(*signed_counts).groupBy("table").agg(F.sum("rows").alias("rows"))
    )
    if mismatches := dict(count_diffs.where(F.col("rows") != 0).collect()):
        raise RowCountMismatchError(f"row counts changed in {root}: {mismatches}")
    return snapshot
