"""Reader for input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.health import DEFAULT_THRESHOLDS, Thresholds, health_status
from dockledger.session import (
    configure,
    repartition_small_scan,
    tune_partitions_for_scan,
)
from dockledger.sources import tables
from dockledger.sources.files import Folder, data_files
from dockledger.sources.formats import PARQUET
from dockledger.sources.tables import StagedRuns, Table

Fingerprint = dict[str, int]


def fingerprint_files(
    spark: SparkSession, path: str, previous: Fingerprint | None
) -> tuple[Fingerprint, bool]:
    """Return a table's file fingerprint and whether the files in ``previous`` are unchanged."""
    modified_at = F.unix_micros("modificationTime")
    file_hash = F.xxhash64("path", "length", modified_at)
    is_preexisting = modified_at <= F.lit((previous or {}).get("newest"))
    max_modified_at, checksum, preexisting_checksum = (
        data_files(spark, path)
        .agg(
            F.max(modified_at),
            F.bit_xor(file_hash),
            F.bit_xor(F.when(is_preexisting, file_hash)),
        )
        .first()
    )
    unchanged = (
        preexisting_checksum is not None and preexisting_checksum == previous["files"]
    )
    return {"newest": max_modified_at, "files": checksum}, unchanged


class DataFolder:
    """Read-only access to the input tables, with their declared schemas.

    If ``run_id`` is given, tables are filtered to that run. The filter is applied before any other
    step of a job, so aggregations and joins do not process the full history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, run_id: str | None = None
    ) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self.run_id = run_id

    def path(self, table: Table) -> str:
        """Return the table's path."""
        return f"{self.folder}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this directory."""
        return Folder(self.spark, self.folder).exists(f"{table.name}.parquet")

    def _scan(self, table: Table) -> DataFrame:
        return tune_partitions_for_scan(
            PARQUET.reader(self.spark, table.schema).load(self.path(table))
        )

    def _in_shown_run(self, table: Table) -> Column | None:
        if self.run_id is None or "run_id" not in table.types:
            return None
        return F.col("run_id") == F.lit(self.run_id)

    def read(self, table: Table) -> DataFrame:
        """Read the table, filtered by ``run_id`` where applicable."""
        df = self._scan(table)
        run_filter = self._in_shown_run(table)
        return df if run_filter is None else df.where(run_filter)

    def read_since(
        self, table: Table, previous: Fingerprint | None
    ) -> tuple[DataFrame, Fingerprint]:
        """Return at least the rows added since ``previous``, along with the current fingerprint.

        Reads only newer files if the earlier ones are unchanged; otherwise reads the full table.
        """
        fingerprint, unchanged = fingerprint_files(
            self.spark, self.path(table), previous
        )
        df = self._scan(table)
        modified_at = F.col("_metadata.file_modification_time")
        if unchanged:
            df = df.where(modified_at > F.timestamp_micros(F.lit(previous["newest"])))
        return df, fingerprint

    @property
    def captures(self) -> DataFrame:
        """One row per capture attempt for a run, with its three documents."""
        return self.read(tables.FEED_CAPTURES)

    @property
    def raw_files(self) -> DataFrame:
        """One raw document per run and source, repartitioned as needed for costly JSON parsing."""
        return repartition_small_scan(self.read(tables.RAW_FILES), "run_id")

    @property
    def manifests(self) -> DataFrame:
        """One row per fully landed run."""
        return self.read(tables.RAW_MANIFESTS)

    @property
    def staged(self) -> StagedRuns:
        """The staged runs pending load."""
        return StagedRuns(
            runs=self.read(tables.STAGED_RUNS),
            stations=self.read(tables.STAGED_STATIONS),
            status=self.read(tables.STAGED_STATUS),
            weather=self.read(tables.STAGED_WEATHER),
        )

    @property
    def stations(self) -> DataFrame:
        """The station dimension: the most recently loaded row for each station."""
        return self.read(tables.DIM_STATION)

    @property
    def facts(self) -> DataFrame:
        """The status fact table: one row per run and station."""
        return self.read(tables.FACT_STATUS)

    @property
    def weather(self) -> DataFrame:
        """At most one weather observation per run."""
        return self.read(tables.FACT_WEATHER)

    @property
    def audit(self) -> DataFrame:
        """At most one audit row per loaded run."""
        return self.read(tables.LOADED_RUNS)

    @property
    def thresholds(self) -> Thresholds:
        """Thresholds from the single-row ``health_config`` table, or defaults if it is missing."""
        if not self.has(tables.HEALTH_CONFIG):
            return DEFAULT_THRESHOLDS
        row = self.read(tables.HEALTH_CONFIG).first()
        return Thresholds(row.low_bike_threshold, row.low_dock_threshold)

    def classified(self, thresholds: Thresholds | None = None) -> DataFrame:
        """Return the facts with ``health_status``, using the given or configured thresholds."""
        return self.facts.withColumn(
            "health_status", health_status(thresholds or self.thresholds)
        )
