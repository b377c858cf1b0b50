"""Read a workspace's tables through the same interface as a folder of plain tables."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.sources.data_folder import DataFolder, Fingerprint, fingerprint_files
from dockledger.sources.files import Folder
from dockledger.sources.tables import HEALTH_CONFIG, STAGED_RUNS, StagedRuns, Table
from dockledger.zones import raw, staging, warehouse
from dockledger.zones.workspace import Workspace


class WorkspaceData(DataFolder):
    """A point-in-time view of a workspace's zones. Missing tables fall back to plain files."""

    def __init__(
        self, spark: SparkSession, folder: str, run_id: str | None = None
    ) -> None:
        super().__init__(spark, folder, run_id)
        self.workspace = Workspace(spark, self.folder)
        self._staging = self.workspace.staging.store.snapshot()
        zones = (
            (self.workspace.raw.store.snapshot(), (raw.FILES, raw.MANIFESTS)),
            (
                self.workspace.warehouse.snapshot(),
                (*warehouse.HISTORY_TABLES, HEALTH_CONFIG),
            ),
        )
        self._stored = {
            table.name: (snapshot, table)
            for snapshot, tables in zones
            for table in filter(snapshot.has, tables)
        }

    def has(self, table: Table) -> bool:
        return table.name in self._stored or super().has(table)

    def path(self, table: Table) -> str:
        if table.name in self._stored:
            raise ValueError(
                f"{self.folder} is a workspace; to change it, give it as work_dir too"
            )
        return super().path(table)

    def _scan(self, table: Table) -> DataFrame:
        if table.name not in self._stored:
            return super()._scan(table)
        snapshot, stored_table = self._stored[table.name]
        return table.conform(
            snapshot.read(stored_table, keys=self._in_shown_run(table))
        )

    def read_since(
        self, table: Table, checkpoint: Fingerprint | None
    ) -> tuple[DataFrame, Fingerprint]:
        version_key = f"version in {self.folder}"
        last_version = (checkpoint or {}).get(version_key, -1)
        if table is STAGED_RUNS and self._staging.has(staging.OUTCOMES):
            return staging.read_staged(self._staging, last_version).runs, {
                version_key: self._staging.version
            }
        if table.name not in self._stored:
            return super().read_since(table, checkpoint)
        snapshot, stored_table = self._stored[table.name]
        fingerprint = {version_key: snapshot.version}
        if adopted_path := snapshot.adopted.get(table.name):
            fingerprint |= fingerprint_files(self.spark, adopted_path, checkpoint)[0]
        same_history = checkpoint and checkpoint.get("files") == fingerprint.get(
            "files"
        )
        return (
            table.conform(
                snapshot.read(stored_table, last_version if same_history else -1)
            ),
            fingerprint,
        )

    @property
    def staged(self) -> StagedRuns:
        if self._staging.has(staging.OUTCOMES):
            return staging.read_staged(self._staging)
        return super().staged


def open_data(
    spark: SparkSession, folder: str, run_id: str | None = None
) -> DataFolder:
    """Open a workspace or a folder of plain tables as job input, optionally filtered to one run."""
    is_workspace = Folder(spark, folder).last_match("{raw,staging,warehouse}/_versions")
    return (WorkspaceData if is_workspace else DataFolder)(spark, folder, run_id)
