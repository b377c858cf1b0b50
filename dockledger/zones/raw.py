"""The raw zone: immutable, write-once storage for documents exactly as they were fetched.

Documents are stored as Parquet rows, since frequent runs would otherwise create billions of files.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.operators import landing
from dockledger.operators.joins import build_key_range_filter, filter_by_runs
from dockledger.session import materialize
from dockledger.sources.data_folder import DataFolder
from dockledger.sources.files import Folder
from dockledger.sources.formats import JSON_LINES
from dockledger.sources.store import ADOPTED_VERSION, Transaction, Snapshot, Store
from dockledger.sources.tables import RAW_FILES, RAW_MANIFESTS, Table

# Adopted files have neither of the added columns.
FILES = replace(
    RAW_FILES,
    types=RAW_FILES.types | {"landed_by": "bigint", "sha256": "string"},
    looked_up_by="run_id",
)
MANIFESTS = replace(RAW_MANIFESTS, file_format=JSON_LINES)
REFUSED_CAPTURES = Table(
    "refused_captures",
    {
        "capture_id": "bigint",
        "source_name": "string",
        "run_id": "string",
        "captured_at": "timestamp",
        "reason": "string",
    },
)
QUARANTINE = Table("quarantined_documents", RAW_FILES.types | {"reason": "string"})


def _get_file_digests(
    snapshot: Snapshot, key_filter: Column, runs: DataFrame
) -> DataFrame:
    """Return the ``sha256`` of each file in the given runs. Only adopted files need hashing."""
    landed = filter_by_runs(
        snapshot.read(FILES, after=ADOPTED_VERSION, keys=key_filter), runs
    )
    adopted = filter_by_runs(
        replace(snapshot, parts={}).read(FILES, keys=key_filter), runs
    )
    digests = landed.union(adopted.withColumn("sha256", landing.sha256_hex("body")))
    return digests.select("run_id", "source_name", "sha256")


class RawZone:
    """Stores landed files, run manifests, and the log of refused captures."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = Store(spark, root)

    def begin_with(self, history: DataFolder) -> RawZone:
        """Initialize an empty zone by adopting any files and manifests in ``history``.

        Adopted data is read in place and never modified.
        """
        if self.store.last_version() == 0:
            txn = self.store.draft()
            for table in filter(history.has, (FILES, MANIFESTS)):
                txn.adopt(table, history.path(table))
            txn.publish()
        return self

    def take_over(self, source: DataFolder) -> RawZone:
        """Like ``begin_with``, but copy in missing runs if initialized from a different source."""
        snapshot = self.begin_with(source).store.snapshot()
        parent_folder = self.store.folder.path.rpartition("/")[0]
        tracked_folders = {
            parent_folder,
            snapshot.adopted.get(MANIFESTS.name, "").rpartition("/")[0],
        }
        if Folder(
            source.spark, source.folder
        ).path not in tracked_folders and source.has(MANIFESTS):
            manifests = source.manifests.join(
                snapshot.read(MANIFESTS), "run_id", "left_anti"
            )
            files = filter_by_runs(source.raw_files, manifests).join(
                snapshot.read(FILES), ["run_id", "source_name"], "left_anti"
            )
            files = files.withColumns(
                {"landed_by": F.lit(None), "sha256": landing.sha256_hex("body")}
            )
            Transaction(snapshot).append(FILES, files).append(
                MANIFESTS, manifests
            ).publish()
        return self

    @property
    def files(self) -> DataFrame:
        """One row per run and source. ``landed_by`` identifies the capture, if known."""
        return self.store.read(FILES)

    @property
    def manifests(self) -> DataFrame:
        """One row per fully landed run."""
        return self.store.read(MANIFESTS)

    @property
    def written_manifests(self) -> DataFrame:
        """The manifests written by this zone, excluding adopted ones."""
        return self.store.snapshot().read(MANIFESTS, after=ADOPTED_VERSION)

    @property
    def refusals(self) -> DataFrame:
        """One row per refused capture and source, with the reason."""
        return self.store.read(REFUSED_CAPTURES)

    def land(self, captures: DataFrame) -> DataFrame:
        """Land new files, log refused captures, and return the outcome for each source."""
        txn = self.store.draft()
        outcomes = self.land_into(txn, captures)
        txn.publish()
        return outcomes

    @staticmethod
    def land_into(txn: Transaction, captures: DataFrame) -> DataFrame:
        """Like ``land``, but write to a transaction that the caller commits."""
        metadata = materialize(landing.extract_capture_metadata(captures))
        key_filter = None
        existing_digests = FILES.empty(captures.sparkSession)
        if txn.base.has(FILES):
            key_filter = build_key_range_filter(metadata, "run_id")
            existing_digests = _get_file_digests(
                txn.base, key_filter, metadata.select("run_id").distinct()
            )
        outcomes = landing.compute_landing_outcomes(metadata, existing_digests)
        new_refusals = landing.refusals(outcomes).join(
            txn.base.read(REFUSED_CAPTURES, keys=key_filter),
            ["capture_id", "source_name"],
            "left_anti",
        )
        txn.append(FILES, landing.get_new_files(captures, outcomes)).append(
            REFUSED_CAPTURES, new_refusals
        )
        return outcomes

    def write_manifests(self, outcomes: DataFrame) -> None:
        """Write a manifest for each fully landed run that does not already have one.

        Manifests are committed separately after ``land``, so a visible manifest's files always exist.
        """
        txn = self.store.draft()
        manifests = landing.build_manifests(outcomes).join(
            txn.base.read(MANIFESTS), "run_id", "left_anti"
        )
        txn.append(MANIFESTS, manifests).publish()
