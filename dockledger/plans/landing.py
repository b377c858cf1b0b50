"""Raw zone jobs: land feed captures, then audit and sample the landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.operators import documents, landing, sampling
from dockledger.operators.sampling import DEFAULT_STATION_LIMIT
from dockledger.session import materialize
from dockledger.sources.document_folder import read_document_folder
from dockledger.sources.exports import Export
from dockledger.zones import raw, samples
from dockledger.zones.reading import open_data
from dockledger.zones.workspace import Workspace


def land_snapshots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write captured documents to the raw zone as immutable files.

    Returns one row per capture and source with its outcome: ``new``, ``identical`` (matches the
    landed file), ``conflict`` (differs from it), ``missing``, ``skipped`` (an earlier source was
    rejected) or ``invalid_run_id``. Files landed before a rejection are kept, so a retry can
    complete the run.
    """
    data = open_data(spark, data_dir)
    raw_zone = Workspace(spark, work_dir).raw.begin_with(data)
    outcomes = raw_zone.land(data.captures)
    return outcomes.select(
        "capture_id", "source_name", "run_id", "outcome", "landed_sha256"
    )


def landing_conflicts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land the captures and return the rejection log.

    Returns one row per rejected capture and source with the reason, for debugging the fetcher.
    """
    data = open_data(spark, data_dir)
    raw_zone = Workspace(spark, work_dir).raw.begin_with(data)
    raw_zone.land(data.captures)
    return raw_zone.refusals


def checksum_manifest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Land the captures and write a manifest for each newly completed run.

    The manifest marks a run as complete for downstream steps. Returns three rows per manifest
    written, each with a file's URL, size and SHA-256. Existing manifests are never overwritten.
    """
    data = open_data(spark, data_dir)
    raw_zone = Workspace(spark, work_dir).raw.begin_with(data)
    raw_zone.write_manifests(raw_zone.land(data.captures))
    return landing.explode_manifest_entries(raw_zone.written_manifests)


def verify_raw_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the sizes and checksums of landed files against their manifests.

    Returns one row per existing or listed file with a verdict of ``ok``, ``no_manifest``,
    ``unlisted``, ``file_missing``, ``size_mismatch`` or ``digest_mismatch``.
    """
    data = open_data(spark, data_dir)
    return landing.verify_checksums(data.raw_files, data.manifests)


def scan_raw_documents(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    documents_dir: str | None = None,
) -> DataFrame:
    """Classify landed files and quarantine those that are not valid JSON objects.

    Returns each file's document kind and station record count. If ``documents_dir`` is set, files
    are read from ``<run>/<source>.json`` under that folder instead of from the data folder.
    """
    data = open_data(spark, data_dir)
    files = (
        read_document_folder(spark, documents_dir) if documents_dir else data.raw_files
    )
    classified_docs = materialize(documents.classify_documents(files))
    invalid_docs = classified_docs.where(
        F.col("document_kind") != documents.OBJECT_KIND
    ).withColumnsRenamed({"document_kind": "reason", "unusable_body": "body"})
    quarantine = Workspace(spark, work_dir).store("quarantine")
    quarantine.draft().overwrite(raw.QUARANTINE, invalid_docs).publish()
    return classified_docs.drop("unusable_body")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile declared and undeclared station record fields by day to detect schema drift.

    Returns one row per day, feed, field and JSON type. A new row, or a change in a row's share of
    the records, is an early warning that a provider has changed its feed.
    """
    data = open_data(spark, data_dir)
    return documents.profile_schema_drift(data.raw_files, data.manifests)


def sample_station_records(
    spark: SparkSession, data_dir: str, station_limit: int = DEFAULT_STATION_LIMIT
) -> DataFrame:
    """Preview the records a sample would contain, without writing it.

    Returns each run's first ``station_limit`` information records and the status records with
    matching ids, along with their positions in the feed and in the sample.
    """
    data = open_data(spark, data_dir)
    sampled_runs = sampling.sample_runs(data.raw_files, data.manifests, station_limit)
    return sampling.explode_sample_records(sampled_runs)


def _write_sample_export(
    spark: SparkSession, data_dir: str, work_dir: str | None, station_limit: int
) -> Export:
    data = open_data(spark, data_dir)
    sample = Workspace(spark, work_dir).sample
    samples.refresh(sample, data.raw_files, data.manifests, station_limit)
    return sample


def refresh_sample(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    station_limit: int = DEFAULT_STATION_LIMIT,
) -> DataFrame:
    """Write a small, internally consistent sample of the landed runs for demos and offline use.

    Overwrites the documents and provenance in the ``sample`` folder. Returns one row per run with
    the record counts and the last station id in the written documents.
    """
    sample = _write_sample_export(spark, data_dir, work_dir, station_limit)
    return sampling.describe_sample(sample.read(samples.DOCUMENTS))


def sample_provenance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    station_limit: int = DEFAULT_STATION_LIMIT,
) -> DataFrame:
    """Refresh the sample and return its provenance.

    Returns one row per sampled run and source with the URL and the run's record counts.
    """
    sample = _write_sample_export(spark, data_dir, work_dir, station_limit)
    return materialize(sample.read(samples.PROVENANCE)).select(
        "run_id",
        F.explode("sources").alias("source_name", "url"),
        "station_count",
        "status_count",
    )
