"""Jobs that flatten raw documents into staging tables and validate them before loading."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.operators import feeds, merging, validation
from dockledger.zones import staging
from dockledger.zones.reading import open_data
from dockledger.zones.workspace import Workspace


def flatten_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the information feeds of fully landed runs into one typed row per station record.

    Each row includes its position in the feed and its run's capture time. Duplicates are kept and
    failed casts become null; validation is deferred to the load.
    """
    data = open_data(spark, data_dir)
    return feeds.flatten_stations(data.raw_files, data.manifests)


def flatten_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the status feeds of fully landed runs into one typed row per station record.

    Each row includes its position in the feed. ``snapshot_at`` is the feed timestamp and
    ``last_reported_at`` is the station timestamp. Duplicates are kept and failed casts become null.
    """
    data = open_data(spark, data_dir)
    return feeds.flatten_status(data.raw_files, data.manifests)


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the weather document of each fully landed run into a single typed row.

    A row is returned even if the document has no current reading. Its timestamp has no time zone.
    """
    data = open_data(spark, data_dir)
    return feeds.flatten_weather(data.raw_files, data.manifests)


def stage_raw_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the three staging CSV tables for every landed run that can be fully parsed.

    Returns one row per run: ``staged`` with the row counts read back from the output, or
    ``incomplete``, ``bad_document`` or ``bad_value``. Restaging a run replaces its rows.
    """
    data = open_data(spark, data_dir)
    staging_area = Workspace(spark, work_dir).staging
    staging_area.stage(data.raw_files, data.manifests)
    return staging_area.report()


def staging_csv_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the staged tables as CSV for downstream tools and verify that they are complete.

    Fails if any row cannot be read back. Returns the station rows read from the export. Empty
    strings become null; everything else is preserved, including spaces and line breaks in names.
    """
    export_dir = Workspace(spark, work_dir).path("handover")
    return staging.publish_staged_csv(
        open_data(spark, data_dir).staged, export_dir
    ).read(staging.STATIONS)


def conform_staged_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview staged status rows cast to the warehouse column types.

    Unparseable timestamps and booleans become null; ``unreadable_values`` counts them per row.
    """
    return validation.conform_status(open_data(spark, data_dir).staged.status)


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which staged runs a load would reject, and why.

    Returns violation counts by run, table, rule and column. The rules are ``no_rows``,
    ``duplicate_key``, ``required_null`` and ``unreadable``. Runs not listed would be accepted.
    """
    return validation.violations(
        validation.validate_staged_runs(open_data(spark, data_dir).staged)
    )


def replay_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged replays with the facts they would replace, without loading them.

    Returns one row per station for each valid run that already has facts: ``added``, ``removed``,
    ``unchanged``, or ``changed`` with the names of the columns that differ.
    """
    data = open_data(spark, data_dir)
    _, accepted = validation.validate_and_conform(data.staged)
    return merging.replay_differences(accepted.status, data.facts)
