"""Jobs that run data quality checks on loaded history and publish reports for passing runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.functions.health import Thresholds
from dockledger.operators import diagnostics, estimates, quality, weather
from dockledger.operators.mart import enrich_with_stations
from dockledger.session import materialize
from dockledger.sources.data_folder import DataFolder
from dockledger.zones import reports
from dockledger.zones.reading import open_data
from dockledger.zones.workspace import Workspace


def _get_flagged_facts(
    data: DataFolder, area: ServiceArea, thresholds: Thresholds | None = None
) -> DataFrame:
    facts = enrich_with_stations(
        data.classified(thresholds), data.stations, keep_orphans=True
    )
    return quality.flag_fact_violations(facts, area)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    area: ServiceArea = DEFAULT_AREA,
    run_id: str | None = None,
) -> DataFrame:
    """Apply the six quality checks to all loaded runs, or only ``run_id``, and save the results.

    Returns six rows per run with observed and expected values. A run whose facts are missing is
    still reported, and fails.
    """
    data = open_data(spark, data_dir, run_id)
    results = quality.build_check_results(
        quality.compute_run_metrics(_get_flagged_facts(data, area), data.audit)
    )
    draft = Workspace(spark, work_dir).checks.draft()
    write_fn = draft.overwrite if run_id is None else draft.upsert
    snapshot = write_fn(reports.CHECK_RESULTS, results).publish()
    return snapshot.read(reports.CHECK_RESULTS, after=draft.base.version)


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    area: ServiceArea = DEFAULT_AREA,
) -> DataFrame:
    """Evaluate the quality gate that controls publishing, returning one row per loaded run.

    Each failing run has a single message listing all its failures. If ``run_id`` is set, only that
    run is checked, and a ``QualityError`` is raised if it fails.
    """
    data = open_data(spark, data_dir, run_id)
    if run_id is None:
        gate_results = quality.evaluate_quality_gate(
            quality.compute_run_metrics(_get_flagged_facts(data, area), data.audit)
        )
    else:
        gate_results = quality.assert_run_passes(_get_flagged_facts(data, area), run_id)
    return gate_results.select(
        "run_id", "passed", "failed_count", "failed_checks", "message"
    )


def export_run_summaries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: Thresholds | None = None,
    area: ServiceArea = DEFAULT_AREA,
    run_id: str | None = None,
) -> DataFrame:
    """Export a JSON summary of each run that passes the quality gate.

    Overwrites all of ``exports/run_summaries``. Returns one row per run (or only ``run_id``, if
    set) with counts of known stations by health status and an ``exported`` flag.
    """
    data = open_data(spark, data_dir, run_id)
    flagged_facts = _get_flagged_facts(data, area, thresholds)
    gate_results = materialize(
        quality.evaluate_quality_gate(
            quality.compute_run_metrics_with_health(flagged_facts, data.audit)
        )
    )
    export = Workspace(spark, work_dir).export(reports.SUMMARIES.name)
    export.publish(reports.SUMMARIES, reports.get_run_summaries(gate_results))
    return gate_results.select(
        "run_id", *reports.SUMMARY_COUNTS, F.col("passed").alias("exported")
    )


def export_attention_top(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    thresholds: Thresholds | None = None,
    area: ServiceArea = DEFAULT_AREA,
    run_id: str | None = None,
) -> DataFrame:
    """Export the top-priority stations for field crews as CSV and return the written rows.

    Overwrites ``exports/attention_top`` with the top 25 attention queue entries of each run that
    passes the quality gate. If ``run_id`` is set, only that run is considered.
    """
    flagged_facts = reports.materialize_report_facts(
        _get_flagged_facts(open_data(spark, data_dir, run_id), area, thresholds)
    )
    failed_runs = quality.evaluate_quality_gate(
        quality.compute_run_metrics(flagged_facts)
    ).where(~F.col("passed"))
    top_stations = reports.attention(
        flagged_facts, materialize(failed_runs.select("run_id", "passed"))
    )
    export = Workspace(spark, work_dir).export(reports.ATTENTION.name)
    export.publish(reports.ATTENTION, top_stations)
    return export.read(reports.ATTENTION).fillna("", ["run_id", "station_name"])


def staged_quality_report(
    spark: SparkSession, data_dir: str, area: ServiceArea = DEFAULT_AREA
) -> DataFrame:
    """Apply the six quality checks to staged runs, including those a load would reject.

    The duplicate station check can only fail here, since runs with duplicates are never loaded. A
    station counts as known if it appears in its own run or in the station dimension.
    """
    data = open_data(spark, data_dir)
    staged = data.staged
    flagged_rows = quality.flag_staged_violations(staged, data.stations, area)
    metrics = quality.compute_run_metrics(flagged_rows, staged.runs)
    return quality.build_check_results(metrics).select(
        "run_id", "check_name", "passed", "observed"
    )


def quality_offending_rows(
    spark: SparkSession, data_dir: str, area: ServiceArea = DEFAULT_AREA
) -> DataFrame:
    """Find the fact rows that cause quality checks to fail.

    Returns one row per fact and violation: an unknown station, a negative count, or a station
    outside the service area. Correct these rows before replaying the run.
    """
    return quality.get_violating_rows(
        _get_flagged_facts(open_data(spark, data_dir), area)
    )


def quality_metrics_daily(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    area: ServiceArea = DEFAULT_AREA,
) -> DataFrame:
    """Upsert daily metrics for the six quality checks, for dashboards and alerting.

    Returns one row per load date, source mode and check with the pass rate, worst value and last
    failing run. Republishing a day replaces its rows.
    """
    data = open_data(spark, data_dir)
    metrics = materialize(
        quality.compute_daily_metrics(_get_flagged_facts(data, area), data.audit)
    )
    draft = (
        Workspace(spark, work_dir).checks.draft().upsert(reports.DAILY_METRICS, metrics)
    )
    return draft.publish().read(reports.DAILY_METRICS)


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile warehouse row counts against the load audit table.

    Returns one row per run with both sets of counts and a verdict: ``unaudited``,
    ``status_mismatch``, ``weather_mismatch``, ``late`` (loaded over an hour after its snapshot)
    or ``ok``.
    """
    data = open_data(spark, data_dir)
    return diagnostics.reconcile_audit(data.audit, data.facts, data.weather)


def repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate snapshots loaded under different run ids.

    Returns one row per run whose facts match another run's, with the minimum run id in the group.
    """
    return diagnostics.repeated_snapshots(open_data(spark, data_dir).facts)


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 90 minutes between a station's consecutive snapshots.

    Each row has the snapshots and runs before and after the gap, to distinguish missed captures
    from stations missing from the feed.
    """
    return diagnostics.find_capture_gaps(open_data(spark, data_dir).facts)


def stale_station_reports(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Summarize the reliability of each station's report timestamps.

    Counts facts whose report time is missing, ahead of the feed's timestamp, or over an hour old.
    Stale facts classified as healthy are counted separately, since they can mask a problem.
    """
    return diagnostics.summarize_stale_reports(
        open_data(spark, data_dir).classified(thresholds)
    )


def approx_report_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed freshness per day and region.

    Returns the approximate median, 90th and 99th percentile of the lag in seconds between station
    reports and their snapshot, with a rank error of at most 0.1%.
    """
    data = open_data(spark, data_dir)
    return estimates.report_lag_quantiles(data.facts, data.stations)


def capacity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each station's declared capacity, which is used to compute its fill ratio.

    Capacity is ``consistent``, ``understated`` or ``overstated`` relative to the most frequent sum
    of bikes and docks, including disabled ones. A null or non-positive capacity is ``undeclared``.
    """
    data = open_data(spark, data_dir)
    return diagnostics.find_capacity_mismatches(data.facts, data.stations)


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill short gaps in the weather data.

    A null measure takes the last observed value at the same coordinates, if it is at most three
    hours old. ``filled_measures`` counts how many of a row's three measures were filled.
    """
    return weather.forward_fill_measures(open_data(spark, data_dir).weather)
