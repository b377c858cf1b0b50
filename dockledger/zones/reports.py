"""Published reports: check results, JSON summaries, and a CSV queue of stations needing attention.

Only runs that pass all quality checks get a summary and a queue. Failed runs stay in the warehouse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.geo import ServiceArea
from dockledger.functions.health import STATUSES, Thresholds, is_constrained
from dockledger.operators import quality, run_reports
from dockledger.operators.joins import join_lookup
from dockledger.operators.mart import enrich_with_stations
from dockledger.session import materialize
from dockledger.sources.data_folder import DataFolder
from dockledger.sources.exports import Export
from dockledger.sources.formats import CSV, JSON_LINES
from dockledger.sources.store import Transaction
from dockledger.sources.tables import Table

SUMMARY_COUNTS = ("station_count", *STATUSES)
LATEST_RUN = "latest_run"

_REREPORTED_RUNS = Table("rereported_runs", {"run_id": "string"})
RUN_OUTCOMES = Table(
    "run_outcomes",
    {
        "run_id": "string",
        "outcome": "string",
        "failed_checks": "string",
        "status_rows": "bigint",
        **dict.fromkeys(SUMMARY_COUNTS, "bigint"),
    },
    retired=_REREPORTED_RUNS,
)
CHECK_RESULTS = Table(
    "check_results",
    {
        "run_id": "string",
        "check_order": "int",
        "check_name": "string",
        "passed": "boolean",
        "observed": "double",
        "expectation": "string",
    },
    retired=_REREPORTED_RUNS,
)
SUMMARIES = Table(
    "run_summaries",
    {
        "run_id": "string",
        "station_count": "bigint",
        "health_breakdown": "map<string, bigint>",
    },
    JSON_LINES,
    _REREPORTED_RUNS,
)
ATTENTION = Table(
    "attention_top",
    {
        "run_id": "string",
        "queue_position": "int",
        "station_name": "string",
        "bikes_available": "int",
        "docks_available": "int",
        "disabled_assets": "bigint",
        "health_status": "string",
        "bike_fill_ratio": "double",
    },
    CSV,
    _REREPORTED_RUNS,
)
ATTENTION_QUEUE = Table("attention_queue", ATTENTION.types | {"station_id": "string"})
HEALTH_SHARE = Table(
    "health_share",
    {
        "run_id": "string",
        "health_status": "string",
        "stations": "bigint",
        "station_pct": "double",
        "status_rank": "int",
    },
)
DAILY_METRICS = Table(
    "quality_metrics",
    {
        "load_date": "date",
        "source_mode": "string",
        "check_name": "string",
        "run_count": "bigint",
        "failed_runs": "bigint",
        "pass_rate": "double",
        "worst_observed": "double",
        "last_failed_run_id": "string",
    },
    retired=Table("republished_days", {"load_date": "date"}),
)


def get_run_summaries(gate_results: DataFrame) -> DataFrame:
    """Return the ``SUMMARIES`` rows for runs that passed the quality gate."""
    return gate_results.where("passed").withColumn(
        "health_breakdown", run_reports.health_breakdown()
    )


def attention(flagged_facts: DataFrame, gate_results: DataFrame) -> DataFrame:
    """Return the ``ATTENTION`` rows for passing runs, grouped by run and in queue order."""
    constrained = flagged_facts.where(F.col("is_known") & is_constrained())
    failed_runs = gate_results.where(~F.col("passed")).select("run_id")
    passing_facts = join_lookup(
        constrained, failed_runs, "run_id", "left_anti", spread_by="station_id"
    )
    return run_reports.attention_top(passing_facts).sortWithinPartitions(
        "run_id", "queue_position"
    )


def materialize_report_facts(flagged_facts: DataFrame) -> DataFrame:
    """Materialize only the fact columns that reports need, so the upstream join runs once."""
    name_if_constrained = F.when(is_constrained(), F.col("station_name")).alias(
        "station_name"
    )
    flag_cols = ("is_known", "is_negative", "is_misplaced", "health_status")
    count_cols = ("capacity", *quality.CHECKED_COUNTS)
    return materialize(
        flagged_facts.select(
            "run_id", "station_id", name_if_constrained, *flag_cols, *count_cols
        )
    )


def publish_run(
    export: Export, run: DataFolder, thresholds: Thresholds, area: ServiceArea
) -> None:
    """Validate a data folder's selected run and replace the entire export with its reports.

    If the run is unknown or fails a check, raise ``QualityError`` and leave the export unchanged.
    """
    facts = materialize(run.classified(thresholds))
    flagged_facts = quality.flag_fact_violations(
        enrich_with_stations(facts, run.stations, keep_orphans=True), area
    )
    gate_results = quality.assert_run_passes(flagged_facts, run.run_id)
    export.publish_together(
        {
            SUMMARIES: get_run_summaries(gate_results),
            ATTENTION: attention(flagged_facts, gate_results),
            CHECK_RESULTS: quality.build_check_results(gate_results),
            HEALTH_SHARE: run_reports.health_share(flagged_facts),
            ATTENTION_QUEUE: run_reports.build_attention_queue(facts, run.stations),
        }
    )


def report_runs(
    txn: Transaction, progress: DataFrame, flagged_facts: DataFrame
) -> Transaction:
    """Check loaded runs and add their reports to a transaction, replacing their earlier reports.

    ``flagged_facts`` holds the facts of the loaded runs, with health status and violation flags.
    ``progress`` lists every run; ``stopped_at`` is the outcome for those that were not loaded.
    """
    gate_results = materialize(
        quality.evaluate_quality_gate(
            quality.compute_run_metrics_with_health(flagged_facts)
        )
    )
    passed = F.col("passed")
    outcomes = progress.join(gate_results, "run_id", "left").select(
        "run_id",
        F.when(passed, "exported")
        .when(~passed, "failed_checks")
        .otherwise(F.col("stopped_at"))
        .alias("outcome"),
        "failed_checks",
        F.col("status_rows_present").alias("status_rows"),
        *(F.when(passed, F.col(name)).alias(name) for name in SUMMARY_COUNTS),
    )
    return (
        txn.upsert(RUN_OUTCOMES, outcomes)
        .append(CHECK_RESULTS, quality.build_check_results(gate_results))
        .append(SUMMARIES, get_run_summaries(gate_results))
        .append(ATTENTION, attention(flagged_facts, gate_results))
    )
