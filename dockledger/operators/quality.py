"""The six data quality checks that a run must pass before its reports are published.

All six derive from counts aggregated for all runs at once. A failed check does not skip the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.clock import utc_date
from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.functions.health import STATUSES, has_status
from dockledger.operators.joins import join_back, join_lookup, filter_by_runs
from dockledger.operators.validation import STATION_RULES, STATUS_RULES
from dockledger.session import materialize
from dockledger.sources.tables import COORDINATE_COLUMNS, StagedRuns

# E-bikes are already included in the bike counts.
CHECKED_COUNTS = (
    "bikes_available",
    "bikes_disabled",
    "docks_available",
    "docks_disabled",
)


class QualityError(RuntimeError):
    """Raised when a run fails one or more checks. ``failed_checks`` lists their names."""

    def __init__(self, message: str, failed_checks: str) -> None:
        super().__init__(message)
        self.failed_checks = failed_checks


@dataclass(frozen=True)
class QualityCheck:
    """A SQL metric over a run's counts, and the comparison that it must satisfy."""

    name: str
    observed: str
    expectation: str
    comparison: str = "= 0"

    @property
    def passes(self) -> str:
        """SQL predicate that is true when a run's metrics pass this check."""
        return f"{self.name} {self.comparison}"

    @property
    def more_is_better(self) -> bool:
        """Whether the check sets a minimum threshold rather than counting violations."""
        return self.comparison.startswith(">")


# The checks in reporting order, with their published names and expectations.
CHECKS = (
    QualityCheck("status_rows_present", "facts", "> 0", comparison="> 0"),
    QualityCheck(
        "no_duplicate_station_status", "facts - distinct_stations", "= 0 duplicates"
    ),
    QualityCheck("no_orphan_station_status", "facts - station_count", "= 0 orphans"),
    QualityCheck("nonnegative_inventory", "negative", "= 0 invalid rows"),
    QualityCheck("valid_station_coordinates", "misplaced", "= 0 outside bounds"),
    QualityCheck(
        "station_metadata_coverage",
        "station_count / greatest(facts, 1)",
        ">= 95%",
        comparison=">= 0.95",
    ),
)


def _has_negative_count() -> Column:
    return F.least(*CHECKED_COUNTS) < 0


def flag_fact_violations(
    facts: DataFrame, area: ServiceArea = DEFAULT_AREA
) -> DataFrame:
    """Add violation flags to facts, which must be joined to stations with orphans retained."""
    return facts.withColumns(
        {
            "is_negative": _has_negative_count(),
            "is_misplaced": F.col("is_known") & ~area.contains(),
        }
    )


def flag_staged_violations(
    staged: StagedRuns, stations: DataFrame, area: ServiceArea = DEFAULT_AREA
) -> DataFrame:
    """Add violation flags to staged status rows. A run's staged stations override the dimension."""
    is_outside = ~F.coalesce(area.contains(), F.lit(False))
    staged_stations = (
        STATION_RULES.typed(staged.stations)
        .where(F.col("station_id").isNotNull())
        .groupBy("run_id", "station_id")
        .agg(F.bool_or(is_outside).alias("listed_outside"))
    )
    dim_stations = stations.select("station_id", is_outside.alias("stored_outside"))
    status = STATUS_RULES.typed(
        filter_by_runs(staged.status, staged.runs, spread_by="station_id")
    )
    status = join_lookup(status, dim_stations, "station_id", "left", spread_by="run_id")
    return (
        join_back(status, staged_stations, ["run_id", "station_id"], "left")
        .withColumn("is_misplaced", F.coalesce("listed_outside", "stored_outside"))
        .withColumns(
            {
                "is_known": F.col("is_misplaced").isNotNull(),
                "is_negative": _has_negative_count(),
            }
        )
    )


def compute_run_metrics(
    flagged_facts: DataFrame, runs: DataFrame | None = None, also: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per run with a metric column per check. ``runs`` without facts get zeros."""
    counts = flagged_facts.groupBy("run_id").agg(
        F.count("*").alias("facts"),
        F.count_distinct("station_id").alias("distinct_stations"),
        F.count_if("is_known").alias("station_count"),
        F.count_if("is_negative").alias("negative"),
        F.count_if("is_misplaced").alias("misplaced"),
        *also,
    )
    if runs is not None:
        counts = counts.join(runs.select("run_id"), "run_id", "full").fillna(0)
    return counts.selectExpr(
        "*", *(f"double({c.observed}) AS {c.name}" for c in CHECKS)
    )


def compute_run_metrics_with_health(
    flagged_facts: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Compute run metrics and known-station counts by health in one pass over classified facts."""
    health_counts = [
        F.count_if(F.col("is_known") & has_status(s)).alias(s) for s in STATUSES
    ]
    return compute_run_metrics(flagged_facts, runs, also=health_counts)


def build_check_results(metrics: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot metrics into one row per run and check, in check order, with ``extra_columns``."""
    results_sql = ", ".join(
        f"""struct({order} AS check_order, '{check.name}' AS check_name, {check.passes} AS passed,
                   {check.name} AS observed, '{check.expectation}' AS expectation)"""
        for order, check in enumerate(CHECKS, start=1)
    )
    return metrics.selectExpr("run_id", *extra_columns, f"inline(array({results_sql}))")


def build_audited_check_results(
    flagged_facts: DataFrame, audit: DataFrame
) -> DataFrame:
    """Build check results for exactly the runs in ``audit``, with load time and source mode."""
    metrics = audit.join(compute_run_metrics(flagged_facts), "run_id", "left").fillna(0)
    return build_check_results(metrics, "loaded_at", "source_mode")


def evaluate_quality_gate(metrics: DataFrame) -> DataFrame:
    """Add a ``passed`` flag per run and, on failure, the failed checks and an error message."""
    failed_names_sql = ", ".join(f"if({c.passes}, NULL, '{c.name}')" for c in CHECKS)
    details_sql = ", ".join(
        f"if({c.passes}, NULL, '{c.name} observed ' || {c.name} || ' (expected {c.expectation})')"
        for c in CHECKS
    )
    message_sql = (
        f"'run ' || run_id || ' is blocked: ' || concat_ws('; ', {details_sql})"
    )
    return metrics.selectExpr(
        "*",
        " + ".join(f"int(NOT {check.passes})" for check in CHECKS) + " AS failed_count",
    ).selectExpr(
        "*",
        "failed_count = 0 AS passed",
        f"if(failed_count = 0, NULL, concat_ws(',', {failed_names_sql})) AS failed_checks",
        f"if(failed_count = 0, NULL, {message_sql}) AS message",
    )


def assert_run_passes(flagged_facts: DataFrame, run_id: str) -> DataFrame:
    """Apply the quality gate to one run's classified facts and return the run summary.

    Raises a single ``QualityError`` listing every failed check. An unknown run fails the gate.
    """
    run = flagged_facts.sparkSession.range(1, numPartitions=1).select(
        F.lit(run_id).alias("run_id")
    )
    summary = materialize(
        evaluate_quality_gate(compute_run_metrics_with_health(flagged_facts, run))
    )
    result = summary.first()
    if not result.passed:
        raise QualityError(result.message, result.failed_checks)
    return summary


def get_violating_rows(flagged_facts: DataFrame) -> DataFrame:
    """Return one row per fact and violated check."""
    violations = F.array(
        F.when(~F.col("is_known"), "no_orphan_station_status"),
        F.when(F.col("is_negative"), "nonnegative_inventory"),
        F.when(F.col("is_misplaced"), "valid_station_coordinates"),
    )
    return (
        flagged_facts.where(
            ~F.col("is_known") | F.col("is_negative") | F.col("is_misplaced")
        )
        .withColumn("check_name", F.explode(violations))
        .where(F.col("check_name").isNotNull())
        .select(
            "run_id",
            "station_id",
            "check_name",
            "station_name",
            *COORDINATE_COLUMNS,
            *CHECKED_COUNTS,
        )
    )


def compute_daily_metrics(flagged_facts: DataFrame, audit: DataFrame) -> DataFrame:
    """Compute the pass rate and worst observed value per load date, source mode and check."""
    failed = ~F.col("passed")
    higher_is_better = F.col("check_name").isin(
        [c.name for c in CHECKS if c.more_is_better]
    )
    return (
        build_audited_check_results(flagged_facts, audit)
        .groupBy(utc_date("loaded_at").alias("load_date"), "source_mode", "check_name")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(failed).alias("failed_runs"),
            (F.count_if("passed") / F.count("*")).alias("pass_rate"),
            F.when(higher_is_better, F.min("observed"))
            .otherwise(F.max("observed"))
            .alias("worst_observed"),
            F.max(F.when(failed, F.struct("loaded_at", "run_id"))).run_id.alias(
                "last_failed_run_id"
            ),
        )
    )
