"""Per-run reports on station health and on which stations need attention first.

Inputs are classified facts enriched with station attributes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.functions.health import (
    STATUSES,
    disabled_assets,
    fill_ratio,
    is_constrained,
    severity,
)
from dockledger.functions.numbers import round_half_away_from_zero
from dockledger.operators.mart import enrich_with_stations
from dockledger.operators.ordered import OrderedGroups, row_number

ATTENTION_LIMIT = 25

_QUEUE_ORDER = ("severity", "most_disabled_first", "station_name", "station_id")


def get_largest_run_id(audit: DataFrame) -> str | None:
    """Return the id of the run with the most status rows, breaking ties by latest load time."""
    runs_by_size = audit.orderBy(
        F.desc("status_rows"), F.desc("loaded_at"), F.desc("run_id")
    )
    run = runs_by_size.select("run_id").first()
    return run.run_id if run else None


def filter_by_run_id(df: DataFrame, run_id: str | None) -> DataFrame:
    """Filter to one run. The id is a literal, so any text is safe and the filter is pushed down."""
    return df.where(F.col("run_id") == F.lit(run_id))


def get_run_health(run_facts: DataFrame) -> DataFrame:
    """Return one run's stations, each with the number of stations in the same health status."""
    status_counts = F.broadcast(
        count_stations_by_health(run_facts)
    )  # At most four rows.
    return run_facts.join(status_counts, ["run_id", "health_status"]).select(
        "run_id",
        "station_id",
        "station_name",
        "bikes_available",
        "docks_available",
        disabled_assets().alias("disabled_assets"),
        "health_status",
        fill_ratio().alias("bike_fill_ratio"),
        F.col("stations").alias("status_stations"),
    )


def count_stations_by_health(facts: DataFrame) -> DataFrame:
    """Count stations per run and health status, omitting statuses that do not occur."""
    return facts.groupBy("run_id", "health_status").agg(F.count("*").alias("stations"))


def health_share(facts: DataFrame) -> DataFrame:
    """Return station counts per run and health status, with percentage and rank within the run."""
    run_window = Window.partitionBy("run_id")
    percentage = 100.0 * F.col("stations") / F.sum("stations").over(run_window)
    return count_stations_by_health(facts).withColumns(
        {
            "station_pct": round_half_away_from_zero(percentage, 1),
            "status_rank": F.row_number().over(
                run_window.orderBy(F.desc("stations"), "health_status")
            ),
        }
    )


def health_breakdown() -> Column:
    """Build a map of health status to station count from a run summary, omitting zero counts."""
    counts = F.map_from_arrays(F.array(*map(F.lit, STATUSES)), F.array(*STATUSES))
    return F.map_filter(counts, lambda _, count: count > 0)


def get_attention_candidates(facts: DataFrame) -> DataFrame:
    """Return unhealthy facts with the columns that crews need and the queue's sort keys."""
    return facts.where(is_constrained()).select(
        "run_id",
        "station_id",
        "station_name",
        "bikes_available",
        "docks_available",
        disabled_assets().alias("disabled_assets"),
        "health_status",
        round_half_away_from_zero(fill_ratio(), 2).alias("bike_fill_ratio"),
        severity().alias("severity"),
        (-disabled_assets()).alias("most_disabled_first"),
    )


def _select_queue_columns(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "run_id",
        F.col("queue_position").cast("int"),
        "station_id",
        "station_name",
        "bikes_available",
        "docks_available",
        "disabled_assets",
        "health_status",
        "bike_fill_ratio",
    )


def build_attention_queue(
    classified_facts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Rank each run's constrained stations: most severe, then most disabled assets, then by name.

    Takes facts not yet joined to stations, so that large runs are detected without joining twice.
    """
    constrained = classified_facts.where(is_constrained())
    candidates = get_attention_candidates(enrich_with_stations(constrained, stations))
    run_groups = OrderedGroups.of(
        candidates, ["run_id"], _QUEUE_ORDER, origin=constrained
    )
    return _select_queue_columns(
        run_groups.annotate(queue_position=row_number()).rows()
    )


def attention_top(facts: DataFrame, limit: int = ATTENTION_LIMIT) -> DataFrame:
    """Return the top ``limit`` stations in each run's attention queue.

    Spark applies the limit in every task before the shuffle, so large runs need no skew handling.
    """
    queue_position = F.row_number().over(
        Window.partitionBy("run_id").orderBy(*_QUEUE_ORDER)
    )
    ranked = get_attention_candidates(facts).withColumn(
        "queue_position", queue_position
    )
    return _select_queue_columns(ranked.where(F.col("queue_position") <= limit))
