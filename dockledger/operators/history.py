"""Historical reports on persistently constrained stations, regions and grid cells.

Facts are classified and aggregated per station before station attributes are joined. This keeps
the shuffle proportional to the dimension and avoids skew from frequently polled stations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockledger.functions.clock import utc_date
from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.functions.health import (
    HEALTHY,
    STATUSES,
    Thresholds,
    health_status,
    is_constrained,
    status_counts,
)
from dockledger.functions.numbers import round_half_away_from_zero, sum_if
from dockledger.operators.joins import filter_known_stations
from dockledger.operators.mart import with_stations

MIN_FACTS = 3
MOST_CONSTRAINED_LIMIT = 20
CELLS_PER_DEGREE = 200
WEEK_DAYS = 7
TOTAL_COLUMNS = ("facts", "constrained", "bikes", "docks")


def station_totals(classified_facts: DataFrame) -> DataFrame:
    """Compute the additive ``TOTAL_COLUMNS`` per station, including those not in the dimension."""
    return classified_facts.groupBy("station_id").agg(
        F.count("*").alias("facts"),
        F.count_if(is_constrained()).alias("constrained"),
        F.sum("bikes_available").alias("bikes"),
        F.sum("docks_available").alias("docks"),
    )


def adjust_totals(totals: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Incrementally update station totals with added and removed classified facts."""
    retractions = station_totals(removed).withColumns(
        {name: -F.col(name) for name in TOTAL_COLUMNS}
    )
    return (
        totals.unionByName(station_totals(added))
        .unionByName(retractions)
        .groupBy("station_id")
        .agg(*(F.sum(name).alias(name) for name in TOTAL_COLUMNS))
        .where(F.col("facts") > 0)
    )


def constraint_history(
    totals: DataFrame, stations: DataFrame, min_facts: int = MIN_FACTS
) -> DataFrame:
    """Compute the constrained share per current station name, merging stations that share one."""
    fact_count = F.sum("facts")
    return (
        with_stations(totals, stations)
        .groupBy("station_name")
        .agg(
            fact_count.alias("snapshots"),
            round_half_away_from_zero(F.sum("constrained") / fact_count, 3).alias(
                "constrained_share"
            ),
            round_half_away_from_zero(F.sum("bikes") / fact_count, 1).alias(
                "avg_bikes"
            ),
            round_half_away_from_zero(F.sum("docks") / fact_count, 1).alias(
                "avg_docks"
            ),
        )
        .where(F.col("snapshots") >= min_facts)
    )


def rank_most_constrained(
    history: DataFrame, limit: int = MOST_CONSTRAINED_LIMIT
) -> DataFrame:
    """Return the top stations by constrained share, then snapshot count, ranked from 1."""
    sort_order = [
        F.desc("constrained_share"),
        F.desc("snapshots"),
        F.asc("station_name"),
    ]
    top_stations = history.orderBy(*sort_order).limit(limit)
    return top_stations.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("list_position"), "*"
    )


def compute_health_restatement(
    facts: DataFrame,
    stations: DataFrame,
    old_thresholds: Thresholds,
    new_thresholds: Thresholds,
) -> DataFrame:
    """Count facts and stations per day by their health status under the old and new thresholds."""
    group_cols = {
        "snapshot_date": utc_date("snapshot_at"),
        "old_status": health_status(old_thresholds),
        "new_status": health_status(new_thresholds),
    }
    station_counts = (
        facts.withColumns(group_cols).groupBy("station_id", *group_cols).count()
    )
    return (
        filter_known_stations(station_counts, stations)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("facts"), F.count("*").alias("stations"))
    )


def aggregate_station_days(classified_facts: DataFrame) -> DataFrame:
    """Compute the fact count, health status counts and bike total per station and day."""
    return classified_facts.groupBy(
        "station_id", utc_date("snapshot_at").alias("snapshot_date")
    ).agg(
        F.count("*").alias("facts"),
        *status_counts(),
        F.sum("bikes_available").alias("bikes"),
    )


def region_rollup(station_days: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up daily totals for the network, each region, and each station type within a region."""
    group_keys = ["snapshot_date", "region_id", "station_type"]
    has_capacity = F.col("capacity") > 0
    fill_ratio_sum = F.sum(F.when(has_capacity, F.col("bikes") / F.col("capacity")))
    rollup_level = (
        F.when(F.grouping("region_id") == 1, "network")
        .when(F.grouping("station_type") == 1, "region")
        .otherwise("region_type")
    )
    measures = {
        "stations": F.count("*"),
        **{name: F.sum(name) for name in ("facts", *STATUSES)},
        "avg_fill_ratio": fill_ratio_sum / F.sum(F.when(has_capacity, F.col("facts"))),
    }
    return (
        with_stations(station_days, stations)
        .groupingSets([group_keys[:1], group_keys[:2], group_keys], *group_keys)
        .agg(
            rollup_level.alias("rollup_level"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .select("snapshot_date", "rollup_level", "region_id", "station_type", *measures)
    )


def aggregate_by_grid_cell(
    station_days: DataFrame,
    stations: DataFrame,
    area: ServiceArea = DEFAULT_AREA,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Compute daily constrained shares per grid cell, weighting stations equally at any poll rate."""
    worst_station = F.min(
        F.struct((-F.col("share")).alias("greatest_first"), "station_id")
    )
    return (
        with_stations(station_days, stations.where(area.contains()))
        .withColumn("share", (F.col("facts") - F.col(HEALTHY)) / F.col("facts"))
        .groupBy(
            "snapshot_date",
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_row"),
            F.floor(F.col("longitude") * cells_per_degree)
            .cast("int")
            .alias("cell_col"),
        )
        .agg(
            F.count("*").alias("stations"),
            sum_if(F.col("capacity") > 0, F.col("capacity")).alias("capacity_total"),
            F.avg("share").alias("mean_share"),
            worst_station.station_id.alias("worst_station_id"),
            F.max("share").alias("worst_share"),
        )
    )


def compute_weekly_trend(
    station_days: DataFrame, stations: DataFrame, min_facts: int = MIN_FACTS
) -> DataFrame:
    """Compare each station's constrained share over the trailing week with the prior week."""
    station_window = Window.partitionBy("station_id").orderBy(
        F.unix_date("snapshot_date")
    )
    period_windows = {
        "week": station_window.rangeBetween(1 - WEEK_DAYS, 0),
        "prior": station_window.rangeBetween(1 - 2 * WEEK_DAYS, -WEEK_DAYS),
    }
    period_metrics = []
    for name, window in period_windows.items():
        fact_count = F.sum("facts").over(window)
        period_metrics.append(F.coalesce(fact_count, F.lit(0)).alias(f"{name}_facts"))
        period_metrics.append(
            ((fact_count - F.sum(HEALTHY).over(window)) / fact_count).alias(
                f"{name}_share"
            )
        )
    trend = (
        F.when(F.least("week_facts", "prior_facts") < min_facts, "unknown")
        .when(F.col("week_share") > F.col("prior_share"), "worse")
        .when(F.col("week_share") < F.col("prior_share"), "better")
        .otherwise("level")
    )
    return (
        filter_known_stations(station_days, stations)
        .select("station_id", "snapshot_date", *period_metrics)
        .withColumn("trend", trend)
    )
