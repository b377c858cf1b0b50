"""Approximate monitoring metrics from mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.clock import utc_date
from dockledger.functions.health import in_service, is_constrained
from dockledger.operators.diagnostics import report_lag
from dockledger.operators.history import WEEK_DAYS
from dockledger.operators.joins import filter_known_stations
from dockledger.operators.mart import enrich_with_stations, with_stations

LAG_PERCENTILES = (50, 90, 99)
FILL_PERCENTILES = (10, 50, 90)
# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14


def _approx_percentiles(column: str, percentiles: tuple[int, ...]) -> Column:
    return F.approx_percentile(
        column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )


def report_lag_quantiles(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Estimate percentiles of station reporting lag per day and region."""
    return (
        enrich_with_stations(
            facts.where(F.col("last_reported_at").isNotNull()), stations
        )
        .withColumn("lag", report_lag())
        .groupBy(utc_date("snapshot_at").alias("snapshot_date"), "region_id")
        .agg(
            F.count("*").alias("lag_count"),
            _approx_percentiles("lag", LAG_PERCENTILES).alias("lags"),
        )
        .withColumns(
            {f"p{p}_seconds": F.col("lags")[i] for i, p in enumerate(LAG_PERCENTILES)}
        )
        .drop("lags")
    )


def fill_ratio_bands(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the min, max and percentiles of each station's fill ratio while in service.

    Dividing by capacity preserves order, so the bike counts are aggregated first and capacity is
    joined to just one row per station.
    """
    station_stats = (
        facts.where(in_service())
        .groupBy("station_id")
        .agg(
            F.count("*").alias("facts"),
            F.min("bikes_available").alias("least"),
            _approx_percentiles("bikes_available", FILL_PERCENTILES).alias("usual"),
            F.max("bikes_available").alias("most"),
        )
    )
    bike_counts = {
        "min": F.col("least"),
        **{f"p{p}": F.col("usual")[i] for i, p in enumerate(FILL_PERCENTILES)},
        "max": F.col("most"),
    }
    return with_stations(station_stats, stations.where(F.col("capacity") > 0)).select(
        "station_id",
        "capacity",
        "facts",
        *(
            (count / F.col("capacity")).alias(f"{name}_ratio")
            for name, count in bike_counts.items()
        ),
    )


def constrained_station_counts(
    classified_facts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count distinct stations per constrained status, for each day and its trailing week.

    The weekly count is estimated by merging seven daily sketches, so the facts are read only once.
    """
    station_days = (
        classified_facts.where(is_constrained())
        .groupBy("station_id", utc_date("snapshot_at").alias("day"), "health_status")
        .agg(F.count("*").alias("facts"))
    )
    daily_sketches = (
        filter_known_stations(station_days, stations)
        .groupBy("day", "health_status")
        .agg(
            F.sum("facts").alias("facts"),
            F.count("*").alias("day_stations"),
            F.hll_sketch_agg(F.xxhash64("station_id"), DISTINCT_PRECISION).alias(
                "sketch"
            ),
        )
    )
    is_snapshot_day = F.col("snapshot_date") == F.col("day")
    window_end_dates = F.sequence("day", F.date_add("day", WEEK_DAYS - 1))
    return (
        daily_sketches.withColumn("snapshot_date", F.explode(window_end_dates))
        .groupBy("snapshot_date", "health_status")
        .agg(
            F.max(F.when(is_snapshot_day, F.col("facts"))).alias("facts"),
            F.max(F.when(is_snapshot_day, F.col("day_stations"))).alias("day_stations"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_stations"),
        )
        .where(F.col("facts").isNotNull())
    )
