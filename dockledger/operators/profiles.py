"""Hourly station profiles and inventory anomaly detection.

Medians are exact. They are computed from a histogram of bike counts, whose size depends on a
station's number of distinct counts rather than its number of facts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.functions.clock import epoch_hour, hour_of_day, is_weekend
from dockledger.functions.health import CONSTRAINTS, has_status, in_service
from dockledger.operators.hot_keys import aggregate_by_key
from dockledger.operators.joins import join_back, filter_known_stations
from dockledger.session import materialize

MIN_FACTS = 8
MIN_DEVIATION = 2.0
MAX_SCORE = 4.0


def _build_histogram(
    facts: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Count facts and sum each measure, grouped by ``keys`` and ``bikes_available``."""
    bin_keys, measures = [*keys, "bikes_available"], {"facts": F.lit(1), **measures}

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy(*bin_keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    return aggregate_by_key(
        facts.withColumns(measures).select(*bin_keys, *measures),
        "station_id",
        sum_measures,
    )


def with_median(
    histogram: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add the median of ``value_column`` per key, weighted by the histogram's ``facts`` column."""
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(value_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_histogram = histogram.withColumn(
        "past_middle",
        2 * F.sum("facts").over(cumulative_window) - F.sum("facts").over(group_window),
    )
    lower = F.min(F.when(F.col("past_middle") >= 0, F.col(value_column))).over(
        group_window
    )
    upper = F.min(F.when(F.col("past_middle") > 0, F.col(value_column))).over(
        group_window
    )
    return cumulative_histogram.withColumn(
        output_column, (lower.cast("double") + upper) / 2
    ).drop("past_middle")


def build_hourly_profile(classified_facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate inventory and shortages by station, day type (weekday or weekend) and hour."""
    keys = ["station_id", "day_type", "hour_of_day"]
    hour = epoch_hour("snapshot_at")
    time_columns = {
        "day_type": F.when(is_weekend(hour), "weekend").otherwise("weekday"),
        "hour_of_day": hour_of_day(hour),
    }
    histogram = _build_histogram(
        classified_facts.withColumns(time_columns),
        keys,
        docks=F.col("docks_available"),
        **{status: has_status(status).cast("int") for status in CONSTRAINTS},
    )
    fact_count = F.sum("facts")
    profile = (
        with_median(histogram, keys, "bikes_available", "median_bikes")
        .groupBy(*keys)
        .agg(
            fact_count.alias("facts"),
            (F.sum(F.col("bikes_available") * F.col("facts")) / fact_count).alias(
                "avg_bikes"
            ),
            (F.sum("docks") / fact_count).alias("avg_docks"),
            F.max("median_bikes").alias("median_bikes"),
            *(
                (F.sum(status) / fact_count).alias(f"{status}_share")
                for status in CONSTRAINTS
            ),
        )
    )
    return filter_known_stations(profile, stations)


def inventory_anomalies(
    facts: DataFrame, max_score: float = MAX_SCORE, min_facts: int = MIN_FACTS
) -> DataFrame:
    """Return in-service facts whose bike count is an outlier for the station and hour of day.

    The score is the difference from the median divided by the median absolute deviation (MAD).
    The MAD has a floor so that near-constant stations are not flagged for one-bike changes.
    """
    keys = ["station_id", "hour_of_day"]
    in_service_facts = facts.where(in_service()).withColumn(
        "hour_of_day", hour_of_day(epoch_hour("snapshot_at"))
    )
    histogram = _build_histogram(in_service_facts, keys)
    residual = F.col("bikes_available") - F.col("median_bikes")
    deviations = (
        with_median(histogram, keys, "bikes_available", "median_bikes")
        .withColumn("group_facts", F.sum("facts").over(Window.partitionBy(*keys)))
        .where(F.col("group_facts") >= min_facts)
        .withColumn("deviation", F.abs(residual))
    )
    outliers = (
        with_median(deviations, keys, "deviation", "median_deviation")
        .withColumn(
            "score", residual / F.greatest("median_deviation", F.lit(MIN_DEVIATION))
        )
        .where(F.abs("score") > max_score)
    )
    join_keys = [*keys, "bikes_available"]
    return join_back(
        in_service_facts, materialize(outliers), join_keys, spread_by="run_id"
    ).select(
        "run_id",
        "station_id",
        "snapshot_at",
        "bikes_available",
        "median_bikes",
        "median_deviation",
        "score",
    )
