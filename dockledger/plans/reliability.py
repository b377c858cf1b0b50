"""Station time series jobs: reliability, outages, flows and daily usage patterns."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.health import Thresholds
from dockledger.operators import hourly, profiles, timelines
from dockledger.zones.reading import open_data


def station_daily_reliability(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Compute the seconds spent in each health status per station and day.

    Time weighting prevents frequent polling from skewing the results. Each fact is valid until the
    next one, for at most two hours, and intervals are split at midnight.
    """
    data = open_data(spark, data_dir)
    return timelines.compute_daily_reliability(
        data.classified(thresholds), data.stations
    )


def constraint_episodes(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Find each continuous period in which a station had the same constraint.

    ``ended_by`` is the next health status, ``gap`` if there was no data for over two hours, or
    ``open`` if the station has no later facts.
    """
    data = open_data(spark, data_dir)
    return timelines.find_constraint_episodes(
        data.classified(thresholds), data.stations
    )


def outage_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize station outage recovery times by region.

    Returns the outage count and the mean, median and 90th percentile duration. Ongoing outages are
    counted but excluded from the duration statistics.
    """
    data = open_data(spark, data_dir)
    return timelines.compute_outage_recovery(data.facts, data.stations)


def inferred_station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each station's daily bike flows from inventory changes.

    The feeds contain no trip data. A change of ten or more bikes between consecutive facts is
    attributed to a truck, and a smaller change to riders.
    """
    return timelines.infer_daily_flows(open_data(spark, data_dir).facts)


def maintenance_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each region's maintenance backlog, longest wait first.

    Includes stations whose latest fact has disabled bikes or docks. The wait is measured from the
    start of the current continuous period with disabled equipment.
    """
    data = open_data(spark, data_dir)
    return timelines.build_maintenance_backlog(data.facts, data.stations)


def health_transitions(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Compute hour-to-hour transition probabilities between health statuses.

    Returns a count and probability per hour of day, status and next status, using each station's
    last fact in consecutive clock hours.
    """
    data = open_data(spark, data_dir)
    return hourly.health_transitions(data.classified(thresholds), data.stations)


def hourly_fleet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each region's inventory to hourly intervals.

    At each hour boundary, a station contributes its latest fact if that is under three hours old.
    This keeps totals comparable across hours even when polling is irregular.
    """
    data = open_data(spark, data_dir)
    return hourly.fleet_inventory(data.facts, data.stations)


def demand_based_thresholds(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Suggest demand-based thresholds per station and six-hour period of the day.

    Each is the 90th percentile of the station's hourly drops, floored at the global threshold.
    ``newly_constrained`` counts the readings that would be reclassified from healthy to low.
    """
    data = open_data(spark, data_dir)
    return hourly.compute_demand_thresholds(
        data.facts, data.stations, thresholds or data.thresholds
    )


def station_hour_profile(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Build hourly weekday and weekend profiles for each station.

    Returns the mean and median bikes, the mean docks and the share of each constraint, for use in
    shift planning.
    """
    data = open_data(spark, data_dir)
    return profiles.build_hourly_profile(data.classified(thresholds), data.stations)


def inventory_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect facts whose bike count is an outlier for the station and hour of day.

    An outlier is more than 4 median absolute deviations from the median. Only in-service facts are
    considered, and only for hours of day with at least eight such facts.
    """
    return profiles.inventory_anomalies(open_data(spark, data_dir).facts)
