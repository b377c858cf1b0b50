"""Station health jobs that identify stations needing attention and persistent constraints."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.geo import DEFAULT_AREA, ServiceArea
from dockledger.functions.health import Thresholds
from dockledger.operators import (
    estimates,
    history,
    mart,
    run_reports,
    timelines,
    weather,
)
from dockledger.sources.data_folder import DataFolder
from dockledger.zones.reading import open_data

MART_VIEW = "station_health"


def _get_station_health(data: DataFolder, thresholds: Thresholds | None) -> DataFrame:
    return mart.enrich_with_stations(data.classified(thresholds), data.stations)


def station_health(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Build the station health mart for ad hoc queries and dashboards.

    Returns one row per fact for known stations, with current station attributes, the run's weather,
    health status and fill ratio. Also registers the result as the temporary view
    ``station_health``.
    """
    data = open_data(spark, data_dir)
    config = mart.create_config_df(spark, thresholds or data.thresholds)
    health = mart.station_health(data.facts, data.stations, data.weather, config)
    health.createOrReplaceTempView(MART_VIEW)
    return spark.table(MART_VIEW)


def single_run_health(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Return the health of every station in one run.

    Each row includes the number of stations in the run with the same health status. ``run_id``
    defaults to the audited run with the most status rows.
    """
    data = open_data(spark, data_dir)
    target_run_id = (
        run_reports.get_largest_run_id(data.audit) if run_id is None else run_id
    )
    facts = run_reports.filter_by_run_id(data.classified(thresholds), target_run_id)
    return run_reports.get_run_health(mart.enrich_with_stations(facts, data.stations))


def attention_top(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds | None = None,
    limit: int = run_reports.ATTENTION_LIMIT,
    run_id: str | None = None,
) -> DataFrame:
    """Return the top-priority stations in the attention queue for each run, or only for ``run_id``.

    Unlike the export, this includes runs that failed quality checks and writes nothing.
    """
    return run_reports.attention_top(
        _get_station_health(open_data(spark, data_dir, run_id), thresholds), limit
    )


def attention_queue(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rank constrained stations by priority for each run, or only for ``run_id``.

    Offline stations come first, then those low on bikes, then those low on docks. Within a status,
    stations with more disabled bikes and docks rank higher. Ties are broken by name and ID.
    """
    data = open_data(spark, data_dir, run_id)
    return run_reports.build_attention_queue(data.classified(thresholds), data.stations)


def health_share(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Return station counts and percentages by health status for each run, or only for ``run_id``.

    Statuses are ranked by descending count within each run. Statuses with no stations are omitted.
    """
    return run_reports.health_share(
        _get_station_health(open_data(spark, data_dir, run_id), thresholds)
    )


def constraint_history(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Compute how often stations were constrained over the full history, grouped by station name.

    Also returns mean bikes and docks. Stations that share a name are aggregated together, and names
    with fewer than three facts are excluded because the sample is too small.
    """
    data = open_data(spark, data_dir)
    totals = history.station_totals(data.classified(thresholds))
    return history.constraint_history(totals, data.stations)


def persistent_constraints(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds | None = None,
    limit: int = history.MOST_CONSTRAINED_LIMIT,
) -> DataFrame:
    """Return the most persistently constrained stations.

    Takes the top ``limit`` rows of the constraint history by constrained share, then by fact count.
    """
    return history.rank_most_constrained(
        constraint_history(spark, data_dir, thresholds), limit
    )


def current_station_health(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Return the latest known state of every station in the dimension.

    ``status_since`` is when the current health status began, and ``age_seconds`` is how far the
    reading lags the latest snapshot overall. Stations with no facts have null values.
    """
    data = open_data(spark, data_dir)
    return timelines.compute_current_health(data.classified(thresholds), data.stations)


def region_health_rollup(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Roll up daily health at three levels for drill-down reports.

    ``rollup_level`` is ``network``, ``region`` or ``region_type``, and distinguishes totals from
    groups whose region or type is null.
    """
    data = open_data(spark, data_dir)
    station_days = history.aggregate_station_days(data.classified(thresholds))
    return history.region_rollup(station_days, data.stations)


def health_map_grid(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds | None = None,
    area: ServiceArea = DEFAULT_AREA,
) -> DataFrame:
    """Aggregate daily health into grid cells of 1/200 of a degree.

    Each cell has its stations' mean constrained share and capacity, and its worst station.
    Stations outside the service area are excluded.
    """
    data = open_data(spark, data_dir)
    station_days = history.aggregate_station_days(data.classified(thresholds))
    return history.aggregate_by_grid_cell(station_days, data.stations, area)


def rolling_constraint_share(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Compute the week-over-week trend in constrained share for each station and day.

    Compares the seven-day window ending on that day with the preceding seven days. The trend is
    ``unknown`` if either window has fewer than three facts.
    """
    data = open_data(spark, data_dir)
    station_days = history.aggregate_station_days(data.classified(thresholds))
    return history.compute_weekly_trend(station_days, data.stations)


def weather_health_impact(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Compare shortage and outage rates across weather conditions.

    Returns the share of each constraint per combination of rain, temperature and wind bands. Facts
    with a missing measure are included in the ``unknown`` band.
    """
    data = open_data(spark, data_dir)
    return weather.compute_health_impact(
        data.classified(thresholds), data.stations, data.weather
    )


def approx_fill_ratio_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fill ratio percentiles for each station while it is in service.

    A band close to 0 or 1 suggests the wrong number of docks. The minimum and maximum are exact;
    the 10th, 50th and 90th percentiles have a rank error of at most 0.1%.
    """
    data = open_data(spark, data_dir)
    return estimates.fill_ratio_bands(data.facts, data.stations)


def approx_constrained_station_counts(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Count the distinct stations affected by each constraint, by day and by week.

    Daily counts are exact. Rolling seven-day counts are estimated from merged sketches, with a
    standard error under 1%.
    """
    data = open_data(spark, data_dir)
    return estimates.constrained_station_counts(
        data.classified(thresholds), data.stations
    )
