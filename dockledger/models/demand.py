"""Hourly demand models: weather sensitivity and unmet demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.functions.clock import HOUR_SECONDS, epoch_hour, hour_of_day, is_weekend
from dockledger.functions.health import in_service
from dockledger.functions.numbers import is_finite, sum_if
from dockledger.operators.hourly import hourly_readings, pair_readings
from dockledger.operators.joins import filter_known_stations
from dockledger.operators.mart import with_stations, with_weather
from dockledger.operators.ordered import with_rank
from dockledger.operators.timelines import TRUCK_MOVE_BIKES
from dockledger.operators.weather import rain_band, temperature_band
from dockledger.session import materialize

MIN_EXAMPLES = 24
MAX_SQUARED_CORRELATION = 0.99
EPSILON = 1e-9

# Smoothing weight, in hours or trips, used to shrink each estimate towards a coarser average.
_PRIOR_WEIGHT = 2.0
_CONDITION_COLUMNS = ("hour_of_day", "is_weekend", "rain_band", "temperature_band")
_TRIP_COLUMNS = ("rides", "returns")
_BLOCKED_STATES = ("empty", "full", "offline")


def _hourly_changes_with_weather(
    facts: DataFrame,
    weather: DataFrame,
    *extra_columns: Column,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Pair consecutive hourly readings, adding the ``change`` in bikes and the later run's weather.

    Weather is joined first, while rows are narrow, so the pairs stay partitioned by station.
    """
    weather_columns = ("temperature_c", "precipitation_mm")
    readings = hourly_readings(
        with_weather(
            facts.withColumn("in_service", in_service()), weather, is_scan=True
        ),
        F.col("bikes_available").cast("bigint").alias("bikes"),
        F.col("docks_available").alias("docks"),
        "in_service",
        *extra_columns,
        *weather_columns,
        counts=counts,
    )
    pairs = pair_readings(readings).withColumn(
        "change", F.col("later.bikes") - F.col("now.bikes")
    )
    return pairs.withColumns({name: F.col("later")[name] for name in weather_columns})


def fit_weather_sensitivity(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a per-station least-squares regression of hourly turnover on temperature and rain.

    With two regressors there is a closed-form solution in means and covariances, so one aggregation
    fits all stations. Coefficients are null if a regressor is constant or the two are nearly collinear.
    """
    temperature = F.col("temperature_c")
    rain = F.col("precipitation_mm")
    turnover = F.abs("change")
    moments = (
        _hourly_changes_with_weather(facts, weather)
        .where(F.col("now.in_service") & F.col("later.in_service"))
        .where(is_finite(temperature) & is_finite(rain))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("examples"),
            F.avg(turnover).alias("mean_turnover"),
            F.avg(temperature).alias("mean_heat"),
            F.avg(rain).alias("mean_rain"),
            F.var_pop(temperature).alias("heat_heat"),
            F.var_pop(rain).alias("rain_rain"),
            F.covar_pop(temperature, rain).alias("heat_rain"),
            F.covar_pop(temperature, turnover).alias("heat_turnover"),
            F.covar_pop(rain, turnover).alias("rain_turnover"),
            (
                (F.min(temperature) < F.max(temperature)) & (F.min(rain) < F.max(rain))
            ).alias("both_vary"),
        )
        .where(F.col("examples") >= MIN_EXAMPLES)
    )
    var_product = F.expr("heat_heat * rain_rain")
    cov_squared = F.pow("heat_rain", 2)
    is_solvable = F.col("both_vary") & (
        cov_squared <= MAX_SQUARED_CORRELATION * var_product
    )
    per_degree, per_mm = (
        F.try_divide(F.expr(numerator), F.when(is_solvable, var_product - cov_squared))
        for numerator in (
            "heat_turnover * rain_rain - rain_turnover * heat_rain",
            "rain_turnover * heat_heat - heat_turnover * heat_rain",
        )
    )
    mean_weather_effect = per_degree * F.col("mean_heat") + per_mm * F.col("mean_rain")
    coefficients = {
        "intercept": F.col("mean_turnover") - mean_weather_effect,
        "per_degree": per_degree,
        "per_mm": per_mm,
    }
    return moments.select(
        "station_id",
        "examples",
        "mean_turnover",
        *(
            F.when(F.abs(v) < EPSILON, 0.0).otherwise(v).alias(name)
            for name, v in coefficients.items()
        ),
    )


def _select_hourly_counts(trip_counts: DataFrame) -> DataFrame:
    served_columns = (f"{trip_type}_served" for trip_type in _TRIP_COLUMNS)
    valid_counts = (
        F.when(F.col(name) >= 0, F.col(name)).alias(name) for name in served_columns
    )
    return trip_counts.select(
        "station_id", epoch_hour("hour_start").alias("hour"), *valid_counts
    )


def _with_served_trips(pairs: DataFrame, trip_counts: DataFrame | None) -> DataFrame:
    """Add each hour's served rides and returns, from trip counts or else the net change in bikes.

    Values are null when unknown: a counter failed, or a truck rebalanced the station.
    """
    if trip_counts is None:
        change = F.when(F.abs("change") < TRUCK_MOVE_BIKES, F.col("change"))
        net_trips = {
            "rides": (F.abs(change) - change) / 2,
            "returns": (F.abs(change) + change) / 2,
        }
        return pairs.withColumns(
            {f"{trip_type}_served": net_trips[trip_type] for trip_type in _TRIP_COLUMNS}
        )

    midpoint_hour = F.floor(
        (F.col("now.seconds") + F.col("later.seconds")) / (2 * HOUR_SECONDS)
    )
    reading = F.when(midpoint_hour == F.col("hour"), F.col("now")).otherwise(
        F.col("later")
    )
    served_columns = {
        f"{trip_type}_served": reading[f"{trip_type}_served"]
        for trip_type in _TRIP_COLUMNS
    }
    return pairs.withColumns(served_columns).withColumn("hour", midpoint_hour)


def _build_hourly_demand(
    facts: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    trip_counts: DataFrame | None,
) -> DataFrame:
    """Return the conditions, blocked fractions and served trips for each station and hour.

    ``rides`` and ``returns`` hold uncensored demand: the served trips, or null if they were blocked.
    """

    def fraction_of_hour(predicate) -> Column:
        return (
            predicate(F.col("now")).cast("int") + predicate(F.col("later")).cast("int")
        ) / 2

    offline = fraction_of_hour(lambda reading: ~reading.in_service)
    empty = fraction_of_hour(lambda reading: reading.in_service & (reading.bikes <= 0))
    full = fraction_of_hour(lambda reading: reading.in_service & (reading.docks <= 0))
    seconds = F.unix_seconds("snapshot_at").alias("seconds")
    pairs = _hourly_changes_with_weather(
        facts,
        weather,
        seconds,
        counts=trip_counts and _select_hourly_counts(trip_counts),
    )
    return _with_served_trips(
        filter_known_stations(pairs, stations), trip_counts
    ).select(
        "station_id",
        hour_of_day(F.col("hour")).alias("hour_of_day"),
        is_weekend(F.col("hour")).alias("is_weekend"),
        rain_band().alias("rain_band"),
        temperature_band().alias("temperature_band"),
        empty.alias("empty"),
        full.alias("full"),
        offline.alias("offline"),
        "rides_served",
        "returns_served",
        F.when(empty + offline == 0, F.col("rides_served")).alias("rides"),
        F.when(full + offline == 0, F.col("returns_served")).alias("returns"),
    )


def _with_network_rates(hourly_demand: DataFrame) -> DataFrame:
    """Add the network-wide ``rides_rate`` and ``returns_rate`` for each hour's conditions."""
    hour_window = Window.partitionBy("hour_of_day")
    rates = []
    for trip_type in _TRIP_COLUMNS:
        total = F.coalesce(F.sum(trip_type), F.lit(0))
        count = F.count(trip_type)
        prior_rate = F.sum(total).over(hour_window) / F.greatest(
            F.sum(count).over(hour_window), F.lit(1)
        )
        rate = (total + _PRIOR_WEIGHT * prior_rate) / (count + _PRIOR_WEIGHT)
        rates.append(rate.alias(f"{trip_type}_rate"))
    # Safe to broadcast: one row per combination of conditions, at most 24 x 2 x 4 x 4.
    network_rates = F.broadcast(hourly_demand.groupBy(*_CONDITION_COLUMNS).agg(*rates))
    return hourly_demand.join(network_rates, list(_CONDITION_COLUMNS))


def _aggregate_by_hour_of_day(hourly_demand: DataFrame, has_counts: bool) -> DataFrame:
    """Aggregate hourly rows into the totals that the estimate needs, per station and hour of day.

    ``usual`` sums the network rate where demand was observed, and ``blocked`` where it was censored:
    over the whole hour if a count of ``served`` trips exists, otherwise over the blocked fraction.
    """
    aggregations = [
        F.count("*").alias("observed"),
        *(F.sum(state).alias(state) for state in _BLOCKED_STATES),
    ]
    for trip_type, state in zip(_TRIP_COLUMNS, _BLOCKED_STATES):
        is_observed = F.col(trip_type).isNotNull()
        rate = F.col(f"{trip_type}_rate")
        blocked_fraction = F.col(state) + F.col("offline")
        served = F.col(f"{trip_type}_served")
        has_censored_count = (
            F.lit(has_counts) & (blocked_fraction > 0) & served.isNotNull()
        )
        aggregations += [
            sum_if(is_observed, F.col(trip_type)).alias(f"{trip_type}_seen"),
            sum_if(is_observed, rate).alias(f"{trip_type}_usual"),
            F.sum(
                F.when(has_censored_count, rate).otherwise(rate * blocked_fraction)
            ).alias(f"{trip_type}_blocked"),
            sum_if(has_censored_count, served).alias(f"{trip_type}_served"),
        ]
    return hourly_demand.groupBy("station_id", "hour_of_day").agg(*aggregations)


def _with_expected_trips(totals: DataFrame) -> DataFrame:
    """Add ``expected_rides`` and ``expected_returns`` for the time that a station was blocked.

    The network rate for the hour's conditions is scaled by the station-to-network demand ratio at
    that hour of day. Ratios with little data are shrunk towards the next coarser level, so a
    station that is always empty at 08:00 still gets an estimate for that hour.
    """
    expected_columns = {}
    for trip_type in _TRIP_COLUMNS:
        factor = F.lit(1.0)
        for keys in (["station_id"], ["station_id", "hour_of_day"]):
            observed = F.sum(f"{trip_type}_seen").over(Window.partitionBy(*keys))
            baseline = F.sum(f"{trip_type}_usual").over(Window.partitionBy(*keys))
            factor = (observed + _PRIOR_WEIGHT * factor) / (baseline + _PRIOR_WEIGHT)
        expected_columns[f"expected_{trip_type}"] = (
            F.col(f"{trip_type}_blocked") * factor
        )
    return totals.withColumns(expected_columns)


def estimate_unmet_demand(
    facts: DataFrame,
    stations: DataFrame,
    weather: DataFrame,
    trip_counts: DataFrame | None = None,
) -> DataFrame:
    """Rank stations by estimated rides and returns lost while empty, full or offline, highest first.

    Demand is estimated from the hours in which a station could serve it. In other hours, the loss
    is that demand minus the trips recorded in ``trip_counts`` or, if the hour has no count, the
    demand during its blocked fraction. Without ``trip_counts``, demand is inferred from net changes
    in bikes, where a ride and a return cancel out, so the losses are a lower bound.
    """

    def sum_lost_trips(trip_type: str) -> Column:
        shortfall = F.col(f"expected_{trip_type}") - F.col(f"{trip_type}_served")
        return F.greatest(F.sum(shortfall), F.lit(0.0)).alias(f"lost_{trip_type}")

    hourly_demand = _with_network_rates(
        materialize(_build_hourly_demand(facts, stations, weather, trip_counts))
    )
    totals = _with_expected_trips(
        _aggregate_by_hour_of_day(hourly_demand, has_counts=trip_counts is not None)
    )
    losses = totals.groupBy("station_id").agg(
        *(
            F.sum(state).alias(f"{state}_hours")
            for state in ("observed", *_BLOCKED_STATES)
        ),
        *map(sum_lost_trips, _TRIP_COLUMNS),
    )
    lost_trips = F.col("lost_rides") + F.col("lost_returns")
    enriched_losses = with_stations(losses, stations).select(
        "station_id",
        "station_name",
        "region_id",
        *losses.columns[1:],
        lost_trips.alias("lost_trips"),
    )
    rank_input = materialize(enriched_losses.withColumn("costliest_first", -lost_trips))
    ranked_losses = with_rank(
        rank_input, ["costliest_first", "station_id"], "cost_rank"
    )
    return ranked_losses.select("cost_rank", *enriched_losses.columns)
