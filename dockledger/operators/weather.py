"""Forward-fill missing weather measures and compare station health across weather conditions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.health import CONSTRAINTS, status_counts
from dockledger.functions.numbers import nan_to_null
from dockledger.operators.joins import join_back
from dockledger.operators.mart import enrich_with_stations, with_weather
from dockledger.operators.ordered import OrderedGroups, last_non_null
from dockledger.session import materialize
from dockledger.sources.tables import COORDINATE_COLUMNS, WEATHER_MEASURES

FILL_LOOKBACK_HOURS = 3
HEAVY_RAIN_MM = 2.5
MILD_FROM_C = 10
WARM_FROM_C = 20
WINDY_FROM_KMH = 20


def _replace_nan_with_null(weather: DataFrame) -> DataFrame:
    return weather.withColumns(
        {measure: nan_to_null(measure) for measure in WEATHER_MEASURES}
    )


def forward_fill_measures(
    weather: DataFrame, lookback_hours: int = FILL_LOOKBACK_HOURS
) -> DataFrame:
    """Forward-fill missing measures per location from the latest reading within ``lookback_hours``.

    Many runs share an observation, so observations are deduplicated before looking up fill values.
    """
    cleaned = _replace_nan_with_null(weather)
    observation_keys = [*COORDINATE_COLUMNS, "observed_at"]
    readings = cleaned.groupBy(*observation_keys).agg(
        *(
            F.max_by(m, F.when(F.col(m).isNotNull(), F.col("run_id"))).alias(m)
            for m in WEATHER_MEASURES
        )
    )
    last_readings = {
        f"{m}_donor": last_non_null(
            F.when(F.col(m).isNotNull(), F.struct("observed_at", m))
        )
        for m in WEATHER_MEASURES
    }
    fill_lookup = (
        OrderedGroups.of(materialize(readings), COORDINATE_COLUMNS, ["observed_at"])
        .annotate(**last_readings)
        .rows()
        .drop(*WEATHER_MEASURES)
    )
    cutoff = F.col("observed_at") - F.make_dt_interval(hours=F.lit(lookback_hours))
    fill_values = {
        m: F.when(
            F.col(m).isNull() & (F.col(f"{m}_donor.observed_at") >= cutoff),
            F.col(f"{m}_donor")[m],
        )
        for m in WEATHER_MEASURES
    }
    return join_back(cleaned, fill_lookup, observation_keys, spread_by="run_id").select(
        "run_id",
        "observed_at",
        *COORDINATE_COLUMNS,
        *(
            F.coalesce(measure, fill).alias(measure)
            for measure, fill in fill_values.items()
        ),
        sum(fill.isNotNull().cast("int") for fill in fill_values.values()).alias(
            "filled_measures"
        ),
    )


def rain_band() -> Column:
    """Classify precipitation as dry, light, heavy or unknown."""
    rain = nan_to_null("precipitation_mm")
    return (
        F.when(rain.isNull(), "unknown")
        .when(rain <= 0, "dry")
        .when(rain < HEAVY_RAIN_MM, "light")
        .otherwise("heavy")
    )


def temperature_band() -> Column:
    """Classify temperature as cold, mild, warm or unknown."""
    temperature = nan_to_null("temperature_c")
    return (
        F.when(temperature.isNull(), "unknown")
        .when(temperature < MILD_FROM_C, "cold")
        .when(temperature < WARM_FROM_C, "mild")
        .otherwise("warm")
    )


def wind_band() -> Column:
    """Classify wind speed as calm, windy or unknown."""
    wind = nan_to_null("wind_speed_kmh")
    return (
        F.when(wind.isNull(), "unknown")
        .when(wind < WINDY_FROM_KMH, "calm")
        .otherwise("windy")
    )


def compute_health_impact(
    classified_facts: DataFrame, stations: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute the share of facts with each constraint by rain, temperature and wind band."""
    run_totals = (
        enrich_with_stations(classified_facts, stations)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("facts"),
            *status_counts(),
            F.sum("bikes_available").alias("bikes"),
        )
    )
    total_facts = F.sum("facts")
    return (
        with_weather(run_totals, weather)
        .groupBy(
            rain_band().alias("rain_band"),
            temperature_band().alias("temperature_band"),
            wind_band().alias("wind_band"),
        )
        .agg(
            F.count("*").alias("run_count"),
            total_facts.alias("facts"),
            *(
                (F.sum(status) / total_facts).alias(f"{status}_share")
                for status in CONSTRAINTS
            ),
            (F.sum("bikes") / total_facts).alias("avg_bikes"),
        )
    )
