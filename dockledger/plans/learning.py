"""Jobs that train models on station history."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.health import Thresholds
from dockledger.models import demand, forecasts, usage
from dockledger.sources.tables import STATION_TRIPS
from dockledger.zones.reading import open_data


def predict_next_constraint(
    spark: SparkSession, data_dir: str, thresholds: Thresholds | None = None
) -> DataFrame:
    """Predict the probability that each station is constrained one hour ahead.

    Trains a logistic regression on the first 80% of the hours. Returns the holdout set with
    predicted probabilities and actual outcomes for evaluation.
    """
    data = open_data(spark, data_dir)
    return forecasts.predict_constraint(
        data.facts, data.stations, thresholds or data.thresholds
    )


def forecast_bikes_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast available bikes per station three hours ahead, in time to dispatch a truck.

    Trains a linear regression on the first 80% of the hours. Returns the holdout set with forecast
    and actual counts.
    """
    data = open_data(spark, data_dir)
    return forecasts.forecast_bikes(data.facts, data.stations)


def station_usage_clusters(
    spark: SparkSession, data_dir: str, clusters: int = usage.NUM_CLUSTERS
) -> DataFrame:
    """Cluster stations by usage pattern, such as residential or business, using k-means.

    The features are a station's mean fill ratios for the 24 hours of the day. Stations missing an
    hour or a capacity are excluded. Returns each station's cluster and distance to the centroid.
    """
    data = open_data(spark, data_dir)
    return usage.cluster_stations_by_usage(data.facts, data.stations, clusters)


def station_weather_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's change in activity per degree and per millimetre of rain.

    The target is the absolute hourly change in bikes. A station needs at least 24 hourly
    observations. Coefficients are null if the weather varied too little to separate the two effects.
    """
    data = open_data(spark, data_dir)
    return demand.fit_weather_sensitivity(data.facts, data.weather)


def unmet_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trips each station lost while constrained.

    Returns one row per station, highest unmet demand first, with its hours spent empty, full and
    offline and the estimated rides and returns lost in those hours, given the time and weather.
    Demand is fitted on ``station_trips`` if that table exists, otherwise on inventory changes.
    """
    data = open_data(spark, data_dir)
    trip_counts = data.read(STATION_TRIPS) if data.has(STATION_TRIPS) else None
    return demand.estimate_unmet_demand(
        data.facts, data.stations, data.weather, trip_counts
    )
