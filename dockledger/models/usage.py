"""Cluster stations by their daily fill ratio profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.clock import epoch_hour, hour_of_day
from dockledger.functions.health import fill_ratio
from dockledger.operators.joins import join_back
from dockledger.operators.mart import enrich_with_stations
from dockledger.session import materialize

NUM_CLUSTERS = 4

_HOURS = range(24)
_SEED = 7


def build_fill_profiles(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Build a ``profile`` of hourly mean fill ratios (0 to 1) for stations with data for all 24 hours."""
    clamped_fill = F.greatest(F.least(fill_ratio(), F.lit(1.0)), F.lit(0.0))
    return (
        enrich_with_stations(facts, stations.where(F.col("capacity") > 0))
        .groupBy("station_id", hour_of_day(epoch_hour("snapshot_at")).alias("hour"))
        .agg(F.avg(clamped_fill).alias("fill"))
        .groupBy("station_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "fill")))["fill"].alias(
                "profile"
            )
        )
        .where(F.array_size("profile") == len(_HOURS))
    )


def _with_centre_distance(profiles: DataFrame) -> DataFrame:
    """Add each profile's Euclidean distance to its cluster's station-weighted centroid."""
    centroid_sql = ", ".join(
        f"sum(profile[{hour}] * stations) / sum(stations)" for hour in _HOURS
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    centroids = profiles.groupBy("cluster_id").agg(
        F.expr(f"array({centroid_sql})").alias("centre"),
        F.count("*").alias("cluster_patterns"),
    )
    with_centroids = profiles.join(F.broadcast(centroids), "cluster_id")
    return with_centroids.withColumn(
        "centre_distance", F.expr(f"sqrt({squared_distance_sql})")
    )


def _fill_empty_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Fill each cluster that k-means left empty with the profile farthest from its centroid."""
    used_ids = profiles.agg(F.collect_set("cluster_id")).first()[0]
    for empty_id in sorted(set(range(num_clusters)) - set(used_ids)):
        candidates = _with_centre_distance(profiles).where(
            F.col("cluster_patterns") > 1
        )
        farthest_profile = candidates.agg(
            F.max(F.struct("centre_distance", "profile")).profile
        ).scalar()
        new_cluster_id = F.when(
            F.col("profile") == farthest_profile, empty_id
        ).otherwise(F.col("cluster_id"))
        profiles = materialize(profiles.withColumn("cluster_id", new_cluster_id))
    return profiles


def cluster_stations_by_usage(
    facts: DataFrame, stations: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each profiled station with its k-means cluster and its distance to the centroid."""
    profiles = materialize(build_fill_profiles(facts, stations))
    distinct_profiles = materialize(
        profiles.groupBy("profile").agg(F.count("*").alias("stations"))
    )
    num_clusters = min(num_clusters, distinct_profiles.count())
    if num_clusters < 2:
        distinct_profiles = distinct_profiles.withColumn("cluster_id", F.lit(0))
    else:
        vectors = distinct_profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            k=num_clusters, seed=_SEED, maxIter=100, tol=1e-3, weightCol="stations"
        )
        assignments = (
            kmeans.fit(vectors).setPredictionCol("cluster_id").transform(vectors)
        )
        distinct_profiles = materialize(assignments.drop("features"))
        distinct_profiles = _fill_empty_clusters(distinct_profiles, num_clusters)
    clustered_profiles = _with_centre_distance(distinct_profiles)
    return join_back(
        profiles, clustered_profiles, ["profile"], spread_by="station_id"
    ).select(
        "station_id",
        (
            F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x) / len(_HOURS)
        ).alias("mean_fill"),
        "cluster_id",
        "centre_distance",
    )
