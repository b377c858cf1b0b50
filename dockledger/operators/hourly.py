"""Resample station facts hourly so that polling frequency does not bias the metrics.

Facts are first reduced to one per station and hour, with hot keys pre-aggregated before the
shuffle. A window partitioned by station then holds at most one row per hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.functions.clock import epoch_hour, hour_of_day, hour_start
from dockledger.functions.health import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    disabled_assets,
    in_service,
)
from dockledger.operators.hot_keys import aggregate_by_key
from dockledger.operators.joins import filter_known_stations, union_by_name
from dockledger.operators.mart import with_stations
from dockledger.sources.tables import FACT_ORDER

STATE_TTL_HOURS = 3
DAY_PART_HOURS = 6
MIN_HOURLY_CHANGES = 10
DROP_QUANTILE = 0.9


def _get_latest_per_hour(
    facts: DataFrame,
    hour: Column,
    value_cols: tuple[Column | str, ...],
    counts: DataFrame | None = None,
) -> DataFrame:
    count_cols = counts.drop("station_id", "hour").columns if counts else []

    def keep_latest(df: DataFrame) -> DataFrame:
        max_exprs = (F.max(name).alias(name) for name in ("fact", *count_cols))
        return df.groupBy("station_id", "hour").agg(*max_exprs)

    fact_struct = F.struct(*FACT_ORDER, F.struct(*value_cols).alias("now"))
    df = facts.select("station_id", hour.alias("hour"), fact_struct.alias("fact"))
    latest_df = aggregate_by_key(
        union_by_name(df, counts) if counts else df, "station_id", keep_latest
    )
    reading = F.col("fact.now")
    for name in count_cols:
        reading = reading.withField(name, F.col(name))
    return latest_df.where("fact IS NOT NULL").select(
        "station_id", "hour", reading.alias("now")
    )


def hourly_readings(
    facts: DataFrame, *value_cols: Column | str, counts: DataFrame | None = None
) -> DataFrame:
    """Return the latest fact's values per ``station_id`` and epoch ``hour`` as a ``now`` struct.

    If ``counts`` is given, its maximums per station and hour are added in the same shuffle.
    """
    return _get_latest_per_hour(facts, epoch_hour("snapshot_at"), value_cols, counts)


def pair_readings(readings: DataFrame, hours: int = 1) -> DataFrame:
    """Add the station's reading exactly ``hours`` ahead as ``later``, dropping unmatched rows."""
    station_window = Window.partitionBy("station_id").orderBy("hour")
    candidates = [
        F.when(
            F.lead("hour", offset).over(station_window) == F.col("hour") + hours,
            F.lead("now", offset).over(station_window),
        )
        for offset in range(1, hours + 1)
    ]
    return readings.withColumn("later", F.coalesce(*candidates)).where(
        "later IS NOT NULL"
    )


def health_transitions(classified_facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute health status transition counts and probabilities by hour of day."""
    pairs = filter_known_stations(
        pair_readings(hourly_readings(classified_facts, "health_status")), stations
    )
    from_status_window = Window.partitionBy("hour_of_day", "from_status")
    return (
        pairs.groupBy(
            hour_of_day(F.col("hour")).alias("hour_of_day"),
            F.col("now.health_status").alias("from_status"),
            F.col("later.health_status").alias("to_status"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "probability",
            F.col("transitions") / F.sum("transitions").over(from_status_window),
        )
    )


def fleet_inventory(
    facts: DataFrame, stations: DataFrame, ttl_hours: int = STATE_TTL_HOURS
) -> DataFrame:
    """Compute regional totals on the hour, forward-filling station states until they expire."""
    next_full_hour = (
        epoch_hour(F.timestamp_micros(F.unix_micros("snapshot_at") - 1)) + 1
    )
    measures = {
        "bikes": F.col("bikes_available"),
        "ebikes": F.col("ebikes_available"),
        "docks": F.col("docks_available"),
        "disabled_assets": disabled_assets(),
    }
    states = _get_latest_per_hour(
        facts, next_full_hour, tuple(v.alias(k) for k, v in measures.items())
    )
    superseded_at = F.lead("hour").over(
        Window.partitionBy("station_id").orderBy("hour")
    )
    states = states.withColumn(
        "expires", F.least(F.col("hour") + ttl_hours, superseded_at)
    )
    return (
        with_stations(states, stations)
        .withColumn("hour", F.explode(F.sequence("hour", F.col("expires") - 1)))
        .groupBy(hour_start(F.col("hour")).alias("as_of"), "region_id")
        .agg(
            F.count("*").alias("stations"),
            *(F.sum(F.col("now")[name]).alias(name) for name in measures),
            F.count_if(F.col("now.ebikes") <= 0).alias("stations_without_ebikes"),
        )
    )


def compute_demand_thresholds(
    facts: DataFrame,
    stations: DataFrame,
    min_thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute thresholds per station and day part as the p90 of hourly drops in availability.

    ``min_thresholds`` is both the lower bound and the fallback when there are too few samples.
    """
    readings = hourly_readings(
        facts,
        F.col("bikes_available").cast("bigint").alias("bike"),
        F.col("docks_available").cast("bigint").alias("dock"),
        in_service().alias("in_service"),
    )
    pairs = (
        filter_known_stations(pair_readings(readings), stations)
        .where(F.col("now.in_service") & F.col("later.in_service"))
        .withColumn(
            "day_part", (hour_of_day(F.col("hour")) / DAY_PART_HOURS).cast("int")
        )
    )
    window = Window.partitionBy("station_id", "day_part")
    pair_count = F.count("*").over(window)
    thresholds = {}
    was_healthy = F.lit(True)
    is_low = F.lit(False)
    for asset, min_threshold in (
        ("bike", min_thresholds.low_bikes),
        ("dock", min_thresholds.low_docks),
    ):
        available = F.col("now")[asset]
        decrease = available - F.col("later")[asset]
        pairs = pairs.withColumn(
            f"{asset}_covered", F.cume_dist().over(window.orderBy(decrease))
        )
        quantile = F.min(
            F.when(F.col(f"{asset}_covered") >= DROP_QUANTILE, decrease)
        ).over(window)
        thresholds[f"low_{asset}_threshold"] = F.greatest(
            F.when(pair_count >= MIN_HOURLY_CHANGES, quantile), F.lit(min_threshold)
        )
        was_healthy &= available > min_threshold
        is_low |= available <= F.col(f"low_{asset}_threshold")
    return (
        pairs.withColumns(thresholds)
        .groupBy("station_id", "day_part")
        .agg(
            F.count("*").alias("step_count"),
            *(F.max(name).alias(name) for name in thresholds),
            F.count_if(was_healthy & is_low).alias("newly_constrained"),
        )
    )
