"""Time-series analysis of station facts: episodes, outages, time in status and flows.

Facts are ordered by ``snapshot_at`` and then ``run_id``, regardless of load time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.clock import (
    DAY_SECONDS,
    MICROS_PER_SECOND,
    epoch_day_to_date,
    epoch_period,
    seconds_between,
    utc_date,
)
from dockledger.functions.health import (
    HEALTHY,
    STATUSES,
    disabled_assets,
    has_status,
    in_service,
)
from dockledger.functions.numbers import nearest_rank, sum_if
from dockledger.operators.joins import join_back, filter_known_stations
from dockledger.operators.mart import with_stations
from dockledger.operators.ordered import (
    OrderedGroups,
    lead_struct,
    row_number,
    lag_struct,
)
from dockledger.operators.stretches import (
    get_facts_since_last_change,
    sessionize_by_state,
)
from dockledger.session import materialize
from dockledger.sources.tables import FACT_ORDER

# Longer intervals between consecutive facts are treated as gaps in the data.
MAX_GAP_SECONDS = 7200
# Riders rarely change inventory by this many bikes between facts, so attribute it to a truck.
TRUCK_MOVE_BIKES = 10


def latest_snapshot_time(facts: DataFrame, lookback_seconds: int = 0) -> Column:
    """Return the maximum ``snapshot_at`` (the data's as-of time) minus ``lookback_seconds``."""
    micros = F.unix_micros(F.max("snapshot_at")) - lookback_seconds * MICROS_PER_SECOND
    return facts.agg(F.timestamp_micros(micros)).scalar()


def _get_latest_facts(facts: DataFrame) -> DataFrame:
    value_columns = [column for column in facts.columns if column != "station_id"]
    latest_fact = F.max_by(F.struct(*value_columns), F.struct(*FACT_ORDER)).alias(
        "last"
    )
    return facts.groupBy("station_id").agg(latest_fact).select("station_id", "last.*")


def get_last_known_facts(
    facts: DataFrame, max_age_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Return the latest fact for each station.

    ``is_stale`` flags facts more than ``max_age_seconds`` older than the latest snapshot overall.
    """
    is_stale = F.col("snapshot_at") < latest_snapshot_time(facts, max_age_seconds)
    return _get_latest_facts(facts).withColumn("is_stale", is_stale)


def get_fresh_facts(facts: DataFrame, max_age_seconds: int = DAY_SECONDS) -> DataFrame:
    """Return each station's latest fact unless it is stale, without reading older history."""
    return _get_latest_facts(
        facts.where(
            F.col("snapshot_at") >= latest_snapshot_time(facts, max_age_seconds)
        )
    )


def compute_current_health(
    classified_facts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return every station with its latest fact, that fact's age, and when its status began."""
    fact = F.struct(
        "run_id", "snapshot_at", "bikes_available", "docks_available", "health_status"
    )
    latest_fact = F.max_by(fact, F.struct(*FACT_ORDER))
    current_status = (
        get_facts_since_last_change(
            classified_facts.withColumn("state", F.col("health_status"))
        )
        .groupBy("station_id")
        .agg(latest_fact.alias("last"), F.min("snapshot_at").alias("status_since"))
    )
    age = seconds_between("last.snapshot_at", latest_snapshot_time(classified_facts))
    return stations.join(current_status, "station_id", "left").select(
        "station_id", "station_name", "last.*", "status_since", age.alias("age_seconds")
    )


def build_maintenance_backlog(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Rank stations that currently have disabled assets by waiting time within each region."""
    disabled_count = F.col("disabled_assets")
    backlog = (
        get_facts_since_last_change(
            facts.withColumn("disabled_assets", disabled_assets()).withColumn(
                "state", disabled_count > 0
            )
        )
        .where("state")
        .groupBy("station_id")
        .agg(
            F.max_by(disabled_count, F.struct(*FACT_ORDER)).alias("disabled_assets"),
            F.max(disabled_count).alias("peak_assets"),
            F.min("snapshot_at").alias("waiting_since"),
            seconds_between(F.min("snapshot_at"), F.max("snapshot_at")).alias(
                "waiting_seconds"
            ),
        )
    )
    backlog_with_region = with_stations(backlog, stations).select(
        *backlog.columns,
        "region_id",
        (-F.col("waiting_seconds")).alias("longest_first"),
        (-disabled_count).alias("most_disabled_first"),
    )
    region_groups = OrderedGroups.of(
        materialize(backlog_with_region),
        ["region_id"],
        ["longest_first", "most_disabled_first", "station_id"],
    )
    return (
        region_groups.annotate(region_position=row_number())
        .rows()
        .select(
            "station_id",
            "region_id",
            F.col("region_position").cast("int"),
            *backlog.columns[1:],
        )
    )


def find_constraint_episodes(
    classified_facts: DataFrame,
    stations: DataFrame,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Return each session that a station spent in one unhealthy status, and why it ended."""
    episodes = sessionize_by_state(
        classified_facts.withColumnRenamed("health_status", "state"),
        wanted=F.col("state") != HEALTHY,
        max_gap_seconds=max_gap_seconds,
    )
    is_end_observed = seconds_between("last_at", "next_at") <= max_gap_seconds
    return filter_known_stations(episodes, stations).select(
        "station_id",
        F.col("number").alias("episode_number"),
        F.col("state").alias("health_status"),
        "started_at",
        F.col("last_at").alias("last_seen_at"),
        F.col("length").alias("facts"),
        F.when(F.col("next_at").isNull(), "open")
        .when(is_end_observed, F.col("next_state"))
        .otherwise("gap")
        .alias("ended_by"),
        F.when(is_end_observed, F.col("next_at")).alias("ended_at"),
    )


def compute_outage_recovery(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute outage counts and exact percentiles of outage duration per region."""
    offline_sessions = sessionize_by_state(
        facts.withColumn("state", ~in_service()), wanted=F.col("state")
    )
    outages = materialize(
        with_stations(offline_sessions, stations).select(
            "region_id",
            "station_id",
            "number",
            seconds_between("started_at", "next_at").alias("seconds"),
        )
    )
    # Unresolved outages have a null duration and sort first, so ranks are offset by their count.
    ranked = (
        OrderedGroups.of(outages, ["region_id"], ["seconds", "station_id", "number"])
        .annotate(position=row_number())
        .rows()
    )
    outage_counts = outages.groupBy("region_id").agg(
        F.count("seconds").alias("resolved"),
        F.count_if(F.isnull("seconds")).alias("open"),
    )
    rank = F.col("position") - F.col("open")
    return (
        join_back(ranked, outage_counts, ["region_id"], spread_by="position")
        .groupBy("region_id")
        .agg(
            F.count("*").alias("outages"),
            F.max("open").alias("unresolved"),
            F.count_if(F.col("number") == 1).alias("stations"),
            F.avg("seconds").alias("mean_seconds"),
            *(
                F.max(
                    F.when(
                        rank == nearest_rank(F.col("resolved"), percentile),
                        F.col("seconds"),
                    )
                ).alias(f"p{percentile}_seconds")
                for percentile in (50, 90)
            ),
        )
    )


def compute_daily_reliability(
    classified_facts: DataFrame,
    stations: DataFrame,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Compute the seconds spent in each health status per station and day.

    Each fact is valid until the next one, for at most ``max_gap_seconds``.
    """
    facts = classified_facts.select("station_id", *FACT_ORDER, "health_status")
    start = F.unix_micros("snapshot_at")
    end = F.least(
        F.unix_micros("next.snapshot_at"), start + max_gap_seconds * MICROS_PER_SECOND
    )
    days_spanned = F.sequence(
        epoch_period("snapshot_at", DAY_SECONDS),
        epoch_period(F.timestamp_micros(end - 1), DAY_SECONDS),
    )
    day_micros = DAY_SECONDS * MICROS_PER_SECOND
    day_start = F.col("day") * day_micros
    intervals = (
        OrderedGroups.of(facts, ["station_id"], FACT_ORDER)
        .annotate(next=lead_struct("snapshot_at"))
        .rows()
        .where(F.col("next.snapshot_at") > F.col("snapshot_at"))
        .withColumn("day", F.explode(days_spanned))
        .withColumn(
            "micros",
            F.least(end, day_start + day_micros) - F.greatest(start, day_start),
        )
    )
    daily_totals = intervals.groupBy(
        "station_id", epoch_day_to_date(F.col("day")).alias("service_date")
    ).agg(
        *(
            (sum_if(has_status(status), F.col("micros")) / MICROS_PER_SECOND).alias(
                f"{status}_seconds"
            )
            for status in STATUSES
        ),
        (F.sum("micros") / MICROS_PER_SECOND).alias("covered_seconds"),
    )
    healthy_share = F.col("healthy_seconds") / F.col("covered_seconds")
    return filter_known_stations(daily_totals, stations).withColumn(
        "healthy_share", healthy_share
    )


def infer_daily_flows(
    facts: DataFrame,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    truck_move_bikes: int = TRUCK_MOVE_BIKES,
) -> DataFrame:
    """Infer daily arrivals, departures and truck moves per station from inventory changes.

    Inventory includes disabled bikes, so a bike that breaks in its dock is not counted as a ride.
    """
    inventory = facts.select(
        "station_id",
        *FACT_ORDER,
        F.when(
            in_service() & (F.least("bikes_available", "bikes_disabled") >= 0),
            F.col("bikes_available").cast("bigint") + F.col("bikes_disabled"),
        ).alias("stock"),
    )
    elapsed = seconds_between("before.snapshot_at", "snapshot_at")
    delta = F.col("stock") - F.col("before.stock")
    is_truck_move = F.abs(delta) >= truck_move_bikes
    return (
        OrderedGroups.of(inventory, ["station_id"], FACT_ORDER)
        .annotate(before=lag_struct("snapshot_at", "stock"))
        .rows()
        .where(delta.isNotNull() & (elapsed > 0) & (elapsed <= max_gap_seconds))
        .groupBy("station_id", utc_date("snapshot_at").alias("flow_date"))
        .agg(
            F.count("*").alias("step_count"),
            sum_if(~is_truck_move & (delta > 0), delta).alias("arrivals"),
            sum_if(~is_truck_move & (delta < 0), -delta).alias("departures"),
            F.count_if(is_truck_move).alias("truck_moves"),
            sum_if(is_truck_move & (delta > 0), delta).alias("bikes_delivered"),
            sum_if(is_truck_move & (delta < 0), -delta).alias("bikes_collected"),
        )
    )
