"""Merge accepted runs into the station dimension and report changes to stations and facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.operators.joins import filter_by_runs, union_by_name
from dockledger.operators.ordered import OrderedGroups, last_non_null
from dockledger.operators.stretches import sessionize_by_state
from dockledger.session import checkpoint, materialize
from dockledger.sources.tables import DIM_STATION, FACT_STATUS, STATION_ATTRIBUTES

# Lineage columns in the stored dimension: the load that inserted the row, and the load and run
# that last wrote it. All are null for imported history.
STATION_LINEAGE = {
    "inserted_by": "string",
    "written_by": "string",
    "last_run_id": "string",
}


def upsert_stations(
    existing: DataFrame, listings: DataFrame, load_name: str
) -> DataFrame:
    """Upsert listings into the station dimension. ``existing`` must include the lineage columns.

    A station's latest listing overwrites all of its attributes, including with nulls, even if the
    existing row is newer: the last load wins. ``first_seen_at`` and unlisted stations are preserved.

    Calls with the same ``load_name``, such as streaming micro-batches, belong to one load. In any
    order, they produce the same result as a single call with all of their listings.
    """
    incoming = listings.groupBy("station_id").agg(
        F.max(
            F.struct(
                F.col("captured_at").alias("last_seen_at"),
                F.col("run_id").alias("last_run_id"),
                *STATION_ATTRIBUTES,
                F.lit(load_name).alias("written_by"),
            )
        ).alias("incoming"),
        F.min("captured_at").alias("first_listed_at"),
    )
    current = F.struct("last_seen_at", "last_run_id", *STATION_ATTRIBUTES, "written_by")
    is_current_newer = F.expr(
        "(last_seen_at, last_run_id) > (incoming.last_seen_at, incoming.last_run_id)"
    )
    keep_current = (F.col("written_by") == load_name) & is_current_newer
    is_new = F.col("first_seen_at").isNull() | (F.col("inserted_by") == load_name)
    return (
        existing.join(incoming, "station_id", "full")
        .withColumn(
            "winner", F.coalesce(F.when(keep_current, current), "incoming", current)
        )
        .select(
            "station_id",
            "winner.*",
            F.least("first_seen_at", F.when(is_new, F.col("first_listed_at"))).alias(
                "first_seen_at"
            ),
            F.when(is_new, load_name)
            .otherwise(F.col("inserted_by"))
            .alias("inserted_by"),
        )
    )


def classify_station_changes(
    before: DataFrame, after: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the post-load dimension with a ``change_kind`` for each station."""
    attributes = F.struct(*STATION_ATTRIBUTES)
    listed_stations = (
        listings.select("station_id").distinct().withColumn("is_listed", F.lit(True))
    )
    change_kind = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("is_listed").isNull(), "retained")
        .when(F.col("old") != attributes, "updated")
        .otherwise("refreshed")
    )
    return (
        after.join(
            before.select("station_id", attributes.alias("old")), "station_id", "left"
        )
        .join(listed_stations, "station_id", "left")
        .select(*DIM_STATION.columns, change_kind.alias("change_kind"))
    )


def build_load_report(
    validation_results: DataFrame,
    audit_before: DataFrame,
    audit_after: DataFrame,
    facts_after: DataFrame,
) -> DataFrame:
    """Report the load action, post-load audit values and fact count per staged or audited run."""
    action = (
        F.when(F.col("is_accepted").isNull(), "untouched")
        .when(~F.col("is_accepted"), "rejected")
        .when(F.col("was_loaded"), "replaced")
        .otherwise("inserted")
    )
    replayed_runs = filter_by_runs(audit_before, validation_results).selectExpr(
        "run_id", "true AS was_loaded"
    )
    staged_runs = validation_results.select("run_id", "is_accepted").join(
        replayed_runs, "run_id", "left"
    )
    return (
        audit_after.join(staged_runs, "run_id", "full")
        .join(facts_after.groupBy("run_id").count(), "run_id", "left")
        .select(
            "run_id",
            action.alias("load_action"),
            "source_mode",
            "station_rows",
            "status_rows",
            "weather_rows",
            F.coalesce("count", F.lit(0)).alias("stored_facts"),
        )
    )


def build_attribute_history(listings: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, starting a new version whenever a station's attributes change."""
    observations = listings.groupBy("station_id", "captured_at").agg(
        F.max_by(F.struct(*STATION_ATTRIBUTES), "run_id").alias("state")
    )
    return sessionize_by_state(materialize(observations), order=["captured_at"]).select(
        "station_id",
        F.col("number").cast("int").alias("version_number"),
        "state.*",
        F.col("started_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("length").alias("sightings"),
    )


def enrich_with_stations_as_of_run(
    facts: DataFrame, listings: DataFrame, initial_stations: DataFrame
) -> DataFrame:
    """Like ``mart.enrich_with_stations``, but use the dimension as of the end of each fact's run.

    Runs are treated as loaded sequentially on top of ``initial_stations``, ordered by
    ``captured_at`` and ``run_id``, which both ``facts`` and ``listings`` must contain. A later run
    therefore cannot resolve an earlier orphan fact or change its station's location, even though
    all runs are processed in one pass.
    """
    listing_events = listings.select(
        "station_id",
        "captured_at",
        "run_id",
        F.lit(False).alias("is_fact"),
        F.struct(*STATION_ATTRIBUTES).alias("listed"),
    )
    # Existing dimension rows have a null capture time, so they sort before all listings.
    initial_state = initial_stations.select(
        "station_id", F.struct(*STATION_ATTRIBUTES).alias("listed")
    )
    events = union_by_name(
        facts.withColumn("is_fact", F.lit(True)), listing_events, initial_state
    )
    return (
        OrderedGroups.of(
            checkpoint(events), ["station_id"], ["captured_at", "run_id", "is_fact"]
        )
        .annotate(station=last_non_null(F.col("listed")))
        .rows()
        .where("is_fact")
        .select(*facts.columns, "station.*", F.isnotnull("station").alias("is_known"))
    )


def replay_differences(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Classify facts as added, removed, changed or unchanged, for runs present in both inputs."""
    join_keys = ["run_id", "station_id"]
    value_columns = [
        column for column in FACT_STATUS.columns if column not in join_keys
    ]

    def select_shared_runs(df: DataFrame, other_df: DataFrame, alias: str) -> DataFrame:
        shared = filter_by_runs(
            df, other_df.select("run_id").distinct(), spread_by="station_id"
        )
        return shared.select(*join_keys, F.struct(*value_columns).alias(alias))

    old = materialize(select_shared_runs(existing, incoming, "old"))
    new = select_shared_runs(incoming, old, "new")
    is_changed = F.col("old") != F.col("new")
    changed_columns = [
        F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), c) for c in value_columns
    ]
    return old.join(new, join_keys, "full").select(
        *join_keys,
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(is_changed, "changed")
        .otherwise("unchanged")
        .alias("change_kind"),
        F.when(is_changed, F.concat_ws(",", *changed_columns)).alias("changed_columns"),
        F.col("old.bikes_available").alias("old_bikes"),
        F.col("new.bikes_available").alias("new_bikes"),
    )
