"""Data quality checks on loaded history: missing loads, duplicates, gaps and suspect readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.functions.clock import epoch_period, seconds_between
from dockledger.functions.health import HEALTHY, disabled_assets, has_status
from dockledger.functions.numbers import sum_if
from dockledger.operators.joins import join_back
from dockledger.operators.mart import with_stations
from dockledger.session import materialize
from dockledger.sources.tables import FACT_ORDER, FACT_STATUS

LATE_LOAD_SECONDS = 3600
GAP_SECONDS = 5400
STALE_SECONDS = 3600

_FINGERPRINT_WORDS = 3


def report_lag() -> Column:
    """Return the seconds from a station's last report to the snapshot, or null if it has no report time."""
    return seconds_between("last_reported_at", "snapshot_at")


def reconcile_audit(
    audit: DataFrame,
    facts: DataFrame,
    weather: DataFrame,
    late_seconds: int = LATE_LOAD_SECONDS,
) -> DataFrame:
    """Compare audited and stored row counts and flag late loads, for every run in any of the tables."""
    audit_counts = audit.select(
        "run_id",
        "loaded_at",
        F.col("status_rows").alias("audited_status_rows"),
        F.col("weather_rows").alias("audited_weather_rows"),
    )
    runs = (
        facts.select("run_id", "snapshot_at")
        .unionByName(weather.select("run_id", "observed_at"), allowMissingColumns=True)
        .unionByName(audit_counts, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.max("audited_status_rows").alias("audited_status_rows"),
            F.count("snapshot_at").alias("stored_status_rows"),
            F.max("audited_weather_rows").alias("audited_weather_rows"),
            F.count("observed_at").alias("stored_weather_rows"),
            seconds_between(F.max("snapshot_at"), F.max("loaded_at")).alias(
                "load_delay_seconds"
            ),
        )
    )
    verdict = (
        F.when(F.col("audited_status_rows").isNull(), "unaudited")
        .when(
            F.col("audited_status_rows") != F.col("stored_status_rows"),
            "status_mismatch",
        )
        .when(
            F.col("audited_weather_rows") != F.col("stored_weather_rows"),
            "weather_mismatch",
        )
        .when(F.col("load_delay_seconds") > late_seconds, "late")
        .otherwise("ok")
    )
    return runs.withColumn("verdict", verdict)


def repeated_snapshots(facts: DataFrame) -> DataFrame:
    """Find runs whose facts are identical to another run's apart from the run id.

    To avoid pairwise comparison, each run gets an order-independent fingerprint: its row count,
    its latest timestamp, and a 192-bit XOR of its row hashes. A station occurs once per run, so
    there are no identical rows whose hashes would cancel out.
    """
    hash_columns = [column for column in FACT_STATUS.columns if column != "run_id"]
    # xxhash64 skips nulls, so hash an explicit null indicator as well.
    hash_columns.append(F.col("last_reported_at").isNull())
    runs = materialize(
        facts.groupBy("run_id").agg(
            F.count("*").alias("facts"),
            F.max("snapshot_at").alias("snapshot_at"),
            *(
                F.bit_xor(F.xxhash64(F.lit(seed), *hash_columns)).alias(f"hash_{seed}")
                for seed in range(_FINGERPRINT_WORDS)
            ),
        )
    )
    fingerprint_columns = runs.columns[1:]
    duplicates = (
        runs.groupBy(*fingerprint_columns)
        .agg(F.min("run_id").alias("canonical_run_id"), F.count("*").alias("run_count"))
        .where(F.col("run_count") > 1)
    )
    return join_back(runs, duplicates, fingerprint_columns, spread_by="run_id").select(
        "run_id", "canonical_run_id", "run_count", "facts", "snapshot_at"
    )


def find_capture_gaps(facts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Find consecutive snapshots of a station that are more than ``gap_seconds`` apart.

    Such a gap cannot fit inside a period of that length, so only each period's first and last
    facts are needed. This bounds a station's window partition by time span rather than row count.
    """
    fact_order = F.struct(*FACT_ORDER)
    periods = facts.groupBy(
        "station_id", epoch_period("snapshot_at", gap_seconds).alias("period")
    ).agg(F.min(fact_order).alias("first"), F.max(fact_order).alias("last"))
    station_window = Window.partitionBy("station_id").orderBy("period")
    return (
        periods.withColumn("before", F.lag("last").over(station_window))
        .select(
            "station_id",
            F.col("before.snapshot_at").alias("gap_start"),
            F.col("first.snapshot_at").alias("gap_end"),
            seconds_between("before.snapshot_at", "first.snapshot_at").alias(
                "gap_seconds"
            ),
            F.col("before.run_id").alias("run_before"),
            F.col("first.run_id").alias("run_after"),
        )
        .where(F.col("gap_seconds") > gap_seconds)
    )


def summarize_stale_reports(
    classified_facts: DataFrame, stale_seconds: int = STALE_SECONDS
) -> DataFrame:
    """Count each station's reports that are missing, future-dated, stale, or stale but healthy."""
    lag = report_lag()
    is_stale = lag > stale_seconds
    return classified_facts.groupBy("station_id").agg(
        F.count("*").alias("facts"),
        F.count_if(lag.isNull()).alias("unreported"),
        F.count_if(lag < 0).alias("clock_ahead"),
        F.count_if(is_stale).alias("stale"),
        F.count_if(is_stale & has_status(HEALTHY)).alias("stale_healthy"),
        F.max(lag).alias("max_lag_seconds"),
        F.try_divide(F.count_if(is_stale), F.count(lag)).alias("stale_share"),
    )


def find_capacity_mismatches(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each station's declared capacity with the total docks implied by its facts."""
    total_docks = (
        disabled_assets() + F.col("bikes_available") + F.col("docks_available")
    )
    histogram = facts.groupBy("station_id", total_docks.alias("total")).agg(
        F.count("*").alias("facts"),
        F.count_if(F.col("ebikes_available") > F.col("bikes_available")).alias(
            "ebikes_over_bikes"
        ),
    )
    capacity = F.col("capacity")
    total = F.col("total")
    count = F.col("facts")
    verdict = (
        F.when(capacity.isNull() | (capacity <= 0), "undeclared")
        .when(F.col("usual_total") > capacity, "understated")
        .when(F.col("usual_total") < capacity, "overstated")
        .otherwise("consistent")
    )
    return (
        with_stations(histogram, stations)
        .groupBy("station_id", "capacity")
        .agg(
            F.sum(count).alias("facts"),
            F.when(capacity.isNotNull(), sum_if(total > capacity, count)).alias(
                "over_capacity"
            ),
            F.when(capacity.isNotNull(), sum_if(total < capacity, count)).alias(
                "under_capacity"
            ),
            F.sum("ebikes_over_bikes").alias("ebikes_over_bikes"),
            F.max(F.struct(count, total)).total.alias("usual_total"),
        )
        .withColumn("verdict", verdict)
    )
