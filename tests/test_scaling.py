"""Tests that driver, shuffle and per-task data volumes stay small as job input grows."""

import re

import pyarrow as pa
from pyspark.sql import functions as F

from dockledger.models import demand
from dockledger.operators import joins, sampling
from dockledger.plans import drills
from dockledger.plans.catalogue import discover_jobs
from dockledger.sources import store
from dockledger.sources.exports import Export
from dockledger.sources.tables import Table
from dockledger.streaming import health
from dockledger.zones import samples
from dockledger.zones.warehouse import Warehouse
from tests import made_up
from tests.support import (
    assert_rows_equal,
    executed_plans,
    run_reference_query,
    get_physical_plan,
    values,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
NUMBERS = Table("numbers", {"id": "bigint"}, looked_up_by="id")


def find_shuffles(plans: list[str], *columns: str) -> list[str]:
    """Return the shuffle (Exchange) nodes that include all of the given columns."""
    nodes = (node.strip() for plan in plans for node in plan.split("\n\n"))
    exchanges = (
        node for node in nodes if node.partition("\n")[0].endswith(") Exchange")
    )
    return [
        node for node in exchanges if all(f"{column}#" in node for column in columns)
    ]


def test_parsed_station_records_are_never_broadcast(spark, small_dir):
    flattened_df = discover_jobs()["flatten_stations"](spark, small_dir)

    plan = get_physical_plan(flattened_df)

    assert plan.rindex("Generate") < plan.index("Join")
    assert_rows_equal(flattened_df, run_reference_query(small_dir, "flatten_stations"))


def test_mart_avoids_sort_merge_join_and_shuffling_facts_with_names(
    spark, small_dir, settings
):
    settings({BROADCAST_THRESHOLD_KEY: "-1"})

    with executed_plans(spark) as plans:
        mart = discover_jobs()["station_health"](spark, small_dir).toArrow()

    assert find_shuffles(plans, "bikes_available")
    assert not find_shuffles(plans, "bikes_available", "station_name")
    assert not any("SortMergeJoin" in plan for plan in plans)
    assert_rows_equal(mart, run_reference_query(small_dir, "station_health"))


def test_highly_compressed_table_is_not_broadcast(spark, work_dir, settings):
    spark.range(0, 2000, 1, 1).selectExpr(
        "repeat('x', 500) || id AS key"
    ).write.parquet(work_dir)
    df = spark.read.parquet(work_dir)
    settings({BROADCAST_THRESHOLD_KEY: str(joins.estimate_size_bytes(df))})

    assert not joins.fits_broadcast(df)


def test_hot_key_rows_are_joined_without_a_shuffle(spark, settings):
    skewed_df = spark.range(0, 4000, 1, 4).selectExpr(
        "id",
        "string(nullif(if(id % 2 = 0, id % 10 - 2, id), 4)) AS key",
        "id DIV 1000 AS home",
    )
    lookup_df = spark.range(3000).selectExpr("string(id) AS key", "-id AS value")
    settings({BROADCAST_THRESHOLD_KEY: "1k"})

    joined_df = joins.join_lookup_with_partial_broadcast(
        skewed_df, lookup_df, "key", "id"
    )

    row_partitions = values(
        joined_df.withColumn("task", F.spark_partition_id()), "key", "home", "task"
    )
    assert all(
        before == after
        for key, before, after in row_partitions
        if key in ("-2", "0", "2", "6")
    )
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))


def test_sql_mart_counts_do_not_shuffle_full_fact_rows(
    spark, tables, work_dir, settings
):
    data = tables(
        dim_station=[made_up.station(station_id) for station_id in "ab"],
        fact_station_status=[
            made_up.make_fact(run_id, station_id)
            for run_id in "xyz"
            for station_id in "abc"
        ],
        fact_weather=[made_up.weather("x")],
    )
    settings({BROADCAST_THRESHOLD_KEY: "-1"})
    catalog = Warehouse(spark, work_dir).create(data).serve_sql("narrow_test_")

    with executed_plans(spark) as plans:
        state_df = drills._query_catalog_state("created", catalog).where(
            "health_status = 'healthy'"
        )

    assert values(state_df, "facts", "runs", "stations", "facts_with_temperature") == [
        (6, 3, 2, 2)
    ]
    assert not [
        node
        for node in find_shuffles(plans, "bikes_available")
        if "ing(station_id" in node
    ]
    assert not any("Expand" in plan for plan in plans)


def test_only_potential_duplicate_reports_are_merged_again(
    spark, tables, work_dir, monkeypatch
):
    job = health.DistinctReports(store.Store(spark, work_dir))
    lookup_key_counts = []

    def counting_join(stored_df, keys_df, *join_args):
        lookup_key_counts.append(keys_df.count())
        return joins.join_back(stored_df, keys_df, *join_args)

    monkeypatch.setattr(health, "join_back", counting_join)
    for batch_id, hours in enumerate([range(3), range(2, 20)]):
        facts = [
            made_up.make_fact(f"{batch_id}-{hour}", "a", made_up.make_timestamp(hour))
            for hour in hours
        ]
        job.handle(job.transform(tables(fact_station_status=facts).facts), batch_id)

    assert lookup_key_counts == [1]
    assert values(job.read(), "sightings") == [(1,)] * 19 + [(2,)]


def test_hourly_demand_does_not_shuffle_paired_readings(spark, tables, settings):
    timestamps = [made_up.make_timestamp(hours) for hours in (0.25, 1.25, 2.9)]
    data = tables(
        dim_station=[made_up.station("a")],
        fact_station_status=[
            made_up.make_fact(f"r{n}", "a", ts) for n, ts in enumerate(timestamps)
        ],
        fact_weather=[made_up.weather("r1")],
    )
    trips = [(0, 3, -1), (0, 4, -1), (1, 9, 9), (2, 5, 6), (3, 9, 9)]
    trip_counts_df = spark.createDataFrame(
        [
            ("a", made_up.make_timestamp(hour), rides, returns)
            for hour, rides, returns in trips
        ],
        "station_id string, hour_start timestamp, rides_served int, returns_served int",
    )
    settings({BROADCAST_THRESHOLD_KEY: "-1"})

    with executed_plans(spark) as plans:
        demand_df = demand._build_hourly_demand(
            data.facts, data.stations, data.weather, trip_counts_df
        )
        assert values(demand_df, "hour_of_day", "rides", "returns") == [
            (0, 4, None),
            (2, 5, 6),
        ]

    assert len(find_shuffles(plans, "hour")) == 1


def test_compaction_merges_files_without_a_shuffle(spark, work_dir, monkeypatch):
    monkeypatch.setattr(store, "COMPACTED_FILE_BYTES", 100)
    versioned_store = store.Store(spark, work_dir)
    for start in range(3):
        versioned_store.draft().append(NUMBERS, spark.range(start, 300, 3, 2)).publish()

    with executed_plans(spark) as plans:
        versioned_store.compact(NUMBERS)

    assert not find_shuffles(plans, "id")
    assert versioned_store.snapshot().measure(NUMBERS)[0] < 6
    assert_rows_equal(
        versioned_store.read(NUMBERS), [{"id": number} for number in range(300)]
    )


def test_arrow_udf_receives_documents_in_bounded_batches(
    spark, tables, work_dir, settings, monkeypatch
):
    bodies = made_up.make_documents([made_up.listing("a", name="x" * 500_000)], [])
    runs = (
        made_up.make_landed_run(f"r{index}", made_up.make_timestamp(), bodies)
        for index in range(24)
    )
    data = tables(**made_up.union_tables(*runs))
    sample_export = Export(spark, work_dir)
    settings({"spark.sql.shuffle.partitions": "1"})

    @F.arrow_udf("string")
    def measure_batch_bytes(
        documents: pa.Array, sampled_positions: pa.Array
    ) -> pa.Array:
        return pa.array([str(documents.nbytes)] * len(documents))

    monkeypatch.setattr(sampling, "with_stations_at", measure_batch_bytes)
    samples.refresh(sample_export, data.raw_files.coalesce(1), data.manifests, 1)

    exported_df = sample_export.read(samples.DOCUMENTS).where(
        "source_name = 'station_information'"
    )
    batch_sizes = [int(size) for (size,) in values(exported_df, "body")]
    assert len(batch_sizes) == 24 and max(batch_sizes) < 4_000_000


def test_key_range_filter_does_not_group_by_full_run_id(spark):
    runs_df = spark.range(5000).selectExpr("'20260504' || md5(string(id)) AS run_id")

    with executed_plans(spark) as plans:
        range_filter = joins.build_key_range_filter(runs_df, "run_id")

    (prefix_lengths,) = re.findall(r"explode\(\[([\d,]+)\]\)", "".join(plans))
    assert max(map(int, prefix_lengths.split(","))) == 8
    assert runs_df.where(range_filter).count() == 5000


def test_shortages_are_not_shuffled_once_per_grid_cell(spark, tables, settings):
    data = tables(
        dim_station=[
            made_up.station("a"),
            made_up.station("b", 100),
            made_up.station("c", 200),
        ],
        fact_station_status=[
            made_up.make_fact("r", s, bikes=n) for s, n in zip("abc", (0, 9, 9))
        ],
    )
    settings({BROADCAST_THRESHOLD_KEY: "-1"})

    with executed_plans(spark) as plans:
        alternatives_df = discover_jobs()["nearest_alternative_station"](
            spark, data.folder
        )

    assert values(
        alternatives_df, "station_id", "alternative_station_id", "distance_m"
    ) == [("a", "b", 100)]
    assert not find_shuffles(plans, "here")
    assert len(find_shuffles(plans, "lacks_bikes")) == 1


def test_compaction_splits_large_history_file_across_tasks(
    spark, work_dir, settings, monkeypatch
):
    history_df = spark.range(0, 20_000, 1, 1)
    history_df.write.option("parquet.block.size", 20_000).parquet(f"{work_dir}/history")
    monkeypatch.setattr(store, "COMPACTED_FILE_BYTES", 20_000)
    settings({"spark.sql.files.maxPartitionBytes": "20000"})
    versioned_store = store.Store(spark, f"{work_dir}/store")
    versioned_store.draft().adopt(NUMBERS, f"{work_dir}/history").publish()

    versioned_store.compact(NUMBERS)

    assert versioned_store.snapshot().measure(NUMBERS)[0] >= 3
    assert_rows_equal(versioned_store.read(NUMBERS), history_df)
