"""Downsample runs while preserving referential integrity between station and status records.

A sample is a prefix of the information feed, so it is deterministic. A run's three documents
are pivoted into one row, and all later steps are array operations within that row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.json_text import with_stations_at
from dockledger.functions.json_values import as_text, scalar
from dockledger.operators.documents import (
    OBJECT_KIND,
    parse_document,
    station_records_sql,
)
from dockledger.operators.joins import filter_by_runs
from dockledger.operators.landing import explode_manifest_entries
from dockledger.sources.tables import FEEDS, INFORMATION_FEED, STATUS_FEED, WEATHER_FEED

DEFAULT_STATION_LIMIT = 200
STATION_FEEDS = (INFORMATION_FEED, STATUS_FEED)


def _station_id_sql(record: str) -> str:
    return as_text(scalar(f"try_variant_get({record}, '$.station_id')"))


def _records_sql(document: str) -> str:
    return f"coalesce({station_records_sql(document)}, array())"


def _records_with_ids_sql(records: str) -> str:
    fields_sql = (
        f"index + 1 AS feed_position, {_station_id_sql('record')} AS station_id"
    )
    return f"transform({records}, (record, index) -> struct({fields_sql}))"


def sample_runs(
    files: DataFrame, manifests: DataFrame, station_limit: int = DEFAULT_STATION_LIMIT
) -> DataFrame:
    """Return one row of sampled records per run that has a manifest and three valid documents.

    Keeps the first ``station_limit`` information records and the status records with matching
    station ids. Pass the result to ``explode_sample_records`` or ``sample_documents``.
    """
    if station_limit < 0:
        raise ValueError(f"station_limit must be at least 0, not {station_limit}")
    runs = (
        filter_by_runs(files, manifests)
        .groupBy("run_id")
        .agg(
            *(
                F.max(F.when(F.col("source_name") == f, F.col("body"))).alias(f)
                for f in FEEDS
            )
        )
    )
    for feed in FEEDS:
        runs = parse_document(runs, feed, f"{feed}_parsed")
        runs = runs.where(F.col(f"{feed}_parsed.kind") == OBJECT_KIND)

    stations_sql, statuses_sql = (
        _records_sql(f"{feed}_parsed.document") for feed in STATION_FEEDS
    )
    sampled_stations_sql = _records_with_ids_sql(
        f"slice({stations_sql}, 1, {station_limit:d})"
    )
    sampled_statuses_sql = f"filter({_records_with_ids_sql(statuses_sql)}, it -> array_contains(kept_ids, it.station_id))"
    return (
        runs.selectExpr("*", f"{sampled_stations_sql} AS {INFORMATION_FEED}_kept")
        # Use a generator so that the id array is evaluated once per run, not per status record.
        .selectExpr(
            "*", f"explode(array({INFORMATION_FEED}_kept.station_id)) AS kept_ids"
        ).selectExpr("*", f"{sampled_statuses_sql} AS {STATUS_FEED}_kept")
    )


def explode_sample_records(samples: DataFrame) -> DataFrame:
    """Return one row per sampled record, with its position in the feed and in the sample."""
    feed_structs = [
        F.struct(
            F.lit(feed).alias("source_name"), F.col(f"{feed}_kept").alias("records")
        )
        for feed in STATION_FEEDS
    ]
    return (
        samples.select("run_id", F.inline(F.array(*feed_structs)))
        .select("run_id", "source_name", F.posexplode("records").alias("index", "kept"))
        .select(
            "run_id",
            "source_name",
            (F.col("index") + 1).alias("sample_position"),
            "kept.feed_position",
            "kept.station_id",
        )
    )


def sample_documents(samples: DataFrame) -> DataFrame:
    """Return each sampled run's three JSON documents and its station and status record counts.

    Records and other top-level fields are copied verbatim; ``data`` contains only the sampled
    stations. The weather document passes through unchanged.
    """
    return samples.select(
        "run_id",
        *(
            with_stations_at(f, f"{f}_kept.feed_position").alias(f)
            for f in STATION_FEEDS
        ),
        WEATHER_FEED,
        F.array_size(f"{INFORMATION_FEED}_kept").alias("station_count"),
        F.array_size(f"{STATUS_FEED}_kept").alias("status_count"),
    )


def to_raw_files(documents: DataFrame) -> DataFrame:
    """Unpivot sample documents to the landed-file schema so that any job can read them."""
    return documents.unpivot("run_id", list(FEEDS), "source_name", "body")


def describe_sample(files: DataFrame) -> DataFrame:
    """Return each run's station and status record counts, and the id of its last station."""
    documents = (
        parse_document(files.where(F.col("source_name").isin(*STATION_FEEDS)))
        .selectExpr(
            "run_id", "source_name", f"{_records_sql('parsed.document')} AS records"
        )
        .withColumn("count", F.array_size("records").cast("bigint"))
        .withColumn("last_id", F.expr(_station_id_sql("try_element_at(records, -1)")))
    )

    def get_feed_value(feed: str, column: str) -> Column:
        return F.max(F.when(F.col("source_name") == feed, F.col(column)))

    return documents.groupBy("run_id").agg(
        get_feed_value(INFORMATION_FEED, "count").alias("station_count"),
        get_feed_value(STATUS_FEED, "count").alias("status_count"),
        get_feed_value(INFORMATION_FEED, "last_id").alias("last_station_id"),
    )


def build_provenance(
    documents: DataFrame, manifests: DataFrame, station_limit: int
) -> DataFrame:
    """Build provenance per sampled run: source URLs, capture and sample times, record counts."""
    urls = (
        explode_manifest_entries(manifests)
        .where(F.col("source_name").isin(*FEEDS))
        .groupBy("run_id")
        .agg(F.sort_array(F.collect_list(F.struct("source_name", "url"))).alias("urls"))
    )
    description = (
        f"The first {station_limit} stations of the run and their status records."
    )
    source_metadata = manifests.select("run_id", "captured_at").join(
        urls, "run_id", "left"
    )
    return documents.join(source_metadata, "run_id").select(
        "run_id",
        "captured_at",
        F.current_timestamp().alias("sampled_at"),
        F.lit(description).alias("description"),
        "station_count",
        "status_count",
        F.map_from_entries("urls").alias("sources"),
    )
