"""Flatten the three feeds into typed rows.

Each feed is declared as a list of field mappings, and undeclared fields are ignored. Missing,
null, empty or unconvertible values become null without dropping the row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions import json_values
from dockledger.functions.clock import instant_text, format_timestamp_ntz
from dockledger.functions.text_values import is_conversion_failure
from dockledger.operators.documents import (
    OBJECT_KIND,
    parse_document,
    station_records_sql,
)
from dockledger.operators.joins import join_lookup, filter_by_runs, union_by_name
from dockledger.session import materialize
from dockledger.sources import tables
from dockledger.sources.tables import (
    INFORMATION_FEED,
    STATUS_FEED,
    WEATHER_FEED,
    StagedRuns,
)

STAGED = "staged"


@dataclass(frozen=True)
class FieldMapping:
    """An output column with its source JSON path and type conversion."""

    column: str
    path: str
    convert: Callable[[str], str]


@dataclass(frozen=True)
class FeedSpec:
    """A feed's field mappings at the document level and the station record level."""

    source_name: str
    document_fields: Sequence[FieldMapping] = ()
    record_fields: Sequence[FieldMapping] = ()

    @property
    def record_schema(self) -> str:
        """The DDL schema of one station record."""
        return (
            "struct<"
            + ", ".join(f"{f.path}: variant" for f in self.record_fields)
            + ">"
        )


# Map each output column to its field in the providers' JSON.
INFORMATION_SPEC = FeedSpec(
    INFORMATION_FEED,
    record_fields=(
        FieldMapping("station_id", "station_id", json_values.as_text),
        FieldMapping("station_name", "name", json_values.as_text),
        FieldMapping("latitude", "lat", json_values.as_number),
        FieldMapping("longitude", "lon", json_values.as_number),
        FieldMapping("capacity", "capacity", json_values.as_count),
        FieldMapping("region_id", "region_id", json_values.as_text),
        FieldMapping("station_type", "station_type", json_values.as_text),
    ),
)
STATUS_SPEC = FeedSpec(
    STATUS_FEED,
    document_fields=(
        FieldMapping("snapshot_at", "last_updated", json_values.as_instant),
    ),
    record_fields=(
        FieldMapping("station_id", "station_id", json_values.as_text),
        FieldMapping("last_reported_at", "last_reported", json_values.as_instant),
        *(
            FieldMapping(count, f"num_{count}", json_values.as_count)
            for count in tables.COUNT_COLUMNS
        ),
        *(
            FieldMapping(flag, flag, json_values.as_flag)
            for flag in tables.FLAG_COLUMNS
        ),
    ),
)
WEATHER_SPEC = FeedSpec(
    WEATHER_FEED,
    document_fields=(
        FieldMapping("observed_at", "current.time", json_values.as_wall_clock),
        FieldMapping("latitude", "latitude", json_values.as_number),
        FieldMapping("longitude", "longitude", json_values.as_number),
        FieldMapping("temperature_c", "current.temperature_2m", json_values.as_number),
        FieldMapping(
            "precipitation_mm", "current.precipitation", json_values.as_number
        ),
        FieldMapping("wind_speed_kmh", "current.wind_speed_10m", json_values.as_number),
    ),
)


def _with_typed_columns(
    df: DataFrame, source_exprs: dict[FieldMapping, str]
) -> DataFrame:
    """Add a typed column per field and flag conversion failures in ``has_bad_value``."""
    scalar_cols = {field: f"{field.column}_json" for field in source_exprs}
    scalar_exprs = [
        f"{json_values.scalar(source_exprs[field])} AS {name}"
        for field, name in scalar_cols.items()
    ]
    typed_exprs = [
        f"{field.convert(name)} AS {field.column}"
        for field, name in scalar_cols.items()
    ]
    failure_exprs = [
        is_conversion_failure(f"{name}.text", field.column)
        for field, name in scalar_cols.items()
    ]
    return (
        df.selectExpr("*", *scalar_exprs)
        .selectExpr("*", *typed_exprs)
        .withColumn(
            "has_bad_value", F.expr(" OR ".join(["has_bad_value", *failure_exprs]))
        )
        .drop(*scalar_cols.values())
    )


def _read_feed(files: DataFrame, feed: FeedSpec, *passthrough_cols: str) -> DataFrame:
    """Parse a feed into typed rows. Documents with no rows get a placeholder (``is_row`` false)."""
    documents = parse_document(
        files.where(F.col("source_name") == feed.source_name)
    ).selectExpr(
        "run_id",
        "source_name",
        *passthrough_cols,
        "parsed.document",
        f"parsed.kind = '{OBJECT_KIND}' AS is_object",
        "false AS has_bad_value",
    )
    df = _with_typed_columns(
        documents,
        {f: f"try_variant_get(document, '$.{f.path}')" for f in feed.document_fields},
    )
    if not feed.record_fields:
        return df.selectExpr("* EXCEPT (document)", "is_object AS is_row")
    records_sql = station_records_sql("document", feed.record_schema)
    df = df.selectExpr(
        "* EXCEPT (document)", f"posexplode_outer({records_sql}) AS (index, record)"
    )
    return _with_typed_columns(
        df, {f: f"record.{f.path}" for f in feed.record_fields}
    ).selectExpr(
        "* EXCEPT (index, record)",
        "index + 1 AS feed_position",
        "index IS NOT NULL AS is_row",
    )


def flatten_stations(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return one row per station information record, with its run manifest's capture time."""
    # Join before parsing: Spark underestimates the size of parsed records and would broadcast them.
    files_with_manifest = join_lookup(
        files, manifests.select("run_id", "captured_at"), "run_id"
    )
    return (
        _read_feed(files_with_manifest, INFORMATION_SPEC, "captured_at")
        .where("is_row")
        .select(
            "run_id",
            "feed_position",
            "captured_at",
            "station_id",
            *tables.STATION_ATTRIBUTES,
        )
    )


def flatten_status(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return one row per station status record for runs that have a manifest."""
    df = _read_feed(filter_by_runs(files, manifests), STATUS_SPEC).where("is_row")
    return df.select("run_id", "feed_position", *tables.FACT_STATUS.columns[1:])


def flatten_weather(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return one observation per run with a manifest, even if its document has no measurements."""
    df = _read_feed(filter_by_runs(files, manifests), WEATHER_SPEC).where("is_row")
    return df.select(*tables.FACT_WEATHER.columns)


def stage_runs(files: DataFrame, manifests: DataFrame) -> tuple[DataFrame, StagedRuns]:
    """Return each run's staging ``outcome`` and the flattened tables for the valid runs.

    The outcome is ``incomplete`` if the manifest or any of the three files is missing,
    ``bad_document`` if a file is not a JSON object, and ``bad_value`` if a value in a row fails
    conversion. Each document is parsed once, for both validation and output.
    """
    parsed_df = union_by_name(
        *(_read_feed(files, f) for f in (INFORMATION_SPEC, STATUS_SPEC, WEATHER_SPEC))
    )
    # Validation needs only the file names and the few invalid rows, so store those rows separately.
    is_invalid = F.expr("(NOT is_object OR (is_row AND has_bad_value)) IS TRUE")
    flagged_df = materialize(
        parsed_df.withColumn("is_faulty", is_invalid), split_by="is_faulty"
    )
    file_names = files.where("source_name IS NOT NULL").selectExpr(
        "run_id", "source_name AS file_name"
    )
    document_count_sql = f"count_if(file_name IN {tables.FEEDS})"
    outcome_sql = f"""
        CASE WHEN count(captured_at) = 0 OR {document_count_sql} < {len(tables.FEEDS)} THEN 'incomplete'
             WHEN NOT bool_and(is_object) THEN 'bad_document'
             WHEN bool_or(is_row AND has_bad_value) THEN 'bad_value'
             ELSE '{STAGED}' END"""
    outcomes = materialize(
        union_by_name(flagged_df.where("is_faulty"), file_names, manifests)
        .groupBy("run_id")
        .agg(
            F.max("captured_at").alias("captured_at"),
            F.max("source_mode").alias("source_mode"),
            F.expr(outcome_sql).alias("outcome"),
        )
    )
    valid_runs = outcomes.where(F.col("outcome") == STAGED).drop("outcome")

    def build_staged_table(
        feed: FeedSpec, table: tables.Table, **formatted_cols: Column
    ) -> DataFrame:
        feed_df = flagged_df.where(
            F.col("is_row") & (F.col("source_name") == feed.source_name)
        )
        return table.conform(
            feed_df.join(valid_runs, "run_id").withColumns(formatted_cols)
        )

    return outcomes, StagedRuns(
        runs=valid_runs,
        stations=build_staged_table(INFORMATION_SPEC, tables.STAGED_STATIONS),
        status=build_staged_table(
            STATUS_SPEC,
            tables.STAGED_STATUS,
            snapshot_at=instant_text("snapshot_at"),
            last_reported_at=instant_text("last_reported_at"),
        ),
        weather=build_staged_table(
            WEATHER_SPEC,
            tables.STAGED_WEATHER,
            observed_at=format_timestamp_ntz(F.col("observed_at")),
        ),
    )
