"""Parse landed files as JSON documents and profile their schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.clock import utc_date
from dockledger.functions.json_values import json_type
from dockledger.operators.joins import join_back
from dockledger.session import materialize
from dockledger.sources.tables import INFORMATION_FEED, STATUS_FEED

OBJECT_KIND = "object"

_LEADING_WHITESPACE_PATTERN = r"\A[ \t\r\n]*"


def parse_document(
    df: DataFrame, body_col: str = "body", output_col: str = "parsed"
) -> DataFrame:
    """Add a struct with the body's ``kind`` and, for kind ``object``, the parsed ``document``.

    The other kinds are ``empty``, ``malformed`` and ``not_object``. Spark's parser ignores content
    after the first value, so the body is wrapped in an array with its own hash as a sentinel. The
    sentinel is the second element only if the body is exactly one complete JSON value.
    """
    sentinel_sql = f"string(xxhash64({body_col}))"
    wrapped_sql = f"try_parse_json(concat('[', {body_col}, ',', {sentinel_sql}, ']'))"
    kind_sql = rf"""
        CASE WHEN try_variant_get(wrapped, '$[1]', 'string') = {sentinel_sql}
             THEN if({body_col} RLIKE r'{_LEADING_WHITESPACE_PATTERN}[{{]', '{OBJECT_KIND}', 'not_object')
             ELSE if({body_col} RLIKE r'{_LEADING_WHITESPACE_PATTERN}\z', 'empty', 'malformed') END"""
    document_sql = f"if(kind = '{OBJECT_KIND}', try_variant_get(wrapped, '$[0]'), NULL)"
    # explode() stops the optimizer from inlining the parse into every downstream filter.
    return (
        df.selectExpr("*", f"explode(array({wrapped_sql})) AS wrapped")
        .selectExpr("*", f"{kind_sql} AS kind")
        .selectExpr(
            *df.columns, f"struct(kind, {document_sql} AS document) AS {output_col}"
        )
    )


def station_records_sql(document_col: str, record_type: str = "variant") -> str:
    """Return SQL that extracts ``data.stations``. Non-arrays and mistyped elements become null."""
    return f"try_variant_get({document_col}, '$.data.stations', 'array<{record_type}>')"


def classify_documents(files: DataFrame) -> DataFrame:
    """Return the document kind and station record count for each file."""
    return parse_document(files).selectExpr(
        "run_id",
        "source_name",
        "parsed.kind AS document_kind",
        f"bigint(array_size({station_records_sql('parsed.document')})) AS station_records",
        f"if(parsed.kind = '{OBJECT_KIND}', NULL, body) AS unusable_body",
    )


def profile_schema_drift(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compute the share of records with each field and JSON type, per day and station feed."""
    record_maps_sql = station_records_sql("parsed.document", "map<string, variant>")
    records = (
        parse_document(
            files.where(F.col("source_name").isin(INFORMATION_FEED, STATUS_FEED))
        )
        .selectExpr("run_id", "source_name", f"explode({record_maps_sql}) AS record")
        .where("record IS NOT NULL")
    )
    # Count each record once, at its first field. An empty record gets a row with a null field name.
    run_counts = (
        records.select(
            "*", F.posexplode_outer("record").alias("index", "field_name", "value")
        )
        .withColumn("spark_type", F.schema_of_variant("value"))
        .withColumn("json_type", F.expr(json_type("spark_type")))
        .groupBy("run_id", "source_name", "field_name", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("records_begun"),
        )
    )
    group_keys = ["capture_date", "source_name"]
    daily_counts = materialize(
        run_counts.join(manifests.select("run_id", "captured_at"), "run_id")
        .withColumn("capture_date", utc_date("captured_at"))
        .groupBy(*group_keys, "field_name", "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.count("*").alias("run_count"),
            F.min("captured_at").alias("first_captured_at"),
            F.sum("records_begun").alias("records_begun"),
        )
    )
    totals = daily_counts.groupBy(*group_keys).agg(
        F.sum("records_begun").alias("all_records")
    )
    field_counts = daily_counts.where("field_name IS NOT NULL")
    return join_back(field_counts, totals, group_keys, spread_by="field_name").select(
        *group_keys,
        "field_name",
        "json_type",
        "record_count",
        "run_count",
        (F.col("record_count") / F.col("all_records")).alias("record_share"),
        "first_captured_at",
    )
