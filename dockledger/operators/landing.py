"""Ingestion into the write-once raw zone, and auditing of landed files.

All comparisons use SHA-256 digests. Document bodies are moved only once, when they are written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.clock import instant_text
from dockledger.functions.text_values import null_if_empty
from dockledger.operators.joins import join_lookup, union_by_name
from dockledger.session import materialize
from dockledger.sources.tables import FEEDS, URL_COLUMNS

NEW = "new"
IDENTICAL = "identical"
CONFLICT = "conflict"
MISSING = "missing"
SKIPPED = "skipped"
INVALID_RUN_ID = "invalid_run_id"
REFUSED_OUTCOMES = (CONFLICT, MISSING, INVALID_RUN_ID)
VERIFIED = "ok"

# Run IDs may be used in file paths, so only path-safe characters are allowed.
_HAS_VALID_ID = r"(run_id RLIKE r'\A[A-Za-z0-9][A-Za-z0-9._-]*\z')"


def fill_missing_run_ids(captures: DataFrame) -> DataFrame:
    """Fill missing run IDs from the capture timestamp, e.g. ``20260131T235959Z``."""
    truncated_timestamp = F.substring(
        instant_text("captured_at"), 1, len("2026-01-31T23:59:59")
    )
    default_id = F.concat(F.translate(truncated_timestamp, "-:", ""), F.lit("Z"))
    return captures.withColumn(
        "run_id", F.coalesce(F.expr(null_if_empty("run_id")), default_id)
    )


def sha256_hex(body: Column | str) -> Column:
    """Return the lowercase hex SHA-256 digest of a document's UTF-8 bytes."""
    return F.sha2(body, 256)


def extract_capture_metadata(captures: DataFrame) -> DataFrame:
    """Replace each document body with its URL, size and digest, and deduplicate the captures."""
    feed_metadata = {
        feed: F.struct(
            F.col(URL_COLUMNS[feed]).alias("url"),
            F.octet_length(feed).cast("bigint").alias("size_bytes"),
            sha256_hex(feed).alias("sha256"),
        )
        for feed in FEEDS
    }
    return (
        fill_missing_run_ids(captures)
        .withColumns(feed_metadata)
        .drop(*URL_COLUMNS.values())
        .distinct()
    )


def _resolve_final_files(captures: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return a ``<feed>_file`` struct per run and feed: the digest and, if new, its capture ID.

    A capture's feed is considered only if its preceding feeds match the run's files. The earliest
    candidate is therefore computed for each combination of preceding digests, then joined on the
    run's resolved digests.
    """
    existing_file_exprs = [
        f"max(struct(sha256, bigint(NULL) AS landed_by)) FILTER (WHERE source_name = '{feed}')"
        for feed in FEEDS
    ]
    runs = (
        union_by_name(captures.select("run_id"), landed_files)
        .groupBy("run_id")
        .agg(
            *(
                F.expr(expr).alias(f"{feed}_file")
                for feed, expr in zip(FEEDS, existing_file_exprs)
            )
        )
    )
    valid_captures = captures.where(_HAS_VALID_ID)
    for feed_index, feed in enumerate(FEEDS):
        digest_keys = {
            f"{prior_feed}_sha256": prior_feed for prior_feed in FEEDS[:feed_index]
        }
        candidate_expr = f"struct({feed}.sha256, capture_id AS landed_by)"
        earliest_candidates = (
            valid_captures.where(f"{feed}.sha256 IS NOT NULL")
            .withColumns(
                {
                    key: F.col(f"{prior_feed}.sha256")
                    for key, prior_feed in digest_keys.items()
                }
            )
            .groupBy("run_id", *digest_keys)
            .agg(
                F.expr(f"min_by({candidate_expr}, (captured_at, capture_id)) AS offer")
            )
        )
        runs = (
            runs.withColumns(
                {
                    key: F.col(f"{prior_feed}_file.sha256")
                    for key, prior_feed in digest_keys.items()
                }
            )
            .join(earliest_candidates, ["run_id", *digest_keys], "left")
            .withColumn(f"{feed}_file", F.coalesce(f"{feed}_file", "offer"))
            .drop("offer", *digest_keys)
        )
    return runs


def compute_landing_outcomes(captures: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Compute the outcome per capture and source from capture metadata and landed file digests.

    The result is equivalent to processing a run's captures sequentially, oldest first: a document
    lands if no file exists yet, is accepted if it matches the existing file, and otherwise aborts
    the capture. Files are immutable, so it is enough to resolve each run's final files and compare
    every capture against them. No sequential pass is needed, however often a run ID is reused.
    """
    source_exprs = []
    all_accepted_expr = _HAS_VALID_ID
    for source_order, feed in enumerate(FEEDS, start=1):
        source_exprs.append(f"""
            struct({source_order} AS source_order, '{feed}' AS source_name, {feed}.url, {feed}.size_bytes,
                CASE WHEN NOT {_HAS_VALID_ID} THEN '{INVALID_RUN_ID}'
                     WHEN NOT {all_accepted_expr} THEN '{SKIPPED}'
                     WHEN {feed}.sha256 IS NULL THEN '{MISSING}'
                     WHEN {feed}_file.landed_by = capture_id THEN '{NEW}'
                     WHEN {feed}_file.sha256 = {feed}.sha256 THEN '{IDENTICAL}'
                     ELSE '{CONFLICT}' END AS outcome,
                {feed}_file.sha256 AS landed_sha256)""")
        all_accepted_expr = (
            f"({all_accepted_expr} AND ({feed}_file.sha256 = {feed}.sha256) IS TRUE)"
        )
    final_files = materialize(_resolve_final_files(captures, landed_files))
    # Materialize the join because files, rejections, manifests and reports all derive from it.
    return materialize(
        join_lookup(captures, final_files, "run_id", spread_by="capture_id")
    ).selectExpr(
        "capture_id",
        "run_id",
        "captured_at",
        "source_mode",
        f"{all_accepted_expr} AS is_complete",
        f"inline(array({', '.join(source_exprs)}))",
    )


def get_new_files(captures: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per new document, with its digest and originating capture ID."""
    new_files = outcomes.where(F.col("outcome") == NEW).selectExpr(
        "capture_id", "run_id", "source_name", "landed_sha256 AS sha256"
    )
    body = F.coalesce(
        *(F.when(F.col("source_name") == feed, F.col(feed)) for feed in FEEDS)
    )
    return (
        captures.select("capture_id", *FEEDS)
        .dropDuplicates(["capture_id"])
        .join(new_files, "capture_id")
        .withColumns({"body": body, "landed_by": F.col("capture_id")})
        .select("run_id", "source_name", "body", "landed_by", "sha256")
    )


def refusals(outcomes: DataFrame) -> DataFrame:
    """Return each capture's rejected sources, with the rejection reason."""
    return outcomes.where(F.col("outcome").isin(*REFUSED_OUTCOMES)).select(
        "capture_id",
        "source_name",
        "run_id",
        "captured_at",
        F.col("outcome").alias("reason"),
    )


def build_file_inventory(files: DataFrame, rejections: DataFrame) -> DataFrame:
    """Return each landed file's size, digest and number of conflicting captures."""
    join_keys = ["run_id", "source_name"]
    conflict_counts = (
        rejections.where(F.col("reason") == CONFLICT).groupBy(*join_keys).count()
    )
    file_metadata = files.select(
        *join_keys,
        "landed_by",
        F.octet_length("body").cast("bigint").alias("size_bytes"),
        sha256_hex("body").alias("sha256"),
    )
    return file_metadata.join(conflict_counts, join_keys, "left").select(
        *file_metadata.columns, F.coalesce("count", F.lit(0)).alias("conflicts")
    )


def build_manifests(outcomes: DataFrame) -> DataFrame:
    """Build a manifest from each run's earliest complete capture, if it has one."""
    capture_order = F.struct("captured_at", "capture_id")
    entry = F.struct(
        "source_name",
        F.concat("source_name", F.lit(".json")).alias("file_name"),
        "url",
        "size_bytes",
        F.col("landed_sha256").alias("sha256"),
    )
    entries = [
        F.min_by(entry, F.when(F.col("source_name") == feed, capture_order))
        for feed in FEEDS
    ]
    return (
        outcomes.where("is_complete")
        .groupBy("run_id")
        .agg(
            F.min("captured_at").alias("captured_at"),
            F.min_by("source_mode", capture_order).alias("source_mode"),
            F.array(*entries).alias("sources"),
        )
    )


def explode_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Explode manifests into one row per source, keeping the first entry for duplicate names."""
    source_names = F.col("sources.source_name")
    return (
        manifests.select("*", F.posexplode("sources").alias("index", "entry"))
        .withColumn("source_order", F.col("index") + 1)
        .where(
            F.array_position(source_names, F.col("entry.source_name"))
            == F.col("source_order")
        )
        .select(
            "run_id",
            "source_order",
            "entry.source_name",
            "captured_at",
            "source_mode",
            "entry.file_name",
            "entry.url",
            "entry.size_bytes",
            "entry.sha256",
        )
    )


def verify_checksums(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return a verification status for every file that has landed or is listed in a manifest."""
    actual = files.select(
        "run_id",
        "source_name",
        F.octet_length("body").cast("bigint").alias("actual_bytes"),
        sha256_hex("body").alias("actual_sha256"),
    )
    expected = explode_manifest_entries(manifests).withColumnRenamed(
        "size_bytes", "expected_bytes"
    )
    verification_status = (
        F.when(F.col("has_manifest").isNull(), "no_manifest")
        .when(F.col("source_order").isNull(), "unlisted")
        .when(F.col("actual_bytes").isNull(), "file_missing")
        .when(
            ~F.col("expected_bytes").eqNullSafe(F.col("actual_bytes")), "size_mismatch"
        )
        .when(~F.lower("sha256").eqNullSafe(F.col("actual_sha256")), "digest_mismatch")
        .otherwise(VERIFIED)
    )
    return (
        actual.join(expected, ["run_id", "source_name"], "full")
        .join(
            manifests.select("run_id", F.lit(True).alias("has_manifest")),
            "run_id",
            "left",
        )
        .select(
            "run_id",
            "source_name",
            verification_status.alias("verdict"),
            "expected_bytes",
            "actual_bytes",
            "actual_sha256",
        )
    )
