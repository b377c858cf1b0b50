"""Readers for documents stored as individual files: ``<run id>/<source name>.json``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.sources.tables import FEED_CAPTURES, FEEDS, URL_COLUMNS


def _parse_path_columns(uri: Column) -> list[Column]:
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    path_pattern = r"([^/]+)/([^/]+)\.json\z"
    return [
        F.regexp_extract(path, path_pattern, 1).alias("run_id"),
        F.regexp_extract(path, path_pattern, 2).alias("source_name"),
    ]


def _list_file_uris(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file without transferring the list from the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each feed file in full as one row of ``run_id``, ``source_name`` and ``body``.

    Spark lists zero-byte files but does not scan them. Empty documents must be reported, so the
    contents are left-joined to Spark's existing file listing.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "{" + ",".join(FEEDS) + "}.json")
        .load(folder)
    )
    uris_df = _list_file_uris(files_df)
    bodies_df = files_df.select(
        *_parse_path_columns(F.col("_metadata.file_path")),
        F.col("content").cast("string").alias("body"),
    )
    return (
        uris_df.select(*_parse_path_columns(F.col("uri")))
        .join(bodies_df, ["run_id", "source_name"], "left")
        .fillna({"body": ""})
    )


def files_to_captures(
    files_df: DataFrame, folder: str, captured_at: Column
) -> DataFrame:
    """Pivot a directory's documents into one ``sample``-mode capture per run for ingestion."""
    runs_df = files_df.groupBy("run_id", captured_at.alias("captured_at")).agg(
        *(
            F.max(F.when(F.col("source_name") == feed, F.col("body"))).alias(feed)
            for feed in FEEDS
        )
    )
    url_columns = {
        column: F.concat_ws(
            "/", F.lit(folder.rstrip("/")), "run_id", F.lit(f"{feed}.json")
        )
        for feed, column in URL_COLUMNS.items()
    }
    metadata_columns = {
        "capture_id": F.xxhash64("run_id", *FEEDS),
        "source_mode": F.lit("sample"),
    }
    return FEED_CAPTURES.conform(runs_df.withColumns(metadata_columns | url_columns))


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Read a document directory as captures, with the current timestamp as the capture time."""
    return files_to_captures(
        read_document_folder(spark, folder), folder, F.current_timestamp()
    )
