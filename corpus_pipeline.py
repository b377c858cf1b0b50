"""Pipeline that turns raw documents into packed training sequences.

Two quality filters and two deduplication stages run first, then the remaining text is tokenized
and packed. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.llm import (
    quality_classifier,
    quality_rules,
    queries,
    simhash,
    substrings,
)
from dockledger.llm.tables import read_documents
from dockledger.session import materialize


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter rows with a nearest-neighbour quality classifier, keeping all if there are no labels.

    Each row is scored on its full text only. Null text is treated as empty.
    """
    model = queries.fit_quality_model(docs, sf_dir)
    return quality_classifier.filter_by_quality_score(
        docs, model, queries.QUALITY_THRESHOLD
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose full text passes the default quality policy. Null or empty text fails."""
    return quality_rules.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows and exact or near-duplicate texts, keeping the lowest id per group.

    Null and empty texts form a single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13+ words that also occur under a lower id, and update ``n_chars``.

    Rows are kept even if their text becomes empty. Rows with a null text or id are unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return (
        substrings.remove_duplicate_substrings(nested_df, min_words=13)
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all token ids into sequences of 2048. Null or empty text yields only the EOS token."""
    return queries.build_packing_plan(docs)


PIPELINE_STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result.

    Each result is written as Parquet under ``spark.checkpoint.dir`` and read back for the next
    stage, so losing an executor never causes an earlier stage to be recomputed.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
