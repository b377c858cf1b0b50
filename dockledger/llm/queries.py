"""Queries that run each corpus operator with its production settings on a dataset directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.llm import (
    language_model,
    licenses,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    segmentation,
    sharding,
    simhash,
    substrings,
)
from dockledger.llm.columns import text_or_empty, split_words
from dockledger.llm.tables import read_documents, read_table, resolve_tokenizer_path
from dockledger.session import materialize

# Per-record storage overhead: a length field and two checksums.
RECORD_OVERHEAD_BYTES = 16

QUALITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold of ``num_folds`` held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on 90% of them and a unigram baseline."""
    scores = language_model.score_texts(read_documents(spark, sf_dir), _is_held_out(10))
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, failure bits and whether it passes the standard policy."""
    metrics_df = quality_rules.write_quality_metrics(read_documents(spark, sf_dir))
    base_failed = quality_rules.BASE_POLICY.violations() != 0
    results = quality_rules.apply_policy(metrics_df).withColumn(
        "base_failed", base_failed
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *metric_columns, "base_failed", "kept"]
    return results.select(*leading_columns, *results.drop(*leading_columns).columns)


def mixture_shards(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, with shards of equal size stratified by source.

    The balancing criterion, ``law``, is always ``rows``. Adding a shard redistributes rows across
    all shards, so ``grown_shard`` is always null.
    """
    text = text_or_empty()
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return (
        sharding.assign_shards(materialize(records), shards)
        .withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "law",
            "shard",
            "slot",
            "grown_shard",
            "source",
        )
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the license notices found in each document."""
    return licenses.scan_licenses(read_documents(spark, sf_dir))


def fit_quality_model(
    docs: DataFrame, sf_dir: str
) -> quality_classifier.NeighbourModel:
    """Fit the quality classifier on ``docs`` using 80% of the labels in ``sf_dir``."""
    labels = read_table(docs.sparkSession, sf_dir, "labels")
    return quality_classifier.fit(docs, labels.where(~_is_held_out(5)))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by the labels of its nearest labelled neighbours."""
    docs = read_documents(spark, sf_dir)
    return quality_classifier.with_quality_score(
        docs, fit_quality_model(docs, sf_dir)
    ).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose fingerprints are transitively linked within Hamming distance 4."""
    groups = simhash.near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def sampled_segmentations(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct segmentations per document and check that each one round-trips."""
    model_file = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    return segmentation.sample_segmentations(read_documents(spark, sf_dir), model_file)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document and hash the remainder."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )
    digest = F.sha2(F.concat_ws(" ", split_words(text_or_empty())), 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "repeats")


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_split_documents(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    ).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(pieces, SEQUENCE_LENGTH)


def packed_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return build_packing_plan(read_documents(spark, sf_dir), tokenizer_dir)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each whose id is divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    query_vectors = embeddings.where(F.col("vec_id") % 50 == 0)
    return neighbours.search(neighbours.build_index(embeddings), query_vectors, k=5)
