"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated before any comparison. The range join in ``popcount_grid`` finds edges
between distinct fingerprints, and the connected components form the near-duplicate groups.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockledger.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    ranges,
    iter_text_chunks,
)
from dockledger.llm.components import connected_components
from dockledger.llm.popcount_grid import find_near_duplicate_edges
from dockledger.operators.joins import join_back, join_lookup
from dockledger.session import materialize

HASH_SEED = 42
_CHUNK_BYTES = 1 << 20


def _compute_fingerprints(texts: pa.ChunkedArray, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts(texts, lower=True)
    joined_words, word_offsets = words.spaced()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    first_words = ranges(words.bounds[:-1], shingle_counts)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    shingles = (
        joined_words[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )

    fingerprints = np.zeros(len(shingle_counts), np.uint64)
    nonempty = shingle_counts > 0
    shingle_offsets = sizes_to_offsets(shingle_counts)[:-1][nonempty]
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, shingle_offsets)
        fingerprints[nonempty] |= (2 * votes > shingle_counts[nonempty]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def simhash_fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased; every occurrence counts.
    A text shorter than ``shingle_words`` is a single shingle. Null text and text with no words have
    a fingerprint of zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [
            _compute_fingerprints(chunk, shingle_words)
            for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
        ]
        return pa.array(np.concatenate(parts))

    return simhash(text)


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    hashed = docs.select(
        "doc_id", simhash_fingerprint("text", shingle_words).alias("fingerprint")
    )
    return materialize(hashed)


def _label_components(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first_id`` and connected ``component``."""
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    labels = connected_components(find_near_duplicate_edges(distinct, max_distance))
    labelled = join_lookup(
        distinct, labels.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    return materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Texts are hashed in full. Null and empty texts are duplicates of each other.
    Rows with a duplicate or null id are each grouped by their own text; a group with only null ids
    has a null ``component_id``. Other columns are ignored. Empty input produces empty output.
    """
    hashed = _fingerprint_documents(docs, shingle_words)
    labelled = _label_components(hashed, max_distance)
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    groups = join_back(labelled, component_ids, ["component"], spread_by="fingerprint")
    grouped = join_lookup(hashed, groups, "fingerprint", spread_by="doc_id")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, with all its columns.

    The row with the smallest ``doc_id`` is kept, with nulls sorted last. Ties are broken by
    fingerprint and then by text, both ascending.
    """
    hashed = _fingerprint_documents(docs, shingle_words)
    window = Window.partitionBy("component").orderBy(
        F.asc_nulls_last("first_id"), "fingerprint"
    )
    canonical = materialize(
        _keep_first_per_group(_label_components(hashed, max_distance), window).select(
            F.col("first_id").alias("doc_id"), "fingerprint"
        )
    )
    duplicate_ids = materialize(
        hashed.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    dropped_ids = hashed.select("doc_id").subtract(canonical.select("doc_id"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    excluded_ids = materialize(dropped_ids.union(duplicate_ids))
    retained = join_back(
        rows, excluded_ids, ["doc_id"], "left_anti", spread_by="row.text"
    )
    if duplicate_ids.isEmpty():
        return retained.select("row.*")

    # These rows share a doc_id, so recompute their fingerprints to distinguish them.
    ambiguous = join_back(
        rows, duplicate_ids, ["doc_id"], "left_semi", spread_by="row.text"
    )
    ambiguous = ambiguous.withColumn(
        "fingerprint", simhash_fingerprint("row.text", shingle_words)
    )
    resolved = _keep_first_per_group(
        ambiguous, Window.partitionBy(*canonical.columns).orderBy("row.text")
    )
    resolved = join_back(resolved, canonical, canonical.columns, "left_semi")
    return retained.select("row.*").union(resolved.select("row.*"))


def _keep_first_per_group(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Keep each group's first row. Spark also applies this limit pre-shuffle, which avoids skew."""
    return (
        df.withColumn("place", F.row_number().over(window))
        .where("place = 1")
        .drop("place")
    )
