"""A k-nearest-neighbours classifier for document quality.

Each text is a bag of hashed terms, weighted by TF-IDF and projected onto the top singular vectors
of the labelled texts (latent semantic analysis). The labelled vectors are broadcast. Documents are
compared against all of them in chunks and scored by a similarity-weighted vote of their neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.llm.batches import (
    TokenizedTexts,
    iter_chunks,
    mix64,
    sizes_to_offsets,
    iter_text_chunks,
)
from dockledger.llm.tables import broadcast

_CHUNK_BYTES = 1 << 20

# Per-row overhead for chunk sizing, since each row gets dense term-count and similarity vectors.
_ROW_OVERHEAD_BYTES = 2048

# Cosine similarities within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9

# Votes are weighted by cosine similarity raised to this power. All texts are somewhat similar, so
# with raw cosines the many common examples would outvote the few that match a rare type of text.
SHARPNESS = 8

_CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"'\"()-",
    bytes(range(0x80, 0x100)),
)


@dataclass(frozen=True)
class ClassifierSettings:
    """Classifier settings. ``max_examples`` caps the training sample, fit cost and broadcast size.

    With the defaults, fitting uses 64 MB of term weights and the broadcast model is 5 MB.
    """

    max_examples: int = 8192
    terms: int = 2048
    dimensions: int = 64
    neighbours: int = 15
    seed: int = 0


def count_hashed_terms(texts: pa.ChunkedArray, num_terms: int) -> np.ndarray:
    """Return a matrix of hashed term counts with one row per text.

    Each word contributes three features: the word itself, its shape (the classes of its first,
    middle and last characters), and the distance to its previous occurrence in the text. The last
    two generalise across languages. Each text also gets a log-scale length feature, so even an
    empty text has a nonzero vector.
    """
    words = TokenizedTexts(texts)
    text_idx = words.owners
    char_classes = np.zeros(256, np.int64)
    for class_id, chars in enumerate(_CHARACTER_CLASSES, 1):
        char_classes[list(chars)] = class_id
    shapes = np.zeros(len(text_idx), np.int64)
    for pos in (words.starts, (words.starts + words.ends - 1) // 2, words.ends - 1):
        shapes = shapes * (len(_CHARACTER_CLASSES) + 1) + char_classes[words.data[pos]]

    occurrences = (
        np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(text_idx)))
        & 0xFFFFFFFF
    )
    prev, curr = occurrences[:-1], occurrences[1:]
    is_repeat = (words.codes[prev] == words.codes[curr]) & (
        text_idx[prev] == text_idx[curr]
    )
    gaps = np.zeros(len(text_idx), np.int64)
    gaps[curr[is_repeat]] = (curr - prev)[is_repeat]

    def hash_feature(feature_type: int, values: np.ndarray) -> np.ndarray:
        keys = np.arange(values.max(initial=0) + 1, dtype=np.uint64) << 8 | feature_type
        return (mix64(keys) % num_terms).astype(np.int64)[values]

    indices = [
        text_idx * num_terms
        + (words.vocabulary_hashes % num_terms).astype(np.int64)[words.codes],
        text_idx * num_terms + hash_feature(1, shapes),
        text_idx * num_terms + hash_feature(2, np.frexp(gaps)[1]),
        np.arange(len(texts)) * num_terms + hash_feature(3, np.frexp(words.counts)[1]),
    ]
    return np.bincount(
        np.concatenate(indices), minlength=len(texts) * num_terms
    ).reshape(-1, num_terms)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return np.divide(matrix, np.where(norms > 0, norms, 1)[:, None], out=matrix)


def _top_singular_vectors(matrix: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomised subspace iteration."""
    basis = np.random.default_rng(seed).standard_normal(
        (matrix.shape[1], 2 * k), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    _, singular_values, vt = np.linalg.svd(matrix @ basis, full_matrices=False)
    is_significant = singular_values[:k] > 1e-4 * singular_values[0]
    return basis @ vt[:k][is_significant].T


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: a term-to-latent ``projection`` and unit-norm ``examples`` with ``labels``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vote(self, texts: pa.ChunkedArray) -> np.ndarray:
        """Return the similarity-weighted mean label of each text's nearest neighbours.

        Examples tied with the k-th neighbour are included. A text with no similar examples falls
        back to the overall mean label, or 0.5 if the model has no examples.
        """
        if len(self.labels) == 0:
            return np.full(len(texts), 0.5)
        latent = (
            np.sqrt(count_hashed_terms(texts, len(self.projection))) @ self.projection
        )
        cosines = _normalize_rows(latent) @ self.examples.T
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoff = np.maximum(
            np.partition(cosines, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        text_idx, example_idx = np.divmod(
            np.flatnonzero(cosines >= cutoff), len(self.labels)
        )
        weights = cosines[text_idx, example_idx] ** SHARPNESS
        total_weight = np.bincount(text_idx, weights, len(texts))
        positive_weight = np.bincount(
            text_idx, weights * self.labels[example_idx], len(texts)
        )
        prior = np.full(len(texts), self.labels.mean())
        return np.divide(
            positive_weight, total_weight, out=prior, where=total_weight > 0
        ).round(9)

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a column that scores each text from 0 to 1."""
        model_bc = broadcast(spark, self)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks(texts, _CHUNK_BYTES, _ROW_OVERHEAD_BYTES)
            return pa.array(
                np.concatenate([model_bc.value.vote(chunk) for chunk in chunks])
            )

        return quality_score(text)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> pa.Table:
    """Return labels and sparse term counts for up to ``max_examples`` documents, sampled by id."""
    sampled_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id")
        .limit(settings.max_examples)
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES, _ROW_OVERHEAD_BYTES):
            counts = count_hashed_terms(chunk["text"], settings.terms)
            text_idx, term_idx = np.nonzero(counts)
            offsets = sizes_to_offsets(np.count_nonzero(counts, axis=1))
            for name, values in (
                ("terms", term_idx),
                ("counts", counts[text_idx, term_idx]),
            ):
                list_array = pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                chunk = chunk.append_column(name, list_array)
            yield from chunk.drop_columns("text").to_batches()

    term_counts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("doc_id", F.col("doc_id").cast("long"))
        .mapInArrow(
            count_terms,
            "doc_id long, label double, terms array<int>, counts array<int>",
        )
    )
    bag_of_terms = F.min(F.struct("terms", "counts")).alias("bag")
    deduplicated = term_counts.groupBy("doc_id", "label").agg(bag_of_terms)
    return deduplicated.select("doc_id", "label", "bag.*").toArrow().sort_by("doc_id")


def fit(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> NeighbourModel:
    """Fit a model on documents with a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Other label values, null ids and labels with no matching document are ignored. Multiple labels
    for a document are averaged, and documents are deduplicated by id. Features come only from the
    text.
    """
    examples = _sample_training_examples(docs, labels, settings)
    if examples.num_rows == 0:
        return NeighbourModel(
            np.empty((0, 0)), np.empty((0, 0)), np.empty(0), settings.neighbours
        )

    terms, counts = (examples[name].combine_chunks() for name in ("terms", "counts"))
    indices = terms.value_parent_indices().to_numpy(), terms.flatten().to_numpy()
    doc_freq = np.bincount(indices[1], minlength=settings.terms)
    idf = 1 + np.log((1 + examples.num_rows) / (1 + doc_freq))
    tfidf = np.zeros((examples.num_rows, settings.terms), np.float32)
    tfidf[indices] = np.sqrt(counts.flatten().to_numpy()) * idf[indices[1]]
    components = _top_singular_vectors(
        _normalize_rows(tfidf), settings.dimensions, settings.seed
    )
    return NeighbourModel(
        projection=idf[:, None] * components,
        examples=_normalize_rows((tfidf @ components).astype(np.float64)),
        labels=examples["label"].to_numpy(),
        neighbours=settings.neighbours,
    )


def with_quality_score(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """Add a ``score`` column computed from the full text, overwriting it if present.

    Identical texts get the same score regardless of other columns, and null text is scored as an
    empty string. No shuffle is needed, and an empty input produces no rows.
    """
    return docs.withColumn("score", model.score(docs.sparkSession))


def filter_by_quality_score(
    docs: DataFrame, model: NeighbourModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.where(model.score(docs.sparkSession) >= threshold)
