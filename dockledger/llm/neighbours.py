"""Approximate nearest neighbour search by cosine similarity, using random-projection forests.

Vectors are hash-partitioned into segments of bounded size, with one forest per segment. Queries are
batched into blocks and cogrouped with each segment. Within a segment, a query visits the most
promising leaves across all trees, and the candidates are reranked by exact cosine similarity. Only
each segment's top-k results are shuffled for the final merge.

The leaf budget is tuned per segment: each one measures, against brute-force search on its own data,
how many leaves must be visited to reach the target recall.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.llm.batches import sizes_to_offsets, ranges
from dockledger.llm.projection_forest import Forest
from dockledger.session import materialize

# Allowed deviation from the exact cosine in the fast matrix product used to shortlist candidates.
_ROUNDING_TOLERANCE = 1e-9

_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings.

    The leaf budget is tuned to reach ``recall`` on the ``tuned_for`` nearest neighbours of
    ``probes`` sampled vectors.
    """

    vectors_per_segment: int = 16_384
    trees: int = 32
    leaf_size: int = 32
    recall: float = 0.96
    tuned_for: int = 10
    probes: int = 100
    seed: int = 0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    return vectors.where(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("width")
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their norms, scaled exactly by powers of two to avoid overflow."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    vectors = np.ldexp(vectors.astype(np.float64), -exponents)
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _tune_leaf_budget(
    forest: Forest,
    points: np.ndarray,
    settings: IndexSettings,
    rng: np.random.Generator,
) -> int:
    visit_counts = [settings.trees]
    for probe in rng.permutation(len(points))[: settings.probes]:
        true_neighbours = np.argsort(points @ -points[probe])[
            1 : settings.tuned_for + 1
        ]
        visit_counts += forest.visits_to_find(points[probe], true_neighbours)
    return max(
        settings.trees, int(np.quantile(visit_counts, settings.recall, method="higher"))
    )


def _index_segment(table: pa.Table, settings: IndexSettings) -> pa.Table:
    """Index one segment, storing duplicate vectors as one point with its ids in ascending order."""
    vectors, point_indices = np.unique(
        _to_embedding_matrix(table), axis=0, return_inverse=True
    )
    ids = table["vec_id"].to_numpy()
    segment = table["segment"][0].as_py()
    scaled, norms = _rescale_vectors(vectors)
    points = (scaled / norms[:, None]).astype(np.float32)
    rng = np.random.default_rng([settings.seed, segment])
    forest = Forest.grow(points, settings.trees, settings.leaf_size, rng)
    np.savez(
        buffer := io.BytesIO(),
        vectors=vectors,
        ids=ids[np.lexsort((ids, point_indices))],
        id_bounds=sizes_to_offsets(np.bincount(point_indices)),
        planes=forest.planes,
        orders=forest.orders,
    )
    return pa.table(
        {
            "width": table["width"][:1],
            "segment": [segment],
            "visits": [_tune_leaf_budget(forest, points, settings, rng)],
            "arrays": [buffer.getvalue()],
        }
    )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Index each ``embedding`` by ``vec_id`` and return one row per segment.

    Rows are dropped if the id or vector is null, or if the vector is empty, all zeros, or has a
    null or non-finite component. Duplicate rows are removed. Vectors of different dimensions are
    indexed separately. Other columns are ignored, and an empty input produces an empty index.
    """
    if settings.leaf_size < 2:
        raise ValueError("a leaf must hold at least two vectors")
    num_segments = max(1, math.ceil(vectors.count() / settings.vectors_per_segment))
    segment = F.pmod(
        F.xxhash64(F.lit(settings.seed), "vec_id", "embedding"), num_segments
    )

    def index_segment(table: pa.Table) -> pa.Table:
        return _index_segment(table, settings)

    return materialize(
        _filter_valid_vectors(vectors)
        .distinct()
        .withColumn("segment", segment)
        .groupBy("width", "segment")
        .applyInArrow(
            index_segment, "width int, segment long, visits long, arrays binary"
        )
    )


def _search_segment(
    segment: pa.Table, queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    arrays = np.load(io.BytesIO(segment["arrays"][0].as_py()))
    forest = Forest(arrays["planes"], arrays["orders"])
    leaf_budget = segment["visits"][0].as_py()
    ids = arrays["ids"]
    id_offsets = arrays["id_bounds"]
    vectors, norms = _rescale_vectors(arrays["vectors"])
    for query_id, query, norm in zip(
        queries["vec_id"].to_numpy(), *_rescale_vectors(_to_embedding_matrix(queries))
    ):
        leaf_ids = np.fromiter(
            islice(forest.nearest_leaves(query / norm), leaf_budget), np.int64
        )
        candidates = forest.members(leaf_ids)
        if len(candidates) <= k:
            candidates = np.arange(len(vectors))
        estimates = vectors[candidates] @ query / (norms[candidates] * norm)
        candidates = candidates[
            estimates >= np.sort(estimates)[-k - 1 :][0] - _ROUNDING_TOLERANCE
        ]
        # Sum row by row so a pair's cosine is identical in every segment and ties are preserved.
        scores = (vectors[candidates] * query).sum(axis=1) / (norms[candidates] * norm)

        num_ids = np.minimum(id_offsets[candidates + 1] - id_offsets[candidates], k + 1)
        vec_ids = ids[ranges(id_offsets[candidates], num_ids)]
        scores = np.repeat(scores, num_ids)
        ranked = np.lexsort((vec_ids, -scores))
        ranked = ranked[vec_ids[ranked] != query_id][:k]
        columns = [np.full(len(ranked), query_id), vec_ids[ranked], scores[ranked]]
        yield pa.record_batch(columns, schema=_SEARCH_RESULT_SCHEMA)


def search(
    index: DataFrame, queries: DataFrame, k: int, queries_per_block: int = 16_384
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and the exact cosine ``score``. Queries follow the
    same schema and filtering rules as ``build_index`` input, and never match their own id. Ties are
    broken by the smaller id. A query with fewer than ``k`` candidates returns all of them, or no
    rows if it has none. Vectors that share an id are deduplicated, keeping the highest score.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    num_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    last_segment = index.agg(F.max("segment")).first()[0] or 0
    group_keys = ["width", "segment", "block"]

    def explode_range(last: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last)))

    def search_segment(segment: pa.Table, block: pa.Table) -> pa.Table:
        batches = (
            _search_segment(segment, block, k) if len(segment) and len(block) else []
        )
        return pa.Table.from_batches(batches, _SEARCH_RESULT_SCHEMA).combine_chunks()

    replicated_segments = index.withColumn("block", explode_range(num_blocks - 1))
    replicated_queries = (
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), num_blocks))
        .withColumn("segment", explode_range(last_segment))
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        replicated_segments.groupBy(group_keys)
        .cogroup(replicated_queries.groupBy(group_keys))
        .applyInArrow(search_segment, "query_id long, vec_id long, score double")
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )
