"""Sample distinct SentencePiece segmentations and decode piece ids.

Adding Gumbel noise to the log probability of every segmentation and taking the top ``k`` samples
``k`` of them without replacement. A* search finds the top ``k`` without enumerating the rest: the
priority of a prefix is the maximum perturbed score of any path that completes it, which is itself
Gumbel-distributed and can be sampled top-down (Maddison et al. 2014; Kool et al. 2019).

The search is map-only and needs no shuffle.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.llm.batches import iter_chunks, mix64, sizes_to_offsets, ranges
from dockledger.llm.lattice import Lattice, Vocabulary
from dockledger.llm.tables import broadcast

_CHUNK_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 256

# Upper bound on Gumbel noise generated from a 53-bit uniform value.
_MAX_NOISE = 37.0
_EDGES_PER_SPAN = 128
# Small enough for the spans of one batch of searches to fit in the CPU cache.
_SEARCH_BATCH_SIZE = 64

_SAMPLE_SCHEMA = (
    "doc_id long, sample int, ids array<int>, log_probability double, inclusion_score double, "
    "round_trip boolean"
)


class _PathPrefix(NamedTuple):
    """A priority queue entry: the first ``depth`` edges of a found path, followed by ``edge``."""

    negated_priority: float
    path: int
    depth: int
    edge: int


class _BranchEdges(NamedTuple):
    """Edges branching off a batch of spans, with each one's step and perturbed log probability."""

    edge: np.ndarray
    step: np.ndarray
    noisy: np.ndarray


class _AStarSearch:
    """Gumbel-perturbed A* search over the lattice of a single text."""

    def __init__(self, lattice: Lattice, text: int, seed: int, wanted: int) -> None:
        self._lattice, self._room = lattice, wanted + 1
        self._first_run, self._end_run = lattice.text_runs[text : text + 2].tolist()
        self.random = np.random.default_rng(seed)
        self._agenda: list[_PathPrefix] = []
        self.paths: list[np.ndarray] = []
        self.log_probabilities: list[float] = []
        self._priority = 0.0
        self._reached = np.zeros(1)
        self._stretch = slice(0, 0)

    def find_next(self, sampled_edges: np.ndarray, run_offsets: np.ndarray) -> bool:
        """Pop the highest-priority prefix and complete its path. Return False if none is left.

        One child of a prefix inherits its priority and so remains the best; that child is sampled
        by edge probability. From the next run onward, the samples come from ``sampled_edges``.
        """
        lattice = self._lattice
        end = run_offsets[self._end_run]
        if not self.paths:
            self._priority, prefix_length = self.random.gumbel(), 0
            path = sampled_edges[run_offsets[self._first_run] : end]
        elif self._agenda:
            best = heapq.heappop(self._agenda)
            self._priority, prefix_length = -best.negated_priority, best.depth + 1
            head = self.paths[best.path][: best.depth]
            branch = [
                best.edge,
                *lattice.finish_run(lattice.target[best.edge], self.random),
            ]
            next_run = (
                self._first_run
                + np.count_nonzero(lattice.target[head] == lattice.end)
                + 1
            )
            path = np.concatenate(
                (head, branch, sampled_edges[run_offsets[next_run] : end])
            )
        else:
            return False
        self._reached = np.zeros(len(path) + 1)
        np.add.accumulate(lattice.log_chance[path], out=self._reached[1:])
        self._stretch = slice(prefix_length, prefix_length)
        self._room -= 1
        self.paths.append(path)
        self.log_probabilities.append(self._reached.item(-1))
        return True

    def move_on(self) -> bool:
        """Advance to the latest path's next span and return whether a branch there could be queued.

        Prefix probability decreases along the path, so the remainder is pruned once even the
        maximum noise could not get a prefix into the queue.
        """
        start = self._stretch.stop
        self._stretch = slice(start, start + _EDGES_PER_SPAN)
        return start < len(self.paths[-1]) and self._admits(
            self._reached.item(start) + _MAX_NOISE
        )

    def _admits(self, priority: float) -> bool:
        return (
            len(self._agenda) < self._room
            or priority >= -max(self._agenda).negated_priority
        )

    def stretch(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the current span's edges, their prefix log probabilities and the path priority."""
        return (
            self.paths[-1][self._stretch],
            self._reached[:-1][self._stretch],
            self._priority,
        )

    def queue(
        self, branches: _BranchEdges, start: int, end: int, max_priority: float
    ) -> None:
        """Enqueue the current span's branch edges, whose priorities are at most ``max_priority``.

        Their noise is truncated at the path's own priority. The queue is capped at the number of
        remaining samples plus one.
        """
        if not self._admits(max_priority):
            return
        k = min(self._room, end - start)
        top_k = start + branches.noisy[start:end].argpartition(-k)[-k:]
        negated_priorities = np.logaddexp(
            -self._priority, -branches.noisy[top_k]
        ).tolist()
        path_index = len(self.paths) - 1
        span_start = self._stretch.start
        prefixes = [
            _PathPrefix(
                negated_priority,
                path_index,
                span_start + branches.step.item(i),
                branches.edge.item(i),
            )
            for negated_priority, i in zip(negated_priorities, top_k.tolist())
            if negated_priority < math.inf
        ]
        self._agenda = sorted(self._agenda + prefixes)[: self._room]

    def inclusion_scores(self) -> list[float]:
        """Return each path's log probability of outscoring the best unsampled path (0 if none)."""
        if not self._agenda:
            return [0.0] * len(self.paths)
        margins = (
            log_prob + self._agenda[0].negated_priority
            for log_prob in self.log_probabilities
        )
        return [
            (
                margin
                if margin < -_MAX_NOISE
                else math.log(-math.expm1(-math.exp(min(margin, _MAX_NOISE))))
            )
            for margin in margins
        ]


def _enqueue_branch_edges(lattice: Lattice, searches: list[_AStarSearch]) -> None:
    """Enqueue the edges branching off each search's latest path, one span per path at a time.

    Spans are batched across searches because NumPy call overhead would dominate on a single span.
    """
    while searches := [search for search in searches if search.move_on()]:
        spans, prefix_log_probs, priorities = zip(
            *(search.stretch() for search in searches)
        )
        path_edges = np.concatenate(spans)
        lengths = np.array(list(map(len, spans)))
        nodes = lattice.source[path_edges]
        first_edges = lattice.first_edge[nodes]
        degrees = lattice.degree[nodes]
        edges = ranges(first_edges, degrees)
        node_offsets = sizes_to_offsets(degrees)
        offsets = node_offsets[sizes_to_offsets(lengths)].tolist()

        sizes = zip(searches, np.diff(offsets).tolist())
        scores = (
            np.concatenate(prefix_log_probs).repeat(degrees) + lattice.log_chance[edges]
        )
        scores += np.concatenate(
            [search.random.gumbel(size=size) for search, size in sizes]
        )
        scores[node_offsets[:-1] + path_edges - first_edges] = -np.inf
        branches = _BranchEdges(
            edges, ranges(np.zeros_like(lengths), lengths).repeat(degrees), scores
        )
        max_priorities = -np.logaddexp(
            -np.array(priorities), -np.maximum.reduceat(scores, offsets[:-1])
        )
        for search, start, end, max_priority in zip(
            searches, offsets, offsets[1:], max_priorities.tolist()
        ):
            search.queue(branches, start, end, max_priority)


def _sample_chunk(
    rows: pa.Table, vocabulary: Vocabulary, samples: int, alpha: float
) -> pa.RecordBatch:
    texts = rows["text"].combine_chunks().fill_null("")
    prefixed_texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    lattice = Lattice(prefixed_texts, vocabulary, alpha)
    seeds = rows["seed"].to_numpy().view(np.uint64)
    searches = [
        _AStarSearch(lattice, text, seed, samples)
        for text, seed in enumerate(seeds.tolist())
    ]
    for sample in range(samples):
        draws = lattice.draw(mix64(seeds + np.uint64(sample)))
        for batch in batched(searches, _SEARCH_BATCH_SIZE):
            _enqueue_branch_edges(
                lattice, [search for search in batch if search.find_next(*draws)]
            )

    paths = [path for search in searches for path in search.paths]
    path_counts = np.array([len(search.paths) for search in searches])
    row_indices = np.repeat(np.arange(len(searches)), path_counts)
    ids = lattice.piece[np.concatenate(paths)]
    offsets = sizes_to_offsets(list(map(len, paths)))
    decoded = pa.array(vocabulary.decode(ids, offsets), pa.binary())
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"].combine_chunks().take(row_indices),
            "sample": ranges(np.zeros_like(path_counts), path_counts).astype(np.int32),
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "log_probability": [
                log_prob for search in searches for log_prob in search.log_probabilities
            ],
            "inclusion_score": [
                score for search in searches for score in search.inclusion_scores()
            ],
            "round_trip": pc.equal(decoded, texts.cast(pa.binary()).take(row_indices)),
        }
    )


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``samples`` distinct segmentations of each full text, as rows of piece ``ids``.

    ``sample`` is the zero-based draw index. A lower ``alpha`` flattens the distribution of
    ``log_probability``. ``inclusion_score`` is the log inclusion probability: weighting by
    probability divided by inclusion probability gives unbiased estimates. ``round_trip`` is true if
    the ids decode to the original text. Texts are not normalised, apart from the usual leading
    space.

    Sampling is seeded by ``seed`` and ``doc_id``, so duplicate rows get identical samples, as do
    identical texts with a null id. A text with fewer segmentations returns all of them, with
    inclusion score 0; a null or empty text has one segmentation with no ids. Other columns are
    ignored. Empty input produces empty output.
    """
    if samples < 1 or not 0 <= alpha <= 1:
        raise ValueError(
            "there must be at least one sample, and alpha must be from 0 to 1"
        )
    vocabulary = broadcast(docs.sparkSession, Vocabulary(model_file))

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES, _ROW_OVERHEAD_BYTES):
            yield _sample_chunk(chunk, vocabulary.value, samples, alpha)

    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(doc_id, "text", F.xxhash64(F.lit(seed), doc_id).alias("seed"))
    return rows.mapInArrow(sample_partition, _SAMPLE_SCHEMA)


def decode_piece_ids(spark: SparkSession, ids: Column | str, model_file: str) -> Column:
    """Decode an array of piece ids to text. A null array decodes to null.

    Null ids, control pieces and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes become the
    replacement character.
    """
    vocabulary = broadcast(spark, Vocabulary(model_file))

    @F.arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        piece_ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (piece_ids >= 0) & (piece_ids < len(vocabulary.value.sizes))
        offsets = sizes_to_offsets(in_vocab)[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        decoded = vocabulary.value.decode(piece_ids[in_vocab], offsets)
        texts = [text.decode(errors="replace") for text in decoded]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return decode_pieces(ids)
