"""SentencePiece vocabulary and segmentation lattice for subword sampling."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from dockledger.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    group_starts,
    mix64,
    sizes_to_offsets,
    ranges,
)

_SPACE_MARK = "▁"
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Runs per batch, chosen so that the working arrays fit in the CPU cache.
_RUNS_AT_ONCE = 1 << 14


class Vocabulary:
    """The pieces (as bytes) and log probabilities of a SentencePiece model with byte fallback.

    Unigram model scores are already log probabilities. BPE scores are integers that only rank the
    pieces, in the same order as their IDs, so BPE probabilities are estimated with Zipf's law.
    """

    def __init__(self, model_file: str) -> None:
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError("without byte fallback a model cannot write every text")
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self._ordinary = [
            piece for piece in ids if not any(check(piece) for check in reserved_checks)
        ]

        surfaces = [b""] * len(ids)
        self.is_character = np.zeros(len(ids), bool)
        for piece in self._ordinary:
            surfaces[piece] = (
                model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            )
            self.is_character[piece] = len(model.id_to_piece(piece)) == 1
        for byte, piece in enumerate(self.byte_ids):
            surfaces[piece] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.sizes = np.array(list(map(len, surfaces)), np.int32)

        self.log_probabilities = np.array(model.get_score(list(ids)))
        if (self.log_probabilities % 1 == 0).all():
            zipf_weights = 1 / np.arange(1, len(ids) + 1)
            zipf_weights[self.byte_ids] = zipf_weights[-1]
            self.log_probabilities = np.log(zipf_weights / zipf_weights.sum())

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The byte trie of the vocabulary, as three arrays.

        These hold each node's child by byte (0 if none), each node's piece ID (-1 if none), and a
        mask of the byte pairs that occur within a piece.
        """
        surfaces = self.surfaces.to_pylist()
        pieces = {surfaces[piece]: piece for piece in self._ordinary}
        prefixes = sorted(
            {surface[:end] for surface in pieces for end in range(len(surface) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        pair_in_vocab = np.zeros(1 << 16, bool)
        for prefix in prefixes[1:]:
            children[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
            pair_in_vocab[int.from_bytes(prefix[-2:])] |= len(prefix) > 1
        return (
            children,
            np.array([pieces.get(prefix, -1) for prefix in prefixes], np.int32),
            pair_in_vocab,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each slice of piece IDs to bytes, removing the dummy prefix space."""
        data, piece_offsets = flatten_to_bytes(self.surfaces.take(ids))
        texts = to_binary_array(data, piece_offsets[offsets]).to_pylist()
        return [text.removeprefix(b" ") for text in texts]


class Lattice:
    """All segmentations of a batch of texts, weighted by their probability to the power ``alpha``.

    Texts are split between adjacent bytes that never occur as a pair in any piece. The resulting
    *runs*, mostly words, are segmented independently, and duplicate runs share one sublattice. A
    node is a byte position in a distinct run, or ``end``. The outgoing edges of node ``n`` start at
    ``first_edge[n]``; each has a ``piece``, a ``target`` and a log transition probability,
    ``log_chance``.
    """

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary, alpha: float) -> None:
        self._vocabulary = vocabulary
        data, self._text_bounds = flatten_to_bytes(texts)
        _, _, pair_in_vocab = vocabulary.trie
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~pair_in_vocab[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[self._text_bounds] = True
        self._cut = is_boundary
        self._run_bounds = np.flatnonzero(is_boundary)
        self.text_runs = np.searchsorted(self._run_bounds, self._text_bounds)

        runs = to_binary_array(data, self._run_bounds).dictionary_encode()
        unique_run_bytes, offsets = flatten_to_bytes(runs.dictionary)
        self._run_nodes = offsets[runs.indices.to_numpy()]
        self.end = len(unique_run_bytes)
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(self.end)
        self._add_edges(unique_run_bytes, bytes_left)
        self._add_chances(alpha * vocabulary.log_probabilities, bytes_left)

    def _add_edges(self, data: np.ndarray, bytes_left: np.ndarray) -> None:
        """Add an edge per piece match, longest first, with byte fallback for unknown characters."""
        children, piece_by_node, _ = self._vocabulary.trie
        matches = []
        has_character = np.zeros(self.end, bool)
        positions, node = np.arange(self.end), np.zeros(self.end, np.intp)
        while len(positions):
            node = children.take(node << 8 | data[len(matches) :][positions]).astype(
                np.intp
            )
            piece = piece_by_node[node]
            matched = np.flatnonzero(piece >= 0)
            starts = positions[matched]
            pieces = piece[matched]
            matches.append((starts, pieces))
            has_character[starts[self._vocabulary.is_character.take(pieces)]] = True
            active = np.flatnonzero((node > 0) & (bytes_left[positions] > len(matches)))
            positions, node = positions[active], node[active]
        fallback_positions = np.flatnonzero(~has_character)
        matches.insert(
            0, (fallback_positions, self._vocabulary.byte_ids[data[fallback_positions]])
        )

        self.degree = np.bincount(
            np.concatenate([positions for positions, _ in matches]), minlength=self.end
        )
        self.first_edge = sizes_to_offsets(self.degree)
        self.piece, write_offsets = (
            np.empty(self.first_edge[-1], np.int32),
            self.first_edge[1:].copy(),
        )
        for positions, piece in matches:
            write_offsets[positions] = edges = write_offsets[positions] - 1
            self.piece[edges] = piece
        self.source = np.repeat(np.arange(self.end), self.degree)
        next_node = np.where(bytes_left > 1, np.arange(1, self.end + 1), self.end)
        self.target = next_node[
            self.source + (self._vocabulary.sizes - 1).take(self.piece)
        ]

    def _add_chances(self, log_weights: np.ndarray, bytes_left: np.ndarray) -> None:
        """Compute edge transition probabilities using the backward algorithm in log space."""
        log_beta = np.zeros(self.end + 1)
        edge_scores = log_weights.take(self.piece)
        sort_keys = bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        for nodes in np.split(order, group_starts(sort_keys[order])[1:]):
            degree = self.degree[nodes]
            edges = ranges(self.first_edge[nodes], degree)
            edge_starts = sizes_to_offsets(degree)[:-1]
            path_scores = edge_scores[edges] + log_beta[self.target[edges]]
            shift = path_scores[edge_starts]
            relative_weights = np.exp(path_scores - np.repeat(shift, degree))
            log_beta[nodes] = shift + np.log(
                np.add.reduceat(relative_weights, edge_starts)
            )
        self.log_chance = edge_scores + log_beta[self.target] - log_beta[self.source]
        self._chance = np.exp(self.log_chance)
        self._chance[self.first_edge[1:] - 1] = np.inf

    def finish_run(self, node: int, rng: np.random.Generator) -> list[int]:
        """Sample a path from ``node`` to the end of its run and return its edges."""
        edges = []
        while node != self.end:
            edge = self.first_edge[node]
            residual = rng.random()
            while (residual := residual - self._chance[edge]) >= 0:
                edge += 1
            edges.append(edge)
            node = self.target[edge]
        return edges

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through every run of every text, and return the edges and per-run offsets.

        Each random draw depends only on the text's seed and the position within that text.
        """
        streams = seeds - self._text_bounds[:-1].astype(np.uint64) * _GOLDEN_GAMMA
        streams = np.repeat(streams, np.diff(self.text_runs))
        sampled_edges = np.full(self._text_bounds[-1], -1, np.int32)
        for batch_start in range(0, len(streams), _RUNS_AT_ONCE):
            runs = slice(batch_start, batch_start + _RUNS_AT_ONCE)
            self._draw_runs(runs, streams[runs], sampled_edges)
        starts = np.flatnonzero(sampled_edges >= 0)
        return sampled_edges[starts].astype(np.intp), np.append(
            np.flatnonzero(self._cut[starts]), len(starts)
        )

    def _draw_runs(
        self, runs: slice, streams: np.ndarray, sampled_edges: np.ndarray
    ) -> None:
        """Sample paths through ``runs``, storing each edge in ``sampled_edges`` at its first byte."""
        positions = self._run_bounds[:-1][runs]
        node = self._run_nodes[runs]
        while len(positions):
            edge = self.first_edge[node]
            residuals = (
                mix64(streams + positions.view(np.uint64) * _GOLDEN_GAMMA) >> 11
            ) * 2.0**-53
            residuals -= self._chance[edge]
            pending = np.flatnonzero(residuals >= 0)
            candidates = edge[pending]
            residuals = residuals[pending]
            while len(pending):
                candidates += 1
                edge[pending] = candidates
                residuals -= self._chance[candidates]
                remaining = np.flatnonzero(residuals >= 0)
                pending = pending[remaining]
                candidates = candidates[remaining]
                residuals = residuals[remaining]
            sampled_edges[positions] = edge
            target = self.target[edge]
            active = np.flatnonzero(target != self.end)
            positions = (positions + target - node)[active]
            node = target[active]
            streams = streams[active]
