"""Score texts with an n-gram language model represented as a weighted backoff automaton.

Every context seen in training is a state. It has an arc for each token that followed it, and a
failure arc to the context without its first token. A text is scored in a single left-to-right pass
that tracks the current state and sums the weights of the traversed arcs.

The model is not pruned, so the automaton grows with the corpus and is never materialized on one
machine. Each document block fetches the corpus-wide counts of its own n-grams, then builds and
traverses only the states and arcs reachable from its texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.llm.batches import (
    TokenizedTexts,
    iter_chunks,
    mix64,
    sizes_to_offsets,
    ranges,
)
from dockledger.llm.exchange import (
    ExchangeResponse,
    DocumentBlocks,
    ExchangeRequest,
    hashes_to_keys,
)
from dockledger.llm.tables import releasing_shuffles

# Larger blocks request fewer n-grams per word. Scoring a block of this size uses about 200 MB.
BLOCK_BYTES = 8 << 20

# N-gram node IDs: the empty context, the start and end markers, then words and longer n-grams.
_ROOT, _START, _END, _FIRST_WORD = range(4)
_MARKER_HASHES = mix64(np.arange(_FIRST_WORD, dtype=np.uint64))

# Scoring is vectorized over lanes of this many tokens, so a long text does not become a straggler.
_LANE_TOKENS = 256

_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, n_backoffs long"
)


@dataclass(frozen=True)
class SmoothingSettings:
    """Settings for an ``order``-gram model: two-stage smoothing over additively smoothed unigrams.

    The unigram probability is ``(c + added_count) / (N + added_count * (V + 1))``, where the ``+ 1``
    accounts for unknown words. A context seen ``c`` times weights its own relative frequencies by
    ``(1 - backoff_share) * c / (c + prior_count)`` and assigns the remaining probability mass to
    the next shorter context.
    """

    order: int = 3
    added_count: float = 0.1
    prior_count: float = 10.0
    backoff_share: float = 0.4

    def __post_init__(self) -> None:
        if self.order < 1 or min(self.added_count, self.prior_count) <= 0:
            raise ValueError("the order and both counts must be positive")
        if not 0 <= self.backoff_share <= 1:
            raise ValueError("the backoff share must be from 0 to 1")


class _NGrams:
    """A block's distinct n-grams as numbered nodes, with one ``levels`` slice per n-gram order.

    Each node is its ``context`` followed by its ``token``; ``suffix`` is the node without its first
    token. ``tokens`` concatenates all texts, each wrapped in start and end markers, with text ``t``
    starting at offset ``bounds[t]``.
    """

    def __init__(self, rows: pa.Table, order: int) -> None:
        self._read_tokens(TokenizedTexts(rows["text"], lower=True))
        is_training = np.repeat(~rows["held_out"].to_numpy(), np.diff(self.bounds))
        self.alphabet = np.int64(len(self.hashes))
        self.levels = [slice(0, self.alphabet)]
        self.token = np.arange(self.alphabet, dtype=np.int32)
        self.context = self.suffix = np.full(self.alphabet, _ROOT, np.int32)
        self.own_counts = np.int32(
            np.bincount(self.tokens[is_training], minlength=self.alphabet)
        )

        node_ids = self.tokens.copy()
        positions = np.arange(len(self.tokens), dtype=np.int32)
        for _ in range(1, order):
            positions = positions[self.tokens[positions] != _END] + 1
            node_ids[positions] = self._add_level(
                node_ids[positions - 1], node_ids[positions], is_training[positions]
            )

    def _read_tokens(self, words: TokenizedTexts) -> None:
        self.bounds = sizes_to_offsets(words.counts + 2)
        self.tokens = np.full(self.bounds[-1], _END, np.int32)
        self.tokens[self.bounds[:-1]] = _START
        self.tokens[ranges(self.bounds[:-1] + 1, words.counts)] = (
            words.codes + _FIRST_WORD
        )
        self.hashes = np.append(_MARKER_HASHES, words.vocabulary_hashes)

    def _add_level(
        self, contexts: np.ndarray, suffixes: np.ndarray, is_training: np.ndarray
    ) -> np.ndarray:
        """Add the n-grams formed by overlapping pairs of (n-1)-grams and return their node IDs."""
        codes, unique_pairs = pd.factorize(
            contexts * self.alphabet + self.token[suffixes]
        )
        representatives = np.empty(len(unique_pairs), np.int32)
        representatives[codes] = np.arange(len(codes), dtype=np.int32)
        context = contexts[representatives]
        suffix = suffixes[representatives]
        hashes = mix64(mix64(self.hashes[context]) + self.hashes[self.token[suffix]])
        counts = np.bincount(codes[is_training], minlength=len(unique_pairs)).astype(
            np.int32
        )

        self.levels.append(slice(len(self.token), len(self.token) + len(unique_pairs)))
        self.context, self.suffix = np.append(self.context, context), np.append(
            self.suffix, suffix
        )
        self.token = np.append(self.token, self.token[suffix])
        self.hashes = np.append(self.hashes, hashes)
        self.own_counts = np.append(self.own_counts, counts)
        return codes + self.levels[-1].start


class _Automaton:
    """The part of the model reachable from a block's texts, with log10 weights.

    The root has an arc for every token, known or unknown, so backoff always terminates.
    """

    def __init__(
        self,
        ngrams: _NGrams,
        counts: np.ndarray,
        unigram_total: float,
        smoothing: SmoothingSettings,
    ) -> None:
        states = slice(ngrams.levels[-1].start)
        count_weight = (1 - smoothing.backoff_share) / (
            counts[states] + smoothing.prior_count
        )
        backoff_weight = 1 - count_weight * counts[states]
        probability = (counts + smoothing.added_count) / unigram_total
        for level in ngrams.levels[1:]:
            context = ngrams.context[level]
            probability[level] = (
                backoff_weight[context] * probability[ngrams.suffix[level]]
            )
            probability[level] += count_weight[context] * counts[level]
        self.failure = ngrams.suffix[states]
        self.failure_weight = np.log10(backoff_weight)

        # An arc targets its own n-gram, or the suffix if that n-gram is unseen or of maximum order.
        target = ngrams.suffix.copy()
        seen_states = np.flatnonzero(counts[states])
        target[seen_states] = seen_states
        is_arc = (counts > 0) | (ngrams.context == _ROOT)
        self.target = target[is_arc]
        self.weight = np.log10(probability, out=probability)[is_arc]
        self._alphabet = ngrams.alphabet
        arc_keys = ngrams.context[is_arc] * ngrams.alphabet + ngrams.token[is_arc]
        self._arcs = pd.Index(arc_keys, copy=False)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by its token in place, and return the weights and backoff counts."""
        weights = np.zeros(len(states))
        backoffs = np.zeros(len(states), np.int8)
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._alphabet + tokens[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.weight[arcs]
            states[matched] = self.target[arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure[states[pending]]
            backoffs[pending] += 1
        return weights, backoffs


def _walk(
    automaton: _Automaton, tokens: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log probability and backoff count of each token.

    A state depends only on the last ``order - 1`` tokens, so each lane reads that overlap first to
    reach the final state of the previous lane. No n-gram extends back past a start marker, so the
    marker always leads to the same state; its own weight is excluded from scores.
    """
    num_lanes = -(-len(tokens) // _LANE_TOKENS)
    overlap = order - 1
    padded = np.full(overlap + num_lanes * _LANE_TOKENS, _START, np.int32)
    padded[overlap : overlap + len(tokens)] = tokens
    weights = np.zeros(len(padded))
    backoffs = np.zeros(len(padded), np.int8)
    states = np.full(num_lanes, _ROOT)
    for step in range(overlap + _LANE_TOKENS):
        positions = slice(step, step + num_lanes * _LANE_TOKENS, _LANE_TOKENS)
        weights[positions], backoffs[positions] = automaton.step(
            states, padded[positions]
        )
    unpadded = slice(overlap, overlap + len(tokens))
    return weights[unpadded], backoffs[unpadded]


def _build_count_request(rows: pa.Table, order: int) -> ExchangeRequest:
    ngrams = _NGrams(rows, order)
    hash_order = np.argsort(ngrams.hashes)
    return ExchangeRequest(
        hashes_to_keys(ngrams.hashes[hash_order]), ngrams.own_counts[hash_order]
    )


def _score_block(
    rows: pa.Table,
    answer: ExchangeResponse,
    train_tokens: int,
    distinct: int,
    smoothing: SmoothingSettings,
) -> pa.Table:
    ngrams = _NGrams(rows, smoothing.order)
    counts = np.empty_like(answer.totals)
    counts[np.argsort(ngrams.hashes)] = answer.totals
    unigram_total = train_tokens + smoothing.added_count * (distinct + 1)
    automaton = _Automaton(ngrams, counts, unigram_total, smoothing)
    tokens = ngrams.tokens
    offsets = ngrams.bounds
    word_counts = counts[ngrams.levels[0]].copy()
    del ngrams, counts

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[offsets[:-1]] = 0
        return np.add.reduceat(values, offsets[:-1])

    weights, backoffs = map(sum_per_text, _walk(automaton, tokens, smoothing.order))
    unigram_weights = np.log10((word_counts + smoothing.added_count) / unigram_total)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": np.diff(offsets) - 1,
            "n_known": sum_per_text((word_counts > 0)[tokens]),
            "train_tokens": np.full(rows.num_rows, train_tokens),
            "base_score": sum_per_text(unigram_weights[tokens]),
            "score": weights,
            "n_backoffs": backoffs,
        }
    )


def _count_training_tokens(training_df: DataFrame, block_bytes: int) -> tuple[int, int]:
    """Return the total and distinct token counts, including one end marker per text."""

    def extract_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, block_bytes):
            words = TokenizedTexts(chunk["text"], lower=True)
            hashes = np.append(_MARKER_HASHES[_END], words.vocabulary_hashes)
            token_counts = np.zeros(len(hashes), np.int64)
            token_counts[0] = words.counts.sum() + chunk.num_rows
            yield pa.record_batch(
                {"key": hashes_to_keys(hashes), "tokens": token_counts}
            )

    vocab_df = training_df.select("text").mapInArrow(
        extract_vocabulary, "key long, tokens long"
    )
    with releasing_shuffles(training_df.sparkSession):
        num_tokens, vocab_size = vocab_df.agg(
            F.sum("tokens"), F.count_distinct("key")
        ).first()
    return num_tokens or 0, vocab_size


def score_texts(
    docs_df: DataFrame,
    held_out: Column,
    smoothing: SmoothingSettings = SmoothingSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score the full text of every row.

    Tokens are the words, with A to Z lowercased, plus one end marker. ``score`` is the text's log10
    probability, ``n_backoffs`` is the number of failure arcs taken, and ``base_score`` is the log10
    probability under the unigram model. ``n_known`` counts how many of the text's ``n_tokens``
    occur in the training data, which has ``train_tokens`` tokens. N-grams are identified by a
    63-bit hash.

    A null or empty text consists of only the end marker. A null ``held_out`` is treated as true.
    Rows with a null or duplicate ``doc_id`` are counted and scored normally, and other columns are
    ignored. Without training data, every token is unknown and all scores are 0. Empty input
    produces empty output.
    """
    rows = docs_df.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
    )
    num_tokens, vocab_size = _count_training_tokens(
        rows.where(~F.col("held_out")), block_bytes
    )
    blocks = DocumentBlocks(rows, block_bytes)
    counts_df = blocks.ask(
        partial(_build_count_request, order=smoothing.order), np.add.reduceat
    )
    score_fn = partial(
        _score_block, train_tokens=num_tokens, distinct=vocab_size, smoothing=smoothing
    )
    return blocks.finish(counts_df, score_fn, _SCORE_SCHEMA)
