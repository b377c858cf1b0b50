"""Substring deduplication: remove passages found in an earlier document, using fixed-size anchors.

1. **Index.** Split each document into anchors: non-overlapping word windows, just short enough that
   any minimum-length repeat contains a complete anchor.
2. **Probe.** Look up the anchor-sized window at every word position. A window is a hit if it is an
   anchor somewhere and occurs in more than one document.
3. **Extend.** Extend each hit to the minimum repeat length, for every split of the extra words
   between left and right. An extension is a duplicate if a hit in an earlier document extends to
   the same words. Overlapping or adjacent duplicates are merged into one maximal repeat.

Hits are matched by their extensions rather than pairwise, so a passage shared by a third of all
documents has the same per-document cost as any other passage.
"""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockledger.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    group_starts,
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

# Windows rarely repeat within a block, so larger blocks would use more memory for little gain.
BLOCK_BYTES = 4 << 20

_IS_ANCHOR, _IS_SHARED = 1, 2

# A false-positive hit only wastes work, but a false-positive extension would delete text. A large
# corpus has trillions of extensions, so a single hash would produce collisions.
_EXTENSION_HASHES = 2

_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, "
    "repeats array<struct<start: long, length: long, source_id: long>>"
)


class _HashedWindows:
    """Windows of ``width`` words at the given start positions in a block, grouped by hash.

    ``starts`` and ``doc_ids`` are sorted by group, and ``firsts`` holds each group's start offset.
    Each window appears once for each of the ``num_hashes`` independent hash functions.
    """

    def __init__(
        self,
        rows: pa.Table,
        words: TokenizedTexts,
        starts: np.ndarray,
        width: int,
        num_hashes: int = 1,
    ) -> None:
        word_hashes = words.vocabulary_hashes[words.codes]
        factors = mix64(np.arange(1, width * num_hashes + 1, dtype=np.uint64)) | 1
        window_hashes = np.zeros((num_hashes, len(starts)), np.uint64)
        for offset, factor in enumerate(factors.reshape(width, num_hashes, 1)):
            window_hashes += word_hashes[offset:][starts] * factor
        keys = hashes_to_keys(mix64(window_hashes.ravel()))
        order = np.argsort(keys)
        self.starts = np.tile(starts, num_hashes)[order]
        keys = keys[order]
        self.doc_ids = rows["doc_id"].fill_null(0).to_numpy()[words.owners[self.starts]]
        self.firsts = group_starts(keys)
        self.keys = keys[self.firsts]

    def each(self, group_values: np.ndarray) -> np.ndarray:
        """Expand one value per group to one value per window."""
        return np.repeat(group_values, np.diff(self.firsts, append=len(self.starts)))


def _window_starts(rows: pa.Table, words: TokenizedTexts, width: int) -> np.ndarray:
    """Return the start position of every complete window in documents with a non-null id."""
    has_id = rows["doc_id"].is_valid().to_numpy()
    return ranges(words.bounds[:-1], np.maximum(words.counts - width + 1, 0) * has_id)


def _anchor_width(min_words: int) -> int:
    return (min_words + 1) // 2


def _index_and_probe(rows: pa.Table, min_words: int) -> ExchangeRequest:
    words = TokenizedTexts(rows["text"])
    width = _anchor_width(min_words)
    probes = _HashedWindows(rows, words, _window_starts(rows, words, width), width)
    is_aligned = (
        probes.starts - words.bounds[words.owners[probes.starts]]
    ) % width == 0
    is_anchor = np.logical_or.reduceat(is_aligned, probes.firsts)
    in_other_doc = probes.doc_ids != probes.each(probes.doc_ids[probes.firsts])
    is_shared = np.logical_or.reduceat(in_other_doc, probes.firsts)
    return ExchangeRequest(probes.keys, is_anchor * _IS_ANCHOR | is_shared * _IS_SHARED)


def _merge_flags(flags: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    in_multiple_blocks = np.diff(firsts, append=len(flags)) > 1
    return np.bitwise_or.reduceat(flags, firsts) | in_multiple_blocks * _IS_SHARED


def _is_hit(flags: np.ndarray) -> np.ndarray:
    return flags == _IS_ANCHOR | _IS_SHARED


def _extend_hits(
    rows: pa.Table, is_hit: ExchangeResponse, min_words: int
) -> ExchangeRequest:
    words = TokenizedTexts(rows["text"])
    width = _anchor_width(min_words)
    probes = _HashedWindows(rows, words, _window_starts(rows, words, width), width)
    hits = np.zeros(len(words.starts), bool)
    hits[probes.starts] = probes.each(is_hit.totals)

    cumulative_hits = sizes_to_offsets(hits)
    starts = _window_starts(rows, words, min_words)
    starts = starts[
        cumulative_hits[starts + (min_words - width + 1)] > cumulative_hits[starts]
    ]
    extensions = _HashedWindows(rows, words, starts, min_words, _EXTENSION_HASHES)
    earliest = np.minimum.reduceat(extensions.doc_ids, extensions.firsts)
    return ExchangeRequest(
        extensions.keys, earliest, zlib.compress(np.diff(starts, prepend=0), 1)
    )


def _find_maximal_repeats(
    rows: pa.Table, words: TokenizedTexts, earliest: ExchangeResponse, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each repeat's start, end and source id, ordered by word position in the block."""
    deltas = np.frombuffer(
        zlib.decompress(earliest.note) if earliest.note else b"", np.int64
    )
    starts = np.cumsum(deltas)
    extensions = _HashedWindows(rows, words, starts, min_words, _EXTENSION_HASHES)
    start_order = np.argsort(extensions.starts).reshape(-1, _EXTENSION_HASHES)
    # A hash collision can only lower the source id, so take the maximum across hashes.
    source_ids = extensions.each(earliest.totals)[start_order].max(axis=1)
    is_duplicate = source_ids < extensions.doc_ids[start_order[:, 0]]
    starts = starts[is_duplicate]
    source_ids = source_ids[is_duplicate]

    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (np.diff(starts) > min_words) | (
        np.diff(words.owners[starts]) > 0
    )
    return (
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + min_words,
        source_ids[is_span_start],
    )


def _remove_word_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove each word span and its trailing whitespace, plus leading whitespace at a text's end."""
    row_indices = words.owners[starts]
    at_start = starts == words.bounds[row_indices]
    at_end = ends == words.bounds[row_indices + 1]
    byte_starts = np.where(at_end, words.ends[starts - 1], words.starts[starts])
    byte_starts = np.where(at_start, words.byte_bounds[row_indices], byte_starts)
    byte_ends = np.where(
        at_end, words.byte_bounds[row_indices + 1], words.starts.take(ends, mode="clip")
    )
    cumulative_removed = sizes_to_offsets(byte_ends - byte_starts)[
        np.searchsorted(starts, words.bounds)
    ]
    remaining_bytes = np.delete(
        words.data, ranges(byte_starts, byte_ends - byte_starts)
    )
    return to_binary_array(remaining_bytes, words.byte_bounds - cumulative_removed)


def _remove_block_repeats(
    rows: pa.Table, earliest: ExchangeResponse, min_words: int
) -> pa.Table:
    words = TokenizedTexts(rows["text"])
    starts, ends, source_ids = _find_maximal_repeats(rows, words, earliest, min_words)
    texts = _remove_word_spans(words, starts, ends).cast(pa.string(), safe=False)
    repeat_offsets = np.searchsorted(starts, words.bounds)
    repeats = pa.StructArray.from_arrays(
        [starts - words.bounds[words.owners[starts]], ends - starts, source_ids],
        ["start", "length", "source_id"],
    )
    return (
        rows.set_column(1, "text", pc.if_else(rows["text"].is_valid(), texts, None))
        .append_column("n_words", pa.array(words.counts))
        .append_column(
            "n_removed",
            pa.array(np.diff(sizes_to_offsets(ends - starts)[repeat_offsets])),
        )
        .append_column("repeats", pa.ListArray.from_arrays(repeat_offsets, repeats))
    )


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove ``text`` spans of at least ``min_words`` words that occur under a smaller ``doc_id``.

    Words are compared without normalisation, using 126 hash bits, and always against the original
    input. The remaining text keeps its whitespace. Adds ``n_words`` (the input word count),
    ``n_removed`` and ``repeats``. Each repeat has a ``start`` and ``length`` in words, and the
    ``source_id`` of the earliest document containing its first window. Existing columns with those
    names are replaced; others are preserved.

    No rows are dropped, even if all their text is removed. Null text stays null and has zero words.
    Texts of any length are processed in full. Repeats within one text or between rows with the same
    id are not removed. Rows with a null id are neither modified nor used as a source. Empty input
    produces empty output.
    """
    if min_words < 1:
        raise ValueError("a repeat has at least one word")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    row_without_text = (
        F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    )
    rows = docs.drop(*added_schema.names).select(
        F.col("doc_id").cast("long"), "text", row_without_text
    )

    blocks = DocumentBlocks(rows, block_bytes)
    hits = blocks.ask(
        partial(_index_and_probe, min_words=min_words), _merge_flags, _is_hit
    )
    extend = partial(_extend_hits, min_words=min_words)
    earliest = blocks.ask_further(hits, extend, np.minimum.reduceat)
    remove_repeats = partial(_remove_block_repeats, min_words=min_words)
    return (
        blocks.finish(
            earliest, remove_repeats, StructType([*rows.schema, *added_schema])
        )
        .withColumn("row", F.col("row").withField("text", F.col("text")))
        .select("row.*", *added_schema.names)
    )
