"""Array helpers for processing text in Arrow batches."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Per-row overhead added to the text size, so chunks of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 64


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int,
    row_overhead: int = ROW_OVERHEAD_BYTES,
) -> Iterator[pa.Table]:
    """Rebatch rows by ``text`` size, ending each table at the row that reaches ``max_bytes``."""
    buffered, remaining_bytes = [], max_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = sizes_to_offsets(sizes.astype(np.int64) + row_overhead)
        start = 0
        while start < batch.num_rows:
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                batch.num_rows,
            )
            buffered.append(batch.slice(start, end - start))
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_bytes = [], max_bytes
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_text_chunks(
    texts: pa.Array, max_bytes: int, row_overhead: int = ROW_OVERHEAD_BYTES
) -> Iterator[pa.ChunkedArray]:
    """Split a single array of texts into chunks using ``iter_chunks``."""
    batch = pa.record_batch({"text": texts})
    return (chunk["text"] for chunk in iter_chunks([batch], max_bytes, row_overhead))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending with the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, start + size)`` ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_to_bytes(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts:
    """A batch of texts tokenized on ASCII whitespace, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``byte_bounds[t]`` and has
    ``counts[t]`` words, starting at word ``bounds[t]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> None:
        self.data, self.byte_bounds = flatten_to_bytes(
            pc.ascii_lower(texts) if lower else texts
        )
        self._solid = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self._solid[1:] != self._solid[:-1]
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(self._solid & is_boundary[:-1])
        self.ends = np.flatnonzero(self._solid & is_boundary[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words = to_binary_array(
            self.data[self._solid], sizes_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        """The distinct words as an Arrow array."""
        return self._encoded.dictionary

    @property
    def vocabulary(self) -> list[bytes]:
        """The distinct words as a list."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()

    @property
    def codes(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each distinct word."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.vocabulary), np.uint64)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their byte offsets."""
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        buffer = np.full(offsets[-1], 0x20, np.uint8)
        word_mask = np.ones(offsets[-1], bool)
        word_mask[offsets[1:] - 1] = False
        buffer[word_mask] = self.data[self._solid]
        return buffer.tobytes(), offsets
