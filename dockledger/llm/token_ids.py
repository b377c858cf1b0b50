"""Encode corpora as token ids using a tokenizer file from the ``tokenizers`` library."""

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dockledger.llm.batches import (
    TokenizedTexts,
    to_binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Memory limit for each worker's cache of words and their token ids.
_MAX_CACHE_BYTES = 64 << 20

_WORDS_PER_CALL = 512

# Covers each kind of whitespace, next to characters that a tokenizer might merge across it.
_PROBE_TEXT = " It's a\ttest ,\n\nof  12 34\r\n\x0b\x0c \u0301e ΟΔΟΣ Σ 's .. ? "


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    If the tokenizer drops whitespace and never merges across it, a text's ids are the concatenated
    ids of its words. Each distinct word is then encoded once, which is several times faster. When
    broadcast, the encoder keeps its word cache across tasks, and executors do not need the file.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._known = pa.schema(
            dict.fromkeys(("word", "ids"), pa.large_binary())
        ).empty_table()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_words(self) -> bool:
        return np.array_equal(
            self._whole([_PROBE_TEXT])[0], self._whole(_PROBE_TEXT.split())[0]
        )

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), sizes_to_offsets(
            list(map(len, ids))
        )

    def _each_word(self, words: pa.Array) -> pa.RecordBatch:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        byte_offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * TOKEN_ID_DTYPE.itemsize
        )
        ids = to_binary_array(np.array(encoding.ids, TOKEN_ID_DTYPE), byte_offsets)
        return pa.record_batch([words, ids], schema=self._known.schema)

    def _word_ids(self, distinct: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as bytes, tokenizing only cache misses."""
        cache_hits = self._known.filter(pc.is_in(self._known["word"], distinct))
        cache_misses = distinct.filter(
            pc.invert(pc.is_in(distinct, cache_hits["word"]))
        )
        batch_starts = range(0, len(cache_misses), _WORDS_PER_CALL)
        batches = [
            self._each_word(cache_misses.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        ]
        new_entries = pa.Table.from_batches(batches, cache_hits.schema).combine_chunks()
        if self._known.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup["ids"].combine_chunks().take(pc.index_in(distinct, lookup["word"]))
        )

    def encode(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts produce no ids."""
        if not self._goes_by_words:
            return self._whole(texts.fill_null("").to_pylist())
        words = TokenizedTexts(texts)
        id_bytes, word_offsets = flatten_to_bytes(
            self._word_ids(words.distinct).take(words.codes)
        )
        return (
            id_bytes.view(TOKEN_ID_DTYPE),
            word_offsets[words.bounds] // TOKEN_ID_DTYPE.itemsize,
        )
