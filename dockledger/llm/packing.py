"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the sequence length. The pieces are hash-partitioned into
groups of bounded size, and each group is bin-packed independently with first-fit decreasing. Each
group follows the corpus's length distribution, so packing is about as efficient as a global pass.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockledger.llm.batches import to_binary_array, iter_chunks, ranges
from dockledger.llm.tables import broadcast
from dockledger.llm.token_ids import TOKEN_ID_DTYPE, TextEncoder
from dockledger.session import materialize

PIECES_PER_GROUP = 20_000
_CHUNK_BYTES = 4 << 20

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class TournamentTree:
    """Tracks remaining capacity per bin. Each internal node stores the maximum of its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return the bin index and offset."""
        free, node = self._room, 1
        if size > free[node]:
            raise ValueError(f"no bin has room for {size} tokens")
        while node < self._leaves:
            node = 2 * node + (free[2 * node] < size)
        placement = node - self._leaves, self._capacity - free[node]
        free[node] -= size
        while node > 1 and free[node // 2] != (
            max_free := max(free[node], free[node ^ 1])
        ):
            node //= 2
            free[node] = max_free
        return placement


def tokenize_and_split_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split every ``sequence_length`` tokens.

    Each piece has its ``doc_id``, its ``start`` and ``length`` in tokens, the document's token
    count (``doc_tokens``), and its ``ids`` as little-endian 32-bit integers. A null or empty text
    yields only ``end_id``. Every row is treated as a document, even with a null or duplicate id.
    Other columns are ignored.
    """
    encoder = broadcast(docs.sparkSession, TextEncoder(tokenizer_file))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ids, offsets = encoder.value.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            doc_tokens = np.diff(offsets)
            piece_counts = -(-doc_tokens // sequence_length)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            starts = ranges(np.zeros_like(piece_counts), piece_counts) * sequence_length
            piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].combine_chunks().take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary_array(
                        ids, piece_offsets * TOKEN_ID_DTYPE.itemsize
                    ).cast(pa.binary()),
                }
            )

    input_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return input_df.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int,
    pieces_per_group: int = PIECES_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Only ``doc_id``, ``start`` and ``length`` are required, so token ids can be omitted to compute
    just the packing plan. Pieces are contiguous within a sequence; sequence ids are unique but not
    consecutive. Length ties are broken by id and start, so the result is independent of
    partitioning. Duplicate pieces are all packed, and an empty input produces no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    num_groups = max(1, math.ceil(pieces.count() / pieces_per_group))
    keyed_df = pieces.select(
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", "length"), num_groups).alias(
            "group"
        ),
        "length",
        "doc_id",
        "start",
        F.struct("*").alias("piece"),
    )

    def first_fit_decreasing(group: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        group = group.sort_by(sort_keys)
        bins = TournamentTree(group.num_rows, sequence_length)
        bin_index, offset = np.array(
            [bins.place(size) for size in group["length"].to_pylist()]
        ).T
        sequence_id = bin_index * num_groups + group["group"].to_numpy()
        return pa.table(
            {"piece": group["piece"], "sequence_id": sequence_id, "offset": offset}
        )

    schema = (
        StructType([keyed_df.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = keyed_df.groupBy("group").applyInArrow(first_fit_decreasing, schema)
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, sequence_length: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to full length and the piece ``lengths``.

    The lengths let a trainer mask attention across document boundaries.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(token_ids, sequence_length * TOKEN_ID_DTYPE.itemsize, padding).alias(
                "ids"
            ),
            F.col("parts.length").alias("lengths"),
        )
    )
