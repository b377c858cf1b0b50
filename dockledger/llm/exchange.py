"""Compute corpus-wide aggregates for every word position without shuffling one row per position.

Documents are packed into blocks of bounded size. Each block sends a *request* with its keys, such
as hashed n-grams, and its local value for each. The keys are range-partitioned into shards, which
aggregate the values from all blocks and respond to each block with the totals for only the keys it
requested. No corpus-wide table is broadcast or held in one place.

Keys are deduplicated within each block, which prevents frequent keys from skewing a shard. All keys
sent from one block to one shard share a single row. The response omits the keys and lists the
totals in request order.

If every block of a very large corpus sent requests to every shard, each row would hold a single key
and a shard would receive a frequent key from millions of blocks. The fan-out of each sender is
therefore capped, by default at ``DEFAULT_FAN_OUT``. When there are more shards, requests go through
*relays*. A relay pre-aggregates the requests of a few blocks over a wide key range, forwards them
as a single request, and distributes the response back to those blocks.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockledger.llm.batches import (
    ROW_OVERHEAD_BYTES,
    to_binary_array,
    iter_chunks,
    flatten_to_bytes,
    group_starts,
    sizes_to_offsets,
)
from dockledger.session import cap_task_count

# Bytes of input text per result partition. One partition per block would create many small files.
_RESULT_PARTITION_BYTES = 24 << 20

# At this fan-out, rows still hold dozens of keys and one relay tier scales to a petabyte.
DEFAULT_FAN_OUT = 16_384
FAN_OUT_CONFIG_KEY = "spark.dockledger.exchangeFanOut"

# Hashes that share this many leading bits map to the same key.
KEY_BITS = 63

# The low bytes of a key are effectively random and are sent raw. The prefix barely changes between
# consecutive keys, so its delta fits in one byte together with a value below ``_LARGE``.
_KEY_SUFFIX_BYTES = 5
_LARGE = 3

# The shuffle codec compresses lists of small integers poorly, so long lists are compressed here.
# Compressed payloads end with a marker byte that cannot terminate a varint.
_MIN_COMPRESSION_BYTES = 512
_COMPRESSION_MARKER = b"\xff"

_REQUEST_SCHEMA = (
    "shard int, block long, heads binary, tails binary, values binary, note binary"
)
_RESPONSE_SCHEMA = "shard int, block long, values binary, note binary"


class ExchangeRequest(NamedTuple):
    """A block's keys in ascending order, their local values, and a note echoed in the response."""

    keys: np.ndarray
    values: np.ndarray
    note: bytes | None = None


class ExchangeResponse(NamedTuple):
    """Totals for the requested keys, in request order. ``note`` is None for an empty request."""

    totals: np.ndarray
    note: bytes | None


# Takes values sorted by key and each key's start offset, and returns one total per key. Partial
# aggregates are combined again, so the function must be commutative and associative.
CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Maps each key's corpus-wide total to the value returned to the blocks.
FinalizeFn = Callable[[np.ndarray], np.ndarray]


def hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    """Convert unsigned 64-bit hashes to exchange keys."""
    return (hashes >> (64 - KEY_BITS)).view(np.int64)


def _transform_masked(
    payloads: pa.Array, mask: pa.Array, transform: Callable[[bytes], bytes]
) -> pa.Array:
    transformed = pa.array(
        map(transform, payloads.filter(mask).to_pylist()), payloads.type
    )
    return pc.replace_with_mask(payloads, mask, transformed)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of 64-bit integers as LEB128 varints, compressing long payloads."""
    remaining = values.astype(np.int64).view(np.uint64)
    width = max(1, math.ceil(int(remaining.max(initial=0)).bit_length() / 7))
    digits = np.empty((len(remaining), width), np.uint8)
    used = np.empty((len(remaining), width), bool)
    sizes = np.zeros(len(remaining), np.uint8)
    has_more = np.ones(len(remaining), bool)
    for byte_index in range(width):
        used[:, byte_index] = has_more
        sizes += has_more
        has_more = remaining > 0x7F
        digits[:, byte_index] = remaining.astype(np.uint8) | (
            has_more.view(np.uint8) << 7
        )
        remaining >>= 7
    encoded = to_binary_array(digits[used], sizes_to_offsets(sizes)[offsets]).cast(
        pa.binary()
    )
    should_compress = pc.greater_equal(
        pc.binary_length(encoded), _MIN_COMPRESSION_BYTES
    )
    return _transform_masked(
        encoded,
        should_compress,
        lambda data: zstandard.compress(data, 1) + _COMPRESSION_MARKER,
    )


def decode_varints(
    encoded: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``encode_varints`` into values and slice offsets."""
    encoded = to_binary_array(*flatten_to_bytes(encoded))
    is_compressed = pc.ends_with(encoded, _COMPRESSION_MARKER)
    encoded = _transform_masked(
        encoded, is_compressed, lambda data: zstandard.decompress(data[:-1])
    )
    data, byte_offsets = flatten_to_bytes(encoded)
    starts = np.concatenate([[0], np.flatnonzero(data < 0x80) + 1])
    sizes = np.diff(starts).astype(np.uint8)
    values = np.zeros(len(sizes), np.uint64)
    for byte_index in range(sizes.max(initial=0)):
        digits = (data[byte_index:].take(starts[:-1], mode="clip") & 0x7F) * (
            sizes > byte_index
        )
        values |= digits.astype(np.uint64) << (7 * byte_index)
    return values.view(np.int64), np.searchsorted(starts, byte_offsets)


def _serialize_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_rows(block: pa.Table) -> pa.Table:
    if block.num_rows != 1:
        raise RuntimeError("the documents changed while they were being read")
    return pa.ipc.open_stream(block["rows"][0].as_buffer()).read_all()


def _encode_request(
    sender_id: pa.Scalar, request: ExchangeRequest, num_shards: int
) -> pa.Table:
    shard_ids = request.keys.view(np.uint64) // -(-(1 << KEY_BITS) // num_shards)
    shard_starts = group_starts(shard_ids)
    offsets = np.append(shard_starts, len(shard_ids))
    prefixes = request.keys >> 8 * _KEY_SUFFIX_BYTES
    deltas = np.diff(prefixes, prepend=0)
    deltas[shard_starts] = prefixes[shard_starts]
    suffixes = (
        request.keys.astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :_KEY_SUFFIX_BYTES]
        .ravel()
    )
    is_large = (request.values < 0) | (request.values >= _LARGE)
    deltas = deltas * (_LARGE + 1) + np.where(is_large, _LARGE, request.values)
    notes = [
        pa.array([request.note], pa.binary()),
        pa.nulls(len(shard_starts), pa.binary()),
    ]
    return pa.table(
        {
            "shard": shard_ids[shard_starts].astype(np.int32),
            "block": np.full(len(shard_starts), sender_id.as_py()),
            "heads": encode_varints(deltas, offsets),
            "tails": to_binary_array(suffixes, offsets * _KEY_SUFFIX_BYTES).cast(
                pa.binary()
            ),
            "values": encode_varints(
                request.values[is_large], sizes_to_offsets(is_large)[offsets]
            ),
            "note": pa.concat_arrays(notes)[: len(shard_starts)],
        }
    )


def _decode_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode rows produced by ``_encode_request`` into keys, values and per-row offsets."""
    packed, offsets = decode_varints(requests["heads"])
    deltas, values = np.divmod(packed, _LARGE + 1)
    values[values == _LARGE], _ = decode_varints(requests["values"])
    cumulative = sizes_to_offsets(deltas)
    prefixes = cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets))
    keys = (prefixes << 8 * _KEY_SUFFIX_BYTES).astype("<i8")
    suffixes, _ = flatten_to_bytes(requests["tails"])
    keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_SUFFIX_BYTES] = suffixes.reshape(
        -1, _KEY_SUFFIX_BYTES
    )
    return keys, values, offsets


class _GroupedRequests:
    """The requests received by one shard or relay, grouped by key."""

    def __init__(self, requests: pa.Table) -> None:
        self._askers = requests.select(["shard", "block", "note"])
        self._keys, self._values, self._bounds = _decode_requests(requests)
        self._order = np.argsort(self._keys)
        self._firsts = group_starts(self._keys[self._order])

    @property
    def keys(self) -> np.ndarray:
        """The distinct keys in ascending order."""
        return self._keys[self._order[self._firsts]]

    def totals(self, combine_fn: CombineFn) -> np.ndarray:
        """Aggregate the values by key, in the order of ``keys``."""
        return combine_fn(self._values[self._order], self._firsts)

    def answer_rows(self, totals: np.ndarray) -> pa.Table:
        """Build one response row per request, containing the totals for its keys."""
        response_values = np.empty_like(self._values)
        response_values[self._order] = np.repeat(
            totals, np.diff(self._firsts, append=len(response_values))
        )
        return self._askers.add_column(
            2, "values", encode_varints(response_values, self._bounds)
        )


def _decode_response(responses: pa.Table) -> ExchangeResponse:
    responses = responses.sort_by("shard")
    totals, _ = decode_varints(responses["values"])
    return ExchangeResponse(
        totals, responses["note"][0].as_py() if responses.num_rows else None
    )


def key_ranges_by_tier(num_shards: int, fan_out: int) -> list[int]:
    """Return the number of key ranges for each relay tier, followed by the number of shards."""
    if fan_out < 2:
        raise ValueError("the fan-out must be at least 2")
    hops = next(hops for hops in count(1) if fan_out**hops >= num_shards)
    return [round(num_shards ** (hop / hops)) for hop in range(1, hops + 1)]


def _process_requests(
    requests_df: DataFrame,
    combine_fn: CombineFn,
    finalize_fn: FinalizeFn,
    tiers: list[int],
) -> DataFrame:
    """Aggregate requests partitioned into ``tiers[0]`` key ranges and return their responses."""
    num_ranges, *remaining_tiers = tiers
    num_tasks = cap_task_count(requests_df.sparkSession, tiers[-1])

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        grouped = _GroupedRequests(shard_requests)
        return grouped.answer_rows(finalize_fn(grouped.totals(combine_fn)))

    if not remaining_tiers:
        balanced_df = requests_df.repartitionById(num_tasks, "shard")
        return balanced_df.groupBy("shard").applyInArrow(
            aggregate_shard, _RESPONSE_SCHEMA
        )

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        grouped = _GroupedRequests(relay_requests)
        request = ExchangeRequest(grouped.keys, grouped.totals(combine_fn))
        return _encode_request(relay_requests["relay"][0], request, remaining_tiers[0])

    def distribute_responses(relay_requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _GroupedRequests(relay_requests).answer_rows(
            _decode_response(responses).totals
        )

    # There are as many relays as shards, so each holds about as many keys as a block.
    relays_per_range = math.ceil(tiers[-1] / num_ranges)
    relay_id = F.col("shard").cast("long") * relays_per_range + F.pmod(
        F.xxhash64("block"), relays_per_range
    )
    relays = (
        requests_df.withColumn("relay", relay_id)
        .repartition(num_tasks, "relay")
        .groupBy("relay")
    )
    responses_df = _process_requests(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        combine_fn,
        finalize_fn,
        remaining_tiers,
    )
    return relays.cogroup(responses_df.groupBy("block")).applyInArrow(
        distribute_responses, _RESPONSE_SCHEMA
    )


class DocumentBlocks:
    """Rows with ``doc_id`` and ``text``, in compressed blocks of about ``block_bytes`` of text.

    The blocks are shuffled once, and every later stage reuses that shuffle output. Rows are sorted
    before packing so that a task retried after executor loss produces identical blocks.
    """

    def __init__(self, rows: DataFrame, block_bytes: int) -> None:
        row_bytes = (
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
            + ROW_OVERHEAD_BYTES
        )
        total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 1
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        block_bytes = min(block_bytes, math.ceil(total_bytes / parallelism))
        num_shards = math.ceil(total_bytes / block_bytes)
        fan_out = int(
            rows.sparkSession.conf.get(FAN_OUT_CONFIG_KEY, str(DEFAULT_FAN_OUT))
        )
        self._tiers = key_ranges_by_tier(num_shards, fan_out)
        self._result_partitions = max(
            parallelism, math.ceil(total_bytes / _RESULT_PARTITION_BYTES)
        )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk_index, chunk in enumerate(iter_chunks(batches, block_bytes)):
                seed = TaskContext.get().partitionId() << 32 | chunk_index
                block_id = (
                    xxhash.xxh3_64_intdigest(flatten_to_bytes(chunk["text"])[0], seed)
                    >> 1
                )
                yield pa.record_batch(
                    {"block": [block_id], "rows": [_serialize_rows(chunk)]}
                )

        self._blocks = (
            rows.sortWithinPartitions("doc_id", "text")
            .mapInArrow(pack_blocks, "block long, rows binary")
            .repartition(cap_task_count(rows.sparkSession, 2 * num_shards), "block")
        )

    def ask(
        self,
        request_fn: Callable[[pa.Table], ExchangeRequest],
        combine_fn: CombineFn,
        finalize_fn: FinalizeFn = np.asarray,
    ) -> DataFrame:
        """Build a request from each block's rows, run the exchange and return the responses."""
        num_ranges = self._tiers[0]

        def build_requests(block: pa.Table) -> pa.Table:
            return _encode_request(
                block["block"][0], request_fn(_deserialize_rows(block)), num_ranges
            )

        requests_df = self._blocks.groupBy("block").applyInArrow(
            build_requests, _REQUEST_SCHEMA
        )
        return _process_requests(requests_df, combine_fn, finalize_fn, self._tiers)

    def ask_further(
        self,
        responses_df: DataFrame,
        request_fn: Callable[[pa.Table, ExchangeResponse], ExchangeRequest],
        combine_fn: CombineFn,
    ) -> DataFrame:
        """Run another exchange like ``ask``, with requests that depend on earlier responses."""
        num_ranges = self._tiers[0]

        def build_requests(block: pa.Table, responses: pa.Table) -> pa.Table:
            next_request = request_fn(
                _deserialize_rows(block), _decode_response(responses)
            )
            return _encode_request(block["block"][0], next_request, num_ranges)

        requests_df = self._with_answers(responses_df, build_requests, _REQUEST_SCHEMA)
        return _process_requests(requests_df, combine_fn, np.asarray, self._tiers)

    def finish(
        self,
        responses_df: DataFrame,
        result_fn: Callable[[pa.Table, ExchangeResponse], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``result_fn`` to each block's rows and response to produce the output rows."""

        def build_results(block: pa.Table, responses: pa.Table) -> pa.Table:
            return result_fn(_deserialize_rows(block), _decode_response(responses))

        return self._with_answers(responses_df, build_results, schema).coalesce(
            self._result_partitions
        )

    def _with_answers(
        self, responses_df: DataFrame, cogroup_fn: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = self._blocks.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(cogroup_fn, schema)
