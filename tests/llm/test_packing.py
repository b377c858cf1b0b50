"""Tests for tokenization, the tournament tree and lossless sequence packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dockledger.llm import packing, queries
from dockledger.llm.tables import resolve_tokenizer_path
from dockledger.llm.token_ids import TextEncoder
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, read_table_rows, values


def _encode_with_reference_tokenizer(texts, name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def _validate_and_count_sequence_tokens(pieces):
    """Assert that each sequence's pieces are contiguous and return the token count per sequence."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == token_counts[piece["sequence_id"]]
        token_counts[piece["sequence_id"]] += piece["length"]
    return token_counts


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\u00a0\u0301\u200baZ9'sΣİ.😀",
        "<|endoftext|>",
        "'ll",
    ]
    texts = [text for _, text in make_edge_case_rows(2000)]
    texts += ["".join(rng.choices(fragments, k=14)) for _ in range(1500)]
    encoder = TextEncoder(resolve_tokenizer_path(name))
    expected = _encode_with_reference_tokenizer(texts, name)

    for _ in ("new words", "remembered words"):
        ids, offsets = encoder.encode(pa.chunked_array([texts]))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_tournament_tree_matches_linear_first_fit():
    sizes = random.Random(1).choices(range(1, 101), k=700)
    tree = packing.TournamentTree(len(sizes), 100)
    bin_usage = [0] * len(sizes)

    for size in sizes:
        expected_bin = next(i for i, used in enumerate(bin_usage) if used + size <= 100)
        assert tree.place(size) == (expected_bin, bin_usage[expected_bin])
        bin_usage[expected_bin] += size
    with pytest.raises(ValueError):
        tree.place(101)


def test_packed_sequences_preserve_all_document_tokens(spark):
    rows = [(i, generate_text(i, i)) for i in range(150)] + make_edge_case_rows()
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    pieces_df = packing.tokenize_and_split_documents(
        docs, resolve_tokenizer_path(queries.PACKING_TOKENIZER), 128, end_id=1
    )

    packed_df = packing.pack_pieces(pieces_df, 128, pieces_per_group=400)

    placements = collect_rows(packed_df.drop("ids"))
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in collect_rows(packing.assemble_sequences(packed_df, 128, pad_id=7))
    }
    for sequence_id, token_count in _validate_and_count_sequence_tokens(
        placements
    ).items():
        assert sequences[sequence_id][token_count:] == [7] * (128 - token_count)
    actual = Counter()
    for piece in placements:
        ids = sequences[piece["sequence_id"]][piece["offset"] :][: piece["length"]]
        actual[piece["doc_id"], piece["start"], piece["doc_tokens"], *ids] += 1
    assert actual == Counter(
        (doc_id, start, len(ids) + 1, *[*ids, 1][start : start + 128])
        for (doc_id, _), ids in zip(
            rows, _encode_with_reference_tokenizer(text for _, text in rows)
        )
        for start in range(0, len(ids) + 1, 128)
    )


def test_packing_is_first_fit_decreasing_regardless_of_partitioning(spark):
    lengths = [3, 6, 2, 7, 4, 4, 1, 10]
    pieces_df = spark.createDataFrame(
        [(doc_id, 0, length, "stale") for doc_id, length in enumerate(lengths)],
        "doc_id long, start long, length long, offset string",
    )

    for num_partitions in (1, 5):
        packed_df = packing.pack_pieces(pieces_df.repartition(num_partitions), 10)
        doc_ids_by_sequence = defaultdict(list)
        for sequence_id, _, doc_id in values(
            packed_df, "sequence_id", "offset", "doc_id"
        ):
            doc_ids_by_sequence[sequence_id].append(doc_id)
        assert list(doc_ids_by_sequence.values()) == [[7], [3, 0], [1, 4], [5, 2, 6]]


def test_sample_documents_pack_with_minimal_padding(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents")
    tokens_by_doc = dict(
        zip(
            (row["doc_id"] for row in docs),
            _encode_with_reference_tokenizer(row["text"] for row in docs),
        )
    )

    pieces = collect_rows(queries.packed_pieces(spark, medium_dir))

    token_counts = _validate_and_count_sequence_tokens(pieces)
    assert (
        token_counts.total()
        == sum(len(ids) + 1 for ids in tokens_by_doc.values())
        > 0.99 * 2048 * len(token_counts)
    )
    assert max(token_counts.values()) == 2048
    for piece in pieces:
        ids = [*tokens_by_doc[piece["doc_id"]], 1][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))


def test_empty_input_returns_no_pieces(spark):
    assert queries.build_packing_plan(create_documents_df(spark, [])).collect() == []
