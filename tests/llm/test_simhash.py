"""Tests for SimHash fingerprints, the range join and grouping against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dockledger.llm import popcount_grid, queries, simhash
from dockledger.llm.components import connected_components
from tests.llm.corpus import (
    create_documents_df,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, read_table_rows, values


def _compute_simhash(text):
    words = split_lowercase_words(text)
    starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def _to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def _find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def _find_near_duplicate_components(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return _find_connected_components(fingerprints, edges)


def _compute_reference_groups(rows):
    doc_fingerprints = [(doc_id, _compute_simhash(text)) for doc_id, text in rows]
    components = _find_near_duplicate_components(
        {bits for _, bits in doc_fingerprints}, 4
    )
    for doc_id, bits in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_bits in doc_fingerprints
            if other_bits in components[bits] and other_id is not None
        ]
        yield doc_id, bits, min(member_ids, default=None)


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (200 - n, f"{generate_text(1, 600)} {generate_text(2, 4 * n)}")
        for n in range(40)
    ]
    return (
        [(n, generate_text(100 + n % 25, n % 25)) for n in range(60)]
        + near_duplicates
        + make_edge_case_rows()
    )


def test_groups_match_all_pairs_reference(spark, rows):
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": _to_signed_int64(bits),
            "component_id": component_id,
        }
        for doc_id, bits, component_id in _compute_reference_groups(rows)
    ]

    assert_rows_equal(
        simhash.near_duplicate_groups(
            with_conflicting_columns(create_documents_df(spark, rows))
        ),
        expected,
    )
    assert len(set(values(expected, "component_id"))) + 5 < len(
        set(values(expected, "fingerprint"))
    )


@pytest.mark.parametrize("unique_ids", [True, False])
def test_deduplication_keeps_one_row_per_group(spark, rows, unique_ids):
    rows = rows + [
        (None, generate_text(77, 30)),
        (None, generate_text(78, 30)),
        (None, generate_text(78, 30)),
    ]
    rows = list(dict(rows).items()) if unique_ids else rows
    docs = with_conflicting_columns(create_documents_df(spark, rows))

    deduplicated_df = simhash.drop_near_duplicates(docs)

    representatives = {
        (doc_id, bits)
        for doc_id, bits, component_id in _compute_reference_groups(rows)
        if doc_id == component_id
    }
    actual = [
        (row["doc_id"], _compute_simhash(row["text"]))
        for row in collect_rows(deduplicated_df)
    ]
    assert set(actual) == representatives and len(actual) == len(representatives)
    assert deduplicated_df.dtypes == docs.dtypes


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_splitting_dense_cluster_preserves_connected_components(spark, distance):
    rng = random.Random(distance)

    def flip_random_bits(centre, num_flips):
        return centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))

    centres = [rng.getrandbits(64) for _ in range(150)]
    dense_cluster = {
        flip_random_bits(centres[0], rng.randrange(1, 8)) for _ in range(400)
    }
    boundary_cases = {
        flip_random_bits(centre, num_flips)
        for centre in centres
        for num_flips in (0, distance, distance + 1)
    }
    fingerprints = sorted(map(_to_signed_int64, dense_cluster | boundary_cases))
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )

    edges = (
        popcount_grid.find_near_duplicate_edges(
            fingerprints_df, distance, points_per_part=40
        )
        .distinct()
        .collect()
    )

    assert _find_connected_components(
        fingerprints, edges
    ) == _find_near_duplicate_components(fingerprints, distance)


def test_popcount_manhattan_distance_is_lower_bound_on_hamming_distance(spark):
    bits = np.random.default_rng(0).integers(0, 2**64, 200, np.uint64)
    popcounts = np.array(
        [[(int(b) >> 2 * axis & 3).bit_count() for axis in range(32)] for b in bits]
    )
    fingerprints_df = spark.createDataFrame(
        [(int(b),) for b in bits.view(np.int64)], "bits long"
    )

    points = [
        point
        for (point,) in fingerprints_df.select(
            popcount_grid.embed_fingerprint(F.col("bits"))
        ).collect()
    ]
    unary = popcount_grid.to_unary_points(bits)

    assert [
        [point >> 2 * axis & 3 for axis in range(32)] for point in points
    ] == popcounts.tolist()
    manhattan = np.abs(popcounts - popcounts[0]).sum(axis=1)
    assert (np.bitwise_count(unary ^ unary[0]) == manhattan).all()
    assert (manhattan <= np.bitwise_count(bits ^ bits[0])).all()


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = [(n, n + 1) for n in range(-300, 300)]
    star = [(5000, n) for n in range(4700, 5300)]
    edges = [*chain, *star, *((n, n + 1) for n in range(1000, 1200, 2)), (1, 0)]
    edges_df = spark.createDataFrame(edges, "left long, right long")

    labels = connected_components(edges_df, links_per_task=150).collect()

    nodes = {node for edge in edges for node in edge}
    label_by_node = {node: node for node in nodes} | dict(labels)
    assert len(dict(labels)) == len(labels)
    assert _find_connected_components(
        nodes, label_by_node.items()
    ) == _find_connected_components(nodes, edges)
    assert len(set(label_by_node.values())) == 102


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_fingerprints_are_reported_in_hexadecimal(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(small_dir, "documents")
    ]

    groups_df = queries.simhash_groups(spark, small_dir)

    expected = sorted(
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in _compute_reference_groups(rows)
    )
    assert values(groups_df, "doc_id", "fingerprint", "component_id") == expected
