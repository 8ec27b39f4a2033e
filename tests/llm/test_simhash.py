import random
from itertools import combinations, product

import pytest
from xxhash import xxh64_intdigest

from dimledger.llm.simhash import SimHash
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    preserves_conflicting_columns,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
    add_conflicting_columns,
)
from tests.support import to_multiset, table


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = split_on_whitespace(lowercase_ascii(text))
    starts = range(max(len(words) - 3, 1)) if words else []
    shingles = [" ".join(words[start : start + 4]) for start in starts]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def brute_force_edges(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@pytest.mark.parametrize("distance", [0, 1, 2, 4, 7])
def test_links_produce_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    base_hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    dense_cluster = [
        flip_random_bits(base_hashes[2], rng.randrange(4)) for _ in range(300)
    ]
    neighbors = [
        flip_random_bits(bits, distance + n % 2) for n, bits in enumerate(base_hashes)
    ]
    nodes = {to_signed_int64(bits) for bits in base_hashes + dense_cluster + neighbors}
    fingerprints_df = table(spark, "fingerprint bigint", [(node,) for node in nodes])
    edges = (
        SimHash(max_distance=distance, block_size=32).links(fingerprints_df).collect()
    )
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, brute_force_edges(nodes, distance)
    )
    assert len(edges) < 4 * len(nodes)


def test_groups_match_brute_force(spark):
    long_text = generate_text(0, 40_000)
    rows = [
        (n, f"{generate_text(n % 3, 400)} {generate_text(n, n % 7)}") for n in range(30)
    ] + EDGE_CASE_ROWS
    rows += [(40, "Émile  ZOLA"), (41, "Émile\nzola"), (42, "émile zola")]
    rows += [(50, long_text), (-1, long_text[9:])]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    nodes = {bits for _, bits in fingerprints}
    components = find_connected_components(nodes, brute_force_edges(nodes, 4))

    def get_min_doc_id(component):
        return min(
            (i for i, bits in fingerprints if bits in component and i is not None),
            default=None,
        )

    expected = to_multiset(
        (doc_id, bits, get_min_doc_id(components[bits]))
        for doc_id, bits in fingerprints
    )
    assert to_multiset(SimHash().groups(create_documents_df(spark, rows))) == expected


def test_deduplicate_keeps_one_row_per_group(spark):
    rows = [
        (2, generate_text(0, 3000)),
        (1, generate_text(0, 3001)),
        (None, generate_text(0, 3000)),
        *EDGE_CASE_ROWS,
    ]
    deduped_rows = (
        SimHash()
        .deduplicate(
            add_conflicting_columns(create_documents_df(spark, rows), "fingerprint")
        )
        .collect()
    )
    assert preserves_conflicting_columns(deduped_rows)
    expected = [rows[1], (900, None), (None, "no id"), (903, "twice")]
    assert to_multiset(row[:2] for row in deduped_rows) == to_multiset(expected)


def test_links_pairs_within_hamming_distance_four_for_any_segment_distribution(spark):
    rng = random.Random(4)
    segments = [range(0, 23), range(23, 46), range(46, 64)]
    assert SimHash()._varied_cuts() == [segment.start for segment in segments]
    nodes = set()
    for flip_counts in [*product(range(6), repeat=3)] * 3:
        flip_positions = [
            bit
            for segment, count in zip(segments, flip_counts)
            for bit in rng.sample(segment, count)
        ]
        bits = rng.getrandbits(64)
        nodes |= {
            to_signed_int64(bits),
            to_signed_int64(bits ^ sum(1 << bit for bit in flip_positions)),
        }
    edges_df = SimHash().links(
        table(spark, "fingerprint bigint", [(node,) for node in nodes])
    )
    assert set(map(frozenset, edges_df.collect())) == set(
        map(frozenset, brute_force_edges(nodes, 4))
    )
