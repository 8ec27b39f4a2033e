"""Tests that compare graph and similarity operators with brute-force reference implementations."""

import itertools
import random

import pytest

from dimledger.operators import graph, identity, similarity
from dimledger.plans.identities import approx_similar_customers
from dimledger.plans.warehouse_sql import normalize_text
from tests.support import (
    RECORDS_SCHEMA,
    to_multiset,
    measure_bytes_written,
    settings,
    fetch_sql_rows,
    table,
)


def edit_distance(a, b, max_distance=2):
    """Return the Levenshtein distance, or an arbitrary value above max_distance if it is exceeded."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or max_distance == 0 or abs(len(a) - len(b)) > max_distance:
        return max(len(a), len(b))
    suffix_pairs = (a[1:], b[1:]), (a[1:], b), (a, b[1:])
    return 1 + min(
        edit_distance(*suffixes, max_distance - 1) for suffixes in suffix_pairs
    )


def get_expected_pairs(texts):
    pairs = (
        (a, b, edit_distance(a, b)) for a, b in itertools.combinations(sorted(texts), 2)
    )
    return [pair for pair in pairs if pair[2] <= 2]


def get_actual_pairs(spark, texts):
    pairs_df = similarity.find_similar_pairs(
        table(spark, "t string", [(text,) for text in texts]), "t"
    )
    return pairs_df.select("a.t", "b.t", "distance")


def add_typos(rng, text, alphabet):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def test_resolve_roots_returns_root_or_smallest_node_in_cycle(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:100]
    tail = nodes[100:130]
    cycle = nodes[130:167]
    other_nodes = nodes[167:]
    pointers = dict(
        [*zip(chain, chain[1:]), *zip(tail + cycle, tail[1:] + cycle + cycle[:1])]
    )
    pointers |= {
        node: rng.choice([n for n in nodes if n != node]) for node in other_nodes
    }
    pointers |= {2000: 2001, 2001: 2000, -1: 2001}

    def resolve_expected_root(node):
        path = [node]
        while path[-1] in pointers and pointers[path[-1]] not in path:
            path.append(pointers[path[-1]])
        reaches_cycle = path[-1] in pointers
        root = (
            min(path[path.index(pointers[path[-1]]) :]) if reaches_cycle else path[-1]
        )
        return node, root, path.index(root), reaches_cycle

    roots_df = graph.resolve_roots(
        table(spark, "node bigint, target bigint", pointers.items())
    )
    assert to_multiset(roots_df) == to_multiset(map(resolve_expected_root, pointers))


def test_connected_components_of_long_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1100, leaf) for leaf in range(1000, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)
    components_df = graph.connected_components(
        table(spark, "a bigint, b bigint", edges)
    )
    assert to_multiset(components_df) == to_multiset(
        (node, min(component)) for node, component in component_by_node.items()
    )


@pytest.mark.parametrize("anchors_per_bucket", [0, 16])
def test_similar_pairs_are_exact_regardless_of_bucket_splitting(
    spark, monkeypatch, anchors_per_bucket
):
    monkeypatch.setattr(similarity, "ANCHORS_PER_BUCKET", anchors_per_bucket)
    rng, alphabet = random.Random(3), "abé\U0001f33f"
    base_texts = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(12), 17, 30]
    ]
    texts = {
        add_typos(rng, base_text, alphabet)
        for base_text in base_texts
        for _ in range(25)
    }
    assert to_multiset(get_actual_pairs(spark, texts)) == to_multiset(
        get_expected_pairs(texts)
    )


def test_similar_pairs_are_exact_when_hot_buckets_are_sampled_and_exceed_broadcast_limit(
    spark, monkeypatch, split_everything
):
    monkeypatch.setattr(similarity, "ANCHORS_PER_BUCKET", 64)
    monkeypatch.setattr(similarity, "_BROADCAST_CROWD_BYTES", 0)
    rng = random.Random(5)
    texts = {add_typos(rng, f"no {number} quay", "0a") for number in range(400)}
    assert to_multiset(get_actual_pairs(spark, texts)) == to_multiset(
        get_expected_pairs(texts)
    )


def test_bucket_splitting_preserves_pairs_for_all_edit_types_and_positions(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "ANCHORS_PER_BUCKET", 16)
    rng = random.Random(7)
    base_texts = [
        "".join(rng.choices("abcé\U0001f33f", k=length)) for length in range(28, 32)
    ]
    texts = {
        base_text[:pos] + inserted_text + base_text[pos + num_deleted :]
        for base_text in base_texts
        for pos in range(len(base_text) + 1)
        for inserted_text, num_deleted in itertools.product(("", "x"), (0, 1))
    }
    assert to_multiset(get_actual_pairs(spark, texts)) == to_multiset(
        get_expected_pairs(texts)
    )


def test_splitting_hot_bucket_has_low_write_overhead(spark, tmp_path_factory):
    """The names and addresses are synthetic test data."""
    rng = random.Random(8)

    def generate_word():
        return "".join(rng.choices("abcdefghijklmnop", k=16))

    def measure_search_bytes(texts):
        log_dir = tmp_path_factory.mktemp("log")
        return measure_bytes_written(
            spark, log_dir, lambda: get_actual_pairs(spark, texts).collect()
        )

    uniform_bytes = measure_search_bytes(
        {f"{generate_word()}, {generate_word()}" for _ in range(5000)}
    )
    skewed_bytes = measure_search_bytes(
        {f"{generate_word()}, upper long falls" for _ in range(5000)}
    )
    assert skewed_bytes < 1.6 * uniform_bytes


def test_rows_without_candidate_match_are_not_shuffled(spark, tmp_path):
    rng, note_length = random.Random(9), 4000
    texts = [rng.randbytes(7).hex() for _ in range(1000)]
    texts.append(texts[0] + "x")
    rows = [(text, rng.randbytes(note_length // 2).hex()) for text in texts]
    df = table(spark, "t string, note string", rows)

    def run_search():
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100000"}):
            assert to_multiset(similarity.find_similar_pairs(df, "t")) == to_multiset(
                [(rows[0], rows[-1], 1)]
            )

    assert measure_bytes_written(spark, tmp_path, run_search) < 1.5 * note_length * len(
        texts
    )


def test_shared_address_does_not_trigger_all_pairs_comparison(spark):
    rng = random.Random(4)
    names = {"".join(rng.choices("abcdefghijklmnop", k=10)) for _ in range(3000)}
    rows = [
        (n, f"{name} 1 long avenue of the harbour, oslo")
        for n, name in enumerate(names)
    ]
    assert (
        similarity._generate_candidate_pairs(
            table(spark, "_id bigint, text string", rows)
        ).count()
        < 10 * 3000
    )


def test_finds_similar_records_at_shared_address_within_write_budget(spark, tmp_path):
    """The names and addresses are synthetic test data."""
    rng = random.Random(6)
    names = ["".join(rng.choices("abcdefghijklmnop", k=14)) for _ in range(5000)]
    names += [name[1:] for name in names[:50]]
    records_df = table(
        spark,
        RECORDS_SCHEMA,
        [(n, name, "1 long quay, oslo") for n, name in enumerate(names)],
    )

    def run_search():
        pairs = identity.find_similar_records(
            records_df, "customer_id", ["name", "address"]
        ).collect()
        assert to_multiset(sorted(pair[2:4]) for pair in pairs) == to_multiset(
            (n, n + 5000) for n in range(50)
        )

    assert measure_bytes_written(spark, tmp_path, run_search) < 1500 * len(names)


def test_similar_customers_match_brute_force_pairs(spark, data_dir):
    folder = data_dir / "sf0.01"
    query = f"""
        SELECT person || ' ' || place, min(customer_id)
        FROM (SELECT *, {normalize_text("name")} AS person, {normalize_text("address")} AS place
            FROM customer_scd4_current WHERE customer_id IS NOT NULL)
        WHERE person NOT IN ('', 'unknown') AND place NOT IN ('', 'unknown') GROUP BY 1"""
    id_by_text = dict(fetch_sql_rows(folder, query))
    expected = [
        (a, b, id_by_text[a], id_by_text[b], distance)
        for a, b, distance in get_expected_pairs(id_by_text)
    ]
    assert expected and to_multiset(
        approx_similar_customers(spark, str(folder))
    ) == to_multiset(expected)
