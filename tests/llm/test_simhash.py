"""Test SimHash fingerprints, Hamming pairs and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablewright.llm import pigeonring, queries
from tablewright.llm.components import connected_components
from tablewright.llm.pigeonring import (
    ALL_BITS,
    BUCKET_COLUMNS,
    Ring,
    find_hamming_pairs,
)
from tablewright.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.odd_texts import EDGE_CASE_TEXTS
from tests.support import data_dir, rows


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_near_duplicate_pairs(fingerprints, max_distance):
    fingerprints = np.array(sorted(fingerprints))
    adjacency = (
        (
            a,
            fingerprints[
                np.bitwise_count((fingerprints ^ a).view(np.uint64)) <= max_distance
            ],
        )
        for a in fingerprints
    )
    return [(a, b) for a, neighbours in adjacency for b in neighbours if a < b]


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_clustered_fingerprints():
    """Generate scattered small clusters and one dense cluster that varies in only a few bits."""
    rng, fingerprints = random.Random(5), set()
    for size, bit_positions in [(6, range(64))] * 60 + [
        (900, [*range(9), 20, 40, 62, 63])
    ]:
        centre = rng.getrandbits(64)
        for _ in range(size):
            flipped_bits = rng.sample(
                bit_positions, rng.randint(0, 3 if size < 10 else 6)
            )
            fingerprints.add(
                to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
            )
    return fingerprints


def test_simhash_matches_reference_on_edge_case_texts(on_texts):
    assert on_texts(simhash("text"), EDGE_CASE_TEXTS) == [
        to_signed_int64(reference_simhash(t)) for t in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_ring_masks_cover_all_bit_differences_at_max_distance(distance):
    masks = {free_mask for _, free_mask in Ring(ALL_BITS, distance).openings()}
    for bit_positions in combinations(range(64), distance):
        assert any(
            sum(1 << bit for bit in bit_positions) & ~free_mask == 0
            for free_mask in masks
        )


def test_chain_filter_prunes_differences_exceeding_prefix_budgets(frame):
    ring = Ring(ALL_BITS, 2)
    differences = [
        (0, 1 << 30 | 1 << 60),
        (0, 1 << 30 | 1 << 31),
        (0, 1),
        (3, 1 << 30 | 1 << 31),
    ]
    within_budgets = ring.within_budgets(F.col("start"), F.col("difference"))
    actual = (
        frame("start int, difference bigint", differences)
        .select(within_budgets)
        .collect()
    )
    assert ring.budgets == [0, 0, 1, 1] and [row[0] for row in actual] == [
        True,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 64), (2, 1000), (2, 4), (3, 40)]
)
def test_hamming_pairs_are_exact_regardless_of_bucket_size(
    frame, partitioned, distance, bucket_size
):
    fingerprints = make_clustered_fingerprints()
    pairs_df = find_hamming_pairs(
        frame("fingerprint bigint", zip(fingerprints)), distance, bucket_size
    )
    assert rows(pairs_df) == find_near_duplicate_pairs(fingerprints, distance)


def test_oversized_buckets_are_split_to_size_limit(frame):
    df = frame("fingerprint bigint", zip(make_clustered_fingerprints()))
    max_size_dfs = [
        pigeonring._build_bounded_buckets(df, 2, limit)
        .groupBy(BUCKET_COLUMNS)
        .count()
        .agg(F.max("count"))
        for limit in (10**6, 16)
    ]
    assert max_size_dfs[0].first()[0] > 100 and max_size_dfs[1].first()[0] <= 16


@pytest.mark.parametrize("links_per_task", [60, 10**6])
def test_connected_components_on_path_star_and_random_graphs(
    frame, partitioned, links_per_task
):
    rng = random.Random(2)
    path = rng.sample(range(-60, 60), 120)
    edges = [*zip(path, path[1:]), *((1100, leaf) for leaf in range(1000, 1200))]
    edges += [(rng.randint(2000, 2150), rng.randint(2000, 2150)) for _ in range(100)]
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = frame(
        "a bigint, b bigint", [*edges, *edges[:9], (None, 5), (None, None)]
    )
    components_df = connected_components(edges_df, links_per_task)
    assert rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_deduplication_handles_nulls_duplicate_rows_and_column_name_collisions(
    frame, either_plan
):
    docs = [
        (4, None),
        (3, " "),
        (7, "A b c"),
        (7, "A b c"),
        (None, "a B c"),
        (None, "other words"),
    ]
    df = frame("doc_id int, text string, fingerprint int", [(*doc, 1) for doc in docs])
    groups_df = find_near_duplicate_groups(df).drop("fingerprint")
    assert rows(groups_df) == [(None, None), (None, 7), (3, 3), (4, 3), (7, 7), (7, 7)]
    expected = [(None, "other words", 1), (3, " ", 1), (7, "A b c", 1)]
    assert (
        rows(drop_near_duplicates(df.withColumnRenamed("fingerprint", "identity")))
        == expected
    )


def test_drops_near_duplicates_and_keeps_distinct_texts_with_same_id(frame):
    words = [f"w{index}" for index in range(20_000)]
    near_duplicates = [
        (doc_id, " ".join([*words, f"end{doc_id}"])) for doc_id in (5, 2, 9)
    ]
    df = frame(
        "doc_id int, text string",
        [*near_duplicates, (5, "one thing"), (5, "another thing")],
    )
    assert rows(drop_near_duplicates(df)) == [
        near_duplicates[1],
        (5, "another thing"),
        (5, "one thing"),
    ]


def test_deduplication_tie_break_is_independent_of_row_order(frame):
    docs = [(1, "the same words", f"source {index}") for index in range(9)]
    input_dfs = (
        frame("doc_id int, text string, source string", d) for d in (docs, docs[::-1])
    )
    first, second = (rows(drop_near_duplicates(df)) for df in input_dfs)
    assert first == second and len(first) == 1


def test_deduplication_handles_empty_input(frame):
    empty_df = frame("doc_id bigint, text string")
    assert (
        rows(find_near_duplicate_groups(empty_df))
        == rows(drop_near_duplicates(empty_df))
        == []
    )


def test_query_fingerprints_match_reference(spark, documents):
    result_df = queries.near_duplicates(spark, data_dir("sf0.01")).drop("component_id")
    expected = [
        (doc["doc_id"], f"{reference_simhash(doc['text']):016x}") for doc in documents
    ]
    assert rows(result_df) == sorted(expected)


def test_query_components_match_brute_force(spark):
    actual = rows(queries.near_duplicates(spark, data_dir("sf0.1")))
    id_by_hash = {}
    exact_edges = [
        (doc_id, id_by_hash.setdefault(to_signed_int64(int(hex_hash, 16)), doc_id))
        for doc_id, hex_hash, _ in actual
    ]
    near_edges = [
        (id_by_hash[a], id_by_hash[b])
        for a, b in find_near_duplicate_pairs(id_by_hash, 2)
    ]
    expected = label_connected_components(
        [doc_id for doc_id, _, _ in actual], exact_edges + near_edges
    )
    assert (
        near_edges
        and {doc_id: component for doc_id, _, component in actual} == expected
    )


def test_deduplication_shuffles_text_only_once(spark, partitioned, capsys):
    drop_near_duplicates(queries.read_texts(spark, data_dir("sf0.001"))).explain(
        "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput.*row#", capsys.readouterr().out)) == 1
