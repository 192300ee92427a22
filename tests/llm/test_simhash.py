import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from filequay.llm import queries, simhash
from filequay.llm.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    to_multiset,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return components


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_corpus_components_match_brute_force(spark, corpus, corpus_sql):
    texts = corpus_sql("SELECT doc_id, text FROM documents")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    pairs = combinations(fingerprints, 2)
    components = find_connected_components(
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    )
    expected = [
        (n, f"{value:016x}", min(components.get(n, [n])))
        for n, value in fingerprints.items()
    ]
    assert to_multiset(
        queries.near_duplicate_components(spark, corpus).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_edges_connect_exactly_the_fingerprints_within_radius(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(80):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = set(np.array(fingerprints, np.uint64).view(np.int64).tolist())
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint bigint")
    edges = simhash.find_fingerprint_pairs(df, radius).collect()
    assert len(set(edges)) == len(edges) and all(
        hamming_distance(*edge) <= radius for edge in edges
    )
    reference_edges = [
        pair for pair in combinations(signed, 2) if hamming_distance(*pair) <= radius
    ]
    assert find_connected_components(edges) == find_connected_components(
        reference_edges
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(1000, 1001 + n) for n in range(60)]
        + [(7, 7)]
    )
    labels = dict(
        connected_components(spark.createDataFrame(edges, ["a", "b"])).collect()
    )
    assert find_connected_components(labels.items()) == find_connected_components(edges)


def test_assigns_component_ids_to_edge_case_rows(odd_docs):
    rows = simhash.find_near_duplicate_groups(
        with_conflicting_columns(odd_docs, "fingerprint")
    ).collect()
    canonical_ids = {1: 0, 2: 0, 11: 10}
    expected = [
        (n, 0 if text is None else canonical_ids.get(n, n))
        for n, text, _ in EDGE_CASE_ROWS
    ]
    assert to_multiset((row.doc_id, row.component_id) for row in rows) == to_multiset(
        expected
    )


def test_deduplication_keeps_one_row_per_group(odd_docs):
    docs = with_conflicting_columns(odd_docs, "fingerprint")
    deduplicated = simhash.drop_near_duplicates(docs)
    rows = deduplicated.collect()
    expected = {
        row
        for row in EDGE_CASE_ROWS
        if row[0] not in (1, 2, 11) and row != (None, None, None)
    }
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert deduplicated.columns == docs.columns
    assert_colliding_columns_preserved(rows)


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.drop_near_duplicates(no_docs).collect() == []
