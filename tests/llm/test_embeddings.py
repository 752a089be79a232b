"""Test near-duplicate and nearest-neighbour search against brute force on synthetic vectors."""

import logging
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm import embedding_dedup
from rosterlake.llm.embedding_dedup import find_near_duplicate_vectors
from rosterlake.llm.neighbours import find_nearest_neighbours
from rosterlake.llm.prefix_forest import HASH_BITS, descend
from rosterlake.operators.joins import spread
from tests.helpers import bag, make_df
from tests.llm.corpora import reference_connected_components, with_conflicting_columns

EMBEDDING_DIM = 16
INVALID_VECTORS = [
    None,
    [],
    [0.0] * EMBEDDING_DIM,
    *([value] + [1.0] * 15 for value in (None, math.nan, -math.inf)),
]


def embeddings(rows):
    return with_conflicting_columns(
        make_df(rows, "vec_id long, embedding array<float>, label int")
    )


def as_floats(matrix) -> list[list[float]]:
    return np.asarray(matrix, np.float32).tolist()


def is_valid_vector(vector) -> bool:
    return (
        bool(vector)
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    )


def brute_force_clusters(rows):
    groups = defaultdict(list)
    for index, (vec_id, vector, label) in enumerate(rows):
        if None not in (vec_id, label) and is_valid_vector(vector):
            groups[label, len(vector)].append(index)
    edges = []
    for indices in groups.values():
        matrix = np.array([rows[index][1] for index in indices])
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        similar_pairs = np.argwhere(unit_vectors @ unit_vectors.T >= 0.93)
        edges += [(indices[a], indices[b]) for a, b in similar_pairs if a != b]
    vec_ids = [row[0] for row in rows]
    components = reference_connected_components(
        vec_ids, [(vec_ids[a], vec_ids[b]) for a, b in edges]
    )
    degrees = Counter(a for a, _ in edges)
    return bag(
        (vec_id, degrees[index], components[vec_id])
        for index, vec_id in enumerate(vec_ids)
    )


def test_near_duplicates_with_dense_cluster_exact_duplicates_chains_and_edge_cases():
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(500, EMBEDDING_DIM))
    borderline = random_vectors[:200] + rng.normal(0, 0.38, (200, EMBEDDING_DIM))
    dense_cluster = random_vectors[0] + rng.normal(0, 0.02, (300, EMBEDDING_DIM))
    chain = [[math.cos(step / 4), math.sin(step / 4), *[0] * 14] for step in range(12)]
    vectors = as_floats(
        [
            *random_vectors,
            *borderline,
            *dense_cluster,
            *chain,
            *[random_vectors[1] * 3] * 40,
        ]
    )
    vectors += [*INVALID_VECTORS, *INVALID_VECTORS, [1.0, 2.0], [2.0, 4.0]]
    rows = [
        (vec_id, vector, int(vec_id % 10 == 9)) for vec_id, vector in enumerate(vectors)
    ]
    rows += [
        (2000, vectors[0], None),
        (2001, vectors[0], None),
        (None, vectors[0], 0),
        rows[2],
    ]

    result_df = find_near_duplicate_vectors(
        embeddings(rows), within="label", leaf_size=100
    )
    assert bag(result_df) == brute_force_clusters(rows)


def test_dense_cluster_is_counted_without_pairwise_comparisons(monkeypatch):
    compared_row_counts = []

    def spy_spread(tiled_df, *tile_keys):
        compared_row_counts.append(tiled_df.count())
        return spread(tiled_df, *tile_keys)

    monkeypatch.setattr(embedding_dedup, "spread", spy_spread)
    dense_cluster = as_floats(
        np.random.default_rng(5).normal(1, 0.002, (2000, EMBEDDING_DIM))
    )
    df = embeddings((vec_id, vector, 0) for vec_id, vector in enumerate(dense_cluster))
    result_df = find_near_duplicate_vectors(df, trees=4, leaf_size=100)
    assert bag(result_df) == bag((vec_id, 1999, 0) for vec_id in range(2000))
    assert compared_row_counts == [0]


def test_empty_input_returns_no_duplicates_or_neighbours():
    assert find_near_duplicate_vectors(embeddings([]), trees=1).isEmpty()
    assert find_nearest_neighbours(
        embeddings([]), embeddings([(1, [1.0], 0)])
    ).isEmpty()
    assert find_nearest_neighbours(
        embeddings([(1, [1.0], 0)]), embeddings([])
    ).isEmpty()


@pytest.mark.parametrize("norm_spread", [0, 0.6])
def test_inner_product_search_recall_across_cells_and_pages(norm_spread):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 32))
    matrix *= (
        rng.lognormal(0, norm_spread, (3000, 1))
        / np.linalg.norm(matrix, axis=1)[:, None]
    )
    matrix = np.array(as_floats(matrix))
    corpus_df = embeddings(
        (vec_id, vector, None) for vec_id, vector in enumerate(matrix.tolist())
    )
    queries_df = corpus_df.filter("vec_id % 10 = 0")
    results = find_nearest_neighbours(
        corpus_df, queries_df, probes=50, trees=12, page_rows=100
    ).collect()

    products = matrix @ matrix.T
    np.fill_diagonal(products, -np.inf)
    expected = {
        (q, int(vec_id))
        for q in range(0, 3000, 10)
        for vec_id in np.argsort(-products[q])[:20]
    }
    assert len(results) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in results}) >= 0.9 * len(
        expected
    )
    assert all(
        row.score == pytest.approx(products[row.query_id, row.vec_id])
        for row in results
    )
    sorted_results = sorted(results, key=lambda row: (row.query_id, -row.score))
    assert [row.rank for row in sorted_results] == [*range(1, 21)] * 300


def test_neighbour_search_handles_ties_few_candidates_and_edge_cases():
    shared_vector = as_floats(np.random.default_rng(3).normal(size=EMBEDDING_DIM))
    rows = [(vec_id, shared_vector, 0) for vec_id in range(100)]
    rows += [(100 + index, vector, 0) for index, vector in enumerate(INVALID_VECTORS)]
    rows += [
        (200, [1.0, 0.0], 0),
        (201, [-2.0, 0.0], None),
        (202, [1.0], 0),
        (None, shared_vector, 0),
    ]
    corpus_df = embeddings([*rows, rows[1]])
    queries_df = corpus_df.filter("vec_id = 2 or vec_id >= 100 or vec_id is null")
    result_df = find_nearest_neighbours(
        corpus_df, queries_df, neighbours=3, trees=4, page_rows=40
    )
    assert bag(result_df.drop("score")) == bag(
        [(2, 1, 0), (2, 2, 1), (2, 3, 3), (200, 1, 201), (201, 1, 200)]
    )


def test_well_separated_neighbours_are_found_by_scanning_few_entries(caplog):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 32)).repeat(10, axis=0) + rng.normal(
        0, 0.1, (4000, 32)
    )
    unit_vectors = as_floats(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    df = embeddings((vec_id, vector, 0) for vec_id, vector in enumerate(unit_vectors))
    with caplog.at_level(logging.INFO, "rosterlake"):
        results = find_nearest_neighbours(
            df, df.filter("vec_id % 10 = 0"), 9, trees=8
        ).collect()
    assert (
        sum(row.vec_id // 10 == row.query_id // 10 for row in results) >= 0.95 * 9 * 400
    )
    scanned_entries, indexed_entries = caplog.records[-1].args
    assert scanned_entries < indexed_entries / 20


def test_descend_counts_entries_by_common_prefix_length():
    def make_hashes(*prefixes):
        return [int(prefix.ljust(HASH_BITS, "0"), 2) for prefix in prefixes]

    page = pa.table({"string": make_hashes("1", "11", "111", "1011", "10101", "10101")})
    queries = pa.table({"id": ["a", "b"], "string": make_hashes("10101", "1101")})
    assert bag(
        row.values() for row in descend(page, queries, start=1).to_pylist()
    ) == bag(
        [("a", 1, 2), ("a", 2, 1), ("a", 3, 1), ("a", HASH_BITS, 2)]
        + [("b", 1, 4), ("b", 2, 1), ("b", 3, 1)]
    )
