"""Array operations for an LSH forest (Bawa, Condie and Ganesan, 2005), run inside Spark tasks.

Each tree assigns a vector a hash code of `HASH_BITS` bits, each the sign of a random projection. In
a sorted array of codes, those sharing a prefix of any length with a query form a contiguous range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlake.llm.texts import concat_ranges
from rosterlake.llm.vectors import as_matrix, l2_normalize_rows

# Leave the sign bit of a long unused, so Spark and NumPy sort hash codes identically.
HASH_BITS = 63

_CHUNK_ROWS = 128


def compute_hash_codes(
    vectors: pa.Array, trees: int, seed: int, max_norm: float | None
) -> pa.Array:
    """Compute each vector's hash code for every tree. For queries, `max_norm` is None.

    An extra component pads all indexed vectors to the same norm, `max_norm`. A larger inner product
    with a query then means a smaller angle, which is what signed random projections preserve.
    """
    codes = np.zeros((len(vectors), trees), np.int64)
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (dimension + 1, trees * 64), np.float32
        )
        for chunk in _iter_row_chunks(row_indices):
            matrix = as_matrix(pa.chunked_array([vectors.take(chunk)]))
            matrix = matrix / max_norm if max_norm else l2_normalize_rows(matrix)
            extra_component = np.sqrt(
                np.maximum(1 - np.einsum("nd,nd->n", matrix, matrix), 0)
            )
            signs = (
                np.column_stack([matrix, extra_component]).astype(np.float32)
                @ hyperplanes
                > 0
            )
            codes[chunk] = np.packbits(signs, axis=1).view("<u8") >> (64 - HASH_BITS)
    return pa.ListArray.from_arrays(np.arange(len(vectors) + 1) * trees, codes.ravel())


def descend(page: pa.Table, queries: pa.Table, start: int) -> pa.Table:
    """Descend from a prefix of `start` bits to each query's longest prefix match in a page.

    Returns the number of `entries` whose common prefix with a query is exactly `length` bits.
    """
    sorted_codes = np.sort(page["string"].to_numpy())
    query_codes = queries["string"].to_numpy()
    query_indices = np.arange(len(queries))
    match_counts = np.full(len(queries), len(page))
    levels = []
    for length in range(start, HASH_BITS + 1):
        next_counts = np.zeros_like(match_counts)
        if length < HASH_BITS:
            next_counts = np.diff(
                _find_prefix_ranges(
                    sorted_codes, query_codes[query_indices], length + 1
                )
            )[:, 0]
        levels.append(
            [
                query_indices,
                np.full(len(query_indices), length),
                match_counts - next_counts,
            ]
        )
        query_indices = query_indices[next_counts > 0]
        match_counts = next_counts[next_counts > 0]
    query_indices, prefix_lengths, entry_counts = np.concatenate(levels, axis=1)
    columns = {
        "query_id": queries["id"].take(query_indices),
        "length": prefix_lengths,
        "entries": entry_counts,
    }
    return pa.table(columns).filter(entry_counts > 0)


def best_matches(page: pa.Table, queries: pa.Table, neighbours: int) -> pa.Table:
    """Run `top_k_inner_products` on the entries that share each query's `length`-bit prefix."""
    page = page.sort_by("string")
    query_codes, prefix_lengths = (
        queries[name].to_numpy() for name in ("string", "length")
    )
    ranges = _find_prefix_ranges(page["string"].to_numpy(), query_codes, prefix_lengths)
    unique_ranges, range_ids = np.unique(ranges, axis=0, return_inverse=True)
    return pa.concat_tables(
        top_k_inner_products(
            page[start:stop], queries.filter(range_ids == range_id), neighbours
        )
        for range_id, (start, stop) in enumerate(unique_ranges)
    ).combine_chunks()


def top_k_inner_products(
    rows: pa.Table, queries: pa.Table, neighbours: int
) -> pa.Table:
    """Return each query's top rows by `score`, excluding its own `id`. Ties go to the smaller id."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(rows) and len(queries):
        rows = rows.sort_by("id")
        vectors = as_matrix(rows["vector"])
        query_vectors = as_matrix(queries["vector"])
        self_indices = (
            pc.index_in(queries["id"], rows["id"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        for chunk in _iter_row_chunks(np.arange(len(queries))):
            query_indices, row_indices, scores = _select_top_k(
                vectors, query_vectors[chunk], self_indices[chunk], neighbours
            )
            results.append((chunk[query_indices], row_indices, scores))
    query_indices, row_indices, scores = map(np.concatenate, zip(*results))
    ids = {
        "query_id": queries["id"].take(query_indices),
        "id": rows["id"].take(row_indices),
    }
    return pa.table(ids | {"score": scores})


def _select_top_k(
    vectors: np.ndarray,
    query_vectors: np.ndarray,
    self_indices: np.ndarray,
    neighbours: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortlist by matrix product, then rescore in a fixed summation order for determinism."""
    approx_scores = query_vectors @ vectors.T
    cutoff_index = max(len(vectors) - neighbours - 1, 0)
    tolerance = 1e-12 * np.abs(vectors).max() * np.abs(query_vectors).sum(axis=1)
    cutoffs = (
        np.partition(approx_scores, cutoff_index, axis=1)[:, cutoff_index] - tolerance
    )
    query_indices, row_indices = np.nonzero(
        ~(approx_scores < cutoffs[:, None])
        & (np.arange(len(vectors)) != self_indices[:, None])
    )
    scores = np.zeros(len(row_indices))
    for query_component, row_component in zip(query_vectors.T, vectors.T):
        scores += query_component[query_indices] * row_component[row_indices]
    counts = np.bincount(query_indices)
    top_k = np.lexsort([-scores, query_indices])[
        concat_ranges(np.zeros_like(counts), counts) < neighbours
    ]
    return query_indices[top_k], row_indices[top_k], scores[top_k]


def _find_prefix_ranges(
    sorted_codes: np.ndarray, query_codes: np.ndarray, prefix_lengths: np.ndarray | int
) -> np.ndarray:
    """Return the [start, stop) range of `sorted_codes` that shares each query code's prefix."""
    suffix_masks = np.int64(2**HASH_BITS - 1) >> prefix_lengths
    starts = np.searchsorted(sorted_codes, query_codes & ~suffix_masks)
    return np.column_stack(
        [starts, np.searchsorted(sorted_codes, query_codes | suffix_masks, "right")]
    )


def _iter_row_chunks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _CHUNK_ROWS] for start in range(0, len(rows), _CHUNK_ROWS)
    )
