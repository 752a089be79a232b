"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane, and vectors close to the hyperplane spill
into both children. The hyperplane is derived from the node ID, so no tree is stored or broadcast.
Spark computes the node sizes and splits oversized nodes. Vectors are compared within each leaf.

No hyperplane separates a dense cluster of near-duplicates, so its leaf stays large. However,
vectors within half the threshold angle of a pivot all match each other, so they are counted without
pairwise comparison. The rest of a leaf is compared in tiles of bounded size. Each tile returns link
counts and a spanning forest rather than individual pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    lpad,
    min_by,
    nanvl,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from rosterlake.functions.amounts import coalesce_zero
from rosterlake.llm.frames import job_steps, find_connected_components
from rosterlake.llm.texts import splitmix64_mix
from rosterlake.llm.vectors import (
    as_matrix,
    inner_product,
    is_valid_vector,
    l2_normalize_rows,
)
from rosterlake.operators.joins import prepare_for_skew_join, spread, union_batches
from rosterlake.session import Materializer, materialize

# Minimum number of levels to split an oversized node per iteration. A descendant that still holds
# most of the node's vectors can't be split by hyperplanes and becomes a leaf.
_MIN_LEVELS = 3
_UNSPLITTABLE_FRACTION = 0.9
# Compare about this many trees' worth of leaves per pass, to limit the shuffle files held at once.
_TREES_PER_PASS = 4
_ROUNDING_TOLERANCE = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
    trees: int = 12,
    leaf_size: int = 1024,
    spill: float = 2 / 3,
    seed: int = 0,
) -> DataFrame:
    """Link vectors that share a leaf and have a cosine similarity of at least `threshold`.

    Similarity is computed in double precision, and only between vectors with the same dimension
    and, if `within` names a column, the same non-null value in that column.

    Returns one row per input row: its `key`, `n_links` (the number of other rows directly linked to
    it) and `component_id` (the smallest key in its connected component). A row has no links if its
    key is null, or if its vector is null, zero or has a non-finite element. Duplicate rows link to
    each other. Other columns are ignored.

    The overlap at a split is `spill` times half the distance between a pair at the threshold. With
    the defaults, a split separates such a pair with probability 1 in 22, so the chance that every
    tree misses it is below 1 in a billion for 8,000 vectors, and 1 in 150 for a billion vectors.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    group = col(within) if within else lit(0)
    rows = embeddings.select(col(key), group, col(vector)).toDF("id", "group", "vector")
    is_valid = (
        col("id").isNotNull() & col("group").isNotNull() & is_valid_vector("vector")
    )
    # Collapse exact duplicates into one point, identified by a 128-bit hash.
    hashes = [
        lpad(F.hex(xxhash64(lit(salt), "group", "vector")), 16, "0") for salt in "ab"
    ]
    rows = rows.withColumn("point", when(is_valid, unhex(concat(*hashes))))
    margin = spill * math.sqrt((1 - threshold) / 2)

    with job_steps(embeddings.sparkSession) as store:
        points = store(
            rows.dropna(subset="point")
            .groupBy("point", "group", "vector")
            .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        )
        leaves = _build_forest(points, trees, leaf_size, margin, seed, store)
        clusters = _find_pivot_clusters(
            leaves.filter(col("size") > leaf_size), points, threshold, store
        )
        indexed_points = store(_with_leaves(points, leaves, clusters))
        num_passes = math.ceil(trees / _TREES_PER_PASS)
        matches = union_batches(
            store(
                _compare_leaves(
                    indexed_points, pass_index, num_passes, leaf_size, threshold
                )
            )
            for pass_index in range(num_passes)
        ).union(_link_within_clusters(indexed_points))

        neighbor_counts = matches.groupBy("point").agg(
            F.sum("partners").alias("partners")
        )
        degrees = points.join(neighbor_counts, "point", "left").select(
            "point",
            "first_id",
            (col("copies") - 1 + coalesce_zero("partners")).alias("n_links"),
        )
        row_degrees = store(
            rows.select("id", "point").join(
                prepare_for_skew_join(degrees), "point", "left"
            )
        )
        links = matches.select("first_id", "anchor").union(
            row_degrees.select("id", "first_id")
        )
        labels = find_connected_components(links.toDF("a", "b"))
        return materialize(
            row_degrees.join(labels, col("id") == col("node"), "left").select(
                col("id").alias(key),
                coalesce_zero("n_links").alias("n_links"),
                coalesce("component_id", "id").alias("component_id"),
            )
        )


def _build_forest(
    points: DataFrame,
    trees: int,
    leaf_size: int,
    margin: float,
    seed: int,
    store: Materializer,
) -> DataFrame:
    """Return one row per `point` and leaf containing it, with the leaf's `node` ID and `size`."""
    points_with_width = points.withColumn("width", size("vector"))
    group_sizes = points_with_width.groupBy("group", "width").agg(
        count("*").alias("size")
    )
    fits_in_leaf = col("size") <= leaf_size
    # A group that fits in one leaf would be identical in every tree, so it only needs one.
    tree_ids = sequence(lit(1), when(fits_in_leaf, 1).otherwise(trees))
    roots = (
        points_with_width.join(prepare_for_skew_join(group_sizes), ["group", "width"])
        .withColumn("tree", explode(tree_ids))
        .withColumn("node", xxhash64("group", "width", "tree", lit(seed)))
    )
    columns = ["point", "node", "size"]
    leaves = [roots.filter(fits_in_leaf).select(columns)]
    oversized = roots.filter(~fits_in_leaf)
    while True:
        levels = greatest(ceil(log2(col("size") / leaf_size)), lit(_MIN_LEVELS))
        children = store(
            oversized.select(*columns, "vector", levels.alias("levels")).mapInArrow(
                partial(_descend_trees, margin),
                "point binary, node long, parent_size long",
            )
        )
        is_leaf = fits_in_leaf | (
            col("size") > _UNSPLITTABLE_FRACTION * col("parent_size")
        )
        nodes = store(
            children.groupBy("node", "parent_size")
            .agg(count("*").alias("size"))
            .select("node", "size", is_leaf.alias("final"))
        )
        leaves.append(children.join(nodes.filter("final"), "node").select(columns))
        if nodes.filter("not final").isEmpty():
            return union_batches(leaves)
        oversized = children.join(nodes.filter("not final"), "node").join(
            points, "point"
        )


def _descend_trees(
    margin: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each vector down from its `node` to descendants at the relative depth in `levels`."""
    for batch in batches:
        widths = pc.list_value_length(batch["vector"])
        for width in widths.unique():
            table = pa.table(batch.filter(pc.equal(widths, width)))
            unit_vectors = l2_normalize_rows(as_matrix(table["vector"]))
            levels = table["levels"].to_numpy()
            rows = np.arange(len(table))
            nodes = table["node"].to_numpy().view(np.uint64)
            for level in range(1, levels.max() + 1):
                unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
                normals = _generate_normals(unique_nodes, unit_vectors.shape[1])
                projections = np.einsum(
                    "nd,nd->n", unit_vectors[rows], normals[node_indices]
                )
                side, indices = np.nonzero(
                    [projections <= margin, projections >= -margin]
                )
                rows = rows[indices]
                nodes = splitmix64_mix(~nodes[indices] + side.astype(np.uint64))
                is_done = levels[rows] == level
                parents = table.select(["point", "size"]).take(rows[is_done])
                children = parents.add_column(
                    1, "node", pa.array(nodes[is_done].view(np.int64))
                )
                yield from children.rename_columns({"size": "parent_size"}).to_batches()
                rows, nodes = rows[~is_done], nodes[~is_done]


def _generate_normals(nodes: np.ndarray, width: int) -> np.ndarray:
    """Generate a Gaussian vector per node from hashes of its ID, using the Box-Muller transform."""
    counters = splitmix64_mix(np.arange(1, width + 1, dtype=np.uint64))
    high, low = np.divmod(splitmix64_mix(nodes[:, None] + counters), np.uint64(1 << 32))
    return np.sqrt(-2 * np.log((high + 0.5) / 2**32)) * np.cos(2 * np.pi * low / 2**32)


def _find_pivot_clusters(
    leaves: DataFrame, points: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    """Cluster points around each leaf's pivot, keeping the largest cluster (`crowd`) per point."""
    members = leaves.join(points, "point")
    pivot = min_by("vector", xxhash64("point", "node")).alias("pivot")
    norm_product = sqrt(
        inner_product("vector", "vector") * inner_product("pivot", "pivot")
    )
    cosine = nanvl(try_divide(inner_product("vector", "pivot"), norm_product), lit(0.0))
    near_pivot = store(
        members.join(prepare_for_skew_join(members.groupBy("node").agg(pivot)), "node")
        .filter(cosine > math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE)
        .select("point", col("node").alias("crowd"))
    )
    return store(
        near_pivot.join(
            prepare_for_skew_join(near_pivot.groupBy("crowd").count()), "crowd"
        )
        .groupBy("point")
        .agg(F.max(struct("count", "crowd"))["crowd"].alias("crowd"))
    )


def _with_leaves(
    points: DataFrame, leaves: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Add each point's pivot cluster (`crowd`) and the leaves that contain it (`at`).

    Each leaf includes its largest cluster and that cluster's point count in the leaf (`main`).
    """
    largest_clusters = (
        leaves.join(clusters, "point")
        .groupBy("node", "crowd")
        .count()
        .groupBy("node")
        .agg(F.max(struct("count", "crowd")).alias("main"))
    )
    leaves_by_point = (
        leaves.join(prepare_for_skew_join(largest_clusters), "node", "left")
        .groupBy("point")
        .agg(collect_list(struct("node", "size", "main")).alias("at"))
    )
    return points.join(leaves_by_point, "point").join(clusters, "point", "left")


def _link_within_clusters(indexed_points: DataFrame) -> DataFrame:
    """Compute anchors and link counts within each pivot cluster without pairwise comparison."""
    members = indexed_points.dropna(subset="crowd")
    clusters = members.groupBy("crowd").agg(
        F.min("first_id").alias("anchor"), F.sum("copies").alias("rows")
    )
    return members.join(prepare_for_skew_join(clusters), "crowd").select(
        "point", "first_id", "anchor", (col("rows") - col("copies")).alias("partners")
    )


def _compare_leaves(
    indexed_points: DataFrame,
    pass_index: int,
    num_passes: int,
    leaf_size: int,
    threshold: float,
) -> DataFrame:
    """Split each leaf in this pass into bands, and compare each band with itself and later bands.

    A leaf's largest cluster fills the last bands, which are only compared with bands outside it.
    """
    cluster_size = coalesce_zero("main.count")
    other_bands = ceil((col("size") - cluster_size) / leaf_size)
    cluster_bands = ceil(cluster_size / leaf_size)
    in_cluster = col("crowd") == col("main.crowd")
    point_hash = xxhash64("point")
    band = when(in_cluster, other_bands + pmod(point_hash, cluster_bands)).otherwise(
        pmod(point_hash, other_bands)
    )
    bands_to_compare = when(in_cluster, other_bands).otherwise(
        other_bands + cluster_bands
    )
    tile_keys = ["node", "low", "high"]
    tiled = (
        indexed_points.select("*", col("at.node").alias("leaves"), inline("at"))
        .filter((pmod("node", num_passes) == pass_index) & (other_bands > 0))
        .withColumns(
            {"band": band, "other": explode(sequence(lit(0), bands_to_compare - 1))}
        )
        .withColumns({"low": least("band", "other"), "high": greatest("band", "other")})
        .select(
            *tile_keys,
            "band",
            "point",
            "first_id",
            "copies",
            "vector",
            "leaves",
            "crowd",
        )
    )
    output_template = indexed_points.select("point", "first_id", "first_id", "copies")
    schema = output_template.toDF("point", "first_id", "anchor", "partners").schema
    return (
        spread(tiled, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(lambda tile: _compare_tile(tile, threshold), schema)
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched point's linked row count and component root (`anchor`) in this tile.

    To avoid double counting, a pair that shares several leaves is counted only in the leaf with the
    lowest ID, and pairs within the same pivot cluster are skipped.
    """
    node, low, high = (tile[name][0].as_py() for name in ("node", "low", "high"))
    unit_vectors = l2_normalize_rows(as_matrix(tile["vector"]))
    band = tile["band"].to_numpy()
    left = np.flatnonzero(band == low)
    right = np.flatnonzero(band == high)
    adjacency = unit_vectors[left] @ unit_vectors[right].T >= threshold
    if low == high:
        adjacency = np.triu(adjacency, 1)
    cluster = tile["crowd"].fill_null(0).to_numpy()
    unclustered = tile["crowd"].is_null().to_numpy()
    adjacency &= (
        (cluster[left, None] != cluster[right])
        | unclustered[left, None]
        | unclustered[right]
    )
    left_mask = adjacency.any(axis=1)
    right_mask = adjacency.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    adjacency = adjacency[left_mask][:, right_mask]

    leaves = tile["leaves"].take(np.concatenate([left, right])).combine_chunks()
    leaf_ids = leaves.flatten().to_numpy()
    rows = leaves.value_parent_indices().to_numpy()
    earlier_leaves, columns = np.unique(leaf_ids[leaf_ids < node], return_inverse=True)
    membership = np.zeros((len(leaves), len(earlier_leaves)), np.float32)
    membership[rows[leaf_ids < node], columns] = 1
    shares_earlier_leaf = membership[: len(left)] @ membership[len(left) :].T > 0
    left_indices, right_indices = np.nonzero(adjacency & ~shares_earlier_leaf)

    edges = np.stack([left[left_indices], right[right_indices]])
    neighbor_counts = np.bincount(
        edges.ravel(), tile["copies"].to_numpy()[edges[::-1].ravel()], len(tile)
    )
    parents = np.arange(len(tile))
    while np.ptp(roots := parents[edges], axis=0).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return (
        tile.select(["point", "first_id"])
        .append_column("anchor", tile["first_id"].take(parents))
        .append_column("partners", pa.array(neighbor_counts.astype(np.int64)))
        .filter(neighbor_counts > 0)
    )
