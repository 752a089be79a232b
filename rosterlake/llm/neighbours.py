"""Approximate nearest neighbour search by inner product, using a distributed LSH forest.

Each tree is a sorted array of all rows' hash codes. Spark partitions it into cells by the leading
bits, and splits large cells into pages. A query first descends every tree to its longest matching
prefix. It then ascends all trees in step, one bit at a time, until they yield enough candidates in
total, and is routed only to the cells under that prefix.

The number of candidates needed depends on how well separated the neighbours are. A few probe
queries are therefore answered by brute force to tune the candidate budget to the target recall.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sqrt,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from rosterlake.functions.amounts import coalesce_zero
from rosterlake.llm import prefix_forest
from rosterlake.llm.frames import broadcast_if_small, job_steps
from rosterlake.llm.prefix_forest import HASH_BITS
from rosterlake.llm.vectors import inner_product, is_valid_vector
from rosterlake.operators.joins import prepare_for_skew_join, spread, union_batches
from rosterlake.session import Materializer, materialize

_log = logging.getLogger(__name__)

_CELL_KEY = ["width", "tree", "cell"]
# Search this many trees per pass to limit the shuffle files held at once.
_TREES_PER_PASS = 8


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    neighbours: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.96,
    probes: int = 128,
    trees: int = 32,
    page_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate nearest neighbours by inner product, excluding its own key.

    Returns `query_id`, a 1-based `rank`, the neighbour's `key`, and `score`, the exact inner
    product in double precision. Ties go to the smaller key. Each query gets `neighbours` rows, or
    all rows of the same dimension if there are fewer. Rows and queries are skipped if their key is
    null, or their vector is null, zero or has a non-finite component. Duplicate keys keep only
    their smallest valid vector. Other columns are ignored.

    Every distinct vector is indexed, along with any duplicates that could appear in the results.
    The search is tuned to reach `recall` on a sample of at most `probes` queries. A task holds
    about `page_rows` rows and as many queries at once.
    """
    if min(neighbours, probes, trees) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "neighbours, probes and trees must be positive, and recall at most 1"
        )
    with job_steps(embeddings.sparkSession) as store:
        index_rows = store(
            _limit_duplicate_vectors(
                _deduplicate_valid_vectors(embeddings, key, vector), neighbours + 1
            )
        )
        row_count, max_norm = index_rows.agg(
            count("*"), sqrt(F.max(inner_product("vector", "vector")))
        ).first()
        forest = _LshForest(
            rows=store(_with_hash_codes(index_rows, trees, seed, max_norm)),
            depth=math.ceil(math.log2(max(row_count / page_rows, 1))),
            page_rows=page_rows,
            store=store,
        )
        hashed_queries = store(
            _with_hash_codes(
                _deduplicate_valid_vectors(queries, key, vector), trees, seed, None
            )
        )
        candidate_counts = store(forest.ascents(hashed_queries))
        probe_queries = store(
            hashed_queries.orderBy(xxhash64("id", lit(seed))).limit(probes)
        )
        # The lower bound guarantees that at least one tree yields enough distinct rows.
        candidate_budget = max(
            forest.effort(probe_queries, candidate_counts, neighbours, recall),
            trees * (neighbours + 1),
        )
        _log.info(
            "queries ascend until they hold %d entries; a tree has %d",
            candidate_budget,
            row_count,
        )

        prefix_lengths = (
            candidate_counts.filter(col("held") < candidate_budget)
            .groupBy("query_id")
            .agg(F.min("length"))
        )
        matches = forest.search(
            hashed_queries.join(prefix_lengths.toDF("id", "length"), "id"),
            neighbours,
            trees,
        )
        return materialize(
            matches.select("query_id", "rank", col("id").alias(key), "score")
        )


def _deduplicate_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    return (
        df.select(col(key).alias("id"), col(vector).alias("vector"))
        .filter(col("id").isNotNull() & is_valid_vector("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("width", size("vector"))
    )


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the `max_copies` smallest ids per vector. Duplicates always tie, so no others can win."""
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        df.withColumn("copy", row_number).filter(col("copy") <= max_copies).drop("copy")
    )


def _with_hash_codes(
    df: DataFrame, trees: int, seed: int, max_norm: float | None
) -> DataFrame:
    @arrow_udf("array<long>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        return prefix_forest.compute_hash_codes(vectors, trees, seed, max_norm)

    return df.withColumn("strings", hash_vectors("vector"))


@dataclass(frozen=True)
class _LshForest:
    """An index of `rows` and their hash codes, partitioned into cells by a `depth`-bit prefix."""

    rows: DataFrame
    depth: int
    page_rows: int
    store: Materializer

    def ascents(self, queries: DataFrame) -> DataFrame:
        """Return each prefix `length` that adds candidates to a query, and the count `held` before."""
        index_entries = self._in_trees(self.rows.drop("vector"))
        query_entries = self._in_trees(queries.drop("vector"))
        cell_counts = self._cells(index_entries, query_entries)
        schema = _build_result_schema(queries, None, "length long, entries long")
        descend = partial(prefix_forest.descend, start=self.depth)
        in_cell_counts = self._by_page(
            cell_counts, index_entries, query_entries, descend, schema
        )

        # Above the cell level, each step up adds the entries of the sibling subtree.
        prefix_length = explode(lit([*range(self.depth)]).cast("array<int>"))
        node = call_function("shiftright", col("cell"), self.depth - 1 - col("length"))
        sibling_counts = (
            cell_counts.withColumn("length", prefix_length)
            .groupBy("width", "tree", "length", node.bitwiseXOR(1).alias("node"))
            .agg(F.sum("entries").alias("entries"))
        )
        above_cell_counts = (
            query_entries.withColumn("length", prefix_length)
            .withColumn("node", node)
            .join(
                prepare_for_skew_join(sibling_counts.dropna()),
                ["width", "tree", "length", "node"],
            )
            .select("id", "length", "entries")
        )
        longest_first = Window.partitionBy("query_id").orderBy(desc("length"))
        preceding_count = F.sum("entries").over(
            longest_first.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            in_cell_counts.union(above_cell_counts)
            .groupBy("query_id", "length")
            .agg(F.sum("entries").alias("entries"))
            .select("query_id", "length", coalesce_zero(preceding_count).alias("held"))
        )

    def effort(
        self,
        probe_queries: DataFrame,
        candidate_counts: DataFrame,
        neighbours: int,
        recall: float,
    ) -> int:
        """Estimate the candidate budget needed to reach `recall` on the probe queries."""
        exact_search = partial(
            _brute_force_search, probe_queries.drop("strings").toArrow(), neighbours
        )
        schema = _build_result_schema(probe_queries, self.rows, "score double")
        ground_truth = self.store(
            _select_top_neighbours(
                self.rows.mapInArrow(exact_search, schema), neighbours
            )
        )
        min_xor = array_min(zip_with("strings", "asked", lambda a, b: a.bitwiseXOR(b)))
        prefix_length = when(min_xor == 0, HASH_BITS).otherwise(
            HASH_BITS - length(F.bin(min_xor))
        )
        match_lengths = (
            self.rows.join(broadcast(ground_truth), "id")
            .join(
                broadcast(
                    probe_queries.select("id", "strings").toDF("query_id", "asked")
                ),
                "query_id",
            )
            .select("query_id", prefix_length.alias("length"))
        )
        preceding_counts = candidate_counts.join(
            broadcast(match_lengths), ["query_id", "length"]
        ).toArrow()["held"]
        return (
            int(np.quantile(preceding_counts, recall, method="higher")) + 1
            if len(preceding_counts)
            else 1
        )

    def search(self, queries: DataFrame, neighbours: int, trees: int) -> DataFrame:
        """Find each query's nearest rows among those sharing its `length`-bit prefix in any tree."""
        suffix_bits = greatest(self.depth - col("length"), lit(0)).cast("int")
        suffix_mask = call_function("shiftleft", lit(1).cast("long"), suffix_bits) - 1
        last_cell = col("cell").bitwiseOR(suffix_mask)
        index_entries, query_entries = self._in_trees(self.rows), self._in_trees(
            self.store(queries)
        )
        query_entries = query_entries.withColumn(
            "cell", explode(sequence(last_cell - suffix_mask, last_cell))
        )
        cell_counts = self._cells(index_entries, query_entries)
        search_page = partial(prefix_forest.best_matches, neighbours=neighbours)
        schema = _build_result_schema(queries, self.rows, "score double")
        results = []
        for tree_batch in itertools.batched(range(trees), _TREES_PER_PASS):
            sides = (
                side.filter(col("tree").isin(*tree_batch))
                for side in (index_entries, query_entries)
            )
            matches = self._by_page(cell_counts, *sides, search_page, schema)
            results.append(self.store(_select_top_neighbours(matches, neighbours)))
        return _select_top_neighbours(union_batches(results), neighbours)

    def _in_trees(self, df: DataFrame) -> DataFrame:
        exploded = df.select("*", posexplode("strings").alias("tree", "string"))
        return exploded.drop("strings").withColumn(
            "cell", shiftright("string", HASH_BITS - self.depth)
        )

    def _cells(self, index_entries: DataFrame, query_entries: DataFrame) -> DataFrame:
        """Count indexed rows (`entries`) and queries (`visits`) per cell, with null for none."""
        sides = {"entries": index_entries, "visits": query_entries}
        indicators = union_batches(
            df.select(*_CELL_KEY, lit(1).alias(name)) for name, df in sides.items()
        )
        return self.store(
            indicators.groupBy(_CELL_KEY).agg(
                *[F.sum(name).alias(name) for name in sides]
            )
        )

    def _by_page(
        self,
        cell_counts: DataFrame,
        index_entries: DataFrame,
        query_entries: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply `func` to every pair of index page and query block within each cell."""
        salt_counts = {"page": "entries", "block": "visits"}
        salt_counts = {
            salt_col: ceil(col(count_col) / self.page_rows)
            for salt_col, count_col in salt_counts.items()
        }
        active_cells = broadcast_if_small(cell_counts.dropna(), cell_counts.count())

        def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
            salts = {
                salt_col: pmod(xxhash64("id"), salt_counts[salt_col]),
                replica_col: explode(sequence(lit(0), salt_counts[replica_col] - 1)),
            }
            salted = (
                df.join(active_cells, _CELL_KEY)
                .withColumns(salts)
                .drop("entries", "visits")
            )
            return spread(salted, *_CELL_KEY, *salt_counts).groupBy(
                *_CELL_KEY, *salt_counts
            )

        cogrouped = salt_and_group(index_entries, "page", "block").cogroup(
            salt_and_group(query_entries, "block", "page")
        )
        return cogrouped.applyInArrow(lambda page, block: func(page, block), schema)


def _brute_force_search(
    queries: pa.Table, neighbours: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimension in batch["width"].unique():
            same_dimension = (
                side.filter(pc.equal(side["width"], dimension))
                for side in (batch, queries)
            )
            yield from prefix_forest.top_k_inner_products(
                *map(pa.table, same_dimension), neighbours
            ).to_batches()


def _select_top_neighbours(candidates: DataFrame, neighbours: int) -> DataFrame:
    """Return each query's top distinct matches. Spark applies the limit per task before shuffling."""
    nearest_first = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    ranked = candidates.withColumn("rank", dense_rank().over(nearest_first))
    return ranked.filter(col("rank") <= neighbours).distinct()


def _build_result_schema(
    queries: DataFrame, index_rows: DataFrame | None, extra_ddl: str
) -> StructType:
    """Build a schema of `query_id` and an optional `id` in their source types, plus `extra_ddl`."""
    id_fields = StructType().add("query_id", queries.schema["id"].dataType)
    if index_rows is not None:
        id_fields.add("id", index_rows.schema["id"].dataType)
    return StructType([*id_fields, *StructType.fromDDL(extra_ddl)])
