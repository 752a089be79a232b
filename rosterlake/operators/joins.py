"""Shared join, union and repartitioning helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from rosterlake.functions.amounts import coalesce_zero
from rosterlake.sources.files import estimate_input_bytes

_BLOOM_FILTER_WORDS = 1 << 19
_INPUT_BYTES_PER_TASK = 8 << 20


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it to data that may have a hot key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle. An aggregate grouped by the join key is already partitioned and isn't shuffled
    again, so one task would process all rows of the hot key. Reshuffling the small side avoids that.
    """
    return aggregated.hint("rebalance")


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input across all shuffle partitions before an expensive fan-out.

    AQE sizes tasks by input bytes and would otherwise coalesce these rows into too few partitions.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def repartition_by_size(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition based on input file size to keep the data per task bounded.

    AQE only coalesces the configured shuffle partitions and never adds more. If there are no input
    files, the partition count is left to AQE.
    """
    num_partitions = math.ceil(estimate_input_bytes(rows) / _INPUT_BYTES_PER_TASK)
    if not num_partitions:
        return rows.repartition(*key)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *key
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], band_rows: int = 250
) -> DataFrame:
    """Perform a salted inner join for keys that may have many rows on both sides.

    Such a key can fall below the skew threshold and still produce most of the output in one task.
    Each side is salted into buckets of about `band_rows` rows per key, and every pair of buckets is
    joined independently.
    """
    salt_cols = ["_left_band", "_right_band"]
    sides = dict(zip(salt_cols, (left, right)))
    bucket_counts = (
        union_batches(
            rows.select(*key, lit(1).alias(salt_col))
            for salt_col, rows in sides.items()
        )
        .groupBy(*key)
        .agg(
            *[
                ceil(F.sum(salt_col) / band_rows).alias(salt_col)
                for salt_col in salt_cols
            ]
        )
    )

    def salt_side(hashed_col: str, exploded_col: str) -> DataFrame:
        salts = {
            hashed_col: pmod(xxhash64(*sides[hashed_col].columns), hashed_col),
            exploded_col: explode(sequence(lit(0), col(exploded_col) - 1)),
        }
        salted = (
            sides[hashed_col]
            .join(prepare_for_skew_join(bucket_counts), list(key))
            .withColumns(salts)
        )
        return spread(salted, *key, *salt_cols)

    return (
        salt_side(*salt_cols)
        .join(salt_side(*reversed(salt_cols)), [*key, *salt_cols])
        .drop(*salt_cols)
    )


def build_scan_filter(
    keys: DataFrame, in_list_cols: Collection[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Build a pushdown filter for data skipping that keeps at least all rows matching `keys`.

    Uses IN predicates for `in_list_cols`, which must have low cardinality, and min/max ranges for
    the other columns.
    """

    def build_stats_expr(name: str) -> Column:
        return (
            collect_set(name)
            if name in in_list_cols
            else array(F.min(name), F.max(name))
        )

    # Unlike `first`, Arrow preserves the time zone of timestamps.
    (key_stats,) = (
        keys.agg(*[build_stats_expr(name).alias(name) for name in keys.columns])
        .toArrow()
        .to_pylist()
    )

    def apply_filter(rows: DataFrame) -> DataFrame:
        for name in sorted(key_stats.keys() & rows.columns):
            column, values = col(name), key_stats[name]
            rows = rows.filter(
                column.isin(values) if name in in_list_cols else column.between(*values)
            )
        return rows

    return apply_filter


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Prefilter `rows` with a Bloom filter built from `keys`, without shuffling `rows`.

    All matches are kept, but false positives are possible, so follow this with an exact join. Each
    key sets two bits in one of `words` 64-bit words, so the broadcast size is bounded and more keys
    only raise the false positive rate.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 12), words)
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pmod(hash_part, 64).cast("int"))
        for hash_part in (key_hash, shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    join_condition = [word_index == col("_word"), mask.bitwiseAND(col("_bits")) == mask]
    return rows.join(broadcast(bloom_filter), join_condition, "left_semi")


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join to `keys`, using a Bloom filter to drop most unmatched rows before the shuffle."""
    cast_keys = [keys[name].cast(rows.schema[name].dataType) for name in keys.columns]
    candidates = apply_bloom_filter(rows, keys.select(cast_keys))
    return candidates.join(keys, keys.columns, "left_semi").select(rows.columns)


def join_zero_fill(
    rows: DataFrame, amounts: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join per-key amounts, filling missing values with 0."""
    fill_exprs = {
        name: coalesce_zero(name) for name in amounts.columns if name not in key
    }
    return rows.join(amounts, list(key), "left").withColumns(fill_exprs)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )
