"""Deduplicate records that have been fetched more than once.

Both strategies are aggregations, so duplicates are combined before the shuffle, unused columns are
pruned from the scan, and the same code works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by


def latest_fetch(rows: DataFrame, key: Sequence[str], *over_all: Column) -> DataFrame:
    """Return the latest row per key by `fetched_at`, plus any per-key aggregates in `over_all`."""
    return _select_fetch_per_key(rows, key, max_by, *over_all)


def earliest_fetch(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the earliest row per key by `fetched_at`."""
    return _select_fetch_per_key(rows, key, min_by)


def _select_fetch_per_key(
    rows: DataFrame,
    key: Sequence[str],
    agg_fn: Callable[[str, str], Column],
    *over_all: Column,
) -> DataFrame:
    agg_exprs = [
        agg_fn(name, "fetched_at").alias(name)
        for name in rows.columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*agg_exprs, *over_all)
