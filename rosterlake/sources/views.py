"""Scoped temporary views for querying DataFrames with SQL."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_VIEW_LOCK = threading.Lock()


@contextmanager
def as_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Register `tables` as temporary views. On exit, drop them and restore any shadowed views."""
    with _VIEW_LOCK:
        shadowed_views = {
            name: spark.table(name)
            for name in tables
            if spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).isTemporary
        }
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(name)
            yield
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)
            for name, df in shadowed_views.items():
                df.createTempView(name)
