"""Reconcile the warehouse against the rows a fresh load of the feeds would produce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnull, lit, try_divide, when

from rosterlake.functions.amounts import total
from rosterlake.jobs.league_load import LEAGUE_TABLES
from rosterlake.league import LeagueTables
from rosterlake.operators.joins import union_batches
from rosterlake.sources.warehouse import Warehouse


def audit_load(
    tables: LeagueTables,
    warehouse: Warehouse,
    table_names: Sequence[str] = LEAGUE_TABLES,
) -> DataFrame:
    """Return each table and league whose stored rows differ from the feeds, with its `issue`.

    The issue is `missing` if the league has no stored rows, `repeated` if it was loaded more than
    once, and `outdated` otherwise. Reloading the league fixes all three. Leagues absent from the
    feeds are ignored.

    Each side is aggregated to a row count and checksum per league to avoid shuffling stored rows.
    """
    summaries = []
    for name in table_names:
        expected = tables.rows_for(name)
        stored = (
            warehouse.read(name)
            if warehouse.exists(name)
            else expected.filter(lit(False))
        )
        for prefix, df in (("expected", expected), ("stored", stored)):
            summary = _compute_checksums(df.select(expected.columns), prefix)
            summaries.append(summary.withColumn("table_name", lit(name)))

    metrics = ["expected_rows", "stored_rows", "expected_checksum", "stored_checksum"]
    expected_rows, stored_rows, expected_checksum, stored_checksum = map(col, metrics)
    load_count = floor(try_divide(stored_rows, expected_rows))
    is_duplicate_load = (stored_rows == load_count * expected_rows) & (
        stored_checksum == load_count * expected_checksum
    )
    issue = (
        when(stored_rows == 0, "missing")
        .when(is_duplicate_load, "repeated")
        .otherwise("outdated")
    )
    return (
        union_batches(summaries)
        .groupBy("table_name", "league_id")
        .agg(*[total(metric).alias(metric) for metric in metrics])
        .filter((stored_rows != expected_rows) | (stored_checksum != expected_checksum))
        .join(tables.settings, "league_id", "left_semi")
        .select(
            "table_name", "league_id", expected_rows, stored_rows, issue.alias("issue")
        )
    )


def _compute_checksums(df: DataFrame, prefix: str) -> DataFrame:
    # Spark's hash skips nulls, so include null flags to distinguish which columns are null.
    checksum = F.hash(*df.columns, *map(isnull, df.columns))
    return df.groupBy("league_id").agg(
        count("*").alias(f"{prefix}_rows"),
        F.sum(checksum).cast("decimal(20,0)").alias(f"{prefix}_checksum"),
    )
