"""Queries on trades, waiver claims and free-agent pickups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.amounts import cast_decimals_to_double
from rosterlake.league import LeagueTables
from rosterlake.operators import sketches
from rosterlake.operators.transactions import filter_completed


def approx_top_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's most picked-up players across all leagues, with approximate counts."""
    return sketches.top_pickups(LeagueTables.open(spark, data_dir).moves)
