"""Write prize sheets, either manually maintained or derived from game results, as typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from rosterlake.functions.amounts import Amount, coalesce_zero, total
from rosterlake.league import LeagueTables
from rosterlake.operators.joins import union_batches
from rosterlake.operators.payouts import SCENARIOS, PrizeRules, is_prize_row
from rosterlake.operators.playoffs import (
    POT_SHARE_PERCENTAGES,
    to_podium_sheet,
    to_standings_sheet,
    with_prizes,
)
from rosterlake.session import materialize
from rosterlake.sources.feeds import Feeds
from rosterlake.sources.schemas import PRIZE_SHEETS
from rosterlake.sources.warehouse import Warehouse

DERIVED_PODIUM_TABLE = "derived_podium"
DERIVED_STANDINGS_TABLE = "derived_standings"


def load_prize_sheets(landing_dir: str, warehouse: Warehouse) -> None:
    """Overwrite `podium`, `standings` and `payouts` from `landing_dir`, preserving duplicates."""
    feeds = Feeds.open(warehouse.spark, landing_dir)
    for sheet in PRIZE_SHEETS:
        warehouse.replace(sheet, feeds[sheet])


def derive_prize_sheets(
    tables: LeagueTables,
    warehouse: Warehouse,
    buy_in: Amount = PrizeRules.buy_in,
    shares: Sequence[int] = POT_SHARE_PERCENTAGES,
) -> None:
    """Compute `derived_podium` and `derived_standings` from game results and write them.

    Manually maintained sheets are left unchanged. Reports use the derived sheets as a fallback.
    """
    prizes = materialize(with_prizes(tables.placements, tables.members, buy_in, shares))
    warehouse.replace(DERIVED_PODIUM_TABLE, to_podium_sheet(prizes))
    warehouse.replace(DERIVED_STANDINGS_TABLE, to_standings_sheet(prizes))


def summarize_prize_sheets(warehouse: Warehouse) -> DataFrame:
    """Count rows, incomplete rows and managers, and sum prize money, per stored sheet and year."""
    sheet_dfs = []
    for sheet in PRIZE_SHEETS:
        df = warehouse.read(sheet)
        sheet_dfs.append(
            df.select(
                lit(sheet).alias("sheet"),
                *[name for name in ("year", "user_id") if name in df.columns],
                greatest(*map(isnull, df.columns)).alias("incomplete"),
                _prize_money(sheet).alias("amount"),
            )
        )
    return (
        union_batches(sheet_dfs)
        .groupBy("sheet", "year")
        .agg(
            count("*").alias("row_count"),
            count_if("incomplete").alias("incomplete_rows"),
            count_distinct("user_id").alias("users"),
            total("amount").alias("amount"),
        )
    )


def _prize_money(sheet: str) -> Column:
    if sheet == "payouts":
        return when(
            is_prize_row(), sum(coalesce_zero(scenario) for scenario in SCENARIOS)
        )
    return col("payout")
