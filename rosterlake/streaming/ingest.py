"""Streaming upserts into the results, moves and trades tables.

These streams are stateless. A ledger table tracks each record's key and fetch time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from rosterlake.functions.amounts import total, sum_where
from rosterlake.functions.buckets import BUCKET, id_bucket
from rosterlake.jobs.ledger import LINEUP_LEDGER, TRANSACTION_LEDGER
from rosterlake.operators.joins import union_batches
from rosterlake.operators.keys import TEAM_WEEK_KEY, LEAGUE_WEEK_KEY, TRANSACTION_KEY
from rosterlake.operators.lineups import player_results, with_owner
from rosterlake.operators.transactions import (
    free_agent_moves,
    filter_to_horizon,
    trade_legs,
    with_move_fields,
)
from rosterlake.session import run_concurrently
from rosterlake.sources.warehouse import IdempotencyToken, Warehouse
from rosterlake.streaming.runner import Cadence, start_stream

RESULTS_TABLE = "results"
MOVES_TABLE = "free_agent_transactions"
TRADES_TABLE = "trades_transactions"


def ingest_results(
    matchups: DataFrame,
    teams: DataFrame,
    warehouse: Warehouse,
    cadence: Cadence = Cadence(),
) -> StreamingQuery:
    """Upsert into `results`. A lineup's latest fetch, even if empty, replaces all its rows."""

    def apply_batch(batch_df: DataFrame, token: IdempotencyToken) -> None:
        with LINEUP_LEDGER.admit(
            with_owner(batch_df, teams), warehouse, token
        ) as lineups:
            keys = lineups.select("season", *TEAM_WEEK_KEY)
            warehouse.merge(
                RESULTS_TABLE, player_results(lineups), keys, ["season"], token
            )

    return start_stream(
        matchups, apply_batch, warehouse, [LINEUP_LEDGER.table, RESULTS_TABLE], cadence
    )


def ingest_transactions(
    transactions: DataFrame,
    horizon: DataFrame,
    warehouse: Warehouse,
    cadence: Cadence = Cadence(),
) -> StreamingQuery:
    """Upsert moves and trades. A transaction's latest version replaces its rows in both tables."""

    def apply_batch(batch_df: DataFrame, token: IdempotencyToken) -> None:
        with_season = batch_df.join(
            horizon.select("league_id", "season"), "league_id", "left"
        )
        bucketed = with_season.withColumn(BUCKET, id_bucket("transaction_id"))
        with TRANSACTION_LEDGER.admit(bucketed, warehouse, token) as updates:
            seasons = array_compact(array_distinct(array("season", "stored_season")))
            keys = updates.select(explode(seasons).alias("season"), *TRANSACTION_KEY)
            in_horizon = filter_to_horizon(updates.drop("season"), horizon)
            moves = free_agent_moves(with_move_fields(in_horizon))
            outputs = {MOVES_TABLE: moves, TRADES_TABLE: trade_legs(in_horizon)}.items()
            merges = [
                partial(warehouse.merge, *output, keys, ["season"], token)
                for output in outputs
            ]
            run_concurrently(warehouse.spark, merges)

    tables = [TRANSACTION_LEDGER.table, MOVES_TABLE, TRADES_TABLE]
    return start_stream(transactions, apply_batch, warehouse, tables, cadence)


def summarize_ingested_results(warehouse: Warehouse) -> DataFrame:
    """Summarize the stored results per league week, for monitoring ingestion."""
    is_starter = col("is_starter")
    return (
        warehouse.read(RESULTS_TABLE)
        .groupBy(LEAGUE_WEEK_KEY)
        .agg(
            count_distinct("roster_id").alias("rosters"),
            count("*").alias("row_count"),
            count_if(is_starter).alias("starters"),
            sum_where(is_starter, "points").alias("starter_points"),
        )
    )


def summarize_ingested_transactions(warehouse: Warehouse) -> DataFrame:
    """Summarize the move and trade tables per league week, including pending row counts."""
    combined = union_batches(
        warehouse.read(table).withColumns(
            {"table_name": lit(table), "amount": col(amount_col)}
        )
        for table, amount_col in ((MOVES_TABLE, "bid"), (TRADES_TABLE, "waiver_amount"))
    )
    return combined.groupBy("table_name", *LEAGUE_WEEK_KEY).agg(
        count_distinct("transaction_id").alias("transactions"),
        count("*").alias("row_count"),
        total("amount").alias("amount"),
        count_if(col("status") == "pending").alias("pending"),
    )
