"""Flatten the transaction feed into tables of roster moves and trade legs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    col,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    struct,
    transform,
    when,
)

from rosterlake.functions.nested import (
    element_count,
    first_element,
    first_map_key,
    first_map_value,
)
from rosterlake.operators.keys import TRANSACTION_KEY
from rosterlake.operators.membership import in_horizon

MOVE_TYPES = ("waiver", "free_agent")


def filter_to_horizon(transactions: DataFrame, horizon: DataFrame) -> DataFrame:
    """Filter transactions to horizon weeks, keep all columns, and add `season` and `bids_count`."""
    leagues = horizon.select("league_id", "season", "bids_count", "end_week")
    return transactions.join(leagues, "league_id").filter(in_horizon()).drop("end_week")


def filter_by_type(transactions: DataFrame, *types: str) -> DataFrame:
    """Return transactions whose type exactly matches one of `types`."""
    return transactions.filter(col("type").isin(*types))


def filter_completed(transactions: DataFrame) -> DataFrame:
    """Return completed transactions, excluding failed and pending ones."""
    return transactions.filter(col("status") == "complete")


def summarize_transactions(transactions: DataFrame) -> DataFrame:
    """Summarize each transaction, replacing its arrays and maps with element counts."""
    return transactions.select(
        "transaction_id",
        "league_id",
        "season",
        "week",
        "type",
        "status",
        "created",
        element_count("roster_ids").alias("roster_count"),
        element_count("adds").alias("add_count"),
        element_count("drops").alias("drop_count"),
        element_count("waiver_budget").alias("budget_count"),
    )


def with_move_fields(transactions: DataFrame) -> DataFrame:
    """Extract the bid and the first roster, add, drop and note into scalar columns.

    These are much cheaper to shuffle than the nested source columns.
    """
    return transactions.withColumns(
        {
            "bid": col("settings.waiver_bid"),
            "roster_id": first_element("roster_ids"),
            "player_add": first_map_key("adds"),
            "player_drop": first_map_key("drops"),
            "notes": first_map_value("metadata"),
        }
    )


def free_agent_moves(transactions: DataFrame) -> DataFrame:
    """Select waiver claims and free-agent moves of any status from `with_move_fields` output.

    `bid` is null unless the league settles waivers by bidding.
    """
    return filter_by_type(transactions, *MOVE_TYPES).select(
        "league_id",
        "season",
        "type",
        "week",
        "transaction_id",
        "status",
        when(col("bids_count"), col("bid")).alias("bid"),
        "roster_id",
        "player_add",
        "player_drop",
        "notes",
    )


def prune_non_trade_fields(fetches: DataFrame) -> DataFrame:
    """Null out all columns of non-trade rows except the transaction key and `fetched_at`.

    These are kept so a later non-trade fetch can still supersede a trade during deduplication.
    """
    is_trade = col("type") == "trade"
    payload_columns = [
        name for name in fetches.columns if name not in (*TRANSACTION_KEY, "fetched_at")
    ]
    return fetches.withColumns(
        {name: when(is_trade, col(name)) for name in payload_columns}
    )


def trade_legs(transactions: DataFrame) -> DataFrame:
    """Explode trades into one row per transfer, with the sending and receiving rosters.

    A player must appear in both `adds` and `drops` to produce a row. Rows with a null `player_id`
    are waiver budget transfers, included only for leagues that use bidding.
    """
    adds = col("adds")
    drops = col("drops")
    null_col = lit(None)
    player_transfers = transform(
        array_intersect(map_keys(adds), map_keys(drops)),
        lambda player_id: _build_leg(
            player_id, adds[player_id], null_col, drops[player_id]
        ),
    )
    budget_transfers = transform(
        when(col("bids_count"), array_compact("waiver_budget")),
        lambda transfer: _build_leg(
            null_col, transfer["receiver"], transfer["amount"], transfer["sender"]
        ),
    )
    legs = flatten(array_compact(array(player_transfers, budget_transfers)))
    return filter_by_type(transactions, "trade").select(
        "league_id", "season", "transaction_id", "week", inline(legs)
    )


def _build_leg(
    player_id: Column, receiver: Column, amount: Column, sender: Column
) -> Column:
    return struct(
        player_id.cast("string").alias("player_id"),
        receiver.alias("roster_id_to"),
        amount.cast("int").alias("waiver_amount"),
        sender.alias("roster_id_from"),
    )


def player_legs(trades: DataFrame) -> DataFrame:
    """Return the trade legs that transfer a player."""
    return trades.filter(isnotnull("player_id")).drop("waiver_amount")


def budget_legs(trades: DataFrame) -> DataFrame:
    """Return the trade legs that transfer waiver budget."""
    return trades.filter(isnull("player_id")).drop("player_id")


def added_players(transactions: DataFrame) -> DataFrame:
    """Explode `adds` into one row per `player_id` and acquiring `roster_id`."""
    return transactions.select("*", explode("adds").alias("player_id", "roster_id"))
