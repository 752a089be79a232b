"""Streaming aggregates of waiver claims and free-agent moves: trending players and team sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    desc,
    lit,
    pmod,
    row_number,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from rosterlake.functions.buckets import id_bucket, time_bucket
from rosterlake.functions.nested import first_element
from rosterlake.operators.keys import TEAM_KEY
from rosterlake.operators.transactions import (
    MOVE_TYPES,
    added_players,
    filter_completed,
    filter_by_type,
)
from rosterlake.sources.bucketed import BucketedTable
from rosterlake.sources.warehouse import IdempotencyToken, Warehouse
from rosterlake.streaming.runner import Cadence, start_stream

ADD_COUNTS_TABLE = "add_counts"
TRENDING_TABLE = "trending_adds"
SESSIONS_TABLE = "move_sessions"

_TREND_KEY = ["window_start", "player_id"]


def maintain_trending_adds(
    transactions: DataFrame,
    warehouse: Warehouse,
    places: int = 10,
    cadence: Cadence = Cadence(),
) -> StreamingQuery:
    """Maintain `trending_adds`: the most-added players per 48-hour window from each UTC midnight."""
    adds = (
        added_players(filter_completed(filter_by_type(transactions, *MOVE_TYPES)))
        .select(
            window("created", "48 hours", "24 hours"), "player_id", "transaction_id"
        )
        .select(
            col("window.start").alias("window_start"), "player_id", "transaction_id"
        )
    )
    rank_window = Window.partitionBy("window_start").orderBy(desc("adds"), "player_id")
    rank = row_number().over(rank_window).alias("place")
    add_counts, trending = (
        BucketedTable(warehouse, name, time_bucket("window_start"))
        for name in (ADD_COUNTS_TABLE, TRENDING_TABLE)
    )

    def apply_batch(new_adds: DataFrame, token: IdempotencyToken) -> None:
        updated_keys = new_adds.select(_TREND_KEY).distinct()
        counts = new_adds.select(*_TREND_KEY, lit(1).alias("adds"))
        if add_counts.exists():
            counts = counts.unionByName(add_counts.read(updated_keys))
        totals = counts.groupBy(_TREND_KEY).agg(F.sum("adds").alias("adds"))
        add_counts.merge(totals, updated_keys, token)

        windows = new_adds.select("window_start").distinct()
        ranked = add_counts.read(windows).select(
            "window_start", rank, "player_id", "adds"
        )
        trending.merge(ranked.filter(col("place") <= places), windows, token)

    tables = [ADD_COUNTS_TABLE, TRENDING_TABLE]
    return start_stream(
        _deduplicate_stream(adds), apply_batch, warehouse, tables, cadence
    )


def maintain_move_sessions(
    transactions: DataFrame,
    warehouse: Warehouse,
    idle: timedelta = timedelta(minutes=30),
    cadence: Cadence = Cadence(),
) -> StreamingQuery:
    """Maintain `move_sessions`: sessionize each team's moves, splitting on gaps longer than `idle`.

    Spark's session windows need a watermark to emit changes, and a late move must still be able to
    merge two sessions. New moves are therefore merged into their teams' stored sessions instead.
    """
    gap_micros = idle // timedelta(microseconds=1)
    sessions = BucketedTable(warehouse, SESSIONS_TABLE, id_bucket("league_id"))
    all_moves = (
        filter_by_type(transactions, *MOVE_TYPES)
        .withColumn("roster_id", first_element("roster_ids"))
        .select(*TEAM_KEY, "transaction_id", "created")
        .dropna(subset="roster_id")
    )

    def apply_batch(moves: DataFrame, token: IdempotencyToken) -> None:
        teams = moves.select(TEAM_KEY).distinct()
        spans = _preaggregate_moves(moves, gap_micros)
        if sessions.exists():
            spans = spans.unionByName(sessions.read(teams))
        sessions.merge(_merge_spans_into_sessions(spans, gap_micros), teams, token)

    return start_stream(
        _deduplicate_stream(all_moves),
        apply_batch,
        warehouse,
        [SESSIONS_TABLE],
        cadence,
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike streaming `dropDuplicates`, an aggregation combines duplicates before the shuffle. The
    current timestamp is fixed per batch, even on replay, so it identifies the batch.
    """
    return (
        df.withColumn("seen_at", current_timestamp())
        .groupBy(df.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _preaggregate_moves(moves: DataFrame, gap_micros: int) -> DataFrame:
    """Aggregate each team's moves into tumbling windows the length of the session gap.

    Moves in one window always share a session. Pre-aggregating them bounds a team's row count by
    the length of the season, regardless of how many moves it makes.
    """
    micros = unix_micros("created")
    return (
        moves.groupBy(
            *TEAM_KEY, (micros - pmod(micros, max(gap_micros, 1))).alias("tick")
        )
        .agg(
            F.min("created").alias("first_move"),
            F.max("created").alias("last_move"),
            count("*").alias("moves"),
        )
        .drop("tick")
    )


def _merge_spans_into_sessions(spans: DataFrame, gap_micros: int) -> DataFrame:
    team_window = Window.partitionBy(TEAM_KEY).orderBy("first_move")
    previous_end = F.max("last_move").over(
        team_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        unix_micros("first_move") - unix_micros(previous_end) <= gap_micros
    )
    return (
        spans.withColumn("opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session", F.sum("opens").over(team_window))
        .groupBy(*TEAM_KEY, "session")
        .agg(
            F.min("first_move").alias("first_move"),
            F.max("last_move").alias("last_move"),
            F.sum("moves").alias("moves"),
        )
        .drop("session")
    )
