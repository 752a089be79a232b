"""Load the player catalog and maintain its change history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, unix_micros

from rosterlake.operators import players
from rosterlake.session import cached
from rosterlake.sources.warehouse import IdempotencyToken, Warehouse

PLAYERS_TABLE = "players"
QUARANTINE_TABLE = "players_quarantine"
HISTORY_TABLE = "player_history"

PREVIEW_ROWS = 100

_HISTORY_WRITER = "snapshots"


def load_catalog(
    docs: DataFrame,
    warehouse: Warehouse,
    extra_columns: Mapping[str, str] | None = None,
) -> None:
    """Overwrite `players` with the latest snapshot, and quarantine invalid entries as raw text."""
    with cached(players.parse_entries(players.get_latest_snapshot(docs))) as entries:
        warehouse.replace(QUARANTINE_TABLE, players.filter_invalid_entries(entries))
        warehouse.replace(PLAYERS_TABLE, players.players_table(entries, extra_columns))


def preview_players(catalog: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to `limit` players (capped at 100), ordered by id for a deterministic preview."""
    return catalog.orderBy("player_id").limit(min(limit, PREVIEW_ROWS))


def merge_history(docs: DataFrame, warehouse: Warehouse) -> None:
    """Merge snapshots newer than the high-water mark into `player_history`."""
    snapshot_micros = unix_micros("fetched_at")
    high_water_mark = warehouse.last_step(HISTORY_TABLE, _HISTORY_WRITER)
    if high_water_mark is not None:
        docs = docs.filter(snapshot_micros > high_water_mark)
    latest_micros = docs.agg(F.max(snapshot_micros)).first()[0]
    token = (
        None
        if latest_micros is None
        else IdempotencyToken(_HISTORY_WRITER, latest_micros)
    )

    if not warehouse.exists(HISTORY_TABLE):
        warehouse.append(HISTORY_TABLE, players.attribute_periods(docs), mark=token)
    elif token is not None:
        open_periods = warehouse.read(HISTORY_TABLE).filter(isnull("valid_to"))
        periods = players.attribute_periods(docs, open_periods)
        warehouse.merge(
            HISTORY_TABLE,
            periods,
            open_periods.select("player_id", "valid_from"),
            mark=token,
        )
