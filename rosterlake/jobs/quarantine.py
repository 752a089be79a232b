"""Split raw records into an accepted table and a quarantine table that retains their payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, size

from rosterlake.operators import quality
from rosterlake.operators.fetches import latest_fetch
from rosterlake.operators.keys import TEAM_WEEK_KEY, LEAGUE_WEEK_KEY, TRANSACTION_KEY
from rosterlake.operators.membership import parse_league_settings
from rosterlake.session import cached
from rosterlake.sources.feeds import Feeds
from rosterlake.sources.warehouse import Warehouse


def quarantine_matchups(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Write `matchups_accepted` and `matchups_quarantine`.

    Return one row per quarantined record and reason.
    """
    validated = quality.with_lineup_quarantine_reasons(
        latest_fetch(feeds["matchups"], TEAM_WEEK_KEY),
        feeds["leagues"],
        feeds["league_users"],
        feeds["rosters"],
    )
    return _quarantine_invalid_rows(validated, warehouse, "matchups", TEAM_WEEK_KEY)


def quarantine_transactions(feeds: Feeds, warehouse: Warehouse) -> DataFrame:
    """Write `transactions_accepted` and `transactions_quarantine`.

    Return one row per quarantined record and reason.
    """
    validated = quality.with_transaction_quarantine_reasons(
        latest_fetch(feeds["league_transactions"], TRANSACTION_KEY),
        parse_league_settings(feeds["leagues"]),
    )
    return _quarantine_invalid_rows(
        validated, warehouse, "transactions", [*TRANSACTION_KEY, *LEAGUE_WEEK_KEY]
    )


def _quarantine_invalid_rows(
    validated: DataFrame,
    warehouse: Warehouse,
    table_prefix: str,
    key_cols: Sequence[str],
) -> DataFrame:
    is_valid = size("reasons") == 0
    with cached(validated):
        warehouse.replace(
            f"{table_prefix}_accepted", validated.filter(is_valid).drop("reasons")
        )
        warehouse.replace(f"{table_prefix}_quarantine", validated.filter(~is_valid))
    quarantined = warehouse.read(f"{table_prefix}_quarantine")
    return quarantined.select(*key_cols, explode("reasons").alias("reason"))
