"""Base tables for all reports, derived lazily from the raw feeds."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from rosterlake.operators import (
    lineups,
    membership,
    players,
    playoffs,
    top_scores,
    transactions,
)
from rosterlake.operators.fetches import latest_fetch
from rosterlake.operators.keys import TEAM_WEEK_KEY, TRANSACTION_KEY
from rosterlake.session import materialize
from rosterlake.sources.feeds import Feeds
from rosterlake.sources.warehouse import Warehouse

# Maps each warehouse table to the `LeagueTables` attribute that it stores.
TABLE_ATTRIBUTES = {
    "users": "users",
    "matchup": "games",
    "results": "results",
    "trades_transactions": "trades",
    "free_agent_transactions": "moves",
    "players": "players",
}


class LeagueTables:
    """Derived tables for any number of leagues. A `league_id` identifies one league season."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    @staticmethod
    def open(spark: SparkSession, path: str) -> LeagueTables:
        """Open the tables in a directory containing either raw feeds or a loaded warehouse."""
        warehouse = Warehouse(spark, path)
        if TABLE_ATTRIBUTES.keys() & warehouse.tables():
            return StoredTables(warehouse)
        return LeagueTables(Feeds.open(spark, path))

    def rows_for(self, table_name: str) -> DataFrame:
        """Return the DataFrame that corresponds to a warehouse table."""
        return getattr(self, TABLE_ATTRIBUTES[table_name])

    @cached_property
    def settings(self) -> DataFrame:
        """One row per league."""
        return membership.parse_league_settings(self.feeds["leagues"])

    @cached_property
    def horizon(self) -> DataFrame:
        """One row per league that has weeks to load, with its `end_week`."""
        return membership.with_end_week(self.settings, self.feeds["season_state"])

    @cached_property
    def members(self) -> DataFrame:
        """One row per league and member."""
        return membership.members(self.feeds["league_users"], self.settings)

    @cached_property
    def users(self) -> DataFrame:
        """One row per member and owned roster. The roster is null for members who own none."""
        owners = membership.with_rosters(self.members, self.feeds["rosters"])
        return owners.select(membership.USER_COLUMNS)

    @cached_property
    def teams(self) -> DataFrame:
        """One row per owned roster of a league in `horizon`, with that league's columns."""
        members = membership.members(self.feeds["league_users"], self.horizon)
        owners = membership.with_rosters(members, self.feeds["rosters"])
        return owners.filter(col("roster_id").isNotNull())

    @cached_property
    def lineups(self) -> DataFrame:
        """The latest lineup per team and horizon week, with its players still nested."""
        (end_week,) = self.horizon.select("end_week").orderBy(
            desc("end_week")
        ).first() or (1,)
        matchups_in_range = self.feeds["matchups"].filter(
            col("week").between(1, end_week - 1)
        )
        return lineups.with_owner(
            lineups.current_lineups(matchups_in_range), self.teams
        )

    @cached_property
    def fetch_times(self) -> DataFrame:
        """The key and `fetched_at` of each row in `lineups`, without reading player columns."""
        latest = lineups.current_lineups(
            self.feeds["matchups"].select(*TEAM_WEEK_KEY, "fetched_at")
        )
        return lineups.with_owner(latest, self.teams)

    @cached_property
    def results(self) -> DataFrame:
        """One row per lineup and player."""
        return lineups.player_results(self.lineups)

    @cached_property
    def scored_fetches(self) -> DataFrame:
        """Total starter points for every fetched lineup, across all weeks and versions."""
        return lineups.score_lineups(self.feeds["matchups"])

    @cached_property
    def scores(self) -> DataFrame:
        """One row per team and horizon week in which it has a game."""
        latest = lineups.current_lineups(self.scored_fetches)
        owned_lineups = lineups.with_owner(latest, self.teams)
        return lineups.team_week_scores(owned_lineups)

    @cached_property
    def game_scores(self) -> DataFrame:
        """Like `scores`, but may omit teams without an opponent. For callers that ignore them."""
        return self.scores

    @cached_property
    def games(self) -> DataFrame:
        """One row per side of each game."""
        return lineups.pair_opponents(self.scores)

    @cached_property
    def contenders(self) -> DataFrame:
        """Candidate teams for each week's top score. This small result is materialized once."""
        return materialize(top_scores.contenders(self.game_scores))

    @cached_property
    def finished(self) -> DataFrame:
        """One row per league whose playoffs are over."""
        return playoffs.finished_leagues(self.settings, self.feeds["season_state"])

    @cached_property
    def placements(self) -> DataFrame:
        """One row per team in a finished league, ranked by game results including the playoffs."""
        rosters = self.feeds["rosters"]
        playoff_settings = self.feeds["playoff_settings"]
        return playoffs.final_placements(
            latest_fetch(self.scored_fetches, TEAM_WEEK_KEY),
            latest_fetch(self.feeds["playoff_matchups"], TEAM_WEEK_KEY),
            materialize(
                playoffs.finished_teams(
                    self.finished, rosters, self.users, playoff_settings
                )
            ),
        )

    @cached_property
    def transactions(self) -> DataFrame:
        """The latest version of each transaction in a horizon week, with its full payload."""
        return self._current_transactions(self.feeds["league_transactions"])

    def _current_transactions(self, fetches: DataFrame) -> DataFrame:
        return transactions.filter_to_horizon(
            latest_fetch(fetches, TRANSACTION_KEY), self.horizon
        )

    @cached_property
    def moves(self) -> DataFrame:
        """One row per waiver claim or free-agent move."""
        fetches = transactions.with_move_fields(self.feeds["league_transactions"])
        return transactions.free_agent_moves(self._current_transactions(fetches))

    @cached_property
    def trades(self) -> DataFrame:
        """One row per player or amount transferred in a trade."""
        fetches = transactions.prune_non_trade_fields(self.feeds["league_transactions"])
        return transactions.trade_legs(self._current_transactions(fetches))

    @cached_property
    def completed_trades(self) -> DataFrame:
        """The rows of `trades` that belong to completed trades."""
        return transactions.trade_legs(transactions.filter_completed(self.transactions))

    @cached_property
    def players(self) -> DataFrame:
        """One row per valid entry in the latest catalog snapshot."""
        latest_snapshot = players.get_latest_snapshot(self.feeds["player_docs"])
        return players.players_table(players.parse_entries(latest_snapshot))


class StoredTables(LeagueTables):
    """League tables read from a warehouse, which also supplies the prize sheets.

    If a manually maintained sheet is missing, the sheet derived from game results is used instead.
    Accessing a table that needs a raw feed absent from the warehouse raises `MissingTableError`.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(Feeds(self._stored))
        self.warehouse = warehouse
        for name in TABLE_ATTRIBUTES.keys() & warehouse.tables():
            setattr(self, TABLE_ATTRIBUTES[name], warehouse.read(name))

    def _stored(self, name: str) -> DataFrame:
        existing_tables = filter(self.warehouse.exists, (name, f"derived_{name}"))
        return self.warehouse.read(next(existing_tables, name))

    @cached_property
    def members(self) -> DataFrame:
        return self.users.drop("roster_id").distinct()

    @cached_property
    def scores(self) -> DataFrame:
        return lineups.scores_from_results(self.results)

    @cached_property
    def lineups(self) -> DataFrame:
        return lineups.lineups_from_results(self.results)

    @cached_property
    def game_scores(self) -> DataFrame:
        return lineups.team_week_scores(lineups.select_root_side(self.games)).distinct()
