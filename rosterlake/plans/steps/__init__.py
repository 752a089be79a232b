"""Intermediate datasets between the feeds and the reports, for tracing a metric to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.amounts import cast_decimals_to_double
from rosterlake.jobs import catalog
from rosterlake.league import LeagueTables
from rosterlake.operators import lineups, payouts, transactions
from rosterlake.operators.fetches import latest_fetch
from rosterlake.operators.keys import TEAM_WEEK_KEY
from rosterlake.operators.payouts import PrizeRules
from rosterlake.operators.top_scores import weekly_winners, wins_by_league, wins_by_user


def league_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's members before the join to rosters."""
    members = LeagueTables.open(spark, data_dir).members
    return members.select("league_id", "season", "user_id", "username")


def landed_player_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player points from the latest lineups, including weeks and rosters a load excludes."""
    latest_lineups = latest_fetch(
        LeagueTables.open(spark, data_dir).feeds["matchups"], TEAM_WEEK_KEY
    )
    player_points = lineups.explode_player_points(latest_lineups)
    return cast_decimals_to_double(
        player_points.select(*TEAM_WEEK_KEY, "matchup_id", "player_id", "points")
    )


def starter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starter results that count toward each team's score."""
    return cast_decimals_to_double(
        lineups.starts(LeagueTables.open(spark, data_dir).results)
    )


def owned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded lineup's total and owner, before filtering out byes and unnamed owners."""
    tables = LeagueTables.open(spark, data_dir)
    scores = lineups.with_owner(
        latest_fetch(tables.scored_fetches, TEAM_WEEK_KEY), tables.teams
    )
    return cast_decimals_to_double(
        scores.select(
            *TEAM_WEEK_KEY, "season", "user_id", "username", "matchup_id", "points"
        )
    )


def trade_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trade, including empty trades that have no legs."""
    trades = transactions.filter_by_type(
        LeagueTables.open(spark, data_dir).transactions, "trade"
    )
    return transactions.summarize_transactions(trades)


def trade_player_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade legs that transfer a player."""
    return transactions.player_legs(LeagueTables.open(spark, data_dir).trades)


def trade_budget_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade legs that transfer waiver budget."""
    return transactions.budget_legs(LeagueTables.open(spark, data_dir).trades)


def paid_placements(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Return the podium rows that count toward prize money."""
    podium = LeagueTables.open(spark, data_dir).feeds["podium"]
    return cast_decimals_to_double(
        payouts.filter_paid_placements(podium, rules.first_year)
    )


def payout_by_user(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Sum recorded prize money per podium ID, including IDs that match no member."""
    podium = LeagueTables.open(spark, data_dir).feeds["podium"]
    return cast_decimals_to_double(payouts.payout_by_user(podium, rules.first_year))


def repriced_placements(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Return each paid top-three finish with its payout under every scenario."""
    feeds = LeagueTables.open(spark, data_dir).feeds
    placements = payouts.filter_paid_placements(feeds["podium"], rules.first_year)
    return cast_decimals_to_double(
        payouts.with_proposed_prizes(placements, feeds["payouts"])
    )


def consolation_wins(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Return each manager's consolation bracket win count and the refunds it would earn."""
    podium = LeagueTables.open(spark, data_dir).feeds["podium"]
    return cast_decimals_to_double(payouts.consolation_wins(podium, rules))


def manager_accounts(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Return the inputs to each manager's profit: buy-ins, prizes, titles and weekly wins."""
    tables = LeagueTables.open(spark, data_dir)
    sheets = tables.feeds["podium"], tables.feeds["payouts"]
    wins = wins_by_user(weekly_winners(tables.contenders))
    return cast_decimals_to_double(
        payouts.manager_accounts(tables.members, *sheets, wins, rules)
    )


def finishes_with_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the final standings with each manager's weekly win count in that league."""
    tables = LeagueTables.open(spark, data_dir)
    wins = wins_by_league(weekly_winners(tables.contenders))
    return payouts.finishes_with_wins(wins, tables.feeds["standings"])


def players_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 players in the catalog, ordered by ID."""
    return catalog.preview_players(
        LeagueTables.open(spark, data_dir).players.drop("attributes")
    )
