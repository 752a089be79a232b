"""Queries on buy-ins, prize money and alternative payout scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.amounts import cast_decimals_to_double
from rosterlake.league import LeagueTables
from rosterlake.operators import payouts, playoffs
from rosterlake.operators.payouts import PrizeRules
from rosterlake.operators.top_scores import weekly_winners, wins_by_league, wins_by_user


def compare_scenarios(
    tables: LeagueTables, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Compute `scenario_comparison` from already opened tables, keeping exact decimals."""
    wins = wins_by_user(weekly_winners(tables.contenders))
    return payouts.scenario_comparison(*_get_profit_inputs(tables), wins, rules)


def compute_placement_values(
    tables: LeagueTables, rules: PrizeRules = PrizeRules(), seasons: int | None = None
) -> DataFrame:
    """Compute `weekly_value_by_placement` from already opened tables, keeping exact decimals."""
    wins = wins_by_league(weekly_winners(tables.contenders))
    return payouts.weekly_value_by_placement(
        wins, tables.feeds["standings"], rules, seasons
    )


def _get_profit_inputs(tables: LeagueTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables.members, tables.feeds["podium"], tables.feeds["payouts"]


def _to_profit_report(profits: DataFrame) -> DataFrame:
    return cast_decimals_to_double(profits.orderBy("profit", "user_id"))


def buy_ins(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Return each manager's season count and total buy-in cost."""
    return cast_decimals_to_double(
        payouts.buy_ins(LeagueTables.open(spark, data_dir).members, rules.buy_in)
    )


def historical_profit(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Return each manager's buy-ins, recorded prize money and profit, lowest profit first."""
    tables = LeagueTables.open(spark, data_dir)
    return cast_decimals_to_double(
        payouts.historical_profit(tables.members, tables.feeds["podium"], rules)
    )


def profit_by_year(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Return each manager's recorded profit by year, with a running total."""
    tables = LeagueTables.open(spark, data_dir)
    return cast_decimals_to_double(
        payouts.profit_by_year(tables.members, tables.feeds["podium"], rules)
    )


def scenario_payouts(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Compute each prize winner's payout for top-three finishes under each scenario."""
    feeds = LeagueTables.open(spark, data_dir).feeds
    return cast_decimals_to_double(
        payouts.scenario_payouts(feeds["podium"], feeds["payouts"], rules.first_year)
    )


def profit_podium(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Compute each manager's profit if a higher buy-in were paid out entirely to the top three."""
    tables = LeagueTables.open(spark, data_dir)
    return _to_profit_report(payouts.podium_profit(*_get_profit_inputs(tables), rules))


def profit_weekly_bonus(
    spark: SparkSession,
    data_dir: str,
    rules: PrizeRules = PrizeRules(),
    require_weekly_win: bool = False,
) -> DataFrame:
    """Compute each manager's profit if a higher buy-in also funded a weekly top-score bonus."""
    tables = LeagueTables.open(spark, data_dir)
    wins = wins_by_user(weekly_winners(tables.contenders))
    profits = payouts.weekly_bonus_profit(
        *_get_profit_inputs(tables), wins, rules, require_weekly_win
    )
    return _to_profit_report(profits)


def profit_consolation(
    spark: SparkSession,
    data_dir: str,
    rules: PrizeRules = PrizeRules(),
    payout_column: str = "scenario_3",
) -> DataFrame:
    """Compute each manager's profit if a higher buy-in were refunded to the consolation winner."""
    tables = LeagueTables.open(spark, data_dir)
    return _to_profit_report(
        payouts.consolation_profit(*_get_profit_inputs(tables), rules, payout_column)
    )


def scenario_comparison(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Compare each manager's recorded lifetime profit with the three payout scenarios."""
    return cast_decimals_to_double(
        compare_scenarios(LeagueTables.open(spark, data_dir), rules)
    )


def scenario_summary(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Count the managers who would be better or worse off under each payout scenario."""
    comparison = compare_scenarios(LeagueTables.open(spark, data_dir), rules)
    return cast_decimals_to_double(payouts.scenario_summary(comparison))


def profit_histogram(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Count managers per profit bin, for recorded payouts and for each scenario."""
    return payouts.profit_histogram(
        compare_scenarios(LeagueTables.open(spark, data_dir), rules)
    )


def weekly_value_by_placement(
    spark: SparkSession,
    data_dir: str,
    rules: PrizeRules = PrizeRules(),
    seasons: int | None = None,
) -> DataFrame:
    """Compute the average payout of a proposed weekly top-score prize by final placement."""
    return cast_decimals_to_double(
        compute_placement_values(LeagueTables.open(spark, data_dir), rules, seasons)
    )


def scenario_pot_balance(
    spark: SparkSession, data_dir: str, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Check whether each completed league's higher buy-ins would cover each scenario's payouts."""
    tables = LeagueTables.open(spark, data_dir)
    wins = wins_by_league(weekly_winners(tables.contenders))
    feeds = tables.feeds
    return cast_decimals_to_double(
        payouts.pot_balance(wins, feeds["standings"], feeds["payouts"], rules)
    )


def derived_podium(
    spark: SparkSession,
    data_dir: str,
    rules: PrizeRules = PrizeRules(),
    shares: tuple[int, ...] = playoffs.POT_SHARE_PERCENTAGES,
) -> DataFrame:
    """Derive the podium sheet from game results, with prizes as percentages of league buy-ins."""
    tables = LeagueTables.open(spark, data_dir)
    paid_placements = playoffs.with_prizes(
        tables.placements, tables.members, rules.buy_in, shares
    )
    return cast_decimals_to_double(playoffs.to_podium_sheet(paid_placements))
