"""Calculate each manager's historical profit and profit under three proposed payout scenarios.

Every scenario raises the buy-in and pays the top three from a new payout schedule:

1. the whole pot goes to the top three;
2. each week's top score also wins a prize;
3. the consolation winner also gets the buy-in refunded.

Inputs are aggregated to one row per manager before joining, so an account that plays in many
leagues does not skew the joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    least,
    lit,
    posexplode,
    when,
)

from rosterlake.functions.amounts import (
    Amount,
    money_literal,
    safe_divide,
    total,
    sum_where,
)
from rosterlake.functions.text import blank_cells_to_null
from rosterlake.operators.joins import join_zero_fill, union_batches
from rosterlake.operators.ordering import with_comparison_counts

SCENARIOS = ("scenario_1", "scenario_2", "scenario_3")
PROFIT_COLUMNS = ("hist_profit", *[f"{scenario}_profit" for scenario in SCENARIOS])
PAID_PLACEMENTS = (1, 2, 3)

# On the podium sheet this is the winner of the consolation bracket, not the team that came fourth.
CONSOLATION_PLACEMENT = 4

_USER_KEY = ["user_id"]


@dataclass(frozen=True)
class PrizeRules:
    """Historical and proposed buy-ins, bonus amounts, and the first year of payouts to include."""

    buy_in: Amount = 35
    new_buy_in: Amount = 50
    weekly_prize: Amount = 10
    refund: Amount = 50
    first_year: int = 2019


def buy_ins(members: DataFrame, buy_in: Amount) -> DataFrame:
    """Return each member's total buy-in, charged once per league even if they had no roster."""
    season_counts = members.groupBy("user_id").agg(
        count_distinct("league_id").alias("seasons")
    )
    return season_counts.withColumn(
        "total_buy_in", col("seasons") * money_literal(buy_in)
    )


def filter_valid_placements(podium: DataFrame, first_year: int) -> DataFrame:
    """Return podium rows from `first_year` onward that have no null or blank values."""
    return blank_cells_to_null(podium).dropna("any").filter(col("year") >= first_year)


def filter_paid_placements(podium: DataFrame, first_year: int) -> DataFrame:
    """Return valid podium rows with a positive payout."""
    return filter_valid_placements(podium, first_year).filter(_is_paid())


def _is_paid() -> Column:
    return col("payout") > 0


def payout_by_user(podium: DataFrame, first_year: int) -> DataFrame:
    """Sum historical payouts per manager."""
    return (
        filter_paid_placements(podium, first_year)
        .groupBy(_USER_KEY)
        .agg(F.sum("payout").alias("payout"))
    )


def consolation_wins(podium: DataFrame, rules: PrizeRules) -> DataFrame:
    """Count each manager's consolation bracket wins and calculate the resulting `refund`."""
    return (
        filter_valid_placements(podium, rules.first_year)
        .filter(col("placement") == CONSOLATION_PLACEMENT)
        .groupBy(_USER_KEY)
        .agg(count("*").alias("consolation_wins"))
        .withColumn("refund", col("consolation_wins") * money_literal(rules.refund))
    )


def is_prize_row() -> Column:
    """Return a predicate matching the payout sheet's paid placements, excluding footer rows."""
    return col("placement").isin(*map(str, PAID_PLACEMENTS))


def payout_schedule(payouts: DataFrame) -> DataFrame:
    """Aggregate the proposed payouts to at most one row per paid placement."""
    return (
        payouts.filter(is_prize_row())
        .groupBy(col("placement").try_cast("int").alias("placement"))
        .agg(*[total(scenario).alias(scenario) for scenario in SCENARIOS])
    )


def with_proposed_prizes(
    placements: DataFrame, payouts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each scenario's payout on placement. The broadcast schedule has at most three rows."""
    return placements.join(broadcast(payout_schedule(payouts)), "placement", how)


def scenario_payouts(
    podium: DataFrame, payouts: DataFrame, first_year: int
) -> DataFrame:
    """Sum the proposed payouts for each manager's paid placements, one column per scenario."""
    return (
        with_proposed_prizes(filter_paid_placements(podium, first_year), payouts)
        .groupBy(_USER_KEY)
        .agg(*[F.sum(scenario).alias(scenario) for scenario in SCENARIOS])
    )


def historical_profit(
    members: DataFrame, podium: DataFrame, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Return each member's historical payouts minus buy-ins, sorted by ascending profit."""
    user_buy_ins = buy_ins(members, rules.buy_in)
    user_payouts = payout_by_user(podium, rules.first_year)
    profits = join_zero_fill(user_buy_ins, user_payouts, _USER_KEY).withColumn(
        "profit", col("payout") - col("total_buy_in")
    )
    return (
        with_comparison_counts(profits, [], "profit")
        .select(*profits.columns, (col("lower") + 1).alias("profit_rank"))
        .orderBy("profit", "user_id")
    )


def podium_profit(
    members: DataFrame,
    podium: DataFrame,
    payouts: DataFrame,
    rules: PrizeRules = PrizeRules(),
    payout_column: str = "scenario_1",
) -> DataFrame:
    """Return each member's profit if only the top three were paid, using `payout_column`."""
    spend = buy_ins(members, rules.new_buy_in).withColumnRenamed(
        "total_buy_in", "spend"
    )
    winnings = scenario_payouts(podium, payouts, rules.first_year).select(
        "user_id", col(payout_column).alias("winnings")
    )
    return join_zero_fill(spend, winnings, _USER_KEY).withColumn(
        "profit", col("winnings") - col("spend")
    )


def weekly_bonus_profit(
    members: DataFrame,
    podium: DataFrame,
    payouts: DataFrame,
    weekly_wins: DataFrame,
    rules: PrizeRules = PrizeRules(),
    require_weekly_win: bool = False,
) -> DataFrame:
    """Return scenario 2 profit. `require_weekly_win` excludes members with no weekly wins."""
    weekly_payout = col("weekly_wins") * money_literal(rules.weekly_prize)
    bonuses = weekly_wins.withColumn("weekly_profit", weekly_payout)
    base_profits = podium_profit(members, podium, payouts, rules, "scenario_2")
    profits = _with_bonus(base_profits, bonuses, "weekly_profit")
    return profits.filter(col("weekly_wins") > 0) if require_weekly_win else profits


def consolation_profit(
    members: DataFrame,
    podium: DataFrame,
    payouts: DataFrame,
    rules: PrizeRules = PrizeRules(),
    payout_column: str = "scenario_3",
) -> DataFrame:
    """Return profit under `payout_column` (scenario 3 by default) plus consolation refunds."""
    base_profits = podium_profit(members, podium, payouts, rules, payout_column)
    return _with_bonus(base_profits, consolation_wins(podium, rules), "refund")


def _with_bonus(profits: DataFrame, bonuses: DataFrame, bonus_column: str) -> DataFrame:
    joined = join_zero_fill(
        profits.withColumnRenamed("profit", "base_profit"), bonuses, _USER_KEY
    )
    return joined.withColumn("profit", col("base_profit") + col(bonus_column)).drop(
        "base_profit"
    )


def manager_accounts(
    members: DataFrame,
    podium: DataFrame,
    payouts: DataFrame,
    weekly_wins: DataFrame,
    rules: PrizeRules = PrizeRules(),
) -> DataFrame:
    """Return each member's buy-ins and historical and proposed winnings, defaulting to 0."""
    accounts = buy_ins(members, rules.buy_in)
    for user_totals in (_aggregate_podium_totals(podium, payouts, rules), weekly_wins):
        accounts = join_zero_fill(accounts, user_totals, _USER_KEY)
    return accounts


def _aggregate_podium_totals(
    podium: DataFrame, payouts: DataFrame, rules: PrizeRules
) -> DataFrame:
    """Compute `payout_by_user`, `scenario_payouts` and `consolation_wins` in one podium scan."""
    consolation_win_count = count_if(col("placement") == CONSOLATION_PLACEMENT)
    return (
        with_proposed_prizes(
            filter_valid_placements(podium, rules.first_year), payouts, "left"
        )
        .groupBy(_USER_KEY)
        .agg(
            *[
                sum_where(_is_paid(), name).alias(name)
                for name in ("payout", *SCENARIOS)
            ],
            consolation_win_count.alias("consolation_wins"),
            (consolation_win_count * money_literal(rules.refund)).alias("refund"),
        )
    )


def scenario_comparison(
    members: DataFrame,
    podium: DataFrame,
    payouts: DataFrame,
    weekly_wins: DataFrame,
    rules: PrizeRules = PrizeRules(),
) -> DataFrame:
    """Return each member's historical lifetime profit alongside their profit in each scenario."""
    accounts = manager_accounts(members, podium, payouts, weekly_wins, rules)
    spend = col("seasons") * money_literal(rules.new_buy_in)
    profit_exprs = (
        col("payout") - col("total_buy_in"),
        col("scenario_1") - spend,
        col("scenario_2")
        - spend
        + col("weekly_wins") * money_literal(rules.weekly_prize),
        col("scenario_3") - spend + col("refund"),
    )
    return accounts.select("user_id", *profit_exprs).toDF("user_id", *PROFIT_COLUMNS)


def scenario_summary(comparison: DataFrame) -> DataFrame:
    """Summarize each scenario with profit statistics and counts of managers better or worse off."""
    profit = col("profit")
    baseline_profit = col("recorded")
    return (
        comparison.withColumn("recorded", col("hist_profit"))
        .unpivot("recorded", list(PROFIT_COLUMNS), "scenario", "profit")
        .groupBy("scenario")
        .agg(
            count("*").alias("managers"),
            count_if(profit > 0).alias("in_profit"),
            count_if(profit > baseline_profit).alias("better_off"),
            count_if(profit < baseline_profit).alias("worse_off"),
            safe_divide(F.sum(profit), count("*")).alias("mean_profit"),
            F.min(profit).alias("worst_profit"),
            F.max(profit).alias("best_profit"),
        )
    )


def profit_histogram(
    comparison: DataFrame,
    columns: Sequence[str] = PROFIT_COLUMNS,
    min_profit: int = -200,
    max_profit: int = 375,
    width: int = 25,
) -> DataFrame:
    """Count managers per profit bin for each column, including empty bins.

    Bins are [start, end), except the last, which includes its end. Out-of-range profits are dropped.
    """
    if width <= 0 or max_profit <= min_profit or (max_profit - min_profit) % width:
        raise ValueError("the range must divide into whole bands")
    profit = col("profit")
    offset = least(floor(profit).cast("bigint"), lit(max_profit - 1)) - min_profit
    binned_profits = (
        comparison.unpivot([], list(columns), "scenario", "profit")
        .filter(profit.between(min_profit, max_profit))
        .select(
            "scenario",
            (min_profit + offset - offset % width).cast("int").alias("bin_start"),
            lit(1).alias("users"),
        )
    )
    all_bins = comparison.sparkSession.range(min_profit, max_profit, width, 1).select(
        explode(lit(list(columns))).alias("scenario"),
        col("id").cast("int").alias("bin_start"),
    )
    return (
        union_batches([binned_profits, all_bins])
        .groupBy("scenario", "bin_start", (col("bin_start") + width).alias("bin_end"))
        .agg(total("users").alias("users"))
    )


def profit_by_year(
    members: DataFrame, podium: DataFrame, rules: PrizeRules = PrizeRules()
) -> DataFrame:
    """Return each member's profit and running balance for every year they played or were paid."""
    league_counts = members.groupBy("user_id", col("season").alias("year")).agg(
        count_distinct("league_id").alias("leagues")
    )
    user_payouts = filter_paid_placements(podium, rules.first_year).select(
        "user_id", "year", "payout"
    )
    user_window = Window.partitionBy("user_id")
    return (
        union_batches([league_counts, user_payouts])
        .groupBy("user_id", "year")
        .agg(total("leagues").alias("leagues"), total("payout").alias("payout"))
        .withColumn("is_member", F.sum("leagues").over(user_window) > 0)
        .filter(col("is_member") & col("year").isNotNull())
        .withColumn(
            "profit", col("payout") - col("leagues") * money_literal(rules.buy_in)
        )
        .withColumn("balance", F.sum("profit").over(user_window.orderBy("year")))
        .drop("is_member")
    )


def finishes_with_wins(league_wins: DataFrame, standings: DataFrame) -> DataFrame:
    """Return each distinct finish in the standings with its row count (`listed`) and `weekly_wins`."""
    manager_key = ["league_id", "user_id"]
    finishes = (
        blank_cells_to_null(standings.select("placement", *manager_key))
        .dropna(subset="placement")
        .groupBy("placement", *manager_key)
        .agg(count("*").alias("listed"))
    )
    return join_zero_fill(finishes, league_wins, manager_key)


def weekly_value_by_placement(
    league_wins: DataFrame,
    standings: DataFrame,
    rules: PrizeRules = PrizeRules(),
    seasons: int | None = None,
) -> DataFrame:
    """Aggregate the proposed weekly prize payouts by final placement.

    The average divides by `seasons` if given, otherwise by the number of leagues with that placement.
    """
    total_wins = total(col("weekly_wins") * col("listed"))
    payout = total_wins * money_literal(rules.weekly_prize)
    league_count = count_distinct("league_id")
    return (
        finishes_with_wins(league_wins, standings)
        .groupBy("placement")
        .agg(
            total_wins.alias("weekly_wins"),
            payout.alias("weekly_payout"),
            league_count.alias("leagues"),
            safe_divide(
                payout, league_count if seasons is None else lit(seasons)
            ).alias("avg_final_payout"),
        )
    )


def pot_balance(
    league_wins: DataFrame,
    standings: DataFrame,
    payouts: DataFrame,
    rules: PrizeRules = PrizeRules(),
) -> DataFrame:
    """Return each finished league's surplus per scenario: new buy-ins minus prizes and bonuses."""
    placements = (
        standings.dropna(subset=["league_id", "placement"])
        .groupBy("league_id", "placement")
        .agg(bool_or(col("playoff") == 0).alias("has_consolation"))
    )
    league_totals = (
        with_proposed_prizes(placements, payouts, "left")
        .groupBy("league_id")
        .agg(
            count("*").alias("teams"),
            bool_or("has_consolation").alias("has_consolation"),
            *[total(scenario).alias(scenario) for scenario in SCENARIOS],
        )
    )
    win_counts = league_wins.groupBy("league_id").agg(
        F.sum("weekly_wins").alias("weekly_wins")
    )
    bonuses: list[Column] = [
        money_literal(0),
        col("weekly_wins") * money_literal(rules.weekly_prize),
        when(col("has_consolation"), money_literal(rules.refund)).otherwise(
            money_literal(0)
        ),
    ]
    pot = col("teams") * money_literal(rules.new_buy_in)
    bonus = array(*bonuses)[col("index")]
    return (
        join_zero_fill(league_totals, win_counts, ["league_id"])
        .select("*", posexplode(array(*SCENARIOS)).alias("index", "prizes"))
        .select(
            "league_id",
            (col("index") + 1).alias("scenario"),
            "teams",
            pot.alias("pot"),
            "prizes",
            bonus.alias("bonus"),
            (pot - col("prizes") - bonus).alias("surplus"),
        )
    )
