"""Derive final placements from playoff games, replacing a manually maintained sheet.

Within a bracket, teams eliminated later rank higher, and ties between teams eliminated in the same
week are broken by their later losses. This ranks brackets with byes and placement games correctly
without knowing their structure. `decided_by` records how each placement was determined:

- `games`: bracket results alone;
- `seed`: regular-season seeding, for teams in no bracket or still tied after their games;
- `unknown`: games are missing, so the placement is provisional.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    floor,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from rosterlake.functions.amounts import (
    MONEY_TYPE,
    Amount,
    money_literal,
    coalesce_zero,
)
from rosterlake.functions.scoring import root_margin, root_wins
from rosterlake.operators.joins import join_zero_fill, prepare_for_skew_join
from rosterlake.operators.keys import TEAM_KEY
from rosterlake.operators.lineups import pair_opponents, select_root_side
from rosterlake.operators.membership import get_current_season_and_week
from rosterlake.operators.ordering import with_positions
from rosterlake.operators.payouts import CONSOLATION_PLACEMENT, PAID_PLACEMENTS
from rosterlake.operators.records import season_records, with_standings_positions
from rosterlake.session import materialize

WINNERS, CONSOLATION = "winners", "consolation"
# Percentage of a league's pot paid to first, second and third place.
POT_SHARE_PERCENTAGES = (60, 30, 10)

_BRACKET_KEY = ["league_id", "bracket"]
_NOT_ELIMINATED_WEEK = 2**31 - 1


def finished_leagues(settings: DataFrame, season_state: DataFrame) -> DataFrame:
    """Return leagues whose playoffs are over, including past seasons still marked `in_season`."""
    current_season, _ = get_current_season_and_week(season_state)
    status = col("league_status")
    is_past_season = col("season") < lit(current_season)
    is_finished = (status == "complete") | (is_past_season & (status == "in_season"))
    return settings.filter(is_finished & (col("playoff_week_start") > 1)).dropna(
        subset="season"
    )


def finished_teams(
    completed_leagues: DataFrame,
    rosters: DataFrame,
    users: DataFrame,
    playoff_settings: DataFrame,
) -> DataFrame:
    """Return every roster in the finished leagues, with its league's `playoff_teams` if set."""
    leagues = completed_leagues.select("league_id", "season", "playoff_week_start")
    return (
        rosters.select(TEAM_KEY)
        .distinct()
        .join(users.select(*TEAM_KEY, "user_id", "username"), TEAM_KEY, "left")
        .join(leagues.join(playoff_settings, "league_id", "left"), "league_id")
    )


def final_placements(
    scored_entries: DataFrame, playoff_entries: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return one row per team in `finished_teams`, with its seed and final placement.

    The better seed wins a tied game, and a game with a missing team or score has no result.
    `champion` and `consolation_winner` are set only when a bracket has exactly one unbeaten team.
    `playoff` is derived from the team's bracket, falling back to its seed and `playoff_teams`,
    and is null if neither determines it.
    """
    seeded_teams = materialize(_seed(teams, scored_entries))
    playoff_runs = materialize(_summarize_playoff_runs(playoff_entries, seeded_teams))
    is_settled = col("settled")
    bracket = col("bracket")
    won_bracket = coalesce(
        is_settled & (col("out_in") == _NOT_ELIMINATED_WEEK), lit(False)
    )
    runs_with_status = _with_bracket_status(playoff_runs)
    champions = runs_with_status.filter(won_bracket & (bracket == WINNERS)).select(
        "league_id", is_settled
    )
    made_playoffs = coalesce(
        bracket == WINNERS, ~col("has_champion"), col("seed") <= col("playoff_teams")
    )
    decided_by = (
        when(is_settled & ~col("level"), "games")
        .when(is_settled | (bracket.isNull() & ~made_playoffs), "seed")
        .otherwise("unknown")
    )
    outcome_columns = {
        "playoff": made_playoffs.cast("int"),
        "playoff_wins": coalesce_zero("playoff_wins"),
        "champion": won_bracket & (bracket == WINNERS),
        "consolation_winner": won_bracket & (bracket == CONSOLATION),
        "decided_by": decided_by,
    }
    team_outcomes = (
        seeded_teams.join(runs_with_status, TEAM_KEY, "left")
        .join(champions.toDF("league_id", "has_champion"), "league_id", "left")
        .withColumns(outcome_columns)
    )
    sort_order = [coalesce_zero("playoff").desc(), desc_nulls_last("lost_in"), "seed"]
    return with_positions(team_outcomes, ["league_id"], sort_order).select(
        "league_id",
        col("season").alias("year"),
        col("position").alias("placement"),
        "roster_id",
        "username",
        "user_id",
        "seed",
        *outcome_columns,
    )


def with_prizes(
    placements: DataFrame,
    members: DataFrame,
    buy_in: Amount,
    shares: Sequence[int] = POT_SHARE_PERCENTAGES,
) -> DataFrame:
    """Add each team's `payout`: its placement's percentage of the league's total buy-ins.

    Only completed brackets pay out. Payouts are rounded down to the cent so that their total
    never exceeds the pot.
    """
    if len(shares) != len(PAID_PLACEMENTS) or min(shares) < 0 or sum(shares) > 100:
        raise ValueError(
            "the three shares must not be negative, nor add up to over 100"
        )
    pots = members.groupBy("league_id").agg(
        (count("*") * money_literal(buy_in)).cast(MONEY_TYPE).alias("pot")
    )
    share = lit([*shares])[col("placement") - 1]
    payout = when(_is_on_podium(), floor(col("pot") * share) / 100)
    joined = placements.join(prepare_for_skew_join(pots), "league_id", "left")
    return joined.select(
        *placements.columns, coalesce_zero(payout).cast(MONEY_TYPE).alias("payout")
    )


def to_standings_sheet(placements: DataFrame) -> DataFrame:
    """Convert `with_prizes` output to the standings sheet schema, dropping provisional placements."""
    placement = col("placement").cast("int")
    return placements.filter(col("decided_by") != "unknown").select(
        "league_id", "year", placement, "username", "user_id", "payout", "playoff"
    )


def to_podium_sheet(placements: DataFrame) -> DataFrame:
    """Return the top three and the consolation winner in the podium sheet schema.

    The free-text `season` column holds the league ID, which the manually maintained sheet lacks.
    """
    won_consolation = col("consolation_winner")
    podium = placements.filter(won_consolation | _is_on_podium()).withColumn(
        "placement",
        when(won_consolation, CONSOLATION_PLACEMENT).otherwise(col("placement")),
    )
    return (
        to_standings_sheet(podium)
        .withColumnRenamed("league_id", "season")
        .drop("playoff")
    )


def find_sheet_issues(placements: DataFrame, standings: DataFrame) -> DataFrame:
    """Find placements decided by games that are missing, mismatched or duplicated in the sheet."""
    placement_key = ["league_id", "placement"]
    sheet = standings.select(
        *placement_key, struct("user_id", "playoff").alias("sheet")
    )

    def has_mismatch(name: str) -> Column:
        return bool_or(~col("sheet")[name].eqNullSafe(col(name)))

    issue = (
        when(count("sheet") == 0, "missing")
        .when(has_mismatch("user_id"), "user")
        .when(has_mismatch("playoff"), "playoff")
        .when(count("sheet") > 1, "repeated")
    )
    return (
        placements.filter(col("decided_by") == "games")
        .join(sheet, placement_key, "left")
        .groupBy(*placement_key, "roster_id", "user_id")
        .agg(count("sheet").alias("sheet_rows"), issue.alias("issue"))
        .dropna(subset="issue")
    )


def _is_on_podium() -> Column:
    has_playoff_result = (col("playoff") == 1) & (col("decided_by") != "unknown")
    return has_playoff_result & col("placement").isin(*PAID_PLACEMENTS)


def _seed(teams: DataFrame, scored_entries: DataFrame) -> DataFrame:
    regular_season_entries = (
        scored_entries.dropna(subset="matchup_id")
        .join(teams, TEAM_KEY)
        .filter(col("week").between(1, col("playoff_week_start") - 1))
        .withColumn("points", coalesce_zero("points"))
    )
    records = season_records(regular_season_entries).select(
        *TEAM_KEY, "wins", "points_for"
    )
    ranked = with_standings_positions(join_zero_fill(teams, records, TEAM_KEY))
    return ranked.select(*teams.columns, col("position").alias("seed"))


def _summarize_playoff_runs(
    playoff_entries: DataFrame, seeded_teams: DataFrame
) -> DataFrame:
    """Return each team's wins, elimination week (`out_in`) and eliminating opponent (`out_to`).

    `lost_in` is an array of the weeks the team lost in, which sorts higher for a better finish.
    """
    entries = playoff_entries.filter(col("bracket").isin(WINNERS, CONSOLATION)).join(
        seeded_teams, TEAM_KEY
    )
    scored_entries = entries.dropna(subset=["matchup_id", "points"])
    keyed_entries = scored_entries.withColumn(
        "matchup_id", struct("bracket", "matchup_id")
    )
    is_tie = root_margin() == 0
    is_win = root_wins() | (is_tie & (col("seed_root") < col("seed_challenger")))
    losing_week = when(~is_win, col("week"))
    results = (
        select_root_side(pair_opponents(keyed_entries, ["seed"]))
        .groupBy(TEAM_KEY)
        .agg(
            count_if(is_win).alias("playoff_wins"),
            sort_array(collect_set(losing_week)).alias("lost_in"),
            min_by("roster_id_challenger", losing_week).alias("out_to"),
            max_by(is_tie, "week").alias("ended_tied"),
        )
    )
    loss_weeks = array_append(
        coalesce("lost_in", array().cast("array<int>")), _NOT_ELIMINATED_WEEK
    )
    return (
        entries.groupBy(TEAM_KEY)
        .agg(min_by("bracket", "week").alias("bracket"))
        .join(results, TEAM_KEY, "left")
        .withColumns({"lost_in": loss_weeks, "out_in": loss_weeks[0]})
    )


def _with_bracket_status(playoff_runs: DataFrame) -> DataFrame:
    """Flag whether each team's bracket is complete (`settled`) and the team is tied (`level`).

    A bracket is complete when one team is unbeaten and every other lost to a team not yet eliminated.
    Teams eliminated in the same week are tied unless later games rank all of them.
    """
    elimination_week = col("out_in")
    opponents = playoff_runs.select(*TEAM_KEY, elimination_week).toDF(
        "league_id", "out_to", "victor_out_in"
    )
    is_settled = bool_and(col("victor_out_in") > elimination_week) & (
        count_if(elimination_week == _NOT_ELIMINATED_WEEK) == 1
    )
    brackets = (
        playoff_runs.join(opponents, ["league_id", "out_to"], "left")
        .groupBy(_BRACKET_KEY)
        .agg(coalesce(is_settled, lit(False)).alias("settled"))
    )
    has_tie = (count_distinct("lost_in") < count("*")) | bool_or("ended_tied")
    rounds = playoff_runs.groupBy(*_BRACKET_KEY, elimination_week).agg(
        has_tie.alias("level")
    )
    runs_with_status = playoff_runs.join(prepare_for_skew_join(brackets), _BRACKET_KEY)
    return runs_with_status.join(
        prepare_for_skew_join(rounds), [*_BRACKET_KEY, "out_in"]
    )
