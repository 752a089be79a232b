"""Data quality checks on landed data: rows a load would drop, missing data and inconsistencies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    isnotnull,
    lag,
    left,
    lit,
    map_values,
    size,
    when,
)

from rosterlake.functions.amounts import coalesce_zero, total, sum_where
from rosterlake.functions.nested import element_count, matching_labels, player_ids
from rosterlake.functions.scoring import root_margin
from rosterlake.functions.text import blank_cells_to_null
from rosterlake.operators.joins import (
    join_zero_fill,
    prepare_for_skew_join,
    union_batches,
)
from rosterlake.operators.keys import (
    TEAM_WEEK_KEY,
    GAME_SIDE_KEY,
    LEAGUE_WEEK_KEY,
    TEAM_KEY,
)
from rosterlake.operators.lineups import (
    deduplicate_games,
    pair_opponents,
    team_week_scores,
    with_owner,
)
from rosterlake.operators.membership import explode_horizon_weeks
from rosterlake.operators.transactions import MOVE_TYPES, filter_completed

# Placeholder player id for an empty starting slot.
EMPTY_SLOT = "0"

# Spreadsheets keep this many significant digits and replace the rest with zeros.
SPREADSHEET_DIGITS = 15


def with_lineup_quarantine_reasons(
    lineups: DataFrame, leagues: DataFrame, league_users: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Add the `reasons` why a load would drop or miscount each current line-up."""
    distinct_starters = col("named")
    filled_slots = F.filter("starters", lambda player: player != EMPTY_SLOT)
    reasons = {
        "unknown_league": col("league_known").isNull(),
        "unknown_roster": col("owned").isNull(),
        "no_owner": ~col("owned"),
        "no_points": element_count("players_points") == 0,
        "null_points": exists(
            map_values("players_points"), lambda points: points.isNull()
        ),
        "no_starters": element_count("starters") == 0,
        "unscored_starter": size(
            array_except(distinct_starters, player_ids("players_points"))
        )
        > 0,
        "repeated_starter": (size(distinct_starters) < size("starters"))
        & (size(distinct_starters) < size(filled_slots)),
    }
    # Run the lookup joins on the keys alone to avoid shuffling the full line-up rows.
    lookups = (
        lineups.select(TEAM_WEEK_KEY)
        .join(_roster_ownership(league_users, rosters), TEAM_KEY, "left")
        .join(
            leagues.select("league_id", lit(True).alias("league_known")),
            "league_id",
            "left",
        )
    )
    return (
        lineups.join(lookups, TEAM_WEEK_KEY)
        .withColumn("named", array_except("starters", lit([EMPTY_SLOT, None])))
        .select(*lineups.columns, matching_labels(reasons).alias("reasons"))
    )


def _roster_ownership(league_users: DataFrame, rosters: DataFrame) -> DataFrame:
    members = league_users.select(
        "league_id", col("user_id").alias("owner_id"), lit(True).alias("member")
    )
    return (
        rosters.distinct()
        .join(members.distinct(), ["league_id", "owner_id"], "left")
        .select(*TEAM_KEY, col("member").isNotNull().alias("owned"))
    )


def with_transaction_quarantine_reasons(
    transactions: DataFrame, settings: DataFrame
) -> DataFrame:
    """Add the `reasons` why the flat tables can't fully represent each current transaction."""
    transaction_type = col("type")
    reasons = {
        "unknown_league": col("bids_count").isNull(),
        "other_type": ~transaction_type.isin("trade", *MOVE_TYPES),
        "no_roster": element_count(array_compact("roster_ids")) == 0,
        "extra_players": transaction_type.isin(*MOVE_TYPES)
        & ((element_count("adds") > 1) | (element_count("drops") > 1)),
        "missing_bid": (transaction_type == "waiver")
        & col("bids_count")
        & col("settings.waiver_bid").isNull(),
        "add_without_drop": (transaction_type == "trade")
        & (size(array_except(player_ids("adds"), player_ids("drops"))) > 0),
    }
    return transactions.join(
        settings.select("league_id", "bids_count"), "league_id", "left"
    ).select(*transactions.columns, matching_labels(reasons).alias("reasons"))


def find_incomplete_weeks(
    horizon: DataFrame, rosters: DataFrame, matchups: DataFrame
) -> DataFrame:
    """Return the league weeks that are missing an expected line-up for at least one roster."""
    teams = rosters.select(TEAM_KEY).distinct()
    expected_counts = teams.groupBy("league_id").agg(count("*").alias("expected"))
    landed_counts = (
        matchups.select(TEAM_WEEK_KEY)
        .distinct()
        .join(teams, TEAM_KEY)
        .groupBy(LEAGUE_WEEK_KEY)
        .agg(count("*").alias("landed"))
    )
    expected_weeks = explode_horizon_weeks(horizon.join(expected_counts, "league_id"))
    return (
        join_zero_fill(expected_weeks, landed_counts, LEAGUE_WEEK_KEY)
        .filter(col("landed") < col("expected"))
        .select(
            "league_id",
            "season",
            "week",
            "expected",
            (col("expected") - col("landed")).alias("missing"),
            when(col("landed") == 0, "absent").otherwise("incomplete").alias("state"),
        )
    )


def find_outcome_flips(score_versions: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the games present in both versions of the scores whose outcome changed.

    `score_versions` has each entry's `matchup_id`, `points`, `old_matchup_id` and `old_points`.
    Both versions share a row, so opponents only need to be paired once.
    """

    def classify_outcome(margin: Column) -> Column:
        return when(margin > 0, "root").when(margin < 0, "challenger").otherwise("tie")

    old_columns = ["old_matchup_id", "old_points"]
    owned_entries = with_owner(score_versions.dropna(subset=old_columns), teams)
    old_margin = col("old_points_root") - col("old_points_challenger")
    return (
        deduplicate_games(
            pair_opponents(team_week_scores(owned_entries, old_columns), old_columns)
        )
        .filter(col("old_matchup_id_root") == col("old_matchup_id_challenger"))
        .select(
            *GAME_SIDE_KEY,
            classify_outcome(old_margin).alias("old_outcome"),
            classify_outcome(root_margin()).alias("new_outcome"),
            old_margin.alias("old_margin"),
            root_margin().alias("new_margin"),
        )
        .filter(col("old_outcome") != col("new_outcome"))
    )


def find_sheet_mismatches(
    podium: DataFrame, standings: DataFrame, first_year: int
) -> DataFrame:
    """Return the top-three finishes and payouts on which the two manually edited sheets disagree.

    Placement 4 is excluded: it means consolation winner on one sheet and fourth place on the other.
    """
    finish_key = ["user_id", "year", "placement"]
    combined = union_batches(
        sheet.select(*finish_key, "payout", lit(sheet is podium).alias("on_podium"))
        for sheet in (podium, standings)
    )
    on_podium = col("on_podium")
    issue = (
        when(col("standings_rows") == 0, "only_podium")
        .when(col("podium_rows") == 0, "only_standings")
        .when(col("podium_rows") != col("standings_rows"), "count")
        .when(col("podium_payout") != col("standings_payout"), "payout")
    )
    return (
        combined.dropna(subset="user_id")
        .filter((col("year") >= first_year) & col("placement").between(1, 3))
        .groupBy(finish_key)
        .agg(
            count_if(on_podium).alias("podium_rows"),
            count_if(~on_podium).alias("standings_rows"),
            sum_where(on_podium, "payout").alias("podium_payout"),
            sum_where(~on_podium, "payout").alias("standings_payout"),
        )
        .withColumn("issue", issue)
        .dropna(subset="issue")
    )


def find_unmatched_sheet_ids(sheet: DataFrame, members: DataFrame) -> DataFrame:
    """Return the prize sheet user ids that match no member, with a proposed correction.

    Their payouts are missing from every profit report. A member is proposed only on a unique
    match: by the id prefix that spreadsheets preserve, falling back to the username.
    """
    id_prefix = left("user_id", lit(SPREADSHEET_DIGITS))
    member_lookup = members.withColumn("digits", id_prefix)
    unmatched = (
        blank_cells_to_null(sheet)
        .dropna(subset="user_id")
        .groupBy("user_id", "username")
        .agg(count("*").alias("sheet_rows"), total("payout").alias("payout"))
        .join(
            prepare_for_skew_join(members.select("user_id").distinct()),
            "user_id",
            "left_anti",
        )
    )
    proposals = unmatched.withColumn("digits", id_prefix)
    join_keys = ("digits", "username")
    unique_user_id = when(F.min("user_id") == F.max("user_id"), F.min("user_id"))
    for key in join_keys:
        candidates = member_lookup.groupBy(key).agg(unique_user_id.alias(f"by_{key}"))
        proposals = proposals.join(prepare_for_skew_join(candidates), key, "left")
    return proposals.select(
        *unmatched.columns,
        coalesce(*[f"by_{key}" for key in join_keys]).alias("proposed_user_id"),
        coalesce(*[when(isnotnull(f"by_{key}"), key) for key in join_keys]).alias(
            "evidence"
        ),
    )


def find_unexplained_roster_changes(
    lineups: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return players whose week-to-week add (+1) or drop (-1) disagrees with the transaction log.

    A week can only be checked if both its line-up and the previous week's are non-empty.
    """
    team_window = Window.partitionBy(TEAM_KEY).orderBy("week")
    players = col("players")
    previous_players = lag("players").over(team_window)
    roster_diffs = (
        lineups.select(*TEAM_WEEK_KEY, player_ids("players_points").alias("players"))
        .filter(size(players) > 0)
        .select(
            *TEAM_WEEK_KEY,
            array_except(players, previous_players).alias("arrived"),
            array_except(previous_players, players).alias("left"),
            lag("week").over(team_window).alias("week_before"),
        )
        .filter(col("week_before") == col("week") - 1)
    )
    observed_changes = roster_diffs.select(
        *TEAM_WEEK_KEY, "arrived", explode(concat("arrived", "left")).alias("player_id")
    ).withColumn(
        "observed", when(array_contains("arrived", col("player_id")), 1).otherwise(-1)
    )
    logged_changes = union_batches(
        filter_completed(transactions).select(
            *LEAGUE_WEEK_KEY,
            explode(move_col).alias("player_id", "roster_id"),
            lit(sign).alias("logged"),
        )
        for move_col, sign in (("adds", 1), ("drops", -1))
    ).join(roster_diffs.select(TEAM_WEEK_KEY), TEAM_WEEK_KEY)
    return (
        union_batches([observed_changes, logged_changes])
        .groupBy(*TEAM_KEY, "week", "player_id")
        .agg(
            coalesce_zero(F.max("observed")).alias("observed"),
            total("logged").alias("logged"),
        )
        .filter(col("observed") != col("logged"))
    )
