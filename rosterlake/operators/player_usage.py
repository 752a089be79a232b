"""Player ownership, lineup and scoring metrics within and across leagues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    call_function,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    grouping_id,
    isnull,
    lit,
    map_keys,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rosterlake.functions.amounts import coalesce_zero, safe_divide, total, sum_where
from rosterlake.functions.scoring import starter_flag
from rosterlake.operators.joins import union_batches
from rosterlake.operators.keys import TEAM_WEEK_KEY, ROSTER_SPOT_KEY, TEAM_KEY
from rosterlake.operators.lineups import player_results, starts
from rosterlake.operators.transactions import added_players, filter_completed
from rosterlake.session import materialize

# Number of weeks packed into one row per player and league to reduce shuffle size.
_WEEKS_PER_SPAN = 16


def _week_span_and_offset() -> tuple[Column, Column]:
    """Return the first week of the `span` containing a row's week, and the week's offset in it."""
    week_offset = coalesce_zero(pmod("week", _WEEKS_PER_SPAN))
    return (col("week") - week_offset).alias("span"), week_offset


def _with_position(results: DataFrame, players: DataFrame) -> DataFrame:
    """Join player positions, materialized so Spark knows their size and can broadcast them."""
    return results.join(
        materialize(players.select("player_id", "position")), "player_id", "left"
    )


def lineup_efficiency(results: DataFrame, players: DataFrame) -> DataFrame:
    """Compare each team's starter points with its optimal lineup at the same positions.

    Unknown positions are grouped as one additional position, and null points count as 0.
    """
    is_starter = col("is_starter")
    position_key = [*TEAM_WEEK_KEY, "position"]
    # The leading hash doesn't affect grouping, but lets the sort compare prefixes instead of rows.
    rank_window = Window.partitionBy("spot_hash", *position_key).orderBy(desc("points"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_best = row_number().over(rank_window) <= count_if(is_starter).over(
        unbounded_window
    )
    conditions = {"started": is_starter, "best": col("is_best"), "bench": ~is_starter}
    weekly_totals = (
        _with_position(results, players)
        .withColumns(
            {
                "points": expr("coalesce(points, 0.00)"),
                "spot_hash": xxhash64(*position_key),
            }
        )
        .withColumn("is_best", is_best)
        .groupBy(TEAM_WEEK_KEY)
        .agg(
            *[
                sum_where(condition, "points").alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    return weekly_totals.groupBy(TEAM_KEY).agg(
        count("*").alias("weeks"),
        *[F.sum(name).alias(f"{name}_points") for name in conditions],
        count_if(col("started") == col("best")).alias("perfect_weeks"),
        safe_divide(F.sum("started"), F.sum("best")).alias("efficiency"),
    )


def scoring_rollup(results: DataFrame, players: DataFrame) -> DataFrame:
    """Roll up starter scoring by season, position and week. `level` counts the grouping columns.

    Starts are pre-aggregated per manager at every level while a team's rows are still co-located.
    Managers can then be counted without the extra shuffle of a distinct count.
    """
    dimensions = ["season", "position", "week"]
    grouping_sets = [
        [*dimensions[:level], "user_id"] for level in range(len(dimensions) + 1)
    ]
    per_manager = (
        _with_position(starts(results), players)
        .fillna("unknown", "position")
        .groupingSets(grouping_sets, *dimensions, "user_id")
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            count("*").alias("starts"),
            count("points").alias("scored"),
            F.sum("points").alias("points"),
        )
    )
    rolled_up = per_manager.groupBy("level", *dimensions).agg(
        count("user_id").alias("managers"),
        *[F.sum(name).alias(name) for name in ("starts", "scored", "points")],
    )
    # Spark's rollup omits the grand total for empty input, so union in a placeholder row.
    grand_total = results.sparkSession.range(1).select(lit(0).alias("level"))
    return (
        union_batches([rolled_up, grand_total])
        .groupBy("level", *dimensions)
        .agg(
            total("starts").alias("starts"),
            total("managers").alias("managers"),
            total("points").alias("points_sum"),
            safe_divide(F.sum("points"), F.sum("scored")).alias("points_mean"),
        )
    )


def player_ownership(lineups: DataFrame) -> DataFrame:
    """Return the share of leagues in which each player is rostered or started, per week.

    Windows run over aggregated counts, whose size depends only on the number of players and weeks.
    """
    week_key = ["season", "week"]
    player_id = col("player_id")
    # Append a null sentinel player to every roster to count total leagues in the same pass.
    rostered_ids = concat(map_keys("players_points"), array(lit(None)))
    league_count = F.max("rostered_in").over(Window.partitionBy(week_key))
    span, week_offset = _week_span_and_offset()
    week_bit = call_function("shiftleft", lit(1), week_offset)
    counts = (
        lineups.filter(size("players_points") > 0)
        .withColumn("player_id", explode(rostered_ids))
        .groupBy("season", span, player_id, "league_id")
        .agg(
            bit_or(week_bit).alias("weeks_held"),
            bit_or(when(starter_flag(player_id), week_bit)).alias("weeks_started"),
        )
        .withColumn("slot", explode(lit([*range(_WEEKS_PER_SPAN)])))
        .filter(bit_get("weeks_held", "slot") == 1)
        .withColumn("week", col("span") + col("slot"))
        .withColumn("started", bit_get("weeks_started", "slot") == 1)
        .groupBy(*week_key, player_id)
        .agg(count("*").alias("rostered_in"), count_if("started").alias("started_in"))
        .withColumn("leagues", league_count)
        .dropna(subset="player_id")
    )
    previous_week_window = (
        Window.partitionBy("season", "player_id").orderBy("week").rangeBetween(-1, -1)
    )
    rostered_change = col("rostered_in") - coalesce_zero(
        F.sum("rostered_in").over(previous_week_window)
    )
    return counts.select(
        *week_key,
        "player_id",
        "leagues",
        "rostered_in",
        "started_in",
        safe_divide(col("rostered_in"), col("leagues")).alias("rostered_share"),
        safe_divide(col("started_in"), col("leagues")).alias("started_share"),
        when(col("week") > 1, rostered_change).alias("rostered_change"),
    )


def position_leaders(
    results: DataFrame, players: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each league's top scorers by position, counting a player once a week across rosters."""
    catalog = players.select("player_id", "player_name", "position").dropna(
        subset="position"
    )
    rank_window = Window.partitionBy("league_id", "position").orderBy(
        desc("points"), "player_id"
    )
    span, week_offset = _week_span_and_offset()
    weekly_points = [
        F.max(when(week_offset == i, col("points"))) for i in range(_WEEKS_PER_SPAN)
    ]
    return (
        results.dropna(subset="points")
        .groupBy("league_id", "player_id", span)
        .agg(array(*weekly_points).alias("weekly"))
        .withColumn("points", explode("weekly"))
        .groupBy("league_id", "player_id")
        .agg(F.sum("points").alias("points"), count("points").alias("weeks"))
        .join(materialize(catalog), "player_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "league_id",
            "position",
            "place",
            "player_id",
            "player_name",
            "points",
            "weeks",
        )
    )


def starter_pairs(
    lineups: DataFrame,
    support_divisor: int = 200,
    min_count: int = 2,
    usual_starters: int = 32,
) -> DataFrame:
    """Return each season's starter pairs with support of at least 1 / `support_divisor`, with lift.

    Pairs are generated within each lineup row and counted before the shuffle, so shuffle size scales
    with the player catalog rather than the number of leagues. Lineups larger than `usual_starters`
    are deferred to a second pass, which pairs only players who meet the frequency thresholds.
    """
    starter_ids = sort_array(array_intersect(map_keys("players_points"), "starters"))
    starting_lineups = lineups.select(
        *TEAM_WEEK_KEY, "season", starter_ids.alias("players")
    )
    counts = materialize(
        _count_cooccurrences(starting_lineups, size("players") <= usual_starters)
    )

    lineup_counts = counts.filter(isnull("player_a")).select(
        "season", col("together").alias("lineups")
    )
    is_frequent = (col("together") >= min_count) & (
        col("together") * support_divisor >= col("lineups")
    )
    frequent_players = (
        counts.filter(isnull("player_b"))
        .join(lineup_counts, "season")
        .filter(is_frequent)
        .select("season", "player_a", "together")
    )
    if not counts.filter("has_unpaired").isEmpty():
        oversized = _filter_players(
            starting_lineups.filter(size("players") > usual_starters), frequent_players
        )
        counts = (
            counts.union(_count_cooccurrences(oversized, lit(True)))
            .groupBy("season", "player_a", "player_b")
            .agg(F.sum("together").alias("together"))
        )
    return _with_lift(
        counts.join(lineup_counts, "season").filter(is_frequent), frequent_players
    )


def _count_cooccurrences(lineups: DataFrame, should_pair: Column) -> DataFrame:
    """Count pairs within the sorted `players` array of each row matching `should_pair`.

    A null sentinel is appended to each array, so the same pass counts a player's starts as
    (player, null) and total lineups as (null, null).
    """
    players = col("players")
    player_count = size("players")
    padded_players = when(player_count > 0, concat(players, array(lit(None))))
    remaining_players = when(
        col("is_paired"), F.slice(players, col("index") + 2, player_count)
    )
    return (
        lineups.select(
            "season", should_pair.alias("is_paired"), padded_players.alias("players")
        )
        .select("*", posexplode(players).alias("index", "player_a"))
        .withColumn("player_b", explode_outer(remaining_players))
        .groupBy("season", "player_a", "player_b")
        .agg(
            count("*").alias("together"),
            bool_or(~col("is_paired")).alias("has_unpaired"),
        )
    )


def _filter_players(lineups: DataFrame, frequent_players: DataFrame) -> DataFrame:
    return (
        lineups.withColumn("player_a", explode("players"))
        .join(frequent_players, ["season", "player_a"], "left_semi")
        .groupBy(*TEAM_WEEK_KEY, "season")
        .agg(sort_array(collect_list("player_a")).alias("players"))
    )


def _with_lift(pairs: DataFrame, start_counts: DataFrame) -> DataFrame:
    for side in "ab":
        side_counts = start_counts.toDF("season", f"player_{side}", f"starts_{side}")
        pairs = pairs.join(side_counts, ["season", f"player_{side}"])
    pair_count = col("together").cast("double")
    starts_product = col("starts_a").cast("double") * col("starts_b")
    return pairs.select(
        "season",
        "player_a",
        "player_b",
        "together",
        "starts_a",
        "starts_b",
        (pair_count / col("lineups")).alias("support"),
        (pair_count * col("lineups") / starts_product).alias("lift"),
    )


def roster_stints(lineups: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each player's stints (consecutive weeks on a roster) with the acquisition type."""
    is_starter = col("is_starter")
    # Gaps and islands: week minus row number stays constant only across consecutive weeks.
    stint_id = col("week") - row_number().over(
        Window.partitionBy(ROSTER_SPOT_KEY).orderBy("week")
    )
    stints = (
        player_results(lineups)
        .withColumn("stint", stint_id)
        .groupBy(*ROSTER_SPOT_KEY, "stint")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count_if(is_starter).alias("starts"),
            sum_where(is_starter, "points").alias("starter_points"),
        )
        .drop("stint")
    )
    return _with_arrival(stints, transactions)


def _with_arrival(stints: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add `arrived_by` from one row of acquisitions per team-week, preserving partitioning by team."""
    acquisition = struct("created", "transaction_id", "player_id", "type")
    acquisitions = (
        added_players(filter_completed(transactions))
        .groupBy(*[col(name).alias(f"arrival_{name}") for name in TEAM_WEEK_KEY])
        .agg(sort_array(collect_list(acquisition), asc=False).alias("latest_first"))
        .select(
            "*", col("latest_first.player_id").alias("arrived"), "latest_first.type"
        )
    )
    # Use a range condition: equality would make the week a join key and reshuffle the stints.
    same_week = col("first_week").between(col("arrival_week"), col("arrival_week"))
    same_team = [col(name) == col(f"arrival_{name}") for name in TEAM_KEY]
    match_position = array_position("arrived", col("player_id")).cast("int")
    return stints.join(acquisitions, [*same_team, same_week], "left").select(
        *stints.columns, get("type", match_position - 1).alias("arrived_by")
    )
