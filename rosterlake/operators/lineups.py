"""Transform weekly lineups into player results, team scores and games."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    min_by,
    reverse,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from rosterlake.functions.amounts import total
from rosterlake.functions.scoring import (
    TEAM_POINTS_TYPE,
    starter_flag,
    starter_total,
    substring_starters,
)
from rosterlake.operators.fetches import earliest_fetch, latest_fetch
from rosterlake.operators.joins import spread, repartition_by_size
from rosterlake.operators.keys import TEAM_WEEK_KEY, TEAM_KEY
from rosterlake.operators.membership import (
    USER_COLUMNS,
    in_horizon,
    explode_horizon_weeks,
)
from rosterlake.operators.packing import pack_players, unpack_players

RESULT_COLUMNS = [
    "league_id",
    "week",
    "user_id",
    "username",
    "roster_id",
    "matchup_id",
    "player_id",
    "points",
    "is_starter",
    "season",
]
_OWNED_ENTRY_COLUMNS = [
    "season",
    "league_id",
    "week",
    "user_id",
    "username",
    "roster_id",
    "matchup_id",
]
_SIDE_COLUMNS = ["roster_id", "user_id", "username", "points"]
_TEAMS_PER_BUCKET = 200


def match_starters_by_substring(matchups: DataFrame) -> DataFrame:
    """Also mark as a starter every rostered player whose ID is a substring of a starter's ID.

    This miscounts starters. Use it only to reproduce historical data recorded with that rule.
    """
    return matchups.withColumn("starters", substring_starters())


def with_owner(entries: DataFrame, teams: DataFrame) -> DataFrame:
    """Filter entries to owned rosters and horizon weeks, and add the owner and season."""
    owners = teams.select(*USER_COLUMNS, "end_week")
    return entries.join(owners, TEAM_KEY).filter(in_horizon()).drop("end_week")


def current_lineups(fetches: DataFrame) -> DataFrame:
    """Return each entry's latest fetch, partitioned by team to avoid a reshuffle in `with_owner`.

    Duplicates are rare, so lineups are repartitioned before deduplication. Deduplicating first
    would sort all rows both before and after the shuffle. A team's weeks compress well together.
    """
    return _deduplicate_entries(fetches, latest_fetch)


def first_lineups(fetches: DataFrame) -> DataFrame:
    """Return each entry's earliest fetch, partitioned as in `current_lineups`."""
    return _deduplicate_entries(fetches, earliest_fetch)


def _deduplicate_entries(
    fetches: DataFrame, deduplicate: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    by_team = repartition_by_size(pack_players(fetches), *TEAM_KEY)
    return unpack_players(deduplicate(by_team, [*TEAM_KEY, "week"])).select(
        fetches.columns
    )


def explode_player_points(lineups: DataFrame) -> DataFrame:
    """Explode `players_points` into one row per rostered player, with `player_id` and `points`."""
    # A plain `explode` adds a non-empty check, which would unpack the map a second time.
    players = explode_outer("players_points").alias("player_id", "points")
    return (
        lineups.select("*", players)
        .filter(isnotnull("player_id"))
        .drop("players_points")
    )


def player_results(lineups: DataFrame) -> DataFrame:
    """Return the points and starter flag for each rostered player in each owned lineup."""
    players = explode_player_points(lineups)
    return players.withColumn("is_starter", starter_flag(col("player_id"))).select(
        RESULT_COLUMNS
    )


def starts(results: DataFrame) -> DataFrame:
    """Filter player results to starters."""
    return results.filter(col("is_starter"))


def score_lineups(matchups: DataFrame) -> DataFrame:
    """Replace the player columns with total starter `points`, or null if no starter is rostered.

    Summing within the row avoids shuffling one row per player.
    """
    return (
        matchups.withColumn("starters", array_distinct("starters"))
        .withColumn("points", starter_total())
        .drop("starters", "players_points")
    )


def compare_first_and_latest_scores(scored_fetches: DataFrame) -> DataFrame:
    """Return each entry's latest matchup and points, with the earliest values as `old_*`."""
    return scored_fetches.groupBy(TEAM_WEEK_KEY).agg(
        *[
            agg_fn(name, "fetched_at").alias(prefix + name)
            for prefix, agg_fn in (("", max_by), ("old_", min_by))
            for name in ("matchup_id", "points")
        ]
    )


def compare_substring_and_exact_scores(matchups: DataFrame) -> DataFrame:
    """Return each entry's latest matchup and points, with substring-matched results as `old_*`."""
    scored = (
        matchups.withColumn("listed", col("starters"))
        .transform(match_starters_by_substring)
        .withColumn("old_points", starter_total())
        .drop("starters")
        .withColumnRenamed("listed", "starters")
        .transform(score_lineups)
    )
    return latest_fetch(scored, TEAM_WEEK_KEY).withColumn(
        "old_matchup_id", col("matchup_id")
    )


def compute_lineup_totals(matchups: DataFrame, horizon: DataFrame) -> DataFrame:
    """Return total points for each current lineup in the horizon, including unowned rosters."""
    current = latest_fetch(score_lineups(matchups), TEAM_WEEK_KEY)
    return (
        current.join(horizon, "league_id").filter(in_horizon()).select(current.columns)
    )


def team_week_scores(
    scored_entries: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return weekly team scores from owned entries with a non-null matchup, username and points."""
    valid_entries = scored_entries.dropna(subset=["matchup_id", "username", "points"])
    return valid_entries.select(*_OWNED_ENTRY_COLUMNS, "points", *extra_columns)


def scores_from_results(results: DataFrame) -> DataFrame:
    """Compute `team_week_scores` from stored player results."""
    points = total("points").cast(TEAM_POINTS_TYPE).alias("points")
    return team_week_scores(starts(results).groupBy(_OWNED_ENTRY_COLUMNS).agg(points))


def lineups_from_results(results: DataFrame) -> DataFrame:
    """Aggregate stored player results back into lineups. Each group holds one roster's players."""
    return results.groupBy(_OWNED_ENTRY_COLUMNS).agg(
        collect_set(when(col("is_starter"), col("player_id"))).alias("starters"),
        map_from_entries(collect_set(struct("player_id", "points"))).alias(
            "players_points"
        ),
    )


def pair_opponents(scores: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Pair each team's score and any extra columns with those of its opponent.

    Each game produces two rows, one per side. Teams are grouped into buckets of bounded size. A
    typical game fits in one bucket and is paired without another shuffle. For a game with many
    teams, bucket pairs are distributed across partitions, so no task does more than one pass over it.
    """
    game_key = ["league_id", "season", "week", "matchup_id"]
    side_cols = [*_SIDE_COLUMNS, *extra_columns]
    game_window = Window.partitionBy(game_key).orderBy("roster_id")
    full_window = game_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        "band": row_number().over(game_window),
        "bands": count("*").over(full_window),
    }
    buckets = (
        scores.dropna(subset=game_key)
        .withColumns(
            {
                name: ceil(expr / _TEAMS_PER_BUCKET)
                for name, expr in window_exprs.items()
            }
        )
        .groupBy(*game_key, *window_exprs)
        .agg(collect_list(struct(*side_cols)).alias("sides"))
    )
    sides = ("root", "challenger")
    paired = buckets.select(*game_key, "sides", "sides").toDF(*game_key, *sides)
    paired = paired.union(
        _pair_across_buckets(buckets.filter(col("bands") > 1), game_key)
    )
    for side in sides:
        paired = paired.withColumn(side, explode(side))
    return paired.filter(col("root.roster_id") != col("challenger.roster_id")).select(
        *game_key,
        *[
            col(side)[name].alias(f"{name}_{side}")
            for side in sides
            for name in side_cols
        ],
    )


def _pair_across_buckets(buckets: DataFrame, game_key: Sequence[str]) -> DataFrame:
    """Return the `sides` arrays for every ordered pair of distinct buckets in a game."""
    other_buckets = array_remove(sequence(lit(1), "bands"), col("band"))
    replicated = spread(buckets, *game_key, "band").withColumn(
        "other", explode(other_buckets)
    )
    by_pair = spread(
        replicated.withColumn("tile", sort_array(array("band", "other"))),
        *game_key,
        "tile",
    )
    bucket_pairs = by_pair.groupBy(*game_key, "tile").agg(
        collect_list("sides").alias("both")
    )
    return bucket_pairs.select(*game_key, inline(arrays_zip("both", reverse("both"))))


def select_root_side(games: DataFrame) -> DataFrame:
    """Add a copy of each `*_root` column without the suffix."""
    root_cols = [name for name in games.columns if name.endswith("_root")]
    return games.withColumns(
        {name.removesuffix("_root"): col(name) for name in root_cols}
    )


def deduplicate_games(games: DataFrame) -> DataFrame:
    """Keep one row per game: the one whose root side has the smaller roster ID."""
    return games.filter(col("roster_id_root") < col("roster_id_challenger"))
