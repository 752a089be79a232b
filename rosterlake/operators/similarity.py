"""Match each team to a team in another league with a similar week-1 roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_size,
    asc,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    map_keys,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterlake.functions.amounts import coalesce_zero
from rosterlake.operators.joins import spread, union_batches
from rosterlake.operators.keys import TEAM_KEY
from rosterlake.session import materialize

_MATCH_KEY = ["match_league_id", "match_roster_id"]
_SIGNATURE_LENGTH = 6
_BUCKETS_PER_TASK = 8
_ORDERING_KEY = ["season", "ordering"]
_BUCKET_KEY = [*_ORDERING_KEY, "slice"]
# Per side: the sort direction, and the aggregates that pick a bucket's first and last row in it.
_SORT_DIRECTIONS = {"before": (asc, min_by, max_by), "after": (desc, max_by, min_by)}


def similar_rosters(lineups: DataFrame, orderings: int = 32) -> DataFrame:
    """Return each week-1 roster's best same-season match found, with its exact Jaccard similarity.

    Candidates come from sorting the teams by MinHash signature `orderings` times, with different
    hashes. Teams that share many players tend to sort together, so each team is compared only with
    its nearest neighbour from another league on either side. The work is linear in the team count.
    """
    opening_lineups = lineups.filter((col("week") == 1) & (size("players_points") > 0))
    player_ids = map_keys("players_points").alias("ids")
    rosters = materialize(opening_lineups.select(*TEAM_KEY, "season", player_ids))
    candidate_rosters = rosters.select(*TEAM_KEY, "ids").toDF(*_MATCH_KEY, "match_ids")

    bucket_matches = materialize(_match_within_buckets(rosters, orderings))
    cross_bucket_matches = (
        _find_cross_bucket_candidates(
            bucket_matches.dropna(subset="edge").select(*TEAM_KEY, "edge.*")
        )
        .join(candidate_rosters, _MATCH_KEY)
        .join(rosters, TEAM_KEY)
        .select(*TEAM_KEY, _score_match("match_ids", *_MATCH_KEY).alias("best"))
    )
    best_matches = (
        union_batches([bucket_matches.select(*TEAM_KEY, "best"), cross_bucket_matches])
        .filter(col("best.similarity") > 0)
        .groupBy(TEAM_KEY)
        .agg(F.max("best").alias("best"))
    )
    return rosters.join(best_matches, TEAM_KEY, "left").select(
        *TEAM_KEY,
        "season",
        size("ids").cast("bigint").alias("players"),
        *[f"best.{name}" for name in _MATCH_KEY],
        coalesce_zero("best.similarity").alias("similarity"),
    )


def _score_match(ids_col: str, *key_cols: str) -> Column:
    """Build a struct of a candidate's exact Jaccard similarity to this row, followed by its key."""
    intersection_size = size(array_intersect("ids", ids_col))
    similarity = intersection_size / (size("ids") + size(ids_col) - intersection_size)
    key_fields = [col(column).alias(name) for column, name in zip(key_cols, _MATCH_KEY)]
    return when(isnotnull(ids_col), struct(similarity.alias("similarity"), *key_fields))


def _with_sort_key(teams: DataFrame) -> DataFrame:
    """Add each team's sort key for its `ordering`: a MinHash `signature` and a `lot` tiebreaker."""
    hashes = transform("ids", lambda player: F.hash("ordering", player))
    signature = F.slice(sort_array(hashes), 1, _SIGNATURE_LENGTH)
    return teams.withColumns(
        {"signature": signature, "lot": xxhash64("ordering", *TEAM_KEY)}
    )


def _assign_range_buckets(rosters: DataFrame, orderings: int) -> DataFrame:
    """Replicate each team once per ordering and partition by its range bucket (`slice`).

    Boundaries are the sort keys of a sample of teams, so identical rosters can span buckets.
    Sort keys are recomputed after the shuffle to reduce shuffle size.
    """
    num_partitions = int(rosters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = rosters.orderBy(xxhash64(*TEAM_KEY)).limit(
        num_partitions * _BUCKETS_PER_TASK // orderings
    )
    ordering = explode(lit([*range(orderings)]))
    sort_key = struct("signature", "lot")
    boundaries = (
        _with_sort_key(sample.withColumn("ordering", ordering))
        .groupBy(_ORDERING_KEY)
        .agg(collect_list(sort_key).alias("cuts"))
    )
    bucket_index = array_size(F.filter("cuts", lambda boundary: boundary <= sort_key))
    return (
        _with_sort_key(spread(rosters, *TEAM_KEY).withColumn("ordering", ordering))
        .join(broadcast(boundaries), _ORDERING_KEY, "left")
        .select(
            *TEAM_KEY, *_ORDERING_KEY, "ids", coalesce_zero(bucket_index).alias("slice")
        )
        .transform(spread, *_BUCKET_KEY)
        .transform(_with_sort_key)
    )


def _match_within_buckets(rosters: DataFrame, orderings: int) -> DataFrame:
    """Find each team's `best` neighbour in each of its buckets, comparing rows within a partition.

    A team missing a neighbour on either side also gets an `edge`: its bucket, sort key and neighbours.
    """
    teams = _assign_range_buckets(rosters, orderings)
    for side, (direction, _, _) in _SORT_DIRECTIONS.items():
        window = Window.partitionBy(_BUCKET_KEY).orderBy(
            direction("signature"), direction("lot")
        )
        match = _score_match(*[f"{side}.{name}" for name in ("ids", *TEAM_KEY)])
        teams = teams.withColumn(
            side, _previous_other_league_team(window, "ids")
        ).withColumns({f"match_{side}": match, side: col(side).dropFields("ids")})
    is_boundary = isnull("before") | isnull("after")
    return teams.select(
        *TEAM_KEY,
        greatest("match_before", "match_after").alias("best"),
        when(
            is_boundary, struct(*_BUCKET_KEY, "signature", "lot", *_SORT_DIRECTIONS)
        ).alias("edge"),
    )


def _find_cross_bucket_candidates(teams: DataFrame) -> DataFrame:
    """Find boundary teams' missing neighbours in other buckets, so bucketing can't alter results."""
    candidates = []
    for side in _SORT_DIRECTIONS:
        pairs = teams.filter(isnull(side)).join(
            _find_boundary_neighbours(teams, side), _BUCKET_KEY
        )
        candidates.append(
            pairs.select(*TEAM_KEY, "beyond.*").toDF(*TEAM_KEY, *_MATCH_KEY)
        )
    return union_batches(candidates).distinct()


def _find_boundary_neighbours(boundary_teams: DataFrame, side: str) -> DataFrame:
    """Find the nearest other-league team `beyond` each bucket's outermost team on `side`.

    Three teams summarize a bucket: its first, its last, and the last's other-league neighbour.
    """
    direction, first_by, last_by = _SORT_DIRECTIONS[side]
    team = struct(*TEAM_KEY)
    sort_key = struct("signature", "lot")
    summary = array(
        first_by(team, sort_key), last_by(side, sort_key), last_by(team, sort_key)
    )
    window = Window.partitionBy(_ORDERING_KEY).orderBy(direction("slice"), "turn")
    return (
        boundary_teams.groupBy(_BUCKET_KEY)
        .agg(summary.alias("teams"))
        .select(*_BUCKET_KEY, posexplode(array_compact("teams")).alias("turn", "team"))
        .select(*_BUCKET_KEY, "turn", "team.*")
        .withColumn("beyond", _previous_other_league_team(window))
        .filter(col("turn") == 0)
        .select(*_BUCKET_KEY, "beyond")
    )


def _previous_other_league_team(window: WindowSpec, *extra_columns: str) -> Column:
    """Return the nearest preceding team in `window` whose league differs from this row's."""
    previous = lag(struct(*TEAM_KEY, *extra_columns)).over(window)
    other_league_team = when(previous["league_id"] != col("league_id"), previous)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last(other_league_team, ignorenulls=True).over(running_window)
