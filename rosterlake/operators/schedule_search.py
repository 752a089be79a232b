"""Search for a schedule that satisfies each league's constraints.

A schedule is a seating (an assignment of teams to round-robin seats) plus a round order. Later
cycles repeat that order, rotated forward by a `shift` small enough to keep rematches apart, so
that a game pinned to a late week needn't first be played in a forbidden week.

The round in which two seats meet has a closed form. The initial seating uses it to put constrained
games into the same or different rounds by construction; the other seatings are permutations of it.
A seating is scored from the league's constraints alone and determines the round order: pinned
rounds take their required positions, featured rounds take open weeks, and other rounds fill the
rest. Seatings are scored in bulk across all leagues, and only each league's best one is expanded
into games.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterlake.functions.amounts import coalesce_zero
from rosterlake.functions.circle import meeting_round, shuffled_seat
from rosterlake.operators.drafts import SchedulePolicy, check_drafts, with_label
from rosterlake.operators.fixtures import games_from_rounds, seat_teams
from rosterlake.operators.joins import prepare_for_skew_join, spread
from rosterlake.operators.wishes import (
    CONSTRAINT_KEY,
    deduplicate_constraints,
    explode_by_team,
)
from rosterlake.session import materialize

DEFAULT_ATTEMPTS = 128

# Nearly every league is solved within this many attempts; only those with conflicts run the rest.
_INITIAL_ATTEMPTS = 8
_SEATING_KEY = ["league_id", "seats", "attempt", "shift"]


def search_schedules(
    teams: DataFrame,
    rules: DataFrame,
    seed: int = 0,
    policy: SchedulePolicy = SchedulePolicy(),
    attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """Build a balanced schedule per league of two or more teams, trying up to `attempts` seatings.

    If a league's constraints can't all be satisfied, it gets the best compatible subset found.
    Use `check_schedules` to see which schedules pass validation.
    """
    if attempts < 1 or policy.weeks < 1:
        raise ValueError("the search needs at least one attempt and one week")
    in_season = isnull("week") | col("week").between(1, policy.weeks)
    valid_rules = deduplicate_constraints(rules).filter(
        in_season & (col("team_a") != col("team_b"))
    )
    seated_teams = _assign_seats_by_constraints(teams, valid_rules, seed, policy)
    constraints = materialize(_with_seats(valid_rules, seated_teams))

    def search_seatings(constraints: DataFrame, attempt_ids: range) -> DataFrame:
        return _select_best_seatings(
            _evaluate_seatings(constraints, seed, policy, attempt_ids), policy
        )

    best = materialize(
        search_seatings(constraints, range(min(attempts, _INITIAL_ATTEMPTS)))
    )
    if attempts > _INITIAL_ATTEMPTS:
        unsatisfied = best.filter(
            "seating.pin_conflicts + seating.marquee_conflicts > 0"
        )
        retry_constraints = constraints.join(unsatisfied, "league_id", "left_semi")
        candidates = best.union(
            search_seatings(retry_constraints, range(_INITIAL_ATTEMPTS, attempts))
        )
        best = candidates.groupBy("league_id").agg(F.min("seating").alias("seating"))
    plans = _order_rounds(best.select("league_id", "seating.*"), seed, policy)

    position = _position_in_cycle(col("week"))
    team_weeks = (
        spread(
            seated_teams.join(prepare_for_skew_join(plans), "league_id", "left"),
            "league_id",
            "seat",
        )
        .withColumns(
            {"attempt": coalesce_zero("attempt"), "shift": coalesce_zero("shift")}
        )
        .withColumn("seat", _seat_in_attempt(col("seat"), seed))
        .withColumn("week", explode(sequence(lit(1), lit(policy.weeks))))
    )
    return games_from_rounds(
        team_weeks, coalesce(get("round_order", position), position)
    )


def check_schedules(
    schedules: DataFrame, rules: DataFrame, policy: SchedulePolicy = SchedulePolicy()
) -> DataFrame:
    """Validate each league's schedule with the same checks used for manual drafts."""
    games = with_label(schedules).withColumn("candidate", lit(0))
    return check_drafts(None, games, rules, policy).drop("candidate", "has_games")


def _attempt_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "league_id", "attempt")


def _seat_in_attempt(seat: Column, seed: int) -> Column:
    permuted_seat = shuffled_seat(seat, col("seats"), _attempt_hash(seed))
    return when(col("attempt") == 0, seat).otherwise(permuted_seat)


def _position_in_cycle(week: Column) -> Column:
    """Return a week's index into the round order. In the first cycle this is week - 1."""
    cycle_length = col("seats") - 1
    cycle = floor((week - 1) / cycle_length)
    return ((week - 1 + cycle * col("shift")) % cycle_length).cast("int")


def _assign_seats_by_constraints(
    teams: DataFrame, constraints: DataFrame, seed: int, policy: SchedulePolicy
) -> DataFrame:
    """Assign seats so that constraints in the same `slate` share a round and others don't.

    The sum of two seats determines their round, so constrained pairs are nested like parentheses,
    slate by slate, with the remaining teams between slates on one side. A slate is one week's
    pinned games or a featured pair; featured pairs share slates only if they outnumber the open
    weeks. A team with several constraints is seated for the one in the week with the most pins.
    """
    is_pinned = isnotnull("week")
    pair_hash = xxhash64("team_a", "team_b")
    week_key = struct("league_id", "week").alias("turn")
    week_counts = constraints.groupBy(week_key).agg(count("*").alias("alike"))
    bucket = when(
        col("alike") > policy.open_weeks, -pmod(pair_hash, max(policy.open_weeks, 1))
    )
    slate = xxhash64(lit(seed), "league_id", coalesce("week", bucket, pair_hash)).alias(
        "slate"
    )
    priority = when(is_pinned, col("alike")).otherwise(0)
    top_constraints = (
        explode_by_team(
            constraints.select("*", week_key).join(
                prepare_for_skew_join(week_counts), "turn"
            )
        )
        .groupBy("league_id", "team")
        .agg(F.max(struct(priority, "team_a", "team_b", slate)).alias("wish"))
    )
    is_mutual = count("*").over(Window.partitionBy("league_id", "wish")) == 2
    mutual_constraints = top_constraints.withColumn(
        "wish", when(is_mutual, col("wish"))
    )
    sort_hash = coalesce("wish.slate", xxhash64(lit(seed), "league_id", "team"))
    nesting_key = struct(sort_hash.alias("lot"), "wish.team_a")
    team_a_key = when(col("team") == col("wish.team_a"), nesting_key)
    sort_order = [team_a_key.desc_nulls_last(), nesting_key, "team"]
    return seat_teams(
        teams.join(mutual_constraints, ["league_id", "team"], "left"), sort_order
    )


def _with_seats(constraints: DataFrame, seated_teams: DataFrame) -> DataFrame:
    """Return the constraints that reference two teams in their league, with those teams' seats."""
    return (
        explode_by_team(constraints)
        .join(seated_teams, ["league_id", "team"])
        .groupBy(*CONSTRAINT_KEY, "seats")
        .agg(F.min("seat").alias("seat_a"), F.max("seat").alias("seat_b"))
        .filter(col("seat_a") < col("seat_b"))
    )


def _evaluate_seatings(
    constraints: DataFrame, seed: int, policy: SchedulePolicy, attempt_ids: range
) -> DataFrame:
    """Return one row per league and seating, with the rounds its constraints fall in.

    `pinned` holds the required round, if any, for each position in the round order. A season fits
    at most `policy.weeks` rounds: pinned rounds first, then those with the most constraints. One
    extra round is kept, which is enough to detect overflow.
    """
    seats = col("seats")
    num_shifts = greatest(seats - 1 - policy.quick_rematch_gap, lit(1))
    positions = collect_set(_position_in_cycle(col("week"))).alias("places")
    priority_window = Window.partitionBy(_SEATING_KEY).orderBy(
        size("places") == 0, desc("wishes"), "round"
    )
    rounds = (
        spread(constraints, "league_id", "seat_a", "seat_b")
        .withColumn(
            "attempt", explode(sequence(lit(attempt_ids[0]), lit(attempt_ids[-1])))
        )
        .withColumns(
            {name: _seat_in_attempt(col(name), seed) for name in ("seat_a", "seat_b")}
        )
        .withColumn("shift", pmod(_attempt_hash(seed), num_shifts))
        .withColumn("round", meeting_round(col("seat_a"), col("seat_b"), seats))
        .groupBy(*_SEATING_KEY, "round")
        .agg(
            positions,
            count("*").alias("wishes"),
            count_if(isnull("week")).alias("pairs"),
        )
        .withColumn("rank", row_number().over(priority_window))
        .filter(col("rank") <= policy.weeks + 1)
    )

    def aggregate_by_position(agg_name: str) -> Column:
        agg_exprs = [
            f"{agg_name}(round) FILTER (WHERE array_contains(places, {pos}))"
            for pos in range(policy.weeks)
        ]
        return expr(f"array({', '.join(agg_exprs)})")

    featured = collect_list(when(col("pairs") > 0, struct("rank", "round")))
    return rounds.groupBy(_SEATING_KEY).agg(
        aggregate_by_position("min").alias("pinned"),
        aggregate_by_position("max").alias("also_pinned"),
        sort_array(featured)["round"].alias("featured"),
        (F.max("pairs") > 1).alias("shared_premiere"),
        F.sum(when(col("rank") <= policy.weeks, col("wishes"))).alias("played"),
    )


def _unpinned_positions(policy: SchedulePolicy) -> Column:
    positions = sequence(
        lit(0), least(col("seats") - 1, lit(policy.weeks)).cast("int") - 1
    )
    return F.filter(positions, lambda pos: get("pinned", pos).isNull())


def _select_best_seatings(candidates: DataFrame, policy: SchedulePolicy) -> DataFrame:
    """Pick each league's `seating` by pin conflicts, constraints met, marquee conflicts, then attempt."""
    pinned = col("pinned")
    featured = col("featured")

    def count_conflicts(*conflicts: Column) -> Column:
        return sum(conflict.cast("int") for conflict in conflicts)

    in_forbidden_weeks = F.filter(pinned, lambda _, pos: policy.forbids(pos + 1))
    open_positions = F.filter(
        _unpinned_positions(policy), lambda pos: ~policy.forbids(pos + 1)
    )
    pinned_rounds = array_compact(pinned)
    pin_conflicts = count_conflicts(
        pinned != col("also_pinned"),
        size(array_distinct(pinned_rounds)) < size(pinned_rounds),
    )
    marquee_conflicts = count_conflicts(
        col("shared_premiere"),
        size(array_intersect(featured, in_forbidden_weeks)) > 0,
        size(array_except(featured, pinned)) > size(open_positions),
    )
    seating = struct(
        pin_conflicts.alias("pin_conflicts"),
        (-col("played")).alias("unplayed"),
        marquee_conflicts.alias("marquee_conflicts"),
        *("attempt", "seats", "shift", "pinned", "featured"),
    )
    return candidates.groupBy("league_id").agg(F.min(seating).alias("seating"))


def _order_rounds(seatings: DataFrame, seed: int, policy: SchedulePolicy) -> DataFrame:
    """Build each seating's `round_order` by assigning a distinct round to each position."""
    pinned = col("pinned")
    deduplicated_pins = transform(
        pinned,
        lambda round_id, pos: when(
            array_position(pinned, round_id) == pos + 1, round_id
        ),
    )

    def open_weeks_first_key(pos: Column) -> Column:
        tiebreaker = xxhash64(_attempt_hash(seed), pos)
        return struct(policy.forbids(pos + 1), tiebreaker, pos.alias("place"))

    free_positions = array_sort(
        transform(_unpinned_positions(policy), open_weeks_first_key)
    )["place"]
    fallback_rounds = sequence(lit(0), least(col("seats") - 1, lit(policy.weeks)) - 1)
    unassigned_rounds = array_except(concat("featured", fallback_rounds), pinned)

    def assign_round(pinned_round: Column, pos: Column) -> Column:
        free_index = array_position("free", pos).cast("int") - 1
        return coalesce(pinned_round, get("waiting", free_index))

    return (
        seatings.withColumn("pinned", deduplicated_pins)
        .withColumns({"free": free_positions, "waiting": unassigned_rounds})
        .select(
            "league_id",
            "attempt",
            "shift",
            transform(pinned, assign_round).alias("round_order"),
        )
    )
