"""Flatten, validate and select draft schedules. A draft is one `candidate` schedule for a league.

The three checks are:

- marquee: all featured pairs meet, with their first meetings in distinct, non-forbidden weeks;
- pinned: every pinned pair meets in its assigned week;
- rematch: no pair meets again within `quick_rematch_gap` weeks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_min,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rosterlake.functions.amounts import safe_divide, total, sum_where
from rosterlake.functions.nested import element_count, first_element
from rosterlake.functions.text import pair_label
from rosterlake.operators.fixtures import SEASON_WEEKS
from rosterlake.operators.joins import (
    tiled_join,
    join_zero_fill,
    prepare_for_skew_join,
    spread,
    union_batches,
)
from rosterlake.operators.keys import DRAFT_KEY, LEAGUE_WEEK_KEY
from rosterlake.session import materialize

CHECKS = ("marquee", "pinned", "rematch")

_PAIR_KEY = ["league_id", "mu"]


@dataclass(frozen=True)
class SchedulePolicy:
    """Season length, forbidden marquee weeks and the largest disallowed gap between rematches."""

    weeks: int = SEASON_WEEKS
    forbidden_weeks: tuple[int, ...] = (1, SEASON_WEEKS)
    quick_rematch_gap: int = 3

    @property
    def open_weeks(self) -> int:
        return len(set(range(1, self.weeks + 1)) - set(self.forbidden_weeks))

    def forbids(self, week: Column) -> Column:
        return coalesce(week.isin(list(self.forbidden_weeks)), lit(False))


def draft_keys(candidates: DataFrame) -> DataFrame:
    """Return the distinct draft keys, including drafts with no games."""
    return candidates.select(DRAFT_KEY).distinct()


def explode_draft_games(candidates: DataFrame) -> DataFrame:
    """Explode drafts into one row per game, with the matchup label in `mu` (null for a bye).

    Weeks (1-based) and slots (0-based) come from array positions. Games that don't have one or two
    team names are dropped.
    """
    names = col("names")
    return (
        spread(candidates, *DRAFT_KEY)
        .dropDuplicates(DRAFT_KEY)
        .select(*DRAFT_KEY, posexplode("rounds").alias("index", "games"))
        .select(*DRAFT_KEY, "index", posexplode("games").alias("slot", "game"))
        .withColumn("names", sort_array(array_compact("game")))
        .filter(size(names).between(1, 2))
        .select(
            *DRAFT_KEY,
            (col("index") + 1).alias("week"),
            "slot",
            get(names, 0).alias("team_a"),
            get(names, 1).alias("team_b"),
        )
        .transform(with_label)
    )


def with_label(pairs: DataFrame) -> DataFrame:
    """Add `mu`, the matchup label used as a join key between games and rules."""
    return pairs.withColumn("mu", pair_label(col("team_a"), col("team_b")))


def collect_meeting_weeks(games: DataFrame) -> DataFrame:
    """Collect the distinct `weeks` in which each pair meets in each draft, in ascending order.

    A draft's byes are grouped into one row with a null label and an empty `weeks` array.
    """
    weeks = sort_array(collect_set(when(isnotnull("mu"), col("week"))))
    return games.groupBy(*DRAFT_KEY, "mu").agg(weeks.alias("weeks"))


def filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that can be checked. `week` is null if and only if the rule is marquee."""
    is_pinned = col("kind") == "pinned"
    return (
        rules.dropna(subset=["league_id", "team_a", "team_b"])
        .filter((col("kind") == "marquee") | (is_pinned & col("week").isNotNull()))
        .select(
            "league_id", "team_a", "team_b", when(is_pinned, col("week")).alias("week")
        )
    )


def aggregate_rules_by_pair(rules: DataFrame) -> DataFrame:
    """Aggregate rules to one row per league and pair, with a `featured` flag and `pinned_weeks`."""
    return (
        with_label(filter_valid_rules(rules))
        .groupBy(_PAIR_KEY)
        .agg(
            bool_or(col("week").isNull()).alias("featured"),
            collect_set("week").alias("pinned_weeks"),
        )
    )


def compute_rematch_gaps(games: DataFrame) -> DataFrame:
    """Compute the gap in weeks between every two meetings of the same pair within a draft."""
    later_weeks = F.slice("weeks", col("index") + 2, size("weeks"))
    return (
        collect_meeting_weeks(games)
        .select("*", posexplode("weeks").alias("index", "week_x"))
        .select(*DRAFT_KEY, "mu", "week_x", explode(later_weeks).alias("week_y"))
        .withColumn("week_diff", col("week_y") - col("week_x"))
    )


def find_marquee_first_weeks(
    drafts: DataFrame,
    games: DataFrame,
    rules: DataFrame,
    policy: SchedulePolicy = SchedulePolicy(),
) -> DataFrame:
    """Find the week each featured pair first meets in each of its league's drafts (null if never).

    Featured meetings are collected into an array per draft, so the output rows are never shuffled.
    """
    featured_pairs = aggregate_rules_by_pair(rules).filter("featured").select(_PAIR_KEY)
    meetings = collect_meeting_weeks(games.join(featured_pairs, _PAIR_KEY, "left_semi"))
    meetings_by_draft = materialize(
        union_batches(
            [meetings.select(*DRAFT_KEY, struct("mu", "weeks").alias("met")), drafts]
        )
        .groupBy(DRAFT_KEY)
        .agg(sort_array(collect_list("met")).alias("met"))
    )
    index = array_position("met.mu", col("mu")).cast("int") - 1
    first_week = first_element("weeks")
    return (
        tiled_join(meetings_by_draft, featured_pairs, ["league_id"])
        .withColumn("weeks", get("met", index)["weeks"])
        .select(
            *DRAFT_KEY,
            "mu",
            first_week.alias("first_week"),
            element_count("weeks").cast("bigint").alias("meetings"),
            policy.forbids(first_week).alias("forbidden"),
        )
    )


def check_drafts(
    drafts: DataFrame | None,
    games: DataFrame,
    rules: DataFrame,
    policy: SchedulePolicy = SchedulePolicy(),
) -> DataFrame:
    """Run the three checks on each draft. `drafts` is only needed to include drafts with no games.

    Each draft's count of satisfied rules is compared with its league's required count, which avoids
    a fan-out join between drafts and rules.
    """
    pair_rules = aggregate_rules_by_pair(rules)
    required_counts = pair_rules.groupBy("league_id").agg(
        count_if("featured").alias("marquee_wanted"),
        F.sum(size("pinned_weeks")).alias("pins_wanted"),
    )
    weeks = col("weeks")
    first_week = first_element("weeks")
    gaps = transform(weeks, lambda week, index: get(weeks, index + 1) - week)
    valid_marquee_week = when(col("featured") & ~policy.forbids(first_week), first_week)
    pairs = collect_meeting_weeks(games).join(pair_rules, _PAIR_KEY, "left")
    draft_stats = (
        (pairs if drafts is None else union_batches([pairs, drafts]))
        .groupBy(DRAFT_KEY)
        .agg(
            size(collect_set(valid_marquee_week)).alias("marquee_met"),
            total(element_count(array_intersect(weeks, "pinned_weeks"))).alias(
                "pins_met"
            ),
            F.min(array_min(gaps)).alias("min_gap"),
            bool_or(weeks.isNotNull()).alias("has_games"),
        )
    )
    min_gap = col("min_gap")
    return (
        join_zero_fill(
            draft_stats, prepare_for_skew_join(required_counts), ["league_id"]
        )
        .select(
            *DRAFT_KEY,
            "has_games",
            (col("marquee_met") == col("marquee_wanted")).alias("marquee_ok"),
            (col("pins_met") == col("pins_wanted")).alias("pinned_ok"),
            min_gap,
            (min_gap.isNull() | (min_gap > policy.quick_rematch_gap)).alias(
                "rematch_ok"
            ),
        )
        .withColumn("passed", first_failed_check().isNull())
    )


def first_failed_check() -> Column:
    """Return the name of the first failed check in a `check_drafts` row, or null if all pass."""
    return coalesce(*[when(~col(f"{check}_ok"), check) for check in CHECKS])


def count_failures(check_results: DataFrame) -> DataFrame:
    """Count each league's drafts by their first failed check."""
    failed_check = first_failed_check()
    return check_results.groupBy("league_id").agg(
        count("*").alias("candidates"),
        *[count_if(failed_check == check).alias(f"{check}_fails") for check in CHECKS],
        count_if("passed").alias("passes"),
    )


def choose_drafts(check_results: DataFrame) -> DataFrame:
    """Select each league's first passing, non-empty `candidate`, or null if there is none."""
    eligible_candidate = when(col("passed") & col("has_games"), col("candidate"))
    return check_results.groupBy("league_id").agg(
        F.min(eligible_candidate).alias("candidate")
    )


def audit_draft_structure(
    drafts: DataFrame,
    games: DataFrame,
    teams: DataFrame,
    season_weeks: int = SEASON_WEEKS,
) -> DataFrame:
    """Check that each draft schedules every team in its league exactly once per week.

    Missing team-weeks are counted as expected minus present, so they are never enumerated.
    """
    in_season = col("week") <= season_weeks
    is_team = col("is_team")
    team_appearances = (
        games.withColumn("team", explode(array("team_a", "team_b")))
        .dropna(subset="team")
        .groupBy(*DRAFT_KEY, "team", "week")
        .agg(count("*").alias("listed"))
        .groupBy(*DRAFT_KEY, "team")
        .agg(
            count_if(in_season).alias("present"),
            count_if(in_season & (col("listed") > 1)).alias("doubled"),
            sum_where(in_season, "listed").alias("listed_in_season"),
            F.sum("listed").alias("listed"),
        )
        .join(teams.withColumn("is_team", lit(True)), ["league_id", "team"], "left")
    )
    draft_stats = (
        union_batches([team_appearances, drafts])
        .groupBy(DRAFT_KEY)
        .agg(
            sum_where(is_team, "present").alias("present"),
            sum_where(is_team, "doubled").alias("doubled"),
            (total("listed") - sum_where(is_team, "listed_in_season")).alias("strays"),
        )
    )
    league_sizes = teams.groupBy("league_id").agg(count("*").alias("teams"))
    missing_count = col("teams") * season_weeks - col("present")
    violation_count = missing_count + col("doubled") + col("strays")
    return join_zero_fill(
        draft_stats, prepare_for_skew_join(league_sizes), ["league_id"]
    ).select(
        *DRAFT_KEY,
        "teams",
        missing_count.alias("missing"),
        "doubled",
        "strays",
        ((col("teams") > 0) & (violation_count == 0)).alias("sound"),
    )


def simulate_win_ranges(games: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute each team's min, max and mean wins across its league's drafts using actual scores."""
    weekly_scores = scores.groupBy(*LEAGUE_WEEK_KEY, "username").agg(
        F.max("points").alias("points")
    )
    matchups = (
        games.filter(col("team_a") != col("team_b"))
        .select(*DRAFT_KEY, "week", "team_a", "team_b")
        .distinct()
    )
    for side in "ab":
        side_scores = weekly_scores.withColumnsRenamed(
            {"username": f"team_{side}", "points": f"points_{side}"}
        )
        matchups = matchups.join(side_scores, [*LEAGUE_WEEK_KEY, f"team_{side}"])
    margin = col("points_a") - col("points_b")
    outcomes = create_map("team_a", margin > 0, "team_b", margin < 0)
    return (
        matchups.select(*DRAFT_KEY, explode(outcomes).alias("team", "won"))
        .groupBy(*DRAFT_KEY, "team")
        .agg(count_if("won").alias("wins"))
        .groupBy("league_id", "team")
        .agg(
            count("*").alias("candidates"),
            F.min("wins").alias("min_wins"),
            F.max("wins").alias("max_wins"),
            safe_divide(F.sum("wins"), count("*")).alias("mean_wins"),
        )
    )
