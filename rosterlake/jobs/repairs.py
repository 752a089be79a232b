"""Repair warehouse tables by applying score corrections and removing duplicate rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    col,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rosterlake.functions.amounts import coalesce_zero
from rosterlake.jobs.ledger import LINEUP_LEDGER
from rosterlake.league import LeagueTables
from rosterlake.operators.keys import (
    LEAGUE_WEEK_KEY,
    PLAYER_WEEK_KEY,
    ROSTER_SPOT_KEY,
    TEAM_KEY,
)
from rosterlake.operators.lineups import (
    pair_opponents,
    player_results,
    scores_from_results,
)
from rosterlake.session import materialize
from rosterlake.sources.warehouse import IdempotencyToken, Warehouse

CHANGE_LOG_TABLE = "results_changes"

_COMPARED_COLUMNS = ("points", "is_starter", "matchup_id")
_ROWS_PER_TASK = 1_500_000
_WEEKS_PER_SEASON = 18
# Below this many rows per roster spot, a season's weekly counters are larger than the raw rows.
_LEAST_ROWS_PER_SPOT = 4


def diff_results(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys that differ between two result versions, with the `action` and both rows."""

    def nest_payload(results: DataFrame, alias: str) -> DataFrame:
        payload_cols = [
            column for column in results.columns if column not in PLAYER_WEEK_KEY
        ]
        return results.select(*PLAYER_WEEK_KEY, struct(*payload_cols).alias(alias))

    before, after = (
        struct(*[f"{side}.{name}" for name in _COMPARED_COLUMNS])
        for side in ("old", "new")
    )
    action = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(before != after, "update")
    )
    return (
        nest_payload(old, "old")
        .join(nest_payload(new, "new"), PLAYER_WEEK_KEY, "full")
        .withColumn("action", action)
        .dropna(subset="action")
    )


def upsert_results(corrections: LeagueTables, warehouse: Warehouse) -> DataFrame:
    """Merge lineups that are newer than the stored ones into `results`, and return the changes.

    A corrected lineup replaces all of its player rows, even if it is empty. Fetches that are no
    newer than the stored version are ignored, and only changed rows are written. Changes are first
    logged to `results_changes`, keyed by the table version they apply to, so a retry neither loses
    nor duplicates log entries.
    """
    with LINEUP_LEDGER.admit(corrections.lineups, warehouse) as lineups:
        return _replace_lineups(lineups, warehouse)


def _replace_lineups(lineups: DataFrame, warehouse: Warehouse) -> DataFrame:
    version = warehouse.version("results")
    existing = warehouse.look_up("results", lineups.select(*LINEUP_LEDGER.key))
    changes = materialize(diff_results(existing, player_results(lineups)))
    change_log = changes.select(
        *PLAYER_WEEK_KEY,
        "action",
        *[
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in ("points", "is_starter")
            for side in ("old", "new")
        ],
    )
    if not changes.isEmpty():
        versioned_log = change_log.withColumn("applied_to_version", lit(version))
        warehouse.append(
            CHANGE_LOG_TABLE, versioned_log, mark=IdempotencyToken("upsert", version)
        )
        upserts = changes.dropna(subset="new").select(*PLAYER_WEEK_KEY, "new.*")
        delete_keys = changes.dropna(subset="old").select(
            "old.season", *PLAYER_WEEK_KEY
        )
        warehouse.merge("results", upserts, delete_keys)
    return change_log


def rebuild_games(warehouse: Warehouse, weeks: DataFrame) -> None:
    """Recompute `matchup` from the stored `results` for the given league weeks."""
    weeks = materialize(weeks.select(LEAGUE_WEEK_KEY).distinct())
    scores = scores_from_results(warehouse.read("results", matching=weeks))
    warehouse.merge("matchup", pair_opponents(scores), weeks, ["season"])


def remove_duplicates(warehouse: Warehouse, name: str) -> None:
    """Rewrite a table without exact duplicate rows.

    The new version is committed only once it is fully written, so no staging table is left behind
    and a failure causes no data loss.
    """
    df = warehouse.read(name)
    key = TEAM_KEY if set(PLAYER_WEEK_KEY) <= set(df.columns) else df.columns
    # Shuffle rows store strings last, in column order. Moving `player_id` first puts it next to the
    # points, so the values shared by a lineup's rows are contiguous and compress better.
    reordered = df.select(sorted(df.columns, key=lambda column: column != "player_id"))
    warehouse.rewrite(
        name, _repartition_for_grouping(reordered, key).distinct().select(df.columns)
    )


def _repartition_for_grouping(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition stored rows by `key` into partitions small enough to aggregate in memory.

    Most rows are distinct, so partial aggregation before the shuffle would only spill. A team's
    rows are similar and compress well when they share a partition.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(df.count() / _ROWS_PER_TASK))
    return df.repartition(num_partitions, *[df[f"`{name}`"] for name in key])


def repair_results(warehouse: Warehouse) -> DataFrame:
    """Deduplicate `results` and count the remaining conflicting player weeks per league."""
    counts_before = (
        warehouse.read("results")
        .groupBy("league_id")
        .agg(F.count("*").alias("rows_before"))
    )
    remove_duplicates(warehouse, "results")
    return counts_before.join(
        _count_rows_and_conflicts(warehouse.read("results")), "league_id"
    )


def _count_rows_and_conflicts(results: DataFrame) -> DataFrame:
    """Count each league's rows and its player weeks with more than one row.

    A repair colocates each team's rows, so with one counter per week, partial aggregation reduces a
    player's season on a roster to one row before the shuffle. Out-of-range weeks get extra rows.
    When the reduction would be small, as in week 1, rows are shuffled without pre-aggregation.
    """
    spot_key = [*ROSTER_SPOT_KEY, ceil(col("week") / _WEEKS_PER_SEASON)]
    row_count = F.count("*")
    num_rows, num_spots = results.agg(
        row_count, approx_count_distinct(xxhash64(*spot_key))
    ).first()
    if num_rows >= _LEAST_ROWS_PER_SPOT * num_spots:
        grouped = results.groupBy(*spot_key)
        week_index = coalesce_zero(pmod("week", _WEEKS_PER_SEASON))
        weekly_counts = [count_if(week_index == n) for n in range(_WEEKS_PER_SEASON)]
    else:
        grouped = _repartition_for_grouping(
            results.select(PLAYER_WEEK_KEY), TEAM_KEY
        ).groupBy(PLAYER_WEEK_KEY)
        weekly_counts = [row_count]
    conflict_count = sum((count > 1).cast("int") for count in weekly_counts)
    return (
        grouped.agg(row_count.alias("rows"), conflict_count.alias("clashes"))
        .groupBy("league_id")
        .agg(F.sum("rows").alias("rows_after"), F.sum("clashes").alias("conflicts"))
    )
