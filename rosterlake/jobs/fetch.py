"""Fetch feeds from the league host into a landing folder."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when

from rosterlake.league import LeagueTables
from rosterlake.operators.keys import TEAM_WEEK_KEY, LEAGUE_WEEK_KEY
from rosterlake.operators.lineups import score_lineups
from rosterlake.operators.membership import explode_horizon_weeks
from rosterlake.operators.playoffs import CONSOLATION, WINNERS
from rosterlake.operators.quality import find_incomplete_weeks
from rosterlake.sources.api import Api
from rosterlake.sources.feeds import Feeds
from rosterlake.sources.files import Folder
from rosterlake.sources.landing import write_feed, write_payloads

_log = logging.getLogger(__name__)

_WEEKLY_FEEDS = ("league_transactions", "matchups")

# Playoff fields in the host's league and bracket records. A bracket has one record per game,
# with its round `r`, matchup number `m` and teams `t1` and `t2`.
_PLAYOFF_SETTINGS_SCHEMA = "league_id string, settings struct<playoff_teams: int>"
_BRACKET_GAME_SCHEMA = (
    "league_id string, side string, r int, m bigint, t1 bigint, t2 bigint"
)


def fetch_leagues(api: Api, leagues: DataFrame, landing_dir: str) -> None:
    """Fetch all feeds needed to load the given leagues, plus playoffs for finished leagues.

    An interrupted fetch resumes from the first incomplete feed. A completed fetch can't be rerun
    in the same folder, because leagues, members and rosters have no fetch timestamp to distinguish
    versions.
    """
    spark = leagues.sparkSession
    folder = Folder(spark, landing_dir)
    tables = LeagueTables(Feeds.open(spark, landing_dir))

    def is_feed_complete(feed: str) -> bool:
        return folder.contains(f"{feed}/_SUCCESS")

    def fetch_pending_feeds(feeds: Sequence[str], requests: DataFrame) -> None:
        for feed in itertools.filterfalse(is_feed_complete, feeds):
            if Folder(spark, f"{landing_dir}/{feed}").names():
                raise FileExistsError(
                    f"{landing_dir}/{feed} holds files of no finished fetch"
                )
            _land_feed(api, feed, requests, landing_dir)

    if is_feed_complete(_WEEKLY_FEEDS[-1]):
        raise FileExistsError(
            f"{landing_dir} already holds a fetch; choose a new folder"
        )
    fetch_pending_feeds(["season_state"], spark.range(1))
    fetch_pending_feeds(["leagues"], leagues.select("league_id").distinct())
    fetch_pending_feeds(["league_users", "rosters"], tables.settings)
    fetch_pending_feeds(["playoff_settings"], tables.settings)
    fetch_pending_feeds(["playoff_matchups"], tables.finished)
    fetch_pending_feeds(_WEEKLY_FEEDS, explode_horizon_weeks(tables.horizon))


def fetch_missing_weeks(spark: SparkSession, api: Api, landing_dir: str) -> None:
    """Backfill the league weeks whose line-ups are missing or incomplete."""
    feeds = Feeds.open(spark, landing_dir)
    weeks = find_incomplete_weeks(
        LeagueTables(feeds).horizon, feeds["rosters"], feeds["matchups"]
    )
    # Fetch line-ups last: once they are written, the week counts as complete and is not retried.
    for feed in _WEEKLY_FEEDS:
        _land_feed(api, feed, weeks, landing_dir)


def fetch_catalog(spark: SparkSession, api: Api, landing_dir: str) -> None:
    """Fetch a new player catalog snapshot into the landing folder."""
    _land_feed(api, "player_docs", spark.range(1), landing_dir)


def _land_feed(api: Api, feed: str, requests: DataFrame, landing_dir: str) -> None:
    path = f"{landing_dir}/{feed}"
    if feed == "league_transactions":
        payloads = api.fetch(feed, requests).select(
            "payload", *LEAGUE_WEEK_KEY, "created", "fetched_at"
        )
        write_payloads(payloads, path)
    elif feed == "playoff_settings":
        write_feed(
            api.fetch("leagues", requests, _PLAYOFF_SETTINGS_SCHEMA).select(
                "league_id", "settings.*"
            ),
            path,
        )
    elif feed == "playoff_matchups":
        write_feed(_fetch_playoff_scores(api, requests), path)
    else:
        write_feed(api.fetch(feed, requests).drop("payload"), path)
    _log.info("%s has landed in %s", feed, landing_dir)


def _fetch_playoff_scores(api: Api, leagues: DataFrame) -> DataFrame:
    """Fetch each team's line-up score for every game in the winners and consolation brackets."""
    bracket_requests = leagues.withColumn("side", explode(lit(["winners", "losers"])))
    team_games = (
        api.fetch("brackets", bracket_requests, _BRACKET_GAME_SCHEMA)
        .join(leagues, "league_id")
        .select(
            "league_id",
            (col("playoff_week_start") + col("r") - 1).alias("week"),
            explode(array("t1", "t2")).alias("roster_id"),
            when(col("side") == "winners", WINNERS)
            .otherwise(CONSOLATION)
            .alias("bracket"),
            col("m").alias("matchup_id"),
        )
    )
    lineups = api.fetch(
        "matchups", team_games.select(LEAGUE_WEEK_KEY).dropna().distinct()
    )
    return team_games.join(
        score_lineups(lineups).select(*TEAM_WEEK_KEY, "points", "fetched_at"),
        TEAM_WEEK_KEY,
    )
