"""Queries on manager and league relationships across seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.league import LeagueTables
from rosterlake.operators import membership, networks
from rosterlake.sources.feeds import Feeds


def manager_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the managers in each first-season cohort who remain active in later seasons."""
    return membership.manager_retention(LeagueTables.open(spark, data_dir).members)


def manager_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each manager's names, showing where grouping by name would split or merge careers."""
    return membership.name_history(LeagueTables.open(spark, data_dir).members)


def league_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build multi-season league histories by following each league's previous-season link."""
    return networks.league_lineage(Feeds.open(spark, data_dir)["leagues"])


def manager_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group managers into communities by shared league membership."""
    return networks.manager_communities(Feeds.open(spark, data_dir)["league_users"])
