"""Warehouse loads and analytics for fantasy sports leagues, on Apache Spark."""

from rosterlake.league import LeagueTables
from rosterlake.session import build_session
from rosterlake.sources.feeds import Feeds
from rosterlake.sources.warehouse import Warehouse

__all__ = ["Feeds", "LeagueTables", "Warehouse", "build_session"]
