"""Raw input feeds for all leagues, read from Parquet tables or a landing directory."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlake.operators.joins import bloom_semi_join
from rosterlake.session import apply_plan_settings
from rosterlake.sources import landing
from rosterlake.sources.files import Folder
from rosterlake.sources.schemas import PLAYOFF_FEEDS, PRIZE_SHEETS, SCHEMAS


class Feeds:
    """Input tables keyed by name, as in `feeds["matchups"]`, and opened lazily on first access."""

    def __init__(self, open_feed: Callable[[str], DataFrame]):
        self._open_feed = open_feed
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, multiline: bool = False) -> Feeds:
        """Open the feeds in `data_dir`, each from a `<name>.parquet` table or raw landing files.

        Landing files are CSV for prize sheets and JSON otherwise: a single `<name>.csv` or
        `<name>.json`, or any number of files in `<name>/`. Missing playoff feeds are read as empty.
        """
        apply_plan_settings(spark)
        root = Folder(spark, data_dir)

        def open_feed(name: str) -> DataFrame:
            if root.contains(f"{name}.parquet"):
                return spark.read.schema(SCHEMAS[name]).parquet(
                    f"{data_dir}/{name}.parquet"
                )
            file_name = f"{name}.csv" if name in PRIZE_SHEETS else f"{name}.json"
            landing_path = next(filter(root.contains, (name, file_name)), None)
            if landing_path is None and name in PLAYOFF_FEEDS:
                return spark.createDataFrame([], SCHEMAS[name])
            if landing_path is None:
                raise FileNotFoundError(
                    f"{data_dir} has neither {name}.parquet nor {name}/ nor {file_name}"
                )
            if name in PRIZE_SHEETS:
                return landing.read_sheet(spark, f"{data_dir}/{landing_path}", name)
            return landing.read_feed(
                spark, f"{data_dir}/{landing_path}", name, multiline
            )

        return cls(open_feed)

    @classmethod
    def of(cls, **tables: DataFrame) -> Feeds:
        """Create feeds from existing DataFrames."""
        return cls(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open_feed(name)
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> Feeds:
        """Return a copy with the given feeds overridden."""
        return Feeds(lambda name: overrides[name] if name in overrides else self[name])

    def for_leagues(self, league_ids: Collection[str]) -> Feeds:
        """Filter to the given leagues, with predicate pushdown and partition pruning."""
        return self._narrowed(
            lambda df: df.filter(col("league_id").isin(list(league_ids)))
        )

    def for_leagues_in(self, leagues: DataFrame) -> Feeds:
        """Filter to the leagues in the `league_id` column of a DataFrame of any size.

        A Bloom filter drops other leagues at read time, so even a large join avoids sorting them.
        """
        return self._narrowed(
            lambda df: bloom_semi_join(df, leagues.select("league_id"))
        )

    def _narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Feeds:
        return Feeds(
            lambda name: (
                filter_fn(self[name])
                if "league_id" in self[name].columns
                else self[name]
            )
        )
