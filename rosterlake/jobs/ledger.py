"""Track the stored fetch of each record so that stale data never overwrites it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from rosterlake.functions.buckets import BUCKET
from rosterlake.operators.fetches import latest_fetch
from rosterlake.operators.joins import repartition_by_size
from rosterlake.operators.keys import TEAM_WEEK_KEY, TEAM_KEY, TRANSACTION_KEY
from rosterlake.session import cached, materialized
from rosterlake.sources.warehouse import IdempotencyToken, Warehouse


@dataclass(frozen=True)
class FetchLedger:
    """A state table that tracks each record's `key`, `season` and `fetched_at`.

    The table is partitioned by the first key column. `joined_by` is the subset of `key` used as
    the equi-join key between fetches and ledger entries; only a few records may share a value.
    """

    table: str
    key: Sequence[str]
    joined_by: Sequence[str]

    @contextmanager
    def admit(
        self,
        fetches: DataFrame,
        warehouse: Warehouse,
        token: IdempotencyToken | None = None,
    ) -> Iterator[DataFrame]:
        """Yield the latest fetch of each record that is new or newer than its stored version.

        Existing records are flagged with `is_stored` and include their `stored_season`. The ledger
        is updated only after the `with` block succeeds, so a retry sees the same fetches again.
        """
        # The keys both prune the ledger scan and filter its rows. Caching gives Spark their size,
        # so a small key set can be looked up without shuffling the ledger.
        with cached(
            repartition_by_size(fetches.select(*self.key).distinct(), *self.key)
        ) as keys:
            newer_fetches = self._newer(fetches, keys, warehouse)
            with materialized(warehouse.spark, newer_fetches) as accepted:
                yield accepted
                if not accepted.isEmpty():
                    # Exclude new records from the replaced keys, which every later lookup reads.
                    replaced_keys = accepted.filter("is_stored").select(*self.key)
                    self.enter(accepted, warehouse, replaced_keys, token)

    def _newer(
        self, fetches: DataFrame, keys: DataFrame, warehouse: Warehouse
    ) -> DataFrame:
        latest = latest_fetch(fetches, self.key)
        if not warehouse.exists(self.table):
            null_season = lit(None).cast("int")
            return latest.withColumns(
                {"stored_season": null_season, "is_stored": lit(False)}
            )
        key_struct = struct(*self.key)
        stored = latest_fetch(
            warehouse.read(self.table, matching=keys), self.key
        ).select(
            key_struct.alias("stored_key"),
            col("season").alias("stored_season"),
            col("fetched_at").alias("stored_at"),
        )
        is_newer = isnull("stored_at") | (col("fetched_at") > col("stored_at"))
        # Compare the full key with `between`: an equality would reshuffle the fetches on that key.
        join_conditions = [
            col(name) == col("stored_key")[name] for name in self.joined_by
        ]
        join_conditions.append(key_struct.between(col("stored_key"), col("stored_key")))
        return (
            latest.join(stored, join_conditions, "left")
            .filter(is_newer)
            .withColumn("is_stored", isnotnull("stored_key"))
            .drop("stored_key", "stored_at")
        )

    def enter(
        self,
        fetches: DataFrame,
        warehouse: Warehouse,
        replaced_keys: DataFrame | None = None,
        token: IdempotencyToken | None = None,
    ) -> None:
        """Merge fetches into the ledger, replacing the entries that match `replaced_keys`."""
        entries = fetches.select(*dict.fromkeys([*self.key, "season", "fetched_at"]))
        partition_cols = self.key[:1]
        warehouse.merge(
            self.table,
            entries.hint("rebalance", *partition_cols),
            replaced_keys,
            partition_cols,
            token,
        )

    def forget(self, warehouse: Warehouse) -> None:
        """Drop the ledger table. Use this when the rows it tracks no longer exist."""
        if warehouse.exists(self.table):
            warehouse.drop(self.table)


LINEUP_LEDGER = FetchLedger("lineup_fetches", ["season", *TEAM_WEEK_KEY], TEAM_KEY)
TRANSACTION_LEDGER = FetchLedger(
    "transaction_fetches", [BUCKET, *TRANSACTION_KEY], [BUCKET, *TRANSACTION_KEY]
)
