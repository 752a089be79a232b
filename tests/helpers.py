from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake import Warehouse, build_session
from rosterlake.functions.amounts import cast_decimals_to_double
from rosterlake.plans.statements import SqlRegistry
from tests.duck import assert_matches_sql, run_sql

SQL = SqlRegistry()


def start_spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # One test simulates executor loss after each of a load's six writes.
        "spark.stage.maxConsecutiveAttempts": "7",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def make_arrow_table(rows: Iterable[tuple | dict], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(rows: Iterable[tuple | dict], ddl: str) -> DataFrame:
    """Create a DataFrame in the active session, using Arrow to preserve map entry order."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(rows, ddl), StructType.fromDDL(ddl)
    )


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def query_relation(relation: str, data_dir: object) -> list[dict]:
    """Evaluate a registered SQL relation in DuckDB and return its rows."""
    return run_sql(SQL[relation], str(data_dir)).to_pylist()


def assert_matches_relation(df: DataFrame, relation: str, data_dir: object) -> None:
    assert_matches_sql(cast_decimals_to_double(df), SQL[relation], str(data_dir))


class SimulatedCrash(Exception):
    pass


class CrashingWarehouse(Warehouse):
    """Simulates a crash after the given table's files are written but before they are committed."""

    def __init__(self, warehouse: Warehouse, table: str):
        super().__init__(warehouse.spark, warehouse.root)
        self.table = table

    def _commit(self, name, version) -> None:
        if name == self.table:
            raise SimulatedCrash(name)
        super()._commit(name, version)
