"""Report physical versus live row counts for warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rosterlake.sources.warehouse import Warehouse


def build_storage_report(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Return each table's current `live_rows` and its `held_rows` across all data files.

    A dropped table has no live rows. Computing `held_rows` reads only the Parquet footers.
    """
    recursive_reader = warehouse.spark.read.schema(StructType()).option(
        "recursiveFileLookup", True
    )
    row_counts = [
        (
            table_name,
            warehouse.read(table_name).count() if warehouse.exists(table_name) else 0,
            recursive_reader.parquet(f"{warehouse.root}/{table_name}/rows").count(),
        )
        for table_name in table_names
    ]
    schema = "table_name string, live_rows bigint, held_rows bigint"
    return warehouse.spark.createDataFrame(row_counts, schema)
