"""Migrate league history from relational databases written by other tools.

The source tables have types inferred from their first rows: ids as integers, seasons as strings,
integers and points as floats, and booleans as 0 and 1. Many also have a row index column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from rosterlake.functions.text import MISSING_NAME
from rosterlake.jobs.catalog import load_catalog
from rosterlake.jobs.league_load import LEAGUE_TABLES, layout
from rosterlake.jobs.ledger import LINEUP_LEDGER
from rosterlake.session import materialize
from rosterlake.sources.database import Database
from rosterlake.sources.schemas import STORED_SCHEMAS
from rosterlake.sources.warehouse import Warehouse

# Python's string representations of missing values.
_NULL_STRINGS = [MISSING_NAME, "None"]


def import_tables(
    database: Database, warehouse: Warehouse, table_names: Sequence[str] = LEAGUE_TABLES
) -> None:
    """Overwrite the given league tables from the database, preserving duplicate rows."""
    for table_name in table_names:
        schema = database.read(table_name).schema
        int_cols = [
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        ]
        partition_col = next(
            (key for key in ("week", "season", "roster_id") if key in int_cols), None
        )
        df = cast_to_warehouse_schema(
            database.read(table_name, partition_col), table_name
        )
        warehouse.replace(table_name, df, layout(df))
        if table_name == "results":
            LINEUP_LEDGER.forget(warehouse)


def import_players(database: Database, warehouse: Warehouse, table_name: str) -> None:
    """Overwrite the player catalog from a database table with one column per attribute."""
    players = database.read(table_name).replace(_NULL_STRINGS, None)
    docs = players.select(
        col("player_id").cast("string").alias("player_key"),
        current_timestamp().alias("fetched_at"),
        to_json(struct("*")).alias("doc"),
    )
    load_catalog(materialize(docs), warehouse)


def cast_to_warehouse_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select and cast a loosely typed league table's columns to match the warehouse schema."""
    target_schema = StructType.fromDDL(STORED_SCHEMAS[table_name])
    source_schema = df.select(target_schema.names).schema
    return df.select(
        [
            _cast_to_field(field, source_schema[field.name].dataType)
            for field in target_schema
        ]
    )


def _cast_to_field(field: StructField, source_type: DataType) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        if isinstance(source_type, DoubleType | FloatType):
            # Fail only on non-null values, since an all-null column may have any inferred type.
            precision_error = raise_error(
                f"{field.name} is floating point, which rounds long ids"
            )
            value = when(value.isNotNull(), precision_error)
    elif isinstance(source_type, StringType):
        value = when(~value.isin(_NULL_STRINGS), value)
    if isinstance(field.dataType, IntegralType) and not isinstance(
        source_type, IntegralType
    ):
        # An integer may be formatted as `2.0`, which must be cast to decimal first.
        decimal_value = value.cast("decimal(38,18)")
        non_integer_error = raise_error(
            f"{field.name} has a value that is not a whole number"
        )
        value = when(decimal_value % 1 != 0, non_integer_error).otherwise(decimal_value)
    return value.cast(field.dataType).alias(field.name)
