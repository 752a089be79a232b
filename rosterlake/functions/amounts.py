"""Arithmetic on points and money, which remain exact decimals until the final report output."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

Amount = int | float | Decimal

MONEY_TYPE = "decimal(12,2)"


def money_literal(amount: Amount) -> Column:
    """Return a monetary amount as a decimal literal, exact to the cent."""
    return lit(str(amount)).cast(MONEY_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))


def sum_where(condition: Column, column_name: str) -> Column:
    """Sum a column over the rows matching `condition`, defaulting to 0."""
    return total(when(condition, col(column_name)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null unless the denominator is positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for output. Apply only after all sums and comparisons."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
