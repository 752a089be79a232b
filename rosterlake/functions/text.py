"""String expressions for digit parsing, sheet cells, player names and game labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    lit,
    nullif,
    replace,
    when,
)

# Missing-value placeholders used by the manually maintained sheets and the player catalog.
MISSING_CELL = "NA"
MISSING_NAME = "nan"


def digits_to_int(text: Column, min_digits: int, max_digits: int) -> Column:
    """Parse a string of `min_digits` to `max_digits` ASCII digits as an integer; otherwise null."""
    return when(
        text.rlike(rf"\A[0-9]{{{min_digits},{max_digits}}}\z"), text.try_cast("int")
    )


def season_year(season: Column) -> Column:
    """Parse a season as an integer; null unless it is exactly four digits."""
    return digits_to_int(season, 4, 4)


def blank_cells_to_null(sheet: DataFrame) -> DataFrame:
    """Replace strings that are empty or exactly `NA` with null."""
    return sheet.replace(["", MISSING_CELL], None)


def player_name(full_name: Column, player_id: Column) -> Column:
    """Return the display name, falling back to the id for team defences and unnamed players."""
    return coalesce(nullif(full_name, lit(MISSING_NAME)), player_id)


def pair_label(team_a: Column, team_b: Column) -> Column:
    """Format two teams as `[A, B]`, sorted and with apostrophes removed. Null if either is null."""
    label = concat(
        lit("["), least(team_a, team_b), lit(", "), greatest(team_a, team_b), lit("]")
    )
    return when(team_a.isNotNull() & team_b.isNotNull(), replace(label, lit("'")))
