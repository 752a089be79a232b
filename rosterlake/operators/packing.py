"""Compact lineup encoding that reduces shuffle and sort size.

Unpacked, each ID takes 16 bytes in a row and each score takes 8. Packed, the IDs form one delimited
string, each score takes 2 bytes and each starter takes 1. Maps and arrays that can't be encoded
losslessly are left unpacked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    element_at,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    rint,
    size,
    split,
    transform,
    when,
)

_POINTS_TYPE = "decimal(10,2)"
_UNPACKED_DTYPES = {
    ("starters", "array<string>"),
    ("players_points", f"map<string,{_POINTS_TYPE}>"),
}
_IDS = "_player_ids"
_HUNDREDTHS = "_hundredths"
_SLOTS = "_starter_slots"
_SEPARATOR = ","
_MAX_POINTS = 327
_MAX_SLOTS = 127


def pack_players(lineups: DataFrame) -> DataFrame:
    """Pack `starters` and `players_points` if both are present and match the feed's schema."""
    if not _UNPACKED_DTYPES <= set(lineups.dtypes):
        return lineups
    ids = map_keys("players_points")
    points = map_values("players_points")
    delimited_ids = array_join(ids, _SEPARATOR)
    # False for an empty map, duplicate IDs, or an ID that contains the separator.
    ids_round_trip = split(delimited_ids, _SEPARATOR) == array_distinct(ids)
    points_in_range = (array_min(points) >= -_MAX_POINTS) & (
        array_max(points) <= _MAX_POINTS
    )
    scaled_points = transform(
        points, lambda value: rint(value.cast("double") * 100).cast("short")
    )
    slots = transform(
        "starters", lambda starter: array_position(ids, starter).cast("byte")
    )
    return (
        lineups.withColumn(_IDS, when(ids_round_trip & points_in_range, delimited_ids))
        .withColumn(_HUNDREDTHS, when(isnotnull(_IDS), scaled_points))
        .withColumn(_SLOTS, when(isnotnull(_IDS) & (size(ids) <= _MAX_SLOTS), slots))
        .withColumn(_SLOTS, when(array_min(_SLOTS) > 0, col(_SLOTS)))
        .withColumn("starters", when(isnull(_SLOTS), col("starters")))
        .withColumn("players_points", when(isnull(_IDS), col("players_points")))
    )


def unpack_players(packed: DataFrame) -> DataFrame:
    """Restore the columns encoded by `pack_players`."""
    if _IDS not in packed.columns:
        return packed
    ids = col(_IDS)
    scale_factor = lit("0.01").cast("decimal(2,2)")
    points = transform(
        _HUNDREDTHS, lambda value: (value * scale_factor).cast(_POINTS_TYPE)
    )
    unpacked = {
        "starters": transform(_SLOTS, lambda slot: element_at(ids, slot.cast("int"))),
        "players_points": map_from_arrays(ids, points),
    }
    return (
        packed.withColumn(_IDS, split(ids, _SEPARATOR))
        .withColumns({name: coalesce(name, value) for name, value in unpacked.items()})
        .drop(_IDS, _HUNDREDTHS, _SLOTS)
    )
