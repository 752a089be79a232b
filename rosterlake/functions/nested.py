"""Array and map expressions that treat null as an empty collection.

"First" refers to source document order, not sorted order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    get,
    greatest,
    lit,
    map_keys,
    map_values,
    size,
    when,
)


def first_element(array: Column | str) -> Column:
    """Return the first element, or null if there is none."""
    return get(array, 0)


def first_map_key(mapping: Column | str) -> Column:
    """Return the key of the first entry, or null if there is none."""
    return first_element(map_keys(mapping))


def first_map_value(mapping: Column | str) -> Column:
    """Return the value of the first entry regardless of its key, or null if there is none."""
    return first_element(map_values(mapping))


def element_count(collection: Column | str) -> Column:
    """Return the size of an array or map, or 0 for null."""
    return greatest(size(collection), lit(0))


def player_ids(mapping: Column | str) -> Column:
    """Return the keys of a map keyed by player id, or an empty array for null."""
    return coalesce(map_keys(mapping), F.array().cast("array<string>"))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return array_compact(
        F.array(*[when(condition, label) for label, condition in conditions.items()])
    )
