"""Build the player catalog's current and history tables, and infer its attribute types."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    isnull,
    lag,
    map_values,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from rosterlake.functions.documents import attribute_kinds, attributes, infer_json_types
from rosterlake.functions.text import digits_to_int, player_name

TRACKED_ATTRIBUTES = ["team", "position", "injury_status"]
HISTORY_COLUMNS = ["player_id", "valid_from", "valid_to", *TRACKED_ATTRIBUTES]

_SQL_TYPES = {"integer": "bigint", "empty": "string"}


def get_latest_snapshot(docs: DataFrame) -> DataFrame:
    """Return the most recently fetched entries. Each `fetched_at` identifies a full snapshot."""
    return docs.filter(col("fetched_at") == docs.agg(F.max("fetched_at")).scalar())


def parse_entries(docs: DataFrame) -> DataFrame:
    """Parse each entry's `attributes` and record any validation error in `problem`."""
    validation_error = (
        when(col("doc").isNull(), "no_document")
        .when(col("attributes").isNull(), "not_an_object")
        .when(
            ~_get_attribute("player_id").eqNullSafe(col("player_key")),
            "wrong_player_id",
        )
    )
    # The explode blocks predicate pushdown, so downstream filters don't each repeat the parse.
    parsed = docs.withColumn("attributes", explode(array(attributes(col("doc")))))
    return parsed.withColumn("problem", validation_error)


def with_validity(docs: DataFrame) -> DataFrame:
    """Add a `valid` flag indicating whether each entry would be loaded."""
    return parse_entries(docs).select(*docs.columns, isnull("problem").alias("valid"))


def filter_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return parsed entries that failed validation, with their raw text."""
    return entries.filter(col("problem").isNotNull()).drop("attributes")


def players_table(
    entries: DataFrame, extra_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per valid entry, with common attributes as columns and all of them in a map.

    `extra_columns` promotes additional attributes to columns of the given SQL types. Values that
    can't be cast become null in those columns.
    """
    non_null_values = F.filter(
        map_values("attributes"), lambda value: value.isNotNull()
    )
    extra_types = (extra_columns or {}).items()
    return entries.filter(col("problem").isNull()).select(
        col("player_key").alias("player_id"),
        player_name(_get_attribute("full_name"), col("player_key")).alias(
            "player_name"
        ),
        *[
            _get_attribute(name).alias(name)
            for name in ("full_name", "position", "team")
        ],
        digits_to_int(_get_attribute("age"), 1, 3).alias("age"),
        size(non_null_values).alias("attribute_count"),
        *[
            _cast_text(_get_attribute(name), sql_type).alias(name)
            for name, sql_type in extra_types
        ],
        "attributes",
    )


def explode_attributes(docs: DataFrame) -> DataFrame:
    """Return one row per entry and non-null attribute, with the value in a type-specific column."""
    json_type = col("kind")
    raw_value = col("attributes")[col("attribute")]
    exploded_types = explode(infer_json_types(col("doc"))).alias("attribute", "kind")
    return (
        parse_entries(docs)
        .select("*", exploded_types)
        .filter(json_type != "null")
        .select(
            "fetched_at",
            "player_key",
            "attribute",
            "kind",
            when(json_type.isin("string", "boolean"), raw_value).alias("text_value"),
            when(json_type == "number", raw_value.try_cast("double")).alias(
                "number_value"
            ),
            when(json_type.isin("array", "object"), raw_value).alias("json_value"),
        )
    )


def infer_attribute_types(docs: DataFrame) -> DataFrame:
    """Infer the narrowest column type for each attribute per snapshot, to detect schema drift."""
    value_type = col("kind")

    def has_only_types(*allowed_types: str) -> Column:
        return bool_and(value_type.isin("null", *allowed_types))

    inferred_type = (
        when(has_only_types(), "empty")
        .when(has_only_types("boolean"), "boolean")
        .when(has_only_types("integer"), "integer")
        .when(has_only_types("integer", "double"), "double")
        .otherwise("string")
    )
    exploded_types = explode(attribute_kinds(col("doc"))).alias("attribute", "kind")
    return (
        docs.select("fetched_at", exploded_types)
        .groupBy("fetched_at", "attribute")
        .agg(
            count("*").alias("present"),
            count_if(value_type != "null").alias("filled"),
            inferred_type.alias("inferred_type"),
        )
    )


def infer_extra_columns(docs: DataFrame, most: int = 1000) -> dict[str, str]:
    """Infer the `extra_columns` mapping for all additional attributes in the latest snapshot.

    Attributes whose names are invalid identifiers or collide case-insensitively stay in the map.
    """
    type_rows = (
        infer_attribute_types(get_latest_snapshot(docs))
        .orderBy("attribute")
        .take(most + 1)
    )
    if len(type_rows) > most:
        raise ValueError(
            f"the catalog has over {most} attributes; choose the columns by hand"
        )
    base_columns = players_table(parse_entries(docs)).columns
    name_counts = Counter(
        [*base_columns, *(row.attribute.lower() for row in type_rows)]
    )
    return {
        row.attribute: _SQL_TYPES.get(row.inferred_type, row.inferred_type)
        for row in type_rows
        if row.attribute.isidentifier() and name_counts[row.attribute.lower()] == 1
    }


def attribute_periods(
    docs: DataFrame, open_periods: DataFrame | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each player's team, position and injury status.

    A period runs from `valid_from` to the first snapshot in which the player is changed, absent or
    invalid; `valid_to` is null while it is open. `open_periods` holds the periods still open just
    before the first snapshot in `docs`. They are returned either extended or closed.
    """
    # The array holds one timestamp per snapshot, regardless of the number of players.
    snapshots = docs.agg(sort_array(collect_set("fetched_at")).alias("times"))
    intervals = snapshots.select(
        "times", posexplode("times").alias("index", "fetched_at")
    ).select("fetched_at", get("times", col("index") + 1).alias("valid_to"))
    periods = (
        parse_entries(docs)
        .filter(col("problem").isNull())
        .join(intervals, "fetched_at")
        .select(
            col("player_key").alias("player_id"),
            col("fetched_at").alias("valid_from"),
            "valid_to",
            *[_get_attribute(name).alias(name) for name in TRACKED_ATTRIBUTES],
        )
    )
    if open_periods is not None:
        first_fetched_at = docs.agg(F.min("fetched_at")).scalar()
        periods = periods.unionByName(
            open_periods.withColumn("valid_to", first_fetched_at)
        )
    return _merge_adjacent_periods(periods)


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    player_window = Window.partitionBy("player_id").orderBy("valid_from")
    tracked_values = struct(*TRACKED_ATTRIBUTES)
    extends_previous = (lag("valid_to").over(player_window) == col("valid_from")) & (
        lag(tracked_values).over(player_window) == tracked_values
    )
    return (
        periods.withColumn("opens", when(extends_previous, 0).otherwise(1))
        .withColumn("period", F.sum("opens").over(player_window))
        .groupBy("player_id", "period", *TRACKED_ATTRIBUTES)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .select(HISTORY_COLUMNS)
    )


def _get_attribute(name: str) -> Column:
    return col("attributes")[name]


def _cast_text(text: Column, sql_type: str) -> Column:
    """Cast text to `sql_type`, falling back to a cast via decimal for integers written like `2.0`."""
    decimal_value = text.try_cast("decimal(38,10)")
    integer_text = when(
        decimal_value % 1 == 0, decimal_value.try_cast("bigint").cast("string")
    )
    return coalesce(text.try_cast(sql_type), integer_text.try_cast(sql_type))
