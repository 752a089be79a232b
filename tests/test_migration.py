"""History migrated from a loosely typed database must match the same data loaded from the feeds."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, NumericType

from rosterlake.cli import main
from rosterlake.jobs.migration import cast_to_warehouse_schema
from rosterlake.session import materialize
from rosterlake.sources.database import Database
from rosterlake.sources.schemas import STORED_SCHEMAS
from tests.helpers import bag, make_df


def cast_to_legacy_types(df):
    legacy_types = {
        "league_id": "bigint",
        "user_id": "bigint",
        "season": "string",
        "week": "bigint",
    }
    for field in df.schema:
        if isinstance(field.dataType, NumericType | BooleanType):
            legacy_types.setdefault(
                field.name, "smallint" if field.name == "is_starter" else "double"
            )
    cast_columns = [
        col(name).cast(legacy_types.get(name, "string"))
        for name in reversed(df.columns)
    ]
    return df.select(lit(0).alias("index"), *cast_columns)


def test_legacy_database_import_matches_feed_load(
    spark, awkward, warehouse, database_settings, configure
):
    configure(database_settings)
    database = Database.from_settings(spark)
    expected_tables = {
        name: materialize(awkward.rows_for(name)) for name in STORED_SCHEMAS
    }
    for name, df in expected_tables.items():
        database.write(name, cast_to_legacy_types(df), "replace")
    # The player records are synthetic.
    player_rows = [("7", "Zoë Test", "None", "24"), ("DEF", "nan", "DEF", "nan")]
    ddl = "player_id string, full_name string, team string, age string"
    database.write("old_players", make_df(player_rows, ddl), "replace")

    main(["database-import", warehouse.root, "--players", "old_players"])
    for name, df in expected_tables.items():
        assert warehouse.read(name).dtypes == df.dtypes
        assert bag(warehouse.read(name)) == bag(df)
    players = warehouse.read("players").select("player_name", "team", "age")
    assert bag(players) == bag([("Zoë Test", None, 24), ("DEF", "DEF", None)])


def test_casts_stringified_numbers_to_numeric_types():
    ddl = "league_id string, season string, user_id string, username string, roster_id string"
    users = make_df(
        [("1", "2024", "2", "None", "3.0"), ("1", "None", "4", "nan", "nan")], ddl
    )
    expected = [("1", 2024, "2", "None", 3), ("1", None, "4", "nan", None)]
    assert bag(cast_to_warehouse_schema(users, "users")) == bag(expected)


def test_rejects_floating_point_ids():
    ddl = "league_id string, season int, user_id double, username double, roster_id int"
    with pytest.raises(SparkRuntimeException, match="user_id is floating point"):
        cast_to_warehouse_schema(
            make_df([("1", 2024, 4e17, None, 1)], ddl), "users"
        ).collect()


@pytest.mark.parametrize("kind, value", [("double", 2.6), ("string", "2.6")])
def test_rejects_fractional_values_in_integer_columns(kind, value):
    ddl = f"league_id string, season int, user_id string, username string, roster_id {kind}"
    with pytest.raises(SparkRuntimeException, match="roster_id .* not a whole number"):
        cast_to_warehouse_schema(
            make_df([("1", 2024, "2", None, value)], ddl), "users"
        ).collect()
