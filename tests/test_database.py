"""JDBC round-trip tests using a Derby database embedded in the test JVM. No server is started."""

import pytest
from rosterlake.sources.database import Database
from rosterlake.sources.warehouse import MissingTableError
from tests.helpers import SimulatedCrash, bag, make_df

ROWS = [("a", 1), (None, None), ("b", 7)]
DDL = "name string, week int"


@pytest.fixture
def database(spark, database_settings, configure):
    configure(database_settings)
    return Database.from_settings(spark)


def test_replace_append_query_and_drop(database):
    for mode in ("append", "replace", "replace", "append"):
        database.write("t", make_df(ROWS, DDL), mode)
    assert database.tables() == ["t"]
    assert bag(database.read("t", split_by="week")) == bag(ROWS * 2)
    assert database.query('SELECT MAX("week") latest FROM t').first()[0] == 7
    database.drop("t")
    for action in (database.drop, database.read):
        with pytest.raises(MissingTableError):
            action("t")


def test_duplicate_inserts_from_task_retries_never_reach_target_table(
    database, monkeypatch
):
    original_insert = database._insert
    duplicate_flags = iter([True, False, True, True, True])

    def flaky_insert(name, df, column_types):
        original_insert(
            name, df.union(df) if next(duplicate_flags) else df, column_types
        )

    monkeypatch.setattr(database, "_insert", flaky_insert)
    database.write("t", make_df(ROWS, DDL), "append")
    with pytest.raises(RuntimeError):
        database.write("t", make_df(ROWS[:1], DDL), "replace")
    assert database.tables() == ["t"]
    assert bag(database.read("t")) == bag(ROWS)


@pytest.mark.parametrize("statements_before_crash", [1, 2])
def test_table_is_recovered_after_crash_during_replace(
    database, monkeypatch, statements_before_crash
):
    database.write("t", make_df(ROWS, DDL), "replace")
    original_execute, executed = database._execute, []

    def autocommit_until_crash(*statements):
        for statement in statements:
            if len(executed) == statements_before_crash:
                raise SimulatedCrash(statement)
            executed.append(original_execute(statement))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(database, "_execute", autocommit_until_crash)
        database.write("t", make_df(ROWS[:1], DDL), "replace")
    database.write("t", make_df([], DDL), "append")
    assert bag(database.read("t")) == bag(
        ROWS if statements_before_crash == 1 else ROWS[:1]
    )


def test_from_settings_requires_jdbc_url(spark):
    with pytest.raises(ValueError, match="url"):
        Database.from_settings(spark)
