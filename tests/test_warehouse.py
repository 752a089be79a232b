import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from rosterlake.jobs.storage import build_storage_report
from rosterlake.sources.files import Folder
from rosterlake.sources.warehouse import IdempotencyToken, MissingTableError, Warehouse
from tests.helpers import SimulatedCrash, CrashingWarehouse, bag, make_df

DDL = "league_id string, season int, week int"
ROWS = [("A", 2023, 1), ("A", 2023, 2), ("B", 2023, 1), ("C", None, 1)]


def rows_of(*rows):
    return make_df(rows, DDL)


@pytest.fixture
def filled(warehouse):
    warehouse.append("t", rows_of(*ROWS), ["season"])
    return warehouse


def test_append_preserves_duplicates_nulls_and_column_order(filled):
    filled.append("t", rows_of(*ROWS).select("week", "season", "league_id"))
    filled.append("t", rows_of())
    assert bag(filled.read("t")) == bag(ROWS * 2)


def test_empty_table_preserves_schema(warehouse):
    warehouse.append("t", rows_of(), ["season"])
    assert (
        warehouse.read("t").dtypes == rows_of().dtypes and warehouse.read("t").isEmpty()
    )


def test_replace_can_read_target_table_and_preserves_earlier_snapshot(filled):
    snapshot_df = filled.read("t")
    filled.replace("t", snapshot_df.filter("week = 2").drop("season"))
    assert bag(filled.read("t")) == bag([("A", 2)])
    assert bag(snapshot_df) == bag(ROWS)


def test_merge_supports_update_delete_and_reinsert_by_any_key(filled):
    filled.merge(
        "t", rows_of(("A", 2024, 9)), make_df([("A",), ("B",)], "league_id string")
    )
    filled.append("t", rows_of(("B", 2023, 5), ("B", 2023, 6)))
    filled.merge("t", rows_of(), make_df([("B", 6)], "league_id string, week int"))
    expected = [("A", 2024, 9), ("B", 2023, 5), ("C", None, 1)]
    assert bag(filled.read("t")) == bag(expected)
    assert bag(filled.read("t", matching=make_df([(2023,)], "season int"))) == bag(
        expected[1:2]
    )

    filled.compact("t")
    assert bag(filled.read("t")) == bag(expected)
    unused = filled.unused_folders("t")
    assert len(unused) == 6 and all(Path(folder).exists() for folder in unused)
    assert not any(
        folder in file for folder in unused for file in filled.read("t").inputFiles()
    )


def test_compaction_rewrites_and_frees_only_changed_partitions(filled):
    unchanged_files = [
        file for file in filled.read("t").inputFiles() if "season=2023" not in file
    ]
    for week in (8, 9):
        updates_df = rows_of(("A", 2023, week))
        filled.merge("t", updates_df, updates_df.select("season", "league_id"))
        filled.compact("t")
    filled.compact("t")
    filled.purge(timedelta(0))
    assert bag(filled.read("t")) == bag([("A", 2023, 9), *ROWS[2:]])
    assert set(unchanged_files) < set(filled.read("t").inputFiles())
    assert bag(build_storage_report(filled, ["t"])) == bag([("t", 3, 3)])


def test_purge_respects_retention_and_skips_files_from_other_writers(spark, filled):
    second_writer = Warehouse(spark, filled.root)
    for name in ("t", "t", "dropped"):
        second_writer.replace(name, rows_of(ROWS[0]), ["season"])
    second_writer.drop("dropped")
    for days, file_counts in ((7, (6, 1)), (0, (5, 0)), (0, (5, 0))):
        second_writer.purge(timedelta(days=days))
        report = build_storage_report(second_writer, ["t", "dropped"])
        assert bag(report) == bag(
            [("t", 1, file_counts[0]), ("dropped", 0, file_counts[1])]
        )
    assert [
        len(second_writer.unused_folders("t", timedelta(days))) for days in (7, 0)
    ] == [0, 1]


def test_lookup_pushes_down_key_range_filters(filled, capsys):
    matched_df = filled.read(
        "t", matching=make_df([("B", 2023)], "league_id string, season int")
    )
    assert bag(matched_df) == bag([("B", 2023, 1)])
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(league_id,B)" in plan
    assert re.search(r"PartitionFilters: .*season#\d+ = 2023", plan)
    assert filled.read("t", matching=make_df([], "league_id string")).isEmpty()


def test_append_with_token_is_idempotent_across_compaction(warehouse):
    for step in (0, 0, 1, 0):
        warehouse.append(
            "t", rows_of(("A", 2023, step)), mark=IdempotencyToken("feed", step)
        )
    warehouse.compact("t")
    warehouse.append("t", rows_of(("A", 2023, 7)), mark=IdempotencyToken("feed", 1))
    assert bag(warehouse.read("t").select("week")) == bag([(0,), (1,)])


def test_uncommitted_writes_are_not_visible(filled):
    with pytest.raises(SimulatedCrash):
        CrashingWarehouse(filled, "t").append("t", rows_of(*ROWS))
    failing_expr = when(col("week") == 2, raise_error("lost")).otherwise(col("week"))
    with pytest.raises(SparkRuntimeException):
        filled.replace("t", filled.read("t").withColumn("week", failing_expr))
    assert bag(filled.read("t")) == bag(ROWS)
    filled.append("t", rows_of(ROWS[0]))
    assert bag(filled.read("t")) == bag([*ROWS, ROWS[0]])


def test_drop_removes_table_and_allows_recreation(filled):
    filled.drop("t")
    assert filled.tables() == []
    for operation in (filled.read, filled.drop, filled.compact):
        with pytest.raises(MissingTableError):
            operation("t")
    filled.append("t", make_df([(1,)], "other int"))
    assert bag(filled.read("t")) == bag([(1,)])


def test_rejects_schema_mismatches_and_unsafe_table_names(filled):
    with pytest.raises(ValueError, match="columns"):
        filled.append("t", rows_of().withColumn("week", lit("1")))
    with pytest.raises(ValueError, match="columns"):
        filled.merge("t", rows_of(), make_df([], "unknown int"))
    with pytest.raises(ValueError, match="table name"):
        filled.append("../t", rows_of())


def test_sql_binds_parameters_and_cleans_up_temp_views(spark, filled):
    query = "SELECT count(*) FROM t WHERE league_id = :league"
    assert filled.sql(query, {"league": "A"}).first()[0] == 2
    assert filled.sql(query, {"league": "A' OR '1' = '1"}).first()[0] == 0
    assert not spark.catalog.tableExists("t")


def test_sql_restores_shadowed_temp_view(spark, filled):
    spark.range(1).createTempView("t")
    assert filled.sql("SELECT * FROM t").count() == len(ROWS)
    assert spark.table("t").count() == 1
    spark.catalog.dropTempView("t")


def test_log_record_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "naïve")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "other")
    assert (folder.names(), folder.read_text("1.json")) == (["1.json"], "naïve")
