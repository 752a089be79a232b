"""Jobs must produce correct results when executors lose all shuffle output and cached data mid-run."""

import pytest
from pyspark.sql import DataFrameWriter
from rosterlake.plans.catalog import discover_queries
from tests.helpers import assert_matches_relation


@pytest.fixture(autouse=True)
def losses(spark, monkeypatch):
    """Drop the single local executor's shuffle output and cached blocks after each table write."""
    spark_env = spark._jsc.sc().env()
    original_write = DataFrameWriter.parquet
    written_paths = []

    def write_and_simulate_executor_loss(writer, path):
        original_write(writer, path)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, False)
        written_paths.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_simulate_executor_loss)
    yield
    assert written_paths


@pytest.mark.parametrize("name", ["manager_communities", "matchup_quarantine"])
def test_multi_pass_queries_recover_from_executor_loss(spark, awkward_dir, name):
    assert_matches_relation(
        discover_queries()[name](spark, awkward_dir), name, awkward_dir
    )
