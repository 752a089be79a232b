"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, log2

from rosterlake.operators.joins import prepare_for_skew_join
from rosterlake.operators.networks import connected_components
from rosterlake.session import (
    PLAN_SETTINGS,
    Materializer,
    apply_plan_settings,
    intermediate_tables,
    create_scratch_folder,
)

CORPUS_SETTINGS = {
    **PLAN_SETTINGS,
    # Spark's default Arrow batch of 10,000 rows is far too large when each row is a document.
    # Batches are copied several times into off-heap memory, which executors rarely release.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BROADCAST_ROWS = 1_000_000
_LEVELS_PER_DOUBLING = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, applying any `CORPUS_SETTINGS` not already set on the session."""
    apply_plan_settings(spark, CORPUS_SETTINGS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def job_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Wrap `intermediate_tables` to also delete each step's shuffle files once it materializes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with intermediate_tables(spark) as store:
            yield store
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize `df` as a bucketed table, so that grouping by `key` avoids a shuffle.

    Spark keeps bucketing metadata only in the catalog, so the table is registered under a temporary
    name until it has been loaded.
    """
    spark = df.sparkSession
    name = f"rosterlake_{uuid.uuid4().hex}"
    limit_settings = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    writer = df.write.bucketBy(
        min(int(spark.conf.get(setting)) for setting in limit_settings), key
    )
    writer.saveAsTable(name, "parquet", path=f"{create_scratch_folder(spark)}/rows")
    bucketed_df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


def broadcast_if_small(df: DataFrame, num_entries: int) -> DataFrame:
    """Add a broadcast hint if `df` has at most a million entries, assumed to be fixed-width.

    Broadcasting avoids shuffling the document text. Larger tables fall back to a shuffle join.
    """
    return broadcast(df) if num_entries <= _MAX_BROADCAST_ROWS else df


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the highest `count`, each with its log-scale bin (`level`).

    Bins are kept or dropped whole, which needs only a small histogram and no single-task sort.
    """
    binned = counts.withColumn(
        "level", floor(log2("count") * _LEVELS_PER_DOUBLING).cast("short")
    )
    for level, num_rows in sorted(
        binned.groupBy("level").count().collect(), reverse=True
    ):
        limit -= num_rows
        if limit < 0:
            return binned.filter(col("level") > level)
    return binned


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges `(a, b)` with its component's minimum node, `component_id`."""
    labels = connected_components(edges)
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return labels.join(prepare_for_skew_join(component_ids), "component").select(
        "node", "component_id"
    )
