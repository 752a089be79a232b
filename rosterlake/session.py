"""Spark session configuration and helpers for materializing intermediate tables."""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rosterlake.sources.files import Folder

Materializer = Callable[[DataFrame], DataFrame]

# Settings that the jobs' query plans rely on. All can be changed at runtime.
PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Tables can be skewed toward one league or account. By default Spark splits a skewed join
    # partition only if that adds no shuffle, which excludes joins that feed an aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let each task keep one writer open per season instead of sorting its rows by season first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Partitions are sized by compressed bytes. Lineups take about 20x their on-disk size in
    # memory, and are then exploded into one row per player.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

SESSION_SETTINGS = {
    **PLAN_SETTINGS,
    # Prefer a shuffled hash join to sort-merge only if every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Iterative jobs run the same stages many times; these settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, extended or overridden by `settings`."""
    builder = SparkSession.builder.appName("rosterlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def apply_plan_settings(
    spark: SparkSession, settings: Mapping[str, str] = PLAN_SETTINGS
) -> None:
    """Apply settings to an existing session without overriding explicitly set values."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint root that is deleted on application exit."""
    return Folder(spark, get_checkpoint_root(spark)).make_temporary().path


def materialize(rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `rows` to Parquet under the checkpoint root and read the result back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also
    gives the optimizer accurate size statistics and enables column pruning on later reads.
    """
    return _round_trip_parquet(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession), partition_by
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and clean up on exit, so long-running streams don't accumulate files.

    The result is read with `spark`, regardless of which session `rows` belongs to.
    """
    with Folder(spark, get_checkpoint_root(spark)).temporary() as temp_dir:
        yield _round_trip_parquet(spark, rows, temp_dir.path, (), compression="zstd")


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for a job's intermediate tables, which are deleted on exit."""
    with Folder(spark, get_checkpoint_root(spark)).temporary() as temp_dir:
        table_ids = itertools.count()
        yield lambda rows: _round_trip_parquet(
            spark, rows, f"{temp_dir.path}/{next(table_ids)}", ()
        )


def make_iteration_materializer(spark: SparkSession) -> Materializer:
    """Return a materializer for iteration state. Each write deletes the previous table."""
    state_dirs: list[Folder] = []

    def materialize_state(rows: DataFrame) -> DataFrame:
        state_dirs.append(Folder(spark, get_checkpoint_root(spark)).make_temporary())
        state_df = _round_trip_parquet(spark, rows, state_dirs[-1].path, ())
        if len(state_dirs) > 1:
            state_dirs.pop(0).remove()
        return state_df

    return materialize_state


def _round_trip_parquet(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    partition_by: tuple[str, ...],
    **options: str,
) -> DataFrame:
    rows.write.options(**options).partitionBy(*partition_by).parquet(f"{path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{path}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist on exit. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, waiting for all before raising any failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
