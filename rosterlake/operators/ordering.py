"""Skew-tolerant row numbers, ranks and running totals within groups.

A standard window processes each group in one task, which fails for a league or account that holds a
large share of the data. These operators range-partition rows evenly instead, so a large group spans
many partitions. Windows run within each partition and are adjusted by offsets from the others.

`order` must be unique within each group, otherwise row numbering is nondeterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, spark_partition_id, struct

from rosterlake.functions.amounts import coalesce_zero
from rosterlake.session import materialize

Order = Sequence[Column | str]

_PARTITION_ID_COLUMN = "_slice"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's inclusive running total `<name>_so_far` and group total `<name>_in_group`."""
    # Range boundaries are sampled, so materialize to give every consumer the same partition IDs.
    range_partitioned = df.repartitionByRange(*group_cols, *order)
    partitioned = materialize(
        range_partitioned.withColumn(_PARTITION_ID_COLUMN, spark_partition_id())
    )
    window = Window.partitionBy(_PARTITION_ID_COLUMN, *group_cols).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for name, amount in amounts.items():
        totals += [
            (
                F.sum(amount).over(running_window) + coalesce_zero(f"_{name}_before")
            ).alias(f"{name}_so_far"),
            (F.sum(amount).over(full_window) + coalesce_zero(f"_{name}_outside")).alias(
                f"{name}_in_group"
            ),
        ]
    return (
        partitioned.withColumn("_part", struct(_PARTITION_ID_COLUMN, *group_cols))
        .join(
            broadcast(_compute_partition_offsets(partitioned, group_cols, amounts)),
            "_part",
            "left",
        )
        .select(*df.columns, *totals)
    )


def with_positions(df: DataFrame, group_cols: Sequence[str], order: Order) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`."""
    with_counts = with_running_totals(df, group_cols, order, {"rows": lit(1)})
    return with_counts.withColumnsRenamed(
        {"rows_so_far": "position", "rows_in_group": "group_size"}
    )


def with_comparison_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count the other rows in the group whose `value_col` is `lower`, `equal` and `higher`.

    `others_total` is the sum of their values. `value_col` must have bounded cardinality, such as
    wins or points: rows are counted per value first, and the window runs over those counts only.
    """
    count = col("count")
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    join_key = struct(*group_cols, value_col).alias("_level")
    lower_count = coalesce_zero(F.sum(count).over(preceding_window))
    metrics = {
        "lower": lower_count,
        "equal": count - 1,
        "higher": F.sum(count).over(full_window) - count - lower_count,
        "others_total": F.sum(count * col(value_col)).over(full_window)
        - col(value_col),
    }
    value_stats = (
        df.groupBy(*group_cols, value_col)
        .count()
        .withColumns(metrics)
        .select(join_key, *metrics)
    )
    return (
        df.select("*", join_key)
        .join(value_stats, "_level")
        .select(*df.columns, *metrics)
    )


def _compute_partition_offsets(
    partitioned: DataFrame, group_cols: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """For groups that span partitions, sum the amounts in preceding and in all other partitions.

    Only a partition's first and last groups can cross a boundary, so the result has at most two
    rows per partition. The window processes one row per partition and group.
    """
    subtotals = partitioned.groupBy(_PARTITION_ID_COLUMN, *group_cols).agg(
        *[F.sum(amount).alias(f"_{name}") for name, amount in amounts.items()]
    )
    window = Window.partitionBy(*group_cols).orderBy(_PARTITION_ID_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_cols = []
    for name in amounts:
        subtotal = col(f"_{name}")
        offset_cols += [
            F.sum(subtotal).over(preceding_window).alias(f"_{name}_before"),
            (F.sum(subtotal).over(full_window) - subtotal).alias(f"_{name}_outside"),
        ]
    return (
        subtotals.select(
            struct(_PARTITION_ID_COLUMN, *group_cols).alias("_part"),
            F.count("*").over(full_window).alias("_parts"),
            *offset_cols,
        )
        .filter(col("_parts") > 1)
        .drop("_parts")
    )
