"""Cluster managers by their rates of waiver claims, free-agent signings and trades."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count_if, explode, get, lit

from rosterlake.functions.amounts import total
from rosterlake.operators.keys import TEAM_KEY
from rosterlake.session import materialize

_TRANSACTION_TYPES = ("waiver", "free_agent", "trade")
_RATE_COLUMNS = [f"{txn_type}_rate" for txn_type in _TRANSACTION_TYPES]


def compute_activity_rates(teams: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each manager's transactions per roster-week by type, regardless of status."""
    transaction_counts = (
        transactions.withColumn("roster_id", explode(array_distinct("roster_ids")))
        .groupBy(TEAM_KEY)
        .agg(
            *[
                count_if(col("type") == txn_type).alias(txn_type)
                for txn_type in _TRANSACTION_TYPES
            ]
        )
    )
    roster_weeks = F.sum(col("end_week") - 1)
    return (
        teams.join(transaction_counts, TEAM_KEY, "left")
        .groupBy("user_id")
        .agg(
            roster_weeks.alias("roster_weeks"),
            *[
                (total(txn_type) / roster_weeks).alias(rate_col)
                for txn_type, rate_col in zip(_TRANSACTION_TYPES, _RATE_COLUMNS)
            ],
        )
    )


def segment_managers(
    rates: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Add a `segment` using k-means on the standardised rates, numbered by increasing activity."""
    rates = materialize(rates)
    if len(rates.select(_RATE_COLUMNS).distinct().take(2)) < 2:
        return rates.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=_RATE_COLUMNS, outputCol="rates"),
        StandardScaler(inputCol="rates", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=seed, tol=0.01),
    ]
    model = Pipeline(stages=stages).fit(rates)
    activity = [centroid.sum() for centroid in model.stages[-1].clusterCenters()]
    sorted_clusters = sorted(range(len(activity)), key=activity.__getitem__)
    segment_by_cluster = lit(
        [sorted_clusters.index(cluster) for cluster in range(len(activity))]
    )
    segment = get(segment_by_cluster, col("prediction"))
    return model.transform(rates).select(*rates.columns, segment.alias("segment"))
