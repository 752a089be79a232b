"""Fit a generalised linear model on one dataset and score another."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from rosterlake.functions.amounts import coalesce_zero
from rosterlake.session import cached, materialize

# A weak prior on the coefficients (L2 regularisation). It keeps the fit well defined with few
# examples or with constant or collinear features, and its effect shrinks as the training set grows.
_PRIOR_PRECISION = 0.01


def split_last_season(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set (earlier seasons) and a holdout set (latest season)."""
    examples = materialize(examples)
    latest_season = lit(examples.agg(F.max("season")).first()[0])
    return examples.filter(col("season") < latest_season), examples.filter(
        col("season") == latest_season
    )


def fit_and_score(
    training: DataFrame,
    scoring: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: Literal["gaussian", "binomial"],
    untrained: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Fit a model and add `prediction` to `scoring`, using `untrained` if `training` is empty.

    Null features are imputed as 0. Each fitting iteration is a single aggregation whose size
    depends only on the number of features.
    """
    vector = array_to_vector(
        array(*[coalesce_zero(feature.cast("double")) for feature in features])
    )
    examples = training.select(
        vector.alias("features"),
        label.cast("double").alias("label"),
        (lit(1) if weight is None else weight).cast("double").alias("weight"),
    )
    with cached(examples):
        total_weight = examples.agg(F.sum("weight")).first()[0]
        if not total_weight:
            return scoring.withColumn("prediction", untrained)
        estimator = GeneralizedLinearRegression(
            family=family,
            weightCol="weight",
            regParam=_PRIOR_PRECISION / total_weight,
            tol=1e-3,
        )
        model = estimator.fit(examples)
    return model.transform(scoring.withColumn("features", vector)).drop("features")


def fit_and_score_logistic(
    training: DataFrame, scoring: DataFrame, features: Sequence[Column], label_col: str
) -> DataFrame:
    """Fit and score a logistic regression on a boolean label; predict 0.5 without training rows."""
    return fit_and_score(
        training, scoring, features, col(label_col), "binomial", lit(0.5)
    )
