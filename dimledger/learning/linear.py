"""Generalized linear models, fitted on aggregated counts instead of individual examples.

The features have low cardinality, so one aggregation reduces any number of examples to a small
table of exact counts. Fitting on that table scans the large input once instead of once per
iteration, and produces the same model regardless of how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.scratch import materialize

REG_PARAM = 1e-3
TOLERANCE = 1e-4


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return its prediction as a column expression."""
    estimator = LogisticRegression(weightCol="count", regParam=REG_PARAM, tol=TOLERANCE)
    return _fit(
        estimator, lambda logit: 1 / (1 + F.exp(-logit)), training_df, features, label
    )


def fit_poisson_regression(
    training_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    reg_param: float = REG_PARAM,
) -> Column:
    """Fit a Poisson regression and return its prediction as a column expression."""
    estimator = GeneralizedLinearRegression(
        family="poisson", weightCol="count", regParam=reg_param, tol=TOLERANCE
    )
    return _fit(estimator, F.exp, training_df, features, label)


def _fit(
    estimator: Estimator,
    inverse_link: Callable[[Column], Column],
    training_df: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column:
    """Return the fitted prediction, or the mean label if the label or all features are constant."""
    named_features = {
        f"feature_{i}": feature.cast("double") for i, feature in enumerate(features)
    }
    columns = {"label": label.cast("double"), **named_features}
    counts = training_df.groupBy(
        *(column.alias(name) for name, column in columns.items())
    ).count()
    counts = materialize(counts.repartition(1).sortWithinPartitions(*columns))
    stats = counts.agg(
        F.zeroifnull(F.sum(F.col("label") * F.col("count")) / F.sum("count")).alias(
            "mean"
        ),
        *((F.min(name) < F.max(name)).alias(name) for name in columns),
    ).first()
    varying_features = {
        name: feature for name, feature in named_features.items() if stats[name]
    }
    if not (varying_features and stats["label"]):
        return F.lit(stats["mean"])
    model = estimator.fit(
        VectorAssembler(
            inputCols=list(varying_features), outputCol="features"
        ).transform(counts)
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(varying_features.values(), model.coefficients)
    )
    return inverse_link(sum(terms, F.lit(model.intercept)))


def log_bucket(amount: Column, buckets_per_doubling: int = 2) -> Column:
    """Bucket a non-negative amount on a log scale to keep its cardinality low."""
    return F.round(F.log2(amount + 1) * buckets_per_doubling) / buckets_per_doubling
