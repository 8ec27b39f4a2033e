"""Predict which keys are likely to have an attribute change within a year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.functions.compare import all_not_null
from dimledger.functions.periods import is_valid_on
from dimledger.learning.linear import fit_logistic_regression, log_bucket
from dimledger.model import Dimension

HORIZON_MONTHS = 12


def predict_change_risk(
    versions: DataFrame, dimension: Dimension, attribute: str, cutoff: date
) -> DataFrame:
    """Predict the ``risk`` of a change in the year after ``cutoff`` for each key active on it.

    The model is trained on features as of one year before the cutoff and labels from the year in
    between, which avoids leaking future data. ``changed`` is the observed outcome after the cutoff.
    """
    as_of_date = F.lit(cutoff)
    training_df = _build_history_features(
        versions, dimension, attribute, F.add_months(as_of_date, -HORIZON_MONTHS)
    )
    features = [
        log_bucket(F.col("n_versions"), 4),
        log_bucket(F.col("n_values"), 4),
        log_bucket(F.col("days_known") / 365, 4),
    ]
    risk = fit_logistic_regression(training_df, features, F.col("changed"))
    scoring_df = _build_history_features(versions, dimension, attribute, as_of_date)
    return scoring_df.select(*dimension.keys, "changed", risk.alias("risk"))


def _build_history_features(
    versions: DataFrame, dimension: Dimension, attribute: str, as_of_date: Column
) -> DataFrame:
    """Build point-in-time features and the ``changed`` label for keys active on ``as_of_date``."""
    keys = dimension.keys
    start = F.col(dimension.start)
    value_stats = (
        versions.where(
            all_not_null(keys) & (start < F.add_months(as_of_date, HORIZON_MONTHS))
        )
        .groupBy(*keys, attribute)
        .agg(
            F.count_if(start <= as_of_date).alias("n_versions"),
            F.min(start).alias("first_day"),
            F.bool_or(is_valid_on(dimension, as_of_date)).alias("holds"),
            F.bool_or(start > as_of_date).alias("comes"),
        )
    )
    return (
        value_stats.groupBy(*keys)
        .agg(
            F.sum("n_versions").alias("n_versions"),
            F.count_if(F.col("n_versions") > 0).alias("n_values"),
            F.datediff(as_of_date, F.min("first_day")).alias("days_known"),
            F.bool_or("holds").alias("exists"),
            F.bool_or(F.col("comes") & ~F.col("holds")).alias("changed"),
        )
        .where("exists")
    )
