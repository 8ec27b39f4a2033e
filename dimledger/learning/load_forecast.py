"""Forecast the number of versions created by each daily load."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimledger.learning.linear import fit_poisson_regression
from dimledger.model import Dimension
from dimledger.scratch import materialize

DAYS_PER_YEAR = 365.25

# A day above this multiple of the 90th percentile of nonzero volumes is flagged as a bulk load.
BULK_LOAD_FACTOR = 5

# Regularisation shrinks the coefficients as if this many extra days had shown no pattern.
PRIOR_DAYS = 0.5
# Scaling a feature by this factor makes its coefficient too small for the penalty to affect.
_UNPENALISED_SCALE = 1000


def forecast_volumes(
    versions: DataFrame, dimension: Dimension, start_date: date, end_date: date
) -> DataFrame:
    """Return the ``actual`` and ``expected`` version counts for each ``load_date`` in a range.

    The model is a regularised Poisson regression on weekday, seasonality and trend, trained on
    every day from the table's first load until ``start_date``. Bulk loads have their own indicator
    feature so that they don't bias the other coefficients; the forecast assumes no bulk load.
    """
    load_date = F.col("load_date")
    volume = F.col("actual")
    volumes = _daily_volumes(versions, dimension, start_date, end_date)
    history = volumes.where(load_date < start_date)
    n_days, p90_volume = history.agg(
        F.count("*"), F.percentile(F.nullifzero(volume), 0.9)
    ).first()
    features = [
        _UNPENALISED_SCALE * F.col("is_bulk").cast("int"),
        *_calendar_features(load_date, start_date),
    ]
    training_df = history.withColumn(
        "is_bulk", volume > BULK_LOAD_FACTOR * (p90_volume or 0)
    )
    expected = fit_poisson_regression(
        training_df, features, volume, PRIOR_DAYS / max(n_days, 1)
    )
    forecast_df = volumes.where(load_date >= start_date).withColumn(
        "is_bulk", F.lit(False)
    )
    return forecast_df.select(
        load_date, volume, expected.cast("double").alias("expected")
    )


def _daily_volumes(
    versions: DataFrame, dimension: Dimension, start_date: date, end_date: date
) -> DataFrame:
    """Count new versions per day through ``end_date``, filling missing days with zero.

    The range begins at the first load or at ``start_date``, whichever is earlier.
    """
    valid_from = F.col(dimension.start)
    daily_counts = materialize(
        versions.where(valid_from <= end_date).groupBy(valid_from).count()
    )
    (start_date,) = daily_counts.agg(
        F.least(F.min(valid_from), F.lit(start_date))
    ).first()
    day_offsets = versions.sparkSession.range(
        0, (end_date - start_date).days + 1, numPartitions=1
    )
    date_spine = day_offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")), F.lit(0)
    )
    padded_counts = daily_counts.union(date_spine).toDF("load_date", "versions")
    return materialize(
        padded_counts.groupBy("load_date").agg(F.sum("versions").alias("actual"))
    )


def _calendar_features(load_date: Column, start_date: date) -> list[Column]:
    years = F.datediff(load_date, F.lit(start_date)) / DAYS_PER_YEAR
    fourier_terms = (
        trig_fn(2 * math.pi * k * years) for k in (1, 2) for trig_fn in (F.sin, F.cos)
    )
    return [
        *(F.weekday(load_date) == weekday for weekday in range(7)),
        years,
        *fourier_terms,
    ]
