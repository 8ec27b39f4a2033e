"""Estimate DataFrame sizes from query plan statistics, without running a job.

Operators use these estimates to choose between a simple plan and a scalable one; both return the
same rows. PySpark doesn't expose the statistics, so this module reads them from the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Up to this input size, recomputing a DataFrame is faster than materializing it.
SMALL_INPUT_BYTES = 2_000_000


def estimated_bytes(df: DataFrame) -> int:
    return _plan_bytes(df._jdf.queryExecution().optimizedPlan())


def input_bytes(df: DataFrame) -> int:
    """Return the total estimated size of the DataFrame's source tables."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_bytes(leaves.apply(i)) for i in range(leaves.size()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would broadcast the DataFrame in a join."""
    return (
        estimated_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the total input is within both the small-input and broadcast thresholds."""
    broadcast_threshold = _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    return input_bytes(df) <= min(SMALL_INPUT_BYTES, broadcast_threshold)


def shuffle_partitions(spark: SparkSession) -> int:
    return _get_sql_conf(spark).numShufflePartitions()


def _plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
