"""Helpers shared by the tests."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from dimledger.operators.hot_keys import HOT_ROWS_SETTING

FORCE_SKEW_HANDLING_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_ROWS_SETTING: "10",
}

BATCH_SCHEMA = "row_no bigint, customerid bigint, name string, address string"
RECORDS_SCHEMA = "customer_id bigint, name string, address string"
TYPE2_SCHEMA = f"{RECORDS_SCHEMA}, start_date date, end_date date, is_current boolean"
TYPE3_SCHEMA = (
    "customer_id bigint, name string, current_address string, previous_address string"
)
HISTORY_SCHEMA = f"{RECORDS_SCHEMA}, modify_on date"


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def table(spark, schema, rows):
    """Create a small JVM-backed DataFrame with known size statistics."""
    empty_df = spark.createDataFrame([], schema)
    arrow_schema = to_arrow_schema(empty_df.schema)
    records = [dict(zip(empty_df.columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), empty_df.schema
    )


def run_sql(data_dir, query):
    """Run a DuckDB query on a directory's Parquet tables and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(data_dir, query):
    return run_sql(data_dir, query)[1]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_bytes_written(spark, log_dir, action):
    """Return an action's total shuffle, spill and output bytes with auto-broadcast disabled."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        + metrics["Disk Bytes Spilled"]
        + metrics["Output Metrics"]["Bytes Written"]
        for metrics in _collect_task_metrics(spark, log_dir, action)
    )


def measure_rows_read(spark, log_dir, action):
    """Return the number of rows an action reads from files with auto-broadcast disabled."""
    task_metrics = _collect_task_metrics(spark, log_dir, action)
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def _collect_task_metrics(spark, log_dir, action):
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            action()
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return [metrics for event in events if (metrics := event.get("Task Metrics"))]


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
