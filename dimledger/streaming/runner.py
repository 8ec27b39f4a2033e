"""Start streaming queries that commit each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dimledger.sources.store import BatchId, Changes, Snapshot, Store

# State grows unbounded without a watermark, so keep it on disk in RocksDB rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query. Restart with the same settings to resume the query.

    :param name: name under which the store tracks batches. A new checkpoint requires a new name.
    :param checkpoint: checkpoint location on shared storage for Spark's offsets and state.
    :param interval: trigger interval, such as ``"1 minute"``. If omitted, the query processes all
        available data and then stops.
    """

    name: str
    checkpoint: str
    interval: str | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _apply_state_defaults(spark):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def commit_each_batch(
    stream_df: DataFrame,
    store: Store,
    settings: StreamSettings,
    plan_changes: Callable[[Snapshot, DataFrame], Changes],
) -> StreamingQuery:
    """Commit the result of ``plan_changes`` for each micro-batch, together with its batch ID.

    Spark retries an unfinished batch after a restart; the stored ID makes the retry idempotent.
    """

    def commit_batch(batch_df: DataFrame, epoch_id: int) -> None:
        batch_id = BatchId(settings.name, epoch_id)
        if store.snapshot().has_applied(batch_id):
            # Upstream stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            store.update(
                lambda snapshot: plan_changes(snapshot.for_small_changes(), batch_df),
                batch_id,
            )

    return settings.start(
        store.spark,
        stream_df.writeStream.outputMode("update").foreachBatch(commit_batch),
    )


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STATE_DEFAULTS`` for config keys that are not already set.

    A query copies the session config when it starts, so the keys can safely be unset afterwards.
    """
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
