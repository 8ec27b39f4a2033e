"""Replay stored rows through a stream, for example to backfill or to test restart recovery."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimledger.scratch import create_scratch_folder
from dimledger.sources import csv
from dimledger.streaming.runner import StreamSettings


@dataclass(frozen=True)
class Replay:
    """Rows to write to ``folder`` in two batches: those matching ``is_early``, then the rest."""

    rows: DataFrame
    is_early: Column
    folder: str
    write: Callable[[DataFrame, str], None]

    @classmethod
    def of_table(cls, rows: DataFrame, arrival_order: Column) -> Replay:
        """Create a Parquet replay, split at the mean of the numeric ``arrival_order`` column."""
        split_point = rows.agg(F.avg(arrival_order)).first()[0]
        folder = create_scratch_folder(rows.sparkSession, "landing")
        return cls(
            rows,
            (arrival_order < F.lit(split_point)).eqNullSafe(True),
            folder,
            _append_parquet,
        )

    @classmethod
    def of_csv_lines(cls, lines_df: DataFrame) -> Replay:
        """Create a CSV replay whose second batch is the file that sorts last by name."""
        last_file_name = lines_df.agg(F.max("file_name")).first()[0]
        folder = create_scratch_folder(lines_df.sparkSession, "landing")
        return cls(
            lines_df,
            F.col("file_name") < F.lit(last_file_name),
            folder,
            csv.write_folder,
        )

    def stream(self) -> DataFrame:
        """Read the Parquet files in ``folder`` as a stream, using the schema of ``rows``."""
        return self.rows.sparkSession.readStream.schema(self.rows.schema).parquet(
            self.folder
        )

    def deliver(self, is_first_batch: bool) -> None:
        self.write(self.rows.where(self.is_early == is_first_batch), self.folder)


def run_with_restart(
    start_query: Callable[[StreamSettings], StreamingQuery], *replays: Replay
) -> None:
    """Process each replay's first batch, then restart from the checkpoint to process its second."""
    settings = StreamSettings(
        "replay", create_scratch_folder(replays[0].rows.sparkSession, "checkpoint")
    )
    for is_first_batch in (True, False):
        for replay in replays:
            replay.deliver(is_first_batch)
        start_query(settings).awaitTermination()


def _append_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(folder)
