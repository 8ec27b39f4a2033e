"""Build catch-up loads that replay a change feed backlog as dated batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimledger.functions.periods import filter_date_range
from dimledger.model import Dimension, Feed, LoadRules
from dimledger.operators.batch import CHAIN_COLUMNS, dated_records
from dimledger.operators.feed import daily_changes
from dimledger.scratch import materialize_if_needed


@dataclass(frozen=True)
class PendingLoad:
    """Arguments for a single call to a load function in :mod:`dimledger.jobs.loads`."""

    batch: DataFrame
    rules: LoadRules
    load_date: date | Column
    batch_id: str | None = None


def build_catchup_load(
    changes: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> PendingLoad:
    """Build a single load equivalent to loading each arrival date in order with change detection.

    The target tables are read and written once, regardless of how many days are pending.
    """
    records = dated_records(
        changes, dimension, F.to_date(feed.received_at), feed.arrival_order
    )
    value_columns = [dimension.delivered(name) for name in dimension.attributes]
    daily_df = daily_changes(
        records, dimension.delivered_keys, value_columns, feed.arrival_order
    )
    if not dimension.overwritten:
        key_window = Window.partitionBy(*dimension.delivered_keys).orderBy("day")
        chain_exprs = F.lag("day").over(key_window).isNull(), F.lead("day").over(
            key_window
        )
        daily_df = daily_df.withColumns(dict(zip(CHAIN_COLUMNS, chain_exprs)))
    rules = LoadRules("chain", ("day",), null_keys="skip", skip_unchanged=True)
    return PendingLoad(materialize_if_needed(daily_df), rules, F.col("day"))


def iter_monthly_loads(
    changes: DataFrame, name: str, feed: Feed = Feed()
) -> Iterator[PendingLoad]:
    """Yield one load per arrival month, in order, dated the first day of the following month.

    Each load has its own batch id, so rerunning the series after an interruption is idempotent.
    """
    rules = LoadRules("last", feed.arrival_order, null_keys="skip")
    month = F.trunc(F.to_date(feed.received_at), "month")
    month_ranges = changes.select(month, F.add_months(month, 1)).distinct()
    for month_start, load_date in sorted(month_ranges.collect()):
        batch = filter_date_range(changes, feed.received_at, month_start, load_date)
        yield PendingLoad(batch, rules, load_date, f"{name}/{month_start:%Y-%m}")
