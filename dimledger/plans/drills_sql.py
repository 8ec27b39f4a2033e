"""DuckDB reference queries for :mod:`dimledger.plans.drills`, based on uninterrupted runs."""

from dimledger.plans.warehouse_sql import (
    latest_changes_per_batch,
    apply_type2_steps,
    apply_type3_steps,
    apply_type4_steps,
)

_MONTHLY_STEPS = latest_changes_per_batch("last_day(received_at) + 1")

SCD2_RESTART_AFTER_STOP = apply_type2_steps(_MONTHLY_STEPS)

SCD3_RESTART_AFTER_STOP = apply_type3_steps(_MONTHLY_STEPS)

SCD4_RESTART_AFTER_STOP = apply_type4_steps(_MONTHLY_STEPS)
