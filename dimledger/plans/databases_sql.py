"""DuckDB reference queries for :mod:`dimledger.plans.databases`."""

from dimledger.plans import loads_sql

DATABASE_ROUND_TRIP = "SELECT * FROM customer_scd4_history"

DATABASE_KEYED_UPDATE = f"SELECT * FROM ({loads_sql.SCD2_APPLY_LAST}) WHERE is_current"

DATABASE_SHIFT_UPDATE = loads_sql.SCD3_APPLY

DATABASE_ARCHIVE_UPDATE = loads_sql.type4_merge(changes_only=False)
