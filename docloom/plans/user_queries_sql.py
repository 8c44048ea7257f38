"""DuckDB SQL for the expected results of the user queries."""

from docloom.plans.inputs import ANALYSED_TABLES
from docloom.plans.user_queries import (
    ACTIVE_ACCOUNTS,
    ACTIVITY_BY_TIER,
    PAYMENTS_WITH_ACCOUNTS,
)

FREE_TEXT_QUERY = ACTIVITY_BY_TIER

RECORD_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS file_name, count(*) AS record_count FROM {table}"
    for table in (*ANALYSED_TABLES, "work_orders")
)

ACTIVE_ACCOUNTS_AS_CSV = (
    rf"""SELECT nullif(COLUMNS('.*'), '') AS "\0" FROM ({ACTIVE_ACCOUNTS})"""
)

PAYMENTS_WITH_ACCOUNTS_AS_PARQUET = f"SELECT * FROM ({PAYMENTS_WITH_ACCOUNTS})"
