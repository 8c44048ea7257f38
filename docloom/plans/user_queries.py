"""User-submitted SQL queries, run through the workbench with the data directory as the export folder."""

from pyspark.sql import DataFrame, SparkSession

from docloom.jobs.workbench import Workbench
from docloom.plans.inputs import ANALYSED_TABLES, BILLING_TABLES
from docloom.session import new_scratch_path
from docloom.sinks.results import read_csv
from docloom.sources.tables import read_table, build_string_schema

ACTIVE_ACCOUNTS = "SELECT _id, name, email, credit_limit, tags, notes FROM flat_accounts WHERE active = 'True'"

PAYMENTS_WITH_ACCOUNTS = (
    "SELECT p.*, a.* FROM flat_payments p JOIN flat_accounts a ON p.account_id = a._id"
)

ACTIVITY_BY_TIER = """
WITH activity AS (
    SELECT account_id, 'invoice' AS kind, count(DISTINCT _id) AS documents FROM flat_invoices GROUP BY account_id
    UNION ALL
    SELECT account_id, 'payment', count(DISTINCT _id) FROM flat_payments GROUP BY account_id
    UNION ALL
    SELECT owner_id, 'product', count(DISTINCT _id) FROM flat_products GROUP BY owner_id
)
SELECT coalesce(lower(a.tier), 'unknown') AS tier, kind, count(*) AS accounts, sum(documents)::BIGINT AS documents
FROM activity JOIN flat_accounts a ON a._id = activity.account_id
GROUP BY ALL
"""


def free_text_query(
    spark: SparkSession, data_dir: str, query: str = ACTIVITY_BY_TIER
) -> DataFrame:
    """Run an ad hoc SQL query over the billing exports. The default query counts documents by account tier."""
    return Workbench(spark, data_dir, only=BILLING_TABLES).sql(query)


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in every exported or typed table with a single query."""
    workbench = Workbench(spark, data_dir, only=(*ANALYSED_TABLES, "work_orders"))
    return workbench.sql(workbench.record_counts_sql())


def active_accounts_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the active accounts as CSV and read them back."""
    workbench = Workbench(spark, data_dir, only=BILLING_TABLES)
    return read_csv(
        spark,
        workbench.deliver(
            ACTIVE_ACCOUNTS, f"{new_scratch_path(spark, 'query')}/result", "csv"
        ),
    )


def payments_with_accounts_as_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payments to their accounts, write all columns as Parquet and read the result back."""
    workbench = Workbench(spark, data_dir, only=BILLING_TABLES)
    output = workbench.deliver(
        PAYMENTS_WITH_ACCOUNTS, f"{new_scratch_path(spark, 'query')}/result", "parquet"
    )
    return read_table(spark, output.path, build_string_schema(output.columns))
