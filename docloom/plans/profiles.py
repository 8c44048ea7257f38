"""Profiling and search queries over the meter readings and billing exports."""

from pyspark.sql import DataFrame, SparkSession

from docloom.jobs.convert import convert_tables
from docloom.jobs.explore import explore
from docloom.operators import profile, search, sketches
from docloom.operators.profile import PREVIEW_ROWS, MAX_DISPLAY_COLUMNS
from docloom.plans.inputs import ANALYSED_TABLES, BILLING_TABLES
from docloom.session import new_scratch_path
from docloom.sources.tables import (
    read_repartitioned,
    read_table,
    read_tables,
    table_path,
)

INVOICE_SEARCH_PATTERN = "refund|déjà|^void"
MATCH_COUNT_PATTERNS = ("none", "DÉJÀ", "^qm", "[0-9],[0-9]")


def explore_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration report and return each table's shape, null percentage and duplicate row count."""
    paths = [table_path(data_dir, name) for name in ANALYSED_TABLES]
    summary_df = explore(spark, paths, f"{new_scratch_path(spark, 'explore')}/report")
    return summary_df.drop("path", "size_mb", "collection_name", "stamp")


def convert_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the billing exports with inferred types and return a per-column conversion report."""
    paths = [table_path(data_dir, name) for name in BILLING_TABLES]
    return convert_tables(spark, paths, new_scratch_path(spark, "typed"))


def table_schema_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column names and types of each table."""
    return profile.describe_schemas(read_tables(spark, data_dir, ANALYSED_TABLES))


def preview_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of accounts ordered by ID, limited to the leading columns."""
    accounts_df = read_table(spark, table_path(data_dir, "flat_accounts"))
    page_df = profile.paginate_rows(
        accounts_df.select(accounts_df.columns[:MAX_DISPLAY_COLUMNS]),
        ["_id"],
        PREVIEW_ROWS,
    )
    return page_df.selectExpr("CAST(row_no AS INT)", "* EXCEPT (row_no)")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null, null and exact distinct counts of every column."""
    profile_df = profile.profile_columns(read_tables(spark, data_dir, ANALYSED_TABLES))
    return profile_df.select(
        "table_name",
        "column_name",
        "non_null_count",
        "null_count",
        "null_pct",
        "distinct_count",
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice rows that occur more than once."""
    return profile.duplicate_rows(
        read_table(spark, table_path(data_dir, "flat_invoices"))
    )


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric meter reading columns."""
    return profile.numeric_statistics(
        read_tables(spark, data_dir, ["meter_readings"])
    ).drop("table_name")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values of the leading string columns that have low cardinality."""
    return profile.top_values(read_tables(spark, data_dir, ANALYSED_TABLES))


def search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice rows where any displayed column matches the search pattern."""
    invoices_df = read_table(spark, table_path(data_dir, "flat_invoices"))
    return search.search_rows(
        invoices_df, INVOICE_SEARCH_PATTERN, invoices_df.columns[:MAX_DISPLAY_COLUMNS]
    )


def search_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching rows per table and search pattern."""
    text_tables = {
        "documents": read_repartitioned(
            spark, table_path(data_dir, "documents"), "doc_id"
        )
    }
    return search.match_counts(
        read_tables(spark, data_dir, ANALYSED_TABLES) | text_tables,
        MATCH_COUNT_PATTERNS,
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column, for tables too large to profile exactly."""
    return sketches.estimate_distinct_counts(
        read_tables(spark, data_dir, ANALYSED_TABLES)
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the numeric meter reading columns."""
    return sketches.estimate_quartiles(
        read_tables(spark, data_dir, ["meter_readings"])
    ).drop("table_name")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in every billing column, including the high-cardinality ones that ``top_values`` skips."""
    return sketches.find_frequent_values(read_tables(spark, data_dir, BILLING_TABLES))
