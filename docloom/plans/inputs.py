"""Readers that load the queries' input tables from a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docloom.session import new_scratch_path
from docloom.sinks.export_folder import ExportFolder
from docloom.sources.folders import LISTING_SCHEMA
from docloom.sources.lines import LOG_LINES_SCHEMA
from docloom.sources.stores import (
    CHANGES_SCHEMA,
    COLLECTIONS_SCHEMA,
    DOCUMENTS_SCHEMA,
    DataFrameStore,
    read_parquet_dump,
)
from docloom.sources.tables import (
    read_repartitioned,
    read_table,
    table_path,
    build_string_schema,
)

# Earlier all-string exports of a billing database.
BILLING_TABLES = ("flat_accounts", "flat_invoices", "flat_payments", "flat_products")

# Tables used for profiling and relationship inference, with referencing tables listed first.
ANALYSED_TABLES = (
    "meter_readings",
    "flat_payments",
    "flat_invoices",
    "flat_accounts",
    "flat_products",
)


def load_store(spark: SparkSession, data_dir: str) -> DataFrameStore:
    """Load the document store from its Parquet dump."""
    return read_parquet_dump(
        spark,
        table_path(data_dir, "store_docs"),
        table_path(data_dir, "store_collections"),
    )


def collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store's list of collections."""
    return read_table(
        spark, table_path(data_dir, "store_collections"), COLLECTIONS_SCHEMA
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all dumped documents, including those in unlisted collections."""
    return read_repartitioned(
        spark, table_path(data_dir, "store_docs"), "doc_seq", DOCUMENTS_SCHEMA
    )


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the changes made to the store since the dump."""
    return read_table(spark, table_path(data_dir, "store_changes"), CHANGES_SCHEMA)


def load_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log lines from previous runs."""
    return read_table(spark, table_path(data_dir, "run_log"), LOG_LINES_SCHEMA)


def load_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the working folder's file listing."""
    return read_table(spark, table_path(data_dir, "export_files"), LISTING_SCHEMA)


def exported(
    spark: SparkSession,
    data_dir: str,
    table: str,
    *columns: str,
    **casts: Callable[[str], str],
) -> DataFrame:
    """Read an all-string export, selecting ``columns`` unchanged and converting each column named in ``casts``."""
    df = read_table(
        spark, table_path(data_dir, table), build_string_schema([*columns, *casts])
    )
    return df.selectExpr(
        *columns, *(f"{convert(name)} AS {name}" for name, convert in casts.items())
    )


def create_export_folder(spark: SparkSession) -> ExportFolder:
    """Create an empty export folder in shared scratch space."""
    return ExportFolder(spark, new_scratch_path(spark, "export"))
