"""Export monitoring queries over the working folder's file listing and the run logs."""

from pyspark.sql import DataFrame, SparkSession

from docloom.jobs.run_logs import write_run_events
from docloom.operators import listing, logs
from docloom.plans import inputs
from docloom.session import new_scratch_path

# Directory layout of the working folder, as it appears in the file listing.
BASE_FOLDER = "parquet_exports"
EXPORT_FOLDER = "parquet_exports/stage1"
LOG_FOLDER = "logs"


def export_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Parquet files in both export folders in path order, with collection, export time and size."""
    return listing.build_inventory(
        inputs.load_file_listing(spark, data_dir),
        {"stage1": EXPORT_FOLDER, "base": BASE_FOLDER},
    )


def sql_view_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a SQL view name to each exported file, and flag files shadowed by a name collision."""
    return listing.assign_view_names(
        inputs.load_file_listing(spark, data_dir), EXPORT_FOLDER
    )


def reconcile_collections_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store's collections with the exported files, marking each as processed, missing or extra."""
    return listing.reconcile(
        inputs.collections(spark, data_dir),
        inputs.load_file_listing(spark, data_dir),
        EXPORT_FOLDER,
    )


def export_completion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize export progress and storage usage in one row."""
    collections = inputs.collections(spark, data_dir)
    files = inputs.load_file_listing(spark, data_dir)
    return listing.summarize_completion(collections, files, EXPORT_FOLDER, LOG_FOLDER)


def monitor_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in the tail of each log, and report whether processing has completed."""
    return logs.tail_counts(inputs.load_log_lines(spark, data_dir))


def log_tail_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the lines in the tail of each log."""
    return logs.classify_tail(inputs.load_log_lines(spark, data_dir))


def log_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logs into run events and write them to a table."""
    return write_run_events(
        inputs.load_log_lines(spark, data_dir),
        f"{new_scratch_path(spark, 'logs')}/run_events",
    )


def log_collection_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every collection export attempt recorded in the logs."""
    return logs.collection_attempts(inputs.load_log_lines(spark, data_dir))


def log_collection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each collection's export outcomes across all runs."""
    return logs.summarize_collection_health(log_collection_attempts(spark, data_dir))
