"""Run the streaming jobs over a table's files until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from docloom.operators.layout import Layout
from docloom.plans import inputs
from docloom.session import new_scratch_path
from docloom.sources.tables import table_path
from docloom.streaming import documents, logs
from docloom.streaming.runner import Stream

ASSET_LAYOUT = Layout(
    ["_id", "sku", "name"], {"photos": ["file", "width"], "variants": ["_id", "name"]}
)


def stream_export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming export of the assets collection and return the resulting table."""
    config = _stream(spark, data_dir, "store_docs")
    documents.start_export(config, "assets", ASSET_LAYOUT).awaitTermination()
    return documents.read_exported_rows(config, ASSET_LAYOUT)


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change stream and return the latest state of each changed document."""
    config = _stream(spark, data_dir, "store_changes")
    documents.start_applying_changes(config).awaitTermination()
    return documents.latest_changes(config)


def stream_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flattened columns in the change stream and flag those missing from the dump."""
    config = _stream(spark, data_dir, "store_changes")
    documents.start_field_catalog(
        config, inputs.documents(spark, data_dir)
    ).awaitTermination()
    return documents.field_catalog(config)


def stream_log_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log lines in each class."""
    config = _stream(spark, data_dir, "run_log")
    logs.start_class_counts(config).awaitTermination()
    return logs.class_counts(config)


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, completed and failed collections per log, and report whether its latest run has finished."""
    config = _stream(spark, data_dir, "run_log")
    logs.start_progress(config).awaitTermination()
    return logs.progress(config)


def _stream(spark: SparkSession, data_dir: str, table: str) -> Stream:
    return Stream(spark, table_path(data_dir, table), new_scratch_path(spark, "stream"))
