"""Export folder status and verification reports. Files are read concurrently, and read errors are isolated per file."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from docloom.frames import aggregate, rename_columns_by_position, create_local_df
from docloom.functions.names import (
    TABLE_EXTENSION,
    extract_collection_name,
    looks_numbered,
    extract_export_timestamp,
    unescape_name,
)
from docloom.functions.rendering import type_name
from docloom.functions.sizes import BYTES_PER_MB
from docloom.operators.columns import list_columns
from docloom.operators.logs import collection_attempts
from docloom.operators.profile import preview
from docloom.session import map_concurrently
from docloom.sinks.export_folder import ExportFolder
from docloom.sources.folders import list_logs, list_tables
from docloom.sources.lines import read_log_files
from docloom.sources.storage import FileEntry, Storage
from docloom.sources.tables import READ_ERRORS, describe_error, read_table

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 3
SAMPLE_COLUMNS = 5
MAX_LISTED_NULL_COLUMNS = 5
MAX_LISTED_NUMBERED_COLUMNS = 10


def folder_status(
    spark: SparkSession, folder: str, expected: Sequence[str]
) -> DataFrame:
    """Return one row per file, one per missing expected collection, and a ``TOTAL`` row with the completion rate.

    Row counts come from Parquet metadata. Unreadable files are reported with zeros. The folder's log files are
    appended with their names and sizes, in the state ``log``.
    """
    storage = Storage(spark)

    def get_stats(file: FileEntry, table: DataFrame) -> tuple:
        return table.count(), len(table.columns), storage.size(file.path) / BYTES_PER_MB

    files_df = create_local_df(
        spark,
        [
            (unescape_name(name), *(stats or (0, 0, 0.0)))
            for name, stats in _inspect_table_files(spark, folder, get_stats)
        ],
        "file_name string, row_count bigint, column_count int, size_mb double",
    ).selectExpr(
        f"{extract_collection_name('file_name')} AS collection_name",
        f"{extract_export_timestamp('file_name', unstamped='Unknown', seconds=False)} AS stamp",
        "*",
    )
    expected_df = create_local_df(
        spark,
        [(name, True) for name in set(expected)],
        "collection_name string, expected boolean",
    )
    report_df = files_df.join(expected_df, "collection_name", "full").selectExpr(
        "collection_name",
        "CASE WHEN file_name IS NULL THEN 'missing' WHEN expected THEN 'processed' ELSE 'extra' END AS state",
        *("stamp", "row_count", "column_count", "size_mb"),
    )
    total_df = files_df.selectExpr(
        "'TOTAL' AS collection_name",
        "'total' AS state",
        "coalesce(sum(row_count), 0) AS row_count",
        "coalesce(sum(size_mb), 0) AS size_mb",
        f"try_divide(100 * count(DISTINCT collection_name), {len(set(expected))}) AS completion_rate",
    )
    logs = list_logs(spark, ExportFolder(spark, folder).log_folder)
    log_rows = [(log.name, "log", log.size_bytes / BYTES_PER_MB) for log in logs]
    for section_df in total_df, create_local_df(
        spark, log_rows, "collection_name string, state string, size_mb double"
    ):
        report_df = report_df.unionByName(section_df, allowMissingColumns=True)
    return report_df


def verify_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its read status, row and column counts, and data quality metrics.

    Logs a warning for each non-string column, along with each table's numbered columns and a small preview.
    """
    results = _inspect_table_files(spark, folder, _compute_verification_stats)
    readable_count = sum(stats is not None for _, stats in results)
    rows = [
        (
            name,
            stats is not None,
            *(stats or (None,) * 6),
            100 * readable_count / len(results),
        )
        for name, stats in results
    ]
    schema = """
        file_name string, ok boolean, row_count bigint, column_count int, non_string_columns int,
        numbered_columns int, null_cells bigint, null_columns string, success_rate double"""
    return create_local_df(spark, rows, schema)


def audit_run(spark: SparkSession, folder: str, log_folder: str) -> DataFrame:
    """Reconcile each collection's latest logged attempt with its table's verification results.

    A collection is ``consistent`` if that attempt completed and its table is all strings and has the logged
    row count. Run logs are named by timestamp, so the latest attempt is in the last log that contains one.
    """
    lines_df = read_log_files(spark, log_folder)
    attempts_df = collection_attempts(lines_df).join(
        lines_df.select("log_id", "path").distinct(), "log_id"
    )
    latest_df = aggregate(
        attempts_df,
        ["collection_name"],
        "max_by(struct(outcome, records), struct(path, line_no)) AS last",
    )
    logged_df = latest_df.selectExpr(
        "*", f"concat(collection_name, '{TABLE_EXTENSION}') AS file_name"
    )
    consistency_expr = "if(ok IS NULL, last.records = 0, last.records = row_count AND non_string_columns = 0)"
    verified_df = verify_folder(spark, folder)
    tables_df = create_local_df(
        spark,
        [(unescape_name(name), *rest) for name, *rest in verified_df.collect()],
        verified_df.schema,
    )
    return logged_df.join(tables_df, "file_name", "left").selectExpr(
        "collection_name",
        "last.outcome",
        "last.records AS logged_rows",
        *("row_count", "column_count", "numbered_columns", "null_cells"),
        f"coalesce({consistency_expr}, false) AS consistent",
    )


def _compute_verification_stats(file: FileEntry, table: DataFrame) -> tuple:
    columns = list_columns({file.name: table})
    row_count, *non_null_counts = (
        rename_columns_by_position(table)
        .selectExpr("count(*)", *(f"count({c.value})" for c in columns))
        .first()
    )
    columns_with_nulls = [
        column.name
        for column, count in zip(columns, non_null_counts)
        if count < row_count
    ]
    non_string_columns = [column for column in columns if not column.is_text]
    for column in non_string_columns:
        logger.warning(
            "%s: column %s is %s, not a string",
            file.name,
            column.name,
            type_name(column.data_type),
        )
    if numbered := list(filter(looks_numbered, table.columns)):
        logger.info(
            "%s has numbered columns such as %s",
            file.name,
            ", ".join(numbered[:MAX_LISTED_NUMBERED_COLUMNS]),
        )
    preview_rows = preview(table, SAMPLE_ROWS, SAMPLE_COLUMNS).collect()
    logger.info(
        "%s begins:\n%s",
        file.name,
        "\n".join(str(row.asDict()) for row in preview_rows),
    )
    return (
        row_count,
        len(columns),
        len(non_string_columns),
        len(numbered),
        row_count * len(columns) - sum(non_null_counts),
        ", ".join(columns_with_nulls[:MAX_LISTED_NULL_COLUMNS]),
    )


def _inspect_table_files(
    spark: SparkSession,
    folder: str,
    compute_stats: Callable[[FileEntry, DataFrame], tuple],
) -> list[tuple[str, tuple | None]]:
    """Return each table file's name with the result of ``compute_stats``, or with ``None`` if it is unreadable."""

    def inspect_file(file: FileEntry) -> tuple[str, tuple | None]:
        try:
            return file.name, compute_stats(file, read_table(spark, file.path))
        except READ_ERRORS as error:
            logger.warning("%s can't be read: %s", file.name, describe_error(error))
            return file.name, None

    return map_concurrently(spark, inspect_file, list_tables(spark, folder))
