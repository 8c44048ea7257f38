"""Jobs that parse the text logs of export runs into tables."""

from pyspark.sql import DataFrame, SparkSession

from docloom.frames import aggregate, create_local_df
from docloom.functions.names import extract_file_name
from docloom.functions.sizes import BYTES_PER_KB
from docloom.operators.logs import log_records
from docloom.sinks.publish import publish_table
from docloom.sources.folders import list_logs
from docloom.sources.lines import LOG_LINES_SCHEMA, read_log_files, scan_lines
from docloom.sources.storage import Storage
from docloom.sources.tables import read_table


def write_run_events(lines_df: DataFrame, path: str) -> DataFrame:
    """Parse log lines and write the run events table. The table is overwritten, so reruns are idempotent."""
    return publish_table(log_records(lines_df), path)


def ship_logs(spark: SparkSession, log_folder: str, landing_path: str) -> None:
    """Append new log lines to ``landing_path`` as Parquet files for the log streams to consume.

    A file stream reads each file once, so it can't tail a growing text log. Run this periodically to ingest new
    lines instead. A line is shipped only once its line break is written. Lines shipped twice, for example by
    concurrent calls, are deduplicated downstream.
    """
    lines_df = (
        read_log_files(spark, log_folder).filter("is_whole").drop("path", "is_whole")
    )
    if Storage(spark).exists(landing_path):
        lines_df = lines_df.join(
            read_table(spark, landing_path, LOG_LINES_SCHEMA),
            ["log_id", "line_no"],
            "left_anti",
        )
    lines_df.write.parquet(landing_path, mode="append")


def log_files(spark: SparkSession, log_folder: str) -> DataFrame:
    """Return the size, line count and last line of each log file, or no rows if the folder is missing.

    Spark ignores files whose names start with a dot or an underscore, so their line statistics are null.
    """
    files = list_logs(spark, log_folder)
    file_sizes = [(file.name, file.size_bytes / BYTES_PER_KB) for file in files]
    agg_exprs = (
        "count(*) AS lines",
        "max_by(line, struct(split_start, row_id)) AS last_line",
    )
    line_stats_df = aggregate(
        scan_lines(spark, [file.path for file in files]), ["path"], *agg_exprs
    )
    stats_by_name_df = line_stats_df.selectExpr(
        "*",
        f"url_decode(replace({extract_file_name('path')}, '+', '%2B')) AS file_name",
    )
    file_stats_df = create_local_df(
        spark, file_sizes, "file_name string, size_kb double"
    ).join(stats_by_name_df, "file_name", "left")
    line_count_expr = "if(size_kb = 0, coalesce(lines, 0), lines) AS line_count"
    return file_stats_df.selectExpr(
        "file_name", "size_kb", line_count_expr, "last_line"
    )
