"""Read text files, such as dumps and run logs, as numbered lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docloom.frames import (
    aggregate,
    broadcast_if_small,
    create_local_df,
    materialize_as_table,
)
from docloom.sources.folders import list_logs
from docloom.sources.storage import literal_path

LOG_LINES_SCHEMA = "log_id bigint, line_no bigint, line string"

_SCAN_SCHEMA = "path string, file_bytes bigint, split_start bigint, row_id bigint, line_bytes int, line string"
_BYTE_ORDER_MARK_BYTES = 3


def scan_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Scan text files or folders. ``split_start`` and ``row_id`` define the line order within a single execution.

    Spark recomputes input splits for every action, so these columns aren't comparable across executions.
    """
    if not paths:
        return create_local_df(spark, [], _SCAN_SCHEMA)
    return spark.read.text(list(map(literal_path, paths)), lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS file_bytes",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
        "octet_length(value) + 1 AS line_bytes",
        r"trim(TRAILING '\r' FROM value) AS line",
    )


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read each line with its ``path``, per-file ``line_no`` and global ``line_seq`` in path order.

    ``is_whole`` is false for a final line with no trailing newline. The files are scanned once and materialized in
    shared scratch space. Line numbers are derived from per-split row counts, which avoids shuffling the lines.
    """
    lines_df = materialize_as_table(scan_lines(spark, paths))
    agg_exprs = (
        "min(row_id) AS first_id",
        "count(*) AS lines",
        "sum(line_bytes) AS bytes",
        "max(file_bytes) AS size",
    )
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    ends_with_newline = (
        f"size - sum(bytes) OVER (PARTITION BY path) IN (0, {_BYTE_ORDER_MARK_BYTES})"
    )
    split_offsets_df = aggregate(
        lines_df, ["path", "split_start"], *agg_exprs
    ).selectExpr(
        "path",
        "split_start",
        f"coalesce(sum(lines) OVER (PARTITION BY path ORDER BY split_start {window_frame}), 0) + 1 - first_id AS to_line_no",
        f"coalesce(sum(lines) OVER (ORDER BY path, split_start {window_frame}), 0) + 1 - first_id AS to_line_seq",
        f"sum(lines) OVER (PARTITION BY path) - if({ends_with_newline}, 0, 1) AS whole_lines",
    )
    joined_df = lines_df.join(
        broadcast_if_small(split_offsets_df), ["path", "split_start"]
    )
    return joined_df.selectExpr(
        "path",
        "row_id + to_line_no AS line_no",
        "row_id + to_line_seq AS line_seq",
        "line",
        "row_id + to_line_no <= whole_lines AS is_whole",
    )


def read_first_lines(spark: SparkSession, path: str, limit: int) -> DataFrame:
    """Read up to ``limit`` lines from the start of a file, ordered by ``line_seq``. No task reads more than that."""
    rows = scan_lines(spark, [path]).limit(limit).collect()
    first_split_rows = [(row.row_id, row.line) for row in rows if row.split_start == 0]
    return create_local_df(spark, first_split_rows, "line_seq bigint, line string")


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``*.log`` files as lines. ``log_id`` is a hash of the path. A missing folder yields no rows."""
    lines_df = read_lines(spark, *(entry.path for entry in list_logs(spark, folder)))
    return lines_df.selectExpr(
        "xxhash64(path) AS log_id", "line_no", "line", "path", "is_whole"
    )
