"""Streaming aggregations over run logs.

Lines are deduplicated no matter how late they arrive, and their text is dropped before any shuffle. Each micro-batch
adds the counts of its new lines to a table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docloom.functions import log_format
from docloom.functions.log_format import line_class, contains_any
from docloom.functions.text import is_blank
from docloom.sinks.upsert_table import UpsertTable
from docloom.sources.lines import LOG_LINES_SCHEMA
from docloom.streaming.once import start_deduplicated_upsert
from docloom.streaming.runner import Stream

_LINE_KEY_COLUMNS = ("log_id", "line_no")
_COUNTED_MESSAGES = {
    "started": log_format.STARTED,
    "completed": log_format.COMPLETED,
    "failed": log_format.FAILED,
}


def start_class_counts(stream: Stream) -> StreamingQuery:
    """Maintain a table of non-blank line counts per line class."""
    lines_df = stream.read(LOG_LINES_SCHEMA).filter(f"NOT {is_blank('line')}")
    classified_df = lines_df.selectExpr(
        "log_id", "line_no", f"{line_class('line')} AS line_class"
    )
    return start_deduplicated_upsert(
        stream,
        classified_df,
        _LINE_KEY_COLUMNS,
        _get_class_counts_table(stream),
        lambda df: df.selectExpr("line_class", "1L AS line_count"),
    )


def class_counts(stream: Stream) -> DataFrame:
    """Return the current counts written by :func:`start_class_counts`."""
    return _get_class_counts_table(stream).read()


def start_progress(stream: Stream) -> StreamingQuery:
    """Maintain a table of started, completed and failed collection counts per log."""
    metrics_df = stream.read(LOG_LINES_SCHEMA).selectExpr(
        "log_id",
        "line_no",
        *(
            f"CAST({contains_any('line', message)} AS BIGINT) AS {name}"
            for name, message in _COUNTED_MESSAGES.items()
        ),
        f"if({contains_any('line', log_format.STARTED)}, line_no, NULL) AS last_start",
        f"if({contains_any('line', log_format.RUN_COMPLETE)}, line_no, NULL) AS last_end",
    )
    return start_deduplicated_upsert(
        stream,
        metrics_df,
        _LINE_KEY_COLUMNS,
        _get_progress_table(stream),
        lambda df: df.withColumnRenamed("line_no", "last_line_no"),
    )


def progress(stream: Stream) -> DataFrame:
    """Return each log's current progress. A log is ``finished`` if no collection started after its last run ended."""
    finished_expr = (
        "coalesce(last_end >= coalesce(last_start, last_end), false) AS finished"
    )
    return (
        _get_progress_table(stream)
        .read()
        .selectExpr("log_id", *_COUNTED_MESSAGES, "last_line_no", finished_expr)
    )


def _get_class_counts_table(stream: Stream) -> UpsertTable:
    schema = "line_class string, line_count bigint"
    return UpsertTable(
        stream.spark,
        stream.table_path,
        schema,
        ["line_class"],
        ["sum(line_count) AS line_count"],
    )


def _get_progress_table(stream: Stream) -> UpsertTable:
    agg_functions = dict.fromkeys(_COUNTED_MESSAGES, "sum") | dict.fromkeys(
        ("last_line_no", "last_start", "last_end"), "max"
    )
    schema = ", ".join(f"{name} bigint" for name in ("log_id", *agg_functions))
    merge_exprs = [
        f"{function}({name}) AS {name}" for name, function in agg_functions.items()
    ]
    return UpsertTable(stream.spark, stream.table_path, schema, ["log_id"], merge_exprs)
