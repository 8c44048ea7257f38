"""Run log parsing and analysis. The input has ``log_id``, ``line_no`` and ``line``, and may contain duplicate rows.

A log that was never cleared can hold a large share of all lines, so no step shuffles a whole log to one task.
"""

import re

from pyspark.sql import DataFrame

from docloom.frames import aggregate, materialize
from docloom.functions import log_format
from docloom.functions.log_format import LINE_CLASSES, line_class, contains_any
from docloom.functions.sql_text import literal
from docloom.functions.text import matches, strip, whole
from docloom.operators.ordered import SlicedOrder, top_n_per_group
from docloom.operators.quantiles import quantiles_from_counts

TAIL_LINES = 500

# Patterns for the log record prefix and the variable parts of collection messages.
RECORD_PREFIX_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} - [^ ]+ - [^ ]+ - "
)
COMPLETION_METRICS_PATTERN = (
    r" - ([0-9,]+) records processed - ([0-9]+(?:\.[0-9]+)?) MB"
)
NOT_FOUND_PATTERN = "Collection '(.*)' not found in database"

OUTCOMES = ("completed", "failed", "unfinished", "not_found")


def classify_tail(lines: DataFrame, size: int = TAIL_LINES) -> DataFrame:
    """Return the non-blank lines among each log's last ``size`` lines, trimmed and with their ``line_class``."""
    tail = _tail(
        lines.selectExpr("log_id", "line_no", f"{strip('line')} AS line"), size
    )
    return tail.filter("line != ''").selectExpr(
        "*", f"{line_class('line')} AS line_class"
    )


def tail_counts(lines: DataFrame, size: int = TAIL_LINES) -> DataFrame:
    """Count the lines in each log's tail by message category, and flag whether the tail includes a run completion.

    Lines are reduced to flags before the shuffle. A line can match several categories.
    """
    categories = ("info", "success", "warning", "error")
    flags = lines.selectExpr(
        "log_id",
        "line_no",
        *(
            f"{contains_any('line', *LINE_CLASSES[category])} AS is_{category}"
            for category in categories
        ),
        f"{contains_any('line', log_format.RUN_COMPLETE)} AS ends_run",
    )
    return aggregate(
        _tail(flags, size),
        ["log_id"],
        "count(*) AS lines_read",
        *(f"count_if(is_{category}) AS {category}_count" for category in categories),
        "bool_or(ends_run) AS complete",
    )


def log_records(lines: DataFrame) -> DataFrame:
    """Return the timestamped log records, each with its number of continuation lines, such as a stack trace."""
    parsed = _parse_lines(lines)
    flags = parsed.selectExpr(
        "log_id", "line_no", "logged_at IS NOT NULL AS is_record"
    ).distinct()
    filled = _line_order(lines).carry_forward(
        flags, "if(is_record, line_no, NULL)", "record_no"
    )
    extra_counts = aggregate(
        filled.filter("NOT is_record"),
        ["log_id", "record_no AS line_no"],
        "count(*) AS extra_lines",
    )
    records = parsed.filter("logged_at IS NOT NULL").dropDuplicates(
        ["log_id", "line_no"]
    )
    return records.join(extra_counts, ["log_id", "line_no"], "left").fillna(
        0, ["extra_lines"]
    )


def collection_attempts(lines: DataFrame) -> DataFrame:
    """Return one row per collection export attempt, with its outcome, metrics and duration.

    An attempt spans from a start record to the next one in the same log. The first completion or error for the
    same collection within that range determines the outcome.
    """
    records = _with_latest_start(
        lines, log_format.COMPLETED, log_format.FAILED, "not found in database"
    )
    metrics_text = _strip_prefix_expr(
        f"concat({literal(log_format.COMPLETED + ': ')}, start.name)"
    )
    error_text = _strip_prefix_expr(
        f"concat({literal(log_format.FAILED + ': ')}, start.name, ': ')"
    )
    events = records.selectExpr(
        "*", f"{metrics_text} AS figures", f"{error_text} AS error_text"
    ).selectExpr(
        "*",
        f"""CASE
            WHEN line_no = start.line_no THEN 'unfinished'
            WHEN {matches("figures", COMPLETION_METRICS_PATTERN)} THEN 'completed'
            WHEN error_text IS NOT NULL THEN 'failed'
            WHEN {matches("message", NOT_FOUND_PATTERN)} THEN 'not_found'
        END AS outcome""",
    )
    result_expr = f"""struct(
        if(outcome = 'not_found', regexp_extract(message, {whole(NOT_FOUND_PATTERN)}), start.name) AS collection_name,
        outcome,
        try_cast(replace(regexp_extract(figures, {whole(COMPLETION_METRICS_PATTERN)}, 1), ',') AS BIGINT) AS records,
        if(outcome = 'completed', double(regexp_extract(figures, {whole(COMPLETION_METRICS_PATTERN)}, 2)), NULL) AS size_mb,
        if(outcome IN ('completed', 'failed'), {_millis_between("start.logged_at", "logged_at")}, NULL) AS duration_ms,
        error_text)"""
    attempts = aggregate(
        events.filter("outcome IS NOT NULL").selectExpr(
            "*", f"{result_expr} AS verdict"
        ),
        ["log_id", "if(outcome = 'not_found', line_no, start.line_no) AS line_no"],
        "min_by(verdict, struct(outcome = 'unfinished', line_no)) AS verdict",
    )
    return attempts.select("log_id", "line_no", "verdict.*")


def collection_routes(lines: DataFrame) -> DataFrame:
    """Return sampling and denormalization metrics for each attempt that logs a route. Missing metrics are null."""
    field_specs = {
        "route": (log_format.ROUTED, 1),
        "nested_sampled": (log_format.ANALYSED, 1),
        "sampled": (log_format.ANALYSED, 2),
        "group_count": (log_format.DENORMALIZING, 1),
        "numbered_columns": (log_format.DENORMALIZING, 2),
        "rows_in": (log_format.DENORMALIZED, 1),
        "rows_out": (log_format.DENORMALIZED, 2),
    }

    def extract_field(name: str, template: str, group_index: int) -> str:
        pattern = "([^ /]+)".join(map(re.escape, template.split("{}")))
        value_expr = (
            f"max(nullif(regexp_extract(message, {whole(pattern)}, {group_index}), ''))"
        )
        return f"try_cast({value_expr} AS {'STRING' if name == 'route' else 'BIGINT'}) AS {name}"

    records = _with_latest_start(
        lines, *{template.partition("{")[0] for template, _ in field_specs.values()}
    )
    keys = ["log_id", "start.line_no", "start.name AS collection_name"]
    return aggregate(
        records,
        keys,
        *(extract_field(name, *spec) for name, spec in field_specs.items()),
    ).filter("route IS NOT NULL")


def summarize_collection_health(attempts: DataFrame) -> DataFrame:
    """Summarize attempts per collection: outcome counts, total records, median duration and most frequent error."""
    counts = aggregate(
        attempts,
        [
            "collection_name",
            "outcome",
            "if(outcome = 'completed', duration_ms, NULL) AS duration_ms",
            "error_text",
        ],
        "count(*) AS attempts",
        "sum(records) AS records",
    )
    counts = materialize(counts)
    totals = aggregate(
        counts,
        ["collection_name"],
        *(
            f"sum(if(outcome = '{outcome}', attempts, 0)) AS {outcome}"
            for outcome in OUTCOMES
        ),
        "coalesce(sum(records), 0) AS records",
        "min(if(outcome = 'failed', struct(-attempts, error_text), NULL)).error_text AS top_error",
    )
    medians = quantiles_from_counts(
        counts, ["collection_name"], "duration_ms", "attempts", median_duration_ms=0.5
    )
    health = totals.join(medians, "collection_name", "left")
    return health.select(
        "collection_name", *OUTCOMES, "records", "median_duration_ms", "top_error"
    )


def _with_latest_start(lines: DataFrame, *phrases: str) -> DataFrame:
    """Return start records and records containing any of ``phrases``, with ``start`` forward-filled per log."""
    prefix = literal(f"{log_format.STARTED}: ")
    records = _parse_lines(
        lines.filter(contains_any("line", log_format.STARTED, *phrases))
    ).filter("logged_at IS NOT NULL")
    records = records.select("log_id", "line_no", "logged_at", "message").distinct()
    start_expr = f"struct(line_no, logged_at, {_strip_prefix_expr(prefix)} AS name)"
    return _line_order(lines).carry_forward(
        records, f"if(startswith(message, {prefix}), {start_expr}, NULL)", "start"
    )


def _tail(lines: DataFrame, size: int) -> DataFrame:
    return top_n_per_group(lines.distinct(), ["log_id"], "line_no DESC", size).drop(
        "rank"
    )


def _line_order(lines: DataFrame) -> SlicedOrder:
    return SlicedOrder.of(lines, ["log_id"], ["line_no"])


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into log record fields. ``logged_at`` is null for lines that aren't records."""
    timestamp_expr = (
        "try_cast(replace(substring_index(line, ' - ', 1), ',', '.') AS TIMESTAMP_NTZ)"
    )
    return lines.selectExpr("*", "split(line, ' - ', 4) AS parts").selectExpr(
        "log_id",
        "line_no",
        f"if(line RLIKE {literal('^' + RECORD_PREFIX_PATTERN)}, {timestamp_expr}, NULL) AS logged_at",
        "get(parts, 1) AS logger",
        "get(parts, 2) AS log_level",
        "get(parts, 3) AS message",
    )


def _strip_prefix_expr(prefix: str) -> str:
    """Build a SQL expression that strips ``prefix`` from the message, or is null if the prefix doesn't match."""
    return f"if(startswith(message, {prefix}), substr(message, length({prefix}) + 1), NULL)"


def _millis_between(start: str, end: str) -> str:
    """Build SQL for elapsed milliseconds. Unlike ``timestampdiff``, NTZ subtraction ignores the session time zone."""
    return f"({end} - {start}) DIV INTERVAL '0.001' SECOND"
