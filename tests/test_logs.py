"""Tests for run log parsing and folder listings. All log lines, including truncated ones, are synthetic."""

from datetime import datetime

import pytest

from docloom.frames import create_local_df, materialize
from docloom.jobs.run_logs import log_files
from docloom.operators import listing, logs, ordered
from docloom.session import clone_session
from docloom.sources.folders import LISTING_SCHEMA
from docloom.sources.lines import LOG_LINES_SCHEMA, read_lines, read_log_files
from tests.helpers import assert_same_rows


def record(message, timestamp="2024-03-10 01:59:59,500"):
    return f"{timestamp} - stage1 - INFO - {message}"


def make_log_with_duplicates(spark, *lines):
    """Build a log DataFrame with line numbers 10, 20, ... and every row duplicated."""
    return create_local_df(
        spark,
        [(1, 10 * index, line) for index, line in enumerate(lines, 1)] * 2,
        LOG_LINES_SCHEMA,
    )


def test_parses_log_records_and_counts_continuation_lines(spark):
    invalid_date_line = record("x", "2024-02-30 00:00:00,000")
    lines_df = make_log_with_duplicates(
        spark,
        "before",
        record("a - b\nc"),
        None,
        "",
        f" {record('x')}",
        invalid_date_line,
        record(""),
        "2024-0",
    )
    timestamp = datetime(2024, 3, 10, 1, 59, 59, 500000)
    expected = [
        (1, 20, timestamp, "stage1", "INFO", "a - b\nc", 4),
        (1, 70, timestamp, "stage1", "INFO", "", 1),
    ]
    assert_same_rows(logs.log_records(lines_df), expected)


def test_attempt_status_uses_first_matching_outcome_before_next_start(spark):
    lines_df = make_log_with_duplicates(
        spark,
        record("Starting Stage1 for collection: a: b"),
        record("Error in Stage1 for collection: a: other"),
        record("Completed Stage1 for collection: a: b - 1,2"),
        record(
            "Completed Stage1 for collection: a: b - 1,234 records processed - 0.12 MB",
            "2024-03-10 03:00:00,000",
        ),
        record("Error in Stage1 for collection: a: b: too late"),
        record("Starting Stage1 for collection: c"),
        record("Collection 'it's' not found in database"),
        record("Starting Stage1 for collection: d"),
        record("Completed Stage1 for collection: c - 1 records processed - 1.00 MB"),
        record(
            "Error in Stage1 for collection: d: boom: twice", "2024-03-10 01:59:59,000"
        ),
    )
    assert_same_rows(
        logs.collection_attempts(lines_df).drop("log_id"),
        [
            (10, "a: b", "completed", 1234, 0.12, 3_600_500, None),
            (60, "c", "unfinished", None, None, None, None),
            (70, "it's", "not_found", None, None, None, None),
            (80, "d", "failed", None, None, -500, "boom: twice"),
        ],
    )


def test_parses_stack_trace_spanning_many_slices(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 10)
    lines_df = materialize(
        make_log_with_duplicates(
            spark, record("first"), *["    at step"] * 3000, record("last")
        )
    )
    assert_same_rows(
        logs.log_records(lines_df).select("message", "extra_lines"),
        [("first", 3000), ("last", 0)],
    )


def test_blank_lines_count_towards_tail_limit(spark):
    lines_df = make_log_with_duplicates(
        spark,
        "Stage1 processing complete",
        "\xa0ERROR with INFO ",
        None,
        " \t",
        "Starting WARNING",
    )
    assert_same_rows(
        logs.classify_tail(lines_df, 4),
        [(1, 20, "ERROR with INFO", "info"), (1, 50, "Starting WARNING", "warning")],
    )
    assert_same_rows(logs.tail_counts(lines_df, 4), [(1, 4, 1, 0, 1, 1, False)])


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    files = {
        "a.log": [f"a{n}" * (n % 7) for n in range(900)],
        "b.log": ["only"],
        "c.log": ["c"] * 3000,
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "0",
    }
    session = clone_session(spark, small_split_conf)
    rows = read_lines(session, str(tmp_path)).orderBy("line_seq").collect()
    expected = [entry for lines in files.values() for entry in enumerate(lines, 1)]
    assert [(row.line_no, row.line) for row in rows] == expected
    assert [row.line_seq for row in rows] == list(range(1, len(expected) + 1))


@pytest.mark.parametrize(
    ("content", "whole"),
    [
        (b"a\nb\n", 2),
        (b"a\nb", 1),
        (b"a\r\nb\r", 1),
        (b"\xef\xbb\xbfa\r\nb\r\n", 2),
        (b"\xef\xbb\xbfa\nb", 1),
    ],
)
def test_last_line_is_complete_only_with_trailing_newline(
    spark, tmp_path, content, whole
):
    (tmp_path / "run.log").write_bytes(content)
    assert_same_rows(
        read_log_files(spark, str(tmp_path)).select("line", "is_whole"),
        [("a", True), ("b", whole == 2)],
    )


def test_lists_log_files_in_folder(spark, tmp_path):
    (tmp_path / "old.log").mkdir()
    files = {"a+ 100%.log": "x" * 1018 + "\n\n é\n", "b.log": "x\n\n", "empty.log": ""}
    for name, text in (files | {"c.LOG": "x", "old.log/d.log": "x"}).items():
        (tmp_path / name).write_text(text)
    expected = [
        ("a+ 100%.log", 1.0, 3, " é"),
        ("b.log", 3 / 1024, 2, ""),
        ("empty.log", 0.0, 0, None),
    ]
    assert_same_rows(log_files(spark, str(tmp_path)), expected)
    assert log_files(spark, str(tmp_path / "absent")).isEmpty()


def test_missing_log_folder_returns_no_lines(spark, tmp_path):
    assert logs.tail_counts(read_log_files(spark, str(tmp_path / "absent"))).isEmpty()


@pytest.mark.parametrize(
    ("name", "collection", "stamp"),
    [
        ("a_stage1_20240310_023000.parquet", "a", "2024-03-10 02:30:00"),
        ("a_stage1_20240230_000000.parquet", "a", "20240230_000000"),
        ("a_stage1_20240101_240000.parquet", "a", "20240101_240000"),
        ("a_stage1_20240101_000000_stage1_x.parquet", "a", "2024-01-01 00:00:00"),
        ("a_stage1_.parquet", "a", ""),
        ("a.parquet.b.parquet", "a.b", "Simple naming"),
    ],
)
def test_parses_collection_and_timestamp_from_file_name(spark, name, collection, stamp):
    paths = [
        f"out/{name}",
        f"out/old/{name}",
        f"out/.{name}",
        f"out/{name.upper()}",
        f"out2/{name}",
    ]
    files_df = create_local_df(
        spark, [(path, 0, datetime(2024, 1, 1)) for path in paths], LISTING_SCHEMA
    )
    inventory_df = listing.build_inventory(files_df, {"main": "out"}).select(
        "collection_name", "stamp", "file_order"
    )
    assert_same_rows(inventory_df, [(collection, stamp, 1)])
