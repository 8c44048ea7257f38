"""Tests for folder status and verification reports. The corrupt files are synthetic."""

import logging
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docloom.jobs.folder_reports import folder_status, verify_folder
from tests.helpers import assert_same_rows, write_corrupt_table


@pytest.fixture
def folder(tmp_path):
    columns = {"gear_0_qty": ["1", "2"], "n": [math.nan, 1.0]} | {
        f"k{n}": [None, ""] for n in range(6)
    }
    pq.write_table(pa.table(columns), tmp_path / "a_stage1_20240102_030405.parquet")
    for name in (
        "a_stage1_redo.parquet",
        ".hidden.parquet",
        "b.PARQUET",
        "b.parquet.tmp",
    ):
        pq.write_table(pa.table({"k": ["None"]}), tmp_path / name)
    (tmp_path / "empty.parquet").touch()
    return tmp_path


def test_collection_with_multiple_files_counts_once_toward_completion(spark, folder):
    assert_same_rows(
        folder_status(spark, str(folder), ["a", "b", "c", "d"])
        .drop("size_mb")
        .filter("state != 'missing'"),
        [
            ("a", "processed", "2024-01-02 03:04", 2, 8, None),
            ("a", "processed", "redo", 1, 1, None),
            ("empty", "extra", "Unknown", 0, 0, None),
            ("TOTAL", "total", None, 3, None, 50.0),
        ],
    )


def test_data_quality_issues_are_reported_without_failing_verification(
    spark, folder, caplog
):
    with caplog.at_level(logging.INFO, "docloom"):
        report_df = verify_folder(spark, str(folder))
    assert_same_rows(
        report_df,
        [
            (
                "a_stage1_20240102_030405.parquet",
                True,
                2,
                8,
                1,
                1,
                7,
                "n, k0, k1, k2, k3",
                200 / 3,
            ),
            ("a_stage1_redo.parquet", True, 1, 1, 0, 0, 0, "", 200 / 3),
            ("empty.parquet", False, *[None] * 6, 200 / 3),
        ],
    )
    assert "column n is DOUBLE" in caplog.text
    assert "numbered columns such as gear_0_qty" in caplog.text


def test_corrupt_pages_with_valid_footer_fail_verification(spark, tmp_path):
    write_corrupt_table(tmp_path / "a.parquet")
    assert_same_rows(
        verify_folder(spark, str(tmp_path)).select("ok", "success_rate"), [(False, 0.0)]
    )


def test_reports_handle_missing_folder(spark, tmp_path):
    assert verify_folder(spark, f"{tmp_path}/absent").isEmpty()
    status_df = folder_status(spark, f"{tmp_path}/absent", [])
    assert_same_rows(status_df, [("TOTAL", "total", None, 0, None, 0.0, None)])
