"""Tests for export folder comparison, type conversion and search. The values that fail conversion are synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from docloom.jobs.compare import compare_folders
from docloom.jobs.convert import convert_tables
from docloom.jobs.explore import Search, explore_and_search
from tests.helpers import assert_same_rows


def write(path, **columns):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def rows_in(path):
    return [tuple(row.values()) for row in pq.read_table(path).to_pylist()]


def test_compares_rows_as_multisets_over_union_of_columns(spark, tmp_path):
    old_dir = tmp_path / "old"
    new_dir = tmp_path / "new"
    write(
        old_dir / "a.parquet",
        k=["1", "1", "1", "2", "3", None],
        gone=[None, None, None, "x", "", None],
    )
    write(
        new_dir / "a.parquet",
        b=[None] * 4 + ["None"],
        K=pa.nulls(5, pa.string()),
        k=["1", "3", None, "4", "4"],
    )
    write(old_dir / "dropped.parquet", k=["1"])
    write(new_dir / "ns%3Aadded.parquet", gained=["1", "1"])
    write(old_dir / "same.parquet", k=["1"], ok=["True"])
    write(new_dir / "same.parquet", ok=[True], k=[1])
    input_files = sorted(tmp_path.glob("*/*"))
    assert_same_rows(
        compare_folders(spark, str(old_dir), str(new_dir), f"{tmp_path}/report"),
        [
            ("a", 6, 5, 3, 4, "K, b", "gone"),
            ("dropped", 1, 0, 0, 1, "", "k"),
            ("ns:added", 0, 2, 2, 0, "gained", ""),
            ("same", 1, 1, 0, 0, "", ""),
        ],
    )
    removed = [
        ("1", None, None, None, -2),
        ("2", "x", None, None, -1),
        ("3", "", None, None, -1),
    ]
    added = [
        ("3", None, None, None, 1),
        ("4", None, None, None, 1),
        ("4", None, "None", None, 1),
    ]
    assert_same_rows(rows_in(tmp_path / "report/changes/a.parquet"), removed + added)
    assert sorted([*old_dir.iterdir(), *new_dir.iterdir()]) == input_files


def test_infers_first_type_matching_95_percent_of_values(spark, tmp_path):
    missing_values = [None, "", "None"]
    path = write(
        tmp_path / "t.parquet",
        _id=list(map(str, range(23))),
        ok=["True"] * 19 + ["true", *missing_values],
        n=["-7"] * 19 + ["0.5", *missing_values],
        N=["1"] * 18 + ["0.000001", "9" * 19, *missing_values],
        at=["2024-03-10T02:30:00"] * 18
        + ["0001-01-01T00:00:00.000001", "0000-01-01T00:00:00", *missing_values],
        text=["1"] * 18 + [" 1", "1\n", *missing_values],
        blank=[""] * 20 + missing_values,
    )
    timestamp_range = datetime(1, 1, 1, 0, 0, 0, 1), datetime(2024, 3, 10, 2, 30)
    for _ in range(2):
        assert_same_rows(
            convert_tables(spark, [path], f"{tmp_path}/typed").drop("table_name"),
            [
                ("_id", "VARCHAR", 23, 0, 0, None, None, None),
                ("ok", "BOOLEAN", 20, 1, 4, None, None, None),
                ("n", "BIGINT", 20, 1, 4, Decimal(-133), None, None),
                ("N", "DECIMAL(24,6)", 20, 1, 4, Decimal("18.000001"), None, None),
                ("at", "TIMESTAMP", 20, 1, 4, None, *timestamp_range),
                ("text", "VARCHAR", 20, 0, 1, None, None, None),
                ("blank", "VARCHAR", 0, 0, 1, None, None, None),
            ],
        )
    assert rows_in(tmp_path / "typed/t.parquet")[0] == (
        "0",
        True,
        -7,
        1,
        timestamp_range[1],
        "1",
        "",
    )
    invalid_values = {
        "ok": "true",
        "n": "0.5",
        "N": "9" * 19,
        "at": "0000-01-01T00:00:00",
    }
    quarantined = rows_in(tmp_path / "typed/quarantine/cells")
    assert_same_rows(
        quarantined,
        [("t", column, "19", value) for column, value in invalid_values.items()],
    )


def test_explore_counts_and_writes_matches_in_selected_columns(spark, tmp_path):
    path = write(
        tmp_path / "t.parquet",
        a=["Open", "x\nopen", None, "x"],
        b=["open", "", "", "open"],
        n=[1, 2, 3, 4],
    )
    assert_same_rows(
        explore_and_search(spark, [path], f"{tmp_path}/report", Search("^open|none")),
        [
            ("t", "a", "VARCHAR", 2, 2, 3, 4),
            ("t", "b", "VARCHAR", 2, 2, 3, 4),
            ("t", "n", "BIGINT", 1, None, 3, 4),
        ],
    )
    explore_and_search(
        spark, [path], f"{tmp_path}/report", Search("^open", ["n", "b", "absent"])
    )
    assert rows_in(tmp_path / "report/matches/t.parquet") == [(1, "open"), (4, "open")]
