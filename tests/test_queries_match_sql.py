"""Tests that every query with a DuckDB SQL equivalent returns the same columns and rows as that SQL."""

import random
from importlib import import_module

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, connect_duckdb

MODULES = (
    "billing",
    "documents",
    "exports",
    "monitoring",
    "profiles",
    "relations",
    "streams",
    "user_queries",
)


def get_query_sql_pairs(*modules: str) -> list:
    """Pair each query function with the SQL constant of the same name in its ``*_sql`` module."""
    return [
        pytest.param(
            getattr(import_module(f"docloom.plans.{module}"), name.lower()),
            sql,
            id=name.lower(),
        )
        for module in modules
        for name, sql in vars(import_module(f"docloom.plans.{module}_sql")).items()
        if name.isupper()
        and callable(
            getattr(import_module(f"docloom.plans.{module}"), name.lower(), None)
        )
    ]


def assert_matches_sql(spark, data_dir, query, sql):
    result_df = query(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(("query", "sql"), get_query_sql_pairs(*MODULES))
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(spark, data_dir, query, sql)


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory):
    """Directory of empty tables with the same schemas as the sample tables."""
    folder = tmp_path_factory.mktemp("empty")
    for path in (data_root / "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_table(path).slice(0, 0), folder / path.name)
    return str(folder)


@pytest.mark.parametrize(("query", "sql"), get_query_sql_pairs(*MODULES))
def test_query_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(spark, empty_dir, query, sql)


# Synthetic malformed values used to corrupt the sample data.
MALFORMED_CELLS = [
    *(
        None,
        "",
        " ",
        "None",
        "PRO",
        "card",
        "paid",
        "a@b@ Host ",
        "\N{FULLWIDTH LATIN SMALL LETTER A}",
        "🚜",
        "a" * 24,
    ),
    *(
        "12.5\n",
        " 12",
        "+1",
        "1.",
        ".5",
        "1e3",
        "-0.00",
        "999999999999.99",
        "1.005",
        "١٢",
        "600.06",
        "-999999",
    ),
    *(
        "2024-02-30T00:00:00",
        "2024-01-01T24:00:00",
        "2024-06-30T23:59:60",
        "2024-01-01T00:00:00.5",
    ),
    *(
        "2024-03-10T02:30:00",
        "2024-03-09T02:30:00.000001",
        "2024-01-01T00:00:00Z",
        "0001-01-01T00:00:00",
    ),
    *('["a", "a", ["a"], 1]', '[1, "a"]', '{"a": ["b"]}', '["a"] x', "['a']"),
]


@pytest.fixture(scope="module")
def damaged_dir(data_root, tmp_path_factory):
    """Directory of sample tables with 20% of billing cells corrupted, random log truncation and malformed paths."""
    folder = tmp_path_factory.mktemp("damaged")
    rng = random.Random(13)

    def corrupt_value(table_name, column, value):
        if table_name.startswith("flat_") and column != "_id" and rng.random() < 0.2:
            return rng.choice(MALFORMED_CELLS)
        value_seeded_rng = random.Random(str(value))
        if column in ("line", "path") and value and value_seeded_rng.random() < 0.3:
            offset = value_seeded_rng.randrange(len(value))
            return value[:offset] + (
                value_seeded_rng.choice("-_/. ") + value[offset:]
                if column == "path"
                else ""
            )
        return value

    for path in (data_root / "sf0.001").glob("*.parquet"):
        table = pq.read_table(path)
        if path.stem.startswith(("flat_", "run_log", "export_files")):
            rows = [
                {
                    name: corrupt_value(path.stem, name, value)
                    for name, value in row.items()
                }
                for row in table.to_pylist()
            ]
            table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(table, folder / path.name)
    return str(folder)


@pytest.mark.parametrize(
    ("query", "sql"),
    get_query_sql_pairs("billing", "monitoring", "profiles", "relations"),
)
def test_query_matches_sql_on_corrupted_tables(spark, damaged_dir, query, sql):
    assert_matches_sql(spark, damaged_dir, query, sql)
