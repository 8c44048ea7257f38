"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from docloom.frames import create_local_df
from docloom.sources.stores import CHANGES_SCHEMA, DOCUMENTS_SCHEMA, DataFrameStore

# Keys and values that exercise flattening edge cases in random documents.
EDGE_CASE_KEYS = [
    "a",
    "b",
    "A",
    "_id",
    "a_b",
    "0",
    "1",
    "01",
    "a_1",
    "1_b",
    "b_0_a",
    "",
    "_",
    "é. y",
    "x\ny",
    "${a}",
    "'`\\",
]
EDGE_CASE_VALUES = [
    "x",
    "y",
    "",
    " \t",
    "\xa0",
    "None",
    None,
    True,
    7,
    1.5,
    [],
    [1, "é"],
    {},
]


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return [repr(cell) for cell in row if type(cell) is not float], [
            cell for cell in row if type(cell) is float
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def connect_duckdb(data_dir: str):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"""CREATE VIEW "{path.stem}" AS SELECT * FROM read_parquet('{files}')"""
        )
    return connection


def make_document_rows(collections: dict[str, list]) -> list[tuple]:
    """Build dump rows from the given documents. A string or ``None`` is used as the raw text."""
    serialized_docs = [
        (name, doc if doc is None or isinstance(doc, str) else json.dumps(doc))
        for name, docs in collections.items()
        for doc in docs
    ]
    return [(seq, name, text) for seq, (name, text) in enumerate(serialized_docs, 1)]


def documents(spark, *docs) -> DataFrame:
    """Create a documents DataFrame with a single collection named ``c``."""
    return create_local_df(spark, make_document_rows({"c": docs}), DOCUMENTS_SCHEMA)


def make_store(spark, collections: dict[str, list]) -> DataFrameStore:
    return DataFrameStore(
        create_local_df(spark, make_document_rows(collections), DOCUMENTS_SCHEMA),
        list(collections),
    )


def changes(spark, *rows):
    """Create a DataFrame of change events from ``(change_id, collection, key, op, doc)`` tuples."""
    return create_local_df(
        spark,
        [(row[0], datetime(2025, 1, 1), *row[1:]) for row in rows],
        CHANGES_SCHEMA,
    )


def make_random_document(rng, depth=0):
    def make_random_value():
        type_draw = rng.random() if depth < 2 else 1
        if type_draw < 0.2:
            return make_random_document(rng, depth + 1)
        if type_draw < 0.4:
            return [
                make_random_document(rng, depth + 1) for _ in range(rng.randint(1, 3))
            ]
        return rng.choice(EDGE_CASE_VALUES)

    return {
        key: make_random_value()
        for key in rng.sample(EDGE_CASE_KEYS, rng.randint(0, 3))
    }


def write_corrupt_table(path: Path) -> None:
    """Write a Parquet file with a valid footer and deliberately corrupted pages."""
    pq.write_table(pa.table({"k": list(map(str, range(1000)))}), path)
    content = path.read_bytes()
    path.write_bytes(content[:4] + b"\xff" * 200 + content[204:])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
