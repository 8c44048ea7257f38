"""Generate a data profiling report for arbitrary Parquet tables."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from docloom.frames import create_local_df, collect_to_local_df
from docloom.functions.names import (
    extract_collection_name,
    extract_file_name,
    extract_export_timestamp,
)
from docloom.functions.sizes import BYTES_PER_MB
from docloom.functions.sql_text import identifier
from docloom.operators import profile
from docloom.operators.columns import Tables
from docloom.operators.search import count_column_matches, search_rows
from docloom.session import run_steps_concurrently
from docloom.sinks.publish import publishing
from docloom.sources.storage import Storage
from docloom.sources.tables import (
    index_by_table_name,
    run_on_valid_tables,
    read_table,
    read_tables,
    table_path,
)


class Search(NamedTuple):
    """A regex pattern and the columns to search (all by default). Columns missing from a table are ignored."""

    pattern: str
    columns: Sequence[str] | None = None


def explore(
    spark: SparkSession,
    paths: Sequence[str],
    report_folder: str,
    search: Search | None = None,
) -> DataFrame:
    """Write a profiling report, overwriting any existing one, and return its summary. Unreadable tables are skipped.

    The report contains the Parquet tables ``summary`` (file, shape, null rate, duplicate rows), ``types`` (column
    types and counts per type), ``columns`` (nulls, distinct values), ``numeric_statistics``, ``top_values``, and one
    per input table under ``previews``. A search adds ``match_counts`` and writes all matching rows under ``matches``.
    """
    named_paths = index_by_table_name(paths)
    return run_on_valid_tables(
        spark,
        named_paths,
        partial(_write_report, spark, named_paths, report_folder, search),
    )


def explore_and_search(
    spark: SparkSession, paths: Sequence[str], report_folder: str, search: Search
) -> DataFrame:
    """Write the report with search results, and return each column's type and match count."""
    explore(spark, paths, report_folder, search)
    types_df, match_counts_df = read_tables(
        spark, report_folder, ["types", "match_counts"]
    ).values()
    return types_df.drop("column_order").join(
        match_counts_df, ["table_name", "column_name"], "left"
    )


def _write_report(
    spark: SparkSession,
    named_paths: dict[str, str],
    report_folder: str,
    search: Search | None,
    tables: Tables,
) -> DataFrame:
    storage = Storage(spark)
    with publishing(storage, report_folder) as staging_path:

        def write(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(table_path(staging_path, name))
            return df

        def write_profile_tables() -> DataFrame:
            profile_df = collect_to_local_df(profile.profile_columns(tables))
            low_cardinality = profile_df.filter(
                f"distinct_count <= {profile.TOP_VALUE_MAX_DISTINCT}"
            ).collect()
            files_df = _build_file_overview(
                spark, storage, {name: named_paths[name] for name in tables}
            )
            return run_steps_concurrently(
                spark,
                lambda: write(
                    "summary",
                    profile.summarize_tables(tables, profile_df).join(
                        files_df, "table_name"
                    ),
                ),
                lambda: write("columns", profile_df.drop("column_id")),
                lambda: write(
                    "top_values",
                    profile.top_values(
                        tables, {row.column_id for row in low_cardinality}
                    ),
                ),
            )[0]

        summary, *_ = run_steps_concurrently(
            spark,
            write_profile_tables,
            lambda: write("types", profile.describe_schemas(tables)),
            lambda: write("numeric_statistics", profile.numeric_statistics(tables)),
            *(
                partial(write, f"previews/{name}", profile.preview(table))
                for name, table in tables.items()
            ),
            *(
                partial(write, *result)
                for result in (
                    _search_results(tables, search).items() if search else ()
                )
            ),
        )
    return read_table(spark, table_path(report_folder, "summary"), summary.schema)


def _search_results(tables: Tables, search: Search) -> dict[str, DataFrame]:
    if search.columns:
        tables = {
            name: table.select(*map(identifier, selected_columns))
            for name, table in tables.items()
            if (
                selected_columns := [
                    column for column in search.columns if column in table.columns
                ]
            )
        }
    matches = {
        f"matches/{name}": search_rows(table, search.pattern)
        for name, table in tables.items()
    }
    return {"match_counts": count_column_matches(tables, search.pattern), **matches}


def _build_file_overview(
    spark: SparkSession, storage: Storage, paths: dict[str, str]
) -> DataFrame:
    rows = [
        (name, path, storage.size(path) / BYTES_PER_MB) for name, path in paths.items()
    ]
    file_name = extract_file_name("path")
    return create_local_df(
        spark, rows, "table_name string, path string, size_mb double"
    ).selectExpr(
        "*",
        f"{extract_collection_name(file_name)} AS collection_name",
        f"{extract_export_timestamp(file_name, unstamped='Simple naming')} AS stamp",
    )
