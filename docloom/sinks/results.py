"""Write query results as CSV or Parquet."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from docloom.functions.names import make_names_unique
from docloom.operators.typed import stringify_columns
from docloom.sinks.publish import publishing
from docloom.sources.storage import Storage, literal_path
from docloom.sources.tables import build_string_schema

logger = logging.getLogger(__name__)

# Standard CSV: quotes are doubled rather than backslash-escaped, and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class WriteResult(NamedTuple):
    """The output path, row count and column names of a completed write."""

    path: str
    rows: int
    columns: list[str]


def deliver_parquet(result: DataFrame, path: str) -> WriteResult:
    """Write a result as Parquet, replacing any existing output. Duplicate column names get a numeric suffix."""
    return _write_result(
        result, path, lambda df, staging_path: df.write.parquet(staging_path)
    )


def deliver_csv(result: DataFrame, path: str) -> WriteResult:
    """Write a result as a folder of UTF-8 CSV files, each with a header. Null and ``''`` become empty fields."""

    def write_csv(df: DataFrame, staging_path: str) -> None:
        # In single-column output, an unquoted empty field is a blank line, which readers skip.
        empty_value = '""' if len(df.columns) == 1 else ""
        stringify_columns(df).fillna("").write.options(
            **CSV_OPTIONS, emptyValue=empty_value
        ).csv(staging_path)

    return _write_result(result, path, write_csv)


def read_csv(spark: SparkSession, write_result: WriteResult) -> DataFrame:
    """Read CSV output back as string columns. Empty fields are read as null."""
    reader = spark.read.schema(build_string_schema(write_result.columns)).options(
        **CSV_OPTIONS, multiLine=True
    )
    return reader.csv(literal_path(write_result.path))


def _write_result(
    result: DataFrame, path: str, write_fn: Callable[[DataFrame, str], None]
) -> WriteResult:
    columns = make_names_unique(result.columns)
    observation = Observation()
    with publishing(Storage(result.sparkSession), path) as staging_path:
        write_fn(
            result.toDF(*columns).observe(observation, expr("count(*) AS rows")),
            staging_path,
        )
    write_result = WriteResult(path, observation.get["rows"], columns)
    logger.info(
        "Wrote %d rows and %d columns to %s", write_result.rows, len(columns), path
    )
    return write_result
