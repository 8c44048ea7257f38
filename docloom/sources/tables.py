"""Readers for Parquet tables."""

import logging
from collections.abc import Callable, Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from docloom.frames import rename_columns_by_position
from docloom.functions.names import TABLE_EXTENSION, make_names_unique
from docloom.session import Result, get_case_sensitive_session, map_concurrently
from docloom.sources.storage import Storage, literal_path, get_published_name

logger = logging.getLogger(__name__)

# Exceptions Spark raises when a source is missing, corrupt or fails mid-read.
READ_ERRORS = (PySparkException, Py4JJavaError, OSError)

# Spark's minimum file split size, regardless of how many cores are idle.
MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Decoding and denormalizing this much compressed input justifies a separate task.
CPU_BOUND_TASK_BYTES = 128 * 1024


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}{TABLE_EXTENSION}"


def index_by_table_name(paths: Iterable[str]) -> dict[str, str]:
    """Index paths by file name without the extension. Duplicate names from different folders get a numeric suffix."""
    paths = list(dict.fromkeys(path.rstrip("/") for path in paths))
    return dict(
        zip(
            make_names_unique(
                [
                    get_published_name(path).removesuffix(TABLE_EXTENSION)
                    for path in paths
                ]
            ),
            paths,
        )
    )


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in columns])


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or folder. An explicit schema skips the inference job, and missing columns are null.

    A table whose column names differ only in case is read in a separate case-sensitive session.
    """
    if schema is not None:
        return spark.read.schema(schema).parquet(literal_path(path))
    try:
        return spark.read.parquet(literal_path(path))
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        return get_case_sensitive_session(spark).read.parquet(literal_path(path))


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the named tables from a folder, each with its own schema, preserving the given order."""
    names = list(names)
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda name: read_table(spark, table_path(folder, name)), names
            ),
        )
    )


def read_valid_tables(
    spark: SparkSession, paths: Mapping[str, str], thorough: bool = False
) -> dict[str, DataFrame]:
    """Read tables from a name-to-path mapping, skipping unreadable ones with a warning.

    Only the schema is checked by default. With ``thorough``, each table is validated by a full scan.
    """

    def try_read(path: str) -> DataFrame | None:
        try:
            df = read_table(spark, path)
            if thorough:
                rename_columns_by_position(df).write.format("noop").mode(
                    "append"
                ).save()
            return df
        except READ_ERRORS as error:
            logger.warning(
                "Skipping %s, which can't be read: %s", path, describe_error(error)
            )
            return None

    tables = zip(paths, map_concurrently(spark, try_read, paths.values()))
    return {name: df for name, df in tables if df is not None}


def run_on_valid_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    process_fn: Callable[[dict[str, DataFrame]], Result],
) -> Result:
    """Run ``process_fn`` on the readable tables, retrying without any that turn out to be corrupt.

    A table with a valid Parquet footer is only scanned for corrupt data if the first attempt fails.
    """
    tables = read_valid_tables(spark, paths)
    try:
        return process_fn(tables)
    except READ_ERRORS:
        valid_tables = read_valid_tables(
            spark, {name: paths[name] for name in tables}, thorough=True
        )
        if len(valid_tables) == len(tables):
            raise
    return process_fn(valid_tables)


def estimate_cpu_bound_partitions(spark: SparkSession, path: str) -> int | None:
    """Estimate a partition count for CPU-bound work on a small table, or return ``None`` to skip repartitioning.

    Repartitioning must at least double the parallelism, so a table with enough bytes or files is never shuffled.
    """
    size_bytes, num_files = Storage(spark).extent(path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // CPU_BOUND_TASK_BYTES
    )
    return (
        num_partitions
        if num_partitions >= 2 * max(num_files, 1 + size_bytes // MIN_SPLIT_BYTES)
        else None
    )


def spread(df: DataFrame, path: str, partition_key: str) -> DataFrame:
    """Repartition ``df`` by ``partition_key`` for CPU-bound work if its source table at ``path`` is small."""
    num_partitions = estimate_cpu_bound_partitions(df.sparkSession, path)
    return df.repartition(num_partitions, partition_key) if num_partitions else df


def read_repartitioned(
    spark: SparkSession,
    path: str,
    partition_key: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table and repartition it with :func:`spread` if needed."""
    return spread(read_table(spark, path, schema), path, partition_key)


def describe_error(error: Exception) -> str:
    """Return a one-line error summary, without the stack trace that Spark includes in its messages."""
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (message or "").strip().partition("\n")[0] or type(error).__name__
