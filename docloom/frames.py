"""Shared DataFrame utilities."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docloom.session import get_checkpoint_root, new_scratch_path

# Maximum size of a broadcast table, measured as serialized JSON.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small, driver-local DataFrame of metadata. Unlike a parallelized list, reading it launches no tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_to_local_df(df: DataFrame) -> DataFrame:
    """Collect a metadata DataFrame (e.g. one row per column) and rebuild it with :func:`create_local_df`."""
    return create_local_df(df.sparkSession, df.collect(), df.schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, using a balanced tree to avoid quadratic plan analysis time."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    if not dfs:
        raise ValueError("There is nothing to combine.")
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and aggregate with ``agg_exprs``, both given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0, c1, ...``, even if the original names contain dots or differ only by case."""
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory so it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table. Unlike a checkpoint, this gives Spark its actual size, not an estimate."""
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """:func:`materialize` a DataFrame and count the rows matching a SQL condition in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, expr(f"count_if({condition}) AS rows"))
    )
    return materialized_df, observation.get["rows"]


def can_broadcast(size_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast limit."""
    return size_bytes <= BROADCAST_LIMIT_BYTES


def measure_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the total JSON-serialized size in bytes."""
    return df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the small side of a join and add a broadcast hint if its measured size is within the limit.

    Larger inputs fall back to a sort-merge join, where adaptive query execution handles skewed keys.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if can_broadcast(measure_size(materialized_df)[1])
        else materialized_df.hint("merge")
    )
