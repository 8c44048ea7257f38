"""Column metadata and unpivoting across multiple tables.

Profiling and relationship discovery unpivot many columns into one ``(column_id, cell)`` DataFrame, so they need
only one scan per table and one aggregation, regardless of the number of tables and columns.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from docloom.frames import rename_columns_by_position, create_local_df, union_all
from docloom.functions.rendering import cell_text, type_name
from docloom.session import bind_to_session

# DataFrames keyed by table name. The mapping's iteration order defines the table order.
Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class TableColumn:
    """Metadata for one table column. ``column_id`` is sequential across all tables."""

    column_id: int
    table_name: str
    table_order: int
    name: str
    position: int
    data_type: DataType

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    @property
    def is_numeric(self) -> bool:
        return isinstance(self.data_type, (IntegralType, FloatType, DoubleType))

    @property
    def value(self) -> str:
        """SQL expression for the column by its positional name, normalizing NaN to null and ``-0.0`` to ``0.0``."""
        if isinstance(self.data_type, (FloatType, DoubleType)):
            return f"nanvl(c{self.position} + 0D, NULL)"
        return f"c{self.position}"

    @property
    def comparable(self) -> str:
        """SQL expression for a canonical string that is equal for two cells if and only if their values are."""
        if isinstance(
            self.data_type, (TimestampType, BinaryType, ArrayType, MapType, StructType)
        ):
            return cell_text(self.value, self.data_type)
        return f"CAST({self.value} AS STRING)"


Pair = tuple[TableColumn, TableColumn]
PAIR_NAMES = ("from_table", "from_column", "to_table", "to_column")


def list_columns(tables: Tables) -> list[TableColumn]:
    """List all columns, ordered by table and then by position."""
    fields = [
        (table_name, table_order, field.name, position, field.dataType)
        for table_order, (table_name, df) in enumerate(tables.items())
        for position, field in enumerate(df.schema)
    ]
    return [TableColumn(column_id, *field) for column_id, field in enumerate(fields)]


def resolve_session(tables: Tables) -> SparkSession:
    """Return the session for combining tables, preferring a case-sensitive one if any table uses it."""
    sessions = list(dict.fromkeys(df.sparkSession for df in tables.values()))
    if not sessions:
        raise ValueError("There are no tables to work on.")
    return max(
        sessions,
        key=lambda session: session.conf.get("spark.sql.caseSensitive") == "true",
    )


def catalog(spark: SparkSession, columns: Sequence[TableColumn]) -> DataFrame:
    """Return one row per column with its ID, table name, column name, 1-based position and type."""
    rows = [
        (c.column_id, c.table_name, c.name, c.position + 1, type_name(c.data_type))
        for c in columns
    ]
    schema = "column_id int, table_name string, column_name string, column_order int, column_type string"
    return create_local_df(spark, rows, schema)


def build_pair_catalog(spark: SparkSession, pairs: Sequence[Pair]) -> DataFrame:
    """Return one row per column pair with the IDs and names of both sides."""
    rows = [
        (a.column_id, b.column_id, a.table_name, a.name, b.table_name, b.name)
        for a, b in pairs
    ]
    return create_local_df(
        spark,
        rows,
        "from_id int, to_id int, " + ", ".join(f"{name} string" for name in PAIR_NAMES),
    )


def unpivot_columns(
    tables: Tables,
    columns: Sequence[TableColumn],
    cell_expr_fn: Callable[[TableColumn], str] = lambda column: column.comparable,
    cell_type: str = "string",
) -> DataFrame:
    """Unpivot the given columns into ``(column_id, cell)`` rows, including nulls. Only those columns are read."""
    spark = resolve_session(tables)
    array_dfs = []
    sorted_columns = sorted(
        set(columns), key=lambda column: (column.table_order, column.position)
    )
    for table_name, table_columns in groupby(
        sorted_columns, key=lambda column: column.table_name
    ):
        ids, cell_exprs = zip(
            *((str(column.column_id), cell_expr_fn(column)) for column in table_columns)
        )
        df = bind_to_session(rename_columns_by_position(tables[table_name]), spark)
        array_dfs.append(
            df.selectExpr(
                f"array({', '.join(ids)}) AS ids",
                f"array({', '.join(cell_exprs)}) AS cells",
            )
        )
    if not array_dfs:
        return create_local_df(spark, [], f"column_id int, cell {cell_type}")
    exploded_df = union_all(array_dfs).selectExpr(
        "ids", "posexplode_outer(cells) AS (place, cell)"
    )
    return exploded_df.selectExpr("ids[place] AS column_id", "cell")


def join_catalog_with_metrics(
    columns: Sequence[TableColumn], metrics_df: DataFrame
) -> DataFrame:
    """Left join the column catalog with ``metrics_df``, which has at most one row per ``column_id``."""
    return catalog(metrics_df.sparkSession, columns).join(
        broadcast(metrics_df), "column_id", "left"
    )


def with_column_metadata(columns: Sequence[TableColumn], df: DataFrame) -> DataFrame:
    """Add catalog metadata to ``df`` by joining on ``column_id``."""
    return df.join(broadcast(catalog(df.sparkSession, columns)), "column_id")
