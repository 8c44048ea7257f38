"""Skew-resistant joins that stay balanced even when one key holds a third of the rows.

The temporal joins avoid a many-to-many join within a key. Both sides are unioned into one timeline per key and
scanned in order, so the cost is that of a sort.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from docloom.frames import (
    aggregate,
    materialize,
    materialize_and_count,
    can_broadcast,
    measure_size,
)
from docloom.operators.ordered import SlicedOrder


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    total: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting the hot keys detected by sampling.

    Adaptive query execution can't split a hot key when the lookup table is aggregated on that same key. The salt
    comes from the input partition ID, which is stable across retries and also distributes duplicate rows.
    ``total`` is the row count of ``df``, if already known.
    """
    is_hot = SlicedOrder.of(df, keys, [], total=total).is_hot
    if is_hot is None:
        return df.join(lookup_df, list(keys), how)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.selectExpr(
        "*", f"if({is_hot}, spark_partition_id() % {num_salts}, 0) AS _salt"
    )
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


class Lookup(NamedTuple):
    """A materialized lookup table and its size in bytes, for joining to large inputs with low-cardinality keys."""

    table: DataFrame
    weight: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        materialized = materialize(table)
        return cls(materialized, measure_size(materialized)[1])

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Use a broadcast join if the table is small enough, otherwise a sort-merge join with hot keys salted."""
        if can_broadcast(self.weight):
            return df.join(broadcast(self.table), list(keys), how)
        return lookup_join(df, self.table.hint("merge"), keys, how)


def build_complete_grid(row_values: DataFrame, column_values: DataFrame) -> DataFrame:
    """Return the Cartesian product of a report's two axes, each given as distinct values.

    Each axis is hashed into blocks and replicated across the blocks of the other. The resulting equi-join needs
    no broadcast or collect, and its cost is bounded by the size of the grid.
    """
    num_blocks = math.isqrt(
        int(row_values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    hash_block = f"pmod(hash(*), {num_blocks})"
    all_blocks = f"explode(sequence(0, {num_blocks - 1}))"
    by_row = row_values.selectExpr(
        "*", f"{hash_block} AS _row_block", f"{all_blocks} AS _column_block"
    )
    by_column = column_values.selectExpr(
        "*", f"{all_blocks} AS _row_block", f"{hash_block} AS _column_block"
    )
    return by_row.join(by_column, ["_row_block", "_column_block"]).drop(
        "_row_block", "_column_block"
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time_col: str, fields: Sequence[str]
) -> DataFrame:
    """Add to each row the ``fields`` of the version of its key that was effective at ``time_col``.

    The first field is the version's effective time; the others break ties, with the greatest value taking
    precedence. Versions with a null field are ignored. Rows with a null time or no effective version get nulls.

    If ``versions`` is small enough, it is broadcast and ``df`` is not shuffled.
    """
    versions = materialize(versions.select(key, *fields).dropna())
    version_count, size_bytes = measure_size(versions)
    if can_broadcast(size_bytes):
        return _as_of_by_search(df, versions, key, time_col, fields, version_count)
    return _as_of_by_timeline(df, versions, key, time_col, fields)


def _as_of_by_search(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    fields: Sequence[str],
    version_count: int,
) -> DataFrame:
    """Binary search the sorted versions of each row's key. The search is unrolled so that Spark can use codegen."""
    histories = aggregate(
        versions,
        [key],
        f"sort_array(collect_list(struct({', '.join(fields)}))) AS _history",
    )
    joined = df.join(broadcast(histories), key, "left").withColumn("_passed", lit(0))
    for stride in (1 << bit for bit in reversed(range(version_count.bit_length()))):
        step = f"if(get(_history, _passed + {stride - 1}).{fields[0]} <= {time_col}, _passed + {stride}, _passed)"
        joined = joined.withColumn("_passed", expr(step))
    # The generator blocks predicate pushdown, which would otherwise triple a downstream filter at every search step.
    effective_version = "inline_outer(array(get(_history, _passed - 1)))"
    return joined.selectExpr(
        key,
        time_col,
        f"* EXCEPT ({key}, {time_col}, _history, _passed)",
        effective_version,
    )


def _as_of_by_timeline(
    df: DataFrame, versions: DataFrame, key: str, time_col: str, fields: Sequence[str]
) -> DataFrame:
    probes = (
        df.select(key, time_col)
        .dropna()
        .selectExpr("*", "true AS _asks", "NULL AS _version")
    )
    changes = versions.selectExpr(
        key, fields[0], "false", f"struct({', '.join(fields)})"
    )
    timeline = aggregate(
        probes.union(changes),
        [key, time_col],
        "bool_or(_asks) AS _asks",
        "max(_version) AS _version",
    )
    timeline, total = materialize_and_count(timeline)
    filled = SlicedOrder.of(timeline, [key], [time_col], total=total).carry_forward(
        timeline, "_version", "_in_force"
    )
    effective_versions = filled.filter("_asks").select(key, time_col, "_in_force.*")
    return lookup_join(df, effective_versions, [key, time_col], "left")


def count_events_in_window(
    df: DataFrame, events: DataFrame, key: str, time_col: str, interval: str, name: str
) -> DataFrame:
    """Add column ``name`` with the number of events for each row's key in ``[time_col, time_col + interval)``.

    The rows of ``df`` must be distinct, and ``interval`` is a SQL interval. The result is the difference between
    the running event counts at the two window bounds.
    """
    bounds_expr = f"inline(array(struct({time_col} AS _at, -1 AS _sign), struct({time_col} + {interval} AS _at, 1 AS _sign)))"
    bounds = df.selectExpr(key, "struct(*) AS _row", "0 AS _event", bounds_expr)
    timeline, total = materialize_and_count(
        bounds.union(events.selectExpr(key, "NULL", "1", time_col, "0"))
    )
    order = SlicedOrder.of(timeline, [key], ["_at", "_event", "_row"], total=total)
    running_counts = order.running_sums(timeline, events_so_far="_event").filter(
        "_event = 0"
    )
    return aggregate(
        running_counts, ["_row"], f"sum(_sign * events_so_far) AS {name}"
    ).select("_row.*", name)
