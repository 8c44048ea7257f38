"""Skew-resistant window operations for groups that may be far too large for one task.

A plain window shuffles a whole group to one task. Here, hot groups are detected by sampling and range-partitioned
into slices of consecutive rows. Windows run per slice, and values needed from other slices (a subtotal, the last
value) come from a summary with one row per slice.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from docloom.frames import aggregate
from docloom.functions.sql_text import let, literal

SAMPLES_PER_SLICE = 20
SLICES_PER_TASK = 4
MIN_SLICE_ROWS = 5_000

# Caps the size of the sample, the slice boundaries and the broadcast summaries, regardless of row count.
MAX_SLICES = 8192

# Maximum number of candidate rows per group that may reach the final stage of a top-N.
MAX_SURVIVORS = 200_000

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per group by the SQL ordering ``order_by``, numbered from 1 in ``rank_col``.

    Up to a threshold, Spark applies the limit within each input partition before the shuffle. Above it, or when
    the candidates from all partitions would still overload a task, a preliminary top-N runs on salted groups.
    """

    def take_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by}) AS {rank_col}"
        return df.selectExpr("*", rank_expr).filter(f"{rank_col} <= {limit}")

    conf = rows.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    has_limit_pushdown = limit <= int(
        conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not has_limit_pushdown or limit * num_partitions > MAX_SURVIVORS:
        num_salts = math.isqrt(num_partitions) if has_limit_pushdown else num_partitions
        salted = rows.selectExpr("*", f"spark_partition_id() % {num_salts} AS _salt")
        rows = take_top_n(salted, *keys, "_salt").drop(rank_col, "_salt")
    return take_top_n(rows, *keys)


@dataclass(frozen=True)
class SlicedOrder:
    """A window partitioned by ``keys`` and sorted ascending on ``by``, with slice boundaries for hot groups.

    The boundaries are constants, so a row is assigned to the same slice in every pass and on every retry. They
    only affect load balancing, never results. Rows that tie on ``by`` stay in one slice.
    """

    keys: tuple[str, ...]
    by: tuple[str, ...]
    is_hot: str | None = None
    slice_number: str = "0"

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        slices: int | None = None,
        total: int | None = None,
    ) -> "SlicedOrder":
        """Choose slice boundaries from a sample of ``rows``, which may be any cheap proxy for the real input.

        ``total`` is the row count of ``rows``, if already known.
        """
        keys, order_by = tuple(keys), tuple(order_by)
        total = rows.count() if total is None else total
        if slices is None:
            num_partitions = int(
                rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            slices = min(
                num_partitions * SLICES_PER_TASK, total // MIN_SLICE_ROWS, MAX_SLICES
            )
        if min(slices, total) < 2:
            return cls(keys, order_by)

        group_hash = f"xxhash64({', '.join(keys)})"
        sort_key = f"struct({', '.join([f'{group_hash} AS _group', *order_by])})"
        boundaries, boundary_groups = _compute_slice_boundaries(
            rows.selectExpr(f"{sort_key} AS place"), total, slices
        )
        if not boundary_groups:
            return cls(keys, order_by)
        is_hot = f"{group_hash} IN ({', '.join(f'{hot_hash}L' for hot_hash in sorted(set(boundary_groups)))})"
        return cls(
            keys,
            order_by,
            is_hot,
            f"if({is_hot}, {_slice_index_expr(boundaries, len(boundary_groups), sort_key)}, 0)",
        )

    def running_sums(
        self, rows: DataFrame, with_totals: bool = False, **weights: str
    ) -> DataFrame:
        """Add a running sum, including the current row, for each named non-null expression in ``weights``.

        ``with_totals`` also adds the sum over the row's whole group as ``NAME_total``.
        """
        window_exprs, carried, results = [], {}, {}
        for name, weight in weights.items():
            window_exprs.append(
                f"sum({weight}) OVER ({self._window} {_RUNNING_FRAME}) AS {name}"
            )
            carried[f"_{name}"] = (
                f"sum({name}) OVER ({self._summary_window} {_PRECEDING_FRAME})"
            )
            results[name] = f"{name} + coalesce(_{name}, 0)"
            if with_totals:
                window_exprs.append(
                    f"sum({weight}) OVER ({self._window} {_UNBOUNDED_FRAME}) AS {name}_total"
                )
                carried[f"_{name}_total"] = (
                    f"sum({name}) OVER ({self._summary_window} {_UNBOUNDED_FRAME})"
                )
                results[f"{name}_total"] = f"coalesce(_{name}_total, {name}_total)"
        summary = self._summarize(
            rows, *(f"sum({weight}) AS {name}" for name, weight in weights.items())
        )
        return self._across_slices(
            self._sliced(rows).selectExpr("*", *window_exprs), summary, carried, results
        )

    def carry_forward(self, rows: DataFrame, value_expr: str, name: str) -> DataFrame:
        """Add column ``name`` with the running maximum of ``value_expr`` through the current row, ignoring nulls.

        With a struct that starts with the ordering columns, this forward-fills the latest non-null value.
        """
        return self._across_slices(
            self._sliced(rows).selectExpr(
                "*",
                f"max({value_expr}) OVER ({self._window} {_RUNNING_FRAME}) AS {name}",
            ),
            self._summarize(rows, f"max({value_expr}) AS marker"),
            carried={
                "_earlier": f"max(marker) OVER ({self._summary_window} {_PRECEDING_FRAME})"
            },
            results={name: f"greatest({name}, _earlier)"},
        )

    def neighbours(self, rows: DataFrame, column: str, **offsets: int) -> DataFrame:
        """Add a lead (positive offset) or lag (negative offset) of ``column`` for each named offset.

        Rows within a group must not tie on ``by``.
        """
        max_offset = max(map(abs, offsets.values()))
        preceding_frame = f"ROWS BETWEEN {max_offset} PRECEDING AND 1 PRECEDING"
        following_frame = f"ROWS BETWEEN 1 FOLLOWING AND {max_offset} FOLLOWING"
        slice_results = self._sliced(rows).selectExpr(
            "*",
            *(
                f"lead({column}, {offset}) OVER ({self._window}) AS {name}"
                for name, offset in offsets.items()
            ),
            f"CAST(count(*) OVER ({self._window} {preceding_frame}) AS INT) AS _behind",
            f"CAST(count(*) OVER ({self._window} {following_frame}) AS INT) AS _ahead",
        )
        # When an offset crosses a slice boundary, read the value from the first or last rows of nearby slices.
        carried = {
            "_earlier": f"flatten(collect_list(ends) OVER ({self._summary_window} {preceding_frame}))",
            "_later": f"flatten(collect_list(ends) OVER ({self._summary_window} {following_frame}))",
        }
        results = {
            name: (
                f"if(_ahead < {offset}, try_element_at(_later, {offset} - _ahead), {name})"
                if offset > 0
                else f"if(_behind < {-offset}, try_element_at(_earlier, {offset} + _behind), {name})"
            )
            for name, offset in offsets.items()
        }
        boundary_values = self._slice_ends(rows, column, max_offset)
        return self._across_slices(
            slice_results, boundary_values, carried, results
        ).drop("_behind", "_ahead")

    @property
    def _window(self) -> str:
        return (
            f"PARTITION BY {', '.join(self.keys)}, _slice ORDER BY {', '.join(self.by)}"
        )

    @property
    def _summary_window(self) -> str:
        return f"PARTITION BY {', '.join(self.keys)} ORDER BY _slice"

    def _sliced(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr("*", f"{self.slice_number} AS _slice")

    def _summarize(self, rows: DataFrame, *agg_exprs: str) -> DataFrame | None:
        """Aggregate hot groups to one row per slice, or return ``None`` if no group is hot."""
        if self.is_hot is None:
            return None
        return aggregate(
            self._sliced(rows.filter(self.is_hot)), [*self.keys, "_slice"], *agg_exprs
        )

    def _slice_ends(self, rows: DataFrame, column: str, n: int) -> DataFrame | None:
        """Return the first and last ``n`` values of ``column``, in row order, for each slice of a hot group."""
        if self.is_hot is None:
            return None
        slice_keys = [*self.keys, "_slice"]
        hot_df = self._sliced(rows.filter(self.is_hot))
        hot_df = hot_df.selectExpr(
            *slice_keys, f"struct({', '.join(self.by)}, {column} AS _value) AS entry"
        )
        boundary_rows = top_n_per_group(hot_df, slice_keys, "entry", n).union(
            top_n_per_group(hot_df, slice_keys, "entry DESC", n)
        )
        return aggregate(
            boundary_rows,
            slice_keys,
            "array_distinct(sort_array(collect_list(entry)))._value AS ends",
        )

    def _across_slices(
        self,
        slice_results: DataFrame,
        summary: DataFrame | None,
        carried: dict[str, str],
        results: dict[str, str],
    ) -> DataFrame:
        """Adjust per-slice results with cross-slice values from ``summary``, which has at most two rows per boundary."""
        if summary is None:
            return slice_results.drop("_slice")
        join_key = f"struct({', '.join(self.keys)}, _slice) AS _address"
        adjustments = summary.selectExpr(
            join_key, *(f"{expr} AS {name}" for name, expr in carried.items())
        )
        joined = slice_results.selectExpr("*", join_key).join(
            broadcast(adjustments), "_address", "left"
        )
        adjusted = joined.withColumns(
            {name: F.expr(expr) for name, expr in results.items()}
        )
        return adjusted.drop("_address", "_slice", *carried)


def _compute_slice_boundaries(
    sort_keys: DataFrame, total: int, slices: int
) -> tuple[str, list[int]]:
    """Return a constant SQL array of sorted slice boundaries, and the group hash of each boundary.

    Boundaries are taken at regular intervals from a sorted sample, skipping any candidate whose group differs
    from that of the previous candidate.
    """
    step = max(1, min(SAMPLES_PER_SLICE, total // slices))
    sample = sort_keys.sample(min(1.0, slices * step / total), seed=0)
    sample = sample.selectExpr("sort_array(collect_list(place)) AS places")
    is_boundary = f"i % {step} = 0 AND cut._group = get(places, i - {step})._group"
    boundaries_json = sample.selectExpr(
        f"to_json(filter(places, (cut, i) -> {is_boundary}))"
    ).first()[0]
    array_expr = f"sort_array(from_json({literal(boundaries_json)}, {literal(sample.schema[0].dataType.simpleString())}))"
    return array_expr, [boundary["_group"] for boundary in json.loads(boundaries_json)]


def _slice_index_expr(boundaries: str, size: int, sort_key: str) -> str:
    """Build a SQL binary search that counts the sorted boundaries at or before ``sort_key``."""
    strides = ", ".join(str(1 << bit) for bit in reversed(range(size.bit_length())))
    step = f"(passed, stride) -> if(get(cuts, passed + stride - 1) <= {sort_key}, passed + stride, passed)"
    return let("cuts", boundaries, f"aggregate(array({strides}), 0, {step})")


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``. Without keys, number the whole table."""
    if not keys:
        # Use one key for all rows. A plain literal would be constant-folded, leaving the windows unpartitioned.
        keyed = rows.selectExpr("*", f"hash({order_by[0]}) & 0 AS _table")
        return with_row_number(keyed, ["_table"], order_by, name).drop("_table")
    return SlicedOrder.of(rows, keys, order_by).running_sums(rows, **{name: "1"})
