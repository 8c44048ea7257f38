"""Infer keys and relationships between tables from their column names and values.

Source tables are never joined to each other. The relevant columns are unpivoted and grouped by value, which allows
partial aggregation before the shuffle and evaluates all column pairs at once. The number of pairs is quadratic in
the number of columns, so pair lists are broadcast only when they are known to be small.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import replace
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from docloom.frames import (
    aggregate,
    rename_columns_by_position,
    create_local_df,
    can_broadcast,
)
from docloom.functions.names import PRIMARY_KEY, REFERENCE_SUFFIXES
from docloom.functions.sql_text import is_in, literal
from docloom.functions.text import is_object_id
from docloom.operators.columns import (
    Pair,
    TableColumn,
    Tables,
    list_columns,
    join_catalog_with_metrics,
    build_pair_catalog,
    resolve_session,
    unpivot_columns,
)
from docloom.operators.profile import sample_tables
from docloom.session import map_concurrently

FOREIGN_KEY = "foreign_key"
COMMON_FIELD = "common_field"
CONFIDENCE = {FOREIGN_KEY: "high", COMMON_FIELD: "medium"}

# Foreign key probe limits: rows sampled to classify columns, and values looked up per column.
PROBE_SAMPLE_ROWS = 100
PROBE_VALUES = 10
PROBE_HEAD_ROWS = 500

IS_CANDIDATE = "is_foreign_key OR is_reference_field"

# Estimated size of the metrics for one column pair.
_METRICS_BYTES = 100


class Relationship(NamedTuple):
    """A directed relationship from a column in one table to a column in another."""

    from_table: str
    from_column: str
    to_table: str
    to_column: str
    relationship_type: str
    confidence: str


def with_key_roles(profile_df: DataFrame) -> DataFrame:
    """Add key role columns to a profile containing ``column_name``, ``non_null_count`` and ``id_like_cells``."""
    has_reference_suffix = " OR ".join(
        f"endswith(column_name, {literal(suffix)})" for suffix in REFERENCE_SUFFIXES
    )
    roles_expr = """concat_ws(', ',
        if(is_primary_key, 'Primary Key', NULL),
        if(is_foreign_key, 'Foreign Key', NULL),
        if(is_reference_field, 'Reference Field', NULL))"""
    return profile_df.selectExpr(
        "*",
        f"column_name = {literal(PRIMARY_KEY)} AS is_primary_key",
        f"column_name != {literal(PRIMARY_KEY)} AND 2 * id_like_cells > non_null_count AS is_foreign_key",
        f"{has_reference_suffix} AS is_reference_field",
    ).selectExpr(
        "*", f"coalesce(nullif({roles_expr}, ''), 'Regular Field') AS characteristics"
    )


def classify_column_roles(tables: Tables) -> DataFrame:
    """Flag columns as primary keys, foreign keys (based on values) or reference fields (based on name)."""
    columns = list_columns(tables)
    metrics_df = aggregate(
        unpivot_columns(tables, [column for column in columns if column.is_text]),
        ["column_id"],
        "count(cell) AS non_null_count",
        f"count_if({is_object_id('cell')}) AS id_like_cells",
    )
    return with_key_roles(join_catalog_with_metrics(columns, metrics_df).fillna(0))


def collect_candidate_ids(roles_df: DataFrame) -> set[int]:
    """Collect the column IDs of the foreign key candidates."""
    return {
        row.column_id
        for row in roles_df.filter(IS_CANDIDATE).select("column_id").collect()
    }


def find_relationships(
    tables: Tables, candidate_ids: Collection[int], both_directions: bool = False
) -> list[Relationship]:
    """Find foreign keys and common fields using all rows, and return them in table and column order.

    A candidate is a foreign key to a later table (or any other table with ``both_directions``) if any of its
    non-empty values matches an ``_id`` in that table. Same-named columns are a common field if they share a value.
    """
    columns = list_columns(tables)
    candidate_edges = [
        (*pair, FOREIGN_KEY)
        for pair in _candidate_key_pairs(columns, candidate_ids, both_directions)
    ]
    candidate_edges += [(*pair, COMMON_FIELD) for pair in _same_name_pairs(columns)]
    candidate_edges.sort(
        key=lambda edge: (
            edge[0].table_order,
            edge[1].table_order,
            edge[2] != FOREIGN_KEY,
            edge[0].position,
        )
    )
    overlaps = _find_overlapping_pairs(
        tables, [(source, target) for source, target, _ in candidate_edges]
    )
    return [
        Relationship(
            source.table_name,
            source.name,
            target.table_name,
            target.name,
            kind,
            CONFIDENCE[kind],
        )
        for index, (source, target, kind) in enumerate(candidate_edges)
        if index in overlaps and (overlaps[index] or kind == COMMON_FIELD)
    ]


def compute_key_coverage(tables: Tables) -> DataFrame:
    """Compute each foreign key candidate's coverage and orphan row count against every table with matching IDs."""
    pairs = _candidate_key_pairs(
        list_columns(tables),
        collect_candidate_ids(classify_column_roles(tables)),
        both_directions=True,
    )
    return (
        _compute_pair_metrics(tables, pairs, "cell != ''")
        .filter("shared_values > 0")
        .selectExpr(
            "from_table",
            "from_column",
            "to_table",
            "from_values AS distinct_values",
            "shared_values AS matched_values",
            "shared_values / from_values AS coverage",
            "orphan_rows",
        )
    )


def find_orphaned_references(
    tables: Tables, relationships: Sequence[Relationship]
) -> DataFrame:
    """Return the foreign key values that have no match in any of their ``to_tables``, with their row counts."""
    columns_by_name = {
        (column.table_name, column.name): column for column in list_columns(tables)
    }
    pairs = [
        (columns_by_name[edge[:2]], columns_by_name[edge[2:4]])
        for edge in relationships
        if edge.relationship_type == FOREIGN_KEY
    ]
    targets_df = aggregate(
        build_pair_catalog(resolve_session(tables), pairs),
        ["from_id AS column_id", "from_table", "from_column"],
        "collect_list(to_id) AS to_ids",
        "array_join(sort_array(collect_list(to_table)), ', ') AS to_tables",
    )
    references_df = _count_values_per_column(tables, pairs, "cell != ''").join(
        targets_df, "column_id"
    )
    orphans_df = references_df.filter("NOT arrays_overlap(map_keys(rows_in), to_ids)")
    return orphans_df.selectExpr(
        "from_table",
        "from_column",
        "to_tables",
        "cell",
        "rows_in[column_id] AS row_count",
    )


def compute_common_field_overlap(tables: Tables) -> DataFrame:
    """Compute distinct counts, shared value counts and join cardinality for same-named columns across tables."""
    return _compute_pair_metrics(
        tables, _same_name_pairs(list_columns(tables)), "cell IS NOT NULL"
    ).selectExpr(
        "from_table",
        "to_table",
        "lower(from_column) AS column_name",
        *("from_values", "to_values", "shared_values", "join_rows"),
    )


def probe_foreign_keys(tables: Tables) -> DataFrame:
    """Detect likely foreign keys by picking candidates from a sample and looking up a few values from each.

    The number of probe values per column is capped, and they are applied as a filter when scanning the target IDs.
    """
    spark = resolve_session(tables)
    columns = list_columns(tables)
    candidate_ids = collect_candidate_ids(
        classify_column_roles(sample_tables(tables, PROBE_SAMPLE_ROWS))
    )
    pairs = _candidate_key_pairs(columns, candidate_ids, both_directions=False)
    sources, targets = (
        list(dict.fromkeys(pair[side] for pair in pairs)) for side in (0, 1)
    )
    probe_values = dict(
        zip(
            sources,
            map_concurrently(
                spark, lambda source: _collect_probe_values(tables, source), sources
            ),
        )
    )
    lookup_values = {value for values in probe_values.values() for value in values} - {
        ""
    }

    def find_matching_ids(key: TableColumn) -> set[str]:
        ids_df = rename_columns_by_position(tables[key.table_name]).selectExpr(
            f"{key.comparable} AS id"
        )
        return {
            row.id
            for row in ids_df.filter(is_in("id", lookup_values)).distinct().collect()
        }

    matched_ids = dict(
        zip(targets, map_concurrently(spark, find_matching_ids, targets))
    )
    rows = [
        (
            source.table_name,
            source.name,
            key.table_name,
            len(probe_values[source]),
            len(probe_values[source] & matched_ids[key]),
        )
        for source, key in pairs
    ]
    schema = "from_table string, from_column string, to_table string, probed bigint, hits bigint"
    return create_local_df(spark, rows, schema).selectExpr("*", "hits > 0 AS linked")


def _collect_probe_values(tables: Tables, column: TableColumn) -> set[str]:
    """Collect a column's first distinct values in primary key order.

    The first rows almost always contain enough values and need no shuffle. Otherwise, aggregate the full column.
    """
    df = tables[column.table_name]
    key_expr = (
        f"c{df.columns.index(PRIMARY_KEY)}" if PRIMARY_KEY in df.columns else "''"
    )
    cells_df = (
        rename_columns_by_position(df)
        .selectExpr(f"{key_expr} AS row_key", f"{column.comparable} AS cell")
        .filter("cell IS NOT NULL")
    )
    head_rows = cells_df.orderBy("row_key", "cell").take(PROBE_HEAD_ROWS)
    if (
        len(head_rows) == PROBE_HEAD_ROWS
        and len({row.cell for row in head_rows}) < PROBE_VALUES
    ):
        head_rows = (
            aggregate(cells_df, ["cell"], "min(row_key) AS row_key")
            .orderBy("row_key", "cell")
            .take(PROBE_VALUES)
        )
    return set(list(dict.fromkeys(row.cell for row in head_rows))[:PROBE_VALUES])


def _candidate_key_pairs(
    columns: Sequence[TableColumn],
    candidate_ids: Collection[int],
    both_directions: bool,
) -> list[Pair]:
    primary_keys = [column for column in columns if column.name == PRIMARY_KEY]
    return [
        (source, key)
        for source in columns
        if source.column_id in candidate_ids
        for key in primary_keys
        if key.table_order > source.table_order
        or (both_directions and key.table_order < source.table_order)
    ]


def _same_name_pairs(columns: Sequence[TableColumn]) -> list[Pair]:
    columns_by_name = defaultdict(list)
    for column in columns:
        if column.name != PRIMARY_KEY:
            columns_by_name[column.name.lower()].append(column)
    pairs = (
        pair
        for same_name_columns in columns_by_name.values()
        for pair in combinations(same_name_columns, 2)
    )
    return [
        (left, right) for left, right in pairs if left.table_order < right.table_order
    ]


def _find_overlapping_pairs(tables: Tables, pairs: Sequence[Pair]) -> dict[int, bool]:
    """Map the index of each pair that shares a value to whether any shared value is non-empty.

    A single shuffle reduces each value to a bitmask of the columns containing it. Values with the same bitmask
    are equivalent, so pairs are checked only against the few distinct bitmasks.
    """
    bit_by_column = {
        column: bit
        for bit, column in enumerate(
            dict.fromkeys(column for pair in pairs for column in pair)
        )
    }
    if not bit_by_column:
        return {}
    reindexed_columns = [
        replace(column, column_id=bit) for column, bit in bit_by_column.items()
    ]
    mask_words_sql = ", ".join(
        f"bit_or(if(column_id DIV 64 = {word_index}, shiftleft(1L, column_id), 0L))"
        for word_index in range(len(bit_by_column) // 64 + 1)
    )
    masks_df = aggregate(
        unpivot_columns(tables, reindexed_columns).filter("cell IS NOT NULL"),
        ["cell"],
        f"array({mask_words_sql}) AS holders",
    )
    distinct_masks_df = masks_df.selectExpr(
        "holders", "cell != '' AS non_empty"
    ).distinct()

    def is_bit_set(bit: str) -> str:
        return f"getbit(holders[CAST({bit} DIV 64 AS INT)], {bit} % 64) = 1"

    pair_rows = [
        (bit_by_column[source], bit_by_column[target], index)
        for index, (source, target) in enumerate(pairs)
    ]
    pairs_df = create_local_df(
        distinct_masks_df.sparkSession, pair_rows, "source int, target int, place int"
    )
    source_masks_df = distinct_masks_df.selectExpr(
        "*", f"explode(sequence(0, {len(bit_by_column) - 1})) AS source"
    ).filter(is_bit_set("source"))
    matched_df = source_masks_df.join(pairs_df, "source").filter(is_bit_set("target"))
    return dict(aggregate(matched_df, ["place"], "bool_or(non_empty)").collect())


def _count_values_per_column(
    tables: Tables, pairs: Sequence[Pair], predicate: str
) -> DataFrame:
    """Return one row per column and distinct ``cell``, with ``rows_in`` mapping column IDs to that value's count."""
    columns = [column for pair in pairs for column in pair]
    counts_df = aggregate(
        unpivot_columns(tables, columns).filter(predicate),
        ["column_id", "cell"],
        "count(*) AS rows",
    )
    values_df = aggregate(
        counts_df,
        ["cell"],
        "map_from_entries(collect_list(struct(column_id, rows))) AS rows_in",
    )
    return values_df.selectExpr("*", "explode(map_keys(rows_in)) AS column_id")


def _compute_pair_metrics(
    tables: Tables, pairs: Sequence[Pair], predicate: str
) -> DataFrame:
    """Compute exact overlap metrics for each column pair over the cells that satisfy ``predicate``."""
    pairs_df = build_pair_catalog(resolve_session(tables), pairs)
    pair_columns_df = pairs_df.selectExpr(
        "from_id", "to_id", "explode(array(from_id, to_id)) AS column_id"
    )
    value_counts_df = _count_values_per_column(tables, pairs, predicate).join(
        pair_columns_df, "column_id"
    )
    metrics_df = aggregate(
        value_counts_df.selectExpr(
            "*",
            "if(column_id = from_id, rows_in[from_id], NULL) AS rows",
            "rows_in[to_id] AS partners",
        ),
        ["from_id", "to_id"],
        "count(rows) AS from_values",
        "count_if(column_id = to_id) AS to_values",
        "count(rows * partners) AS shared_values",
        "sum(rows * partners) AS join_rows",
        "sum(if(partners IS NULL, rows, 0)) AS orphan_rows",
    )
    if can_broadcast(len(pairs) * _METRICS_BYTES):
        metrics_df = broadcast(metrics_df)
    return pairs_df.join(metrics_df, ["from_id", "to_id"], "left").fillna(0)
