"""Iterative graph traversals that run until convergence. Every iteration ends in a reliable checkpoint."""

from itertools import count

from pyspark.sql import DataFrame

from docloom.frames import (
    aggregate,
    materialize_and_count,
    materialize_as_table,
    union_all,
)
from docloom.operators.joins import lookup_join

# Spark squares its size estimate at every self-join and keeps it across checkpoints, which slows query planning.
STEPS_PER_REWRITE = 8


def find_shortest_join_paths(edges_df: DataFrame) -> DataFrame:
    """Find the shortest join path between every pair of connected tables, treating edges as undirected.

    ``next_table`` is the first hop, with ties broken by the smallest name. ``cluster_name`` is the smallest
    table name in the connected component.
    """
    undirected_expr = (
        "stack(2, from_table, to_table, to_table, from_table) AS (here, there)"
    )
    adjacency_df = (
        edges_df.filter("from_table != to_table").selectExpr(undirected_expr).distinct()
    )
    paths_df, frontier_size = materialize_and_count(
        adjacency_df.selectExpr(
            "here AS from_table",
            "there AS to_table",
            "struct(1 AS hops, there AS next_table) AS path",
        )
    )
    adjacency_df = paths_df.selectExpr("from_table AS start", "to_table AS from_table")
    for hops in count(2):
        if not frontier_size:
            break
        extended_df = (
            paths_df.filter(f"path.hops = {hops - 1}")
            .join(adjacency_df, "from_table")
            .filter("start != to_table")
        )
        extended_df = extended_df.selectExpr(
            "start", "to_table", f"struct({hops} AS hops, from_table AS next_table)"
        )
        shortest_df = aggregate(
            paths_df.union(extended_df), ["from_table", "to_table"], "min(path) AS path"
        )
        paths_df, frontier_size = materialize_and_count(
            shortest_df, f"path.hops = {hops}"
        )
    cluster_expr = "least(from_table, min(to_table) OVER (PARTITION BY from_table)) AS cluster_name"
    return paths_df.selectExpr("from_table", "to_table", "path.*", cluster_expr)


def find_roots(nodes_df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Find each node's ``root_id`` and ``depth`` via ``parent_col``. Both are null if ``reaches_loop`` is true.

    A node whose parent is null or unknown is a root. Pointer jumping doubles the distance covered in each
    iteration, so a chain of a million nodes takes twenty iterations. Nodes become inactive once their root is
    resolved. If an iteration resolves none, the remaining nodes must be in a cycle or descend from one. Skewed
    join keys (ancestors shared by many nodes) are salted.
    """
    state_df = nodes_df.selectExpr(
        f"{key_col} AS node",
        f"{key_col} AS top",
        "0L AS depth",
        f"{parent_col} AS next",
    )
    resolved_dfs, prev_active_count = [], None
    for step in count(1):
        ancestors_df = union_all([*resolved_dfs, state_df]).selectExpr(
            "node AS next", "struct(top, depth, next) AS above"
        )
        resolved_dfs.append(state_df.filter("next IS NULL"))
        next_state_df = lookup_join(
            state_df.filter("next IS NOT NULL"),
            ancestors_df,
            ["next"],
            "left",
            prev_active_count,
        ).selectExpr(
            "node",
            "coalesce(above.top, top) AS top",
            "depth + coalesce(above.depth + 1, 0) AS depth",
            "above.next",
        )
        state_df, active_count = materialize_and_count(
            next_state_df, "next IS NOT NULL"
        )
        if active_count in (0, prev_active_count):
            break
        prev_active_count = active_count
        if step % STEPS_PER_REWRITE == 0:
            state_df = materialize_as_table(union_all([*resolved_dfs, state_df]))
            resolved_dfs = []
    return union_all([*resolved_dfs, state_df]).selectExpr(
        f"node AS {key_col}",
        "if(next IS NULL, top, NULL) AS root_id",
        "if(next IS NULL, CAST(depth AS INT), NULL) AS depth",
        "next IS NOT NULL AS reaches_loop",
    )
