"""Helpers for building safely escaped Spark SQL fragments."""

from collections.abc import Iterable
from itertools import batched, chain


def literal(text: str) -> str:
    """Build a SQL string literal. ``${`` is also escaped to prevent Spark variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column or field name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> str:
    """An ``array<string>`` literal, typed even when it is empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def is_in(value: str, allowed_values: Iterable[str]) -> str:
    """Build an ``IN`` predicate that supports Parquet pushdown, or ``false`` for an empty list."""
    in_list = ", ".join(map(literal, allowed_values))
    return f"{value} IN ({in_list})" if in_list else "false"


def may_be_in_ranges(
    value: str, ranges: Iterable[tuple[int, int]], max_ranges: int = 32
) -> str:
    """Build a Parquet pushdown predicate that matches a superset of the given inclusive ranges.

    Only the widest gaps are excluded, which limits the predicate to ``max_ranges`` range checks.
    """
    starts, ends = map(sorted, zip(*ranges))
    gaps = [(end, start) for end, start in zip(ends, starts[1:]) if end < start]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = sorted([starts[0], *chain(*widest_gaps), ends[-1]])
    return (
        "("
        + " OR ".join(
            f"({value} >= {low}L AND {value} <= {high}L)"
            for low, high in batched(bounds, 2)
        )
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``.

    Spark doesn't eliminate common subexpressions inside lambdas, so without this the value would be
    recomputed for every element that references it.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
