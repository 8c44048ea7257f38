"""Schema inference for a collection's documents: their columns and repeating groups.

The input is flattened documents (``doc_seq``, ``collection_name``, ``cells``). Every operation pre-aggregates by
column name, so shuffle volume scales with the number of names rather than the number of documents.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

from docloom.frames import aggregate, materialize
from docloom.functions.names import (
    extract_index_digits,
    extract_group,
    parse_index,
    numbered_cells,
    extract_slot,
    extract_suffix,
)
from docloom.functions.sql_text import literal
from docloom.functions.text import is_blank
from docloom.operators.joins import Lookup
from docloom.operators.ordered import with_row_number

# Estimated broadcast overhead per name in bytes, on top of the name's own length.
_NAME_OVERHEAD = 48


@dataclass(frozen=True)
class Layout:
    """A user-defined layout: the parent columns and the suffixes of each repeating group."""

    parent_columns: Sequence[str]
    groups: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def suffixes(self) -> list[str]:
        """The distinct suffixes across all groups."""
        return list(
            dict.fromkeys(suffix for group in self.groups.values() for suffix in group)
        )

    @property
    def columns(self) -> list[str]:
        """The parent columns followed by the suffixes, deduplicated."""
        return list(dict.fromkeys([*self.parent_columns, *self.suffixes]))


@dataclass(frozen=True)
class InferredLayout:
    """The layout inferred from a collection's documents. Only its column names are held on the driver.

    Nested arrays produce one group per position, so ``groups`` stays a table (see :func:`build_suffix_table`).
    ``filler_only`` holds the suffixes that are blank in every document and so appear only in filler rows. Two
    names, such as ``a_1_x`` and ``a_01_x``, can map to the same cell only if an index is ``padded`` with zeros.
    """

    parent_columns: Sequence[str] = ()
    suffixes: Sequence[str] = ()
    filler_only: frozenset[str] = frozenset()
    groups: Lookup | None = None
    group_count: int = 0
    numbered_columns: int = 0
    padded: bool = False


def column_layout(documents: DataFrame) -> DataFrame:
    """Return each collection's flattened columns in first-seen order, with their document counts."""
    column_stats = materialize(profile_flattened_columns(documents).drop("filled"))
    return with_row_number(
        column_stats, ["collection_name"], ["first_seen"], "column_order"
    ).selectExpr(
        "collection_name",
        "column_name",
        "CAST(column_order AS INT) AS column_order",
        "first_seen.doc_seq AS first_doc_seq",
        "documents",
    )


def group_catalog(documents: DataFrame) -> DataFrame:
    """Return each collection's repeating groups with their maximum index, suffixes and document count.

    Each document emits one row per numbered column, plus one row with a null name per group. Counting the
    null-name rows avoids a distinct count over document IDs.
    """
    numbered = documents.selectExpr(
        "collection_name", f"{numbered_cells('cells')} AS children"
    ).selectExpr(
        "collection_name",
        "children.name AS names",
        f"transform(children, child -> {extract_group('child.slot')}) AS groups",
    )
    explode_expr = "inline(arrays_zip(concat(groups, array_distinct(groups)), names)) AS (group_name, name)"
    name_counts = aggregate(
        numbered.selectExpr("collection_name", explode_expr),
        ["collection_name", "group_name", "name"],
        "count(*) AS rows",
    )
    return aggregate(
        name_counts.selectExpr("*", f"{extract_slot('name')} AS slot"),
        ["collection_name", "group_name"],
        f"max({parse_index(extract_index_digits('slot'))}) AS max_index",
        "count(name) AS numbered_columns",
        f"array_join(sort_array(collect_set({extract_suffix('name', 'slot')})), ', ') AS suffixes",
        "sum(if(name IS NULL, rows, 0)) AS documents",
    )


def profile_flattened_columns(documents: DataFrame) -> DataFrame:
    """Compute the first occurrence, document count and ``filled`` (ever non-blank) flag per collection and column.

    Grouping by position within the document first keeps the large aggregation on fixed-width values, so Spark
    uses a hash aggregate. Taking the minimum of a struct directly would force a sort of every cell.
    """
    cells = documents.selectExpr(
        "collection_name", "doc_seq", "posexplode(cells) AS (place, column_name, cell)"
    )
    position_stats = aggregate(
        cells,
        ["collection_name", "column_name", "place"],
        "struct(min(doc_seq) AS doc_seq, place) AS first_seen",
        "count(*) AS documents",
        f"bool_or(NOT {is_blank('cell')}) AS filled",
    )
    agg_exprs = (
        "min(first_seen) AS first_seen",
        "sum(documents) AS documents",
        "bool_or(filled) AS filled",
    )
    return aggregate(position_stats, ["collection_name", "column_name"], *agg_exprs)


def derive_table_fields(column_stats: DataFrame, unfold: str = "true") -> DataFrame:
    """Return one row per parent column and per group suffix from :func:`profile_flattened_columns` output.

    Parent columns have a null ``group_name``. Indexes are aggregated away, so the result doesn't grow with array
    length. Where the SQL condition ``unfold`` is false for a collection, numbered names are ordinary columns.
    """
    column_stats = column_stats.selectExpr(
        "*", f"if({unfold}, {extract_slot('column_name')}, '') AS slot"
    )
    return aggregate(
        column_stats,
        [
            "collection_name",
            f"if(slot = '', NULL, {extract_group('slot')}) AS group_name",
            f"if(slot = '', column_name, {extract_suffix('column_name', 'slot')}) AS field_name",
        ],
        "min(first_seen) AS first_seen",
        "bool_or(filled) AS filled",
        "count_if(slot != '') AS numbered_columns",
        "bool_or(substring_index(slot, '_', -1) LIKE '0_%') AS padded",
    )


def build_group_table(fields: DataFrame) -> DataFrame:
    """Aggregate :func:`derive_table_fields` output to one row per group, with its ``fields`` in first-seen order.

    Each collection has an additional row with a null ``group_name``. It holds the parent columns, the collection's
    total of ``numbered_columns``, and whether any index is ``padded`` with zeros.
    """
    rollup_expr = "stack(2, group_name, struct(first_seen, field_name, filled), NULL, NULL) AS (name, field)"
    return aggregate(
        fields.selectExpr("collection_name", "numbered_columns", "padded", rollup_expr),
        ["collection_name", "name AS group_name"],
        "sort_array(collect_list(field)) AS fields",
        "sum(numbered_columns) AS numbered_columns",
        "bool_or(padded) AS padded",
    )


def build_suffix_table(groups: DataFrame) -> DataFrame:
    """Select the ``suffixes`` needed for denormalization from :func:`build_group_table`, null on collection rows."""
    suffixes_expr = "if(group_name IS NULL, NULL, fields.field_name) AS suffixes"
    return groups.selectExpr("collection_name", "group_name", suffixes_expr)


def find_layouts(
    documents: DataFrame, unfold: str = "true"
) -> Mapping[str, InferredLayout]:
    """Infer each collection's layout, which is empty if it has no cells. Collects one row per column to the driver."""
    groups = materialize(
        build_group_table(
            derive_table_fields(profile_flattened_columns(documents), unfold)
        )
    )
    group_key_bytes = (
        "if(place = 0, octet_length(collection_name) + octet_length(group_name), 0)"
    )
    columns = aggregate(
        groups.selectExpr(
            "*",
            "get(fields, 0).first_seen AS group_seen",
            "posexplode_outer(fields) AS (place, field)",
        ),
        [
            "collection_name",
            "group_name IS NULL AS is_parent",
            "field.field_name AS name",
        ],
        "min(struct(group_seen, field.first_seen)) AS first_seen",
        "bool_or(field.filled) AS filled",
        "count_if(place = 0) AS groups",
        f"sum({_NAME_OVERHEAD} + octet_length(field.field_name) + {group_key_bytes}) AS weight",
        "max(numbered_columns) AS numbered_columns",
        "bool_or(padded) AS padded",
    )
    by_collection = defaultdict(list)
    for row in columns.collect():
        by_collection[row.collection_name].append(row)
    suffixes = build_suffix_table(groups)
    return defaultdict(
        InferredLayout,
        {
            name: _build_layout(name, rows, suffixes)
            for name, rows in by_collection.items()
        },
    )


def _build_layout(
    collection: str, rows: Sequence[Row], suffixes: DataFrame
) -> InferredLayout:
    columns = sorted(
        (row for row in rows if row.name is not None),
        key=lambda row: (row.first_seen, row.name),
    )
    parents = [row.name for row in columns if row.is_parent]
    children = [row for row in columns if not row.is_parent]
    if not children:
        return InferredLayout(parents)
    return InferredLayout(
        parents,
        suffixes=[row.name for row in children],
        filler_only=frozenset(row.name for row in children if not row.filled)
        - set(parents),
        groups=Lookup(
            suffixes.filter(f"collection_name = {literal(collection)}"),
            sum(row.weight for row in children),
        ),
        group_count=sum(row.groups for row in children),
        numbered_columns=max(row.numbered_columns for row in rows),
        padded=any(row.padded for row in children),
    )
