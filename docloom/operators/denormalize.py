"""Explode numbered cells such as ``gear_0_qty`` into rows that repeat the parent's values.

For each group in its collection, a document produces one row per index with a non-blank cell, or else one filler
row with the group's suffixes set to ``''``. Groups are unioned, never cross joined. Once the groups are known,
documents can be processed independently. The group lookup table is broadcast if it is small enough, so documents
are exploded without a shuffle; otherwise a salted join is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from docloom.frames import aggregate, materialize, materialize_as_table
from docloom.functions.names import (
    extract_index_digits,
    extract_group,
    parse_index,
    numbered_cells,
    extract_slot,
    extract_suffix,
)
from docloom.functions.sql_text import let, literal, string_array
from docloom.functions.text import is_blank
from docloom.operators.joins import Lookup
from docloom.operators.layout import (
    InferredLayout,
    Layout,
    profile_flattened_columns,
    build_group_table,
    build_suffix_table,
    derive_table_fields,
)
from docloom.session import run_steps_concurrently

FILLER_INDEX = -1

_ITEM_KEY_FIELDS = ("digits", "group_name")
_CELL_KEY_FIELDS = ("suffix", *_ITEM_KEY_FIELDS)
_GROUP_HASHES_EXPR = "transform(items, item -> hash(item.group_name)) AS group_hashes"


def denormalize_with_layout(documents: DataFrame, layout: Layout) -> DataFrame:
    """Denormalize flattened documents into a fixed layout, led by ``doc_seq``, ``group_name`` and ``item_index``.

    Cells outside the layout are ignored. If two names map to the same cell, the later one in the document is kept.
    """
    map_args = ", ".join(
        f"{literal(group)}, {string_array(suffixes)}"
        for group, suffixes in layout.groups.items()
    )
    groups_expr = f"CAST(map({map_args}) AS MAP<STRING, ARRAY<STRING>>)"
    is_in_layout = f"array_contains({groups_expr}[child.group_name], child.suffix)"
    df = documents.selectExpr(
        "doc_seq",
        f"{_ordered_values_expr('cells', layout.parent_columns)} AS parent",
        f"filter({_sorted_children_expr()}, child -> {is_in_layout}) AS children",
    )
    explode_groups_expr = f"inline(array_append(map_entries({groups_expr}), NULL)) AS (group_name, suffixes)"
    df = _explode_items(
        _with_items(df).selectExpr("*", explode_groups_expr), str(bool(layout.groups))
    )
    return _expand_to_columns(
        df,
        layout.parent_columns,
        layout.suffixes,
        ["doc_seq", "group_name", "item_index"],
    )


def denormalize_collection(
    documents: DataFrame, layout: InferredLayout
) -> DataFrame | None:
    """Denormalize one collection into an all-string table of its populated columns, or ``None`` if it has none.

    A suffix that is always blank appears only in filler rows. A Spark job to find the groups that need a filler
    runs only if such a suffix exists. Documents that already have ``items`` skip the search for numbered names.
    """
    parent_expr = f"{_ordered_values_expr('cells', layout.parent_columns)} AS parent"
    if layout.groups is None:
        return (
            _expand_to_columns(documents.selectExpr(parent_expr), layout.parent_columns)
            if layout.parent_columns
            else None
        )
    if "items" in documents.columns:
        df = documents.selectExpr(
            "collection_name", parent_expr, "items", _GROUP_HASHES_EXPR
        )
    else:
        df = documents.selectExpr(
            "collection_name", parent_expr, f"{_sorted_children_expr()} AS children"
        )
        if layout.padded:
            df = _drop_overridden_children(
                df, _resolve_collisions(documents, profile_flattened_columns(documents))
            )
        df = _with_items(df)
    df = _explode_items(layout.groups.join(df, ["collection_name"]))
    unused_suffixes = set(layout.filler_only)
    if unused_suffixes:
        filler_suffixes_df = (
            df.filter(f"item_index = {FILLER_INDEX}")
            .selectExpr("explode(map_keys(item))")
            .distinct()
        )
        unused_suffixes -= {name for (name,) in filler_suffixes_df.collect()}
    return _expand_to_columns(
        df,
        layout.parent_columns,
        [name for name in layout.suffixes if name not in unused_suffixes],
    )


def denormalized_cells(documents: DataFrame) -> DataFrame:
    """Denormalize any number of collections into long format, with one row per cell."""
    cells_df = _denormalize_all_collections(documents).selectExpr(
        "*",
        "posexplode(concat(map_entries(item), map_entries(parent))) AS (place, entry)",
    )
    return cells_df.filter("place < size(item) OR item[entry.key] IS NULL").selectExpr(
        "doc_seq",
        "collection_name",
        "group_name",
        "item_index",
        "entry.key AS column_name",
        "entry.value AS cell",
    )


def overwritten_parent_values(documents: DataFrame) -> DataFrame:
    """Count the rows in which a child value or a filler overwrites a different parent value."""
    children_df = _denormalize_all_collections(documents, "inner").selectExpr(
        "*", "explode(item) AS (column_name, cell)"
    )
    overwrites_df = children_df.filter("parent[column_name] != cell")
    return aggregate(
        overwrites_df,
        ["collection_name", "group_name", "column_name"],
        f"count_if(NOT item_index <=> {FILLER_INDEX}) AS replaced_rows",
        f"count_if(item_index = {FILLER_INDEX}) AS blanked_rows",
        "count(DISTINCT doc_seq) AS documents",
    )


def fanout(documents: DataFrame) -> DataFrame:
    """Compute each collection's denormalized row count in one pass, without generating the rows.

    A document produces one row per group in its collection, plus one for each item after the first in a group.
    """
    group_expr = extract_group("child.slot")
    item_key_expr = f"concat({group_expr}, '_', {extract_index_digits('child.slot')})"
    doc_stats_df = (
        documents.selectExpr(
            "collection_name", f"{numbered_cells('cells')} AS numbered"
        )
        .selectExpr(
            "*", f"filter(numbered, child -> NOT {is_blank('child.cell')}) AS filled"
        )
        .selectExpr(
            "*",
            f"size(array_distinct(transform(filled, child -> {group_expr}))) AS filled_groups",
        )
        .selectExpr(
            "collection_name",
            "filled_groups",
            f"size(array_distinct(transform(filled, child -> {item_key_expr}))) - filled_groups AS further_items",
            f"array_distinct(transform(numbered, child -> {group_expr})) AS groups",
        )
        .selectExpr("*", "explode(array_append(groups, NULL)) AS group_name")
    )
    # Each document's counts are summed from its single null-group row; its other rows only identify groups.
    group_stats_df = aggregate(
        doc_stats_df,
        ["collection_name", "group_name"],
        "count_if(group_name IS NULL) AS documents",
        "sum(filled_groups) FILTER (WHERE group_name IS NULL) AS filled_groups",
        "sum(further_items) FILTER (WHERE group_name IS NULL) AS further_items",
        "max(further_items) AS most_further_items",
    )
    min_rows_expr = "greatest(count(group_name), 1)"
    return aggregate(
        group_stats_df,
        ["collection_name"],
        "sum(documents) AS documents",
        "count(group_name) AS group_count",
        f"sum(documents) * {min_rows_expr} + sum(further_items) AS rows_out",
        "sum(documents) * count(group_name) - sum(filled_groups) AS filler_rows",
        f"{min_rows_expr} + max(most_further_items) AS max_rows",
    ).selectExpr("*", "rows_out / documents AS fanout")


def _denormalize_all_collections(documents: DataFrame, how: str = "left") -> DataFrame:
    """Denormalize into ``parent`` and ``item`` map columns. An inner join drops collections without groups.

    The documents are materialized first so that they are decoded only once.
    """
    documents = materialize_as_table(documents)
    column_profile_df = materialize(
        profile_flattened_columns(documents).filter(
            f"{extract_slot('column_name')} != ''"
        )
    )
    group_lookup, collision_lookup = run_steps_concurrently(
        documents.sparkSession,
        lambda: Lookup.of(build_group_table(derive_table_fields(column_profile_df))),
        lambda: _resolve_collisions(documents, column_profile_df),
    )
    df = _drop_overridden_children(
        documents.selectExpr("*", f"{_sorted_children_expr()} AS children"),
        collision_lookup,
    )
    suffix_lookup = group_lookup._replace(
        table=build_suffix_table(group_lookup.table).selectExpr("*", "true AS grouped")
    )
    parent_expr = (
        f"map_filter(cells, (name, _) -> {extract_slot('name')} = '') AS parent"
    )
    df = _with_items(
        df.selectExpr("doc_seq", "collection_name", parent_expr, "children")
    )
    return _explode_items(suffix_lookup.join(df, ["collection_name"], how), "grouped")


def _ordered_values_expr(map_expr: str, keys: Sequence[str]) -> str:
    """Build an array expression of a map's values for ``keys``, avoiding Spark's linear map scan per lookup."""
    key_map_expr = (
        f"map_from_arrays({string_array(keys)}, array_repeat(0, {len(keys)}))"
    )
    return f"slice(map_values(map_zip_with({key_map_expr}, {map_expr}, (name, _, cell) -> cell)), 1, {len(keys)})"


def _expand_to_columns(
    df: DataFrame,
    parent_columns: Sequence[str],
    suffixes: Sequence[str] = (),
    lineage_columns: Sequence[str] = (),
) -> DataFrame:
    """Expand the ``parent`` array and ``item`` map into columns. Child values take precedence over parent values."""
    column_exprs = {
        name: f"parent[{position}]" for position, name in enumerate(parent_columns)
    }
    if suffixes:
        df = df.selectExpr(
            *lineage_columns,
            "parent",
            f"{_ordered_values_expr('item', suffixes)} AS child",
        )
        for position, name in enumerate(suffixes):
            column_exprs[name] = (
                f"coalesce(child[{position}], {column_exprs.get(name, 'NULL')})"
            )
    return df.selectExpr(*lineage_columns, *column_exprs.values()).toDF(
        *lineage_columns, *column_exprs
    )


def _sorted_children_expr() -> str:
    """Build an expression for non-blank numbered cells, sorted so same-item and colliding cells are adjacent."""
    non_blank_expr = (
        f"filter({numbered_cells('cells')}, child -> NOT {is_blank('child.cell')})"
    )
    return f"""sort_array(transform({non_blank_expr}, (child, place) -> struct(
        {extract_group("child.slot")} AS group_name,
        {extract_index_digits("child.slot")} AS digits,
        {extract_suffix("child.name", "child.slot")} AS suffix,
        place,
        child.name,
        child.cell)))"""


def _fields_equal_expr(fields: Sequence[str], other_expr: str) -> str:
    return (
        "("
        + " AND ".join(f"child.{name} <=> {other_expr}.{name}" for name in fields)
        + ")"
    )


def _with_collisions(df: DataFrame) -> DataFrame:
    """Add ``rivals`` (children that map to the same cell) and ``contest`` (a hash of their names)."""
    is_colliding = f"{_fields_equal_expr(_CELL_KEY_FIELDS, 'get(children, i - 1)')} OR {_fields_equal_expr(_CELL_KEY_FIELDS, 'get(children, i + 1)')}"
    df = df.selectExpr("*", f"filter(children, (child, i) -> {is_colliding}) AS rivals")
    return df.selectExpr(
        "*", "if(size(rivals) = 0, '', sha2(to_json(rivals.name), 256)) AS contest"
    )


def _resolve_collisions(documents: DataFrame, column_profile_df: DataFrame) -> Lookup:
    """Build a lookup of the overridden names (``losers``) for each collision hash (``contest``).

    Among colliding names, the one with the latest ``first_seen`` in its collection is kept.
    """
    zero_padded_df = documents.filter(
        "concat_ws('', map_keys(cells)) RLIKE '_0[0-9]+_'"
    )
    collisions_df = _with_collisions(
        zero_padded_df.selectExpr(
            "collection_name", f"{_sorted_children_expr()} AS children"
        )
    )
    collisions_df = collisions_df.selectExpr(
        "collection_name", "contest", "inline_outer(rivals)"
    ).drop("place", "cell")
    overridden_df = aggregate(
        collisions_df.distinct().join(
            column_profile_df.withColumnRenamed("column_name", "name"),
            ["collection_name", "name"],
        ),
        ["collection_name", "contest", *_CELL_KEY_FIELDS],
        "slice(sort_array(collect_list(struct(first_seen, name))).name, 1, CAST(count(*) - 1 AS INT)) AS losers",
    )
    return Lookup.of(
        aggregate(
            overridden_df,
            ["collection_name", "contest"],
            "flatten(collect_list(losers)) AS losers",
        )
    )


def _drop_overridden_children(df: DataFrame, collision_lookup: Lookup) -> DataFrame:
    if not collision_lookup.weight:
        return df
    joined_df = collision_lookup.join(
        _with_collisions(df), ["collection_name", "contest"], "left"
    )
    retained_expr = "if(losers IS NULL, children, filter(children, child -> NOT array_contains(losers, child.name)))"
    return joined_df.selectExpr(
        "* EXCEPT (children, rivals, contest, losers)", f"{retained_expr} AS children"
    )


def _with_items(df: DataFrame) -> DataFrame:
    """Group sorted ``children`` into ``items`` and add ``group_hashes``. Remaining collisions keep the last value."""
    deduped_expr = f"filter(children, (child, i) -> NOT {_fields_equal_expr(_CELL_KEY_FIELDS, 'get(children, i + 1)')})"
    offsets_expr = f"array_remove(transform(winners, (child, i) -> if({_fields_equal_expr(_ITEM_KEY_FIELDS, 'get(winners, i - 1)')}, -1, i)), -1)"
    indices_expr = "sequence(start, coalesce(get(starts, n + 1), size(winners)) - 1)"
    item_expr = f"""struct(
        winners[start].group_name AS group_name,
        {parse_index("winners[start].digits")} AS item_index,
        map_from_entries(transform({indices_expr}, i -> struct(winners[i].suffix, winners[i].cell))) AS item)"""
    items_expr = let(
        "winners",
        deduped_expr,
        let("starts", offsets_expr, f"transform(starts, (start, n) -> {item_expr})"),
    )
    return df.selectExpr("* EXCEPT (children)", f"{items_expr} AS items").selectExpr(
        "*", _GROUP_HASHES_EXPR
    )


def _explode_items(df: DataFrame, has_groups_expr: str = "true") -> DataFrame:
    """Explode to one row per item or filler, with ``group_name``, ``item_index`` and ``item`` (a suffix-to-cell map).

    Each document has one input row per group and its ``suffixes``, which emits a filler if that group has no
    items, and one null-group row, which emits all its items. Hashes speed up the search for a group's item.
    """
    hash_position_expr = "CAST(array_position(group_hashes, hash(group_name)) AS INT)"
    has_item = f"""CASE {hash_position_expr} WHEN 0 THEN false ELSE
        items[{hash_position_expr} - 1].group_name = group_name OR array_contains(items.group_name, group_name) END"""

    def build_filler_expr(group_expr: str, cells_expr: str) -> str:
        return f"array(struct({group_expr} AS group_name, {FILLER_INDEX}L AS item_index, {cells_expr} AS item))"

    rows_expr = f"""CASE
        WHEN group_name IS NULL THEN if({has_groups_expr}, items, {build_filler_expr("''", "map()")})
        ELSE {build_filler_expr("group_name", "map_from_arrays(suffixes, array_repeat('', size(suffixes)))")} END"""
    filtered_df = df.filter(
        f"if(group_name IS NULL, size(items) > 0 OR NOT {has_groups_expr} <=> true, NOT {has_item})"
    )
    # The array is never empty. Projecting it as a column and using an outer explode enables codegen for this step
    # and prevents Spark from re-evaluating the array in an inferred filter.
    filtered_df = filtered_df.selectExpr(
        "* EXCEPT (items, group_hashes, group_name, suffixes)", f"{rows_expr} AS _rows"
    )
    return filtered_df.selectExpr("* EXCEPT (_rows)", "inline_outer(_rows)")
