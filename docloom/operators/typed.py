"""Flatten typed rows into string cells. Nesting is derived from the schema, so no data leaves the JVM."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from docloom.frames import rename_columns_by_position
from docloom.functions.documents import read_cells
from docloom.functions.rendering import cell_text, json_text
from docloom.functions.sql_text import identifier, let, literal
from docloom.functions.text import is_blank

_OBJECT_TYPES = (StructType, MapType)
_BLANKABLE_TYPES = (StringType, BinaryType, VariantType)
_EMPTY_CELLS_EXPR = "CAST(array() AS ARRAY<STRUCT<key: STRING, value: STRING>>)"
_EMPTY_ITEMS_EXPR = "CAST(array() AS ARRAY<STRUCT<group_name: STRING, item_index: BIGINT, item: MAP<STRING, STRING>>>)"

# (flattened name expression, value expression, data type)
_Member = tuple[str, str, DataType]


def is_nested(schema: StructType) -> bool:
    """Return whether any column is a struct, a map or an array of either."""
    return any(
        isinstance(field.dataType, _OBJECT_TYPES) or _is_object_array(field.dataType)
        for field in schema
    )


def parse_json_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace JSON string columns with their flattened cells, or null where the string isn't a usable object."""
    return df.withColumns(
        {
            name: read_cells(identifier(name), lit(True)).getField("value")
            for name in columns
        }
    )


def stringify_columns(
    df: DataFrame, keys_by_column: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Convert each column to its canonical string representation.

    A map column listed in ``keys_by_column`` is expanded into one ``COLUMN_KEY`` column per key instead.
    If names collide, the last non-null value is used.
    """
    exprs_by_name = defaultdict(list)
    for position, column in enumerate(df.columns):
        if keys_by_column and column in keys_by_column:
            for key in keys_by_column[column]:
                exprs_by_name[f"{column}_{key}"].append(f"c{position}[{literal(key)}]")
        else:
            exprs_by_name[column].append(
                cell_text(f"c{position}", df.schema[position].dataType)
            )
    select_exprs = [
        f"coalesce({', '.join(reversed(exprs))})" for exprs in exprs_by_name.values()
    ]
    return rename_columns_by_position(df).selectExpr(*select_exprs).toDF(*exprs_by_name)


def flatten_rows(df: DataFrame, outline: bool = False) -> DataFrame:
    """Flatten each row into the same ``cells`` map as its equivalent JSON document, treating nulls as missing keys.

    ``outline`` preserves names and blanks but skips rendering types that can't be blank, enough to infer a layout.
    """
    members = [
        (literal(field.name), f"c{position}", field.dataType)
        for position, field in enumerate(df.schema)
    ]
    entries = _entries_expr(
        [leaf for member in members for leaf in _flatten_struct(*member)], outline, 0
    )
    if _names_may_collide(df.schema):
        entries = _deduplicate_entries(entries)
    return rename_columns_by_position(df).selectExpr(
        f"map_from_entries({entries}) AS cells"
    )


def has_plain_names(schema: StructType) -> bool:
    """Return whether the schema alone determines the items: only arrays add numeric segments and no names collide."""

    def is_plain(data_type: DataType) -> bool:
        if isinstance(data_type, StructType):
            return all(
                field.name
                and not any(map(str.isdigit, field.name.split("_")))
                and is_plain(field.dataType)
                for field in data_type
            )
        return (
            is_plain(data_type.elementType)
            if _is_object_array(data_type)
            else not isinstance(data_type, MapType)
        )

    return is_plain(schema) and not _names_may_collide(schema)


def split_rows(df: DataFrame) -> DataFrame:
    """Split rows into parent ``cells`` and array ``items`` without indexed cell names. Requires plain names."""
    members = [
        (literal(field.name), f"c{position}", field.dataType)
        for position, field in enumerate(df.schema)
    ]
    leaves = [leaf for member in members for leaf in _flatten_struct(*member)]
    items = f"filter({_items_expr(leaves, literal(''), 0)}, entry -> size(entry.item) > 0) AS items"
    return rename_columns_by_position(df).selectExpr(
        f"{_member_cells_expr(leaves)} AS cells", items
    )


def _member_cells_expr(members: Sequence[_Member]) -> str:
    """Build a SQL map of member names to strings. Missing values and non-empty object arrays map to null."""

    def text_expr(value: str, data_type: DataType) -> str:
        if _is_object_array(data_type):
            return f"if(size({value}) = 0, '[]', NULL)"
        render = json_text if isinstance(data_type, ArrayType) else cell_text
        return f"if({value} IS NULL, NULL, {render(value, data_type)})"

    entries = ", ".join(
        f"{name}, {text_expr(value, data_type)}" for name, value, data_type in members
    )
    return f"CAST(map({entries}) AS MAP<STRING, STRING>)"


def _items_expr(members: Sequence[_Member], prefix: str, depth: int) -> str:
    """Build a SQL array with one item of non-blank cells per object array element, including nested arrays."""
    element = f"element_{depth}"
    index = f"index_{depth}"
    array_exprs = [_EMPTY_ITEMS_EXPR]
    for name, value, data_type in members:
        if _is_object_array(data_type):
            group_name = f"concat({prefix}, {name})"
            leaves = [
                leaf
                for field in data_type.elementType
                for leaf in _flatten_struct(
                    literal(field.name),
                    f"{element}.{identifier(field.name)}",
                    field.dataType,
                )
            ]
            cells = f"map_filter({_member_cells_expr(leaves)}, (_, cell) -> NOT {is_blank('cell')})"
            current_item = f"array(struct({group_name} AS group_name, CAST({index} AS BIGINT) AS item_index, {cells} AS item))"
            nested_items = _items_expr(
                leaves,
                f"concat({group_name}, '_', CAST({index} AS STRING), '_')",
                depth + 1,
            )
            all_items = f"flatten(transform({value}, ({element}, {index}) -> concat({current_item}, {nested_items})))"
            array_exprs.append(f"coalesce({all_items}, {_EMPTY_ITEMS_EXPR})")
    return f"concat({', '.join(array_exprs)})"


def _is_object_array(data_type: DataType) -> bool:
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _OBJECT_TYPES
    )


def _flatten_struct(name: str, value: str, data_type: DataType) -> list[_Member]:
    """Recursively flatten a struct into its non-struct fields. Any other value is returned as a single member."""
    if not isinstance(data_type, StructType):
        return [(name, value, data_type)]
    fields = (
        (
            f"concat({name}, {literal('_' + field.name)})",
            f"{value}.{identifier(field.name)}",
            field.dataType,
        )
        for field in data_type
    )
    return [leaf for field in fields for leaf in _flatten_struct(*field)]


def _entries_expr(members: Sequence[_Member], outline: bool, depth: int) -> str:
    """Build a non-null SQL array of flattened ``(key, value)`` entries for the given non-struct members."""
    element = f"element_{depth}"
    index = f"index_{depth}"

    def single_entry_expr(name: str, text: str) -> str:
        return f"array(named_struct('key', {name}, 'value', {text}))"

    def flatten_collection(
        name: str, elements: str, suffix: str, value: str, data_type: DataType
    ) -> str:
        nested_entries = _entries_expr(
            _flatten_struct(f"concat({name}, '_', {suffix})", value, data_type),
            outline,
            depth + 1,
        )
        return (
            f"flatten(transform({elements}, ({element}, {index}) -> {nested_entries}))"
        )

    def flatten_non_null(name: str, value: str, data_type: DataType) -> str:
        if isinstance(data_type, MapType):
            key = cell_text(f"{element}.key", data_type.keyType)
            return flatten_collection(
                name,
                f"map_entries({value})",
                key,
                f"{element}.value",
                data_type.valueType,
            )
        if _is_object_array(data_type):
            indexed_entries = flatten_collection(
                name, value, f"CAST({index} AS STRING)", element, data_type.elementType
            )
            return f"if(size({value}) > 0, {indexed_entries}, {single_entry_expr(name, literal('[]'))})"
        if outline and not isinstance(data_type, _BLANKABLE_TYPES):
            return single_entry_expr(name, literal("?"))
        return single_entry_expr(
            name,
            (json_text if isinstance(data_type, ArrayType) else cell_text)(
                value, data_type
            ),
        )

    array_exprs = [
        f"if({value} IS NULL, {_EMPTY_CELLS_EXPR}, {flatten_non_null(name, value, data_type)})"
        for name, value, data_type in members
    ]
    return f"concat({', '.join(array_exprs)})" if array_exprs else _EMPTY_CELLS_EXPR


def _name_patterns(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the flattened name patterns for a type, with ``0`` for any index and ``*`` for any map key."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _name_patterns(
                field.dataType, f"{prefix}_{re.sub('[0-9]+', '0', field.name)}"
            )
    elif isinstance(data_type, MapType):
        yield f"{prefix}_*"
        if isinstance(data_type.valueType, _OBJECT_TYPES) or _is_object_array(
            data_type.valueType
        ):
            yield f"{prefix}_*_*"
    else:
        yield prefix
        if _is_object_array(data_type):
            yield from _name_patterns(data_type.elementType, f"{prefix}_0")


def _names_may_collide(schema: StructType) -> bool:
    """Return whether two paths could flatten to the same name. Most schemas can't, and skip per-row deduplication."""
    patterns = list(_name_patterns(schema))
    wildcard_prefixes = [
        pattern.removesuffix("*") for pattern in patterns if pattern.endswith("*")
    ]
    return len(set(patterns)) < len(patterns) or any(
        sum(pattern.startswith(prefix) for pattern in patterns) > 1
        for prefix in wildcard_prefixes
    )


def _deduplicate_entries(entries: str) -> str:
    """Deduplicate entries by key, keeping the last value at the position of the first occurrence."""
    last_entry = "element_at(filter(entries, entry -> entry.key = name), -1)"
    deduplicated = f"if(size(names) = size(entries), entries, transform(names, name -> {last_entry}))"
    return let(
        "entries", entries, let("names", "array_distinct(entries.key)", deduplicated)
    )
