"""Build an entity-relationship diagram and a summary from saved relationship metadata."""

from pyspark.sql import DataFrame

from docloom.operators.relationships import COMMON_FIELD, FOREIGN_KEY

# Schema of the saved JSON metadata.
METADATA_SCHEMA = """
    tables map<string, struct<
        name string,
        file_path string,
        row_count bigint,
        columns array<struct<
            name string, type string, is_primary_key boolean, is_foreign_key boolean, is_reference_field boolean,
            unique_values bigint, null_count bigint>>>>,
    relationships array<struct<
        from_table string, from_column string, to_table string, to_column string,
        relationship_type string, confidence string>>,
    summary map<string, bigint>,
    generated_at string,
    selected_files array<string>
"""

# Line templates for a Mermaid entity-relationship diagram.
HEADER = "erDiagram"
TABLE_OPENING = "    %s {"
COLUMN_LINE = "        %s %s%s"
TABLE_CLOSING = "    }"
EDGE_LINE = '    %s ||--o{ %s : "%s -> %s"'


def edges(metadata_df: DataFrame) -> DataFrame:
    """Return one row per relationship."""
    return metadata_df.selectExpr("inline(relationships)")


def foreign_keys(metadata_df: DataFrame) -> DataFrame:
    """Return the foreign key relationships, which can be used to join tables."""
    return edges(metadata_df).filter(f"relationship_type = '{FOREIGN_KEY}'")


def build_diagram_lines(metadata_df: DataFrame) -> DataFrame:
    """Render the diagram as ``(line_no, line)`` rows: a block per table with its primary key first, then the edges."""
    ordered_columns_expr = "concat(filter(t.columns, c -> c.is_primary_key), filter(t.columns, c -> NOT c.is_primary_key))"
    key_label_expr = "CASE WHEN c.is_primary_key THEN ' PK' WHEN c.is_foreign_key THEN ' FK' ELSE '' END"
    block_expr = f"""concat(
        array(format_string('{TABLE_OPENING}', t.name)),
        transform({ordered_columns_expr}, c -> format_string('{COLUMN_LINE}', c.type, c.name, {key_label_expr})),
        array('{TABLE_CLOSING}', ''))"""
    edge_expr = f"format_string('{EDGE_LINE}', r.from_table, r.to_table, r.from_column, r.to_column)"
    blocks_expr = f"flatten(transform(map_values(tables), t -> {block_expr}))"
    lines_expr = f"concat(array('{HEADER}'), {blocks_expr}, transform(relationships, r -> {edge_expr}))"
    return metadata_df.selectExpr(f"posexplode({lines_expr})").selectExpr(
        "pos + 1 AS line_no", "col AS line"
    )


def summarize_relationships(metadata_df: DataFrame) -> DataFrame:
    """Count each table's columns, keys and outgoing relationships by type, and add a ``TOTAL`` row."""

    def build_outgoing_count(relationship_type: str) -> str:
        return f"size(filter(relationships, r -> r.from_table = t.name AND r.relationship_type = '{relationship_type}'))"

    count_exprs = {
        "table_count": "1",
        "column_count": "size(t.columns)",
        "primary_keys": "size(filter(t.columns, c -> c.is_primary_key))",
        "foreign_keys": "size(filter(t.columns, c -> c.is_foreign_key))",
        "foreign_key_relationships": build_outgoing_count(FOREIGN_KEY),
        "common_field_relationships": build_outgoing_count(COMMON_FIELD),
        "total_relationships": f"{build_outgoing_count(FOREIGN_KEY)} + {build_outgoing_count(COMMON_FIELD)}",
    }
    fields = ", ".join(f"{expr} AS {name}" for name, expr in count_exprs.items())
    table_counts_df = metadata_df.selectExpr(
        f"inline(transform(map_values(tables), t -> struct(t.name AS name, {fields})))"
    )
    rollup_df = (
        table_counts_df.rollup("name").sum(*count_exprs).toDF("name", *count_exprs)
    )
    return rollup_df.selectExpr("coalesce(name, 'TOTAL') AS table_name", *count_exprs)
