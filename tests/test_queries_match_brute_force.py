"""Tests that flatten and export queries on the sample store match a pure-Python reference implementation."""

from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docloom.plans import documents, documents_sql, exports, streams
from tests import brute_force
from tests.brute_force import Dump, export, figures, project
from tests.helpers import assert_same_rows, connect_duckdb

DOCUMENT_QUERIES = (
    "stringify_top_level_fields",
    "flatten_documents",
    "rejected_documents",
    "flatten_name_collisions",
    "child_rows_lossless",
    "flattened_column_layout",
    "numbered_group_catalog",
    "denormalize_documents",
    "denormalize_fanout",
    "overwritten_parent_values",
)


def fetch_sql_rows(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


@cache
def dump_of(data_dir):
    return Dump(
        fetch_sql_rows(data_dir, "SELECT doc_seq, collection_name, doc FROM store_docs")
    )


@cache
def tables_of(data_dir):
    """Map each listed collection, in list order, to its exported rows, or to ``None`` if its export fails."""
    names = fetch_sql_rows(
        data_dir,
        "SELECT collection_name FROM store_collections ORDER BY list_order, collection_name",
    )
    return {name: export(dump_of(data_dir).documents[name]) for (name,) in names}


@cache
def edges_of(data_dir):
    return brute_force.relationships(
        {name: rows for name, rows in tables_of(data_dir).items() if rows}
    )


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_document_query(spark, data_dir, query):
    assert_same_rows(
        getattr(documents, query)(spark, data_dir), getattr(dump_of(data_dir), query)()
    )


def test_export_all_collections(spark, data_dir):
    dump, expected = dump_of(data_dir), []
    for name, rows in tables_of(data_dir).items():
        valid_docs = dump.documents[name]
        invalid_count = sum(collection == name for _, collection, _ in dump.rows) - len(
            valid_docs
        )
        expected.append(
            (
                name,
                brute_force.route(valid_docs),
                rows is not None,
                len(valid_docs),
                invalid_count,
                *figures(rows),
            )
        )
    assert_same_rows(exports.export_all_collections(spark, data_dir), expected)


def test_export_named_collections(spark, data_dir):
    tables = tables_of(data_dir)
    expected = [(name, "not_found", 0, 0) for name in ("reviews", "tmp_import")] + [
        (
            name,
            "failed" if tables[name] is None else "exported",
            *figures(tables[name])[:2],
        )
        for name in ("rentals", "page layouts", "webhooks", "Reviews", "drafts")
    ]
    assert_same_rows(exports.export_named_collections(spark, data_dir), expected)


def test_export_trial_run(spark, data_dir):
    trial_tables = dict(list(tables_of(data_dir).items())[:3])
    failed = [name for name, rows in trial_tables.items() if rows is None]
    success_count = 3 - len(failed)
    rows_written = sum(len(rows or []) for rows in trial_tables.values())
    expected = [
        (
            3,
            success_count,
            len(failed),
            100 * success_count / 3,
            ", ".join(failed),
            rows_written,
        )
    ]
    assert_same_rows(exports.export_trial_run(spark, data_dir), expected)


def test_export_run_audit(spark, data_dir):
    expected = []
    for name, rows in tables_of(data_dir).items():
        row_count, column_count, non_null_count = figures(rows)
        logged_outcome = ("failed", None) if rows is None else ("completed", row_count)
        table_stats = (
            (row_count, column_count, row_count * column_count - non_null_count)
            if rows
            else (None, None, None)
        )
        expected.append((name, *logged_outcome, *table_stats, rows is not None))
    assert_same_rows(
        exports.export_run_audit(spark, data_dir).drop("numbered_columns"), expected
    )


def test_export_route_log(spark, data_dir):
    catalog = list(dump_of(data_dir).numbered_group_catalog())
    expected = []
    for name, doc_count, sampled_count, nested_count, route, *_ in fetch_sql_rows(
        data_dir, documents_sql.CLASSIFY_COLLECTIONS
    ):
        column_counts = [group[3] for group in catalog if group[0] == name]
        rows = tables_of(data_dir)[name]
        denormalize_stats = (
            (len(column_counts), sum(column_counts), doc_count, len(rows))
            if route == "nested" and rows and column_counts
            else [None] * 4
        )
        expected.append(
            (
                name,
                route,
                *((nested_count, sampled_count) if sampled_count else (None, None)),
                *denormalize_stats,
            )
        )
    assert_same_rows(exports.export_route_log(spark, data_dir), expected)


def test_export_simple_and_nested_routes(spark, data_dir):
    docs = dump_of(data_dir).documents
    audit_rows = export(docs["audit-log"], "simple")
    rental_rows = export(docs["rentals"], "nested")
    assert_same_rows(
        exports.export_simple_collection(spark, data_dir),
        project(audit_rows, exports.AUDIT_COLUMNS),
    )
    assert_same_rows(
        exports.export_nested_collection(spark, data_dir),
        project(rental_rows, exports.RENTAL_COLUMNS),
    )


def test_find_and_export(spark, data_dir):
    discovery_sql = f"FROM ({documents_sql.DISCOVER_COLLECTIONS}) WHERE has_nested_data AND collection_name ILIKE '%le%'"
    expected = [
        (name, *row)
        for name, *_ in fetch_sql_rows(data_dir, discovery_sql)
        for row in project(tables_of(data_dir)[name], exports.TELEMETRY_COLUMNS)
    ]
    assert expected
    assert_same_rows(exports.find_and_export_collections(spark, data_dir), expected)


def test_export_typed_nested(spark, data_dir):
    def fill_null_elements(value, key=None):
        if isinstance(value, dict):
            return {
                name: fill_null_elements(field_value, name)
                for name, field_value in value.items()
            }
        if key in ("tasks", "visits", "spares"):
            return [fill_null_elements(element or {}) for element in value]
        return value

    orders = pq.read_table(f"{data_dir}/work_orders.parquet").to_pylist()
    rows = export(
        [fill_null_elements(brute_force.as_document(order)) for order in orders],
        "nested",
    )
    assert_same_rows(
        exports.export_typed_nested(spark, data_dir),
        project(rows, exports.WORK_ORDER_COLUMNS),
    )


def test_export_changed_collections(spark, data_dir):
    merged_rows = fetch_sql_rows(data_dir, documents_sql.MERGE_DOCUMENT_CHANGES)
    changed_collections_sql = f"{documents_sql.WITH_LATEST_CHANGES} SELECT DISTINCT collection_name FROM latest"
    expected = []
    for (name,) in fetch_sql_rows(data_dir, changed_collections_sql):
        route = brute_force.route(dump_of(data_dir).documents[name])
        current_docs = [
            brute_force.parse(doc)
            for collection, _, _, doc in merged_rows
            if collection == name
        ]
        rows = export(current_docs, route)
        expected.append(
            (name, route, rows is not None, len(current_docs), *figures(rows))
        )
    assert_same_rows(exports.export_changed_collections(spark, data_dir), expected)


def test_export_and_query(spark, data_dir):
    tables = tables_of(data_dir)
    connection = connect_duckdb(data_dir)
    for name, columns in {
        "rentals": ("member_id", "kind", "amount"),
        "members": ("_id", "tier"),
    }.items():
        connection.register(
            name,
            pa.table(
                {
                    column: [row.get(column) for row in tables[name]]
                    for column in columns
                }
            ),
        )
    expected = connection.sql(r"""
        SELECT tier, kind, count(*), count(DISTINCT member_id), sum(try_cast(amount AS DECIMAL(14, 2)))
            FILTER (WHERE regexp_full_match(amount, '-?[0-9]{1,12}(\.[0-9]{1,2})?'))
        FROM rentals JOIN members ON member_id = _id WHERE kind <> '' GROUP BY ALL""")
    assert_same_rows(exports.export_and_query(spark, data_dir), expected.fetchall())


def test_profile_exported_collections(spark, data_dir):
    expected = []
    for name, rows in tables_of(data_dir).items():
        for column in set().union(*rows or []):
            values = [row.get(column) for row in rows]
            missing_counts = map(values.count, (None, "", "None"))
            expected.append(
                (name, column, len(values), *missing_counts, len(set(values) - {None}))
            )
    assert_same_rows(exports.profile_exported_collections(spark, data_dir), expected)


def test_export_and_relate_collections(spark, data_dir):
    assert_same_rows(
        exports.export_and_relate_collections(spark, data_dir), edges_of(data_dir)
    )


def test_collection_join_paths(spark, data_dir):
    edges = [
        (source, target)
        for source, _, target, _, kind, _ in edges_of(data_dir)
        if kind == "foreign_key"
    ]
    assert_same_rows(
        exports.collection_join_paths(spark, data_dir),
        brute_force.find_join_paths(edges),
    )


def test_stream_export_documents(spark, data_dir):
    layout = streams.ASSET_LAYOUT

    def is_in_layout(name):
        parts = brute_force.split_name(name)
        return (
            parts[2] in layout.groups.get(parts[0], ())
            if parts
            else name in layout.parent_columns
        )

    assets = dump_of(data_dir).cells["assets"]
    projected_assets = {
        seq: {name: cells[name] for name in filter(is_in_layout, cells)}
        for seq, cells in assets.items()
    }
    rows = brute_force.denormalize(projected_assets, layout.groups)
    expected = [(*lineage, *map(row.get, layout.columns)) for *lineage, row in rows]
    assert_same_rows(streams.stream_export_documents(spark, data_dir), expected)


def test_stream_field_catalog(spark, data_dir):
    upserts_sql = "SELECT DISTINCT change_id, collection_name, doc FROM store_changes WHERE op IN ('insert', 'replace')"
    dump_columns = {
        (name, column)
        for name, column, *_ in dump_of(data_dir).flattened_column_layout()
    }
    expected = [
        (
            name,
            column,
            change_count,
            first_change_id,
            (name, column) not in dump_columns,
        )
        for name, column, _, first_change_id, change_count in Dump(
            fetch_sql_rows(data_dir, upserts_sql)
        ).flattened_column_layout()
    ]
    assert_same_rows(streams.stream_field_catalog(spark, data_dir), expected)
