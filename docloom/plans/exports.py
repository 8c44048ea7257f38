"""Queries that run an export into a new folder and return or analyse its output."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from docloom.frames import create_local_df, union_all
from docloom.functions.sql_text import literal
from docloom.functions.text import as_money
from docloom.jobs.discover import find_and_export
from docloom.jobs.export import export_collections, export_trial, parse_names
from docloom.jobs.export_run import build_results_df, summarize_run
from docloom.jobs.export_typed import export_typed
from docloom.jobs.folder_reports import audit_run
from docloom.jobs.refresh import refresh_exports
from docloom.jobs.relate import infer_export_relationships
from docloom.jobs.workbench import Workbench
from docloom.operators import diagram, graphs, logs, profile
from docloom.operators.collections import NESTED, SIMPLE
from docloom.plans import inputs
from docloom.sinks.export_folder import ExportFolder, ExportResult, raise_on_error
from docloom.sources.lines import read_log_files
from docloom.sources.tables import read_repartitioned, table_path

REQUESTED_COLLECTIONS = (
    " rentals, page layouts ,webhooks,reviews,Reviews,drafts,rentals,tmp_import"
)

AUDIT_COLUMNS = (
    "_id",
    "actor",
    "action",
    "logged_at",
    "ok",
    "took",
    "scopes",
    "detail",
)
RENTAL_COLUMNS = """
    _id member_id depot_id status created_at insured deposit address address_city address_geo_lat address_geo_lon
    gear charges tags channel asset_id qty rate note kind amount
""".split()
WORK_ORDER_COLUMNS = """
    _id account_id status opened_at urgent budget site_city site_geo_lat site_geo_lon tags tasks visits
    code hours spares sku qty visited_at note
""".split()
TELEMETRY_COLUMNS = (
    "_id",
    "assetId",
    "at",
    "engine_temp",
    "engine_on",
    "engine_leak",
    "track",
)
EVENT_COLUMNS = ("event_id", "ts", "user_id", "event_type", "value", "props_k")

# Pre-aggregate both sides by member before the join, so members with many rows don't cause skew.
CHARGES_BY_TIER = f"""
WITH charges AS (
    SELECT member_id, kind, count(*) AS charge_rows, sum({as_money("amount")}) AS amount
    FROM rentals WHERE kind != '' GROUP BY member_id, kind
), member_rows AS (
    SELECT _id AS member_id, tier, count(*) AS copies FROM members GROUP BY _id, tier
)
SELECT tier, kind,
       sum(charge_rows * copies) AS pair_count,
       count(*) AS members,
       CAST(sum(amount * copies) AS DECIMAL(38, 2)) AS total_amount
FROM charges JOIN member_rows USING (member_id)
GROUP BY tier, kind
"""

_TABLE_METRICS = ("rows_written", "columns_written", "filled_cells")


def export_all_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every listed collection using its detected route, and report each result."""
    _, results = _export_store(spark, data_dir)
    result_columns = ("collection_name", "route", "success", "documents", "quarantined")
    return build_results_df(spark, results).select(*result_columns, *_TABLE_METRICS)


def export_named_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a comma-separated list of collections and report each outcome, including unknown names and failures."""
    _, results = _export_store(spark, data_dir, parse_names(REQUESTED_COLLECTIONS))
    return build_results_df(spark, results).select(
        "collection_name", "outcome", "rows_written", "columns_written"
    )


def export_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first three collections and summarize the run."""
    results = raise_on_error(
        export_trial(
            inputs.load_store(spark, data_dir), inputs.create_export_folder(spark)
        )
    )
    return summarize_run(build_results_df(spark, results))


def export_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store, then reconcile each collection's run log entries with the output files."""
    folder, _ = _export_store(spark, data_dir)
    return audit_run(spark, folder.path, folder.log_folder)


def export_route_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store, then parse each collection's route, routing reason and denormalization stats from the log."""
    folder, _ = _export_store(spark, data_dir)
    return logs.collection_routes(read_log_files(spark, folder.log_folder)).drop(
        "log_id", "line_no"
    )


def export_changed_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current documents of the collections that changed since the dump."""
    folder = inputs.create_export_folder(spark)
    results = raise_on_error(
        refresh_exports(
            inputs.load_store(spark, data_dir), inputs.changes(spark, data_dir), folder
        )
    )
    return build_results_df(spark, results).select(
        "collection_name", "route", "success", "documents", *_TABLE_METRICS
    )


def export_simple_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the audit log via the simple route: one row per document, with any nested values stored as strings."""
    return _export_by_route(spark, data_dir, "audit-log", SIMPLE, AUDIT_COLUMNS)


def export_nested_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rentals via the nested route: one row per gear item and per charge."""
    return _export_by_route(spark, data_dir, "rentals", NESTED, RENTAL_COLUMNS)


def find_and_export_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nested collections that match a name search, and return their telemetry columns."""
    folder = inputs.create_export_folder(spark)
    results = find_and_export(
        inputs.load_store(spark, data_dir),
        folder,
        search_term="LE",
        filter_name="nested",
    )
    telemetry = union_all(
        folder.read(name, TELEMETRY_COLUMNS).selectExpr(
            f"{literal(name)} AS collection_name", "*"
        )
        for name in [result.collection_name for result in raise_on_error(results)]
        or [""]
    )
    return telemetry.withColumnsRenamed({"assetId": "asset_id", "at": "read_at"})


def export_typed_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the meter readings with every value in its canonical string format."""
    return _export_typed(spark, data_dir, "meter_readings", "_id")


def export_typed_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the work orders with their tasks, spares and visits exploded into rows."""
    return _export_typed(spark, data_dir, "work_orders", "_id", WORK_ORDER_COLUMNS)


def flatten_json_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the events with their JSON column flattened alongside the typed columns."""
    return _export_typed(
        spark, data_dir, "events", "event_id", EVENT_COLUMNS, json_columns=["props"]
    )


def vector_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the embeddings with each vector serialized losslessly as a single string."""
    return _export_typed(spark, data_dir, "embeddings", "vec_id")


def export_and_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rentals and members from raw documents, then sum the charges by tier in SQL."""
    required_columns = {
        "rentals": ("member_id", "kind", "amount"),
        "members": ("_id", "tier"),
    }
    folder, _ = _export_store(spark, data_dir, list(required_columns))
    workbench = Workbench(spark, folder.path)
    for name, columns in required_columns.items():
        workbench.expect(name, columns)
    return workbench.sql(CHARGES_BY_TIER)


def profile_exported_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store and profile every column, counting missing, empty and explicit null values separately."""
    folder, results = _export_store(spark, data_dir)
    metrics = ("row_count", "null_count", "empty_count", "none_count", "distinct_count")
    tables = folder.tables(results)
    profiles = (
        profile.profile_columns(tables)
        .select("table_name", "column_name", *metrics)
        .collect()
        if tables
        else []
    )
    metrics_schema = ", ".join(f"{name} bigint" for name in metrics)
    return create_local_df(
        spark, profiles, f"collection_name string, column_name string, {metrics_schema}"
    )


def export_and_relate_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store and infer the relationships between all exported tables."""
    return diagram.edges(infer_export_relationships(*_export_store(spark, data_dir)))


def collection_join_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest foreign key join paths between collections, with the join count and first hop of each."""
    return graphs.find_shortest_join_paths(
        diagram.foreign_keys(
            infer_export_relationships(*_export_store(spark, data_dir))
        )
    )


def _export_store(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> tuple[ExportFolder, list[ExportResult]]:
    folder = inputs.create_export_folder(spark)
    return folder, raise_on_error(
        export_collections(inputs.load_store(spark, data_dir), folder, names)
    )


def _export_by_route(
    spark: SparkSession, data_dir: str, name: str, route: str, columns: Sequence[str]
) -> DataFrame:
    folder = inputs.create_export_folder(spark)
    store = replace(inputs.load_store(spark, data_dir), names=[name])
    raise_on_error(export_collections(store, folder, routes={name: route}))
    return folder.read(name, columns)


def _export_typed(
    spark: SparkSession,
    data_dir: str,
    table: str,
    partition_key: str,
    columns: Sequence[str] | None = None,
    json_columns: Sequence[str] = (),
) -> DataFrame:
    folder = inputs.create_export_folder(spark)
    df = read_repartitioned(spark, table_path(data_dir, table), partition_key)
    raise_on_error([export_typed(df, folder, table, json_columns)])
    return folder.read(table, columns or df.columns)
