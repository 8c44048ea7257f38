"""Export collections of nested documents to flat Parquet tables on Spark, and analyse those tables."""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from docloom.functions.json_walk import BASIC_TAGS, CANONICAL_TAGS
from docloom.jobs import (
    discover,
    explore,
    export,
    export_typed,
    folder_reports,
    refresh,
    relate,
    run_logs,
)
from docloom.jobs.compare import compare_folders
from docloom.jobs.convert import convert_tables
from docloom.jobs.export_run import build_results_df, summarize_run
from docloom.jobs.workbench import QueryError, Workbench
from docloom.operators import (
    denormalize,
    diagram,
    flatten,
    graphs,
    listing,
    logs,
    search,
)
from docloom.operators.changes import get_current_documents
from docloom.operators.collections import FILTERS, field_kinds
from docloom.operators.layout import Layout, column_layout, group_catalog
from docloom.session import build_session
from docloom.sinks.export_folder import ExportFolder, ExportResult
from docloom.sinks.publish import publish_table
from docloom.sources.folders import read_folder_listing, is_table, resolve_table_paths
from docloom.sources.lines import LOG_LINES_SCHEMA, read_log_files
from docloom.sources.stores import (
    CHANGES_SCHEMA,
    DOCUMENTS_SCHEMA,
    DocumentStore,
    JsonLinesDump,
    LiveStore,
    read_parquet_dump,
)
from docloom.sources.tables import read_table
from docloom.streaming import documents as document_streams
from docloom.streaming import logs as log_streams
from docloom.streaming.runner import Stream

DEFAULT_SHOW_ROWS = 100

DOCUMENT_REPORTS = {
    "kinds": field_kinds,
    "rejected": lambda documents, tags: flatten.rejected(
        flatten.decode(documents, tags=tags)
    ),
    "collisions": flatten.name_collisions,
    "child-rows": flatten.child_rows,
}

CELL_REPORTS = {
    "cells": flatten.cell_rows,
    "layout": column_layout,
    "groups": group_catalog,
    "fanout": denormalize.fanout,
    "overwrites": denormalize.overwritten_parent_values,
}

LOG_REPORTS = {
    "counts": logs.tail_counts,
    "tail": lambda lines: logs.classify_tail(lines).orderBy("log_id", "line_no"),
    "records": logs.log_records,
    "attempts": logs.collection_attempts,
    "routes": logs.collection_routes,
    "health": lambda lines: logs.summarize_collection_health(
        logs.collection_attempts(lines)
    ),
}

# A command returns a report, the results of an export, or nothing.
CommandResult = DataFrame | list[ExportResult] | None
Command = Callable[[SparkSession, Namespace], CommandResult]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit code is 1 if it couldn't be carried out or a collection wasn't exported."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s - %(levelname)s - %(message)s")
    logging.getLogger("docloom").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        outcome = args.command(spark, args)
    except (QueryError, ValueError) as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(outcome, list):
        results = build_results_df(spark, outcome)
        _show_report(results.drop("place"), args)
        summarize_run(results).show(truncate=False)
        return int(not all(result.success for result in outcome))
    if outcome is not None:
        _show_report(outcome, args)
    return 0


def _show_report(report: DataFrame, args: Namespace) -> None:
    (publish_table(report, args.save) if args.save else report).show(
        args.rows, truncate=False
    )


def _create_store(spark: SparkSession, args: Namespace) -> DocumentStore:
    if args.dump:
        return read_parquet_dump(spark, args.dump, args.listed)
    tags = CANONICAL_TAGS if args.canonical else BASIC_TAGS
    return (
        JsonLinesDump(spark, args.json_lines, tags)
        if args.json_lines
        else LiveStore(spark, *args.live, tags=tags)
    )


def _discover(spark: SparkSession, args: Namespace) -> CommandResult:
    """List the store's collections with their size, fields and nesting."""
    return discover.find_collections(
        _create_store(spark, args), args.search, args.filter
    )


def _inspect(spark: SparkSession, args: Namespace) -> CommandResult:
    """Show what an export would make of the store's documents, and what it would reject or lose."""
    store = _create_store(spark, args)
    names = export.parse_names(args.names) if args.names else store.collection_names()
    documents = store.spread(store.documents(names))
    if args.report in DOCUMENT_REPORTS:
        return DOCUMENT_REPORTS[args.report](documents, store.tags)
    return CELL_REPORTS[args.report](flatten.flatten_documents(documents, store.tags))


def _export(spark: SparkSession, args: Namespace) -> CommandResult:
    """Export all collections, the named ones, the first three, or those that a search and filter find."""
    store = _create_store(spark, args)
    folder = ExportFolder(spark, args.folder)
    if args.trial:
        return export.export_trial(store, folder)
    names = export.parse_names(args.names) if args.names else None
    if args.search or args.filter != "all":
        found = [
            row.collection_name
            for row in discover.find_collections(
                store, args.search, args.filter
            ).collect()
        ]
        names = [name for name in found if names is None or name in names]
    return export.export_collections(store, folder, names, resume=args.resume)


def _export_table(spark: SparkSession, args: Namespace) -> CommandResult:
    """Export a typed Parquet table."""
    rows = read_table(spark, args.table)
    return [
        export_typed.export_typed(
            rows, ExportFolder(spark, args.folder), args.name, args.json_column
        )
    ]


def _refresh(spark: SparkSession, args: Namespace) -> CommandResult:
    """Export anew the collections that changed since the dump."""
    changes = read_table(spark, args.changes, CHANGES_SCHEMA)
    return refresh.refresh_exports(
        _create_store(spark, args), changes, ExportFolder(spark, args.folder)
    )


def _merge(spark: SparkSession, args: Namespace) -> CommandResult:
    """Keep a table of current documents: load a dump into it, merge changes into it, or both."""
    table = refresh.get_document_table(spark, f"{args.folder}/table")
    quarantine = f"{args.folder}/quarantine"
    if args.dump:
        refresh.load_dump(
            table,
            read_table(spark, args.dump, DOCUMENTS_SCHEMA),
            f"{quarantine}/documents",
        )
    if args.changes:
        refresh.merge_changes(
            table,
            read_table(spark, args.changes, CHANGES_SCHEMA),
            f"{quarantine}/changes",
        )
    return get_current_documents(table.read())


def _status(spark: SparkSession, args: Namespace) -> CommandResult:
    """Compare an export folder with the store's collections."""
    return folder_reports.folder_status(
        spark, args.folder, _create_store(spark, args).collection_names()
    )


def _files(spark: SparkSession, args: Namespace) -> CommandResult:
    """List the tables of one or more folders with their collection, export time and size."""
    files = listing.build_inventory(
        read_folder_listing(spark, *args.folders),
        {folder: folder for folder in args.folders},
    )
    return files.orderBy("file_order")


def _verify(spark: SparkSession, args: Namespace) -> CommandResult:
    """Check that every file of an export folder is readable and all strings."""
    return folder_reports.verify_folder(spark, args.folder)


def _audit(spark: SparkSession, args: Namespace) -> CommandResult:
    """Set what the run logs say of each collection against its table."""
    return folder_reports.audit_run(
        spark, args.folder, ExportFolder(spark, args.folder).log_folder
    )


def _explore(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write a report on Parquet tables: previews, types, column details, statistics, top values and matches."""
    paths = resolve_table_paths(spark, *args.tables)
    if args.search is None:
        return explore.explore(spark, paths, args.report)
    return explore.explore_and_search(
        spark, paths, args.report, explore.Search(args.search, args.column)
    )


def _search(spark: SparkSession, args: Namespace) -> CommandResult:
    """Find the rows of a table in which any text column matches a regular expression."""
    table = read_table(spark, args.table)
    found = search.search_rows(table, args.pattern, args.column)
    print(f"{found.count():,} rows of {table.count():,} match.")
    return found


def _compare(spark: SparkSession, args: Namespace) -> CommandResult:
    """Show which rows and columns each table has gained and lost from one export folder to another."""
    return compare_folders(spark, args.earlier, args.later, args.report)


def _convert(spark: SparkSession, args: Namespace) -> CommandResult:
    """Give all-string tables the types that their values have, and quarantine the cells that don't fit."""
    return convert_tables(spark, resolve_table_paths(spark, *args.tables), args.target)


def _relate(spark: SparkSession, args: Namespace) -> CommandResult:
    """Find the relationships between tables and save them as metadata and a diagram."""
    options = relate.Options(args.both_directions, args.sample_rows)
    return diagram.edges(
        relate.infer_file_relationships(
            spark, resolve_table_paths(spark, *args.tables), args.metadata, options
        )
    )


def _diagram(spark: SparkSession, args: Namespace) -> CommandResult:
    """Show saved relationship metadata as a diagram, a summary or join paths."""
    metadata = relate.load_metadata(spark, args.metadata)
    if metadata is None:
        raise ValueError(f"There is no relationship metadata in {args.metadata}.")
    if args.view == "summary":
        return diagram.summarize_relationships(metadata)
    if args.view == "paths":
        return graphs.find_shortest_join_paths(diagram.foreign_keys(metadata))
    return relate.regenerate_diagram(spark, args.metadata)


def _sql(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run Spark SQL over the tables of an export folder."""
    workbench = Workbench(spark, args.folder)
    text = args.text or workbench.first_rows_sql()
    targets = {
        file_format: path
        for file_format in ("csv", "parquet")
        if (path := getattr(args, file_format))
    }
    for file_format, path in targets.items():
        workbench.deliver(text, path, file_format)
    if not targets:
        with workbench.explaining_errors():
            _show_report(workbench.sql(text), args)
    return None


def _logs(spark: SparkSession, args: Namespace) -> CommandResult:
    """Report on a folder of run logs, or on a Parquet table of their lines."""
    if args.report == "files":
        return run_logs.log_files(spark, args.source).orderBy("file_name")
    lines = (
        read_table(spark, args.source, LOG_LINES_SCHEMA)
        if is_table(args.source)
        else read_log_files(spark, args.source)
    )
    return LOG_REPORTS[args.report](lines)


def _ship_logs(spark: SparkSession, args: Namespace) -> CommandResult:
    """Hand the new lines of a folder of run logs to the log streams."""
    return run_logs.ship_logs(spark, args.source, args.inbox)


def _stream(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a streaming job on a folder of arriving Parquet files."""
    stream = Stream(spark, args.source, args.folder, args.every, args.files_per_batch)
    if args.job == "export":
        if not (args.collection and args.layout):
            raise ValueError("The export stream needs --collection and --layout.")
        layout = Layout(**json.loads(args.layout))
        document_streams.start_export(
            stream, args.collection, layout
        ).awaitTermination()
        return document_streams.read_exported_rows(stream, layout)
    if args.job == "fields":
        if not args.dump:
            raise ValueError("The fields stream needs --dump.")
        document_streams.start_field_catalog(
            stream, read_table(spark, args.dump, DOCUMENTS_SCHEMA)
        ).awaitTermination()
        return document_streams.field_catalog(stream)
    start, result = {
        "changes": (
            document_streams.start_applying_changes,
            document_streams.latest_changes,
        ),
        "log-classes": (log_streams.start_class_counts, log_streams.class_counts),
        "progress": (log_streams.start_progress, log_streams.progress),
    }[args.job]
    start(stream).awaitTermination()
    return result(stream)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="docloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Command, *shared: ArgumentParser) -> Callable:
        name = run.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        own.set_defaults(command=run)
        own.add_argument(
            "--rows",
            type=int,
            default=DEFAULT_SHOW_ROWS,
            help="how many rows of the report to print",
        )
        own.add_argument(
            "--save", metavar="PATH", help="also write the whole report as Parquet"
        )
        return own.add_argument

    store, folder, choice, tables = (ArgumentParser(add_help=False) for _ in range(4))
    source = store.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--dump",
        metavar="PATH",
        help="Parquet table with doc_seq, collection_name and doc",
    )
    source.add_argument(
        "--json-lines",
        metavar="FOLDER",
        help="one subfolder of JSON-lines files per collection",
    )
    source.add_argument(
        "--live",
        nargs=2,
        metavar=("ADDRESS", "DATABASE"),
        help="a running document store",
    )
    store.add_argument(
        "--listed",
        metavar="PATH",
        help="with --dump: Parquet table that lists the collections",
    )
    store.add_argument(
        "--canonical",
        action="store_true",
        help="integers, doubles and bytes carry type tags too",
    )
    folder.add_argument("folder", help="the export folder")
    choice.add_argument(
        "--search", default="", help="text that a collection's name must contain"
    )
    choice.add_argument("--filter", choices=FILTERS, default="all")
    tables.add_argument(
        "tables", nargs="+", help="Parquet tables, or folders of them, in order"
    )

    command(_discover, store, choice)

    option = command(_inspect, store)
    option("report", choices=[*DOCUMENT_REPORTS, *CELL_REPORTS])
    option("--names", help="comma-separated collections; all by default")

    option = command(_export, store, folder, choice)
    option("--names", help="comma-separated collections")
    option("--trial", action="store_true", help="only the first three collections")
    option(
        "--resume", action="store_true", help="keep the tables that are already whole"
    )

    option = command(_export_table, folder)
    option("table", help="the typed Parquet table")
    option("name", help="the collection's name")
    option(
        "--json-column",
        action="append",
        default=[],
        help="a column of JSON objects to flatten",
    )

    command(_refresh, store, folder)(
        "--changes", required=True, metavar="PATH", help="Parquet table of changes"
    )

    option = command(_merge)
    option("folder", help="where the table and its quarantine are kept")
    option("--dump", metavar="PATH")
    option("--changes", metavar="PATH")

    command(_status, store, folder)
    command(_files)("folders", nargs="+")
    command(_verify, folder)
    command(_audit, folder)

    option = command(_compare)
    option("earlier", help="an export folder")
    option("later", help="its successor")
    option(
        "--report",
        required=True,
        metavar="FOLDER",
        help="where to write the added and removed rows",
    )

    command(_convert, tables)(
        "--target",
        required=True,
        metavar="FOLDER",
        help="where to write the typed tables",
    )

    option = command(_explore, tables)
    option(
        "--report", required=True, metavar="FOLDER", help="where to write the report"
    )
    option(
        "--search",
        metavar="PATTERN",
        help="also deliver and count the rows that match a regular expression",
    )
    option("--column", action="append", help="a column to search; all by default")

    option = command(_search)
    option("table")
    option("pattern")
    option(
        "--column", action="append", help="a column to show and search; all by default"
    )

    option = command(_relate, tables)
    option(
        "--metadata",
        required=True,
        metavar="FOLDER",
        help="where to save the metadata and the diagram",
    )
    option(
        "--both-directions",
        action="store_true",
        help="also look for keys from later to earlier tables",
    )
    option("--sample-rows", type=int, help="profile only this many rows of each table")

    option = command(_diagram)
    option("metadata", help="the folder with the saved metadata")
    option("--view", choices=("lines", "summary", "paths"), default="lines")

    option = command(_sql, folder)
    option("text", nargs="?", help="the query; some rows of the first table by default")
    option("--csv", metavar="PATH", help="write the result as CSV")
    option("--parquet", metavar="PATH", help="write the result as Parquet")

    option = command(_logs)
    option("source")
    option("--report", choices=[*LOG_REPORTS, "files"], default="counts")

    option = command(_ship_logs)
    option("source", help="the folder of text logs")
    option("inbox", help="the folder that the log streams read")

    option = command(_stream)
    option("job", choices=("export", "changes", "fields", "log-classes", "progress"))
    option("source", help="the folder in which files arrive")
    option("folder", help="where the job keeps its checkpoint and table")
    option(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running; by default stop once caught up",
    )
    option("--files-per-batch", type=int)
    option("--collection", help="for export: the collection")
    option(
        "--layout",
        help='for export: JSON such as {"parent_columns": ["_id"], "groups": {"photos": ["file"]}}',
    )
    option("--dump", metavar="PATH", help="for fields: the dump to compare with")
    return parser
