"""File and table discovery from folder listings."""

from pyspark.sql import DataFrame, SparkSession

from docloom.frames import create_local_df
from docloom.functions.names import TABLE_EXTENSION
from docloom.session import map_concurrently
from docloom.sources.storage import FileEntry, Storage

LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp_ntz"


def list_tables(spark: SparkSession, *folders: str) -> list[FileEntry]:
    """List non-hidden ``*.parquet`` files and folders non-recursively, deduplicated and sorted by folder and name.

    A table that is currently being replaced is listed at its previous version.
    """
    storage, entries_by_path = Storage(spark), {}
    for folder in folders:
        folder_entries = [*storage.entries(folder), *storage.half_replaced(folder)]
        entries_by_path |= {
            f"{folder.rstrip('/')}/{entry.name}": entry for entry in folder_entries
        }
    return [
        entry
        for _, entry in sorted(entries_by_path.items())
        if entry.name.endswith(TABLE_EXTENSION) and not entry.name.startswith(".")
    ]


def resolve_table_paths(spark: SparkSession, *paths: str) -> list[str]:
    """Return table paths, expanding each non-table path to all tables in that folder."""
    table_paths = []
    for path in paths:
        table_paths += (
            [path]
            if is_table(path)
            else [entry.path for entry in list_tables(spark, path)]
        )
    return table_paths


def is_table(path: str) -> bool:
    """Return whether a path has the Parquet table extension."""
    return path.rstrip("/").endswith(TABLE_EXTENSION)


def list_logs(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List ``*.log`` files non-recursively, sorted by name. Return an empty list if the folder doesn't exist."""
    return [
        entry
        for entry in Storage(spark).entries(folder)
        if entry.name.endswith(".log") and not entry.is_folder
    ]


def read_folder_listing(spark: SparkSession, *folders: str) -> DataFrame:
    """Return a non-recursive file listing with :data:`LISTING_SCHEMA`. A table folder counts as one file."""
    storage = Storage(spark)

    def build_listing_row(entry: FileEntry) -> tuple:
        return (
            entry.path,
            storage.size(entry.path) if entry.is_folder else entry.size_bytes,
            entry.modified_at,
        )

    entries_by_path = {
        entry.path: entry for folder in folders for entry in storage.entries(folder)
    }
    files = [
        entry
        for entry in entries_by_path.values()
        if not entry.is_folder or entry.name.endswith(TABLE_EXTENSION)
    ]
    return create_local_df(
        spark, map_concurrently(spark, build_listing_row, files), LISTING_SCHEMA
    )
