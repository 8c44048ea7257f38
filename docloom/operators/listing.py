"""Reports on a file listing of the working folder, with columns ``path``, ``size_bytes`` and ``modified_at``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from docloom.frames import aggregate
from docloom.functions.names import (
    extract_collection_name,
    extract_file_name,
    is_table_file,
    is_direct_child,
    extract_export_timestamp,
    derive_view_name,
)
from docloom.functions.sizes import BYTES_PER_KB, BYTES_PER_MB
from docloom.functions.sql_text import literal
from docloom.operators.joins import lookup_join
from docloom.operators.ordered import with_row_number


def filter_table_files(listing: DataFrame, *folders: str) -> DataFrame:
    """Return the exported table files directly under any of the folders, adding ``file_name``."""
    direct_children = listing.filter(
        " OR ".join(is_direct_child("path", folder) for folder in folders)
    )
    return direct_children.selectExpr(
        "*", f"{extract_file_name('path')} AS file_name"
    ).filter(is_table_file("file_name"))


def build_inventory(listing: DataFrame, folders: Mapping[str, str]) -> DataFrame:
    """List the table files in ``folders`` (keyed by label), numbered in path order, with parsed file name metadata."""
    label_cases = " ".join(
        f"WHEN {is_direct_child('path', folder)} THEN {literal(label)}"
        for label, folder in folders.items()
    )
    return with_row_number(
        filter_table_files(listing, *folders.values()), [], ["path"], "file_order"
    ).selectExpr(
        "path",
        f"CASE {label_cases} END AS folder",
        f"{extract_collection_name('file_name')} AS collection_name",
        f"{extract_export_timestamp('file_name', unstamped='Simple naming')} AS stamp",
        f"size_bytes / {BYTES_PER_MB} AS size_mb",
        "modified_at",
        "file_order",
    )


def assign_view_names(listing: DataFrame, folder: str) -> DataFrame:
    """Assign each table a SQL view name. On a case-insensitive collision, only the smallest path is registered."""
    files = filter_table_files(listing, folder).selectExpr(
        "path", f"{derive_view_name('file_name')} AS view_name"
    )
    files = files.selectExpr("*", "lower(view_name) AS folded")
    name_stats = aggregate(
        files, ["folded"], "count(*) AS files_with_name", "min(path) AS first_path"
    )
    return lookup_join(files, name_stats, ["folded"]).selectExpr(
        "path", "view_name", "files_with_name", "path = first_path AS registered"
    )


def reconcile(collections: DataFrame, listing: DataFrame, folder: str) -> DataFrame:
    """Classify each collection as processed, missing or extra, with its file count, total size and latest file."""
    files = filter_table_files(listing, folder).selectExpr(
        "*", f"{extract_collection_name('file_name')} AS collection_name"
    )
    expected = collections.select("collection_name")
    return aggregate(
        files.unionByName(expected, allowMissingColumns=True),
        ["collection_name"],
        "CASE count(path) WHEN 0 THEN 'missing' WHEN count(*) THEN 'extra' ELSE 'processed' END AS state",
        "count(path) AS files",
        "coalesce(sum(size_bytes), 0) AS total_bytes",
        "max(struct(modified_at, path)).path AS latest_path",
    )


def summarize_completion(
    collections: DataFrame, listing: DataFrame, folder: str, log_folder: str
) -> DataFrame:
    """Summarize export progress in one row. Extra collections count as processed, so the rate may exceed 100%."""
    logs = listing.filter(
        f"{is_direct_child('path', log_folder)} AND endswith(path, '.log')"
    )
    combined = reconcile(collections, listing, folder).unionByName(
        logs.selectExpr("size_bytes AS log_bytes"), allowMissingColumns=True
    )
    expected_count = "count_if(state != 'extra')"
    processed_count = "count_if(state != 'missing')"
    return combined.selectExpr(
        f"{expected_count} AS collections",
        "coalesce(sum(files), 0) AS files",
        f"{processed_count} AS processed",
        "count_if(state = 'missing') AS missing",
        "count_if(state = 'extra') AS extra",
        f"coalesce(sum(total_bytes), 0) / {BYTES_PER_MB} AS total_mb",
        f"try_divide(100 * {processed_count}, {expected_count}) AS completion_rate",
        "count(log_bytes) AS log_files",
        f"coalesce(sum(log_bytes), 0) / {BYTES_PER_KB} AS log_kb",
    )
