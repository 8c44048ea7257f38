"""Infer relationships between tables and save them as JSON metadata and a diagram."""

import json
import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from docloom.frames import create_local_df, collect_to_local_df
from docloom.functions.sql_text import literal
from docloom.operators.columns import Tables
from docloom.operators.diagram import METADATA_SCHEMA, build_diagram_lines
from docloom.operators.profile import profile_columns, sample_tables
from docloom.operators.relationships import (
    COMMON_FIELD,
    FOREIGN_KEY,
    collect_candidate_ids,
    find_relationships,
    with_key_roles,
)
from docloom.sinks.export_folder import ExportFolder, ExportResult
from docloom.sinks.publish import publish_text
from docloom.sources.storage import Storage
from docloom.sources.tables import (
    READ_ERRORS,
    index_by_table_name,
    describe_error,
    run_on_valid_tables,
)

logger = logging.getLogger(__name__)

METADATA_FILE = "relationships.json"
DIAGRAM_FILE = "diagram.mmd"


class Options(NamedTuple):
    """Whether foreign keys may also reference earlier tables, and an optional per-table row limit for profiling."""

    both_directions: bool = False
    sample_rows: int | None = None


def infer_file_relationships(
    spark: SparkSession, paths: Sequence[str], folder: str, options: Options = Options()
) -> DataFrame:
    """Infer relationships between the files, in order, and save them in ``folder``. Unreadable files are skipped."""
    paths_by_table = index_by_table_name(paths)
    return run_on_valid_tables(
        spark,
        paths_by_table,
        lambda tables: relate(spark, tables, paths_by_table, folder, options),
    )


def infer_export_relationships(
    exports: ExportFolder, results: Sequence[ExportResult]
) -> DataFrame:
    """Infer relationships between exported tables and save them in the export's metadata folder."""
    tables = exports.tables(results)
    return relate(
        exports.spark,
        tables,
        {name: exports.table_path(name) for name in tables},
        exports.metadata_folder,
    )


def relate(
    spark: SparkSession,
    tables: Tables,
    paths: Mapping[str, str],
    folder: str,
    options: Options = Options(),
) -> DataFrame:
    """Profile tables, infer relationships and return the metadata. Overwrites the metadata and diagram in ``folder``."""
    column_profiles, relationships = [], []
    if tables:
        tables_to_profile = (
            tables
            if options.sample_rows is None
            else sample_tables(tables, options.sample_rows)
        )
        key_roles_df = collect_to_local_df(
            with_key_roles(profile_columns(tables_to_profile))
        )
        column_profiles = sorted(
            key_roles_df.collect(), key=lambda column: column.column_id
        )
        relationships = find_relationships(
            tables, collect_candidate_ids(key_roles_df), options.both_directions
        )
    type_counts = Counter(
        relationship.relationship_type for relationship in relationships
    )
    metadata = {
        "tables": {
            name: _table(
                name, paths[name], [c for c in column_profiles if c.table_name == name]
            )
            for name in tables
        },
        "relationships": [relationship._asdict() for relationship in relationships],
        "summary": {
            "total_tables": len(tables),
            "total_relationships": len(relationships),
            "foreign_key_relationships": type_counts[FOREIGN_KEY],
            "common_field_relationships": type_counts[COMMON_FIELD],
        },
        "generated_at": f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S}",
        "selected_files": list(tables),
    }
    metadata_json = json.dumps(metadata, indent=2)
    publish_text(Storage(spark), f"{folder}/{METADATA_FILE}", metadata_json)
    metadata_df = _parse_metadata(spark, metadata_json)
    _write_diagram(metadata_df, folder)
    return metadata_df


def load_metadata(spark: SparkSession, folder: str) -> DataFrame | None:
    """Load the saved metadata as a single row. Log a warning and return ``None`` if it is missing or malformed."""
    try:
        metadata_df = _parse_metadata(
            spark, Storage(spark).read_text(f"{folder}/{METADATA_FILE}")
        )
    except (*READ_ERRORS, UnicodeDecodeError) as error:
        logger.warning(
            "No relationship metadata in %s: %s", folder, describe_error(error)
        )
        return None
    if metadata_df.isEmpty():
        logger.warning("No relationship metadata in %s: the file is broken", folder)
        return None
    return metadata_df


def regenerate_diagram(spark: SparkSession, folder: str) -> DataFrame | None:
    """Regenerate the diagram from the saved metadata alone and return its lines, or ``None`` without metadata."""
    metadata_df = load_metadata(spark, folder)
    return None if metadata_df is None else _write_diagram(metadata_df, folder)


def _table(name: str, path: str, column_profiles: Sequence[Row]) -> dict:
    column_metadata = [
        {
            "name": column.column_name,
            "type": column.column_type,
            **{
                role: column[role]
                for role in ("is_primary_key", "is_foreign_key", "is_reference_field")
            },
            "unique_values": column.distinct_count,
            "null_count": column.null_count,
        }
        for column in column_profiles
    ]
    return {
        "name": name,
        "file_path": path,
        "row_count": column_profiles[0].row_count,
        "columns": column_metadata,
    }


def _parse_metadata(spark: SparkSession, metadata_json: str) -> DataFrame:
    """Parse metadata JSON into a single-row DataFrame, or an empty one if the metadata is invalid."""
    parsed_df = create_local_df(spark, [(metadata_json,)], "text string").selectExpr(
        f"from_json(text, {literal(METADATA_SCHEMA)}) AS saved"
    )
    return parsed_df.select("saved.*").filter(
        "tables IS NOT NULL AND relationships IS NOT NULL"
    )


def _write_diagram(metadata_df: DataFrame, folder: str) -> DataFrame:
    lines_df = build_diagram_lines(metadata_df)
    diagram_text = "".join(f"{line}\n" for _, line in sorted(lines_df.collect()))
    publish_text(
        Storage(metadata_df.sparkSession), f"{folder}/{DIAGRAM_FILE}", diagram_text
    )
    return lines_df
