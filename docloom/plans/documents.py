"""Queries that profile the dumped documents and show the output of each export step."""

from pyspark.sql import DataFrame, SparkSession

from docloom.frames import union_all
from docloom.functions.sql_text import literal
from docloom.jobs import refresh
from docloom.jobs.discover import discover
from docloom.operators import changes, collections, denormalize, flatten, layout
from docloom.plans import inputs
from docloom.session import new_scratch_path
from docloom.sinks.publish import publish_table

NAME_SEARCHES = ("", "T")


def discover_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listed collection's document count, and the fields and nesting of its first document."""
    return discover(inputs.load_store(spark, data_dir)).drop("error")


def filter_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collections that match each combination of search term and nesting or size filter."""
    profiles = discover(inputs.load_store(spark, data_dir))
    return union_all(
        profiles.filter(collections.build_filter_condition(term, name)).selectExpr(
            f"{literal(term)} AS search_term",
            f"{literal(name)} AS filter_name",
            "collection_name",
            "document_count",
        )
        for term in NAME_SEARCHES
        for name in collections.FILTERS
    )


def classify_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each listed collection's export route from its first 100 documents and from a full scan."""
    return collections.classify_collections(
        inputs.collections(spark, data_dir), inputs.documents(spark, data_dir)
    )


def field_kind_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each top-level field by JSON type, to reveal optional fields and mixed types."""
    return collections.field_kinds(inputs.documents(spark, data_dir))


def stringify_top_level_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every document's top-level fields to string cells, as the simple route does."""
    return flatten.cell_rows(
        flatten.stringify_documents(inputs.documents(spark, data_dir))
    )


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every document and return one row per cell."""
    return flatten.cell_rows(_load_flattened_documents(spark, data_dir))


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine documents that can't be parsed or flattened, with their raw text, and return the reasons."""
    rejected = flatten.rejected(flatten.decode(inputs.documents(spark, data_dir)))
    return publish_table(
        rejected, f"{new_scratch_path(spark, 'rejected')}/quarantine"
    ).drop("doc")


def flatten_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values dropped because two paths in a document flatten to the same column name."""
    return flatten.name_collisions(inputs.documents(spark, data_dir))


def child_rows_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parent and child cells with their array positions, as a lossless alternative to denormalization."""
    return flatten.child_rows(inputs.documents(spark, data_dir))


def flattened_column_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each collection's flattened columns in first-seen order."""
    return layout.column_layout(_load_flattened_documents(spark, data_dir))


def numbered_group_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each collection's repeating groups, which denormalization explodes into rows."""
    return layout.group_catalog(_load_flattened_documents(spark, data_dir))


def denormalize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize all collections and return the cells of the resulting rows."""
    return denormalize.denormalized_cells(_load_flattened_documents(spark, data_dir))


def denormalize_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each collection's row fan-out from denormalization, to size an export before running it."""
    return denormalize.fanout(_load_flattened_documents(spark, data_dir))


def overwritten_parent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent values, such as IDs, that denormalization overwrites with a child value or padding."""
    return denormalize.overwritten_parent_values(
        _load_flattened_documents(spark, data_dir)
    )


def merge_document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into a table, merge in later changes, and return the current documents."""
    scratch_dir = new_scratch_path(spark, "documents")
    table = refresh.get_document_table(spark, f"{scratch_dir}/table")
    refresh.load_dump(
        table, inputs.documents(spark, data_dir), f"{scratch_dir}/quarantined_documents"
    )
    refresh.merge_changes(
        table, inputs.changes(spark, data_dir), f"{scratch_dir}/quarantined_changes"
    )
    return changes.get_current_documents(table.read()).drop("doc_seq")


def _load_flattened_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.flatten_documents(inputs.documents(spark, data_dir))
