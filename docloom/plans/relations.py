"""Key and relationship discovery across the meter readings and billing exports."""

from pyspark.sql import DataFrame, SparkSession

from docloom.jobs import relate
from docloom.operators import diagram, relationships, sketches
from docloom.plans.inputs import ANALYSED_TABLES
from docloom.session import new_scratch_path
from docloom.sources.tables import read_tables, table_path


def key_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column as a primary key, likely foreign key, reference field (by name) or regular field."""
    roles_df = relationships.classify_column_roles(
        read_tables(spark, data_dir, ANALYSED_TABLES)
    )
    return roles_df.drop("column_id", "column_order", "column_type", "non_null_count")


def discover_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys and common fields between tables, and save them as metadata and a diagram."""
    return diagram.edges(
        _analyse_relationships(
            spark, data_dir, new_scratch_path(spark, "relationships")
        )
    )


def relationships_both_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover relationships, checking foreign keys in both directions so none are missed due to table order."""
    return diagram.edges(
        _analyse_relationships(
            spark,
            data_dir,
            new_scratch_path(spark, "relationships"),
            both_directions=True,
        )
    )


def relationship_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count columns, keys and relationships per table and in total."""
    return diagram.summarize_relationships(
        _analyse_relationships(
            spark, data_dir, new_scratch_path(spark, "relationships")
        )
    )


def redraw_saved_diagram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis, then regenerate the diagram lines from its saved metadata alone."""
    output_dir = new_scratch_path(spark, "relationships")
    _analyse_relationships(spark, data_dir, output_dir)
    return relate.regenerate_diagram(spark, output_dir)


def quick_foreign_key_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first ten values of each candidate foreign key in the IDs of later tables."""
    return relationships.probe_foreign_keys(
        read_tables(spark, data_dir, ANALYSED_TABLES)
    )


def foreign_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate foreign key's coverage and orphaned row count against other tables' IDs."""
    return relationships.compute_key_coverage(
        read_tables(spark, data_dir, ANALYSED_TABLES)
    )


def orphaned_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphaned references of every foreign key, in either direction, so they can be repaired."""
    tables = read_tables(spark, data_dir, ANALYSED_TABLES)
    candidate_ids = relationships.collect_candidate_ids(
        relationships.classify_column_roles(tables)
    )
    edges = relationships.find_relationships(
        tables, candidate_ids, both_directions=True
    )
    return relationships.find_orphaned_references(tables, edges)


def common_field_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value overlap and join cardinality of each pair of same-named columns without running the join."""
    return relationships.compute_common_field_overlap(
        read_tables(spark, data_dir, ANALYSED_TABLES)
    )


def approx_column_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest join keys by finding string columns with similar value sets, regardless of column name."""
    return sketches.find_similar_columns(read_tables(spark, data_dir, ANALYSED_TABLES))


def _analyse_relationships(
    spark: SparkSession, data_dir: str, output_dir: str, both_directions: bool = False
) -> DataFrame:
    paths = [table_path(data_dir, name) for name in ANALYSED_TABLES]
    return relate.infer_file_relationships(
        spark, paths, output_dir, relate.Options(both_directions)
    )
