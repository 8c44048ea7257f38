"""Compare two export folders, for example to review a refreshed export before it replaces the current one."""

import logging

from pyspark.sql import DataFrame, SparkSession

from docloom.frames import rename_columns_by_position, create_local_df
from docloom.functions.names import TABLE_EXTENSION, unescape_name, make_names_unique
from docloom.operators.differences import diff_rows
from docloom.session import map_concurrently
from docloom.sinks.publish import publishing
from docloom.sources.folders import list_tables
from docloom.sources.storage import Storage
from docloom.sources.tables import READ_ERRORS, describe_error, read_table, table_path

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = """
    collection_name string, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint,
    columns_added string, columns_dropped string"""


def compare_folders(
    spark: SparkSession, old_dir: str, new_dir: str, report_folder: str
) -> DataFrame:
    """Return one row per table in either folder, summarizing its added and removed rows and columns.

    A missing table is treated as having no rows or columns, and an unreadable table gets null metrics. The report
    overwrites any existing one and contains the ``summary`` and each table's row-level diff under ``changes``. A diff's
    last column, ``gained``, is the change in the row's count, negative for removed rows. Neither input is modified.
    """
    old_paths, new_paths = (
        {file.name: file.path for file in list_tables(spark, root)}
        for root in (old_dir, new_dir)
    )
    empty_df = spark.range(0).drop("id")

    with publishing(Storage(spark), report_folder) as staging_path:

        def write_diff(name: str) -> tuple:
            old, new = (
                read_table(spark, paths[name]) if name in paths else empty_df
                for paths in (old_paths, new_paths)
            )
            columns = list(dict.fromkeys([*old.columns, *new.columns]))
            diff_df = diff_rows(old, new, columns).toDF(
                *make_names_unique([*columns, "gained"])
            )
            diff_df.write.parquet(path := f"{staging_path}/changes/{name}")
            written_df = rename_columns_by_position(
                read_table(spark, path, diff_df.schema)
            )
            rows_added = written_df.selectExpr(
                f"coalesce(sum(greatest(c{len(columns)}, 0)), 0)"
            ).first()[0]
            rows_before, rows_after = old.count(), new.count()
            return (
                *(
                    rows_before,
                    rows_after,
                    rows_added,
                    rows_before + rows_added - rows_after,
                ),
                ", ".join(sorted(set(new.columns) - set(old.columns))),
                ", ".join(sorted(set(old.columns) - set(new.columns))),
            )

        def compare_table(name: str) -> tuple:
            collection = unescape_name(name.removesuffix(TABLE_EXTENSION))
            try:
                return collection, *write_diff(name)
            except READ_ERRORS as error:
                logger.warning("%s can't be compared: %s", name, describe_error(error))
                return collection, *[None] * 6

        summary = create_local_df(
            spark,
            map_concurrently(spark, compare_table, sorted(old_paths | new_paths)),
            SUMMARY_SCHEMA,
        )
        summary.coalesce(1).write.parquet(table_path(staging_path, "summary"))
    return summary
