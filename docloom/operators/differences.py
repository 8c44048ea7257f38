"""Diff two versions of a table, treating each as a multiset of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from docloom.frames import aggregate, rename_columns_by_position, union_all
from docloom.functions.rendering import cell_text
from docloom.operators.columns import resolve_session
from docloom.session import bind_to_session


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows whose count changed, with ``columns`` as ``c0, c1, ...`` and the signed difference as ``gained``.

    Values are compared as strings with null-safe equality, and missing columns are treated as null. Both sides
    are counted in one aggregation, so duplicate rows are combined before the shuffle.
    """
    spark = resolve_session({"earlier": old_df, "later": new_df})
    positional_names = [f"c{position}" for position in range(len(columns))]

    def align_with_sign(df: DataFrame, sign: int) -> DataFrame:
        text_exprs = {
            field.name: cell_text(f"c{position}", field.dataType)
            for position, field in enumerate(df.schema)
        }
        aligned_exprs = [
            text_exprs.get(name, "CAST(NULL AS STRING)") for name in columns
        ]
        return (
            bind_to_session(rename_columns_by_position(df), spark)
            .selectExpr(*aligned_exprs, str(sign))
            .toDF(*positional_names, "sign")
        )

    combined_df = union_all([align_with_sign(old_df, -1), align_with_sign(new_df, 1)])
    return aggregate(combined_df, positional_names, "sum(sign) AS gained").filter(
        "gained != 0"
    )
