"""Flatten schemaless JSON documents into named string cells, and report rejected rows and overwritten values.

A ``documents`` DataFrame has the columns ``doc_seq``, ``collection_name`` and ``doc`` (JSON text). Decoding it
adds ``cells``, a map from column name to string value that preserves the document's field order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from docloom.frames import aggregate
from docloom.functions.documents import read_cells, read_child_cells, read_leaves
from docloom.functions.json_walk import Tags


def decode(
    documents: DataFrame, flatten_condition: str = "true", tags: Tags = ()
) -> DataFrame:
    """Decode each document into ``cells``, or set ``reason`` and ``list_name`` if it is invalid.

    ``flatten_condition`` is a SQL predicate. Where it is false, each top-level key produces one cell.
    """
    decoded_df = documents.withColumn(
        "_decoded", read_cells("doc", expr(flatten_condition), tags)
    )
    return decoded_df.selectExpr(
        "*", "_decoded.reason", "_decoded.list_name", "_decoded.value AS cells"
    ).drop("_decoded")


def accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the valid decoded rows, with ``cells`` in place of the raw JSON."""
    return decoded_df.filter("reason IS NULL").drop("doc", "reason", "list_name")


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their rejection reason and original text."""
    return decoded_df.filter("reason IS NOT NULL").select(
        "doc_seq", "collection_name", "reason", "list_name", "doc"
    )


def flatten_documents(documents: DataFrame, tags: Tags = ()) -> DataFrame:
    """Join nested keys with ``_`` and number the elements of lists of objects, as in ``gear_0_qty``."""
    return accepted(decode(documents, "true", tags))


def stringify_documents(documents: DataFrame, tags: Tags = ()) -> DataFrame:
    """Convert each top-level value to a string, serializing lists and objects as Python literals."""
    return accepted(decode(documents, "false", tags))


def cell_rows(documents: DataFrame) -> DataFrame:
    """Explode the ``cells`` map into one row per cell."""
    return documents.selectExpr(
        "* EXCEPT (cells)", "explode(cells) AS (column_name, cell)"
    )


def child_rows(documents: DataFrame, tags: Tags = ()) -> DataFrame:
    """Return one row per value, keyed by list and position so that nothing is overwritten or padded."""
    records = read_child_cells("doc", tags).getField("value")
    return documents.select("doc_seq", "collection_name", inline(records))


def name_collisions(documents: DataFrame, tags: Tags = ()) -> DataFrame:
    """Find column names that multiple paths in a document flatten to, with the first and the retained value.

    Only documents that have a collision are exploded and shuffled.
    """
    leaves_df = documents.withColumn(
        "leaves", read_leaves("doc", tags).getField("value")
    )
    collisions_df = leaves_df.filter(
        "size(array_distinct(leaves.column_name)) < size(leaves)"
    )
    return aggregate(
        collisions_df.selectExpr(
            "doc_seq", "collection_name", "posexplode(leaves) AS (place, leaf)"
        ),
        ["doc_seq", "collection_name", "leaf.column_name"],
        "CAST(count(*) AS INT) AS paths",
        "min_by(leaf.cell, place) AS first_cell",
        "max_by(leaf.cell, place) AS kept_cell",
    ).filter("paths > 1")
