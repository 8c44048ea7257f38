"""Apply change data capture (CDC) events to a document dump.

Dump rows and changes are both converted to *versions* of a keyed document. Selecting the latest version is associative
and idempotent, so duplicates, arrival order and batch boundaries don't matter, and hot keys are partially aggregated
before the shuffle. Deletes are retained as tombstones so that an older change cannot restore a deleted document.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from docloom.frames import aggregate, broadcast_if_small
from docloom.functions.documents import read_key, read_keyed_cells
from docloom.functions.json_walk import MIXED_LIST, Tags

VERSIONS_SCHEMA = "collection_name string, doc_key string, dump_seq bigint, change_id bigint, changed_at timestamp_ntz, doc string"
VERSION_KEYS = ("collection_name", "doc_key")

NO_KEY = "no_key"

# A ``doc_seq`` that sorts after all dump documents, ordered by ``change_id``.
POST_DUMP_SEQ_EXPR = "shiftleft(1L, 62) | change_id"

# Aggregations that select the latest version per key. Any change supersedes the dump, and ``doc`` is null for a delete.
LATEST_VERSION_AGGS = (
    "max(dump_seq) AS dump_seq",
    "max(change_id) AS change_id",
    "max_by(changed_at, change_id) AS changed_at",
    "max_by(doc, struct(change_id, dump_seq)) AS doc",
)


def validate_dump(documents: DataFrame, tags: Tags = ()) -> DataFrame:
    """Add ``doc_key``, and set a rejection ``reason`` on rows that aren't objects with a string or integer ``_id``."""
    return documents.withColumn("_key", read_key("doc", tags)).selectExpr(
        "* EXCEPT (_key)",
        "_key.value AS doc_key",
        f"coalesce(_key.reason, if(_key.value IS NULL, '{NO_KEY}', NULL)) AS reason",
    )


def decode_dump(documents: DataFrame, flatten_expr: str, tags: Tags = ()) -> DataFrame:
    """Validate a dump and decode it into ``cells`` in one pass. Documents with a mixed list retain their key."""
    reason_expr = f"CASE WHEN _read.value.key IS NULL THEN '{NO_KEY}' WHEN _read.value.cells IS NULL THEN '{MIXED_LIST}' END"
    return documents.withColumn(
        "_read", read_keyed_cells("doc", expr(flatten_expr), tags)
    ).selectExpr(
        "* EXCEPT (_read)",
        "_read.value.key AS doc_key",
        f"coalesce(_read.reason, {reason_expr}) AS reason",
        "_read.value.mixed_list AS list_name",
        "_read.value.cells",
    )


def validate_changes(changes: DataFrame) -> DataFrame:
    """Set a rejection ``reason`` on changes that are neither a delete nor an insert or replace with a JSON object."""
    return changes.withColumn("_key", read_key("doc")).selectExpr(
        "* EXCEPT (_key)",
        "CASE WHEN op = 'delete' THEN NULL WHEN op IN ('insert', 'replace') THEN _key.reason ELSE 'unknown_op' END"
        " AS reason",
    )


def get_invalid_rows(validated_rows: DataFrame) -> DataFrame:
    """Return the dump or change rows that failed validation and should be quarantined."""
    return validated_rows.filter("reason IS NOT NULL")


def extract_dump_versions(validated_dump: DataFrame) -> DataFrame:
    """Project the valid dump rows to :data:`VERSIONS_SCHEMA`."""
    return validated_dump.filter("reason IS NULL").selectExpr(
        *VERSION_KEYS,
        "doc_seq AS dump_seq",
        "CAST(NULL AS BIGINT) AS change_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "doc",
    )


def extract_change_versions(validated_changes: DataFrame) -> DataFrame:
    """Project the valid changes to :data:`VERSIONS_SCHEMA`."""
    return validated_changes.filter("reason IS NULL").selectExpr(
        *VERSION_KEYS,
        "CAST(NULL AS BIGINT) AS dump_seq",
        "change_id",
        "changed_at",
        "if(op = 'delete', NULL, doc) AS doc",
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version for each key."""
    return aggregate(versions, VERSION_KEYS, *LATEST_VERSION_AGGS)


def deduplicate_dump(versions: DataFrame) -> DataFrame:
    """Deduplicate a stored dump to one version per key, shuffling document bodies only for duplicate keys."""
    key_cols = list(VERSION_KEYS)
    duplicate_keys = broadcast_if_small(
        versions.groupBy(key_cols).count().filter("count > 1").select(key_cols)
    )
    return versions.join(duplicate_keys, key_cols, "anti").unionByName(
        get_latest_versions(versions.join(duplicate_keys, key_cols, "semi"))
    )


def drop_superseded_rows(stored_rows: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """Drop rows whose key has a later ``doc_seq`` or is in ``changed_keys``. Aggregates keys only, not full rows."""
    key_cols = list(VERSION_KEYS)
    key_seqs = (
        stored_rows.select(*key_cols, "doc_seq")
        .dropna()
        .union(changed_keys.selectExpr(*key_cols, f"{2**63 - 1}L"))
    )
    latest_seqs = aggregate(
        key_seqs, key_cols, "max(doc_seq) AS last_seq", "count(*) AS versions"
    ).filter("versions > 1")
    with_latest_seq = stored_rows.join(
        broadcast_if_small(latest_seqs.drop("versions")), key_cols, "left"
    )
    return with_latest_seq.filter("doc_seq = coalesce(last_seq, doc_seq)").drop(
        "last_seq"
    )


def get_current_documents(latest_versions: DataFrame) -> DataFrame:
    """Return the non-deleted documents with their ``origin``.

    Documents from the dump keep their ``doc_seq``. Inserted documents sort after them, ordered by ``change_id``.
    """
    origin_expr = "CASE WHEN change_id IS NULL THEN 'dump' WHEN dump_seq IS NULL THEN 'inserted' ELSE 'replaced' END"
    return latest_versions.filter("doc IS NOT NULL").selectExpr(
        f"coalesce(dump_seq, {POST_DUMP_SEQ_EXPR}) AS doc_seq",
        *VERSION_KEYS,
        f"{origin_expr} AS origin",
        "doc",
    )
