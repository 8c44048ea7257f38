"""Document store sources that list collections and read their schemaless documents."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from docloom.frames import create_local_df, union_all
from docloom.functions.json_walk import BASIC_TAGS, Tags
from docloom.functions.sql_text import is_in, literal
from docloom.session import map_concurrently
from docloom.sources.lines import read_first_lines, read_lines
from docloom.sources.storage import FileEntry, Storage
from docloom.sources.tables import (
    READ_ERRORS,
    describe_error,
    estimate_cpu_bound_partitions,
    read_table,
)

COLLECTIONS_SCHEMA = "collection_name string, list_order int"
DOCUMENTS_SCHEMA = "doc_seq bigint, collection_name string, doc string"
CHANGES_SCHEMA = "change_id bigint, changed_at timestamp_ntz, collection_name string, doc_key string, op string, doc string"


class DocumentStore(ABC):
    """A source of collections. ``tags`` are the JSON type tags that wrap its IDs, timestamps and numbers."""

    spark: SparkSession
    tags: Tags

    @abstractmethod
    def collection_names(self) -> list[str]:
        """Return the collection names in the store's native order."""

    @abstractmethod
    def documents(self, names: Sequence[str]) -> DataFrame:
        """Read the named collections with :data:`DOCUMENTS_SCHEMA`. ``doc_seq`` gives the order within each one."""

    def heads(self, names: Sequence[str], limit: int) -> DataFrame | None:
        """Read up to ``limit`` leading documents per collection, or return ``None`` if the store has no fast path."""
        return None

    def spread(self, documents_df: DataFrame) -> DataFrame:
        """Repartition the store's documents, if needed, for a full decode."""
        return documents_df


@dataclass
class DataFrameStore(DocumentStore):
    """A store backed by a DataFrame. Set ``tasks`` to repartition a small input into that many partitions."""

    frame: DataFrame
    names: Sequence[str]
    tags: Tags = ()
    tasks: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.frame.sparkSession

    def collection_names(self) -> list[str]:
        return list(self.names)

    def documents(self, names: Sequence[str]) -> DataFrame:
        return self.frame.select("doc_seq", "collection_name", "doc").filter(
            is_in("collection_name", names)
        )

    def spread(self, documents_df: DataFrame) -> DataFrame:
        return (
            documents_df.repartitionByRange(self.tasks, "collection_name", "doc_seq")
            if self.tasks
            else documents_df
        )


def read_parquet_dump(
    spark: SparkSession, documents_path: str, collections_path: str | None = None
) -> DataFrameStore:
    """Read a dump of all collections from one Parquet table, with an optional table that lists the collections."""
    documents_df = read_table(spark, documents_path, DOCUMENTS_SCHEMA)
    if collections_path is None:
        collections_df = documents_df.selectExpr(
            "0 AS list_order", "collection_name"
        ).distinct()
    else:
        collections_df = read_table(spark, collections_path, COLLECTIONS_SCHEMA).select(
            "list_order", "collection_name"
        )
    names = [name for _, name in sorted(collections_df.collect())]
    return DataFrameStore(
        documents_df, names, tasks=estimate_cpu_bound_partitions(spark, documents_path)
    )


@dataclass
class JsonLinesDump(DocumentStore):
    """A dump with one subfolder per collection, holding text files with one document per line."""

    spark: SparkSession
    folder: str
    tags: Tags = BASIC_TAGS

    def collection_names(self) -> list[str]:
        return [entry.name for entry in self._visible(self.folder) if entry.is_folder]

    def documents(self, names: Sequence[str]) -> DataFrame:
        return _union_collections(self.spark, names, self._lines)

    def heads(self, names: Sequence[str], limit: int) -> DataFrame:
        return _union_collections(
            self.spark, names, lambda name: self._first_lines(name, limit)
        )

    def _lines(self, name: str) -> DataFrame:
        return read_lines(self.spark, f"{self.folder}/{name}").select(
            "line_seq", "line"
        )

    def _first_lines(self, name: str, limit: int) -> DataFrame:
        file_paths = [
            entry.path
            for entry in self._visible(f"{self.folder}/{name}")
            if not entry.is_folder
        ]
        return (
            read_first_lines(self.spark, file_paths[0], limit)
            if file_paths
            else self._lines(name)
        )

    def _visible(self, folder: str) -> list[FileEntry]:
        return [
            entry
            for entry in Storage(self.spark).entries(folder)
            if not entry.name.startswith((".", "_"))
        ]


@dataclass
class LiveStore(DocumentStore):
    """A running document store, read in parallel through its Spark connector, which must be on the classpath.

    Each document is read as a single JSON string, so no schema is inferred. If ``names`` is not set, listing
    the collections requires the ``pymongo`` package.
    """

    spark: SparkSession
    address: str = field(repr=False)
    database: str
    names: Sequence[str] | None = None
    connector: str = "mongodb"
    tags: Tags = BASIC_TAGS

    def collection_names(self) -> list[str]:
        if self.names is not None:
            return list(self.names)
        try:
            import pymongo
        except ImportError as error:
            raise ValueError(
                "Install pymongo to list a live store's collections, or name them."
            ) from error
        with pymongo.MongoClient(self.address) as client:
            return client[self.database].list_collection_names()

    def documents(self, names: Sequence[str]) -> DataFrame:
        return _union_collections(
            self.spark, names, lambda name: _add_sequence_numbers(self.scan(name))
        )

    def heads(self, names: Sequence[str], limit: int) -> DataFrame:
        return _union_collections(
            self.spark,
            names,
            lambda name: _add_sequence_numbers(self.scan(name, limit)),
        )

    def scan(self, collection: str, limit: int | None = None) -> DataFrame:
        """Read a collection, or its first ``limit`` documents, into a single ``doc`` column."""
        stages = [{"$limit": limit}] if limit else []
        options = {
            "connection.uri": self.address,
            "database": self.database,
            "collection": collection,
            "aggregation.pipeline": json.dumps(
                [*stages, {"$project": {"doc": "$$ROOT"}}]
            ),
        }
        if limit:
            options["partitioner"] = (
                "com.mongodb.spark.sql.connector.read.partitioner.SinglePartitionPartitioner"
            )
        return (
            self.spark.read.format(self.connector)
            .schema("doc string")
            .options(**options)
            .load()
        )


def run_with_failure_isolation(
    process_fn: Callable[[Sequence[str]], None], names: Sequence[str]
) -> dict[str, str]:
    """Run ``process_fn`` on all collections at once, bisecting on read errors to isolate the failing ones.

    Return an error message for each collection that couldn't be read.
    """
    try:
        if names:
            process_fn(names)
        return {}
    except READ_ERRORS as error:
        if len(names) == 1:
            return {names[0]: describe_error(error)}
    middle = len(names) // 2
    return run_with_failure_isolation(
        process_fn, names[:middle]
    ) | run_with_failure_isolation(process_fn, names[middle:])


def _add_sequence_numbers(documents_df: DataFrame) -> DataFrame:
    return documents_df.selectExpr("monotonically_increasing_id()", "doc")


def _union_collections(
    spark: SparkSession, names: Sequence[str], read_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Union collections into :data:`DOCUMENTS_SCHEMA`. ``read_fn`` reads one as (sequence number, document) rows."""

    def read_collection(name: str) -> DataFrame:
        return (
            read_fn(name)
            .toDF("doc_seq", "doc")
            .selectExpr("doc_seq", f"{literal(name)} AS collection_name", "doc")
        )

    return (
        union_all(map_concurrently(spark, read_collection, names))
        if names
        else create_local_df(spark, [], DOCUMENTS_SCHEMA)
    )
