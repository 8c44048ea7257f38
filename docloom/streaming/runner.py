"""Shared streaming utilities: a file source, a checkpointed query and idempotent writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docloom.sinks.publish import publish_table
from docloom.sources.storage import Storage, literal_path, split_path

# Cap the micro-batch size when processing a backlog, so that a restart has little work to redo.
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


@dataclass(frozen=True)
class Stream:
    """Source, output and trigger settings for a streaming job.

    ``source`` is a folder of incoming Parquet files. ``folder`` holds the job's checkpoint, table and quarantine.
    ``every`` is the trigger interval in seconds; if unset, the job processes all available data and stops.
    """

    spark: SparkSession
    source: str
    folder: str
    every: float | None = None
    files_per_batch: int | None = None

    @property
    def table_path(self) -> str:
        return f"{self.folder}/table"

    @property
    def quarantine_path(self) -> str:
        return f"{self.folder}/quarantine"

    def read(self, schema: str) -> DataFrame:
        """Read the source as a streaming DataFrame."""
        sc = self.spark.sparkContext
        reader = self.spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger", sc.defaultParallelism * BATCH_BYTES_PER_CORE
            )
        # Use a glob so that the source can also be a single file; a plain path would have to be a folder.
        folder, name = map(literal_path, split_path(self.source))
        return reader.parquet(f"{folder}/{{{name}}}")

    def start(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent."""
        trigger_options = (
            {"processingTime": f"{self.every} seconds"}
            if self.every
            else {"availableNow": True}
        )
        writer = df.writeStream.foreachBatch(write_batch).trigger(**trigger_options)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to a Parquet table as the partition ``batch_id=N``, unless it already exists."""
    partition_path = f"{path}/batch_id={batch_id}"
    if not Storage(df.sparkSession).exists(partition_path):
        publish_table(df, partition_path)


@contextmanager
def kept(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch used by several sinks and unpersist it on exit. Blocks on a lost executor are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
