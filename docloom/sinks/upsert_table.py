"""A keyed Parquet table whose upsert cost scales with the incoming data rather than the table size."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from docloom.frames import aggregate, broadcast_if_small, create_local_df, union_all
from docloom.sinks.publish import publish_table, archive_target
from docloom.sources.storage import Storage
from docloom.sources.tables import read_table

# At this many active parts, the next upsert compacts the newest ones into the part it writes.
MAX_PARTS = 8


class _Part(NamedTuple):
    first: int
    last: int
    path: str


@dataclass(frozen=True)
class UpsertTable:
    """A table that is unique on the non-null ``keys``. The aggregates in ``merge`` combine rows with the same key.

    Each upsert has an increasing version number and is published as one immutable folder ``part-FIRST-LAST``, so
    replaying a version is a no-op. Parts are merged on read. Compacted parts stay in place for in-flight readers
    until the next compaction archives them.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    merge: Sequence[str]

    def version(self) -> int:
        """Return the version of the latest upsert, or -1 if there has been none."""
        return max((part.last for part in self._stored_parts()), default=-1)

    def upsert(
        self, rows: DataFrame, version: int | None = None, *, reduced: bool = False
    ) -> bool:
        """Upsert rows as ``version`` (default: the next one). Return ``False`` if it was already committed.

        Set ``reduced`` if the input already has one row per key. This skips the shuffle unless compaction is due.
        """
        parts = self._live_parts()
        current_version = parts[-1].last if parts else -1
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return False
        if to_compact := self._parts_to_fold(parts):
            for superseded in set(self._stored_parts()) - set(parts):
                archive_target(Storage(self.spark), superseded.path)
        merged_df = (
            rows
            if reduced and not to_compact
            else self._reduce([rows, *map(self._read_part, to_compact)])
        )
        publish_table(
            merged_df,
            f"{self.path}/part-{to_compact[0].first if to_compact else version:012d}-{version:012d}",
        )
        return True

    def read(self) -> DataFrame:
        """Return the current snapshot. Rows in the oldest part with no later updates skip re-aggregation."""
        part_dfs = [self._read_part(part) for part in self._live_parts()]
        if len(part_dfs) < 2:
            return (
                part_dfs[0]
                if part_dfs
                else create_local_df(self.spark, [], self.schema)
            )
        base_df = part_dfs[0]
        updates_df = union_all(part_dfs[1:])
        updated_keys_df = broadcast_if_small(updates_df.select(*self.keys))
        merged_df = self._reduce(
            [base_df.join(updated_keys_df, list(self.keys), "left_semi"), updates_df]
        )
        return base_df.join(updated_keys_df, list(self.keys), "left_anti").unionByName(
            merged_df
        )

    def unmerged(self) -> DataFrame:
        """Return the union of all active parts without merging by key. Requires at least one prior upsert."""
        return union_all(map(self._read_part, self._live_parts()))

    def _reduce(self, dfs: Sequence[DataFrame]) -> DataFrame:
        return aggregate(union_all(dfs), self.keys, *self.merge)

    def _read_part(self, part: _Part) -> DataFrame:
        return read_table(self.spark, part.path, self.schema)

    def _stored_parts(self) -> list[_Part]:
        entries = Storage(self.spark).entries(self.path)
        matches = (
            (re.fullmatch(r"part-(\d+)-(\d+)", entry.name), entry.path)
            for entry in entries
        )
        return [
            _Part(int(match[1]), int(match[2]), path)
            for match, path in matches
            if match
        ]

    def _live_parts(self) -> list[_Part]:
        """Return the active parts, oldest first. Together they cover each version exactly once."""
        active_parts = []
        for part in sorted(self._stored_parts(), key=lambda part: -part.last):
            if not active_parts or part.last < active_parts[0].first:
                active_parts.insert(0, part)
        return active_parts

    def _parts_to_fold(self, parts: list[_Part]) -> list[_Part]:
        """Select the newest parts for compaction.

        An older part is included only if it is no larger than the total already selected, so large parts are
        rarely rewritten.
        """
        if len(parts) < MAX_PARTS:
            return []
        storage = Storage(self.spark)
        sizes = [storage.size(part.path) for part in parts]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return parts[start:]
