"""Publish completed output by renaming it into place.

Output is written under ``_staging`` next to its target and renamed only once it is complete. The previous version
is backed up under ``_replaced`` so it can be restored. Cleanup of both folders is left to the owner's retention
policy.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from docloom.session import generate_unique_name
from docloom.sources.storage import BACKUP_DIR, STAGING_DIR, Storage, split_path
from docloom.sources.tables import read_table


@contextmanager
def publishing(storage: Storage, target: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``target`` if the block succeeds."""
    staging_path, backup_path = _prepare_version_paths(target)
    yield staging_path
    if not storage.exists(target):
        storage.move(staging_path, target)
        return
    storage.move(target, backup_path)
    try:
        storage.move(staging_path, target)
    finally:
        if not storage.exists(target):
            storage.move(backup_path, target)


def archive_target(storage: Storage, target: str) -> None:
    """Move ``target``, if it exists, to the backup folder without publishing a replacement."""
    if storage.exists(target):
        storage.move(target, _prepare_version_paths(target)[1])


def recover_interrupted_publishes(storage: Storage, folder: str) -> None:
    """Complete any replacement in ``folder`` whose process crashed between its two renames."""
    for name, backup in {
        entry.name: entry for entry in storage.half_replaced(folder)
    }.items():
        storage.move(
            f"{folder}/{STAGING_DIR}/{split_path(backup.path)[1]}", f"{folder}/{name}"
        )


def publish_table(rows: DataFrame, target: str) -> DataFrame:
    """Write a Parquet table, replacing any previous version, and read it back."""
    with publishing(Storage(rows.sparkSession), target) as staging_path:
        rows.write.parquet(staging_path)
    return read_table(rows.sparkSession, target, rows.schema)


def publish_text(storage: Storage, target: str, text: str) -> None:
    """Write a small text file, replacing any previous version."""
    with publishing(storage, target) as staging_path:
        storage.write_text(staging_path, text)


def _prepare_version_paths(target: str) -> tuple[str, str]:
    """Return the staging path for a new version of ``target`` and the backup path for the version it replaces."""
    folder, name = split_path(target)
    version = f"{generate_unique_name()}-{name}"
    return f"{folder}/{STAGING_DIR}/{version}", f"{folder}/{BACKUP_DIR}/{version}"
