"""File operations on any Hadoop-compatible file system available to Spark."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from docloom.session import new_scratch_path

logger = logging.getLogger(__name__)

# Sibling folders of the published output, holding in-progress writes and backups of replaced versions. Entries in
# both are named VERSION-NAME.
STAGING_DIR = "_staging"
BACKUP_DIR = "_replaced"


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a listing. ``modified_at`` is in UTC, and ``size_bytes`` is only meaningful for files."""

    path: str
    name: str
    is_folder: bool
    modified_at: datetime
    size_bytes: int


def literal_path(path: str) -> str:
    """Escape glob characters such as ``[`` and ``*`` so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def split_path(path: str) -> tuple[str, str]:
    """Split a path into its parent folder and base name."""
    folder, separator, name = path.rstrip("/").rpartition("/")
    return (folder if separator else "."), name


def get_published_name(path: str) -> str:
    """Return a path's base name, stripping the version prefix if it is a backup."""
    folder, name = split_path(path)
    return name.partition("-")[2] if split_path(folder)[1] == BACKUP_DIR else name


class Storage:
    """A wrapper around a session's Hadoop file systems that accepts string paths."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def entries(self, folder: str) -> list[FileEntry]:
        """List a folder's direct children, sorted by name. Return an empty list if the folder doesn't exist."""
        fs, hadoop_path = self._locate(folder)
        entries = []
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            name = status.getPath().getName()
            modified_at = datetime(1970, 1, 1) + timedelta(
                milliseconds=status.getModificationTime()
            )
            path = f"{folder.rstrip('/')}/{name}"
            entries.append(
                FileEntry(
                    path, name, status.isDirectory(), modified_at, status.getLen()
                )
            )
        return sorted(entries, key=lambda entry: entry.name)

    def half_replaced(self, folder: str) -> list[FileEntry]:
        """List backups of missing outputs whose replacements are still in staging, under their published names."""
        staged_names = {entry.name for entry in self.entries(f"{folder}/{STAGING_DIR}")}
        pending_names = {
            name
            for name in staged_names
            if not self.exists(f"{folder}/{name.partition('-')[2]}")
        }
        backups = self.entries(f"{folder}/{BACKUP_DIR}") if pending_names else []
        return [
            replace(entry, name=get_published_name(entry.path))
            for entry in backups
            if entry.name in pending_names
        ]

    def extent(self, path: str) -> tuple[int, int]:
        """Return the total size in bytes and the number of files at or under a path."""
        fs, hadoop_path = self._locate(path)
        summary = fs.getContentSummary(hadoop_path)
        return summary.getLength(), summary.getFileCount()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self.extent(path)[0]

    def read_text(self, path: str) -> str:
        """Read a small metadata file as text."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str):
        """Open a Hadoop output stream to a new file. Local files skip checksumming, which would buffer writes."""
        fs, hadoop_path = self._locate(path)
        if (
            fs.getClass().getSimpleName().endswith("LocalFileSystem")
            and fs.getChildFileSystems()
        ):
            fs = fs.getChildFileSystems()[0]
        return fs.create(hadoop_path, False)

    def write_text(self, path: str, text: str) -> None:
        """Write a small metadata file. The path must not already exist."""
        stream = self.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        fs, target_path = self._locate(target)
        if not fs.exists(target_path.getParent()):
            fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(
            self._path_class(source), target_path
        ):
            raise OSError(f"Could not move {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new folder path in shared scratch space and delete it recursively on exit."""
    folder = new_scratch_path(spark, purpose)
    try:
        yield folder
    finally:
        fs, hadoop_path = Storage(spark)._locate(folder)
        try:
            fs.delete(hadoop_path, True)
        except Py4JJavaError:
            logger.warning("Could not remove the scratch folder %s", folder)
