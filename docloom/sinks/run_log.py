"""Log file writer for a single export run."""

import logging
import threading
import time
from contextlib import ExitStack

from docloom.functions import log_format
from docloom.functions.sizes import BYTES_PER_MB
from docloom.sources.storage import Storage

logger = logging.getLogger(__name__)


class RunLog:
    """Writes a run's log files incrementally and forwards each message to Python's logging.

    Collections run concurrently, but log readers associate a start line with the lines that follow it. To avoid
    interleaving, the first collection logs to ``PREFIX.log`` and each later one to its own ``PREFIX_NUMBER.log``.
    The run's completion line is written to every file.
    """

    def __init__(self, storage: Storage, path_prefix: str):
        self._storage = storage
        self._stem = path_prefix
        self._opened = ExitStack()
        self._main = self._open(f"{path_prefix}.log")
        self._files: dict[str, _LogFile] = {}

    def __enter__(self) -> "RunLog":
        return self

    def __exit__(self, *_) -> None:
        self._opened.close()

    def info(self, message: str, collection: str | None = None) -> None:
        """Log an INFO message for the run, or for a collection that has started."""
        self._log(logging.INFO, message, collection)

    def not_found(self, collection: str) -> None:
        self._log(logging.WARNING, f"Collection '{collection}' not found in database")

    def started(self, collection: str) -> None:
        num_started = len(self._files)
        self._files[collection] = (
            self._open(f"{self._stem}_{num_started + 1:04d}.log")
            if num_started
            else self._main
        )
        self.info(f"{log_format.STARTED}: {collection}", collection)

    def completed(
        self, collection: str, document_count: int, row_count: int, size_bytes: int
    ) -> None:
        summary = (
            f"{row_count:,} records processed - {size_bytes / BYTES_PER_MB:.2f} MB"
        )
        self.info(
            f"{document_count:,} documents in, {row_count:,} rows out", collection
        )
        self.info(f"{log_format.COMPLETED}: {collection} - {summary}", collection)

    def failed(self, collection: str, error: str) -> None:
        self._log(
            logging.ERROR, f"{log_format.FAILED}: {collection}: {error}", collection
        )

    def finished(self, successful: int, total: int) -> None:
        message = (
            f"{log_format.RUN_COMPLETE}: {successful}/{total} collections successful"
        )
        for log_file in set(self._files.values()) - {self._main}:
            log_file.write(logging.INFO, message)
        self.info(message)

    def _open(self, path: str) -> "_LogFile":
        stream = self._storage.create(path)
        self._opened.callback(stream.close)
        return _LogFile(stream)

    def _log(self, level: int, message: str, collection: str | None = None) -> None:
        logger.log(level, "%s", message)
        self._files.get(collection, self._main).write(level, message)


class _LogFile:
    """Wraps a Hadoop output stream and flushes after each line so that readers see it immediately."""

    def __init__(self, stream):
        self._stream = stream
        self._lock = threading.Lock()
        self._flush = stream.hflush if stream.hasCapability("hflush") else stream.flush
        self._formatter = logging.Formatter(log_format.LINE_FORMAT)
        self._formatter.converter = time.gmtime

    def write(self, level: int, message: str) -> None:
        record = logging.LogRecord(
            log_format.LOGGER_NAME, level, "", 0, message, None, None
        )
        with self._lock:
            self._stream.write(f"{self._formatter.format(record)}\n".encode())
            self._flush()
