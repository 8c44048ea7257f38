"""Helpers for Spark sessions, shared scratch space and concurrent job execution."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Limit on concurrent Spark jobs per call. Concurrency lets small tables use the cores that large ones leave idle.
MAX_CONCURRENT_JOBS = 8

# An export generates code for every table, overflowing Spark's default codegen cache. It also stages one file per
# input split and collection, so the partition count is capped and splits grow once the cap is reached.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.maxPartitionNum": "100000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("docloom").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides and isolated temp views, leaving the original session unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in (spark.conf.getAll | settings).items():
        if inherited_conf.get(key) != value and (
            key not in inherited_conf or new_session.conf.isModifiable(key)
        ):
            new_session.conf.set(key, value)
    return new_session


def get_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a case-sensitive session, since ``rating`` and ``Rating`` are distinct document fields."""
    if spark.conf.get("spark.sql.caseSensitive") == "true":
        return spark
    return clone_session(spark, {"spark.sql.caseSensitive": "true"})


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return ``df`` bound to ``session``, which must share its SparkContext."""
    if df.sparkSession is session:
        return df
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        session.catalog.dropGlobalTempView(view_name)


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:8]}"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if root is None and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(root or _create_local_scratch_dir())
    return root or sc.getCheckpointDir()


def _create_local_scratch_dir() -> str:
    """Create a local temporary directory that is removed when the process exits."""
    scratch_dir = tempfile.mkdtemp(prefix="docloom-")
    atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared scratch space without creating it."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/docloom/{prefix}-{generate_unique_name()}"


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently. Its Spark jobs inherit the caller's job group and scheduler pool."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
