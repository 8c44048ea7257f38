"""Profile and filter a store's collections to select which ones to export."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from docloom.frames import create_local_df
from docloom.jobs.export import export_collections
from docloom.operators.collections import (
    EMPTY_PROFILE,
    PROFILE_SCHEMA,
    profile_collections,
    build_filter_condition,
)
from docloom.sinks.export_folder import ExportFolder, ExportResult
from docloom.sources.stores import DocumentStore, run_with_failure_isolation

logger = logging.getLogger(__name__)


def discover(store: DocumentStore, names: Sequence[str] | None = None) -> DataFrame:
    """Return one profile row per collection, in store order. Unreadable collections get zeros and an ``error``."""
    names = store.collection_names() if names is None else names
    profiles = {}

    def profile_batch(batch: Sequence[str]) -> None:
        profile_df = profile_collections(
            _create_names_df(store, batch),
            store.spread(store.documents(batch)),
            store.tags,
        )
        profiles.update(
            {row.collection_name: (*row, None) for row in profile_df.collect()}
        )

    for name, error in run_with_failure_isolation(profile_batch, names).items():
        logger.warning("Collection %s can't be read: %s", name, error)
        profiles[name] = (name, *EMPTY_PROFILE, error)
    return create_local_df(
        store.spark,
        [profiles[name] for name in names],
        f"{PROFILE_SCHEMA}, error string",
    )


def find_collections(
    store: DocumentStore, search_term: str = "", filter_name: str = "all"
) -> DataFrame:
    """Return profiles of the collections matching a name search and a filter. Only name matches are read."""
    matches = (
        _create_names_df(store, store.collection_names())
        .filter(build_filter_condition(search_term, "all"))
        .collect()
    )
    return discover(store, [name for (name,) in matches]).filter(
        build_filter_condition(search_term, filter_name)
    )


def find_and_export(
    store: DocumentStore,
    folder: ExportFolder,
    search_term: str = "",
    filter_name: str = "all",
) -> list[ExportResult]:
    """Export the collections returned by :func:`find_collections`."""
    profiles = find_collections(store, search_term, filter_name).collect()
    return export_collections(
        store, folder, [profile.collection_name for profile in profiles]
    )


def _create_names_df(store: DocumentStore, names: Sequence[str]) -> DataFrame:
    return create_local_df(
        store.spark, [(name,) for name in names], "collection_name string"
    )
