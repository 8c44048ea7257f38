"""Tests that streaming and merge results are unaffected by arrival order, batching, duplicates and restarts.

The malformed documents are synthetic.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docloom.frames import create_local_df, materialize
from docloom.jobs import refresh
from docloom.jobs.export import export_collections
from docloom.operators.changes import (
    validate_dump,
    get_current_documents,
    extract_dump_versions,
    deduplicate_dump,
)
from docloom.plans import inputs, streams
from docloom.sinks import upsert_table
from docloom.sinks.export_folder import ExportFolder
from docloom.sinks.upsert_table import UpsertTable
from docloom.sources.storage import Storage
from docloom.streaming import documents, logs
from docloom.streaming.runner import Stream
from tests.helpers import assert_same_rows, changes, get_physical_plan, make_store

JOBS = {
    "log classes": (
        "run_log",
        lambda config, _: logs.start_class_counts(config),
        logs.class_counts,
    ),
    "run progress": (
        "run_log",
        lambda config, _: logs.start_progress(config),
        logs.progress,
    ),
    "apply changes": (
        "store_changes",
        lambda config, _: documents.start_applying_changes(config),
        documents.latest_changes,
    ),
    "field catalog": (
        "store_changes",
        documents.start_field_catalog,
        documents.field_catalog,
    ),
    "export documents": (
        "store_docs",
        lambda config, _: documents.start_export(
            config, "assets", streams.ASSET_LAYOUT
        ),
        lambda config: documents.read_exported_rows(config, streams.ASSET_LAYOUT),
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_stream_output_is_unaffected_by_reordering_duplicates_and_restarts(
    spark, data_root, tmp_path, monkeypatch, job
):
    data_dir, (table_name, start_query, read_result) = (
        str(data_root / "sf0.001"),
        JOBS[job],
    )
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    row_indices = list(range(source_table.num_rows)) * (
        1 if table_name == "store_docs" else 2
    )
    random.Random(1).shuffle(row_indices)
    (tmp_path / "in").mkdir()
    config = Stream(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1
    )
    original_move = Storage.move

    def fail_after_second_batch_write(storage, source, target):
        original_move(storage, source, target)
        if (
            len(list(tmp_path.glob("out/checkpoint/commits/[0-9]"))) == 1
            and "/table/" in target
        ):
            raise OSError("stopped before the batch was committed")

    for part in (0, 1):
        pq.write_table(
            source_table.take(row_indices[part::3]), tmp_path / "in" / f"{part}.parquet"
        )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(Storage, "move", fail_after_second_batch_write)
        start_query(config, inputs.documents(spark, data_dir)).awaitTermination()
    pq.write_table(source_table.take(row_indices[2::3]), tmp_path / "in" / "2.parquet")
    start_query(config, inputs.documents(spark, data_dir)).awaitTermination()

    expected = getattr(streams, f"stream_{job.replace(' ', '_')}")(
        spark, data_dir
    ).collect()
    assert expected
    assert_same_rows(read_result(config), expected)


def test_invalid_changes_are_quarantined_and_tombstone_survives_late_insert(
    spark, tmp_path
):
    config = Stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    batches = [
        [
            (5, "c", "k", "delete", "{}"),
            (6, "c", "k", "replace", "{"),
            (7, "c", "k", "update", "{}"),
        ],
        [(4, "c", "k", "insert", "{}")],
    ]
    for batch in batches:
        changes(spark, *batch).write.parquet(config.source, mode="append")
        documents.start_applying_changes(config).awaitTermination()
    assert_same_rows(
        documents.latest_changes(config).select("change_id", "deleted", "doc"),
        [(5, True, None)],
    )
    quarantine_df = spark.read.parquet(config.quarantine_path).select(
        "change_id", "reason"
    )
    assert_same_rows(quarantine_df, [(6, "invalid_json"), (7, "unknown_op")])


def test_small_upserts_are_compacted_without_rewriting_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MAX_PARTS", 3)
    table = UpsertTable(
        spark, str(tmp_path), "k bigint, n bigint", ["k"], ["sum(n) AS n"]
    )
    assert table.read().isEmpty()
    table.upsert(spark.range(20_000).selectExpr("id AS k", "1L AS n"))
    for version in range(1, 7):
        updates_df = create_local_df(spark, [(0, 1), (-version, 1)], table.schema)
        assert table.upsert(updates_df, version)
        assert not table.upsert(updates_df, version)

    assert_same_rows(table.read(), [(k, 7 if k == 0 else 1) for k in range(-6, 20_000)])
    active_parts = {path.name for path in tmp_path.glob("part-*")}
    assert {name for name in active_parts if name.startswith("part-000000000000")} == {
        "part-000000000000-000000000000"
    }
    assert len(active_parts) <= 5
    assert len(active_parts) + len(list(tmp_path.glob("_replaced/*"))) == 7


def test_merge_changes_is_idempotent(spark, tmp_path):
    docs = [
        {"_id": 1, "v": 1},
        {"_id": "1", "v": 2},
        {"_id": "2"},
        {"_id": "3"},
        {"_id": 4.0},
        {"_id": True},
        {},
        "{",
    ]
    table = refresh.get_document_table(spark, str(tmp_path / "table"))
    refresh.load_dump(
        table, make_store(spark, {"c": docs}).frame, str(tmp_path / "bad_documents")
    )
    changes_df = changes(
        spark,
        (2, "c", "2", "replace", '{"new": 1}'),
        (1, "c", "2", "delete", None),
        (3, "c", "3", "delete", None),
        (4, "c", "1", "replace", "[]"),
        (5, "d", "1", "replace", "{}"),
    )
    expected = [
        ("c", "1", "dump", '{"_id": "1", "v": 2}'),
        ("c", "2", "replaced", '{"new": 1}'),
    ]
    for _ in range(2):
        refresh.merge_changes(table, changes_df, str(tmp_path / "bad_changes"))
        assert_same_rows(
            get_current_documents(table.read()).drop("doc_seq"),
            [*expected, ("d", "1", "inserted", "{}")],
        )
    assert sorted(pq.read_table(tmp_path / "bad_documents")["doc_seq"].to_pylist()) == [
        5,
        6,
        7,
        8,
    ]
    assert pq.read_table(tmp_path / "bad_changes")["change_id"].to_pylist() == [4]


def test_refresh_rebuilds_only_changed_collections_and_keeps_their_route(
    spark, tmp_path
):
    nested_docs = [{"_id": 1, "a": {"b": 1}}, {"_id": 2, "gone": 1}]
    store = make_store(
        spark, {"nested": nested_docs, "flat": [{"_id": 1}], "quiet": [{"_id": 1}]}
    )
    folder = ExportFolder(spark, str(tmp_path))
    export_collections(store, folder)
    files_before_refresh = sorted(Path(folder.table_path("quiet")).iterdir())
    changes_df = changes(
        spark,
        (1, "nested", "2", "replace", '{"_id": 2, "new": [{"n": 5}]}'),
        (2, "flat", "1", "replace", '{"_id": 1, "a": {"b": 1}}'),
        (3, "quiet", "1", "replace", "{"),
        (4, "unlisted", "1", "insert", "{}"),
    )
    tables = folder.tables(refresh.refresh_exports(store, changes_df, folder))
    assert list(tables) == ["nested", "flat"]
    assert tables["nested"].columns == ["_id", "a_b", "n"]
    assert_same_rows(tables["nested"], [("1", "1", ""), ("2", None, "5")])
    assert_same_rows(tables["flat"], [("1", "{'b': 1}")])
    assert sorted(Path(folder.table_path("quiet")).iterdir()) == files_before_refresh


def test_refresh_quarantines_and_counts_invalid_documents_and_drops_superseded_versions(
    spark, tmp_path
):
    mixed_type_field = {"a": [{}, 1]}
    docs = [
        {"_id": 1} | mixed_type_field,
        {"_id": 1, "v": "again"},
        {"v": "no id"},
        "{",
        {"_id": 2} | mixed_type_field,
        {"_id": 3},
    ]
    changes_df = changes(
        spark,
        (1, "c", "2", "delete", None),
        *[(2, "c", "3", "replace", '{"v": "new"}')] * 2,
    )
    folder = ExportFolder(spark, str(tmp_path))
    (result,) = refresh.refresh_exports(
        make_store(spark, {"c": docs}), changes_df, folder
    )
    assert (result.route, result.documents, result.quarantined) == ("nested", 2, 2)
    assert_same_rows(folder.read("c", result.columns), [("1", "again"), (None, "new")])
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/documents").select(
        "doc_seq", "reason"
    )
    assert_same_rows(quarantine_df, [(3, "no_key"), (4, "invalid_json")])


def test_deduplicate_dump_sorts_only_duplicate_keys(spark):
    dump_df = materialize(
        extract_dump_versions(
            validate_dump(
                make_store(spark, {"c": [{"_id": 1}, {"_id": 2}, {"_id": 1}]}).frame
            )
        )
    )
    latest_df = deduplicate_dump(dump_df)
    unique_plan, _, duplicates_plan = get_physical_plan(latest_df).partition(
        "SortAggregate"
    )
    assert (
        "LeftAnti" in unique_plan
        and "hashpartitioning" not in unique_plan
        and "LeftSemi" in duplicates_plan
    )
    assert_same_rows(latest_df.select("doc_key", "dump_seq"), [("1", 3), ("2", 2)])
