"""Tests for export job routing, failures, reruns and restarts. Malformed documents and corrupt files are synthetic."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext, cloudpickle

from docloom.frames import create_local_df
from docloom.jobs import export
from docloom.jobs.discover import discover, find_collections
from docloom.jobs.export import export_collections, export_trial, sample_collections
from docloom.jobs.export_run import build_results_df, summarize_run
from docloom.jobs.export_typed import export_typed
from docloom.jobs.folder_reports import audit_run
from docloom.jobs.workbench import Workbench
from docloom.operators import logs
from docloom.plans.exports import export_nested_collection
from docloom.session import new_scratch_path, clone_session
from docloom.sinks.export_folder import ExportError, ExportFolder, raise_on_error
from docloom.sources.lines import read_log_files
from docloom.sources.storage import Storage
from docloom.sources.stores import DataFrameStore, JsonLinesDump, LiveStore
from docloom.sources.tables import read_repartitioned
from tests import brute_force, fake_connector
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    make_random_document,
    make_store,
)

FLAT = {"_id": 1}
NESTED = {"_id": 2, "a": [{"n": 1}, {"n": 2}]}
MIXED = {"a": [{"n": 1}, 5]}


class SimulatedCrash(BaseException):
    """Simulates abrupt process termination."""


@pytest.fixture
def folder(spark, tmp_path):
    return ExportFolder(spark, str(tmp_path / "exports"))


def read_written_rows(folder, name):
    """Read a table's rows with PyArrow, independently of Spark, omitting null values."""
    rows = pq.read_table(folder.table_path(name)).to_pylist()
    return [
        {column: value for column, value in row.items() if value is not None}
        for row in rows
    ]


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in Path(folder.path).glob("*.parquet/*")
    }


def test_nested_route_requires_over_10_percent_of_first_100_readable_documents(
    spark, folder
):
    store = make_store(
        spark,
        {
            "ten": [NESTED] * 10 + [FLAT] * 90 + [NESTED] * 300,
            "eleven": [FLAT] * 89 + [NESTED] * 11 + [FLAT] * 300,
            "late": ["{"] * 450 + [NESTED] * 11 + [FLAT] * 200,
            "small": [FLAT] * 4 + [NESTED],
            "only lists": [{"a": [], "b": {}, "c": [1, [{}]]}],
        },
    )
    routes = [result.route for result in export_collections(store, folder)]
    assert routes == ["simple", "nested", "nested", "nested", "simple"]


def test_routes_many_consecutive_collections_independently(spark):
    collections = {
        f"c{n}": [FLAT] * (89 + n % 2) + [NESTED] * (120 + n) for n in range(50)
    }
    samples = sample_collections(make_store(spark, collections), list(collections))
    assert [sample.route for sample in samples.values()] == ["nested", "simple"] * 25


def test_export_reports_outcomes_and_writes_quarantine_and_log(spark, folder):
    store = make_store(
        spark,
        {
            "good": [NESTED, None, "[]"],
            "bad": [NESTED, MIXED],
            "empty": [],
            "hollow": [{}, {}],
        },
    )
    results = export_collections(
        store, folder, ["good", "ghost", "bad", "empty", "hollow", "good"]
    )

    assert [
        (r.collection_name, r.outcome, r.documents, r.quarantined, r.rows_written)
        for r in results
    ] == [
        ("good", "exported", 1, 2, 2),
        ("ghost", "not_found", 0, 0, 0),
        ("bad", "failed", 2, 0, 0),
        ("empty", "exported", 0, 0, 0),
        ("hollow", "exported", 2, 0, 0),
    ]
    assert [path.name for path in Path(folder.path).glob("*.parquet")] == [
        "good.parquet"
    ]
    assert_same_rows(
        summarize_run(build_results_df(spark, results)),
        [(5, 3, 2, 60.0, "ghost, bad", 2)],
    )

    quarantine_df = spark.read.parquet(f"{folder.path}/quarantine/documents").select(
        "doc_seq", "reason", "doc"
    )
    assert_same_rows(
        quarantine_df,
        [
            (2, "missing", None),
            (3, "not_object", "[]"),
            (5, "mixed_list", json.dumps(MIXED)),
        ],
    )

    log_df = read_log_files(spark, folder.log_folder)
    assert (
        log_df.filter(
            "endswith(line, 'Stage1 processing complete: 3/5 collections successful')"
        ).count()
        == 4
    )
    assert_same_rows(
        logs.collection_attempts(log_df).select(
            "collection_name", "outcome", "records"
        ),
        [
            ("good", "completed", 2),
            ("ghost", "not_found", None),
            ("bad", "failed", None),
            ("empty", "completed", 0),
            ("hollow", "completed", 0),
        ],
    )


def test_log_reports_running_and_killed_collections_as_unfinished(spark, folder):
    def read_outcomes():
        return logs.collection_attempts(
            read_log_files(spark, folder.log_folder)
        ).select("collection_name", "outcome")

    with pytest.raises(SimulatedCrash), folder.start_run("now") as log:
        for name in "abc":
            log.started(name)
        assert_same_rows(
            read_outcomes(),
            [("a", "unfinished"), ("b", "unfinished"), ("c", "unfinished")],
        )
        log.failed("c", "no room")
        log.completed("a", 1, 1, 1)
        raise SimulatedCrash
    assert_same_rows(
        read_outcomes(), [("a", "completed"), ("b", "unfinished"), ("c", "failed")]
    )


def test_log_records_routes_and_denormalization_stats(spark, folder):
    nested_docs = [NESTED, {"a": [{"n": 1, "b": [{"m": 1}]}]}, FLAT, "{"]
    collections = {
        "nested": nested_docs,
        "objects": [{"a": {"b": 1}}],
        "flat": [FLAT],
        "bad": [MIXED],
        "empty": [],
    }
    export_collections(make_store(spark, collections), folder)
    log_df = read_log_files(spark, folder.log_folder)
    assert (
        log_df.filter(
            "endswith(line, ' - Collection analysis: 2/3 docs have nested data (66.7%)')"
        ).count()
        == 1
    )
    assert_same_rows(
        logs.collection_routes(log_df).drop("log_id", "line_no"),
        [
            ("nested", "nested", 2, 3, 2, 3, 3, 7),
            ("objects", "nested", 1, 1, None, None, None, None),
            ("flat", "simple", 0, 1, None, None, None, None),
            ("bad", "nested", 1, 1, None, None, None, None),
            ("empty", "simple", None, None, None, None, None, None),
        ],
    )


def test_audit_detects_tampered_table(spark, folder):
    export_collections(
        make_store(spark, {"sound": [NESTED], "tampered": [NESTED]}), folder
    )
    path = folder.table_path("tampered")
    pq.write_table(pq.read_table(path), f"{path}/more.parquet")
    audit_df = audit_run(spark, folder.path, folder.log_folder).select(
        "logged_rows", "row_count", "consistent"
    )
    assert_same_rows(audit_df, [(2, 2, True), (2, 4, False)])


@pytest.mark.parametrize(
    ("step", "times"), [("read_table", 1), ("find_layouts", 1), ("find_layouts", 99)]
)
def test_invalid_rows_are_quarantined_exactly_once_despite_errors(
    spark, folder, monkeypatch, step, times
):
    original_step = getattr(export, step)
    errors = [OSError("made-up hiccup")] * times

    def fail_initial_calls(*args):
        if errors:
            raise errors.pop()
        return original_step(*args)

    monkeypatch.setattr(export, step, fail_initial_calls)
    results = export_collections(
        make_store(spark, {"a": [FLAT, "{"], "b": [NESTED, None]}), folder
    )
    assert [result.success for result in results] == [times == 1] * 2
    assert_same_rows(
        spark.read.parquet(f"{folder.path}/quarantine/documents").select("doc_seq"),
        [(2,), (4,)],
    )


def test_write_failure_raises_but_rejected_document_does_not(
    spark, folder, data_root, monkeypatch
):
    def fail_write(*_):
        raise OSError("made-up full disk")

    (result,) = raise_on_error(
        export_collections(make_store(spark, {"a": [NESTED, MIXED]}), folder)
    )
    assert result.rejected_doc_seq == 2
    monkeypatch.setattr(ExportFolder, "write_table", fail_write)
    with pytest.raises(ExportError, match="rentals failed: made-up full disk"):
        export_nested_collection(spark, str(data_root / "sf0.001"))


def test_no_dump_lines_are_lost_when_cluster_scales_up_during_export(spark, tmp_path):
    class AutoscalingDump(JsonLinesDump):
        def spread(self, documents):
            self.spark.conf.set("spark.sql.leafNodeDefaultParallelism", "7")
            return documents

    (tmp_path / "dump" / "c").mkdir(parents=True)
    (tmp_path / "dump" / "c" / "1.json").write_text(
        "".join(f'{{"n": {n}}}\n' for n in range(20_000)) + "{\n"
    )
    three_splits_conf = {
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.files.openCostInBytes": "0",
    }
    store = AutoscalingDump(clone_session(spark, three_splits_conf), f"{tmp_path}/dump")
    (result,) = export_collections(store, ExportFolder(store.spark, f"{tmp_path}/out"))
    assert (result.rows_written, result.quarantined) == (20_000, 1)


def test_simple_route_keeps_numbered_keys_and_mixed_lists(spark, folder):
    export_collections(
        make_store(spark, {"c": [{"bay_2_label": "x"}, {}, MIXED]}),
        folder,
        routes={"c": "simple"},
    )
    assert sorted(read_written_rows(folder, "c"), key=str) == [
        {"a": "[{'n': 1}, 5]"},
        {"bay_2_label": "x"},
        {},
    ]


def test_edge_case_collection_and_column_names(spark, folder):
    document = {
        "rating": "1",
        "Rating": "2",
        "a.b c": "3",
        "`'\\": "4",
        "${env:HOME}": "5",
        "größe (l)": "6",
    }
    names = [
        "page layouts",
        "it's [a]*",
        "Twin",
        "twin",
        "_x",
        "100%25",
        "../out",
        ".hidden",
        "ns:a",
        "ns%3Aa",
        "",
    ]
    results = export_collections(
        make_store(spark, dict.fromkeys(names, [document])), folder
    )
    assert [result.success for result in results] == [True] * 10 + [False]
    assert len(list(Path(folder.path).glob("[!.]*.parquet"))) == 10
    assert (
        audit_run(spark, folder.path, folder.log_folder).filter("consistent").count()
        == 10
    )
    for name, table_df in folder.tables(results).items():
        assert [row.asDict() for row in table_df.collect()] == [document], name
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_export_matches_brute_force_on_random_collections(spark, folder):
    rng = random.Random(21)
    collections = {
        f"c{n}": [make_random_document(rng) for _ in range(rng.randint(1, 6))]
        for n in range(40)
    }
    for result in export_collections(make_store(spark, collections), folder):
        expected = brute_force.export(collections[result.collection_name])
        assert (
            result.rows_written,
            result.columns_written,
            result.filled_cells,
        ) == brute_force.figures(expected)
        if expected:
            rows = read_written_rows(folder, result.collection_name)
            assert_same_rows(
                brute_force.project(rows, result.columns),
                brute_force.project(expected, result.columns),
            )


def test_rerun_overwrites_tables_but_preserves_table_of_failed_collection(
    spark, folder
):
    export_collections(
        make_store(spark, {"a": [FLAT], "b": [NESTED], "other": [FLAT]}), folder
    )
    rows_before = read_written_rows(folder, "b")
    export_collections(
        make_store(spark, {"a": [{"new": 1}], "b": [MIXED], "other": [NESTED]}),
        folder,
        ["a", "b"],
    )
    assert read_written_rows(folder, "a") == [{"new": "1"}]
    assert read_written_rows(folder, "b") == rows_before
    assert read_written_rows(folder, "other") == [{"_id": "1"}]
    (backup_path,) = Path(folder.path, "_replaced").iterdir()
    assert pq.read_table(backup_path).to_pylist() == [{"_id": "1"}]


def test_rerun_clears_stale_rows_when_collection_is_empty(spark, folder):
    export_collections(make_store(spark, {"a": [FLAT]}), folder)
    export_collections(make_store(spark, {"a": []}), folder)
    assert folder.read("a", ["_id"]).isEmpty()
    assert len(list(Path(folder.path, "_replaced").iterdir())) == 1


def test_resume_completes_interrupted_run(spark, folder, monkeypatch):
    store = make_store(spark, {"a": [FLAT], "b": [NESTED], "c": [FLAT]})
    original_write_text = Storage.write_text

    def crash_before_b_manifest(storage, path, text):
        if "-b.parquet" in path:
            raise SimulatedCrash
        original_write_text(storage, path, text)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Storage, "write_text", crash_before_b_manifest)
        export_collections(store, folder, ["a", "b"], run_name="first")
    assert not Path(folder.table_path("b")).exists()
    Path(folder.table_path("c")).mkdir()
    Path(folder.table_path("c"), "part-0.parquet").write_text("cut off")

    mtimes_before = get_file_mtimes(folder).items()
    results = export_collections(store, folder, resume=True, run_name="second")
    assert [(r.written_by, r.rows_written) for r in results] == [
        ("first", 1),
        ("second", 2),
        ("second", 1),
    ]
    mtimes_after = get_file_mtimes(folder)
    assert all(
        mtimes_after[path] == mtime
        for path, mtime in mtimes_before
        if path.parent.name == "a.parquet"
    )
    assert export_collections(store, folder, resume=True) == results
    assert get_file_mtimes(folder) == mtimes_after


def test_next_run_recovers_from_crash_between_renames(spark, folder, monkeypatch):
    export_collections(make_store(spark, {"a": [FLAT]}), folder)
    original_move = Storage.move

    def crash_after_backup(storage, source, target):
        original_move(storage, source, target)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Storage, "move", crash_after_backup)
        export_collections(make_store(spark, {"a": [{"new": 1}]}), folder)
    assert_same_rows(folder.read("a", ["_id"]), [("1",)])
    assert_same_rows(Workbench(spark, folder.path).sql("SELECT * FROM a"), [("1",)])
    export_collections(make_store(spark, {}), folder)
    assert read_written_rows(folder, "a") == [{"new": "1"}]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    df = spark.range(0, 900, 1, 3).selectExpr(
        "id doc_seq", "'c' collection_name", f"'{json.dumps(NESTED)}' doc"
    )
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    (result,) = export_collections(DataFrameStore(flaky_df, ["c"]), folder)
    assert (
        result.documents,
        result.rows_written,
        len(read_written_rows(folder, "c")),
    ) == (900, 1800, 1800)
    result = export_typed(flaky_df, folder, "typed")
    assert (
        result.rows_written,
        result.filled_cells,
        len(read_written_rows(folder, "typed")),
    ) == (900, 2700, 900)


def test_staged_cells_are_removed(spark, folder):
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    paths_before = set(scratch_dir.glob("cells-*"))
    export_collections(make_store(spark, {"a": [FLAT]}), folder)
    assert set(scratch_dir.glob("cells-*")) <= paths_before


def test_repartitions_only_tables_with_too_few_splits(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for num_files in (1, cores + 1):
        spark.range(0, 50_000, 1, num_files).selectExpr(
            "id", "md5(string(id)) text"
        ).write.parquet(f"{tmp_path}/{num_files}")
        plan = get_physical_plan(
            read_repartitioned(spark, f"{tmp_path}/{num_files}", "id")
        )
        assert ("Exchange" in plan) == (num_files == 1 and cores >= 4)


def test_trial_export_of_empty_store(spark, folder):
    summary_df = summarize_run(
        build_results_df(spark, export_trial(make_store(spark, {}), folder))
    )
    assert_same_rows(summary_df, [(0, 0, 0, None, "", 0)])


def test_unreadable_collection_does_not_block_others(spark, folder, tmp_path):
    files = {
        "a/1.json": '{"_id": {"$oid": "x"}, "n": 1}\n\n',
        "b/1.json.gz": "not gzip",
        "c/1.json": '{"k": [1]}',
    }
    for name, text in files.items():
        (tmp_path / "dump" / name).parent.mkdir(parents=True)
        (tmp_path / "dump" / name).write_text(text)
    (tmp_path / "dump" / "d").mkdir()
    store = JsonLinesDump(spark, str(tmp_path / "dump"))

    profiles_df = discover(store).selectExpr("* EXCEPT (error)", "error IS NULL")
    assert_same_rows(
        profiles_df,
        [
            ("a", 1, 2, False, "_id, n", True),
            ("b", 0, 0, False, "", False),
            ("c", 1, 1, True, "k", True),
            ("d", 0, 0, False, "", True),
        ],
    )
    results = export_collections(store, folder)
    assert [(result.success, result.quarantined) for result in results] == [
        (True, 1),
        (False, 0),
        (True, 0),
        (True, 0),
    ]
    assert read_written_rows(folder, "a") == [{"_id": "x", "n": "1"}]


def test_dump_files_are_read_in_filename_order(spark, folder, tmp_path):
    (tmp_path / "dump" / "c").mkdir(parents=True)
    for name, docs in {
        "1.json": [FLAT] * 89,
        "2.json": [NESTED] * 11,
        "3.json": [FLAT] * 900,
    }.items():
        (tmp_path / "dump" / "c" / name).write_text("\n".join(map(json.dumps, docs)))
    (result,) = export_collections(JsonLinesDump(spark, str(tmp_path / "dump")), folder)
    assert (result.route, result.rows_written) == ("nested", 1011)


def test_live_store_is_read_through_connector(spark, folder):
    cloudpickle.register_pickle_by_value(fake_connector)
    spark.dataSource.register(fake_connector.FakeConnector)
    store = LiveStore(
        spark,
        fake_connector.ADDRESS,
        fake_connector.DATABASE,
        ["hires", "locked"],
        "FakeConnector",
    )
    hires, locked = export_collections(store, folder)
    assert (hires.route, hires.rows_written, locked.success) == (
        "nested",
        fake_connector.DOCUMENTS,
        False,
    )
    assert read_written_rows(folder, "hires")[0] == {"_id": "0" * 24, "qty": "2"}


def test_size_filter_thresholds_are_exclusive(spark):
    sizes = {"S999": 999, "s1000": 1000, "s10000": 10_000, "s10001": 10_001, "other": 1}
    sizes_df = create_local_df(
        spark, sizes.items(), "collection_name string, size bigint"
    )
    store = DataFrameStore(
        sizes_df.selectExpr(
            "*", "explode(sequence(1, size)) AS doc_seq", "'{}' AS doc"
        ),
        list(sizes),
    )
    assert [
        row.collection_name for row in find_collections(store, "s", "small").collect()
    ] == ["S999"]
    assert [
        row.collection_name for row in find_collections(store, "", "large").collect()
    ] == ["s10001"]


def test_typed_export_flattens_json_column(spark, folder):
    props = [
        '{"k": null, "K": 1, "l": [{"x": 1}]}',
        '{"k": 7}',
        '{"k": 1, "l": [{}, 2]}',
        "[1]",
        "{",
        None,
    ]
    df = create_local_df(
        spark,
        [(n, "typed", text) for n, text in enumerate(props)],
        "id int, p_k string, p string",
    )
    result = export_typed(df, folder, "events", json_columns=["p"])
    assert result.columns == ["id", "p_k", "p_K", "p_l_0_x"]
    expected = [("0", "None", "1", "1"), ("1", "7", None, None)] + [
        (str(n), "typed", None, None) for n in range(2, 6)
    ]
    assert_same_rows(folder.read("events", result.columns), expected)
