"""CLI tests, from exporting a dump to reporting on the output. The invalid document and corrupt file are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from docloom.cli import main
from tests.helpers import changes, make_store, write_corrupt_table

MEMBER_ID = "a" * 24


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    """Create a working directory containing a dump, its change events and its export."""
    work_dir = tmp_path_factory.mktemp("work")
    collections = {
        "hires": [{"_id": "h", "member": MEMBER_ID, "gear": [{"qty": 1}, {"qty": 2}]}],
        "members": [{"_id": MEMBER_ID, "tier": "pro"}],
        "mixed": [{"a": [{}, 1]}],
    }
    make_store(spark, collections).frame.write.parquet(str(work_dir / "dump"))
    changes(
        spark, (1, "members", "m", "insert", '{"_id": "m", "new": 1}')
    ).write.parquet(str(work_dir / "changes"))
    assert main(["export", "--dump", f"{work_dir}/dump", f"{work_dir}/out"], spark) == 1
    (work_dir / "out" / "broken.parquet").write_text("not Parquet")
    return work_dir


@pytest.fixture
def run(spark, work, tmp_path):
    """Run a command, expanding ``~`` to the working directory, and return the sorted values of one report column."""

    def run_command(column, command, *args):
        assert (
            main(
                [
                    *command.replace("~", str(work)).split(),
                    *args,
                    "--save",
                    f"{tmp_path}/report",
                ],
                spark,
            )
            == 0
        )
        return sorted(
            pq.read_table(tmp_path / "report")[column].to_pylist(),
            key=lambda value: (value is None, value),
        )

    return run_command


def test_discover_export_and_refresh_selected_data(run):
    assert run("collection_name", "discover --dump ~/dump --search M") == [
        "members",
        "mixed",
    ]
    assert run("collection_name", "export --dump ~/dump ~/chosen --filter simple") == [
        "members"
    ]
    assert run(
        "rows_written", "export --dump ~/dump ~/chosen --resume --names members,hires"
    ) == [1, 2]
    assert run(
        "columns_written", "refresh --dump ~/dump --changes ~/changes ~/chosen"
    ) == [3]
    assert run(
        "rows_written", "export-table ~/chosen ~/changes changes --json-column doc"
    ) == [1]


def test_inspect_and_merge_commands(run):
    assert run("reason", "inspect rejected --dump ~/dump") == ["mixed_list"]
    assert run("rows_out", "inspect fanout --dump ~/dump --names hires") == [2]
    assert run("origin", "merge ~/current --dump ~/dump --changes ~/changes") == [
        "dump",
        "dump",
        "inserted",
    ]


def test_export_folder_report_commands(run):
    states = [
        "extra",
        "log",
        "log",
        "log",
        "missing",
        "processed",
        "processed",
        "total",
    ]
    assert run("state", "status --dump ~/dump ~/out") == states
    assert run("collection_name", "files ~/out ~") == ["broken", "hires", "members"]
    assert run("ok", "verify ~/out") == [False, True, True]
    assert run("consistent", "audit ~/out") == [False, True, True]
    assert run("row_count", "explore ~/out --report ~/explored") == [1, 2]
    assert run("complete", "logs ~/out/logs") == [True] * 3
    assert run("route", "logs ~/out/logs --report routes") == [
        "nested",
        "nested",
        "simple",
    ]
    assert run("line_count", "logs ~/out/logs --report files") == [5, 6, 9]
    assert run("failed", "logs ~/out/logs --report health") == [0, 0, 1]


def test_search_commands(run, capsys):
    assert run("qty", "search ~/out/hires.parquet ^2") == ["2"]
    assert "1 rows of 2 match." in capsys.readouterr().out
    assert run(
        "matching_cells", "explore ~/out --report ~/searched --search ^A|pro"
    ) == [0, 0, 1, 1, 2]


def test_compare_and_convert_commands(run):
    assert run("rows_removed", "compare ~/out ~/absent --report ~/compared") == [
        1,
        2,
        None,
    ]
    assert run("column_type", "convert ~/out --target ~/typed") == [
        "BIGINT",
        *["VARCHAR"] * 4,
    ]


def test_exports_canonical_extended_json_dump(work, run):
    (work / "lines" / "c").mkdir(parents=True)
    (work / "lines" / "c" / "1.json").write_text(
        '{"n": {"$numberInt": "7"}, "x": {"y": {"$numberDouble": "1E-7"}}}'
    )
    assert run(
        "rows_written", "export --json-lines ~/lines --canonical ~/canonical"
    ) == [1]
    assert pq.read_table(work / "canonical" / "c.parquet").to_pylist() == [
        {"n": "7", "x_y": "1e-07"}
    ]


def test_table_with_corrupt_pages_is_skipped_with_warning(work, run, caplog):
    write_corrupt_table(work / "damaged.parquet")
    assert run("table_name", "explore ~/damaged.parquet ~/out --report ~/survived") == [
        "hires",
        "members",
    ]
    assert run(
        "from_column", "relate ~/damaged.parquet ~/out --metadata ~/survivors"
    ) == ["member"]
    assert caplog.text.count("damaged.parquet, which can't be read") == 2


def test_relate_and_diagram_commands(run):
    assert run("from_column", "relate ~/out --metadata ~/meta") == ["member"]
    assert run(
        "to_table",
        "relate ~/out --metadata ~/sampled --sample-rows 1 --both-directions",
    ) == ["members"]
    assert "erDiagram" in run("line", "diagram ~/meta")
    assert run("total_relationships", "diagram ~/meta --view summary") == [0, 1, 1]
    assert run("hops", "diagram ~/meta --view paths") == [1, 1]


def test_sql_command(spark, work, run, capsys):
    assert run(
        "tier",
        "sql ~/out",
        "SELECT DISTINCT tier FROM hires JOIN members m ON member = m._id",
    ) == ["pro"]
    assert main(["sql", f"{work}/out", "--csv", f"{work}/result"], spark) == 0
    assert (
        next((work / "result").glob("*.csv")).read_text().startswith("_id,member,qty\n")
    )
    for query in "SELECT * FROM absent", "SELECT CAST(tier AS INT) FROM members":
        assert main(["sql", f"{work}/out", query], spark) == 1
        assert "Available tables: hires, members" in capsys.readouterr().err


def test_stream_commands(run):
    layout = json.dumps({"parent_columns": ["_id"], "groups": {"gear": ["qty"]}})
    assert run(
        "qty", "stream export ~/dump ~/streamed --collection hires --layout", layout
    ) == ["1", "2"]
    assert run("is_new", "stream fields ~/changes ~/fields --dump ~/dump") == [
        False,
        True,
    ]


def test_tails_log_file_incrementally(spark, work, run):
    (work / "live").mkdir()
    for chunk, finished in [
        ("Starting Stage1 for collection: a\nStage1 proc", False),
        ("essing complete\n", True),
    ]:
        with (work / "live" / "run.log").open("a") as log_file:
            log_file.write(chunk)
        assert main(["ship-logs", f"{work}/live", f"{work}/inbox"], spark) == 0
        assert run("finished", "stream progress ~/inbox ~/progress") == [finished]
    assert pq.read_table(work / "inbox").num_rows == 2
