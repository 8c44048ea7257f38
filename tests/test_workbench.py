"""Tests for ad hoc SQL queries over an export folder. The corrupt Parquet file is synthetic."""

import csv
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docloom.functions.names import make_names_unique
from docloom.jobs.workbench import QueryError, Workbench
from docloom.plans.inputs import BILLING_TABLES
from docloom.session import clone_session
from docloom.sinks.results import read_csv
from tests.helpers import assert_same_rows, connect_duckdb, get_physical_plan

# One query per SQL feature category, in syntax that both Spark and DuckDB support.
PORTABLE_QUERIES = [
    "SELECT count(*) AS total_records FROM flat_invoices;",
    "SELECT status, count(*) AS count FROM flat_invoices GROUP BY status",
    "SELECT _id, tier FROM flat_accounts ORDER BY tier NULLS LAST, _id LIMIT 10 OFFSET 5",
    """SELECT "name" FROM "flat_accounts" WHERE email ILIKE 'A%' AND tier IN ('pro', 'plus')""",
    "SELECT _id, regexp_extract(email, '([0-9]+)@', 1) FROM flat_accounts WHERE notes NOT LIKE '%''%'",
    "SELECT a.*, b.* FROM flat_products a INNER JOIN flat_accounts b ON a.owner_id = b._id",
    "SELECT a._id, b._id FROM flat_accounts a FULL JOIN flat_accounts b ON a.parent_id = b._id",
    "SELECT status, channel, count(DISTINCT _id) FROM flat_payments GROUP BY ROLLUP (status, channel)",
    "SELECT _id, lag(name) OVER (PARTITION BY country ORDER BY _id) FROM flat_accounts",
    "SELECT country FROM flat_accounts EXCEPT ALL SELECT country FROM flat_invoices WHERE status = 'void'",
    "SELECT _id FROM flat_accounts a WHERE NOT EXISTS (SELECT 1 FROM flat_payments WHERE account_id = a._id)",
    "WITH t AS (SELECT try_cast(quantity AS DOUBLE) AS q FROM flat_invoices) SELECT sum(q) FROM t WHERE q < 100",
    """WITH RECURSIVE below(_id, depth) AS (
        SELECT _id, 0 FROM flat_accounts WHERE parent_id IS NULL
        UNION ALL SELECT a._id, depth + 1 FROM flat_accounts a JOIN below ON parent_id = below._id WHERE depth < 3
    ) SELECT * FROM below""",
]


@pytest.fixture(scope="module")
def billing(spark, data_root):
    return Workbench(spark, str(data_root / "sf0.01"), only=BILLING_TABLES)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(pa.table({"n": ["space"]}), tmp_path / "audit log.parquet")
    pq.write_table(pa.table({"n": ["hyphen"]}), tmp_path / "audit-Log.parquet")
    pq.write_table(
        pa.table({"rating": ["1", "3"], "Rating": ["2", "4"]}),
        tmp_path / "Reviews.parquet",
    )
    pq.write_table(pa.table({"n": ["dot"]}), tmp_path / "system.views.parquet")
    (tmp_path / "broken.parquet").write_text("not Parquet")
    return tmp_path


@pytest.mark.parametrize("text", PORTABLE_QUERIES)
def test_portable_query_matches_duckdb(billing, data_root, text):
    assert_same_rows(
        billing.sql(text),
        connect_duckdb(str(data_root / "sf0.01")).sql(text).fetchall(),
    )


def test_temp_views_persist_across_queries_and_sort_order_is_preserved(billing):
    assert (
        billing.sql("CREATE TEMP VIEW ids AS SELECT _id FROM flat_accounts").collect()
        == []
    )
    ids = [
        row._id for row in billing.sql("SELECT * FROM ids ORDER BY _id DESC").collect()
    ]
    assert ids and ids == sorted(ids, reverse=True)


def test_scan_uses_predicate_pushdown_and_column_pruning(billing):
    plan = get_physical_plan(
        billing.sql("SELECT _id FROM flat_invoices WHERE status = 'void'")
    )
    assert "EqualTo(status,void)" in plan
    assert "ReadSchema: struct<_id:string,status:string>" in plan


def test_aqe_splits_skewed_partition_in_user_join(spark, tmp_path):
    spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    ).write.parquet(f"{tmp_path}/a.parquet")
    spark.range(60_000).toDF("k").write.parquet(f"{tmp_path}/b.parquet")
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    result_df = Workbench(clone_session(spark, skew_conf), str(tmp_path)).sql(
        "SELECT * FROM a JOIN b ON a.k = b.k"
    )
    assert len(result_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(result_df)


def test_view_names_are_sanitized_and_collisions_are_skipped(spark, folder):
    workbench = Workbench(spark, str(folder))
    assert workbench.tables == ["Reviews", "audit_log", "system.views"]
    assert {Path(path).name for path in workbench.skipped} == {
        "audit-Log.parquet",
        "broken.parquet",
    }
    assert_same_rows(workbench.sql("SELECT n FROM AUDIT_LOG"), [("space",)])
    assert_same_rows(
        workbench.sql("SELECT RATING, rating_1 FROM reviews WHERE rating_1 = '4'"),
        [("3", "4")],
    )
    assert_same_rows(workbench.sql("DESCRIBE audit_log"), [("n", "string", None)])
    assert_same_rows(
        workbench.sql(workbench.first_rows_sql()), [("1", "2"), ("3", "4")]
    )
    counts_df = workbench.sql(workbench.record_counts_sql())
    assert_same_rows(counts_df, [("Reviews", 2), ("audit_log", 1), ("system.views", 1)])
    assert not spark.catalog.tableExists("audit_log")


@pytest.mark.parametrize(
    "text", ["SELEC 1", "SELECT * FROM absent", "SELECT CAST(n AS INT) FROM audit_log"]
)
def test_query_error_lists_tables_and_preserves_previous_output(spark, folder, text):
    workbench = Workbench(spark, str(folder))
    path = str(folder / "result")
    workbench.deliver("SELECT 1 AS a, 2 AS A", path, "parquet")
    with pytest.raises(QueryError, match="Available tables: Reviews, audit_log"):
        workbench.deliver(text, path, "parquet")
    assert pq.read_table(path).to_pylist() == [{"a": 1, "A_1": 2}]


def test_expect_adds_missing_tables_and_columns(spark, folder):
    workbench = Workbench(spark, str(folder), only=["audit_log"])
    workbench.expect("audit_log", ["n", "actor"])
    workbench.expect("drafts", ["_id"])
    assert_same_rows(workbench.sql("SELECT n, actor FROM audit_log"), [("space", None)])
    assert workbench.sql("SELECT _id FROM drafts").isEmpty()


def test_make_names_unique_avoids_collisions_with_existing_names():
    assert make_names_unique(["a", "A", "a_1", "a"]) == ["a", "A_2", "a_1", "a_3"]


@pytest.mark.parametrize("columns", [["a", "b"], ["a"]])
def test_csv_round_trips_special_characters(spark, tmp_path, columns):
    rng = random.Random(9)
    tokens = [
        "x",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é🚜",
        "None",
        "'",
    ]
    values = [
        None,
        *("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(4000)),
    ]
    pq.write_table(pa.table({"a": values, "b": values[::-1]}), tmp_path / "t.parquet")
    rows = [row[: len(columns)] for row in zip(values, values[::-1])]

    delivery = Workbench(spark, str(tmp_path)).deliver(
        f"SELECT {', '.join(columns)} FROM t", f"{tmp_path}/out", "csv"
    )
    assert (delivery.rows, delivery.columns) == (len(rows), columns)
    (part_file,) = (tmp_path / "out").glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as file:
        assert_same_rows(
            csv.reader(file), [columns, *([cell or "" for cell in row] for row in rows)]
        )
    assert_same_rows(
        read_csv(spark, delivery), [[cell or None for cell in row] for row in rows]
    )
