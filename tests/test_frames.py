"""Tests for broadcast size checks and the shared checkpoint directory."""

import re
from types import SimpleNamespace

import pytest

from docloom import frames
from docloom.operators import denormalize, flatten, layout, ordered
from docloom.session import get_checkpoint_root
from docloom.sinks.upsert_table import UpsertTable
from tests.helpers import assert_same_rows, documents, get_physical_plan


@pytest.fixture(params=[True, False], ids=["fits", "too heavy"])
def fits(request, monkeypatch):
    if not request.param:
        monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    return request.param


def test_layouts_are_broadcast_only_within_size_limit(spark, fits):
    cells_df = denormalize.denormalized_cells(
        flatten.flatten_documents(documents(spark, {"a": [{"n": 1}]}, {}))
    )
    assert ("Broadcast" in get_physical_plan(cells_df)) == fits
    assert_same_rows(cells_df, [(1, "c", "a", 0, "n", "1"), (2, "c", "a", -1, "n", "")])


def test_skewed_collection_is_salted_when_groups_exceed_broadcast_limit(
    spark, fits, monkeypatch
):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 10)
    docs = [
        {"a_01_n": "first"},
        *[{"a_1_n": "wins", "a_01_n": "loses"}, {"b": [{"m": 1}]}] * 200,
    ]
    flat_df = frames.materialize(flatten.flatten_documents(documents(spark, *docs)))
    df = denormalize.denormalize_collection(flat_df, layout.find_layouts(flat_df)["c"])
    assert all(
        "_salt" in keys
        for keys in re.findall("hashpartitioning.*", get_physical_plan(df))
    )
    assert ("hashpartitioning" in get_physical_plan(df)) != fits
    assert_same_rows(
        df,
        [
            ("first", None),
            (None, ""),
            *[("wins", None), (None, ""), ("", None), (None, "1")] * 200,
        ],
    )


def test_upserted_keys_are_broadcast_only_within_size_limit(spark, tmp_path, fits):
    table = UpsertTable(
        spark, str(tmp_path), "k bigint, n bigint", ["k"], ["sum(n) AS n"]
    )
    for start in (0, 1):
        table.upsert(spark.range(start, start + 2).selectExpr("id AS k", "1L AS n"))
    assert ("Broadcast" in get_physical_plan(table.read())) == fits
    assert_same_rows(table.read(), [(0, 1), (1, 2), (2, 1)])


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        [get_checkpoint_root(configured_session)]
        == checkpoint_dirs
        == ["hdfs:///shared"]
    )
