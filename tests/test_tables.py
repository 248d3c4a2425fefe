"""Tests that table writes are idempotent and that a failed write leaves the previous version readable."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from tests.support.build import make_df
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import InjectedFailure, crashing
from triagekit.files import HadoopDirectory
from triagekit.operators.joins import BROADCAST_LIMIT_CONF_KEY
from triagekit.schemas import DATE, INT, STRING, record
from triagekit.operators.rows import latest
from triagekit.sources.tables import AppendTable, KeyedTable, SnapshotTable
from triagekit.workspace import materialize, scratch, get_checkpoint_dir

DATED_SCHEMA = record(id=INT, day=DATE)
ITEM_SCHEMA = record(key=STRING, clock=INT, value=STRING)
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def test_missing_table_reads_as_empty_and_create_writes_schema(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "table", ITEM_SCHEMA)
    assert (table.exists(), table.read().columns, table.read().count()) == (
        False,
        ITEM_SCHEMA.names,
        0,
    )
    table.create()
    assert spark.read.parquet(table.location).drop("batch").schema == ITEM_SCHEMA


def test_retry_completes_partially_committed_batch_without_duplicates(spark, tmp_path):
    table = AppendTable(spark, tmp_path, DATED_SCHEMA, "day")
    rows = [(1, MONDAY), (2, TUESDAY), (3, None)]
    with crashing("day=", after=True), pytest.raises(InjectedFailure):
        table.append_new(make_df(spark, DATED_SCHEMA, rows), "id", "first")
    assert table.read().count() == 1
    committed_files = set(table.read().inputFiles())
    assert (
        collect_sorted_rows(
            table.append_new(make_df(spark, DATED_SCHEMA, rows), "id", "first")
        )
        == rows
    )
    table.append(make_df(spark, DATED_SCHEMA, rows), "first")
    assert collect_sorted_rows(table.read()) == rows
    assert committed_files < set(table.read().inputFiles())
    assert not list(tmp_path.glob("_staging*"))


def test_append_new_adds_only_unseen_keys(spark, tmp_path):
    table = AppendTable(spark, tmp_path, DATED_SCHEMA, "day")
    table.append_new(
        make_df(spark, DATED_SCHEMA, [(1, MONDAY), (1, MONDAY), (3, None)]), "id"
    )
    appended_df = table.append_new(
        make_df(
            spark, DATED_SCHEMA, [(1, MONDAY), (2, MONDAY), (2, MONDAY), (3, None)]
        ),
        "id",
    )
    assert collect_sorted_rows(appended_df) == [(2, MONDAY)]
    assert table.append_new(make_df(spark, DATED_SCHEMA, []), "id").count() == 0
    assert collect_sorted_rows(table.read([MONDAY, TUESDAY])) == [
        (1, MONDAY),
        (2, MONDAY),
    ]


def test_snapshot_replace_is_atomic(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, ITEM_SCHEMA)
    table.replace(make_df(spark, ITEM_SCHEMA, [("a", 1, "old")]))
    with crashing("snapshot"), pytest.raises(InjectedFailure):
        table.replace(make_df(spark, ITEM_SCHEMA, [("b", 2, "lost")]))
    assert collect_sorted_rows(table.read()) == [("a", 1, "old")]
    table.replace(make_df(spark, ITEM_SCHEMA, [("c", 3, "new")]))
    assert collect_sorted_rows(table.read()) == [("c", 3, "new")]
    assert table.superseded() == [f"{tmp_path}/v000000001-snapshot"]


def test_upsert_keeps_entire_latest_row_regardless_of_arrival_order(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ITEM_SCHEMA, ["key"], ["clock"])
    table.upsert(
        make_df(
            spark,
            ITEM_SCHEMA,
            [("a", 5, "newer"), ("a", 4, "older"), ("b", 1, "first")],
        ),
        "one",
    )
    table.upsert(make_df(spark, ITEM_SCHEMA, [("a", 3, "late"), ("b", 2, None)]), "two")
    table.upsert(
        make_df(spark, ITEM_SCHEMA, [("a", 9, "a replay must not get in")]), "two"
    )
    assert collect_sorted_rows(table.read()) == [("a", 5, "newer"), ("b", 2, None)]
    with pytest.raises(ValueError, match="removal"):
        table.upsert(table.read(), remove=table.read())


def test_upsert_in_same_or_later_batch_overrides_delete(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ITEM_SCHEMA, ["key"])
    table.upsert(
        make_df(spark, ITEM_SCHEMA, [("a", 1, "x"), ("b", 1, "x"), (None, 1, "x")])
    )
    table.upsert(make_df(spark, ITEM_SCHEMA, [("a", 2, "kept")]), remove=table.read())
    table.upsert(make_df(spark, ITEM_SCHEMA, [("b", 3, "back")]))
    assert collect_sorted_rows(table.read()) == [("a", 2, "kept"), ("b", 3, "back")]


def test_deltas_are_compacted_once_they_exceed_snapshot_size(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ITEM_SCHEMA, ["key"])
    table.compact_every = 2
    for batch_index in range(3):
        table.upsert(
            make_df(
                spark,
                ITEM_SCHEMA,
                [("a", batch_index, "x"), (f"k{batch_index}", batch_index, "x")],
            ),
            f"batch{batch_index}",
        )
    assert all("snapshot" in file for file in table.read().inputFiles())
    assert [version_dir.rpartition("-")[2] for version_dir in table.superseded()] == [
        "batch0",
        "batch1",
    ]
    table.upsert(make_df(spark, ITEM_SCHEMA, [("k0", 7, "y")]))
    assert collect_sorted_rows(table.read(), "key", "clock") == [
        ("a", 2),
        ("k0", 7),
        ("k1", 1),
        ("k2", 2),
    ]


def test_small_delta_merges_into_large_table_by_ordering_column(
    spark, tmp_path, setting
):
    table = KeyedTable(spark, tmp_path, ITEM_SCHEMA, ["key"], ["clock"])
    table.replace(
        spark.range(20_000).selectExpr(
            "string(id) AS key", "5 AS clock", "md5(string(id)) AS value"
        )
    )
    table.upsert(
        make_df(
            spark,
            ITEM_SCHEMA,
            [("1", 6, "wins"), ("2", 4, "loses"), ("new", 1, "added")],
        )
    )
    setting(BROADCAST_LIMIT_CONF_KEY, 50_000)
    merged_df = table.read()
    assert merged_df.count() == 20_001
    assert collect_sorted_rows(
        merged_df.filter("length(value) < 32"), "key", "value"
    ) == [("1", "wins"), ("new", "added")]


def test_large_delta_shuffles_only_affected_rows(spark, tmp_path, setting):
    table = KeyedTable(spark, tmp_path, ITEM_SCHEMA, ["key"], ["clock"])
    table.replace(
        spark.range(50_000).selectExpr(
            "string(id) AS key", "5 AS clock", "md5(string(id)) AS value"
        )
    )
    table.upsert(
        spark.range(5000).selectExpr(
            "string(id) AS key", "6 AS clock", "'new' AS value"
        )
    )
    setting(BROADCAST_LIMIT_CONF_KEY, 0)
    with patch("triagekit.sources.tables.latest", wraps=latest) as spy_latest:
        assert collect_sorted_rows(table.read().groupBy("clock").count()) == [
            (5, 45_000),
            (6, 5000),
        ]
    assert 10_000 <= spy_latest.call_args.args[0].count() < 10_100


def test_small_upserts_to_large_table_keep_active_versions_bounded(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ITEM_SCHEMA, ["key"], cluster_by="key")
    table.compact_every = 3
    table.replace(
        spark.range(20_000).selectExpr(
            "string(id) AS key", "-1 AS clock", "md5(string(id)) AS value"
        )
    )
    for batch_index in range(7):
        deletes_df = make_df(spark, ITEM_SCHEMA, [(f"{batch_index + 100}", 0, None)])
        table.upsert(
            make_df(spark, ITEM_SCHEMA, [(f"{batch_index % 4}", batch_index, "x")]),
            remove=deletes_df,
        )
        active_versions = {
            file.rpartition("/")[0] for file in table.read().inputFiles()
        }
        assert len(active_versions) <= 3 and min(active_versions).endswith(
            "v000000001-snapshot"
        )
    for _ in ("before compaction", "after it"):
        assert collect_sorted_rows(
            table.read().filter("clock >= 0"), "key", "clock"
        ) == [("0", 4), ("1", 5), ("2", 6), ("3", 3)]
        assert table.read().count() == 20_000 - 7
        table.compact()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )


def test_scratch_context_cleans_up_only_its_own_results(spark):
    outer_df = materialize(spark.range(3), "kept")
    with scratch(spark):
        scratch_df = materialize(outer_df, "passing")
        assert scratch_df.count() == 3
    assert not any(
        HadoopDirectory(spark, file).exists() for file in scratch_df.inputFiles()
    )
    assert outer_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
