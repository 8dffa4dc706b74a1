"""Tests for incrementally updated tables and the batch jobs that maintain them. Crashes are simulated."""

from __future__ import annotations

import re
from random import Random

import pytest

from tests.building import time_after_start, line, make_order_update, make_order, table
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows
from tests.messy_tables import generate_messy_tables
from tillbook.common.files import HadoopFileSystem
from tillbook.common.frames import create_local_df
from tillbook.jobs.upkeep import (
    CurrentLines,
    CurrentOrders,
    CurrentSkuDetail,
    CurrentSummary,
    OrderHistory,
)
from tillbook.operators.versions import get_download_versions, get_feed_versions
from tillbook.sinks.batch_tables import IDS_PER_PARTITION_KEY, AppendTable, KeyedTable
from tillbook.sinks.commits import CommitLog


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key STRING, value BIGINT")


def make_feed_versions_df(spark, *messages):
    return get_feed_versions(table(spark, "order_updates", messages))


def crash(*_, **__):
    raise OSError("crash")


def test_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    append_table = AppendTable(spark, str(tmp_path))
    append_table.append(0, make_key_value_df(spark, ("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CommitLog, "seal", crash)
        append_table.append(1, make_key_value_df(spark, ("b", 2)))
    assert collect_rows(append_table.read()) == [("a", 1)]
    for _ in range(2):
        append_table.append(1, make_key_value_df(spark, ("b", 2)))
    assert sorted(collect_rows(append_table.read())) == [("a", 1), ("b", 2)]


def test_keyed_table_matches_reference_dict_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected_by_key = {}
    rng = Random(3)
    for batch_id in range(8):
        previous_rows = sorted(sum(expected_by_key.values(), []), key=repr)
        keys = rng.sample([None, *"abcd"], 2)
        changes = {
            key: [(key, rng.randrange(99)) for _ in range(rng.randrange(3))]
            for key in keys
        }
        rows = [
            row
            for key, new_rows in changes.items()
            for row in new_rows or [(key, None)]
        ]
        keyed_table.replace(
            batch_id, make_key_value_df(spark, *rows), delete_where="value IS NULL"
        )
        expected_by_key |= changes
        assert sorted(collect_rows(keyed_table.read()), key=repr) == sorted(
            sum(expected_by_key.values(), []), key=repr
        )
        if batch_id:
            assert (
                sorted(collect_rows(keyed_table.read(before=batch_id)), key=repr)
                == previous_rows
            )
    assert keyed_table.superseded()
    assert not any(
        directory in file
        for directory in keyed_table.superseded()
        for file in keyed_table.read().inputFiles()
    )


def test_lookup_pushes_down_key_range_filter(spark, setting, tmp_path):
    setting("spark.sql.maxMetadataStringLength", 5000)
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], sorted_by="id")
    keyed_table.replace(0, spark.range(1000))
    matched_df = keyed_table.lookup(1, spark.range(990, 1010, 5))
    assert sorted(collect_rows(matched_df)) == [(990,), (995,)]
    assert "GreaterThanOrEqual(id,990)" in get_executed_plan(matched_df)
    assert keyed_table.lookup(1, spark.range(0)).isEmpty()


def test_batch_with_distant_ids_reads_and_compacts_only_affected_partitions(
    spark, setting, tmp_path
):
    def get_partition_ids(files):
        return {int(re.search(r"part=(\d+)", file)[1]) for file in files}

    setting(IDS_PER_PARTITION_KEY, 100)
    keyed_table = KeyedTable(
        spark, str(tmp_path), ["id"], sorted_by="id", compact_after=2
    )
    keyed_table.replace(0, spark.range(1000).selectExpr("id", "0 AS version"))
    initial_files = set(keyed_table.read().inputFiles())
    setting(IDS_PER_PARTITION_KEY, 7)
    for batch_id in range(1, 6):
        changes_df = spark.range(3, 1000, 990).selectExpr(
            "id", f"{batch_id} AS version"
        )
        matched_df = keyed_table.lookup(batch_id, changes_df)
        assert (
            get_partition_ids(matched_df.inputFiles()),
            sorted(collect_rows(matched_df)),
        ) == ({0, 9}, [(3, batch_id - 1), (993, batch_id - 1)])
        keyed_table.replace(batch_id, changes_df)
    current_files = set(keyed_table.read().inputFiles())
    assert get_partition_ids(current_files ^ initial_files) == {0, 9}
    # The second compaction merged only the three small batches and did not rewrite the output of the first.
    assert sorted(
        spark.read.parquet(file).count() for file in current_files - initial_files
    ) == [1, 1, 100, 100]
    assert dict(collect_rows(keyed_table.read().groupBy("version").count())) == {
        0: 998,
        5: 2,
    }


def test_latest_commit_lookup_does_not_list_all_commits(spark, tmp_path, monkeypatch):
    commit_log = CommitLog(spark, str(tmp_path))
    listed_names = []
    original_names_in = HadoopFileSystem.names_in
    for batch_id in range(1, 206):
        commit_log.seal(
            f"{tmp_path}/{batch_id:010d}-batch-00000000", {"batch": batch_id}
        )
    monkeypatch.setattr(
        HadoopFileSystem,
        "names_in",
        lambda *args: listed_names.extend(names := original_names_in(*args)) or names,
    )
    assert AppendTable(spark, str(tmp_path)).last_batch() == 205
    assert len(listed_names) <= 10


def test_stale_versions_do_not_overwrite_or_undelete_and_replay_writes_no_rows(
    spark, tmp_path
):
    orders = CurrentOrders(spark, str(tmp_path))
    orders.load(
        0,
        table(
            spark,
            "order_docs",
            [
                make_order(order_id, fetched_at=time_after_start(hours=5))
                for order_id in (1, 2, 3, None)
            ],
        ),
    )
    tied_update = make_order_update(1, "edited", 5, 1, name="tie")
    deletion = make_order_update(2, "deleted", 9, 2)
    updates_df = make_feed_versions_df(
        spark, tied_update, deletion, make_order_update(3, "created", 1, 4)
    )
    orders.apply(1, updates_df)
    orders.apply(
        2,
        make_feed_versions_df(
            spark,
            make_order_update(4, "paid", 8, 2),
            make_order_update(5, "edited", 4, 3, name="stale"),
        ),
    )
    orders.apply(3, updates_df)
    assert sorted(collect_rows(orders.read().select("id", "name"))) == [
        (1, "tie"),
        (3, "#3"),
        (4, "#4"),
    ]
    assert orders.table.written(2).isEmpty() and orders.table.written(3).isEmpty()
    assert orders.without_id.read().count() == 1


def test_invalid_latest_version_supersedes_older_line_items(spark, tmp_path):
    lines = CurrentLines(spark, str(tmp_path))
    lines.apply(
        0,
        make_feed_versions_df(
            spark, make_order_update(1, "created", 0, line_items=[line("A"), line("B")])
        ),
    )
    lines.apply(
        1,
        make_feed_versions_df(
            spark, make_order_update(3, "edited", 2, created_at="unknown")
        ),
    )
    lines.apply(2, make_feed_versions_df(spark, make_order_update(2, "edited", 1)))
    assert lines.read().isEmpty()


def test_summary_rewrites_only_affected_weeks_and_recovers_from_crash_between_table_writes(
    spark, tmp_path, monkeypatch
):
    weeks = [time_after_start(weeks=offset) for offset in range(3)]
    summary = CurrentSummary(spark, str(tmp_path))
    downloaded_orders = [
        make_order(order_id, created_at=weeks[order_id].isoformat())
        for order_id in (0, 1)
    ]
    summary.apply(
        0, get_download_versions(table(spark, "order_docs", downloaded_orders))
    )
    week_change_df = make_feed_versions_df(
        spark, make_order_update(1, "updated", 999, 1, created_at=weeks[2].isoformat())
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "adjust", crash)
        summary.apply(1, week_change_df)
    with pytest.raises(RuntimeError, match="batch 1 was left unfinished"):
        summary.apply(2, make_feed_versions_df(spark))
    for _ in range(2):
        CurrentSummary(spark, str(tmp_path)).apply(1, week_change_df)
    assert dict(collect_rows(summary.read().select("week", "gross_orders"))) == {
        weeks[0].date(): 1,
        weeks[2].date(): 1,
    }
    assert collect_rows(summary.table.written(1).select("week")) == [(weeks[2].date(),)]


@pytest.mark.parametrize(
    "kind", [CurrentOrders, CurrentSummary, CurrentSkuDetail, OrderHistory]
)
def test_result_is_independent_of_batching_arrival_order_and_duplicates(
    spark, tmp_path, kind
):
    messages = generate_messy_tables(seed=2)["order_updates"]

    def apply_batches(table_name, *batches):
        target_table = kind(spark, f"{tmp_path}/{table_name}")
        for batch_id, batch in enumerate(batches):
            target_table.apply(
                batch_id,
                (
                    table(spark, "order_updates", batch)
                    if kind is OrderHistory
                    else make_feed_versions_df(spark, *batch)
                ),
            )
        return target_table.read()

    assert_same_rows(
        apply_batches(
            "shuffled", messages[300:], [], messages[100:350], messages[:150]
        ),
        apply_batches("at_once", messages),
    )
