"""Test streaming job results between micro-batches, using simulated crashes and synthetic malformed pages."""

from __future__ import annotations

from shutil import copytree, ignore_patterns

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    time_after_start,
    make_order_update,
    to_naive,
    make_order,
    make_page_body,
    make_refund_transaction,
    make_response,
    table,
)
from tests.comparing import collect_rows
from tillbook.schemas import TABLES, to_ddl
from tillbook.streaming.activity import FeedSessions, SlidingSales
from tillbook.streaming.alerts import QuickCancellations, UnpaidOrders
from tillbook.streaming.orders import LiveOrders, RefundLedger
from tillbook.streaming.reports import LiveReconciliation, PageIngest


@pytest.fixture
def deliver(spark, setting, tmp_path):
    """Provide a helper that appends input rows, runs a job from its checkpoint and collects the given columns."""
    setting("spark.sql.shuffle.partitions", 2)

    def run(job, rows, *columns, source="order_updates"):
        if rows:
            table(spark, source, rows).write.mode("append").parquet(f"{tmp_path}/inbox")
        job.start(
            spark.readStream.schema(to_ddl(TABLES[source])).parquet(f"{tmp_path}/inbox")
        ).awaitTermination()
        return sorted(collect_rows(job.read().select(*columns)))

    return run


def crash_after_write(job):
    """Patch the job to fail after writing its tables but before committing the batch to the checkpoint."""
    original_store = job.store

    def store_and_crash(changes, batch):
        original_store(changes, batch)
        raise OSError("crash")

    job.store = store_and_crash
    return job


def test_batch_retry_after_crash_is_idempotent(spark, tmp_path, deliver):
    def make_job():
        return LiveReconciliation(spark, f"{tmp_path}/job")

    assert deliver(
        make_job(), [make_order(1)], "gross_orders", source="order_docs"
    ) == [(1,)]
    with pytest.raises(StreamingQueryException, match="crash"):
        deliver(crash_after_write(make_job()), [make_order(2)], source="order_docs")
    assert deliver(make_job(), [], "gross_orders", source="order_docs") == [(2,)]
    assert deliver(
        make_job(),
        [make_order(3), make_order(4, created_at="?")],
        "gross_orders",
        source="order_docs",
    ) == [(3,)]


def test_missing_checkpoint_fails_instead_of_skipping_rows(spark, tmp_path, deliver):
    for order_id in (1, 2):
        deliver(
            LiveOrders(spark, f"{tmp_path}/job"),
            [make_order_update(order_id, "created", 0, order_id)],
            "order_id",
        )
    copytree(
        tmp_path / "job", tmp_path / "restored", ignore=ignore_patterns("checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="behind its tables"):
        deliver(
            LiveOrders(spark, f"{tmp_path}/restored"),
            [make_order_update(3, "created", 0, 3)],
        )


def test_page_ingest_deduplicates_responses_and_quarantines_bad_records(
    spark, tmp_path, deliver
):
    page = make_response(
        1, make_page_body(make_order(1), make_order(2, created_at=None))
    )
    corrupt_page = make_response(2, "<html>")
    with pytest.raises(StreamingQueryException, match="crash"):
        deliver(
            crash_after_write(PageIngest(spark, f"{tmp_path}/job")),
            [page, page, corrupt_page],
            source="order_pages",
        )
    job = PageIngest(spark, f"{tmp_path}/job")
    next_batch = [page, corrupt_page, make_response(3, make_page_body(make_order(1)))]
    assert deliver(
        job, next_batch, "order_rows", "line_rows", source="order_pages"
    ) == [(2, 2)]
    assert collect_rows(job.corrupt_pages.read().select("raw_text")) == [("<html>",)]
    assert collect_rows(job.invalid_documents.read().select("id", "reason")) == [
        (2, "missing_created_at")
    ]
    previous_path, current_path = sorted(
        map(str, (tmp_path / "job/journal").glob("0*"))
    )
    assert previous_path in job.superseded() and current_path not in job.superseded()


def test_job_resumes_after_replay_and_rejects_second_replay(spark, tmp_path, deliver):
    job = LiveOrders(spark, str(tmp_path))
    history_df = table(spark, "order_updates", [make_order_update(2, "paid", 1)])
    job.replay(history_df, "received_at", batches=2)
    assert deliver(
        job,
        [make_order_update(1, "created", 0), make_order_update(3, "created", 2, 2)],
        "update_id",
    ) == [(2,), (3,)]
    with pytest.raises(FileExistsError):
        job.replay(history_df, "received_at")


def test_out_of_order_update_does_not_restore_deleted_order(spark, tmp_path, deliver):
    job = LiveOrders(spark, f"{tmp_path}/job")
    assert deliver(job, [make_order_update(1, "created", 0)], "update_id") == [(1,)]
    assert deliver(job, [make_order_update(3, "deleted", 2)], "update_id") == []
    assert deliver(job, [make_order_update(2, "paid", 1)], "update_id") == []


def test_refund_ledger_records_earliest_successful_transaction_version(
    spark, tmp_path, deliver
):
    def make_refund_update(update_id, *transactions):
        return make_order_update(
            update_id,
            "refunded",
            update_id,
            refunds=[{"id": 5, "transactions": list(transactions)}],
        )

    job = RefundLedger(spark, f"{tmp_path}/job")
    missing_id_update = make_refund_update(
        3, make_refund_transaction(9), make_refund_transaction(1, id=None)
    )
    assert deliver(
        job,
        [
            make_refund_update(1, make_refund_transaction(7, status="pending")),
            missing_id_update,
        ],
        "amount",
    ) == [(9,)]
    next_batch = [
        make_refund_update(2, make_refund_transaction(8), make_refund_transaction(6)),
        missing_id_update,
        make_order_update(4, "deleted", 4),
    ]
    assert deliver(job, next_batch, "booked_at", "amount") == [
        (to_naive(time_after_start(hours=2)), 8)
    ]
    assert collect_rows(job.without_id.read().select("update_id", "amount")) == [(3, 1)]


def test_unpaid_alert_fires_on_timeout_and_is_retracted_by_late_update(
    spark, tmp_path, deliver
):
    job = UnpaidOrders(spark, f"{tmp_path}/job")
    pending_orders = [
        make_order_update(order_id, "created", 0, order_id, financial_status="pending")
        for order_id in (1, 2)
    ]
    assert (
        deliver(
            job, [*pending_orders, make_order_update(3, "created", 71, 3)], "order_id"
        )
        == []
    )
    assert deliver(job, [make_order_update(4, "updated", 72, 3)], "order_id") == [
        (1,),
        (2,),
    ]
    assert deliver(
        job,
        [make_order_update(5, "paid", 72, 1), make_order_update(6, "paid", 73, 2)],
        "order_id",
    ) == [(2,)]


def test_cancellation_matches_out_of_order_and_earlier_creation_retracts_match(
    spark, tmp_path, deliver
):
    job = QuickCancellations(spark, f"{tmp_path}/job")
    assert (
        deliver(job, [make_order_update(3, "cancelled", 30)], "seconds_to_cancel") == []
    )
    assert deliver(job, [make_order_update(2, "created", 6)], "seconds_to_cancel") == [
        (24 * 3600,)
    ]
    assert deliver(job, [make_order_update(1, "created", 0)], "seconds_to_cancel") == []


def test_order_is_reassigned_to_windows_of_earliest_on_time_update(
    spark, tmp_path, deliver
):
    def expected_windows(last_start_hour):
        return [
            (to_naive(time_after_start(hours=last_start_hour - offset)), 1)
            for offset in (18, 12, 6, 0)
        ]

    job = SlidingSales(spark, f"{tmp_path}/job")
    late_update = make_order_update(
        1, "created", -60, received_at=time_after_start(hours=0)
    )
    assert deliver(
        job,
        [make_order_update(3, "created", 7), late_update],
        "window_start",
        "order_count",
    ) == expected_windows(6)
    assert deliver(
        job,
        [make_order_update(2, "created", 0), late_update],
        "window_start",
        "order_count",
    ) == expected_windows(0)
    assert collect_rows(job.late.read().select("update_id")) == [(1,)]


def test_late_update_merges_two_sessions(spark, tmp_path, deliver):
    job = FeedSessions(spark, f"{tmp_path}/job")
    columns = ("session_start", "messages", "silence_before_seconds")
    initial_updates = [
        make_order_update(1, "created", 0),
        make_order_update(2, "paid", 4),
    ]
    assert deliver(job, initial_updates, *columns) == [
        (to_naive(time_after_start(hours=0)), 1, None),
        (to_naive(time_after_start(hours=4)), 1, 4 * 3600),
    ]
    assert deliver(
        job, [make_order_update(3, "edited", 2), *initial_updates], *columns
    ) == [(to_naive(time_after_start(hours=0)), 3, None)]
