"""Tests for report publishing. The invalid pages are synthetic and the storage failure is simulated."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.building import (
    time_after_start,
    line,
    listed,
    make_order,
    make_page_body,
    make_response,
    table,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows
from tillbook import DEFAULT_PERIOD, build_reports
from tillbook.common.files import HadoopFileSystem
from tillbook.jobs import cleaning
from tillbook.jobs.export import (
    ExportConfig,
    export_documents,
    export_download,
    export_with_quarantine,
)
from tillbook.jobs.spec_export import export_by_spec
from tillbook.operators.reports import compute_control_totals
from tillbook.plans.exports import export_store_reports, resume_store_exports
from tillbook.schemas import REPORTS
from tillbook.sinks.report_folder import ReportFolder


def get_file_mtimes(*folders):
    return {
        path: path.stat().st_mtime_ns
        for folder in folders
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def get_store_file_mtimes(folder, store):
    return get_file_mtimes(*(folder.locations(report)[store] for report in REPORTS))


def read_published_orders(folder):
    return sorted(collect_rows(folder.read("order_audit").select("store", "order_id")))


def test_invalid_store_is_rejected_with_reasons_and_keeps_previous_output(
    spark, tmp_path
):
    stores = ["corrupt", "cut", "fine", "invalid"]
    folder = ReportFolder(spark, str(tmp_path))
    export_documents(
        table(spark, "order_docs", [make_order(1, store=store) for store in stores]),
        folder,
        ExportConfig(stores),
    )
    invalid_order = make_order(3, line_items=[line(quantity="?")])
    responses = [
        make_response(1, "<html>", store="corrupt"),
        make_response(2, make_page_body(make_order(2)), store="cut", next_token="lost"),
        make_response(3, "slow down", store="fine", http_status=429),
        make_response(4, make_page_body(make_order(2)), store="fine", attempt=2),
        make_response(
            5,
            make_page_body(
                make_order(2), {**invalid_order, "created_at": "1999-01-01"}
            ),
            store="invalid",
        ),
        make_response(6, make_page_body(make_order(2)), store="unlisted"),
    ]
    result = export_download(
        table(spark, "order_pages", responses), folder, ExportConfig(stores)
    )
    expected_failures = {
        "corrupt": {"corrupt_page": 1},
        "cut": {"incomplete_pull": 1},
        "invalid": {"bad_line_quantity": 1},
    }
    assert (result.written, result.failed) == (["fine"], expected_failures)
    assert folder.newest_commit().record["failed"] == expected_failures
    assert read_published_orders(folder) == [
        ("corrupt", 1),
        ("cut", 1),
        ("fine", 2),
        ("invalid", 1),
    ]


def test_export_store_reports_filters_by_store_and_period(spark, tmp_path):
    body = make_page_body(make_order(1), make_order(2, created_at="2026-04-01"))
    pages = [make_response(1, body), make_response(2, body, store="south")]
    data_dir = write_tables(
        tmp_path, {"order_pages": pages, "stores": [listed("north"), listed("south")]}
    )
    period = replace(DEFAULT_PERIOD, start=datetime(2026, 3, 1))
    totals_df = export_store_reports(
        spark, data_dir, only_stores=["south"], period=period
    )
    assert (
        collect_rows(totals_df.select("store", "status", "row_count"))
        == [("south", "written", 1)] * 5
    )


def test_quarantine_preserves_raw_page_and_full_document(spark, tmp_path):
    responses = [
        make_response(1, '{"orders": [{"id": 9}'),
        make_response(
            2, make_page_body(make_order(1), make_order(2, created_at="soon"))
        ),
    ]
    folder = ReportFolder(spark, str(tmp_path))
    result = export_with_quarantine(
        table(spark, "order_pages", responses), folder, ExportConfig(["north"])
    )
    corrupt_pages_df = spark.read.parquet(f"{result.quarantine}/corrupt_pages")
    invalid_documents_df = spark.read.parquet(f"{result.quarantine}/invalid_documents")
    assert collect_rows(corrupt_pages_df.select("response_id", "raw_text")) == [
        (1, responses[0]["body"])
    ]
    assert collect_rows(
        invalid_documents_df.select("id", "reason", "line_items.sku")
    ) == [(2, "bad_created_at", ["TEE"])]
    assert read_published_orders(folder) == [("north", 1)]
    assert result.left_out == {"north": {"bad_created_at": 1, "corrupt_page": 1}}


def test_rerun_overwrites_only_selected_store_even_when_result_is_empty(
    spark, tmp_path
):
    documents_df = table(
        spark,
        "order_docs",
        [make_order(1, store="north"), make_order(2, store="south")],
    )
    folder = ReportFolder(spark, str(tmp_path))
    export_documents(documents_df, folder, ExportConfig(["north", "south"]))
    north_mtimes = get_store_file_mtimes(folder, "north")
    rerun_config = ExportConfig(
        ["south"], replace(DEFAULT_PERIOD, start=datetime(2026, 3, 1))
    )
    for _ in range(2):
        export_documents(documents_df, folder, rerun_config)
    assert get_store_file_mtimes(folder, "north") == north_mtimes
    assert [
        spark.read.parquet(f"{archive}/order_audit").count()
        for archive in folder.superseded()
    ] == [1, 0]
    for report in REPORTS:
        assert collect_rows(folder.read(report).select("store")) == [("north",)]
        assert collect_rows(
            spark.read.parquet(f"{tmp_path}/reports/*/{report}").select("store")
        ) == [("north",)]
        assert spark.read.parquet(f"{tmp_path}/reports/south/{report}").columns == list(
            REPORTS[report]
        )


def test_output_names_set_directories_and_commits_record_exclusions_and_failures(
    spark, tmp_path
):
    orders = [
        make_order(1),
        make_order(2, store="south"),
        make_order(3, store="south", created_at="?"),
        make_order(4, store="east"),
    ]
    documents_df = table(spark, "order_docs", orders)
    folder = ReportFolder(spark, str(tmp_path))
    output_names = {"north": "../n*", "south": "_s", "east": "same", "west": "same"}
    export_documents(
        documents_df,
        folder,
        ExportConfig(list(output_names), output_names=output_names),
    )
    commit_record = folder.newest_commit().record
    assert commit_record["left_out"] == {"south": {"bad_created_at": 1}}
    assert commit_record["failed"] == {
        "east": {"name_clash": 1},
        "west": {"name_clash": 1},
    }
    assert sorted(path.name for path in (tmp_path / "reports").iterdir()) == [
        "%2E.%2Fn%2A",
        "%5Fs",
    ]

    renamed_config = ExportConfig(
        ["north", "south"], output_names=output_names | {"north": "new"}
    )
    assert export_documents(
        documents_df, folder, renamed_config, strict=True
    ).failed == {"south": {"bad_created_at": 1}}
    assert sorted(path.name for path in (tmp_path / "reports").iterdir()) == [
        "%5Fs",
        "new",
    ]
    assert read_published_orders(folder) == [("north", 1), ("south", 2)]
    with pytest.raises(ValueError, match="share one place"):
        export_documents(
            documents_df, folder, ExportConfig(["east"], output_names={"east": "new"})
        )


def test_commit_with_interrupted_moves_is_fully_readable_and_recovered_by_next_export(
    spark, tmp_path, monkeypatch
):
    def make_documents_df(order_id):
        return table(
            spark,
            "order_docs",
            [make_order(order_id, store=store) for store in config.stores],
        )

    def failing_move(fs, source, target):
        if target.endswith("reports/south"):
            raise OSError("storage is down")
        original_move(fs, source, target)

    folder = ReportFolder(spark, str(tmp_path))
    config = ExportConfig(["north", "south"], name="second")
    original_move = HadoopFileSystem.move
    export_documents(make_documents_df(1), folder, replace(config, name="first"))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(HadoopFileSystem, "move", failing_move)
        export_documents(make_documents_df(2), folder, config)
    assert read_published_orders(folder) == [("north", 2), ("south", 2)]
    assert export_documents(make_documents_df(2), folder, config).written == []
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/reports/*/order_audit").select("order_id")
    ) == [(2,), (2,)]


def test_run_number_increments_when_no_store_completes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"order_docs": [make_order()], "stores": [listed("north"), listed("south")]},
    )
    completion_run_by_store = dict(
        collect_rows(
            resume_store_exports(spark, data_dir).select("store", "finished_in_run")
        )
    )
    assert completion_run_by_store == {"north": 2, "south": 2}


def test_interrupted_export_hides_partial_writes_and_resumes_pending_stores(
    spark, tmp_path, monkeypatch
):
    documents_df = table(
        spark, "order_docs", [make_order(1, store="east"), make_order(2, store="west")]
    )
    folder = ReportFolder(spark, str(tmp_path))
    config = ExportConfig(["east", "west"], name="nightly", wave_starts=["m"])
    original_write_dataset = ReportFolder.write_dataset

    def failing_write(self, report, df, stores, staging):
        if report == "line_audit" and "west" in stores:
            raise OSError("storage is down")
        original_write_dataset(self, report, df, stores, staging)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(ReportFolder, "write_dataset", failing_write)
        export_documents(documents_df, folder, config)
    assert read_published_orders(folder) == [("east", 1)]

    east_mtimes = get_store_file_mtimes(folder, "east")
    result = export_documents(documents_df, ReportFolder(spark, str(tmp_path)), config)
    assert (result.written, result.already_finished) == (["west"], ["east"])
    assert get_store_file_mtimes(folder, "east") == east_mtimes
    for report, expected_df in build_reports(documents_df).items():
        assert_same_rows(folder.read(report), expected_df)

    all_mtimes = get_file_mtimes(tmp_path)
    assert export_documents(documents_df, folder, config).written == []
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_csv_preserves_special_characters_headers_and_sort_order(
    spark, setting, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    labels = [
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "x\\",
        "a\nb",
        "a\r\nb",
        "\r",
        " pad ",
        "#",
        "\U0001f455",
        "é",
        "",
        "\x00",
    ]
    documents_df = table(
        spark,
        "order_docs",
        [
            make_order(
                week,
                created_at=time_after_start(weeks=week).isoformat(),
                currency=currency,
                line_items=[*map(line, labels)],
            )
            for week in (2, 0, 1)
            for currency in (None, "", "EUR")
        ],
    )
    folder = ReportFolder(spark, str(tmp_path), "csv")
    export_documents(documents_df, folder, ExportConfig(["north", "idle"]))
    for report, expected_df in build_reports(documents_df).items():
        assert_same_rows(folder.read(report), expected_df)

    def read_sort_keys_per_file(store):
        keys_per_file = []
        for path in sorted(
            Path(folder.locations("sku_weekly_detail")[store]).glob("*.csv")
        ):
            with path.open(newline="", encoding="utf-8") as file:
                header, *rows = csv.reader(file)
            assert header == list(REPORTS["sku_weekly_detail"])
            keys_per_file.append([(row[1], row[3]) for row in rows])
        return keys_per_file

    sort_keys = sum(read_sort_keys_per_file("north"), [])
    assert sort_keys == sorted(sort_keys)
    assert {sku for _, sku in sort_keys} == set(labels)
    assert read_sort_keys_per_file("idle") == [[]]
    assert ReportFolder(spark, str(tmp_path)).file_format == "csv"
    with pytest.raises(ValueError, match="holds csv reports"):
        ReportFolder(spark, str(tmp_path), "parquet")


def test_concurrent_report_writes_from_in_memory_documents_do_not_interfere(
    spark, tmp_path
):
    documents_df = table(
        spark,
        "order_docs",
        [
            make_order(order_id, line_items=[line(quantity=order_id)] * 500)
            for order_id in range(300)
        ],
    )
    folder = ReportFolder(spark, str(tmp_path))
    folder.publish(build_reports(documents_df), ["north"], run=1)
    totals_df = compute_control_totals(folder.read_all(), folder.status())
    assert collect_rows(totals_df.select("net_units")) == [(500 * sum(range(300)),)] * 5


def test_export_by_spec_reports_invalid_specs_and_writes_one_partition_per_valid_spec(
    spark, tmp_path, caplog
):
    date_range = {
        "start_local": datetime(2025, 1, 1),
        "end_local": datetime(2026, 1, 1),
    }
    base_spec = {"store": "north", "time_zone": "UTC", **date_range}
    overrides = [
        {},
        {"time_zone": "Asia/Tokyo"},
        {"time_zone": "Mars/Olympus"},
        {"end_local": datetime(2024, 1, 1)},
    ]
    specs_df = table(
        spark,
        "export_specs",
        [
            {**base_spec, **override, "export_id": export_id}
            for export_id, override in enumerate(overrides)
        ],
    )
    export_by_spec(table(spark, "order_docs", [make_order()]), specs_df, str(tmp_path))
    assert sorted(
        path.name for path in (tmp_path / "summaries").glob("export_id=*")
    ) == ["export_id=0", "export_id=1"]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_specs").select(
        "export_id", "problem"
    )
    assert sorted(collect_rows(rejected_df)) == [
        (2, "unknown_zone"),
        (3, "reversed_range"),
    ]
    assert "2 export specs" in caplog.text


def test_union_of_valid_and_quarantined_documents_equals_input(spark, tmp_path):
    invalid_order = make_order(None, created_at="")
    documents_df = table(
        spark,
        "order_docs",
        [
            make_order(1),
            make_order(1),
            invalid_order,
            invalid_order,
            make_order(2, total_price="12,50"),
        ],
    )
    valid_df, quarantined_df = cleaning.quarantine_invalid(documents_df, str(tmp_path))
    assert quarantined_df.count() == 2
    assert_same_rows(
        valid_df.unionByName(quarantined_df.select(documents_df.columns)), documents_df
    )


def test_deduplication_writes_latest_downloads_and_never_overwrites(spark, tmp_path):
    expected = [
        make_order(1, fetched_at=time_after_start(days=40), total_price="7"),
        make_order(1, store="south"),
        make_order(None),
        make_order(None),
    ]
    documents_df = table(spark, "order_docs", [make_order(1), expected[0], *expected])
    assert_same_rows(
        cleaning.deduplicate(documents_df, f"{tmp_path}/kept"),
        table(spark, "order_docs", expected),
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cleaning.deduplicate(documents_df, f"{tmp_path}/kept")
