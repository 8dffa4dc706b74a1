"""Tests for the command-line interface. The corrupt page is synthetic."""

from __future__ import annotations

import json

import pytest

from tests.building import (
    listed,
    make_order,
    make_page_body,
    make_response,
    write_tables,
)
from tillbook.cli import EXIT_STORES_REJECTED, main
from tillbook.plans.catalog import all_queries


@pytest.fixture
def data_dir(spark, tmp_path):
    pages = [
        make_response(
            1, make_page_body(make_order(1, created_at="2025-06-02T23:30:00Z"))
        ),
        make_response(2, "{", store="south"),
    ]
    tables = {
        "order_pages": pages,
        "order_docs": [make_order()],
        "stores": [listed("north"), listed("south")],
    }
    return write_tables(tmp_path / "input", tables)


def test_export_reports_rejected_store_and_locate_lists_published_reports(
    spark, data_dir, tmp_path, capsys
):
    output_args = ["--output", f"{tmp_path}/reports"]
    period_args = ["--start", "2025-06-02", "--end", "2025-06-02", "--zone", "UTC"]
    assert (
        main(
            [
                "export",
                "--input",
                data_dir,
                *period_args,
                *output_args,
                "--format",
                "csv",
            ]
        )
        == EXIT_STORES_REJECTED
    )
    result = json.loads(capsys.readouterr().out)
    assert (result["written"], result["failed"]) == (
        ["north"],
        {"south": {"corrupt_page": 1}},
    )
    assert main(["locate", *output_args]) == 0
    locations = dict(
        line.split("\t")[1:] for line in capsys.readouterr().out.splitlines()
    )
    assert spark.read.csv(locations["order_audit"], header=True).count() == 1


def test_run_writes_result_alongside_query_output_tables(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "run",
                "deduplicate_order_docs",
                "--input",
                data_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert [
        spark.read.parquet(f"{tmp_path}/out/{name}").count()
        for name in ("result", "retained")
    ] == [1, 1]


def test_run_accepts_custom_date_range_and_time_zone(spark, tmp_path):
    documents = [make_order(1), make_order(2, created_at="2027-01-03T20:00:00Z")]
    arguments = [
        "run",
        "weekly_summary",
        "--input",
        write_tables(tmp_path / "input", {"order_docs": documents}),
    ]
    tokyo_args = [
        "--start",
        "2027-01-01",
        "--end",
        "2027-01-04",
        "--zone",
        "Asia/Tokyo",
    ]
    for name, options, expected_week in (
        ("tokyo", tokyo_args, "2027-01-04"),
        ("usual", [], "2025-06-02"),
    ):
        assert main([*arguments, *options, "--output", f"{tmp_path}/{name}"]) == 0
        assert [
            str(row.week)
            for row in spark.read.parquet(f"{tmp_path}/{name}/result").collect()
        ] == [expected_week]


def test_compare_reports_rows_removed_by_strict_export(spark, tmp_path):
    documents = [
        make_order(1),
        make_order(2, store="south"),
        make_order(3, store="south", created_at=None),
    ]
    data_dir = write_tables(
        tmp_path / "input",
        {"order_docs": documents, "stores": [listed("north"), listed("south")]},
    )
    arguments = ["export", "--source", "order_docs", "--input", data_dir, "--output"]
    assert main([*arguments, f"{tmp_path}/lenient"]) == 0
    assert main([*arguments, f"{tmp_path}/strict", "--strict"]) == EXIT_STORES_REJECTED
    assert [path.name for path in (tmp_path / "strict/reports").iterdir()] == [
        "north_weekly"
    ]
    assert (
        main(
            [
                "compare",
                f"{tmp_path}/lenient",
                f"{tmp_path}/strict",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    changes = spark.read.parquet(f"{tmp_path}/out/changes").collect()
    assert [(row.store, row.change_kind) for row in changes] == [
        ("south", "removed")
    ] * 5


def test_run_rejects_existing_output_and_locate_rejects_unpublished_folder(data_dir):
    for arguments in (["run", "weekly_summary", "--input", data_dir], ["locate"]):
        with pytest.raises(SystemExit, match="2"):
            main([*arguments, "--output", data_dir])


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_query"],
        ["export", "--zone", "Mars/Olympus"],
        ["export", "--source", "order_docs", "--quarantine"],
    ],
)
def test_invalid_arguments_fail_fast(arguments):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, "--input", "unused", "--output", "unused"])
