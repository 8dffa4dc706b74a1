"""Tests for page parsing and cursor pagination. The corrupt response bodies are synthetic."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from tests.building import line, make_order, make_page_body, make_response, table
from tests.comparing import collect_rows
from tillbook.common.frames import create_local_df
from tillbook.operators import downloads
from tillbook.operators.lines import explode_order_lines
from tillbook.operators.orders import build_order_facts
from tillbook.sources import pages

VALID_BODIES = [
    "{}",
    ' {"orders": null}\r\n',
    '{"orders": [null], "next": {"orders": 1}}',
    '{"orders": [{"id": 1, "total_price": 5.5, "total_shipping_price_set": [], "note": {"id": "x"}}]}',
    make_page_body(make_order(line_items=[line('a "b"\r\nc')]), indent=2),
]
CORRUPT_BODIES = [
    None,
    "",
    "null",
    "<html></html>",
    '[{"orders": []}]',
    '{"orders": [{"id": 1}, {"id": 2',
    '{"orders": [{"id": 1}]} trailing',
    '{"orders": []}{"orders": []}',
    '{"orders": []},{"orders": []}',
    '{"orders": []}]}',
    "{'orders': []}",
    '{"orders": [{"total_price": NaN}]}',
    '{"orders": [{"total_price": 01.5}]}',
    '{"orders": [{"total_price": 1.}]}',
    '{"orders": [{"name": "raw\nbreak"}]}',
    '{"orders": {"id": 1}}',
    '{"orders": [7]}',
    '{"orders": [{"id": "1"}]}',
    '{"orders": [{"id": 1}, {"refunds": [{"transactions": [{"id": 1.5}]}]}]}',
]


def make_pages_df(spark, bodies, store="north"):
    return create_local_df(
        spark, [(store, body) for body in bodies], "store STRING, body STRING"
    )


def test_page_must_be_single_well_formed_object_matching_schema(spark):
    parsed_df = pages.parse_pages(
        make_pages_df(spark, VALID_BODIES + CORRUPT_BODIES)
    ).select("body", "is_corrupt")
    assert dict(collect_rows(parsed_df)) == dict.fromkeys(
        VALID_BODIES, False
    ) | dict.fromkeys(CORRUPT_BODIES, True)


def test_corrupt_pages_keep_raw_body_and_yield_no_documents(spark):
    content = pages.split_page_content(
        pages.explode_pages(make_pages_df(spark, VALID_BODIES + CORRUPT_BODIES))
    )
    assert Counter(body for _, body in collect_rows(content.corrupt_pages)) == Counter(
        CORRUPT_BODIES
    )
    documents_df = content.documents.select("id", "total_price")
    assert Counter(collect_rows(documents_df)) == Counter(
        [(None, None), (1, "5.5"), (1, "10")]
    )


@pytest.mark.parametrize("quote", ["", '"'])
def test_quoted_and_unquoted_numbers_parse_without_float_rounding(spark, quote):
    max_amount, precise_amount, fractional_quantity = (
        f"{quote}{n}{quote}"
        for n in (
            "99999999999999.9999",
            "1.00004999999999999999",
            "0.299999999999999999e1",
        )
    )
    body = f"""{{"orders": [{{"name": "a \\"b\\": 1.5, c", "total_price" : {max_amount},
        "total_shipping_price_set": {{"shop_money": {{"amount": {precise_amount}}}}},
        "line_items": [{{"price":{precise_amount},"quantity":{fractional_quantity}
    }}]}}]}}"""
    facts_df = explode_order_lines(
        build_order_facts(pages.explode_pages(make_pages_df(spark, [body])))
    )
    assert collect_rows(
        facts_df.select(
            "order_name",
            "gross_total",
            "shipping_amount",
            "unit_price",
            "gross_quantity",
        )
    ) == [('a "b": 1.5, c', Decimal("99999999999999.9999"), 1, 1, 2)]


def test_shipping_price_set_must_be_single_json_object(spark):
    valid_json = '{"shop_money":{"amount":99999999999999.9999}}'
    expected = {
        valid_json: Decimal("99999999999999.9999"),
        f"{valid_json},{{}}": 0,
        f"{valid_json}] junk": 0,
        f"[{valid_json}]": 0,
    }
    facts_df = build_order_facts(
        table(
            spark,
            "order_docs",
            [make_order(total_shipping_price_set=text) for text in expected],
        )
    )
    assert (
        dict(
            collect_rows(facts_df.select("total_shipping_price_set", "shipping_amount"))
        )
        == expected
    )


@pytest.mark.parametrize("store", ["north", "007", "a/b=c %41", ""])
def test_landing_round_trip_preserves_store_and_content(spark, tmp_path, store):
    original_df = make_pages_df(spark, VALID_BODIES + CORRUPT_BODIES, store)
    pages.land_pages(original_df, f"{tmp_path}/landed")
    landed_df = pages.read_landed_pages(spark, f"{tmp_path}/landed")
    content_exprs = ("store", "is_corrupt", "to_json(orders)")
    expected_df, actual_df = (
        pages.parse_pages(df).selectExpr(*content_exprs)
        for df in (original_df, landed_df)
    )
    assert Counter(collect_rows(actual_df)) == Counter(collect_rows(expected_df))


def test_reads_one_multiline_page_per_file(spark, tmp_path):
    for store, order_id in [("north", 1), ("north", 2), ("south", 1)]:
        (tmp_path / f"store={store}").mkdir(exist_ok=True)
        (tmp_path / f"store={store}" / f"{order_id}.json").write_text(
            make_page_body(make_order(order_id), indent=2)
        )
    store_dirs = {store: f"{tmp_path}/store={store}" for store in ("north", "south")}
    for pages_df in (
        pages.read_landed_pages(spark, str(tmp_path), page_per_file=True),
        pages.read_store_folders(spark, store_dirs, page_per_file=True),
    ):
        documents_df = pages.explode_pages(pages_df).select("store", "id")
        assert sorted(collect_rows(documents_df)) == [
            ("north", 1),
            ("north", 2),
            ("south", 1),
        ]


def test_empty_landing_dir_yields_no_pages_and_missing_dir_raises(spark, tmp_path):
    assert pages.read_landed_pages(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        pages.read_landed_pages(spark, f"{tmp_path}/mistyped")


def test_assigns_page_numbers_to_long_broken_and_cyclic_cursor_chains(spark):
    def make_chain(pull_id, length, last_cursor=None):
        tokens = [None, *map(str, range(1, length)), last_cursor]
        return [
            make_response(
                1000 * pull_id + i,
                "{}",
                pull_id=pull_id,
                page_token=token,
                next_token=next_token,
            )
            for i, (token, next_token) in enumerate(zip(tokens, tokens[1:]))
        ]

    complete = make_chain(1, 129)
    cyclic = make_chain(2, 5, last_cursor="2")
    broken = make_chain(3, 6)
    del broken[3]
    resolved_df = downloads.resolve_cursor_chains(
        table(spark, "order_pages", complete + cyclic + broken)
    )
    assert sorted(
        collect_rows(resolved_df.select("response_id", "page_number", "chain_complete"))
    ) == [
        *((1000 + i, i + 1, True) for i in range(129)),
        *((2000 + i, i + 1, False) for i in range(5)),
        *((3000 + i, i + 1 if i < 3 else None, False) for i in (0, 1, 2, 4, 5)),
    ]


def test_schema_drift_counts_page_with_duplicate_json_key(spark):
    page = make_response(1, '{"orders": [{"id": 1, "tag": "a", "tag": 2}]}')
    drift_df = downloads.detect_schema_drift(table(spark, "order_pages", [page, page]))
    assert sorted(
        collect_rows(
            drift_df.select("key_name", "json_type", "occurrences", "is_declared")
        )
    ) == [
        ("id", "number", 1, True),
        ("tag", "number", 1, False),
    ]
