"""Generate small random tables with frequent edge-case values, ties and duplicates.

All data is synthetic. The malformed pages and unparseable values are intentional.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from tests.building import (
    Record,
    time_after_start,
    listed,
    make_page_body,
    make_response,
)
from tillbook.operators.orders import AMOUNT_FIELDS

STORES = ["north", "south", "a/b=c %41*{x}", "007", "zoë's [shop]", ""]
UNLISTED_STORE = "unlisted"

MONEY = [
    "19.99",
    "19.99",
    "5",
    "25.00",
    "0.70",
    "0.10",
    "0.80",
    "100.005",
    "33.3333",
    "7.5",
]
UNPARSEABLE_MONEY = [" ", "12,50", "1e14", "\t7", "٣"]
EDGE_CASE_MONEY = [
    None,
    "",
    " 4.50 ",
    "-3.10",
    "0",
    "1e2",
    "2.5E-1",
    ".5",
    "+5.",
    "0.00005",
    *UNPARSEABLE_MONEY,
]
EDGE_CASE_QUANTITIES = [None, "", "0", "-1", "2.9", "-0.5", " 3 ", "1e1", "7", "+2"]
UNPARSEABLE_QUANTITIES = ["many", " ", "2147483648"]
BOUNDARY_TIMESTAMPS = [
    "2025-01-01T00:00:00+01:00",
    "2024-12-31T23:59:59+01:00",
    "2024-12-31T11:00:00-12:00",
    "2026-05-17T23:59:59+02:00",
    "2026-05-17T21:59:59.500Z",
    "2026-05-18T11:59:59+14:00",
    "2025-03-30T21:59:59Z",
    "2025-03-30 22:00:00",
    "2025-03-09T01:30:00Z",
    "2025-10-26T00:55:00Z",
    "2025-10-26T01:02:00.250Z",
    " 2025-06-30T22:00:00Z ",
    "2025-12-31",
]
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "not recorded",
    "2025-02-30",
    "2025-06",
    "2025-06-02T12:00",
]
SKUS = ["A", "A", "B", "B", "C", "D", "E", "a", "Ａ", "\U0001f455", "", None]
TITLES = [
    "Tee",
    "Tee ",
    "Te",
    "Cap",
    'Hat, "big"\\',
    "Café",
    "Café",
    "a\r\nb",
    "\U0001f455e",
    "Top",
    "",
    None,
]


class _MessyDataGenerator(Random):
    def mostly(
        self, common_values: list, rare_values: list, rare_probability: float = 0.15
    ) -> object:
        return self.choice(
            rare_values if self.random() < rare_probability else common_values
        )

    def money(self) -> object:
        return self.mostly(MONEY, EDGE_CASE_MONEY)

    def quantity(self) -> object:
        return self.mostly(
            [self.mostly(["1", "2", "3"], EDGE_CASE_QUANTITIES)],
            UNPARSEABLE_QUANTITIES,
            0.01,
        )

    def time(self) -> object:
        typical_time = time_after_start(
            weeks=self.choice([0, 0, 1, 2, 3, 8, 9, 15, 30, 44, 46, 48]),
            seconds=self.choice([0, 600, 1201]),
        )
        return self.mostly(
            [self.mostly([typical_time.isoformat()], BOUNDARY_TIMESTAMPS)],
            UNPARSEABLE_TIMESTAMPS,
            0.04,
        )

    def entries(self, entry_factory, sizes: list[int]) -> list | None:
        return self.mostly(
            [
                [
                    self.mostly([entry_factory()], [None], 0.03)
                    for _ in range(self.choice(sizes))
                ]
            ],
            [None],
            0.05,
        )

    def line(self) -> Record:
        sku = self.choice(SKUS)
        return {
            "id": self.choice([1, 2, 3, 4, None]),
            "sku": sku,
            "title": self.mostly(
                [TITLES[SKUS.index(sku)]], TITLES, 0.04 if sku else 0.8
            ),
            "variant_title": self.mostly(["M"], ["L", "", None], 0.3),
            "quantity": self.quantity(),
            "price": self.money(),
            "total_discount": self.mostly(["0"], [self.money()], 0.4),
        }

    def transaction(self) -> Record:
        return {
            "id": self.choice([1, 2, 3, None]),
            "kind": self.mostly(["refund", "REFUND"], ["void", " refund", None]),
            "status": self.mostly(
                ["success", "Success"], ["pending", "failure", None], 0.3
            ),
            "amount": self.money(),
        }

    def refund(self) -> Record:
        return {
            "id": self.choice([1, 2, None]),
            "created_at": self.time(),
            "note": self.choice([None, "", "too small", "too small; came late"]),
            "transactions": self.entries(self.transaction, [0, 1, 1, 3]),
            "refund_line_items": self.entries(
                lambda: {
                    "line_item_id": self.choice([1, 2, 9, None]),
                    "quantity": self.quantity(),
                },
                [0, 1, 2],
            ),
        }

    def document(self, order_id: int | None) -> Record:
        edge_case_shipping = [
            None,
            "waived",
            "[]",
            "6.50",
            '{"shop_money":null}',
            '{"shop_money":{"amount":6.5}}',
        ]
        edge_case_shipping += [
            "{'shop_money':{'amount':'1'}}",
            '{"shop_money":{"amount":"1"}} x',
            '{"shop_money":{"amount":"1"}',
        ]
        edge_case_names = [
            None,
            "draft",
            "#7 ",
            "X-0012",
            "#5\n",
            "#" + "9" * 18,
            "#" + "1" * 19,
            "#65535",
            "#65536",
        ]
        return {
            "id": order_id,
            "name": self.mostly([f"#{order_id}"], edge_case_names),
            "created_at": self.time(),
            "cancelled_at": self.mostly([None], ["", "2025-07-01T00:00:00Z", " "]),
            "financial_status": self.mostly(
                ["paid", "pending", "authorized"], [None, "Paid", "partially_paid"]
            ),
            "currency": self.mostly(["EUR"], ["USD", "eur", "", None], 0.3),
            "total_shipping_price_set": self.mostly(
                ['{"shop_money":{"amount":"4.90"}}'], edge_case_shipping, 0.4
            ),
            **{field: self.money() for field in AMOUNT_FIELDS.values()},
            "line_items": self.entries(self.line, [0, 1, 1, 2, 3, 6]),
            "refunds": self.entries(self.refund, [0, 0, 1, 2]),
        }

    def with_copies(self, rows: list[Record]) -> list[Record]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def downloads(self) -> list[Record]:
        rows = {}
        for _ in range(700):
            store = self.mostly(STORES[:2], [*STORES, UNLISTED_STORE], 0.3)
            fetched_at = time_after_start(days=self.choice([1, 4, 40]))
            document = self.document(None)
            for order_id in self.sample([None, *range(1, 300)], self.mostly([1], [3])):
                rows[store, order_id, fetched_at] = {
                    **document,
                    "id": order_id,
                    "store": store,
                    "fetched_at": fetched_at,
                }
                rows[store, order_id, fetched_at]["name"] = self.document(order_id)[
                    "name"
                ]
        return self.with_copies(list(rows.values()))

    def messages(self) -> list[Record]:
        update_ids = self.sample(range(-50, 5000), 2000)
        rows = []
        for order_id in range(1, 130):
            store = self.choice([*STORES[:3], UNLISTED_STORE])
            start_hour = self.choice([0, 680])
            document = self.document(order_id)
            for _ in range(self.mostly([1, 2, 4, 6], [40], 0.03)):
                topic = self.choice(
                    [
                        "created",
                        "created",
                        "cancelled",
                        "paid",
                        "edited",
                        "refunded",
                        "deleted",
                    ]
                )
                document = self.mostly([document], [self.document(order_id)], 0.6)
                updated_at = time_after_start(
                    hours=start_hour + self.choice([0, 0, 2, 6, 24, 25, 72, 73, 96])
                )
                delay = timedelta(
                    seconds=self.choice(
                        [-0.5, 0, 0, 1.25, 3600, 7200.001, 172800, 172801, 4e6]
                    )
                )
                timestamps = {
                    "updated_at": updated_at,
                    "received_at": updated_at + delay,
                }
                payload = {"id": order_id} if topic == "deleted" else document
                rows.append(
                    {
                        **payload,
                        **timestamps,
                        "update_id": update_ids.pop(),
                        "store": store,
                        "topic": topic,
                    }
                )
        return self.with_copies(rows)

    def responses(self) -> list[Record]:
        malformed_bodies = [
            None,
            "",
            "<html>",
            '{"orders":[{"id":1}',
            '{"orders":[]} x',
            "[]",
            '{"orders":[{"id":"7"}]}',
        ]
        tokens = [None, None, "a", "b", "c", "d", ""]
        rows = []
        for response_id in range(150):
            documents = [
                self.document(self.randrange(50)) for _ in range(self.randrange(3))
            ]
            body = make_page_body(
                *documents,
                indent=self.choice([None, 1]),
                ensure_ascii=self.random() < 0.5,
            )
            rows.append(
                make_response(
                    response_id,
                    self.mostly(
                        [body],
                        [
                            *malformed_bodies,
                            "{}",
                            '{"orders":null}',
                            '{"orders":[null,{"extra":[true]}]}',
                        ],
                        0.3,
                    ),
                    store=self.choice([*STORES[1:], UNLISTED_STORE]),
                    pull_id=self.randrange(3),
                    page_token=self.choice(tokens),
                    next_token=self.choice(tokens),
                    http_status=self.mostly([200], [403, 429, 500, 501, 503]),
                )
            )
        valid_order = {
            **self.document(1),
            "created_at": "2025-06-02",
            "line_items": [{"quantity": 2, "price": 7.5}],
        }
        rows.append(
            make_response(
                150, make_page_body({**valid_order, "refunds": None}), store=STORES[0]
            )
        )
        return self.with_copies(rows)

    def quotes(self) -> list[Record]:
        edge_case_rates = [
            None,
            "",
            "0",
            "-1",
            " 0.5 ",
            "1e6",
            "2E-1",
            "0.000000004",
            "0.123456785",
            "n/a",
        ]
        return [
            {
                "rate_id": rate_id,
                "currency": self.choice(["USD", "USD", "EUR", "eur", "GBP"]),
                "rate_date": time_after_start(
                    weeks=self.choice([-9, 0, 1, 8, 30, 46, 60])
                ).date(),
                "eur_per_unit": self.mostly(
                    ["0.91", "0.87654321", "1.25"], edge_case_rates, 0.5
                ),
            }
            for rate_id in range(60)
        ]


def generate_messy_tables(seed: int) -> dict[str, list[Record]]:
    """Generate records for all six input tables, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    time_zones = [
        "Pacific/Kiritimati",
        "America/Los_Angeles",
        "Mars/Olympus",
        "Asia/Kathmandu",
        "UTC",
        "",
    ]
    date_ranges = [
        (datetime(2025, 1, 1), datetime(2026, 5, 17, 23, 59, 59)),
        (datetime(2024, 1, 1), datetime(2025, 10, 26, 2, 30)),
        (datetime(2025, 9, 1), datetime(2025, 8, 1)),
    ]
    export_specs = [
        (zone, *bounds)
        for zone in [*time_zones, "Europe/Paris"]
        for bounds in date_ranges
    ]
    return {
        "order_docs": generator.downloads(),
        "order_updates": generator.messages(),
        "order_pages": generator.responses(),
        "stores": [
            *map(listed, STORES, time_zones),
            listed("without orders", output_name="007_weekly"),
        ],
        "export_specs": [
            {
                "export_id": n,
                "store": STORES[n % 2],
                "time_zone": zone,
                "start_local": start,
                "end_local": end,
            }
            for n, (zone, start, end) in enumerate(export_specs)
        ],
        "exchange_rates": generator.quotes(),
    }
