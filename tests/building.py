"""Builders for small input tables. All stores, orders and messages are synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.operators.lines import explode_order_lines
from tillbook.operators.orders import reported_orders
from tillbook.schemas import ORDER, TABLES, to_ddl

Record = dict[str, Any]

START = datetime(2025, 6, 2, 12, tzinfo=UTC)


def time_after_start(**elapsed: float) -> datetime:
    return START + timedelta(**elapsed)


def to_naive(timestamp: datetime) -> datetime:
    return timestamp.replace(tzinfo=None)


def line(
    sku: str | None = "TEE", quantity: object = 1, price: object = "10", **fields: Any
) -> Record:
    return {
        "id": 1,
        "sku": sku,
        "title": sku,
        "quantity": str(quantity),
        "price": str(price),
        **fields,
    }


def make_refund_transaction(amount: object, **fields: Any) -> Record:
    return {
        "id": 1,
        "kind": "refund",
        "status": "success",
        "amount": str(amount),
        **fields,
    }


def make_order(order_id: int | None = 1, **fields: Any) -> Record:
    defaults = {
        "store": "north",
        "fetched_at": time_after_start(days=30),
        "name": f"#{order_id}",
        "created_at": START.isoformat(),
        "financial_status": "paid",
        "currency": "EUR",
        "total_price": "10",
        "current_total_price": "10",
        "line_items": [line()],
    }
    return {"id": order_id, **defaults, **fields}


def make_order_update(
    update_id: int, topic: str, hours: float, order_id: int = 1, **fields: Any
) -> Record:
    """Build an order update ``hours`` after ``START``. ``received_at`` defaults to the same time."""
    document = (
        {"id": order_id, "store": "north"}
        if topic == "deleted"
        else make_order(order_id)
    )
    timestamps = {
        "updated_at": time_after_start(hours=hours),
        "received_at": time_after_start(hours=hours),
    }
    return {**document, "update_id": update_id, "topic": topic, **timestamps, **fields}


def make_page_body(*orders: Record, **json_options: Any) -> str:
    return json.dumps(
        {
            "orders": [
                {key: order[key] for key in ORDER if key in order} for order in orders
            ]
        },
        **json_options,
    )


def make_response(response_id: int, body: str | None, **fields: Any) -> Record:
    defaults = {
        "pull_id": 1,
        "store": "north",
        "attempt": 1,
        "fetched_at": time_after_start(hours=response_id),
        "http_status": 200,
    }
    return {"response_id": response_id, "body": body, **defaults, **fields}


def listed(name: str, time_zone: str = "Europe/Paris", **fields: Any) -> Record:
    defaults = {
        "shop_domain": "stores.example",
        "time_zone": time_zone,
        "output_name": f"{name}_weekly",
    }
    return {"store": name, **defaults, **fields}


def _to_arrow_table(name: str, records: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[name])))
    )


def table(spark: SparkSession, name: str, records: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, records), to_ddl(TABLES[name]))


def make_orders_df(spark: SparkSession, documents: Iterable[Record]) -> DataFrame:
    return reported_orders(table(spark, "order_docs", documents))


def make_order_lines_df(spark: SparkSession, documents: Iterable[Record]) -> DataFrame:
    return explode_order_lines(make_orders_df(spark, documents))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
