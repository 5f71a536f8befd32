"""Builders of small raw tables for unit tests. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.raw import CATALOG_COLUMNS, REGISTRY_COLUMNS
from vitrine.streaming.ledger_stream import RAW_LEDGER_SCHEMA

_CATALOG_TYPES = {c: "string" for c in CATALOG_COLUMNS}
_CATALOG_TYPES.update(product_id="bigint", row_pos="bigint", promo_price="double")
CATALOG_SCHEMA = ", ".join(f"{c} {_CATALOG_TYPES[c]}" for c in CATALOG_COLUMNS)

_REGISTRY_TYPES = {c: "string" for c in REGISTRY_COLUMNS}
_REGISTRY_TYPES.update(customer_id="bigint", row_pos="bigint")
REGISTRY_SCHEMA = ", ".join(f"{c} {_REGISTRY_TYPES[c]}" for c in REGISTRY_COLUMNS)


def catalog(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw catalog rows; unspecified columns are null, row_pos defaults to the list order."""
    full = []
    for i, row in enumerate(rows):
        values = {"row_pos": i + 1, "status": "True", "promo_price": 0.0, **row}
        full.append(tuple(values.get(c) for c in CATALOG_COLUMNS))
    return spark.createDataFrame(full, CATALOG_SCHEMA)


def registry(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for i, row in enumerate(rows):
        values = {"row_pos": i + 1, "person_type": "PF", **row}
        full.append(tuple(values.get(c) for c in REGISTRY_COLUMNS))
    return spark.createDataFrame(full, REGISTRY_SCHEMA)


def ledger(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw ledger rows; money as doubles, sold_at as day-first text."""
    names = [f.name for f in RAW_LEDGER_SCHEMA.fields]
    full = []
    for row in rows:
        values = {"batch_id": 1, "written_at": dt.datetime(2026, 2, 1, 9, 30, 5), "line_no": 1,
                  "discount_pct": 0.0, "sold_at": "01/02/2026 09:30:00", **row}
        if "total" not in row and values.get("qty") is not None:
            values["total"] = values["qty"] * values["unit_price"] * (1 - values["discount_pct"] / 100)
        full.append(tuple(values.get(c) for c in names))
    return spark.createDataFrame(full, RAW_LEDGER_SCHEMA)


def requests(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = [(r["cart_id"], r["seq"], r.get("product_id"), r.get("product_name"), r.get("qty"), r.get("note"),
             dt.datetime(2026, 12, 1, 10, 0, r["seq"] % 60)) for r in rows]
    return spark.createDataFrame(full, "cart_id bigint, seq int, product_id bigint, product_name string, "
                                       "qty bigint, note string, requested_at timestamp_ntz")


def edits(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = [(r["cart_id"], r["seq"], r.get("qty"), r.get("discount_pct"), r.get("note"),
             r.get("edited_at", dt.datetime(2026, 12, 1, 11, 0, 0))) for r in rows]
    return spark.createDataFrame(full, "cart_id bigint, seq int, qty int, discount_pct double, note string, "
                                       "edited_at timestamp_ntz")


def carts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = [(r["cart_id"], r.get("customer_name"), r.get("theme"), r.get("checkout_at"), r.get("batch_id", 7))
            for r in rows]
    return spark.createDataFrame(full, "cart_id bigint, customer_name string, theme string, "
                                       "checkout_at timestamp_ntz, batch_id bigint")
