"""Typed inputs of the jobs, read from the raw tables under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.typed import distinct_lines, ledger_lines, typed_catalog, typed_registry
from vitrine.sources.raw import (CART_EDIT, CART_HEADER, CART_REQUEST, CUSTOMER_EDIT,
                                 CUSTOMER_REGISTRY, PRODUCT_CATALOG, PRODUCT_EDIT, PRODUCT_SUPPLY, SALE_LEDGER, SALE_PAYMENT,
                                 read_table)


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def lines(spark: SparkSession, root: str) -> DataFrame:
    """The typed ledger, one row per (sale_id, line_no)."""
    return ledger_lines(read_table(spark, root, SALE_LEDGER))


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw ledger with replayed copies dropped, values as stored."""
    return distinct_lines(read_table(spark, root, SALE_LEDGER))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return typed_catalog(read_table(spark, root, PRODUCT_CATALOG))


def registry(spark: SparkSession, root: str) -> DataFrame:
    return typed_registry(read_table(spark, root, CUSTOMER_REGISTRY))


def carts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CART_HEADER)


def cart_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CART_REQUEST)


def cart_edits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CART_EDIT)


def product_edits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PRODUCT_EDIT)


def customer_edits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CUSTOMER_EDIT)


def payments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SALE_PAYMENT)


def supply(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PRODUCT_SUPPLY)
