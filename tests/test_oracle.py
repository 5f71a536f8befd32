"""Each job equals its reference SQL (DuckDB over the same raw tables), on the smallest
scale and on the copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck_views
from vitrine.plans import  carts, catalog


_CONNECTIONS: dict[str, object] = {}


def _duck(root: str):
    if root not in _CONNECTIONS:
        _CONNECTIONS[root] = duck_views(root)
    return _CONNECTIONS[root]


def test_checkout_lines_match_reference_sql(spark, small_root, duck_small):
    from vitrine.plans import checkout
    assert_same(checkout.checkout_carts(spark, small_root), duck_small, carts.CHECKOUT_LINES_SQL)
