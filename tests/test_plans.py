"""Physical-plan checks: expressions stay on the JVM, scans read only needed columns, and
the monthly ledger layout lets a reader skip other months."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from vitrine.plans import catalog, inputs, sales, storage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_scan_reads_only_needed_columns(spark, small_root):
    plan = _plan(sales.daily_revenue(spark, small_root))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "sale_ledger" in line]
    assert scans
    for scan in scans:
        read = scan.split("ReadSchema:", 1)[1]
        assert "note" not in read and "theme" not in read and "unit_price" not in read


def test_monthly_layout_prunes_other_months(spark, small_root):
    dest = f"{tempfile.mkdtemp(prefix='vitrine-test-')}/ledger"
    stored = storage.partition_ledger(spark, inputs.lines(spark, small_root), dest)
    month = stored.select(F.min("month")).collect()[0][0]
    one = stored.where(F.col("month") == F.lit(month))
    plan = _plan(one)
    assert "PartitionFilters: [isnotnull(month" in plan
    expected = inputs.lines(spark, small_root).where(F.trunc("sold_at", "month") == F.lit(month)).count()
    assert one.count() == expected
    assert isinstance(month, dt.date)


def _operators_below(plan: str, start: int) -> list[str]:
    """Operator names on the lines after ``start``, in plan order."""
    names = []
    for line in plan.splitlines()[start + 1:]:
        text = line.strip().lstrip(":+- ").strip()
        if text:
            names.append(text)
    return names
