"""A warehouse that took deliveries must equal one built over all lines at once.

Hand-made lines in these tests are made up for the tests."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from helpers import raw_rows

from ledgerlake.plans import analytics as A
from ledgerlake.plans import warehouse as W
from ledgerlake.plans.deliveries import apply_delivery
from ledgerlake.schemas import RAW_SCHEMA
from ledgerlake.sources.tables import TableStore

NAMES = ("stage_warehouse", "dim_product_warehouse", "dim_customer_warehouse", "fact_sales_warehouse", "mart_sales_wide",
         "mom_growth", "rfm_segments", "cohort_retention")


def built_at_once(spark, lines):
    staged = W.stage_warehouse(lines)
    fact, product, customer = W.fact_sales_warehouse(staged), W.dim_product_warehouse(staged), W.dim_customer_warehouse(staged)
    mart = W.mart_sales_wide(fact, W.dim_date_fixed(spark), product, customer)
    return dict(zip(NAMES, (staged, product, customer, fact, mart, A.mom_growth(fact), A.rfm_segments(fact), A.cohort_retention(fact)), strict=True))


def rows(tables, names=NAMES):
    return {n: Counter(map(repr, tables[n].select(sorted(tables[n].columns)).collect())) for n in names}


def small_deliveries(spark):
    day = dt.datetime
    first = raw_rows(spark, [
        {"Invoice": "1", "Description": "MUG", "Customer_ID": 7.0, "InvoiceDate": day(2010, 1, 5)},
        {"Invoice": "1", "Description": "MUG", "Customer_ID": 7.0, "InvoiceDate": day(2010, 1, 5)},
        {"Invoice": "2", "Description": "CUP", "Customer_ID": 8.0, "InvoiceDate": day(2010, 2, 5)},
        {"Invoice": "3", "StockCode": None, "InvoiceDate": None, "Customer_ID": float("nan")},
        {"Invoice": "4", "StockCode": "20002", "Price": 0.0, "InvoiceDate": day(2010, 3, 5)},
    ])
    # One line sent again, one twice, a late line, and enough others to change the usual description and country.
    second = raw_rows(spark, [
        {"Invoice": "1", "Description": "MUG", "Customer_ID": 7.0, "InvoiceDate": day(2010, 1, 5), "source_pos": 10},
        {"Invoice": "4", "StockCode": "20002", "Price": -0.0, "InvoiceDate": day(2010, 3, 5), "source_pos": 11},
        *[{"Invoice": "5", "Description": "CUP", "Customer_ID": 7.0, "Country": "Spain", "Quantity": q, "InvoiceDate": day(2010, 4, 5), "source_pos": 20 + i}
          for i, q in enumerate((1, 1, 2, 3, 4))],
        {"Invoice": "6", "Customer_ID": 9.0, "InvoiceDate": day(2010, 1, 7), "source_pos": 30},
        {"Invoice": "7", "InvoiceDate": None, "source_pos": 31},
    ])
    return first, second, second.where("source_pos in (20, 22, 23, 24, 30, 31)")


def test_tables_equal_a_build_at_once_also_after_a_rerun(spark):
    first, second, new = small_deliveries(spark)
    root = tempfile.mkdtemp(prefix="ledgerlake-test-")
    assert rows(apply_delivery(spark, root, "first", first)) == rows(built_at_once(spark, first))
    expected = rows(built_at_once(spark, first.unionByName(new)))
    assert rows(apply_delivery(spark, root, "second", second)) == expected
    assert rows(apply_delivery(spark, root, "second", second)) == expected
    assert rows(apply_delivery(spark, root, "nothing new", second.limit(0))) == expected


def test_stopped_delivery_is_invisible_and_can_be_repeated(spark, monkeypatch):
    first, second, new = small_deliveries(spark)
    root = tempfile.mkdtemp(prefix="ledgerlake-test-")
    apply_delivery(spark, root, "first", first)
    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply_delivery(spark, root, "second", second)
    names = ("mart_sales_wide", "fact_sales_warehouse")
    assert rows(apply_delivery(spark, root, "first", first), names) == rows(built_at_once(spark, first), names)
    assert rows(apply_delivery(spark, root, "second", second), names) == rows(built_at_once(spark, first.unionByName(new)), names)


def test_only_touched_months_are_written_again(spark):
    lines = [{"Invoice": str(m), "StockCode": str(m), "InvoiceDate": dt.datetime(2010, m, 1), "Customer_ID": float(m)} for m in range(1, 6)]
    root = tempfile.mkdtemp(prefix="ledgerlake-test-")
    apply_delivery(spark, root, "first", raw_rows(spark, lines))
    apply_delivery(spark, root, "second", raw_rows(spark, [lines[1] | {"Quantity": 5}]))
    store = TableStore(spark, root)
    assert store.read("mart_sales_wide").select("month").distinct().collect() == [(2,)]


def test_stored_lines_hold_no_digests(spark):
    root = tempfile.mkdtemp(prefix="ledgerlake-test-")
    apply_delivery(spark, root, "first", raw_rows(spark, [{}]))
    assert TableStore(spark, root).read("lines").columns == RAW_SCHEMA.fieldNames()
