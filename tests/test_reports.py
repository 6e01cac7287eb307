"""Reports and stored results against rows worked out by hand (all lines are made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from helpers import raw_rows
from pyspark.sql import types as T

from ledgerlake import jobs
from ledgerlake.plans import analytics as A
from ledgerlake.plans import etl as E
from ledgerlake.plans import purchases as P
from ledgerlake.plans import reports as R
from ledgerlake.plans import warehouse as W

MARCH = dt.datetime(2010, 3, 1, 10, 0)


def test_wide_mart_and_country_revenue(spark):
    staged = W.stage_warehouse(raw_rows(spark, [
        {"Invoice": "1", "Price": 2.0, "Quantity": 3, "Customer_ID": 7.0, "Country": "France"},
        {"Invoice": "2", "Price": 1.0, "Quantity": 1, "Customer_ID": 7.0, "Country": "France"},
        {"Invoice": "C3", "Price": 2.0, "Quantity": -1, "Customer_ID": 7.0, "Country": "Spain"},
        {"Invoice": "4", "Price": 5.0, "StockCode": "POST", "Country": "Italy"},
    ]))
    mart = W.mart_sales_wide(
        W.fact_sales_warehouse(staged), W.dim_date_fixed(spark), W.dim_product_warehouse(staged), W.dim_customer_warehouse(staged)
    )
    rows = mart.orderBy("invoice_no").collect()
    assert [(r["invoice_no"], r["transaction_type"], r["revenue"]) for r in rows] == [
        ("1", "SALE", Decimal("6.00")), ("2", "SALE", Decimal("1.00")),
        ("4", "SHIPPING", Decimal("5.00")), ("C3", "CANCELLATION", Decimal("-2.00")),
    ]
    by_country = {r[0]: r for r in A.revenue_by_country(mart).collect()}
    assert by_country["France"]["net_revenue"] == Decimal("5.00") and len(by_country) == 2  # guests are one customer


def test_country_revenue_of_the_fact_equals_that_of_the_wide_mart(spark, odd):
    mart = jobs.mart_sales_wide(spark, odd)
    direct = jobs.revenue_by_country(spark, odd)
    assert direct.dtypes == A.revenue_by_country(mart).dtypes
    assert sorted(direct.collect(), key=str) == sorted(A.revenue_by_country(mart).collect(), key=str)
    assert direct.count() > 1


def test_headline_figures(spark):
    fact = W.fact_sales_warehouse(W.stage_warehouse(raw_rows(spark, [
        {"Invoice": "1", "Price": 10.0, "Customer_ID": 7.0}, {"Invoice": "1", "Price": 30.0, "Customer_ID": 7.0},
        {"Invoice": "2", "Price": 40.0, "Customer_ID": 8.0}, {"Invoice": "C3", "Price": 20.0, "Quantity": -1, "Customer_ID": 8.0},
    ])))
    assert A.net_revenue(fact).first()[0] == Decimal("60.00")
    assert {Decimal("60.00"), Decimal("25.0"), 2} <= set(A.kpi_summary(fact).first())


def test_growth_against_the_year_before(spark):
    rows = [{"InvoiceDate": dt.datetime(y, m, 1), "Price": p} for y, m, p in ((2010, 1, 50.0), (2010, 3, 10.0), (2011, 1, 75.0), (2011, 2, 9.0))]
    got = {r["year_month"]: r["yoy_growth_pct"] for r in A.yoy_growth(W.fact_sales_warehouse(W.stage_warehouse(raw_rows(spark, rows)))).collect()}
    assert got == {"2010-01": None, "2010-03": None, "2011-01": Decimal("50.00"), "2011-02": None}


def test_loaded_prices_are_rounded_once_and_misfits_fail(spark):
    def loaded(**line):
        staged = E.stage_etl(raw_rows(spark, [line]))
        return E.load_ready_fact(E.fact_without_keys(staged), numbered=False).collect()

    assert loaded(Price=1.0049999999)[0]["unit_price"] == Decimal("1.00")
    assert loaded(Price=1.005)[0]["unit_price"] == Decimal("1.01")
    with pytest.raises(Exception, match="quantity does not fit int"):
        loaded(Quantity=5_000_000_000)


def test_profile_keeps_times_as_written(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        profile = R.profile_table(raw_rows(spark, [{"InvoiceDate": dt.datetime(2010, 3, 14, 2, 30)}]))
        assert {r["min_value"] for r in profile.collect()} == {None, "2010-03-14 02:30:00"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_returns_find_the_latest_purchase(spark):
    def day(d, h=10):
        return dt.datetime(2010, 3, d, h)

    buy = {"Customer_ID": 7.0, "StockCode": "A1"}
    raw = raw_rows(spark, [
        {**buy, "Invoice": "2", "InvoiceDate": day(1)}, {**buy, "Invoice": "1", "InvoiceDate": day(1)},
        {**buy, "Invoice": "3", "InvoiceDate": day(9)}, {**buy, "Invoice": "C1", "InvoiceDate": day(5, 9), "Quantity": -1},
        {**buy, "Invoice": "C2", "InvoiceDate": day(9), "Quantity": -1},
        {**buy, "Invoice": "C3", "StockCode": "B", "Quantity": -1}, {"Invoice": "C4", "StockCode": "A1", "Quantity": -1},
    ])
    rows = P.trace_returns(W.stage_warehouse(raw, "source_pos")).collect()
    assert {r["invoice_no"]: (r["sale_invoice_no"], r["days_to_return"]) for r in rows} == {
        "C1": ("1", 4), "C2": ("3", 0), "C3": (None, None), "C4": (None, None)}


def test_products_bought_together(spark):
    baskets = {"1": "AB", "2": "ABC", "3": "C", "4": "A"}
    raw = raw_rows(spark, [{"Invoice": i, "StockCode": c} for i, codes in baskets.items() for c in codes.replace("B", "X") + codes[:1].replace("B", "X")])
    rows = {(r[0], r[1]): tuple(r)[2:] for r in P.products_bought_together(W.stage_warehouse(raw), Decimal("0.5")).collect()}
    assert rows == {("A", "X"): (2, 3, 2, 2 * 4 / 6)}
