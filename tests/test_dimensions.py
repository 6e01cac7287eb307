"""Dimension rules of both profiles on hand-made lines (made up for the tests)."""

import datetime as dt

from helpers import raw_rows

from ledgerlake.plans import etl as E
from ledgerlake.plans import warehouse as W


def test_modal_description_per_profile(spark):
    rows = [
        {"StockCode": "1", "Description": None},
        {"StockCode": "1", "Description": None},
        {"StockCode": "1", "Description": "MUG"},
        {"StockCode": "2", "Description": "MUG"},
        {"StockCode": "2", "Description": "CUP"},
        {"StockCode": "3", "Description": None},
    ]
    raw = raw_rows(spark, [dict(r, Invoice=str(i)) for i, r in enumerate(rows)])
    wh = {r["stock_code"]: r["description"] for r in W.dim_product_warehouse(W.stage_warehouse(raw)).collect()}
    etl = {r["stock_code"]: r for r in E.dim_product_etl(E.stage_etl(raw)).collect()}
    assert wh == {"1": None, "2": "CUP", "3": None}
    assert {k: v["description"] for k, v in etl.items()} == {"1": "MUG", "2": "CUP", "3": None}
    assert [etl[k]["product_key"] for k in ("1", "2", "3")] == [1, 2, 3]


def test_non_product_flag(spark):
    raw = raw_rows(spark, [{"StockCode": c, "Invoice": c} for c in ("POST", "post", "M", "85123A", "GIFT")])
    flags = {r["stock_code"]: r["is_product"] for r in E.dim_product_etl(E.stage_etl(raw)).collect()}
    assert flags == {"POST": False, "post": False, "M": False, "85123A": True, "GIFT": False}


def test_customer_country_per_profile(spark):
    rows = [
        {"Customer_ID": 7.0, "Country": "France", "Invoice": "1"},
        {"Customer_ID": 7.0, "Country": "France", "Invoice": "2"},
        {"Customer_ID": 7.0, "Country": "Spain", "Invoice": "3"},
        {"Customer_ID": None, "Country": "Spain", "Invoice": "4"},
        {"Customer_ID": 8.0, "Country": "Spain", "Invoice": "5"},
        {"Customer_ID": 8.0, "Country": "France", "Invoice": "6"},
    ]
    raw = raw_rows(spark, rows)
    wh = {r["customer_id"]: r["country"] for r in W.dim_customer_warehouse(W.stage_warehouse(raw)).collect()}
    assert wh == {7: "France", 8: "France", None: "Unknown"}
    etl = sorted((r["customer_key"], r["customer_id"], r["country"])
                 for r in E.dim_customer_etl(E.stage_etl_with_position(raw)).collect())
    assert etl == [(-1, "UNKNOWN", "Unknown"), (1, "7", "France"), (2, "7", "Spain"), (3, "8", "Spain"), (4, "8", "France")]


def test_calendars(spark):
    raw = raw_rows(spark, [{"InvoiceDate": dt.datetime(2009, 12, 1, 8)}, {"InvoiceDate": dt.datetime(2011, 12, 9, 9)}])
    observed = E.dim_date_observed(E.stage_etl(raw))
    assert observed.count() == 739
    fixed = W.dim_date_fixed(spark)
    assert fixed.count() == 761
    day = observed.where("full_date = DATE'2010-01-03'").first()
    assert (day["day_of_week"], day["week_of_year"], day["is_weekend"], day["day_name"]) == (7, 53, True, "Sunday")
    assert fixed.where("full_date = DATE'2010-01-03'").first()["is_weekend"] is True
    assert fixed.where("date_key = 20101201").first()["month_name"] == "December"


def test_etl_fact_lookups_keep_every_line(spark):
    rows = [
        {"StockCode": "X", "Customer_ID": 7.0, "Country": None, "Invoice": "1"},
        {"StockCode": None, "Customer_ID": None, "Invoice": "2"},
        {"StockCode": "Y", "Customer_ID": 7.0, "Country": "France", "Invoice": "3"},
    ]
    raw = raw_rows(spark, rows)
    staged_pos = E.stage_etl_with_position(raw)
    staged = staged_pos.select(*E.STAGED_COLUMNS)
    fact = E.fact_sales_etl(staged, E.dim_product_etl(staged), E.dim_customer_etl(staged_pos))
    got = {r["invoice_no"]: (r["product_key"], r["customer_key"]) for r in fact.collect()}
    assert got == {"1": (1, 1), "2": (None, -1), "3": (2, 2)}
    misses = E.lookup_miss_counts(staged, E.dim_product_etl(staged), E.dim_customer_etl(staged_pos)).first()
    assert (misses["missing_product_keys"], misses["missing_customer_keys"]) == (1, 0)
