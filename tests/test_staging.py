"""Classification, cleaning and money rules of both profiles on hand-made lines
(all invoice lines here are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from helpers import raw_rows

from ledgerlake.plans import etl as E
from ledgerlake.plans import warehouse as W

# (Invoice, StockCode, Quantity, etl type, warehouse type)
CASES = [
    ("100001", "20001A", 6, "SALE", "SALE"),
    ("C100002", "20001A", -2, "CANCELLATION", "CANCELLATION"),
    ("A100003", "B", 1, "ADJUSTMENT", "ADJUSTMENT"),
    ("100004", "20002", -5, "WRITE_OFF", "WRITE_OFF"),
    ("100005", "C2", 1, "SHIPPING", "SHIPPING"),
    ("C100006", "POST", -1, "CANCELLATION", "CANCELLATION"),
    ("100007", "M", 1, "SALE", "SALE"),
    ("100008", "20001A", 0, "SALE", "SALE"),
    (None, None, None, "SALE", "SALE"),
    ("100009", "BANK CHARGES", 1, "ADJUSTMENT", "SALE"),
    ("C100010", "AMAZONFEE", -1, "ADJUSTMENT", "CANCELLATION"),
    ("100011", "DOT", -1, "WRITE_OFF", "SHIPPING"),
    ("100012", "post", 1, "SHIPPING", "SALE"),
    ("c100013", "20001A", -1, "WRITE_OFF", "CANCELLATION"),
    ("a100014", "20001A", 1, "SALE", "ADJUSTMENT"),
]


def test_classification_rules(spark):
    rows = [{"Invoice": i, "StockCode": c, "Quantity": q, "Description": f"item {n}"} for n, (i, c, q, _, _) in enumerate(CASES)]
    raw = raw_rows(spark, rows)
    wh = {r["description"]: r["transaction_type"] for r in W.stage_warehouse(raw).collect()}
    etl = {r["description"]: r["transaction_type"] for r in E.stage_etl(raw).collect()}
    for n, (_, _, _, etl_type, wh_type) in enumerate(CASES):
        assert wh[f"item {n}"] == wh_type, CASES[n]
        assert etl[f"item {n}"] == etl_type, CASES[n]


def test_duplicates_across_sheets(spark):
    line = {"Invoice": "1", "Quantity": 2, "Price": 1.5, "Customer_ID": 20417.0}
    raw = raw_rows(spark, [dict(line, source_sheet="Orders Y1"), dict(line, source_sheet="Orders Y2"),
                           dict(line, Description=" MUG")])
    assert W.stage_warehouse(raw).count() == 3
    assert E.stage_etl(raw).count() == 2


def test_nan_and_null_are_distinct_but_each_equal_to_itself(spark):
    nan = float("nan")
    raw = raw_rows(spark, [{"Customer_ID": nan}, {"Customer_ID": nan}, {"Customer_ID": None}, {"Customer_ID": None}])
    staged = E.stage_etl(raw).collect()
    assert len(staged) == 2
    assert all(r["customer_id"] is None for r in staged)
    assert [r["customer_id"] for r in W.stage_warehouse(raw).collect()] == [None] * 4


def test_revenue_rounding_per_profile(spark):
    raw = raw_rows(spark, [{"Quantity": 1, "Price": 0.125, "Description": "a"},
                           {"Quantity": 1, "Price": 1.015, "Description": "b"}])
    wh = {r["description"]: r["revenue"] for r in W.stage_warehouse(raw).collect()}
    etl = {r["description"]: r["revenue"] for r in E.stage_etl(raw).collect()}
    assert wh == {"a": Decimal("0.13"), "b": Decimal("1.02")}
    assert etl == {"a": 0.12, "b": 1.01}


def test_text_cleaning(spark):
    raw = raw_rows(spark, [
        {"Description": "  ", "Invoice": "1"},
        {"Description": "nan", "Invoice": "2"},
        {"Description": "\tMUG ", "Invoice": "3", "Country": " France "},
        {"Description": None, "Invoice": "4"},
    ])
    wh = {r["invoice_no"]: (r["description"], r["country"]) for r in W.stage_warehouse(raw).collect()}
    etl = {r["invoice_no"]: (r["description"], r["country"]) for r in E.stage_etl(raw).collect()}
    assert wh == {"1": ("", "France"), "2": ("nan", "France"), "3": ("MUG", "France"), "4": (None, "France")}
    assert etl == {"1": (None, "France"), "2": (None, "France"), "3": ("MUG", " France "), "4": (None, "France")}


def test_customer_id_text_and_integer(spark):
    raw = raw_rows(spark, [{"Customer_ID": 17850.0}])
    assert E.stage_etl(raw).first()["customer_id"] == "17850"
    assert W.stage_warehouse(raw).first()["customer_id"] == 17850


def test_fact_keys_without_joins(spark):
    raw = raw_rows(spark, [{"StockCode": "85123A", "Customer_ID": 20417.0},
                           {"StockCode": None, "Customer_ID": None, "InvoiceDate": None}])
    rows = W.fact_sales_warehouse(W.stage_warehouse(raw)).orderBy("date_key").collect()
    assert rows[0]["date_key"] is None and rows[0]["customer_key"] == "UNKNOWN"
    assert len(rows[0]["product_key"]) == 32 and set(rows[0]["product_key"]) == {"-"}
    assert rows[1]["product_key"] == "121fea93b1760cd2b2235e602031d0f5"
    assert rows[1]["date_key"] == 20100301
    import hashlib

    assert rows[1]["customer_key"] == hashlib.md5(b"20417").hexdigest()


def test_staging_keeps_every_row_and_revenue(spark, odd):
    from ledgerlake.sources.raw import raw_lines

    raw = raw_lines(spark, odd)
    staged = W.stage_warehouse(raw)
    fact = W.fact_sales_warehouse(staged)
    assert staged.count() == raw.count() == fact.count()
    assert staged.agg({"revenue": "sum"}).first()[0] == fact.agg({"revenue": "sum"}).first()[0]


def test_dates_of_stray_years(spark):
    raw = raw_rows(spark, [{"InvoiceDate": dt.datetime(1970, 1, 1)}, {"InvoiceDate": dt.datetime(2031, 5, 2, 23, 59)}])
    keys = sorted(r["date_key"] for r in W.fact_sales_warehouse(W.stage_warehouse(raw)).collect())
    assert keys == [19700101, 20310502]
