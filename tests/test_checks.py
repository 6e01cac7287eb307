"""Each data check must fail on corrupted input and pass on clean input.

The lines and the corruptions are made up for the tests.
"""

import datetime as dt

import pytest
from helpers import raw_rows
from pyspark.sql import functions as F

from ledgerlake.operators import checks as C
from ledgerlake.plans import analytics as A
from ledgerlake.plans import etl as E
from ledgerlake.plans import quality as Q
from ledgerlake.plans import warehouse as W

CLEAN = [
    {"Invoice": "1", "StockCode": "85123A", "Customer_ID": 7.0, "InvoiceDate": dt.datetime(2010, 3, 1)},
    {"Invoice": "2", "StockCode": "22423", "Customer_ID": 8.0, "InvoiceDate": dt.datetime(2010, 4, 1)},
    {"Invoice": "C3", "StockCode": "22423", "Customer_ID": 8.0, "Quantity": -1, "InvoiceDate": dt.datetime(2010, 4, 2)},
]


def tables(spark, rows, **override):
    staged = W.stage_warehouse(raw_rows(spark, rows))
    fact = W.fact_sales_warehouse(staged)
    t = dict(
        stage=staged,
        dim_date=W.dim_date_fixed(spark),
        dim_product=W.dim_product_warehouse(staged),
        dim_customer=W.dim_customer_warehouse(staged),
        fact=fact,
        mom_growth=A.mom_growth(fact),
        rfm_segments=A.rfm_segments(fact),
    )
    t.update(override)
    return Q.WarehouseTables(**t)


def failing(report):
    return {(r["test"], r["model"], r["column_name"]): r["failures"] for r in report.collect() if r["status"] == "fail"}


def test_clean_build_passes_all_24(spark):
    report = Q.quality_report(tables(spark, CLEAN))
    assert report.count() == 24
    assert failing(report) == {}
    Q.enforce(report)


def test_null_invoice_fails_not_null(spark):
    t = tables(spark, CLEAN + [{"Invoice": None}])
    assert failing(Q.quality_report(t)) == {("not_null", "stage_warehouse", "invoice_no"): 1}
    with pytest.raises(Q.DataTestFailure):
        Q.enforce(Q.quality_report(t))


def test_repeated_key_fails_unique(spark):
    t = tables(spark, CLEAN)
    dup = t.dim_product.unionByName(t.dim_product.limit(1))
    t2 = tables(spark, CLEAN, dim_product=dup)
    assert failing(Q.quality_report(t2)) == {("unique", "dim_product_warehouse", "product_key"): 2}
    rows = Q.check_unique(t2, E.dim_product_etl(E.stage_etl(raw_rows(spark, CLEAN))),
                          E.dim_customer_etl(E.stage_etl_with_position(raw_rows(spark, CLEAN)))).collect()
    assert [(r["model"], r["occurrences"]) for r in rows] == [("dim_product_warehouse", 2)]


def test_unknown_type_fails_accepted_values(spark):
    t = tables(spark, CLEAN)
    bad = t.fact.withColumn("transaction_type", F.when(F.col("invoice_no") == "1", "REFUND").otherwise(F.col("transaction_type")))
    got = Q.check_accepted_values(tables(spark, CLEAN, fact=bad)).collect()
    assert [(r["model"], r["value"], r["occurrences"]) for r in got] == [("fact_sales_warehouse", "REFUND", 1)]


def test_orphans_fail_relationships(spark):
    rows = CLEAN + [{"Invoice": "9", "StockCode": None, "InvoiceDate": dt.datetime(2031, 1, 1)}]
    got = {(r["relationship"], r["child_key"]): r["orphan_rows"] for r in Q.check_relationships(tables(spark, rows)).collect()}
    assert got == {("date_key", "20310101"): 1, ("product_key", "-" * 32): 1}


def test_missing_fact_row_fails_row_count(spark):
    t = tables(spark, CLEAN)
    short = tables(spark, CLEAN, fact=t.fact.where(F.col("invoice_no") != "1"))
    got = Q.check_row_count_match(short).collect()
    assert [(r["fact_rows"], r["staging_rows"]) for r in got] == [(2, 3)]
    assert Q.check_row_count_match(t).count() == 0


def test_empty_fact_fails_non_empty(spark):
    t = tables(spark, CLEAN)
    with pytest.raises(C.EmptyTableError):
        C.require_rows(t.fact.limit(0))
    assert C.require_rows(t.fact).first()["fact_rows"] == 3


def test_schema_constraints_catch_length_and_range(spark):
    rows = [{"Invoice": "1", "StockCode": "X" * 21, "Price": 100_000_000.0}, {"Invoice": "2"}]
    staged_pos = E.stage_etl_with_position(raw_rows(spark, rows))
    staged = staged_pos.select(*E.STAGED_COLUMNS)
    products, customers = E.dim_product_etl(staged), E.dim_customer_etl(staged_pos)
    wide = E.load_columns(E.fact_sales_etl(staged, products, customers)).withColumn("sales_key", F.lit(1))
    got = {(r["table_name"], r["column_name"], r["rule"]) for r in Q.constraint_violations(
        {"dim_date": E.dim_date_observed(staged), "dim_product": products, "dim_customer": customers, "fact_sales": wide}).collect()}
    assert ("dim_product", "stock_code", "max_length") in got
    assert ("fact_sales", "unit_price", "range") in got
    assert ("fact_sales", "revenue", "range") not in got
