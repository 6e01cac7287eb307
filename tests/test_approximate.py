"""Approximate reports against exact brute-force answers on the sample tables."""

import math
import os

from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.plans import analytics as A
from ledgerlake.plans import reports as R
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.raw import raw_lines


def test_distinct_customers_within_five_percent(spark, sf01):
    fact = W.fact_sales_warehouse(W.stage_warehouse(raw_lines(spark, sf01)))
    exact = {
        r["year_month"]: r["n"]
        for r in A.known_sales_lines(fact).where(F.col("invoice_date").isNotNull())
        .groupBy(F.date_format("invoice_date", "yyyy-MM").alias("year_month"))
        .agg(F.count_distinct("customer_key").alias("n")).collect()
    }
    approx = {r["year_month"]: r["customers_estimate"] for r in jobs.approx_customers_by_month(spark, sf01).collect()}
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, month


def test_quantiles_within_one_percent_of_rank(spark, sf01, odd):
    for folder in (sf01, odd):
        staged = W.stage_warehouse(raw_lines(spark, folder))
        values = {}
        for r in R.invoice_values(staged).select(F.date_format("invoice_date", "yyyy-MM").alias("m"), "value").collect():
            values.setdefault(r["m"], []).append(float(r["value"]))
        got = {r["year_month"]: r for r in jobs.approx_invoice_value_quantiles(spark, folder).collect()}
        assert set(got) == set(values)
        for month, vs in values.items():
            vs.sort()
            n = len(vs)
            assert got[month]["invoices"] == n
            for q, col in ((0.5, "p50"), (0.9, "p90")):
                target = math.ceil(q * n)
                est = got[month][col]
                ranks = [i + 1 for i, v in enumerate(vs) if v == est]
                assert ranks, (month, col)
                assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9, (month, col)
