"""Customers of two periods against sets of customers. Hand-made lines are made up for the tests."""

import datetime as dt
import random

from helpers import raw_rows

from ledgerlake.plans import periods as P
from ledgerlake.plans import warehouse as W


def test_estimates_are_near_the_exact_numbers(spark):
    rng = random.Random(4)
    sales = [(dt.date(2010, rng.randint(1, 4), rng.randint(1, 28)), int(rng.paretovariate(0.3)) % 3000) for _ in range(6000)]
    lines = [{"Customer_ID": float(c), "InvoiceDate": dt.datetime.combine(d, dt.time())} for d, c in sales]
    lines += [{"InvoiceDate": dt.datetime(2010, 7, 1)}, {"Customer_ID": 1.0, "InvoiceDate": None}, {"Customer_ID": 1.0, "Quantity": -1, "InvoiceDate": dt.datetime(2010, 8, 1)}]
    daily = P.daily_customers(W.fact_sales_warehouse(W.stage_warehouse(raw_rows(spark, lines))))
    chosen = [(dt.date(2010, 1, 5), dt.date(2010, 2, 9), dt.date(2010, 2, 1), dt.date(2011, 1, 1)), (dt.date(2009, 1, 1), dt.date(2009, 2, 1), dt.date(2010, 1, 1), dt.date(2010, 1, 1))]
    months = P.month_pairs(daily)
    assert months.count() == 6
    pairs = months.unionByName(spark.createDataFrame(chosen, months.schema))
    got = P.customers_in_both(daily, pairs).collect()
    assert len(got) == 8
    for r in got:
        a, b = ({c for d, c in sales if start <= d <= end} for start, end in ((r.a_start, r.a_end), (r.b_start, r.b_end)))
        assert abs(r.customers_both - len(a & b)) <= 0.05 * len(a | b)
