"""Growth, tiles, segments, cohorts and rounding on hand-made inputs (made up for
the tests)."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from helpers import raw_rows
from pyspark.sql import functions as F

from ledgerlake.functions.money import rounded_ratio
from ledgerlake.operators.ranking import ntile_by, sequential_index
from ledgerlake.plans import analytics as A
from ledgerlake.plans import warehouse as W


def fact_of(spark, rows):
    return W.fact_sales_warehouse(W.stage_warehouse(raw_rows(spark, rows)))


def test_growth_skips_missing_months_and_zero(spark):
    rows = [
        {"InvoiceDate": dt.datetime(2010, 1, 5), "Price": 100.0},
        {"InvoiceDate": dt.datetime(2010, 2, 5), "Price": 150.0},
        {"InvoiceDate": dt.datetime(2010, 4, 5), "Price": 0.0},
        {"InvoiceDate": dt.datetime(2010, 5, 5), "Price": 80.0},
    ]
    got = [r["mom_growth_pct"] for r in A.mom_growth(fact_of(spark, rows)).orderBy("year_month").collect()]
    assert got == [None, Decimal("50.00"), Decimal("-100.00"), None]


@pytest.mark.parametrize("n,expected", [(7, [1, 1, 2, 2, 3, 4, 5]), (3, [1, 2, 3]), (10, [1, 1, 2, 2, 3, 3, 4, 4, 5, 5])])
@pytest.mark.parametrize("partitions", [1, 4])
def test_tiles_match_sql_ntile(spark, n, expected, partitions):
    df = spark.range(n).withColumn("m", F.lit(1))
    got = ntile_by(df, [F.col("m"), F.col("id")], 5, "t", partitions=partitions).orderBy("id").collect()
    assert [r["t"] for r in got] == expected


def test_distributed_numbering_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    got = sequential_index(df, [F.col("k").desc()], "n", partitions=6).collect()
    assert sorted(r["n"] for r in got) == list(range(1, 5001))
    assert all(r["n"] == 5000 - r["k"] for r in got)
    unordered = sequential_index(df, [], "n", partitions=6).collect()
    assert sorted(r["n"] for r in unordered) == list(range(1, 5001))


def test_segment_rule_counts_over_all_score_triples(spark):
    triples = spark.range(125).select(
        (F.col("id") / 25).cast("int").alias("r") + 1, ((F.col("id") / 5) % 5).cast("int").alias("f") + 1,
        (F.col("id") % 5).cast("int").alias("m") + 1,
    ).toDF("r", "f", "m")
    counts = {r["s"]: r["count"] for r in triples.select(A.segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s")).groupBy("s").count().collect()}
    assert counts == {"Champions": 8, "Loyal": 37, "New/Promising": 20, "At-Risk": 8, "Lost": 20, "Others": 32}


def test_cohort_example(spark):
    rows = [
        {"Customer_ID": 1.0, "InvoiceDate": dt.datetime(2010, 11, 30)},
        {"Customer_ID": 1.0, "InvoiceDate": dt.datetime(2010, 12, 1)},
        {"Customer_ID": 1.0, "InvoiceDate": dt.datetime(2011, 2, 10)},
        {"Customer_ID": 2.0, "InvoiceDate": dt.datetime(2010, 11, 2)},
        {"Customer_ID": 3.0, "InvoiceDate": dt.datetime(2010, 11, 15)},
        {"Customer_ID": 3.0, "InvoiceDate": dt.datetime(2010, 11, 20)},
        {"Customer_ID": 3.0, "InvoiceDate": dt.datetime(2010, 12, 31)},
        {"Customer_ID": None, "InvoiceDate": dt.datetime(2010, 10, 1)},
    ]
    got = sorted(
        (r["month_number"], r["active_customers"], r["cohort_size"], r["retention_pct"])
        for r in A.cohort_retention(fact_of(spark, rows)).collect()
    )
    assert got == [(0, 3, 3, Decimal("100.0")), (1, 2, 3, Decimal("66.7")), (3, 1, 3, Decimal("33.3"))]


def test_half_way_percent_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(1, 16), (-1, 16), (1, 0), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"), 1, factor=100, operand_scale=0)).collect()]
    assert got == [Decimal("6.3"), Decimal("-6.3"), None, Decimal("66.7")]


def test_rfm_recency_and_frequency(spark):
    rows = [
        {"Customer_ID": 1.0, "Invoice": "1", "InvoiceDate": dt.datetime(2011, 12, 1)},
        {"Customer_ID": 1.0, "Invoice": "1", "InvoiceDate": dt.datetime(2011, 12, 1)},
        {"Customer_ID": 1.0, "Invoice": "2", "InvoiceDate": dt.datetime(2011, 11, 1)},
        {"Customer_ID": 1.0, "Invoice": "C3", "Quantity": -1, "InvoiceDate": dt.datetime(2011, 12, 9)},
    ]
    m = A.rfm_metrics(fact_of(spark, rows)).first()
    assert (m["recency_days"], m["frequency"], m["monetary"]) == (9, 2, Decimal("3.00"))


def test_top_products_excludes_services_and_breaks_ties_by_code(spark):
    rows = [{"StockCode": c, "Invoice": str(i), "Price": p} for i, (c, p) in enumerate(
        [("B2", 5.0), ("A1", 5.0), ("POST", 50.0), ("C3", 1.0), ("gift", 9.0)])]
    fact = fact_of(spark, rows)
    dim = W.dim_product_warehouse(W.stage_warehouse(raw_rows(spark, rows)))
    got = [r["stock_code"] for r in A.top_products(fact, dim, k=2).collect()]
    assert got == ["A1", "B2"]


def test_rfm_scores_equal_tiles_of_sorted_lists(spark):
    rng = random.Random(2)
    rows = [(f"k{i:03}", rng.choice([None, 1, 2, 3, 50]), rng.randint(1, 3), rng.choice([None, Decimal("-1.50"), Decimal("2.00"), Decimal(rng.randint(0, 99))])) for i in range(83)]
    metrics = spark.createDataFrame(rows, "customer_key string, recency_days int, frequency long, monetary decimal(28,2)")
    got = {r.customer_key: (r.r_score, r.f_score, r.m_score) for r in A.score_rfm(metrics.repartition(3)).collect()}

    def tiles(order):
        ranked = sorted(rows, key=order)
        size, more = divmod(len(rows), 5)
        sizes = [size + (i < more) for i in range(5)]
        scores = [i + 1 for i, n in enumerate(sizes) for _ in range(n)]
        return {r[0]: t for r, t in zip(ranked, scores, strict=True)}

    r = tiles(lambda x: (x[1] is None, -(x[1] or 0), x[0]))
    f = tiles(lambda x: (x[2], x[0]))
    m = tiles(lambda x: (x[3] is not None, x[3] or 0, x[0]))
    assert got == {k: (r[k], f[k], m[k]) for k in r}
