"""Property tests: exact rounding, tiles and numbering, and invariants on sample data."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import rounded_ratio
from ledgerlake.operators.ranking import ntile_by
from ledgerlake.plans import analytics as A
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.raw import raw_lines

cents = st.integers(min_value=-(10**12), max_value=10**12)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=40))
def test_rounded_ratio_is_exact(spark, pairs):
    rows = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    df = spark.createDataFrame(rows, "a decimal(28,2), b decimal(28,2)")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"), 2, factor=100)).collect()]
    for (a, b), g in zip(rows, got):
        if b == 0:
            assert g is None
            continue
        # Expected: integer division of |a| * 100 * 100 by |b|, half up, signed.
        q, r = divmod(abs(a) * 100 * 100, abs(b))
        magnitude = q + (1 if 2 * r >= abs(b) else 0)
        sign = -1 if (a < 0) != (b < 0) else 1
        assert g == Decimal(sign * magnitude).scaleb(-2), (a, b)


@settings(max_examples=10, deadline=None)
@given(st.integers(min_value=1, max_value=60), st.integers(min_value=1, max_value=4))
def test_tile_sizes_differ_by_at_most_one(spark, n, distinct):
    df = spark.range(n).withColumn("m", F.col("id") % distinct)
    tiles = ntile_by(df, [F.col("m"), F.col("id")], 5, "t", partitions=4)
    sizes = [r["count"] for r in tiles.groupBy("t").count().collect()]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    local = df.withColumn("t", F.ntile(5).over(Window.orderBy("m", "id")))
    assert sorted(tiles.collect()) == sorted(local.collect())


def test_invariants_on_sample(spark, sf01):
    raw = raw_lines(spark, sf01)
    staged = W.stage_warehouse(raw)
    fact = W.fact_sales_warehouse(staged)
    cohorts = A.cohort_retention(fact)
    assert cohorts.where("month_number = 0 AND retention_pct <> 100.0").count() == 0
    sizes = cohorts.where("month_number = 0").agg(F.sum("cohort_size")).first()[0]
    dated_customers = A.known_sales_lines(fact).where(F.col("invoice_date").isNotNull()).select("customer_key").distinct().count()
    assert sizes == dated_customers
    segments = A.rfm_segments(fact)
    summary = A.rfm_segment_summary(segments)
    assert summary.agg(F.sum("customers")).first()[0] == segments.count()
    shuffled = W.fact_sales_warehouse(W.stage_warehouse(raw.repartition(5)))
    assert sorted(A.mom_growth(shuffled).collect()) == sorted(A.mom_growth(fact).collect())


def test_distributed_tiles_equal_window_tiles_on_sample(spark, sf01):
    fact = W.fact_sales_warehouse(W.stage_warehouse(raw_lines(spark, sf01)))
    metrics = A.rfm_metrics(fact)
    for order in ([F.col("recency_days").desc_nulls_last(), F.col("customer_key")],
                  [F.col("frequency"), F.col("customer_key")], [F.col("monetary"), F.col("customer_key")]):
        local = metrics.withColumn("t", F.ntile(5).over(Window.orderBy(*order)))
        spread = ntile_by(metrics, order, 5, "t", partitions=7)
        assert sorted(local.select("customer_key", "t").collect()) == sorted(spread.select("customer_key", "t").collect())
