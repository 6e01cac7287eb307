"""Sales analytics over the warehouse fact: growth, RFM, cohorts, products and KPIs.

Every report first aggregates the fact with map-side partial aggregation, so the
shuffles carry per-key partial rows rather than lines. Windows run only over
results whose size is bounded by the calendar (months) or the segment list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.constants import (
    NET_REVENUE_TYPES,
    NON_PRODUCT_CODES,
    RFM_AS_OF,
    RFM_TILES,
    WAREHOUSE_UNKNOWN_KEY,
)
from ledgerlake.functions.dates import month_index, year_month
from ledgerlake.functions.money import rounded_ratio
from ledgerlake.operators.ranking import sequential_index, tile_of_rank
from ledgerlake.schemas import SUM_MONEY

# RFM segment rules, first match wins; a score triple matching none is 'Others'.
SEGMENT_RULES = (
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal", lambda r, f, m: (r >= 3) & (f >= 3)),
    ("New/Promising", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("At-Risk", lambda r, f, m: (r <= 2) & (f >= 4) & (m >= 4)),
    ("Lost", lambda r, f, m: (r <= 2) & (f <= 2)),
)
OTHER_SEGMENT = "Others"


def _is(col: str, value: str) -> Column:
    return F.col(col) == F.lit(value)


def sales_lines(fact: DataFrame) -> DataFrame:
    return fact.where(_is("transaction_type", "SALE"))


def known_sales_lines(fact: DataFrame) -> DataFrame:
    return sales_lines(fact).where(F.col("customer_key") != WAREHOUSE_UNKNOWN_KEY)


def month_from_index(idx: Column) -> Column:
    """Inverse of ``month_index``: the first day of that month."""
    return F.make_date(F.floor((idx - 1) / 12).cast("int"), ((idx - 1) % 12 + 1).cast("int"), F.lit(1))


# ---------------------------------------------------------------- monthly growth


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Per month with a dated SALE line: revenue and the first and last sale day."""
    d = F.col("invoice_date")
    return (
        sales_lines(fact)
        .where(d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(
            F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
            F.min(d).alias("first_day"),
            F.max(d).alias("last_day"),
        )
    )


def _growth(current: Column, previous: Column) -> Column:
    return rounded_ratio(current - previous, previous, 2, factor=100, result_type=T.DecimalType(38, 2))


def mom_growth(fact: DataFrame) -> DataFrame:
    """Monthly SALE revenue, the previous month's revenue (previous row: a month
    without sales is skipped) and growth in percent; NULL on the first month and
    after a zero month."""
    months = monthly_sales(fact)
    # One row per month: the window holds at most the calendar's months.
    prev = F.lag("revenue").over(Window.orderBy("year", "month"))
    return months.select(
        F.format_string("%04d-%02d", "year", "month").alias("year_month"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("revenue"),
        prev.cast(SUM_MONEY).alias("prev_month_revenue"),
    ).withColumn("mom_growth_pct", _growth(F.col("revenue"), F.col("prev_month_revenue")))


def yoy_growth(fact: DataFrame) -> DataFrame:
    """Each month's revenue against the same month a year earlier, flagging months
    that the dated sales cover only in part (ours: a month is partial when one of its
    days lies before the first or after the last sale day)."""
    months = monthly_sales(fact)
    everything = Window.partitionBy()  # one row per month
    a_year_before = Window.orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-12, -12)
    bounded = months.select(
        "year",
        "month",
        "revenue",
        F.min("first_day").over(everything).alias("data_start"),
        F.max("last_day").over(everything).alias("data_end"),
        F.first("revenue").over(a_year_before).alias("prev_year_revenue"),
    )
    start = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    return (
        bounded.select(
            F.format_string("%04d-%02d", "year", "month").alias("year_month"),
            "revenue",
            F.col("prev_year_revenue").cast(SUM_MONEY).alias("prev_year_revenue"),
            _growth(F.col("revenue"), F.col("prev_year_revenue")).alias("yoy_growth_pct"),
            ((start < F.col("data_start")) | (F.last_day(start) > F.col("data_end"))).alias(
                "is_partial"
            ),
        )
    )


# ---------------------------------------------------------------- RFM


def rfm_metrics(fact: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Per known customer over SALE lines: days since the last purchase, distinct
    invoices and revenue."""
    return known_sales_lines(fact).groupBy("customer_key").agg(
        F.datediff(F.lit(as_of), F.max("invoice_date")).cast("int").alias("recency_days"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("revenue").cast(SUM_MONEY).alias("monetary"),
    )


def segment_of(r: Column, f: Column, m: Column) -> Column:
    expr = None
    for label, rule in SEGMENT_RULES:
        cond = rule(r, f, m)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_SEGMENT)


def score_rfm(metrics: DataFrame, key: str = "customer_key", tiles: int = RFM_TILES) -> DataFrame:
    """Add r_score, f_score, m_score (quintiles, ties broken by the key) and segment.

    The three metrics of a customer are ranked as three entries of one order, so that one sort
    gives all scores.
    """
    row = F.struct(*metrics.columns)
    entries = metrics.select(key, F.posexplode(F.array(*[
        F.struct(late.alias("late"), value.cast("decimal(38,2)").alias("value"), carried.alias("row"))
        for late, value, carried in (
            (F.col("recency_days").isNull(), -F.col("recency_days"), row),  # longest ago first, never last
            (F.col("frequency").isNotNull(), F.col("frequency"), F.lit(None)),
            (F.col("monetary").isNotNull(), F.col("monetary"), F.lit(None)),
        )
    ])).alias("metric", "entry"))
    ranked = sequential_index(entries.select(key, "metric", "entry.*"), ["metric", "late", "value", key], "rank")
    customers = ranked.where("metric = 0").agg(F.count("metric")).scalar()
    tile = tile_of_rank(F.col("rank") - F.col("metric") * customers, customers, tiles)
    scores = [F.max(F.when(F.col("metric") == i, tile)).alias(f"{name}_score") for i, name in enumerate("rfm")]
    scored = ranked.groupBy(key).agg(F.any_value("row", True).alias("row"), *scores)
    return scored.select("row.*", "r_score", "f_score", "m_score").withColumn(
        "segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score"))
    )


def rfm_segments(fact: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Every known customer with RFM metrics, scores and segment."""
    return score_rfm(rfm_metrics(fact, as_of)).select(
        "customer_key",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        "segment",
    )


def rfm_segment_summary(segments: DataFrame, key: str = "customer_key") -> DataFrame:
    """Customers and revenue per segment, highest revenue first."""
    return (
        segments.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("monetary").cast(T.DecimalType(38, 2)).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc(), "segment")
    )


def segment_share(summary: DataFrame) -> DataFrame:
    """Each segment's share of customers and revenue, in percent (formulas ours)."""
    everything = Window.partitionBy()  # at most six segment rows
    total_c = F.sum("customers").over(everything)
    total_r = F.sum("total_revenue").over(everything)
    return summary.select(
        "segment",
        "customers",
        "total_revenue",
        rounded_ratio(F.col("customers"), total_c, 2, factor=100, operand_scale=0,
                      result_type=T.DecimalType(7, 2)).alias("customer_share_pct"),
        rounded_ratio(F.col("total_revenue"), total_r, 2, factor=100,
                      result_type=T.DecimalType(7, 2)).alias("revenue_share_pct"),
    )


# ---------------------------------------------------------------- cohorts


def customer_activity_months(lines: DataFrame, key: str, day: str) -> DataFrame:
    """Per customer the set of month indexes it was active in.

    ``collect_set`` combines map-side, so a customer with a third of all lines still
    reaches its reducer as one small set per task; a set holds at most the number of
    months in the data.
    """
    return lines.where(F.col(day).isNotNull()).groupBy(key).agg(
        F.collect_set(month_index(F.col(day))).alias("months")
    )


def cohort_cells(activity: DataFrame, key: str) -> DataFrame:
    """(cohort month index, month offset, active customers) from per-customer sets."""
    cells = activity.select(
        F.array_min("months").alias("cohort_idx"), F.explode("months").alias("month_idx")
    )
    return cells.groupBy("cohort_idx", (F.col("month_idx") - F.col("cohort_idx")).alias("month_number")).agg(
        F.count(F.lit(1)).alias("active")
    )


def retention_table(cells: DataFrame, active: str, size: str) -> DataFrame:
    """Cohort size (the month-0 count) and retention percent, 1 decimal."""
    w = Window.partitionBy("cohort_idx").orderBy("month_number")
    return cells.select(
        month_from_index(F.col("cohort_idx")).alias("cohort_month"),
        F.col("month_number").cast("int").alias("month_number"),
        F.col("active").alias(active),
        F.first("active").over(w).alias(size),
    ).withColumn(
        "retention_pct",
        rounded_ratio(F.col(active), F.col(size), 1, factor=100, operand_scale=0,
                      result_type=T.DecimalType(4, 1)),
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first SALE, and how many are active
    in each later month. A month without activity has no row."""
    activity = customer_activity_months(known_sales_lines(fact), "customer_key", "invoice_date")
    return retention_table(cohort_cells(activity, "customer_key"), "active_customers", "cohort_size")


# ---------------------------------------------------------------- products and KPIs


def top_products(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The k real products with the highest SALE revenue, ties by stock code.

    The fact is aggregated per product key before the join, so the join sees one
    row per product on each side.
    """
    per_product = sales_lines(fact).groupBy("product_key").agg(
        F.sum("revenue").cast(SUM_MONEY).alias("total_revenue"),
        F.sum("quantity").alias("total_qty"),
    )
    products = dim_product.where(
        F.col("stock_code").isNotNull() & ~F.upper("stock_code").isin(*NON_PRODUCT_CODES)
    ).select("product_key", "stock_code", "description")
    return (
        per_product.join(products, "product_key", "inner")
        .orderBy(F.col("total_revenue").desc(), F.col("stock_code").asc())
        .limit(k)
        .select("stock_code", "description", "total_revenue", "total_qty")
    )


def _net(col: str = "revenue") -> Column:
    return F.when(F.col("transaction_type").isin(*NET_REVENUE_TYPES), F.col(col))


def net_revenue(fact: DataFrame) -> DataFrame:
    """Sales plus shipping minus cancellations, over every line."""
    return fact.agg(F.coalesce(F.sum(_net()), F.lit(0)).cast(SUM_MONEY).alias("net_revenue"))


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Net revenue, known customers, return rate and average order value (ours:
    -cancellations / sales, and net revenue / distinct SALE invoices)."""
    sale = _is("transaction_type", "SALE")
    cancel = _is("transaction_type", "CANCELLATION")
    totals = fact.agg(
        F.coalesce(F.sum(_net()), F.lit(0)).cast(SUM_MONEY).alias("net_revenue"),
        F.count_distinct(F.when(F.col("customer_key") != WAREHOUSE_UNKNOWN_KEY, F.col("customer_key"))).alias(
            "customers"
        ),
        F.coalesce(F.sum(F.when(sale, F.col("revenue"))), F.lit(0)).cast(SUM_MONEY).alias("sales"),
        F.coalesce(F.sum(F.when(cancel, F.col("revenue"))), F.lit(0)).cast(SUM_MONEY).alias("cancelled"),
        F.count_distinct(F.when(sale, F.col("invoice_no"))).alias("orders"),
    )
    return totals.select(
        "net_revenue",
        "customers",
        rounded_ratio(-F.col("cancelled"), F.col("sales"), 1, factor=100,
                      result_type=T.DecimalType(10, 1)).alias("return_rate_pct"),
        rounded_ratio(F.col("net_revenue"), F.col("orders").cast(T.DecimalType(20, 0)), 2,
                      result_type=T.DecimalType(28, 2)).alias("avg_order_value"),
    )


def revenue_by_country(mart: DataFrame) -> DataFrame:
    """Net revenue and lines per customer country of the wide mart."""
    return mart.groupBy("country").agg(
        F.coalesce(F.sum(_net()), F.lit(0)).cast(SUM_MONEY).alias("net_revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def revenue_by_country_of_fact(
    fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """The same report as ``revenue_by_country``, without building the wide mart.

    Lines are summed per customer first, so that guests, who share one key, reach the customer
    join as a single row. As in the mart, lines without a calendar day or product don't count.
    """
    lines = fact.join(F.broadcast(dim_date.select("date_key")), "date_key", "left_semi")
    lines = lines.join(dim_product.select("product_key"), "product_key", "left_semi")
    customers = lines.groupBy("customer_key").agg(F.sum(_net()).alias("net"), F.count(F.lit(1)).alias("n"))
    return customers.join(dim_customer.select("customer_key", "country"), "customer_key").groupBy("country").agg(
        F.coalesce(F.sum("net"), F.lit(0)).cast(SUM_MONEY).alias("net_revenue"), F.sum("n").alias("lines")
    )


def year_month_of(col: str) -> Column:
    return year_month(F.col(col))
