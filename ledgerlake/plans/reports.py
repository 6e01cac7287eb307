"""Operational and reconciliation reports on top of the two profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.constants import ETL_UNKNOWN_KEY, NON_PRODUCT_CODES, RFM_AS_OF, WAREHOUSE_UNKNOWN_KEY
from ledgerlake.functions.classify import classify_etl
from ledgerlake.functions.dates import year_month
from ledgerlake.functions.money import cents_to_decimal, rounded_ratio
from ledgerlake.operators.modal import rank_values, value_counts
from ledgerlake.operators.running import DEFAULT_BLOCK, previous_max
from ledgerlake.plans import analytics as A
from ledgerlake.plans.warehouse import stage_warehouse
from ledgerlake.schemas import SUM_MONEY


def _type_is(value: str) -> Column:
    return F.col("transaction_type") == F.lit(value)


def _sum_or_zero(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(SUM_MONEY)


# ---------------------------------------------------------------- profile comparisons


def classification_diff(raw: DataFrame, staged_warehouse: DataFrame | None = None) -> DataFrame:
    """Raw lines (repeats kept) counted by ETL type against warehouse type, with
    their warehouse revenue. ``staged_warehouse`` must be the staging of ``raw``."""
    staged = stage_warehouse(raw) if staged_warehouse is None else staged_warehouse
    both = staged.select(
        classify_etl(F.col("invoice_no"), F.col("stock_code"), F.col("quantity")).alias("etl_type"),
        F.col("transaction_type").alias("warehouse_type"),
        "revenue",
    )
    return both.groupBy("etl_type", "warehouse_type").agg(
        F.count(F.lit(1)).alias("lines"), _sum_or_zero(F.col("revenue")).alias("revenue")
    )


def profile_revenue_reconciliation(staged_etl: DataFrame, staged_warehouse: DataFrame) -> DataFrame:
    """Monthly SALE lines and revenue of both profiles side by side."""
    etl = (
        staged_etl.where(_type_is("SALE") & F.col("invoice_date").isNotNull())
        .groupBy(year_month(F.col("invoice_date")).alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("etl_lines"),
            F.sum(cents_to_decimal(F.col("revenue"))).cast(SUM_MONEY).alias("etl_revenue"),
        )
    )
    wh = (
        staged_warehouse.where(_type_is("SALE") & F.col("invoice_date").isNotNull())
        .groupBy(year_month(F.col("invoice_date")).alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("warehouse_lines"),
            F.sum("revenue").cast(SUM_MONEY).alias("warehouse_revenue"),
        )
    )
    joined = etl.join(wh, "year_month", "full")
    zero_money = F.lit(0).cast(SUM_MONEY)
    return joined.select(
        "year_month",
        F.coalesce("etl_lines", F.lit(0)).cast("long").alias("etl_lines"),
        F.coalesce("warehouse_lines", F.lit(0)).cast("long").alias("warehouse_lines"),
        F.coalesce("etl_revenue", zero_money).alias("etl_revenue"),
        F.coalesce("warehouse_revenue", zero_money).alias("warehouse_revenue"),
    ).withColumn("difference", (F.col("warehouse_revenue") - F.col("etl_revenue")).cast(SUM_MONEY))


# ---------------------------------------------------------------- line breakdowns


def transaction_type_counts(staged: DataFrame) -> DataFrame:
    """Lines, revenue and share of lines per transaction type, largest first."""
    per_type = staged.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("lines"), _sum_or_zero(F.col("revenue")).alias("revenue")
    )
    total = F.sum("lines").over(Window.partitionBy())  # at most one row per type
    return per_type.select(
        "transaction_type",
        "lines",
        "revenue",
        rounded_ratio(F.col("lines"), total, 2, factor=100, operand_scale=0,
                      result_type=T.DecimalType(5, 2)).alias("share_pct"),
    ).orderBy(F.col("lines").desc(), F.col("transaction_type").asc())


def monthly_revenue_by_type(fact: DataFrame) -> DataFrame:
    """Lines, units and revenue per month and transaction type (dated lines)."""
    return (
        fact.where(F.col("invoice_date").isNotNull())
        .groupBy(year_month(F.col("invoice_date")).alias("year_month"), "transaction_type")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("quantity"),
            _sum_or_zero(F.col("revenue")).alias("revenue"),
        )
    )


def return_rate_by_month(fact: DataFrame) -> DataFrame:
    """Per month: sales, cancelled revenue and the return rate, each in its own month."""
    lines = fact.where(
        F.col("invoice_date").isNotNull() & F.col("transaction_type").isin("SALE", "CANCELLATION")
    )
    per_month = lines.groupBy(year_month(F.col("invoice_date")).alias("year_month")).agg(
        _sum_or_zero(F.when(_type_is("SALE"), F.col("revenue"))).alias("sales_revenue"),
        (-_sum_or_zero(F.when(_type_is("CANCELLATION"), F.col("revenue")))).cast(SUM_MONEY).alias(
            "cancelled_revenue"
        ),
    )
    return per_month.withColumn(
        "return_rate_pct",
        rounded_ratio(F.col("cancelled_revenue"), F.col("sales_revenue"), 1, factor=100,
                      result_type=T.DecimalType(38, 1)),
    )


def invoice_totals(staged: DataFrame) -> DataFrame:
    """One row per invoice: customer, time, lines, units, value and type count."""
    return staged.groupBy("invoice_no").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("invoice_ts").alias("invoice_ts"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        _sum_or_zero(F.col("revenue")).alias("total"),
        F.count_distinct("transaction_type").alias("types"),
    )


# ---------------------------------------------------------------- customers and products


def customer_activity_summary(staged: DataFrame) -> DataFrame:
    """Per known customer: purchase span, invoices, lines, sales, returns, countries."""
    sale = _type_is("SALE")
    return (
        staged.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(F.when(sale, F.col("invoice_date"))).alias("first_purchase"),
            F.max(F.when(sale, F.col("invoice_date"))).alias("last_purchase"),
            F.count_distinct(F.when(sale, F.col("invoice_no"))).alias("sale_invoices"),
            F.count(F.lit(1)).alias("lines"),
            _sum_or_zero(F.when(sale, F.col("revenue"))).alias("sales_revenue"),
            _sum_or_zero(F.when(_type_is("CANCELLATION"), F.col("revenue"))).alias("returns_revenue"),
            F.count_distinct("country").alias("countries"),
        )
    )


def _variants(staged: DataFrame, group: str, value: str) -> DataFrame:
    counts = value_counts(staged.where(F.col(group).isNotNull()), group, value)
    ranked = rank_values(counts, group, value, count_nulls=True)
    return ranked.where(F.col("variants") >= 2).select(
        group, value, "lines", "variants", (F.col("value_rank") == 1).alias("is_chosen")
    )


def description_variants(staged: DataFrame) -> DataFrame:
    """Stock codes sold under several (trimmed) descriptions, with each variant's
    lines and the one the warehouse product dimension keeps."""
    return _variants(staged, "stock_code", "description")


def customer_country_conflicts(staged: DataFrame) -> DataFrame:
    """Customers seen under several countries, with the one the dimension keeps."""
    return _variants(staged, "customer_id", "country").drop("variants")


# ---------------------------------------------------------------- approximate reports


def approx_customers_by_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct known buying customers per month (HyperLogLog++)."""
    return (
        A.known_sales_lines(fact)
        .where(F.col("invoice_date").isNotNull())
        .groupBy(year_month(F.col("invoice_date")).alias("year_month"))
        .agg(F.approx_count_distinct("customer_key", rsd).cast("double").alias("customers_estimate"))
    )


def invoice_values(staged: DataFrame) -> DataFrame:
    """Per invoice: the revenue of its SALE lines, dated by its earliest dated SALE line."""
    return (
        staged.where(_type_is("SALE"))
        .groupBy("invoice_no")
        .agg(F.sum("revenue").alias("value"), F.min("invoice_date").alias("invoice_date"))
        .where(F.col("invoice_date").isNotNull())
    )


def approx_invoice_value_quantiles(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: exact invoice count and approximate median and 90th percentile of
    invoice value (rank error at most 1/accuracy of the month's invoices)."""
    values = invoice_values(staged)
    per_month = values.groupBy(year_month(F.col("invoice_date")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy).alias("q"),
    )
    return per_month.select(
        "year_month", "invoices", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


# ---------------------------------------------------------------- ETL star reports


def mom_growth_etl(star: DataFrame) -> DataFrame:
    """Monthly SALE revenue over the loaded ETL star joined to its calendar."""
    months = (
        star.where(_type_is("SALE"))
        .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"))
    )
    prev = F.lag("revenue").over(Window.orderBy("year", "month"))  # one row per month
    out = months.select(
        F.concat_ws("-", F.col("year").cast("string"), F.lpad(F.col("month").cast("string"), 2, "0")).alias(
            "year_month"
        ),
        "year",
        "month",
        "revenue",
        prev.cast(SUM_MONEY).alias("revenue_bulan_lalu"),
    ).withColumn(
        "mom_growth_pct",
        rounded_ratio(F.col("revenue") - F.col("revenue_bulan_lalu"), F.col("revenue_bulan_lalu"), 2,
                      factor=100, result_type=T.DecimalType(38, 2)),
    )
    return out.orderBy("year", "month")


def _known_star_sales(star: DataFrame) -> DataFrame:
    return star.where(_type_is("SALE") & (F.col("customer_key") != ETL_UNKNOWN_KEY))


def rfm_segmentation_etl(star: DataFrame, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Customers and revenue per RFM segment, a customer being an (id, country) key."""
    metrics = _known_star_sales(star).groupBy("customer_key").agg(
        F.datediff(F.lit(as_of), F.max("full_date")).cast("int").alias("recency_days"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("revenue").cast(SUM_MONEY).alias("monetary"),
    )
    summary = A.rfm_segment_summary(A.score_rfm(metrics, key="customer_key"))
    return summary.select(
        "segment", F.col("customers").alias("jumlah_pelanggan"), "total_revenue"
    ).orderBy(F.col("total_revenue").desc(), "segment")


def cohort_retention_etl(star: DataFrame) -> DataFrame:
    """Cohort retention over the loaded ETL star, customers as (id, country) keys."""
    activity = A.customer_activity_months(_known_star_sales(star), "customer_key", "full_date")
    table = A.retention_table(A.cohort_cells(activity, "customer_key"), "jumlah_aktif", "ukuran_cohort")
    return table.orderBy("cohort_month", "month_number")


def daily_revenue(dim_date: DataFrame, fact_etl: DataFrame) -> DataFrame:
    """Every calendar day with its SALE invoices, lines and revenue (0 when none)."""
    per_day = (
        fact_etl.where(_type_is("SALE") & F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(
            F.count_distinct("invoice_no").alias("invoices"),
            F.count(F.lit(1)).alias("lines"),
            F.sum(cents_to_decimal(F.col("revenue"))).cast(SUM_MONEY).alias("revenue"),
        )
    )
    cal = dim_date.select("date_key", "full_date", "day_name", "is_weekend")
    return cal.join(per_day, "date_key", "left").select(
        "date_key",
        "full_date",
        "day_name",
        "is_weekend",
        F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("revenue", F.lit(0).cast(SUM_MONEY)).alias("revenue"),
    )


# ---------------------------------------------------------------- landing diagnostics

# The span of valid invoice times: from the first day of the first sheet up to, not
# including, the day after the last invoice day.
LANDING_START = dt.datetime(2009, 12, 1)
LANDING_END = dt.datetime(2011, 12, 10)


def late_arrival_report(
    raw: DataFrame,
    *,
    start: dt.datetime = LANDING_START,
    end: dt.datetime = LANDING_END,
    tolerance_hours: float = 24.0,
    block_size: int | None = None,
) -> DataFrame:
    """Lines whose invoice time is more than ``tolerance_hours`` behind the newest
    invoice time already landed before them in the same sheet (the watermark)."""
    ts = F.col("InvoiceDate")
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
    valid = raw.where((ts >= lo) & (ts < hi)).select("source_pos", "Invoice", "source_sheet", "InvoiceDate")
    marked = previous_max(
        valid, "source_sheet", "source_pos", "InvoiceDate", "watermark",
        block_size=block_size or DEFAULT_BLOCK,
    )
    # Zone-free difference of two wall-clock times, in microseconds.
    delay_micros = F.timestamp_diff("MICROSECOND", ts, F.col("watermark"))
    return (
        marked.withColumn("delay_hours", delay_micros / F.lit(3_600_000_000.0))
        .where(F.col("delay_hours") > F.lit(tolerance_hours))
        .select("source_pos", "Invoice", "source_sheet", "InvoiceDate", "watermark", "delay_hours")
    )


def profile_table(df: DataFrame, date_column: str = "InvoiceDate") -> DataFrame:
    """Per column: declared type, rows, missing values (NULL, or NaN for floating
    columns) and, on the date column, its smallest and largest value; one scan."""
    fields = df.schema.fields
    floating = {"double", "float"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        missing = c.isNull() | F.isnan(c) if f.dataType.simpleString() in floating else c.isNull()
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    # A cast of a zone-free time, unlike date_format, doesn't pass through the session's zone.
    aggs.append(F.substring(F.min(date_column).cast("string"), 1, 19).alias("_min"))
    aggs.append(F.substring(F.max(date_column).cast("string"), 1, 19).alias("_max"))
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("rows"),
                F.col(f"_m{i}").alias("missing"),
                (F.col("_min") if f.name == date_column else F.lit(None).cast("string")).alias("min_value"),
                (F.col("_max") if f.name == date_column else F.lit(None).cast("string")).alias("max_value"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return one.select(F.inline(entries))


# ---------------------------------------------------------------- guest and product views


def guest_revenue_share(fact: DataFrame) -> DataFrame:
    """Per month of dated SALE lines: all and guest lines and revenue, and the guests'
    share of revenue in percent (2 decimals). Guests are kept through the unknown
    customer member, so their revenue is part of every total."""
    guest = F.col("customer_key") == F.lit(WAREHOUSE_UNKNOWN_KEY)
    per_month = (
        fact.where(_type_is("SALE") & F.col("invoice_date").isNotNull())
        .groupBy(year_month(F.col("invoice_date")).alias("year_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(guest).alias("guest_lines"),
            _sum_or_zero(F.col("revenue")).alias("revenue"),
            _sum_or_zero(F.when(guest, F.col("revenue"))).alias("guest_revenue"),
        )
    )
    return per_month.withColumn(
        "guest_share_pct",
        rounded_ratio(F.col("guest_revenue"), F.col("revenue"), 2, factor=100, result_type=T.DecimalType(38, 2)),
    )


def product_return_rates(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per real product with SALE or CANCELLATION lines: units sold, units returned on
    credit notes and the return rate in percent (1 decimal; NULL without sales).

    The fact is reduced to one row per product key before the dimension join.
    """
    per_key = (
        fact.where(F.col("transaction_type").isin("SALE", "CANCELLATION"))
        .groupBy("product_key")
        .agg(
            F.coalesce(F.sum(F.when(_type_is("SALE"), F.col("quantity"))), F.lit(0)).alias("sold_qty"),
            F.coalesce(-F.sum(F.when(_type_is("CANCELLATION"), F.col("quantity"))), F.lit(0)).alias("returned_qty"),
        )
    )
    products = dim_product.where(~F.upper("stock_code").isin(*NON_PRODUCT_CODES)).select(
        "product_key", "stock_code", "description"
    )
    return per_key.join(products, "product_key", "inner").select(
        "stock_code",
        "description",
        F.col("sold_qty").cast("long").alias("sold_qty"),
        F.col("returned_qty").cast("long").alias("returned_qty"),
        rounded_ratio(F.col("returned_qty"), F.col("sold_qty"), 1, factor=100, operand_scale=0,
                      result_type=T.DecimalType(38, 1)).alias("return_rate_pct"),
    )
