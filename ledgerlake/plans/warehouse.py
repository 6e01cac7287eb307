"""Warehouse profile: keep every raw line, hash keys, a customer is an id.

Staging and the fact are narrow, shuffle-free projections of the raw scan; the
dimensions aggregate with map-side combining before their only shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.constants import (
    CALENDAR_END,
    CALENDAR_START,
    NULL_PRODUCT_KEY,
    UNKNOWN_COUNTRY,
    WAREHOUSE_UNKNOWN_KEY,
)
from ledgerlake.functions.classify import classify_warehouse
from ledgerlake.functions.dates import date_key, day_name, is_weekend, month_name
from ledgerlake.functions.keys import customer_id_long, md5_key
from ledgerlake.functions.money import decimal_line_revenue, decimal_price
from ledgerlake.functions.text import strip_whitespace
from ledgerlake.operators.modal import modal_value
from ledgerlake.operators.skew import salted_join
from ledgerlake.schemas import WAREHOUSE_FACT_SCHEMA, WAREHOUSE_STAGED_SCHEMA


def stage_warehouse(raw: DataFrame, *more: str) -> DataFrame:
    """Type, trim and classify every raw line; one row out per row in.

    Description and country lose outer white space of any kind (a blank stays '');
    price becomes decimal(17,9) and revenue the cent-rounded decimal product. Raw columns
    named in ``more`` are passed on.
    """
    price = decimal_price(F.col("Price"))
    staged = raw.select(
        F.col("Invoice").alias("invoice_no"),
        F.col("StockCode").alias("stock_code"),
        strip_whitespace(F.col("Description")).alias("description"),
        F.col("Quantity").alias("quantity"),
        F.col("InvoiceDate").alias("invoice_ts"),
        F.to_date("InvoiceDate").alias("invoice_date"),
        price.alias("unit_price"),
        customer_id_long(F.col("Customer_ID")).alias("customer_id"),
        strip_whitespace(F.col("Country")).alias("country"),
        F.col("source_sheet"),
        decimal_line_revenue(F.col("Quantity"), price).alias("revenue"),
        classify_warehouse(F.col("Invoice"), F.col("StockCode"), F.col("Quantity")).alias(
            "transaction_type"
        ),
        *more,
    )
    return staged.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE_STAGED_SCHEMA.fields], *more)


def product_key(stock_code) -> F.Column:
    """Hash key of a stock code; a missing code gets a placeholder no hash can equal."""
    return F.coalesce(md5_key(stock_code), F.lit(NULL_PRODUCT_KEY))


def customer_key(customer_id) -> F.Column:
    """Hash key of a customer id; guests get the unknown member's key."""
    return F.coalesce(md5_key(customer_id), F.lit(WAREHOUSE_UNKNOWN_KEY))


def fact_sales_warehouse(staged: DataFrame) -> DataFrame:
    """One fact row per staged line; keys are recomputed by hashing, with no join."""
    fact = staged.select(
        F.col("invoice_no"),
        date_key(F.col("invoice_date")).alias("date_key"),
        product_key(F.col("stock_code")).alias("product_key"),
        customer_key(F.col("customer_id")).alias("customer_key"),
        F.col("invoice_date"),
        F.col("transaction_type"),
        F.col("quantity"),
        F.col("unit_price"),
        F.col("revenue"),
    )
    return fact.select(*[F.col(f.name).cast(f.dataType) for f in WAREHOUSE_FACT_SCHEMA.fields])


def dim_date_fixed(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Every day from ``start`` to ``end``, both included, with calendar attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
    )


def dim_product_warehouse(staged: DataFrame) -> DataFrame:
    """One row per non-NULL stock code with its hash key and modal description.

    NULL descriptions are counted and win ties; other ties go to the smallest text.
    """
    lines = staged.where(F.col("stock_code").isNotNull()).select("stock_code", "description")
    modal = modal_value(lines, "stock_code", "description", count_nulls=True)
    return modal.select(
        md5_key(F.col("stock_code")).alias("product_key"), "stock_code", "description"
    )


def unknown_customer(spark: SparkSession) -> DataFrame:
    """The warehouse's unknown member, so guest facts keep a valid customer key."""
    return spark.range(1).select(
        F.lit(WAREHOUSE_UNKNOWN_KEY).alias("customer_key"),
        F.lit(None).cast("long").alias("customer_id"),
        F.lit(UNKNOWN_COUNTRY).alias("country"),
    )


def dim_customer_warehouse(staged: DataFrame) -> DataFrame:
    """One row per customer id with its most frequent trimmed country, plus the
    unknown member. Ties go to NULL first, then to the smallest country text."""
    lines = staged.where(F.col("customer_id").isNotNull()).select("customer_id", "country")
    modal = modal_value(lines, "customer_id", "country", count_nulls=True)
    known = modal.select(
        md5_key(F.col("customer_id")).alias("customer_key"), "customer_id", "country"
    )
    return known.unionByName(unknown_customer(staged.sparkSession))


def mart_sales_wide(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    *,
    guest_buckets: int = 32,
) -> DataFrame:
    """Every fact line with calendar, product and customer attributes (inner joins).

    The calendar is bounded by its date range and is broadcast. Guest lines, which
    can be a large share of the fact, all carry the unknown member's key; they are
    salted over ``guest_buckets`` tasks (the unknown member is copied once per salt),
    so the customer join stays balanced in a single pass over the fact. Other join
    sides are sized by adaptive execution, which broadcasts them when small.
    """
    cal = F.broadcast(
        dim_date.select("date_key", "year", "month", "month_name", "day_name", "is_weekend")
    )
    with_products = fact.join(cal, "date_key", "inner").join(
        dim_product.select("product_key", "stock_code", "description"), "product_key", "inner"
    )
    joined = salted_join(
        with_products,
        dim_customer.select("customer_key", "customer_id", "country"),
        "customer_key",
        [WAREHOUSE_UNKNOWN_KEY],
        spread_by=["invoice_no", "product_key", "quantity"],
        buckets=guest_buckets,
    )
    return joined.select(
        "invoice_no",
        "invoice_date",
        "year",
        "month",
        "month_name",
        "day_name",
        "is_weekend",
        "stock_code",
        "description",
        "customer_id",
        "country",
        "customer_key",
        "transaction_type",
        "quantity",
        "unit_price",
        "revenue",
    )
