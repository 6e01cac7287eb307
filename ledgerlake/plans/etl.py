"""ETL profile: drop repeated lines, integer keys, a customer is an (id, country) pair.

Dense integer keys come from ``operators.ranking.sequential_index``, which numbers
rows in a total order without moving them into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.constants import (
    ETL_UNKNOWN_ID,
    ETL_UNKNOWN_KEY,
    NON_PRODUCT_CODES,
    UNKNOWN_COUNTRY,
)
from ledgerlake.functions.classify import classify_etl
from ledgerlake.functions.dates import (
    date_key,
    day_name,
    is_weekend,
    iso_week,
    month_name,
    weekday_monday_one,
)
from ledgerlake.functions.keys import customer_id_text
from ledgerlake.functions.money import decimal_price, float_line_revenue
from ledgerlake.functions.text import clean_description
from ledgerlake.operators.dedup import distinct_lines
from ledgerlake.operators.modal import modal_value
from ledgerlake.operators.ranking import sequential_index
from ledgerlake.operators.skew import spread_null_key
from ledgerlake.schemas import ETL_LOADED_FACT_SCHEMA, ETL_STAGED_SCHEMA

STAGED_COLUMNS = [f.name for f in ETL_STAGED_SCHEMA.fields]


def stage_etl_with_position(raw: DataFrame) -> DataFrame:
    """ETL cleaning that also keeps ``first_pos``, the smallest raw position of the line."""
    return clean_lines(distinct_lines(raw))


def clean_lines(lines: DataFrame) -> DataFrame:
    """ETL cleaning of lines that are distinct already, row by row."""
    return lines.select(
        F.col("Invoice").alias("invoice_no"),
        F.col("StockCode").alias("stock_code"),
        clean_description(F.col("Description")).alias("description"),
        F.col("Quantity").alias("quantity"),
        F.col("InvoiceDate").alias("invoice_date"),
        F.col("Price").alias("unit_price"),
        customer_id_text(F.col("Customer_ID")).alias("customer_id"),
        F.col("Country").alias("country"),
        classify_etl(F.col("Invoice"), F.col("StockCode"), F.col("Quantity")).alias("transaction_type"),
        float_line_revenue(F.col("Quantity"), F.col("Price")).alias("revenue"),
        F.col("first_pos"),
    )


def stage_etl(raw: DataFrame) -> DataFrame:
    """Drop repeated raw lines, classify, normalise customer ids, float revenue and
    clean descriptions; ten columns."""
    return stage_etl_with_position(raw).select(*STAGED_COLUMNS)


def dim_date_observed(staged: DataFrame) -> DataFrame:
    """Every day from the first to the last invoice day of the cleaned lines."""
    day = F.to_date("invoice_date")
    bounds = staged.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("full_date")
    )
    d = F.col("full_date")
    short = T.ShortType()
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast(short).alias("year"),
        F.quarter(d).cast(short).alias("quarter"),
        F.month(d).cast(short).alias("month"),
        month_name(d).alias("month_name"),
        F.dayofmonth(d).cast(short).alias("day_of_month"),
        weekday_monday_one(d).cast(short).alias("day_of_week"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
        iso_week(d).cast(short).alias("week_of_year"),
    )


def dim_product_etl(staged: DataFrame) -> DataFrame:
    """One row per stock code (exact text) with its most frequent non-NULL
    description, a non-product flag, an always-NULL category and a dense key in
    ascending code order."""
    lines = staged.where(F.col("stock_code").isNotNull()).select("stock_code", "description")
    modal = modal_value(lines, "stock_code", "description", count_nulls=False)
    keyed = sequential_index(modal, [F.col("stock_code").asc()], "product_key")
    return keyed.select(
        F.col("product_key").cast("int").alias("product_key"),
        "stock_code",
        "description",
        F.lit(None).cast("string").alias("category"),
        (~F.upper("stock_code").isin(*NON_PRODUCT_CODES)).alias("is_product"),
    )


def unknown_customer(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(
        F.lit(ETL_UNKNOWN_KEY).cast("int").alias("customer_key"),
        F.lit(ETL_UNKNOWN_ID).alias("customer_id"),
        F.lit(UNKNOWN_COUNTRY).alias("country"),
    )


def dim_customer_etl(staged_with_position: DataFrame) -> DataFrame:
    """One row per (customer id, country) pair, numbered by first appearance in the
    raw input, plus the unknown member for guests."""
    pairs = (
        staged_with_position.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "country")
        .agg(F.min("first_pos").alias("first_pos"))
    )
    keyed = sequential_index(pairs, [F.col("first_pos").asc()], "customer_key")
    known = keyed.select(F.col("customer_key").cast("int").alias("customer_key"), "customer_id", "country")
    return known.unionByName(unknown_customer(staged_with_position.sparkSession))


def _lookup_keys(staged: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Staged lines with ``product_key`` and ``customer_key`` looked up (NULL on a miss).

    Guest lines (NULL id, the largest customer group) look up a sentinel key that
    matches nothing and is spread over many values, so they pass through the outer
    join without piling into one task. Customers come first: that keeps the lines of an
    invoice side by side, which compress well, and the products' join then ships fewer columns.
    """
    customers = dim_customer.where(F.col("customer_key") != ETL_UNKNOWN_KEY).select(
        F.col("customer_id").alias("_cid"), F.col("country").alias("_country"), "customer_key"
    )
    keyed = staged.withColumn(
        "_lookup", spread_null_key(F.col("customer_id"), 32, F.col("invoice_no"), F.col("invoice_date"))
    )
    with_customer = keyed.join(
        customers,
        (keyed["_lookup"] == customers["_cid"]) & keyed["country"].eqNullSafe(customers["_country"]),
        "left",
    ).drop("_cid", "_country", "_lookup")
    return with_customer.join(dim_product.select("stock_code", "product_key"), "stock_code", "left")


def fact_sales_etl(staged: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Cleaned lines with surrogate keys: a NULL code gives a NULL product key; a
    guest or a pair not found gives customer key -1. Row count equals staging's.

    Type and revenue follow from other columns, so the joins don't ship them."""
    looked_up = _lookup_keys(staged, dim_product, dim_customer)
    return looked_up.select(
        date_key(F.to_date("invoice_date")).alias("date_key"),
        F.col("product_key").cast("int"),
        F.coalesce(F.col("customer_key"), F.lit(ETL_UNKNOWN_KEY)).cast("int").alias("customer_key"),
        "invoice_no",
        "quantity",
        "unit_price",
        float_line_revenue(F.col("quantity"), F.col("unit_price")).alias("revenue"),
        classify_etl(F.col("invoice_no"), F.col("stock_code"), F.col("quantity")).alias("transaction_type"),
    )


def lookup_miss_counts(staged: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Lines whose product or customer lookup finds nothing, before any default key."""
    looked_up = _lookup_keys(staged, dim_product, dim_customer)
    return looked_up.agg(
        F.count_if(F.col("product_key").isNull()).alias("missing_product_keys"),
        F.count_if(F.col("customer_id").isNotNull() & F.col("customer_key").isNull()).alias(
            "missing_customer_keys"
        ),
    )


def load_columns(fact: DataFrame) -> DataFrame:
    """The loaded fact's columns before narrowing: price rounded to cents with halves
    away from zero, revenue as an exact decimal of its cents."""
    return fact.select(
        "date_key",
        "product_key",
        "customer_key",
        "invoice_no",
        "quantity",
        F.round(decimal_price(F.col("unit_price"), T.DecimalType(38, 18)), 2).alias("unit_price"),
        F.col("revenue").cast(T.DecimalType(38, 2)).alias("revenue"),
        "transaction_type",
    )


def _fitting(name: str, dtype: T.DataType) -> Column:
    """The column in a narrower type; a value outside its range is an error."""
    narrow = F.col(name).try_cast(dtype)
    lost = F.col(name).isNotNull() & narrow.isNull()
    message = F.concat(F.lit(f"{name} does not fit {dtype.simpleString()}: "), F.col(name).cast("string"))
    return F.when(lost, F.raise_error(message).cast(dtype)).otherwise(narrow)


def fact_without_keys(staged: DataFrame) -> DataFrame:
    """The cleaned lines in the fact's columns for reports that read no product or customer."""
    none = F.lit(None).cast("int")
    return staged.select(
        date_key(F.to_date("invoice_date")).alias("date_key"),
        none.alias("product_key"),
        none.alias("customer_key"),
        *["invoice_no", "quantity", "unit_price", "revenue", "transaction_type"],
    )


def load_ready_fact(fact: DataFrame, *, numbered: bool = True) -> DataFrame:
    """The fact as the loaded star stores it: narrower integer and decimal columns
    and ``sales_key`` 1..n. A value that does not fit its column fails the load, so the
    tables loaded before stay in place."""
    wide = load_columns(fact)
    typed = wide.select(
        *[
            _fitting(f.name, f.dataType).alias(f.name)
            for f in ETL_LOADED_FACT_SCHEMA.fields
            if f.name != "sales_key"
        ]
    )
    if not numbered:
        return typed.withColumn("sales_key", F.lit(None).cast("long")).select(
            *[f.name for f in ETL_LOADED_FACT_SCHEMA.fields]
        )
    keyed = sequential_index(typed, [], "sales_key")
    return keyed.select(*[F.col(f.name).cast(f.dataType) for f in ETL_LOADED_FACT_SCHEMA.fields])


def star_with_dates(loaded_fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Loaded fact rows joined to the observed calendar.

    The calendar's size follows the data's date range, so the join strategy is left
    to adaptive execution, which broadcasts it after measuring it.
    """
    cal = dim_date.select("date_key", "full_date", "year", "month")
    return loaded_fact.join(cal, "date_key", "inner")
