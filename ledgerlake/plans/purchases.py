"""What customers buy together, and which purchase a return belongs to."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.constants import NON_PRODUCT_CODES


def products_bought_together(staged: DataFrame, min_share: Decimal = Decimal("0.001")) -> DataFrame:
    """Pairs of real products on at least ``min_share`` of all SALE invoices with products, and
    their lift: how much more often they meet than if they were bought independently.

    A pair can't be more frequent than its products, so rarer products are dropped before
    pairs are formed. That also bounds the pairs of a very large invoice.
    """
    real = F.col("stock_code").isNotNull() & ~F.upper("stock_code").isin(*NON_PRODUCT_CODES)
    lines = staged.where((F.col("transaction_type") == "SALE") & real).select("invoice_no", "stock_code").distinct()
    total = F.broadcast(lines.agg(F.count_distinct("invoice_no").alias("n")))  # one row
    enough = F.lit(min_share) * F.col("n")
    per_product = lines.groupBy("stock_code").agg(F.count("invoice_no").alias("baskets"))
    frequent = per_product.join(total, F.lit(True)).where(F.col("baskets") >= enough)

    baskets = lines.join(frequent.select("stock_code"), "stock_code").groupBy("invoice_no").agg(
        F.array_sort(F.collect_set("stock_code")).alias("codes")
    )
    first = baskets.select("codes", F.posexplode("codes").alias("i", "stock_code_a"))
    pairs = first.select("stock_code_a", F.explode(F.slice("codes", F.col("i") + 2, F.size("codes"))).alias("stock_code_b"))
    together = pairs.groupBy("stock_code_a", "stock_code_b").agg(F.count("stock_code_b").alias("baskets_together"))
    sides = [
        frequent.select(F.col("stock_code").alias(f"stock_code_{s}"), F.col("baskets").alias(f"baskets_{s}")) for s in "ab"
    ]
    found = together.join(total, F.lit(True)).where(F.col("baskets_together") >= enough)
    lift = F.col("baskets_together").cast("double") * F.col("n") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return found.join(sides[0], "stock_code_a").join(sides[1], "stock_code_b").select(
        "stock_code_a", "stock_code_b", "baskets_together", "baskets_a", "baskets_b", lift.alias("lift")
    )


def trace_returns(staged: DataFrame) -> DataFrame:
    """Each CANCELLATION line with the same customer's latest earlier SALE of the same product.

    ``staged`` also carries ``source_pos``. Sales at one time count once, under their smallest
    invoice number, so a busy account adds one row per product and minute. Returns without
    customer, product or time have no purchase and skip the search.
    """
    keys = ["customer_id", "stock_code"]
    traceable = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull()
    own = ["source_pos", "invoice_no", "invoice_ts", *keys, "quantity", "revenue"]
    returns = staged.where("transaction_type = 'CANCELLATION'").select(*own)
    sales = staged.where((F.col("transaction_type") == "SALE") & traceable).groupBy(*keys, "invoice_ts").agg(
        F.min("invoice_no").alias("sale_invoice_no")
    )
    sales = sales.withColumn("sale", F.struct("sale_invoice_no", F.col("invoice_ts").alias("sale_ts"))).drop("sale_invoice_no")
    events = returns.where(traceable).unionByName(sales, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy("invoice_ts", F.col("sale").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    traced = events.withColumn("sale", F.last("sale", ignorenulls=True).over(so_far)).where("source_pos is not null")
    both = traced.unionByName(returns.where(~traceable), allowMissingColumns=True)
    days = F.datediff(F.to_date("invoice_ts"), F.to_date("sale.sale_ts"))
    return both.select(*own, "sale.sale_invoice_no", "sale.sale_ts", days.alias("days_to_return"))
