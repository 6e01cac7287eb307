"""Customers of freely chosen periods, from a stored summary of each day's customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.analytics import known_sales_lines

SKETCH_BITS = 14  # 2 ** 14 customers a sketch; estimates are within 2.5 percent of all customers of a pair


def daily_customers(fact: DataFrame) -> DataFrame:
    """For each day with SALE lines of known customers, a theta sketch of those customers.

    Sketches of days can be united and intersected, so they answer for any periods. A repeated
    line changes nothing, and a later day only adds a row.
    """
    lines = known_sales_lines(fact).where(F.col("invoice_date").isNotNull())
    return lines.groupBy(F.col("invoice_date").alias("day")).agg(F.theta_sketch_agg("customer_key", SKETCH_BITS).alias("customers"))


def month_pairs(daily: DataFrame) -> DataFrame:
    """Every pair of different calendar months that have customers, the earlier one first."""
    months = daily.select(F.trunc("day", "month").alias("a_start")).distinct()
    later = F.transform(
        F.filter(F.col("months"), lambda m: m > F.col("a_start")), lambda m: F.struct(m.alias("b_start"), F.last_day(m).alias("b_end"))
    )
    every = months.agg(F.collect_set("a_start")).scalar()  # as many as the calendar has
    pairs = months.withColumn("months", every).select("a_start", F.last_day("a_start").alias("a_end"), F.inline(later))
    return pairs.select("a_start", "a_end", "b_start", "b_end")


def customers_in_both(daily: DataFrame, pairs: DataFrame) -> DataFrame:
    """About how many customers bought in both of two periods, for each pair of them.

    ``pairs`` has a_start, a_end, b_start and b_end, first and last days, both included. Periods may
    overlap. A pair without common customers gives 0. Only ``daily`` is read, not the sales.
    """
    first = pairs.select(F.col("a_start").alias("start"), F.col("a_end").alias("end"))
    periods = first.union(pairs.select("b_start", "b_end")).distinct()
    days = periods.where("start <= end").select("start", "end", F.explode(F.sequence("start", "end")).alias("day"))
    united = days.join(daily, "day").groupBy("start", "end").agg(F.theta_union_agg("customers", SKETCH_BITS).alias("customers"))
    joined = pairs
    for side in "ab":
        ends = [F.col("start").alias(f"{side}_start"), F.col("end").alias(f"{side}_end")]
        joined = joined.join(united.select(*ends, F.col("customers").alias(side)), [f"{side}_start", f"{side}_end"], "left")
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return joined.select("a_start", "a_end", "b_start", "b_end", F.coalesce(both.cast("double"), F.lit(0.0)).alias("customers_both"))
