"""A stored warehouse that takes later deliveries of lines without being built anew.

Each delivery is one run of a ``TableStore``. Lines, facts and the counts behind the dimensions
only ever grow, so a run stores its own part of them, and all committed runs together hold the
table. The wide mart is partitioned by month; a run stores the months that its lines, or a changed
description or country, touch, and the newest run with a month holds it. A run counts from its
commit on, so a delivery that was stopped is simply applied again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.constants import CALENDAR_END, CALENDAR_START
from ledgerlake.functions.dates import month_index
from ledgerlake.functions.keys import md5_key
from ledgerlake.operators.dedup import line_key, lines_not_in
from ledgerlake.operators.modal import rank_values, value_counts
from ledgerlake.plans import analytics as A
from ledgerlake.plans import warehouse as W
from ledgerlake.schemas import RAW_SCHEMA
from ledgerlake.sources.tables import TableSpec, TableStore, new_run_id

MONTH = "invoice_month"
SPECS = {
    "fact_sales_warehouse": TableSpec(
        partition_by=(MONTH,), cluster_by=(MONTH, "invoice_date", "transaction_type", "customer_key")
    ),
    "mart_sales_wide": TableSpec(partition_by=(MONTH,), spread_by=("invoice_date", "invoice_no")),
}


def _month() -> Column:
    """Number of the line's month, by which facts and the wide mart are partitioned."""
    return month_index(F.col("invoice_date"))


class DeliveredWarehouse:
    """The warehouse under one folder, as its committed deliveries have left it."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root, specs=SPECS)
        commits = self.store.commits()
        self.runs = [] if commits is None else sorted(r["run_id"] for r in commits.select("run_id").collect())

    def read(self, name: str, runs: list[str]) -> DataFrame:
        """The parts of a table that these runs stored, with the column run_id."""
        base = f"{self.store.root.rstrip('/')}/{name}"
        return self.store.spark.read.option("basePath", base).parquet(*[self.store.table_path(r, name) for r in runs])

    def deliveries(self) -> set[str]:
        """Ids of the deliveries applied so far."""
        return {r["delivery_id"] for r in self.read("deliveries", self.runs).collect()} if self.runs else set()

    def tables(self) -> dict[str, DataFrame]:
        """All tables of the warehouse."""
        lines = self.read("lines", self.runs).select(*[f.name for f in RAW_SCHEMA.fields])
        newest = self.runs[-1]
        whole = ("dim_date_fixed", "dim_product_warehouse", "dim_customer_warehouse", "mom_growth", "rfm_segments", "cohort_retention")
        parts = self.read("mart_sales_wide", self.runs)
        holders = parts.groupBy(F.col(MONTH).alias("held")).agg(F.max("run_id").alias("holder"))  # one row a month
        newest_part = F.col(MONTH).eqNullSafe(F.col("held")) & (F.col("run_id") == F.col("holder"))
        return {name: self.store.read(name, newest) for name in whole} | {
            "stage_warehouse": W.stage_warehouse(lines),
            "fact_sales_warehouse": self.read("fact_sales_warehouse", self.runs).drop("run_id", MONTH),
            "mart_sales_wide": parts.join(F.broadcast(holders), newest_part).drop("run_id", MONTH, "held", "holder"),
        }


def apply_delivery(
    spark: SparkSession,
    root: str,
    delivery_id: str,
    lines: DataFrame,
    *,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    as_of: dt.date = A.RFM_AS_OF,
) -> dict[str, DataFrame]:
    """Bring the warehouse under ``root`` up to date with raw ``lines`` and return its tables.

    The first delivery counts as it is, repeated lines included. Of later ones only new lines
    count, once each: those equal in all export columns to no line received before. Afterwards
    every table equals a build over all counted lines. A delivery applied before changes nothing.
    """
    stored = DeliveredWarehouse(spark, root)
    if delivery_id in stored.deliveries():
        return stored.tables()
    store, before, run = stored.store, stored.runs, new_run_id()
    after = [*before, run]

    lines = lines.select(*[f.name for f in RAW_SCHEMA.fields]).withColumn("line", line_key())
    if before:
        row = F.struct(*[f.name for f in RAW_SCHEMA.fields])
        lines = lines.groupBy("line").agg(F.min_by(row, "source_pos").alias("row")).select("row.*", "line")
        lines = lines_not_in(lines, stored.read("lines", before).withColumn("line", line_key()))
    staged = W.stage_warehouse(store.write(run, "lines", lines.drop("line")))

    dims = {"dim_date_fixed": store.write(run, "dim_date_fixed", W.dim_date_fixed(spark, *calendar))}
    changed = []
    for name, key, group, value in (
        ("dim_product_warehouse", "product_key", "stock_code", "description"),
        ("dim_customer_warehouse", "customer_key", "customer_id", "country"),
    ):
        store.write(run, f"{name}_counts", value_counts(staged.where(F.col(group).isNotNull()), group, value))
        counts = stored.read(f"{name}_counts", after).groupBy(group, value).agg(F.sum("lines").alias("lines"))
        modal = rank_values(counts, group, value).where("value_rank = 1")
        dim = modal.select(md5_key(F.col(group)).alias(key), group, value)
        if name == "dim_customer_warehouse":
            dim = dim.unionByName(W.unknown_customer(spark))
        dims[name] = store.write(run, name, dim)
        if before:
            changed.append((key, dims[name].exceptAll(store.read(name, before[-1])).select(key)))

    fact = W.fact_sales_warehouse(staged).withColumn(MONTH, _month())
    touched = [store.write(run, "fact_sales_warehouse", fact)]
    if before:
        earlier = stored.read("fact_sales_warehouse", before)
        touched += [earlier.join(keys, key, "left_semi") for key, keys in changed]
    months = reduce(DataFrame.union, [t.select(MONTH) for t in touched]).distinct().collect()  # as many as the calendar has
    months = [r[MONTH] for r in months]

    fact = stored.read("fact_sales_warehouse", after)
    inside = F.col(MONTH).isin([m for m in months if m is not None])
    month_facts = fact.where(inside | F.col(MONTH).isNull() if None in months else inside).drop("run_id", MONTH)
    mart = W.mart_sales_wide(month_facts, *dims.values())
    store.write(run, "mart_sales_wide", mart.withColumn(MONTH, _month()))
    store.write(run, "mom_growth", A.mom_growth(fact))
    store.write(run, "rfm_segments", A.rfm_segments(fact, as_of))
    store.write(run, "cohort_retention", A.cohort_retention(fact))
    store.write(run, "deliveries", spark.createDataFrame([(delivery_id,)], "delivery_id string").coalesce(1))
    store.commit(run, ["deliveries"])
    return DeliveredWarehouse(spark, root).tables()
