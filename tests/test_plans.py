"""Physical plan checks: JVM-only evaluation, column pruning and filter pushdown."""

import contextlib
import io
import re

import pytest
from helpers import raw_rows
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.operators.dedup import distinct_lines, duplicate_summary, repeated_lines
from ledgerlake.plans import etl as E
from ledgerlake.schemas import RAW_SCHEMA

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

REPORTS = [
    "stage_warehouse", "fact_sales_warehouse", "mom_growth", "yoy_growth", "rfm_metrics", "cohort_retention",
    "top_products", "net_revenue", "kpi_summary", "revenue_by_country", "mart_sales_wide", "stage_etl",
    "classification_diff", "transaction_type_counts", "monthly_revenue_by_type", "return_rate_by_month",
    "invoice_totals", "customer_activity_summary", "description_variants", "late_arrival_report",
    "approx_customers_by_month", "approx_invoice_value_quantiles", "check_workbook_headers", "quality_report",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in text]


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def test_growth_reads_only_the_columns_it_needs(spark, sf001):
    text = plan_text(jobs.mom_growth(spark, sf001))
    for schema in read_schemas(text):
        assert "Description" not in schema and "Country" not in schema and "source_pos" not in schema
    assert "PushedFilters: [IsNotNull(InvoiceDate)]" in text


def test_product_dimension_pushes_the_code_filter(spark, sf001):
    text = plan_text(jobs.dim_product_warehouse(spark, sf001))
    assert read_schemas(text) == ["StockCode:string,Description:string"]
    assert "IsNotNull(StockCode)" in text


def test_small_dimensions_are_joined_without_a_shuffle_of_the_fact(spark, tmp_path):
    line = raw_rows(spark, [{"Customer_ID": 12345.0}])
    lines = line.drop("Invoice", "source_pos").crossJoin(
        spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("Invoice"), F.col("id").alias("source_pos")))
    lines.select(line.columns).write.parquet(f"{tmp_path}/retail_raw.parquet")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100k")
    try:
        text = plan_text(jobs.mart_sales_wide(spark, str(tmp_path)))
    finally:
        spark.conf.set(setting, before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_repeated_lines_are_shuffled_once(spark):
    found = repeated_lines(raw_rows(spark, [{"source_sheet": s} for s in ("A", "B", "B", "C", None)]))
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text(found), re.M)) == 1
    assert [(r.copies, r.sheets) for r in found.collect()] == [(5, 3)]


def test_lines_are_shuffled_once_before_they_are_grouped(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    for frame, shuffles in ((distinct_lines(raw), 1), (duplicate_summary(raw), 2)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == shuffles
        lowest = plan[plan.rindex("Exchange") :]
        assert "Aggregate" not in lowest


def test_relationship_tests_exchange_one_key_at_a_time(spark, sf001):
    dealt = re.findall(r"hashpartitioning\((.*)", plan_text(jobs.quality_report(spark, sf001)))
    assert dealt and not [d for d in dealt if "date_key" in d and "product_key" in d]


def test_lines_of_an_invoice_stay_together(spark):
    raw = raw_rows(spark, [{"Invoice": str(i % 5), "StockCode": str(i)} for i in range(100)])
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        places = distinct_lines(raw).select("Invoice", F.spark_partition_id().alias("part")).distinct().collect()
    finally:
        spark.conf.set(setting, before)
    assert len(places) == 5


def test_lookups_ship_no_columns_that_follow_from_others(spark):
    lines = E.stage_etl_with_position(raw_rows(spark, [{"Customer_ID": 12345.0}]))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        text = plan_text(E.fact_sales_etl(lines, E.dim_product_etl(lines), E.dim_customer_etl(lines)))
    finally:
        spark.conf.set(setting, before)
    shipped = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", text)
    assert len(shipped) > 3 and not [s for s in shipped if "revenue#" in s or "transaction_type#" in s]
