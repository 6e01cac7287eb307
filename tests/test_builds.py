"""Stored builds: atomic publication, reruns, layouts, exports and delivery folding.

Hand-made lines in these tests are made up for the tests."""

import csv
import os
import tempfile
from collections import Counter

import pytest
from helpers import raw_rows
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import line_key, lines_not_in
from ledgerlake.plans import analytics as A
from ledgerlake.plans import builds as B
from ledgerlake.plans import etl as E
from ledgerlake.plans import warehouse as W
from ledgerlake.sources.raw import SchemaMismatch, raw_lines, table_path
from ledgerlake.sources.tables import TableSpec, TableStore, published


def fresh_dir():
    return tempfile.mkdtemp(prefix="ledgerlake-test-")


def test_failed_reload_keeps_previous_star(spark, sf001):
    root = fresh_dir()
    raw = raw_lines(spark, sf001)
    first = B.etl_daily_reload(spark, raw, root)
    store = TableStore(spark, root)
    assert store.current_run() == first.run_id
    with pytest.raises(Exception):
        B.etl_daily_reload(spark, raw.limit(0), root)
    assert store.current_run() == first.run_id
    again = B.etl_daily_reload(spark, raw, root)
    assert store.current_run() == again.run_id
    cols = [c for c in first.fact.columns if c != "sales_key"]
    assert Counter(first.fact.select(cols).collect()) == Counter(again.fact.select(cols).collect())
    keys = [r["sales_key"] for r in again.fact.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_names_follow_one_commit_together(spark):
    """Readers see the old tables until the commit, then the new ones, without new names."""
    store = TableStore(spark, fresh_dir(), specs={"pairs_b": TableSpec(partition_by=("day",))})
    old, new = (spark.createDataFrame([(v, "2010-01-01")], "v int, day string").withColumn("day", F.col("day").cast("date")) for v in (1, 2))
    store.publish({"pairs_a": old, "pairs_b": old})
    store.register(["pairs_a", "pairs_b"])

    def seen():
        joined = published(spark, "pairs_a").join(published(spark, "pairs_b").withColumnRenamed("v", "w"), "day")
        return [(r.v, r.w) for r in joined.collect()]

    assert seen() == [(1, 1)]
    store.write("9-next", "pairs_a", new)
    assert seen() == [(1, 1)]
    store.write("9-next", "pairs_b", new)
    assert seen() == [(1, 1)]
    store.commit("9-next", ["pairs_a", "pairs_b"])
    assert seen() == [(2, 2)]


def test_second_write_replaces_the_first(spark, sf001):
    fact = W.fact_sales_warehouse(W.stage_warehouse(raw_lines(spark, sf001)))
    for write, name in ((B.write_partitioned, "fct_sales_by_day"), (B.write_clustered, "fct_sales_clustered")):
        root = fresh_dir()
        write(spark, fact, root)
        write(spark, fact.limit(7), root)
        assert published(spark, name).count() == 7


def test_land_rejects_other_schema(spark, sf001):
    with pytest.raises(SchemaMismatch):
        B.land_raw_table(spark, table_path(sf001, "workbook_cells"), fresh_dir())
    landed = B.land_raw_table(spark, table_path(sf001, "retail_raw"), fresh_dir())
    assert landed.count() == raw_lines(spark, sf001).count()


def test_clustered_files_do_not_overlap(spark, sf001):
    fact = W.fact_sales_warehouse(W.stage_warehouse(raw_lines(spark, sf001)))
    stored = B.write_clustered(spark, fact, fresh_dir())
    assert stored.count() == fact.count()
    keys = ["invoice_date", "transaction_type", "customer_key"]
    per_file = stored.select(F.input_file_name().alias("f"), F.struct(*keys).alias("k")).groupBy("f").agg(
        F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("lo").collect()
    for a, b in zip(per_file, per_file[1:]):
        assert tuple(a["hi"]) < tuple(b["lo"]) if a["hi"][0] and b["lo"][0] else True


def test_partitioned_by_day(spark, sf001):
    fact = W.fact_sales_warehouse(W.stage_warehouse(raw_lines(spark, sf001)))
    root = fresh_dir()
    stored = B.write_partitioned(spark, fact, root)
    assert stored.schema.simpleString() == fact.schema.simpleString()
    day = "2010-12-01"
    assert stored.where(F.col("invoice_date") == day).count() == fact.where(F.col("invoice_date") == day).count()
    assert stored.count() == fact.count()


def test_exports_have_header_and_quoted_text(spark, sf001):
    staged = W.stage_warehouse(raw_lines(spark, sf001))
    root = fresh_dir()
    counts = {r["report"]: r["rows"] for r in B.export_reports(spark, W.fact_sales_warehouse(staged), W.dim_product_warehouse(staged), root).collect()}
    assert counts["top_products"] == 10 and counts["rfm_segmentation"] <= 6
    run = TableStore(spark, root).current_run()
    folder = os.path.join(root, "top_products", f"run_id={run}")
    files = [f for f in os.listdir(folder) if not f.startswith((".", "_"))]
    assert files == ["top_products.csv"]
    lines = open(os.path.join(folder, files[0])).read().splitlines()
    assert lines[0] == "stock_code,description,total_revenue,total_qty"
    assert lines[1].startswith('"') and len(lines) == 11
    first = next(csv.reader([lines[1]]))
    top = A.top_products(W.fact_sales_warehouse(staged), W.dim_product_warehouse(staged), 1).first()
    assert first == [top["stock_code"], top["description"] or "", f"{top['total_revenue']}", str(top["total_qty"])]


def test_folding_deliveries_is_idempotent(spark):
    base = raw_rows(spark, [{"Invoice": "1"}, {"Invoice": "2"}, {"Invoice": "2"}])
    new = raw_rows(spark, [{"Invoice": "2", "source_pos": 10}, {"Invoice": "3", "source_pos": 11}])
    root = fresh_dir()
    B.fold_delivery(spark, root, "base", base)
    once = B.fold_delivery(spark, root, "late", new)
    twice = B.fold_delivery(spark, root, "late", new)
    expected = E.stage_etl(base.unionByName(new))
    assert Counter(once.collect()) == Counter(expected.collect()) == Counter(twice.collect())
    assert len(B.applied_deliveries(spark, root)) == 2


def test_ledger_stores_no_digests(spark):
    root = fresh_dir()
    B.fold_delivery(spark, root, "base", raw_rows(spark, [{}]))
    assert "line" not in spark.read.parquet(f"{root}/ledger").columns


def test_new_lines_are_found_without_a_shuffle_of_the_ledger(spark):
    lines = raw_rows(spark, [{"Invoice": str(i)} for i in range(50)]).withColumn("line", line_key())
    folder = os.path.join(fresh_dir(), "ledger")
    lines.write.parquet(folder)
    fresh = lines_not_in(lines.where("Invoice < '3'"), spark.read.parquet(folder).where("Invoice > '1'"))
    assert sorted(r.Invoice for r in fresh.collect()) == ["0", "1"]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan.split("Initial Plan")[0] and "BroadcastHashJoin" in plan


def test_warehouse_build_rerun_reproduces_tables(spark, sf001):
    root = fresh_dir()
    B.land_raw_table(spark, table_path(sf001, "retail_raw"), root)
    first = B.warehouse_build(spark, root)
    second = B.warehouse_build(spark, root)
    assert TableStore(spark, root).current_run() == second.run_id
    for name in ("fact_sales_warehouse", "dim_product_warehouse", "dim_customer_warehouse", "mom_growth",
                 "rfm_segments", "cohort_retention", "mart_sales_wide", "data_tests"):
        assert Counter(first.tables[name].collect()) == Counter(second.tables[name].collect()), name
    assert published(spark, "fact_sales_warehouse").count() == first.fact.count()
    assert spark.table("stage_warehouse").count() == first.fact.count()


def test_csv_fields_with_commas_quotes_and_newlines(spark):
    from ledgerlake.plans.builds import _csv_field

    # Made-up texts with separators, quotes and a line break.
    df = spark.createDataFrame([("a,b", 1), ('x"y', 2), ("two\nlines", None)], "t string, n int")
    folder = os.path.join(fresh_dir(), "out")
    df.select(F.concat_ws(",", _csv_field(df, "t"), _csv_field(df, "n")).alias("value")).coalesce(1).write.text(folder)
    text = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.startswith("part-"))
    parsed = list(csv.reader(text.splitlines(keepends=True)))
    assert sorted(parsed) == sorted([["a,b", "1"], ['x"y', "2"], ["two\nlines", ""]])
