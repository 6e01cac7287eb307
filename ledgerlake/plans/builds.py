"""Build jobs that store their results: landing, the warehouse build, the ETL reload,
fact layouts, report exports and folding in later deliveries.

Every job writes through a ``TableStore`` (new run folder, commit last), so a rerun
replaces the tables of the run before in one step, and each step reads its input back from
Parquet rather than recomputing a long lineage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.constants import CALENDAR_END, CALENDAR_START
from ledgerlake.operators.checks import require_rows
from ledgerlake.operators.dedup import distinct_lines, line_key, lines_not_in
from ledgerlake.plans import analytics as A
from ledgerlake.plans import etl as E
from ledgerlake.plans import quality as Q
from ledgerlake.plans import warehouse as W
from ledgerlake.schemas import RAW_SCHEMA
from ledgerlake.session import discard, materialize
from ledgerlake.sources.raw import read_raw
from ledgerlake.sources.tables import TableSpec, TableStore, new_run_id, published, read_if_exists
from ledgerlake.sources.workbook import decode_rows
from ledgerlake.sources.xlsx import decode_files

RAW_TABLE = "retail_raw"
FACT_CLUSTER_KEYS = ("invoice_date", "transaction_type", "customer_key")
STAR_TABLES = ("dim_date", "dim_product", "dim_customer", "fact_sales")


# ---------------------------------------------------------------- landing


def land_raw_table(spark: SparkSession, source_path: str, root: str, name: str = RAW_TABLE) -> DataFrame:
    """Land the raw Parquet export as the named raw table, declared schema enforced.

    A file whose columns or types differ is rejected before anything is written.
    """
    raw = read_raw(spark, source_path)
    store = TableStore(spark, f"{root.rstrip('/')}/landed")  # apart from what is built from it
    store.publish({name: raw})
    store.register([name])
    return published(spark, name)


def ingest_workbooks(spark: SparkSession, cells: DataFrame, root: str, name: str = "workbook_raw") -> DataFrame:
    """Decode every sheet of every workbook into raw lines and land them as ``name``."""
    store = TableStore(spark, root)
    store.publish({name: decode_rows(cells)})
    store.register([name])
    return published(spark, name)


def ingest_workbook_files(spark: SparkSession, files: DataFrame, root: str, name: str = "workbook_file_raw") -> DataFrame:
    """Decode ``.xlsx`` files, given as (path, bytes), and land their lines as ``name``.

    The paths of files that can't be read are landed as ``<name>_unreadable``.
    """
    cells = materialize(decode_files(files), "workbook_cells")
    store = TableStore(spark, root)
    unreadable = cells.where(F.col("sheet").isNull()).select("workbook")
    store.publish({name: decode_rows(cells), f"{name}_unreadable": unreadable})
    store.register([name, f"{name}_unreadable"])
    discard(cells)
    return published(spark, name)


# ---------------------------------------------------------------- warehouse build


@dataclass
class WarehouseBuild:
    fact: DataFrame
    tables: dict[str, DataFrame]
    report: DataFrame
    run_id: str


def warehouse_build(
    spark: SparkSession,
    root: str,
    raw_table: str = RAW_TABLE,
    *,
    calendar: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    as_of: dt.date = A.RFM_AS_OF,
    strict: bool = False,
) -> WarehouseBuild:
    """Staging view, three dimensions, the clustered fact and four marts, then the 24
    declared tests. The tables are kept when a test fails; with ``strict`` the build
    then raises ``DataTestFailure`` after storing the report."""
    raw = published(spark, raw_table)
    staged = W.stage_warehouse(raw)
    staged.createOrReplaceTempView("stage_warehouse")
    staged = spark.table("stage_warehouse")
    store = TableStore(spark, root, specs={"fact_sales_warehouse": TableSpec(cluster_by=FACT_CLUSTER_KEYS)})
    stored: dict[str, DataFrame] = {}
    plan = {
        "dim_date_fixed": W.dim_date_fixed(spark, *calendar),
        "dim_product_warehouse": W.dim_product_warehouse(staged),
        "dim_customer_warehouse": W.dim_customer_warehouse(staged),
        "fact_sales_warehouse": W.fact_sales_warehouse(staged),
    }
    run = new_run_id()
    for name, df in plan.items():
        stored[name] = store.write(run, name, df)
    fact = stored["fact_sales_warehouse"]
    dims = (stored["dim_date_fixed"], stored["dim_product_warehouse"], stored["dim_customer_warehouse"])
    marts = {
        "mart_sales_wide": lambda: W.mart_sales_wide(fact, *dims),
        "mom_growth": lambda: A.mom_growth(fact),
        "rfm_segments": lambda: A.rfm_segments(fact, as_of),
        "cohort_retention": lambda: A.cohort_retention(fact),
    }
    for name, build in marts.items():
        stored[name] = store.write(run, name, build())
    tables = Q.WarehouseTables(
        stage=staged,
        dim_date=dims[0],
        dim_product=dims[1],
        dim_customer=dims[2],
        fact=fact,
        mom_growth=stored["mom_growth"],
        rfm_segments=stored["rfm_segments"],
    )
    stored["data_tests"] = store.write(run, "data_tests", Q.quality_report(tables))
    store.commit(run, list(stored))
    store.register(list(stored))
    report = stored["data_tests"]
    if strict:
        Q.enforce(report)
    return WarehouseBuild(fact=fact, tables=stored, report=report, run_id=run)


# ---------------------------------------------------------------- ETL reload


@dataclass
class EtlReload:
    fact: DataFrame
    tables: dict[str, DataFrame]
    run_id: str


def etl_daily_reload(spark: SparkSession, raw: DataFrame, root: str) -> EtlReload:
    """Clean, build dimensions and the numbered fact, and publish the four star
    tables as one run. Each stage is written as Parquet and the next step reads it
    back. The run is committed only after the fact is checked to have rows, so a
    failed load leaves the previous star current."""
    store = TableStore(spark, root)
    run = new_run_id()
    landed = store.write(run, "stage_raw", raw.select(*[f.name for f in RAW_SCHEMA.fields]))
    cleaned_pos = store.write(run, "stage_cleaned", E.stage_etl_with_position(landed))
    cleaned = cleaned_pos.select(*E.STAGED_COLUMNS)
    dims = {
        "dim_date": store.write(run, "dim_date", E.dim_date_observed(cleaned)),
        "dim_product": store.write(run, "dim_product", E.dim_product_etl(cleaned)),
        "dim_customer": store.write(run, "dim_customer", E.dim_customer_etl(cleaned_pos)),
    }
    fact = E.fact_sales_etl(cleaned, dims["dim_product"], dims["dim_customer"])
    loaded = store.write(run, "fact_sales", E.load_ready_fact(fact))
    require_rows(loaded, "fact")
    store.commit(run, [*dims, "fact_sales"])
    tables = {**dims, "fact_sales": loaded}
    store.register(list(STAR_TABLES), prefix="etl_")
    return EtlReload(fact=loaded, tables=tables, run_id=run)


def full_refresh(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Replace the four star tables with a fresh build in one switch and report
    the row counts of the new ones. Readers of the four catalog names follow the switch."""
    loaded = etl_daily_reload(spark, raw, root).tables
    counts = None
    for name in STAR_TABLES:
        one = loaded[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


# ---------------------------------------------------------------- fact layouts


def write_partitioned(spark: SparkSession, fact: DataFrame, root: str, name: str = "fct_sales_by_day") -> DataFrame:
    """Store the fact with one partition folder per invoice day (and one for NULL
    days) as a new version of the table, and return it read back."""
    spec = TableSpec(partition_by=("invoice_date",), spread_by=("invoice_no", "product_key"))
    store = TableStore(spark, root, specs={name: spec})
    run, _ = store.publish({name: fact})
    store.register([name])
    return store.read(name, run, schema=fact.schema).select(*fact.columns)


def write_clustered(spark: SparkSession, fact: DataFrame, root: str, name: str = "fct_sales_clustered") -> DataFrame:
    """Store the fact range-partitioned and sorted by invoice_date, transaction_type
    and customer_key, as a new version of the table, and return it read back."""
    store = TableStore(spark, root, specs={name: TableSpec(cluster_by=FACT_CLUSTER_KEYS)})
    run, _ = store.publish({name: fact})
    store.register([name])
    return store.read(name, run)


# ---------------------------------------------------------------- report exports

# Column names of the published CSV files, per report, in file order.
EXPORT_COLUMNS = {
    "mom_growth": ("year_month", "year", "month", "revenue", "revenue_bulan_lalu", "mom_growth_pct"),
    "rfm_segmentation": ("segment", "jumlah_pelanggan", "total_revenue"),
    "cohort_retention": ("cohort_month", "month_number", "jumlah_aktif", "ukuran_cohort", "retention_pct"),
    "top_products": ("stock_code", "description", "total_revenue", "total_qty"),
}


def _csv_field(df: DataFrame, name: str) -> F.Column:
    """A column as CSV text: strings double-quoted (quotes doubled), dates yyyy-MM-dd,
    decimals in plain notation with their scale, NULL as an empty field."""
    dtype = df.schema[name].dataType.simpleString()
    c = F.col(name)
    if dtype == "string":
        text = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    elif dtype == "date":
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("")).alias(name)


def _rename_part(spark: SparkSession, folder: str, name: str) -> None:
    """Give the one part file that was just written to ``folder`` a name of its own."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    (part,) = [f.getPath() for f in files.listStatus(path) if f.getPath().getName().startswith("part-")]
    files.rename(part, spark._jvm.org.apache.hadoop.fs.Path(path, name))


def report_frames(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> dict[str, tuple[DataFrame, list]]:
    """The four published reports with their CSV column names and sort order."""
    mom = A.mom_growth(fact).withColumnRenamed("prev_month_revenue", "revenue_bulan_lalu")
    rfm = A.rfm_segment_summary(A.rfm_segments(fact)).withColumnRenamed("customers", "jumlah_pelanggan")
    cohort = (
        A.cohort_retention(fact)
        .withColumnRenamed("active_customers", "jumlah_aktif")
        .withColumnRenamed("cohort_size", "ukuran_cohort")
    )
    top = A.top_products(fact, dim_product, k)
    return {
        "mom_growth": (mom, ["year", "month"]),
        "rfm_segmentation": (rfm, [F.col("total_revenue").desc(), "segment"]),
        "cohort_retention": (cohort, ["cohort_month", "month_number"]),
        "top_products": (top, [F.col("total_revenue").desc(), "stock_code"]),
    }


def export_reports(spark: SparkSession, fact: DataFrame, dim_product: DataFrame, root: str, k: int = 10) -> DataFrame:
    """Write one CSV file with a header per report as a new export run (the newest
    committed run replaces earlier exports) and count the data rows in each file.

    Lines are assembled here, so text fields are always double-quoted and numbers never
    are; the files are written with the plain text writer, one file per report. Reports
    are small (months, segments, cohort cells, k products), so each goes through one
    task, sorted into report order.
    """
    store = TableStore(spark, root)
    run = new_run_id()
    counts = None
    for report, (df, order) in report_frames(fact, dim_product, k).items():
        cols = EXPORT_COLUMNS[report]
        body = df.select(
            F.row_number().over(Window.orderBy(*order)).alias("_ord"),  # a report-sized window
            F.concat_ws(",", *[_csv_field(df, c) for c in cols]).alias("value"),
        )
        header = spark.range(1).select(F.lit(0).alias("_ord"), F.lit(",".join(cols)).alias("value"))
        path = store.table_path(run, report)
        (
            header.unionByName(body)
            .coalesce(1)
            .sortWithinPartitions("_ord")
            .select("value")
            .write.mode("errorifexists")
            .text(path)
        )
        _rename_part(spark, path, f"{report}.csv")
        back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
        one = back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(report).alias("report"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    store.commit(run, list(EXPORT_COLUMNS))
    return counts


# ---------------------------------------------------------------- later deliveries


def fold_delivery(
    spark: SparkSession,
    root: str,
    delivery_id: str,
    lines: DataFrame,
) -> DataFrame:
    """Add one delivery of raw lines to the line ledger under ``root``.

    The ledger keeps one row per distinct line (eight export columns) with its first
    position. A delivery's new lines are those not already in the ledger from other
    deliveries; they are written as a new version of the delivery's own folder and a
    record of the applied delivery is committed last. Applying a delivery again, or
    resuming after a stop, recomputes the same lines and adds nothing twice.
    Returns the ETL staged table over the whole ledger.
    """
    ledger_root = f"{root.rstrip('/')}/ledger"
    applied = applied_deliveries(spark, root)
    incoming = distinct_lines(lines).withColumn("line", line_key())
    others = [d for d in applied if d["delivery_id"] != delivery_id]
    if others:
        previous = _read_ledger(spark, ledger_root, others).withColumn("line", line_key())
        fresh = lines_not_in(incoming, previous)
    else:
        fresh = incoming
    version = new_run_id()
    path = f"{ledger_root}/delivery={delivery_id}/version={version}"
    fresh.drop("line").write.mode("errorifexists").parquet(path)
    record = spark.createDataFrame([(delivery_id, version)], "delivery_id string, version string")
    record.coalesce(1).write.mode("errorifexists").parquet(
        f"{root.rstrip('/')}/deliveries/{version}-{delivery_id}"
    )
    return ledger_staged(spark, root)


def applied_deliveries(spark: SparkSession, root: str) -> list:
    """The latest applied version of each delivery (a short list, one row per delivery)."""
    rec = read_if_exists(spark, f"{root.rstrip('/')}/deliveries/*")
    if rec is None:
        return []
    latest = rec.groupBy("delivery_id").agg(F.max("version").alias("version"))
    return latest.collect()


def _read_ledger(spark: SparkSession, ledger_root: str, deliveries) -> DataFrame:
    paths = [f"{ledger_root}/delivery={d['delivery_id']}/version={d['version']}" for d in deliveries]
    return spark.read.parquet(*paths)


def ledger_staged(spark: SparkSession, root: str) -> DataFrame:
    """ETL staging over every applied delivery of the ledger, whose lines are distinct."""
    ledger = _read_ledger(spark, f"{root.rstrip('/')}/ledger", applied_deliveries(spark, root))
    return E.clean_lines(ledger).select(*E.STAGED_COLUMNS)
