"""Published queries: one function of ``(spark, data_dir)`` per report or table.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Each
function reads what it needs with declared schemas and returns a lazy DataFrame;
jobs that store results write under the session's shared folder (see
``ledgerlake.session.shared_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import checks as C
from ledgerlake.operators import dedup as D
from ledgerlake.plans import analytics as A
from ledgerlake.plans import builds as B
from ledgerlake.plans import deliveries as DL
from ledgerlake.plans import etl as E
from ledgerlake.plans import periods as PE
from ledgerlake.plans import purchases as P
from ledgerlake.plans import quality as Q
from ledgerlake.plans import reports as R
from ledgerlake.plans import warehouse as W
from ledgerlake.session import materialize, new_run_dir, table_dir
from ledgerlake.sources import workbook as WB
from ledgerlake.sources.raw import raw_lines, read_workbook_cells, read_workbook_uploads, table_path
from ledgerlake.sources.tables import TableStore
from ledgerlake.streaming import lines as S


# ---------------------------------------------------------------- warehouse profile


def warehouse_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse staging of the raw lines (shared by several queries)."""
    return W.stage_warehouse(raw_lines(spark, data_dir))


def warehouse_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse sales fact over the raw lines (shared by several queries)."""
    return W.fact_sales_warehouse(warehouse_staged(spark, data_dir))


def stage_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trimmed and classified raw lines (warehouse rules)."""
    return warehouse_staged(spark, data_dir)


def fact_sales_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse sales fact with hash keys."""
    return warehouse_fact(spark, data_dir)


def dim_product_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse product dimension: hash key and modal description per stock code."""
    return W.dim_product_warehouse(warehouse_staged(spark, data_dir))


def dim_customer_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse customer dimension: modal country per customer id, plus the unknown member."""
    return W.dim_customer_warehouse(warehouse_staged(spark, data_dir))


def mart_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide reporting table: fact lines with calendar, product and customer attributes."""
    staged = warehouse_staged(spark, data_dir)
    # Spark knows the size of stored dimensions, so a small one costs no shuffle of the fact.
    return W.mart_sales_wide(
        W.fact_sales_warehouse(staged),
        W.dim_date_fixed(spark),
        materialize(W.dim_product_warehouse(staged), "products"),
        materialize(W.dim_customer_warehouse(staged), "customers"),
    )


# ---------------------------------------------------------------- analytics


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly SALE revenue with previous month and growth percent."""
    return A.mom_growth(warehouse_fact(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue against the same month a year earlier, partial months flagged."""
    return A.yoy_growth(warehouse_fact(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per known customer."""
    return A.rfm_metrics(warehouse_fact(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM quintile scores and segment per known customer."""
    return A.rfm_segments(warehouse_fact(spark, data_dir))


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per RFM segment."""
    return A.rfm_segment_summary(A.rfm_segments(warehouse_fact(spark, data_dir)))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each RFM segment's share of customers and revenue."""
    return A.segment_share(rfm_segment_summary(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts by first purchase and their activity in later months."""
    return A.cohort_retention(warehouse_fact(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten real products with the highest SALE revenue."""
    staged = warehouse_staged(spark, data_dir)
    return A.top_products(W.fact_sales_warehouse(staged), W.dim_product_warehouse(staged), k=10)


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales plus shipping minus cancellations over all lines."""
    return A.net_revenue(warehouse_fact(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, customers, return rate and average order value."""
    return A.kpi_summary(warehouse_fact(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue and lines per customer country, over the lines of the wide mart."""
    staged = warehouse_staged(spark, data_dir)
    return A.revenue_by_country_of_fact(
        W.fact_sales_warehouse(staged),
        W.dim_date_fixed(spark),
        W.dim_product_warehouse(staged),
        W.dim_customer_warehouse(staged),
    )


# ---------------------------------------------------------------- ETL profile


def etl_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL cleaning of the raw lines (shared by several queries)."""
    return E.stage_etl(raw_lines(spark, data_dir))


def etl_dimensions(spark: SparkSession, data_dir: str):
    """(staged, dim_date, dim_product, dim_customer) of the ETL profile."""
    # The cleaned lines feed three dimensions and the fact: materialise them once.
    staged_pos = materialize(E.stage_etl_with_position(raw_lines(spark, data_dir)), "etl-cleaned")
    staged = staged_pos.select(*E.STAGED_COLUMNS)
    return staged, E.dim_date_observed(staged), E.dim_product_etl(staged), E.dim_customer_etl(staged_pos)


def etl_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL sales fact with looked-up surrogate keys."""
    staged, _, products, customers = etl_dimensions(spark, data_dir)
    return E.fact_sales_etl(staged, products, customers)


def etl_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded-form ETL fact joined to its observed calendar (no row numbering needed)."""
    staged, dates, products, customers = etl_dimensions(spark, data_dir)
    loaded = E.load_ready_fact(E.fact_sales_etl(staged, products, customers), numbered=False)
    return E.star_with_dates(loaded, dates)


def stage_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL cleaning of the raw lines."""
    return etl_staged(spark, data_dir)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct lines and the number dropped as repeats."""
    return D.duplicate_summary(raw_lines(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines occurring more than once, with where their copies sit."""
    return D.repeated_lines(raw_lines(spark, data_dir))


def dim_date_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL calendar from the first to the last invoice day."""
    return E.dim_date_observed(etl_staged(spark, data_dir))


def dim_product_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL product dimension with dense keys in code order."""
    return E.dim_product_etl(etl_staged(spark, data_dir))


def dim_customer_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL customer dimension: (id, country) pairs by first appearance."""
    return E.dim_customer_etl(E.stage_etl_with_position(raw_lines(spark, data_dir)))


def fact_sales_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL sales fact: cleaned lines with surrogate keys."""
    return etl_fact(spark, data_dir)


def lookup_miss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL fact lines whose product or customer lookup misses."""
    staged, _, products, customers = etl_dimensions(spark, data_dir)
    return E.lookup_miss_counts(staged, products, customers)


def mom_growth_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly growth report over the ETL profile's lines and calendar."""
    staged = etl_staged(spark, data_dir)
    loaded = E.load_ready_fact(E.fact_without_keys(staged), numbered=False)
    return R.mom_growth_etl(E.star_with_dates(loaded, E.dim_date_observed(staged)))


def rfm_segmentation_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM segment summary over the loaded ETL star."""
    return R.rfm_segmentation_etl(etl_star(spark, data_dir))


def cohort_retention_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention over the loaded ETL star."""
    return R.cohort_retention_etl(etl_star(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily SALE series over the ETL calendar, empty days included."""
    staged = etl_staged(spark, data_dir)
    return R.daily_revenue(E.dim_date_observed(staged), E.fact_without_keys(staged))


# ---------------------------------------------------------------- reports


def classification_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines counted by ETL type against warehouse type."""
    return R.classification_diff(raw_lines(spark, data_dir))


def profile_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly SALE lines and revenue of both profiles side by side."""
    raw = raw_lines(spark, data_dir)
    return R.profile_revenue_reconciliation(E.stage_etl(raw), W.stage_warehouse(raw))


def transaction_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and share per transaction type."""
    return R.transaction_type_counts(warehouse_staged(spark, data_dir))


def monthly_revenue_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue per month and transaction type."""
    return R.monthly_revenue_by_type(warehouse_fact(spark, data_dir))


def return_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cancelled revenue as a share of sales revenue."""
    return R.return_rate_by_month(warehouse_fact(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice with customer, time, lines and value."""
    return R.invoice_totals(warehouse_staged(spark, data_dir))


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known customer: purchases, lines, sales, returns and countries."""
    return R.customer_activity_summary(warehouse_staged(spark, data_dir))


def description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes sold under several descriptions, with the kept one."""
    return R.description_variants(warehouse_staged(spark, data_dir))


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers recorded under several countries, with the kept one."""
    return R.customer_country_conflicts(warehouse_staged(spark, data_dir))


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return R.approx_customers_by_month(warehouse_fact(spark, data_dir))


def approx_invoice_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of invoice values per month."""
    return R.approx_invoice_value_quantiles(warehouse_staged(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines landed more than a day behind newer lines of their sheet."""
    return R.late_arrival_report(raw_lines(spark, data_dir))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: type, missing values, and the invoice date range."""
    return R.profile_table(raw_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products often bought on the same invoice, with their lift."""
    return P.products_bought_together(warehouse_staged(spark, data_dir))


def trace_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every returned line with the purchase it came from."""
    return P.trace_returns(W.stage_warehouse(raw_lines(spark, data_dir), "source_pos"))


# ---------------------------------------------------------------- data checks


def warehouse_tables(spark: SparkSession, data_dir: str, *, with_rfm: bool = True) -> Q.WarehouseTables:
    """The warehouse build's tables as lazy plans. RFM scoring runs a size check when
    it is planned, so checks that do not read the RFM mart skip it."""
    staged = warehouse_staged(spark, data_dir)
    fact = W.fact_sales_warehouse(staged)
    return Q.WarehouseTables(
        stage=staged,
        dim_date=W.dim_date_fixed(spark),
        dim_product=W.dim_product_warehouse(staged),
        dim_customer=W.dim_customer_warehouse(staged),
        fact=fact,
        mom_growth=A.mom_growth(fact),
        rfm_segments=A.rfm_segments(fact) if with_rfm else None,
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared not-null tests that fail, with their NULL counts."""
    return Q.check_not_null(warehouse_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that occur more than once in dimensions and marts."""
    _, _, products_etl, customers_etl = etl_dimensions(spark, data_dir)
    return Q.check_unique(warehouse_tables(spark, data_dir), products_etl, customers_etl)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction types outside the five accepted values."""
    return Q.check_accepted_values(warehouse_tables(spark, data_dir, with_rfm=False))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys without a matching dimension row."""
    return Q.check_relationships(warehouse_tables(spark, data_dir, with_rfm=False))


def check_row_count_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row when the fact and staging row counts differ."""
    return Q.check_row_count_match(warehouse_tables(spark, data_dir, with_rfm=False))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 declared tests with their failures; ``plans.quality.enforce`` fails a run."""
    return Q.quality_report(warehouse_tables(spark, data_dir))


def etl_constraint_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The ETL star tables before narrowing, for the schema checks."""
    staged, dates, products, customers = etl_dimensions(spark, data_dir)
    wide = E.load_columns(E.fact_sales_etl(staged, products, customers))
    wide = wide.withColumn("sales_key", F.lit(1).cast("long"))
    return {"dim_date": dates, "dim_product": products, "dim_customer": customers, "fact_sales": wide}


def check_schema_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETL star values breaking required, length or range rules."""
    return Q.constraint_violations(etl_constraint_inputs(spark, data_dir))


# ---------------------------------------------------------------- workbooks


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded workbook cells with the declared schema."""
    return read_workbook_cells(spark, table_path(data_dir, "workbook_cells"))


def check_workbook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per workbook sheet: missing, unexpected and repeated headers."""
    return WB.check_headers(workbook_cells(spark, data_dir))


# ---------------------------------------------------------------- stored builds


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the uploaded workbooks' cells and land them as a named raw table."""
    return B.ingest_workbooks(spark, workbook_cells(spark, data_dir), table_dir(spark, "ingest_workbooks"))


def ingest_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the uploaded workbook files and land their lines; unreadable files are listed apart."""
    files = read_workbook_uploads(spark, table_path(data_dir, "workbook_files")).repartition("workbook")
    return B.ingest_workbook_files(spark, files, table_dir(spark, "ingest_workbook_files"))


def land_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw lines as the named raw table; returns it read back."""
    return B.land_raw_table(spark, table_path(data_dir, "retail_raw"), table_dir(spark, "land_raw_table"))


def warehouse_build(spark: SparkSession, data_dir: str, *, strict: bool = False) -> DataFrame:
    """Land the raw table, then build and test the warehouse; returns the stored fact.
    With ``strict`` a failing data test fails the run after the tables are stored."""
    root = table_dir(spark, "warehouse_build")
    B.land_raw_table(spark, table_path(data_dir, "retail_raw"), root)
    return B.warehouse_build(spark, root, strict=strict).fact


def etl_daily_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the ETL star from the raw lines; returns the loaded fact."""
    return B.etl_daily_reload(spark, raw_lines(spark, data_dir), table_dir(spark, "etl_daily_reload")).fact


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ETL star and fail when the loaded fact is empty; returns its count."""
    reload = B.etl_daily_reload(spark, raw_lines(spark, data_dir), table_dir(spark, "check_non_empty"))
    return C.require_rows(reload.fact, "fact")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the four ETL star tables in one switch; returns their row counts."""
    return B.full_refresh(spark, raw_lines(spark, data_dir), table_dir(spark, "full_refresh"))


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the warehouse fact partitioned by invoice day; returns it read back."""
    return B.write_partitioned(spark, warehouse_fact(spark, data_dir), table_dir(spark, "write_partitioned"))


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the warehouse fact clustered by date, type and customer; returns it read back."""
    return B.write_clustered(spark, warehouse_fact(spark, data_dir), table_dir(spark, "write_clustered"))


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four published reports as CSV files; returns their row counts."""
    staged = warehouse_staged(spark, data_dir)
    return B.export_reports(
        spark, W.fact_sales_warehouse(staged), W.dim_product_warehouse(staged), table_dir(spark, "export_reports")
    )


def reload_with_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the raw lines and then the later delivery into the ETL staged table."""
    root = new_run_dir(spark, "reload_with_new_lines")
    B.fold_delivery(spark, root, "retail_raw", raw_lines(spark, data_dir))
    return B.fold_delivery(spark, root, "retail_new_lines", raw_lines(spark, data_dir, "retail_new_lines"))


def apply_delivery_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the warehouse of the raw lines, bring it up to date with the later delivery, and
    return its wide sales mart."""
    root = new_run_dir(spark, "apply_delivery_to_warehouse")
    DL.apply_delivery(spark, root, "retail_raw", raw_lines(spark, data_dir))
    return DL.apply_delivery(spark, root, "retail_new_lines", raw_lines(spark, data_dir, "retail_new_lines"))["mart_sales_wide"]


def approx_customers_in_both_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each day's customers and estimate from it how many bought in both of
    any two calendar months."""
    store = TableStore(spark, table_dir(spark, "approx_customers_in_both_periods"))
    _, stored = store.publish({"daily_customers": PE.daily_customers(warehouse_fact(spark, data_dir))})
    return PE.customers_in_both(stored["daily_customers"], PE.month_pairs(stored["daily_customers"]))


# ---------------------------------------------------------------- streaming


def stream_stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw lines as a stream into a table; returns the table."""
    root = new_run_dir(spark, "stream_stage_lines")
    return S.stream_stage_lines(spark, S.file_glob(table_path(data_dir, "retail_raw")), f"{root}/staged", f"{root}/checkpoint")


def stream_stage_lines_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw lines as a stream into a table partitioned by invoice month; returns the table."""
    root = new_run_dir(spark, "stream_stage_lines_partitioned")
    source = S.file_glob(table_path(data_dir, "retail_raw"))
    return S.stream_stage_lines_partitioned(spark, source, f"{root}/staged", f"{root}/checkpoint")


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly SALE revenue kept up to date from a stream of lines."""
    root = new_run_dir(spark, "stream_monthly_revenue")
    return S.stream_monthly_revenue(spark, S.file_glob(table_path(data_dir, "retail_raw")), f"{root}/out", f"{root}/checkpoint")


def stream_new_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the later delivery not received before, as a stream."""
    root = new_run_dir(spark, "stream_new_line_dedup")
    return S.stream_new_line_dedup(
        spark,
        S.file_glob(table_path(data_dir, "retail_raw")),
        S.file_glob(table_path(data_dir, "retail_new_lines")),
        f"{root}/out",
        f"{root}/checkpoint",
    )


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention kept up to date from a stream of lines."""
    root = new_run_dir(spark, "stream_cohort_retention")
    return S.stream_cohort_retention(spark, S.file_glob(table_path(data_dir, "retail_raw")), f"{root}/out", f"{root}/checkpoint")


def guest_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of SALE revenue from guest checkouts."""
    return R.guest_revenue_share(warehouse_fact(spark, data_dir))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and returned, and the return rate, per real product."""
    staged = warehouse_staged(spark, data_dir)
    return R.product_return_rates(W.fact_sales_warehouse(staged), W.dim_product_warehouse(staged))


# Names of the published queries, for the command line.
PUBLISHED = (
    "stage_warehouse",
    "fact_sales_warehouse",
    "dim_product_warehouse",
    "dim_customer_warehouse",
    "mart_sales_wide",
    "mom_growth",
    "yoy_growth",
    "rfm_metrics",
    "rfm_segments",
    "rfm_segment_summary",
    "segment_share",
    "cohort_retention",
    "top_products",
    "net_revenue",
    "kpi_summary",
    "revenue_by_country",
    "stage_etl",
    "drop_duplicate_rows",
    "repeated_lines",
    "dim_date_observed",
    "dim_product_etl",
    "dim_customer_etl",
    "fact_sales_etl",
    "lookup_miss_counts",
    "mom_growth_etl",
    "rfm_segmentation_etl",
    "cohort_retention_etl",
    "daily_revenue",
    "classification_diff",
    "profile_revenue_reconciliation",
    "transaction_type_counts",
    "monthly_revenue_by_type",
    "return_rate_by_month",
    "invoice_totals",
    "customer_activity_summary",
    "description_variants",
    "customer_country_conflicts",
    "approx_customers_by_month",
    "approx_customers_in_both_periods",
    "approx_invoice_value_quantiles",
    "late_arrival_report",
    "profile_table",
    "check_not_null",
    "check_unique",
    "check_accepted_values",
    "check_relationships",
    "check_row_count_match",
    "quality_report",
    "check_schema_constraints",
    "check_workbook_headers",
    "check_non_empty",
    "ingest_workbooks",
    "ingest_workbook_files",
    "land_raw_table",
    "warehouse_build",
    "etl_daily_reload",
    "full_refresh",
    "write_partitioned",
    "write_clustered",
    "export_reports",
    "reload_with_new_lines",
    "apply_delivery_to_warehouse",
    "stream_stage_lines",
    "stream_stage_lines_partitioned",
    "stream_monthly_revenue",
    "stream_new_line_dedup",
    "stream_cohort_retention",
    "guest_revenue_share",
    "product_return_rates",
    "products_bought_together",
    "trace_returns",
)
