"""The declared data tests of both builds, and the quality report.

Warehouse: 24 tests (not-null, unique, accepted values, relationships, row count).
ETL: the star schema's declared column constraints (required, text length, range).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.constants import TRANSACTION_TYPES
from ledgerlake.operators import checks as C


@dataclass(frozen=True)
class WarehouseTables:
    """The tables a warehouse build makes; the data tests run over them."""

    stage: DataFrame
    dim_date: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact: DataFrame
    mom_growth: DataFrame
    rfm_segments: DataFrame | None


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _not_null_specs(t: WarehouseTables) -> list[tuple[str, DataFrame, list[str]]]:
    return [
        ("stage_warehouse", t.stage, ["invoice_no", "quantity", "revenue", "transaction_type"]),
        ("dim_date_fixed", t.dim_date, ["date_key"]),
        ("dim_product_warehouse", t.dim_product, ["product_key", "stock_code"]),
        ("dim_customer_warehouse", t.dim_customer, ["customer_key"]),
        ("fact_sales_warehouse", t.fact, ["date_key", "product_key", "customer_key"]),
        ("mom_growth", t.mom_growth, ["year_month"]),
        ("rfm_segments", t.rfm_segments, ["customer_key"]),
    ]


def _unique_specs(t: WarehouseTables) -> list[tuple[str, DataFrame, str]]:
    return [
        ("dim_date_fixed", t.dim_date, "date_key"),
        ("dim_product_warehouse", t.dim_product, "product_key"),
        ("dim_customer_warehouse", t.dim_customer, "customer_key"),
        ("mom_growth", t.mom_growth, "year_month"),
        ("rfm_segments", t.rfm_segments, "customer_key"),
    ]


def _relationship_specs(t: WarehouseTables):
    return [
        ("date_key", t.dim_date, "date_key"),
        ("product_key", t.dim_product, "product_key"),
        ("customer_key", t.dim_customer, "customer_key"),
    ]


def check_not_null(t: WarehouseTables) -> DataFrame:
    return _union([C.check_not_null(df, m, cols) for m, df, cols in _not_null_specs(t)])


def check_unique(t: WarehouseTables, dim_product_etl: DataFrame, dim_customer_etl: DataFrame) -> DataFrame:
    frames = [C.repeated_keys(df, m, [col]) for m, df, col in _unique_specs(t)]
    frames.append(C.repeated_keys(dim_product_etl, "dim_product_etl", ["stock_code"]))
    frames.append(C.repeated_keys(dim_customer_etl, "dim_customer_etl", ["customer_id", "country"]))
    return _union(frames)


def check_accepted_values(t: WarehouseTables) -> DataFrame:
    return C.check_accepted_values(t.stage, "stage_warehouse", "transaction_type", TRANSACTION_TYPES).unionByName(
        C.check_accepted_values(t.fact, "fact_sales_warehouse", "transaction_type", TRANSACTION_TYPES)
    )


def check_relationships(t: WarehouseTables) -> DataFrame:
    return _union([C.orphan_keys(t.fact, col, parent, field) for col, parent, field in _relationship_specs(t)])


def check_row_count_match(t: WarehouseTables) -> DataFrame:
    return C.row_count_mismatch(t.fact, t.stage)


def _outside_types() -> Column:
    """A non-NULL transaction type that is not one of the five accepted values."""
    return F.col("transaction_type").isNotNull() & ~F.col("transaction_type").isin(*TRANSACTION_TYPES)


def _test_rows(df: DataFrame, model: str, tests: list[tuple[str, str, Column]]) -> DataFrame:
    """One scan of ``df`` computing (test, model, column_name, failures) for several
    row-level tests, each given as (test, column, violation condition)."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"f{i}") for i, (_, _, cond) in enumerate(tests)])
    entries = F.array(
        *[
            F.struct(F.lit(test).alias("test"), F.lit(col).alias("column_name"), F.col(f"f{i}").alias("failures"))
            for i, (test, col, _) in enumerate(tests)
        ]
    )
    return counts.select(F.inline(entries)).select("test", F.lit(model).alias("model"), "column_name", "failures")


def quality_report(t: WarehouseTables) -> DataFrame:
    """(test, model, column_name, failures, status) for each of the 24 declared tests.

    Row-level tests share one scan per table; each relationship test counts the fact's
    rows by that one key, so that tasks exchange keys and not lines; the row-count test
    reuses the row counts of the staging and fact scans.
    """
    frames: list[DataFrame] = []
    row_counts: dict[str, DataFrame] = {}
    for model, df, cols in _not_null_specs(t):
        tests = [("not_null", c, F.col(c).isNull()) for c in cols]
        if model in ("stage_warehouse", "fact_sales_warehouse"):
            tests.append(("accepted_values", "transaction_type", _outside_types()))
            tests.append(("_rows", "*", F.lit(True)))
        rows = _test_rows(df, model, tests)
        if model in ("stage_warehouse", "fact_sales_warehouse"):
            row_counts[model] = rows.where(F.col("test") == "_rows").select(F.col("failures").alias(model))
            rows = rows.where(F.col("test") != "_rows")
        frames.append(rows)
    for model, df, col in _unique_specs(t):
        repeated = C.repeated_keys(df, model, [col])
        frames.append(
            repeated.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("failures")).select(
                F.lit("unique").alias("test"), F.lit(model).alias("model"), F.lit(col).alias("column_name"), "failures"
            )
        )
    for col, parent, field in _relationship_specs(t):
        orphans = C.orphan_keys(t.fact, col, parent, field)
        frames.append(
            orphans.agg(F.coalesce(F.sum("orphan_rows"), F.lit(0)).alias("failures")).select(
                F.lit("relationships").alias("test"),
                F.lit("fact_sales_warehouse").alias("model"),
                F.lit(col).alias("column_name"),
                "failures",
            )
        )
    both = row_counts["stage_warehouse"].unionByName(row_counts["fact_sales_warehouse"], allowMissingColumns=True)
    compared = both.agg(
        F.max("stage_warehouse").alias("s"), F.max("fact_sales_warehouse").alias("f")
    ).select(
        F.lit("row_count").alias("test"),
        F.lit("fact_sales_warehouse").alias("model"),
        F.lit("*").alias("column_name"),
        F.when(F.col("s") != F.col("f"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("failures"),
    )
    frames.append(compared)
    report = _union([f.select("test", "model", "column_name", F.col("failures").cast("long").alias("failures")) for f in frames])
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


class DataTestFailure(RuntimeError):
    """Raised by ``enforce`` when at least one data test fails."""


def enforce(report: DataFrame) -> DataFrame:
    """Fail the run when any test in ``report`` failed; returns the collected report."""
    rows = report.collect()  # one row per declared test: a fixed, small list
    failed = [r for r in rows if r["status"] != "pass"]
    if failed:
        detail = ", ".join(f"{r['test']}({r['model']}.{r['column_name']})={r['failures']}" for r in failed)
        raise DataTestFailure(f"{len(failed)} data test(s) failed: {detail}")
    return report


# ---------------------------------------------------------------- ETL constraints

# Declared text length limits of the ETL star, per table and column.
LENGTH_LIMITS = {
    "dim_date": {"month_name": 10, "day_name": 10},
    "dim_product": {"stock_code": 20, "description": 255, "category": 50},
    "dim_customer": {"customer_id": 20, "country": 50},
    "fact_sales": {"invoice_no": 20, "transaction_type": 15},
}

# Columns allowed to hold NULL; every other column is required.
NULLABLE = {"dim_product": {"description", "category", "is_product"}}

# Range limits of the loaded fact's numeric columns (absolute value, exclusive).
PRICE_LIMIT = 10**8
REVENUE_LIMIT = 10**10
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rule, failures) for each broken rule, one scan per table.

    ``tables`` maps 'dim_date', 'dim_product', 'dim_customer' and 'fact_sales' to the
    frames before they are narrowed to their stored types, so a value too large for
    its column is reported by the range rule rather than lost.
    """
    frames = []
    for name, df in tables.items():
        rules = []
        nullable = NULLABLE.get(name, set())
        for c in df.columns:
            if c not in nullable:
                rules.append((c, "not_null", F.col(c).isNull()))
        for c, limit in LENGTH_LIMITS.get(name, {}).items():
            if c in df.columns:
                rules.append((c, "max_length", F.char_length(F.col(c)) > limit))
        if name == "fact_sales":
            rules.append(("unit_price", "range", F.abs(F.col("unit_price")) >= PRICE_LIMIT))
            rules.append(("revenue", "range", F.abs(F.col("revenue")) >= REVENUE_LIMIT))
            rules.append(
                ("quantity", "range", (F.col("quantity") < INT_MIN) | (F.col("quantity") > INT_MAX))
            )
        counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
        entries = F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").alias("failures")
                )
                for i, (col, rule, _) in enumerate(rules)
            ]
        )
        frames.append(
            counts.select(F.inline(entries)).select(F.lit(name).alias("table_name"), "column_name", "rule", "failures")
        )
    return _union(frames).where(F.col("failures") > 0)
