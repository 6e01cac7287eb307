"""Spark plans against their SQL statements, run by DuckDB over the same Parquet files."""

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from ledgerlake import jobs

TABLES = ("retail_raw", "retail_new_lines", "workbook_cells")


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    return value


def rows_of(records):
    return Counter(tuple(normalise(v) for v in r) for r in records)


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", ["stage_warehouse", "stage_etl", "kpi_summary", "cohort_retention", "rfm_segments"])
def test_results_do_not_depend_on_ansi_mode(spark, name):
    from conftest import data_root

    data_dir = os.path.join(data_root(), "odd")
    expected = rows_of(getattr(jobs, name)(spark, data_dir).collect())
    before = spark.conf.get("spark.sql.ansi.enabled")
    assert before == "true"
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        actual = rows_of(getattr(jobs, name)(spark, data_dir).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert actual == expected
